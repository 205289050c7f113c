"""Declared schemas of the experiment workload's tables and a reader for them.

Reading with a declared schema skips footer-based inference, fails fast on a
drifted file, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark DDL of each table, in file column order.
SCHEMAS = {
    "account_orders": (
        "order_id BIGINT, account_id BIGINT, order_at TIMESTAMP, ingested_at TIMESTAMP, "
        "sku STRING, quantity BIGINT, amount DOUBLE, channel STRING, promo_code STRING, note STRING"
    ),
    "accounts": (
        "account_id BIGINT, account_name STRING, store_code STRING, zone STRING, segment STRING, "
        "region STRING, employees_text STRING, credit_limit DOUBLE, is_active BOOLEAN, "
        "signup_at TIMESTAMP"
    ),
    "account_snapshots": (
        "snapshot_id BIGINT, account_id BIGINT, snapshot_at TIMESTAMP, orders_90d BIGINT, "
        "spend_90d DOUBLE, avg_basket DOUBLE, days_since_last_order BIGINT, distinct_skus BIGINT, "
        "tenure_days BIGINT, support_tickets BIGINT, discount_share DOUBLE, segment STRING, "
        "channel_mix STRING, region STRING, price_list BIGINT, winback_offer BIGINT, "
        "churned BIGINT, next_month_spend DOUBLE"
    ),
    "missions": (
        "mission_id BIGINT, project_name STRING, task_type STRING, target_column STRING, "
        "train_path STRING, test_path STRING, primary_metric STRING, trial_budget BIGINT, "
        "allowed_models ARRAY<STRING>, segment_columns ARRAY<STRING>, "
        "hard_constraints STRUCT<min_primary_metric: DOUBLE, max_primary_metric: DOUBLE, "
        "max_latency_ms: DOUBLE, max_model_size_mb: DOUBLE>, split_seed BIGINT, "
        "model_seed BIGINT, context STRING"
    ),
    "experiment_ledger": (
        "run_id BIGINT, mission_id BIGINT, iteration BIGINT, experiment_id STRING, "
        "primary_metric_value DOUBLE, feasible BOOLEAN, status STRING, dataset_path STRING, "
        "dataset_row_count BIGINT, split_seed BIGINT, model_seed BIGINT, "
        "evaluator_version STRING, mission_snapshot_path STRING, latency_ms DOUBLE, "
        "model_size_bytes BIGINT, metrics STRUCT<roc_auc: DOUBLE, f1: DOUBLE, "
        "`precision`: DOUBLE, recall: DOUBLE, accuracy: DOUBLE, balanced_accuracy: DOUBLE, "
        "average_precision: DOUBLE, brier_score: DOUBLE, log_loss: DOUBLE, ks_stat: DOUBLE, "
        "rmse: DOUBLE, mae: DOUBLE, mape: DOUBLE, r2: DOUBLE, median_ae: DOUBLE, "
        "max_error: DOUBLE>, logged_at TIMESTAMP"
    ),
    "recipe_texts": "run_id BIGINT, iteration BIGINT, recipe_text STRING, saved_at TIMESTAMP",
    "run_log": "run_id BIGINT, line STRING, received_at TIMESTAMP",
    "class_scores": (
        "experiment_id STRING, row_key BIGINT, label BIGINT, score DOUBLE, segment STRING, "
        "channel STRING"
    ),
    "value_predictions": (
        "experiment_id STRING, row_key BIGINT, label DOUBLE, prediction DOUBLE, "
        "segment STRING, channel STRING"
    ),
    "calendar_days": (
        "day DATE, is_holiday BOOLEAN, holiday_name STRING, promo_weight DOUBLE, "
        "published_at TIMESTAMP"
    ),
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
