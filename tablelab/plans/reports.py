"""Saved reports: the profile report and its table-level summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators import profile
from tablelab.session import new_folder
from tablelab.sources.files import write_report


def save_profile_report(spark: SparkSession, df: DataFrame, columns: DataFrame, target: str, name: str,
                        folder: str | None = None) -> str:
    """Write the per-column profile and a one-row summary (rows, columns, class counts,
    imbalance ratio) as JSON under ``folder`` (a new folder below the shared folder by default)."""
    folder = folder or new_folder(spark, f"reports/{name}")
    write_report(columns, f"{folder}/columns")
    classes = profile.class_distribution(df, target)
    counts = classes.agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(target).cast("string"), F.col("n")))).alias("class_counts"),
        F.max("imbalance_ratio").alias("imbalance_ratio"))
    n_rows = df.count()
    summary = counts.select(F.lit(n_rows).alias("n_rows"), F.lit(len(df.columns)).alias("n_columns"),
                            "class_counts", "imbalance_ratio")
    write_report(summary, f"{folder}/summary")
    return folder


def save_full_report(df: DataFrame, columns: DataFrame, key: str, name: str, target_stats: DataFrame | None = None) -> str:
    """Write a whole profile as one JSON text: row and column counts, the target's statistics if given, and every column's
    profile with its numeric statistics, top values, sample values and text hints. Returns its folder.

    The text holds a fixed number of values for each column, whatever the table's size.
    """
    kinds = {r.column_name: r.semantic_type for r in columns.select("column_name", "semantic_type").collect()}
    of = lambda *types: [c for c, kind in kinds.items() if kind in types]
    text = [c for c in kinds if isinstance(df.schema[c].dataType, profile.TEXT_TYPES)]
    found = columns
    if of("numeric"):
        stats = profile.numeric_summary(df, of("numeric"))
        found = found.join(stats.select("column_name", F.struct(*(c for c in stats.columns if c != "column_name")).alias("statistics")), "column_name", "left")
    if of("categorical", "boolean", "id-like"):
        top = profile.top_values(df, of("categorical", "boolean", "id-like")).groupBy("column_name") \
            .agg(F.array_sort(F.collect_list(F.struct("rank", "value", "n"))).alias("top_values"))
        found = found.join(top, "column_name", "left")
    samples = profile.column_samples(df, key, of("categorical", "boolean", "id-like"), of("numeric", "datetime")).groupBy("column_name") \
        .agg(F.array_sort(F.collect_list(F.struct("position", "value"))).alias("samples"))
    found = found.join(samples, "column_name", "left")
    if text:
        found = found.join(profile.text_pattern_hints(df, text), "column_name", "left")
    report = found.agg(F.collect_list(F.struct(*found.columns)).alias("columns")).select(
        F.lit(df.count()).alias("n_rows"), F.lit(len(df.columns)).alias("n_columns"), "columns")
    if target_stats is not None:
        report = report.crossJoin(target_stats.select(F.struct("*").alias("target")))  # one row each
    folder = new_folder(df.sparkSession, f"reports/{name}")
    return write_report(report.coalesce(1), f"{folder}/report")
