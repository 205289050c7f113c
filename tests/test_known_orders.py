"""Order features as known at each snapshot, and what trials changed. All rows built here are made up."""

import os
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tablelab.operators.asof import version_intervals
from tablelab.operators.trials import explain_changes, reconcile_events
from tablelab.plans import known_orders
from tablelab.sources.tables import SCHEMAS
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_features_match_reference_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    cols, rows = run_sql(d, known_orders.SNAPSHOT_ORDER_FEATURES_SQL)
    assert_same_rows(known_orders.snapshot_order_features(spark, d), cols, rows)


def features(spark, folder, feed):
    at = datetime(2022, 3, 1, tzinfo=timezone.utc)
    shots = [(1, 7, at), (2, 7, at + timedelta(days=60)), (3, 8, at)]
    spark.createDataFrame([s + (None,) * 15 for s in shots], SCHEMAS["account_snapshots"]).write.parquet(f"{folder}/account_snapshots.parquet")
    rows = [(o, a, None if day is None else at + timedelta(days=day), at + timedelta(days=seen), sku, 1, amount, None, None, None)
            for o, a, day, seen, sku, amount in feed]
    spark.createDataFrame(rows, SCHEMAS["account_orders"]).write.parquet(f"{folder}/account_orders.parquet")
    return {r.snapshot_id: tuple(r)[2:] for r in known_orders.snapshot_order_features(spark, folder).collect()}


def test_corrections_count_from_their_arrival(spark, tmp_path):
    feed = [(1, 7, -10, -9, "a", 5.0), (1, 7, -10, -9, "a", 5.0), (1, 8, -10, 20, "b", 7.0),  # moves to account 8 on day 20
            (2, 7, -100, -99, "a", float("nan")), (3, 7, -5, 3, "c", 1.0), (4, 7, None, -4, "d", 1.0), (5, 7, 1, -4, "e", 9.0)]
    got = features(spark, str(tmp_path / "a"), feed)
    assert got == {1: (2, 1, 5.0, 1, 1, 10), 2: (3, 2, 10.0, 2, 2, 59), 3: (0, 0, None, 0, 0, None)}
    later = features(spark, str(tmp_path / "b"), feed + [(1, 7, -1, 61, "z", 99.0), (9, 8, -1, 1, "z", 99.0), (5, 7, None, 70, None, None)])
    assert later == got  # nothing that arrives after a snapshot changes it


def test_recent_events_go_to_tasks_of_a_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(known_orders, "ROWS_PER_TASK", 2)
    got = features(spark, str(tmp_path), [(o, 7, -o, 1 - o, "abc"[o % 3], 1.0) for o in range(1, 21)])
    assert got == {1: (20, 20, 20.0, 3, 20, 1), 2: (20, 20, 20.0, 3, 20, 61), 3: (0, 0, None, 0, 0, None)}
    plan = known_orders.snapshot_order_features(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[account_id#\d+L, order_at#\d+\], 11", plan), plan


def test_versions_are_found_with_one_shuffle(spark):
    rows = [(1, 3, "b"), (1, 2, "a"), (1, 2, "a"), (1, 3, "b"), (2, 5, None), (2, None, "x"), (2, None, "x"), (3, None, "y"), (3, None, "y"),
            (None, 1, "n"), (None, 4, "m"), (None, 1, "n")]
    found = version_intervals(spark.createDataFrame(rows, "id long, seen long, text string"), "id", "seen")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert found.columns == ["id", "seen", "text", "replaced_at"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, 2, "a", 3), (1, 3, "b", None), (2, None, "x", 5), (2, 5, None, None), (3, None, "y", None), (None, 1, "n", 4), (None, 4, "m", None)], key=str)


def test_changes_against_the_latest_kept_trial(spark):
    rows = [(1, 0, True, "feasible", 0.5), (1, 1, True, "feasible", 0.4), (1, 2, True, "feasible", 0.7), (1, 3, False, "failed", 0.0),
            (1, 4, True, "feasible", None), (1, 5, True, "feasible", 0.7), (2, 0, False, "failed", 0.0), (2, 1, True, "feasible", 0.9)]
    table = spark.createDataFrame(rows, "run_id long, iteration long, feasible boolean, status string, primary_metric_value double").withColumn("__sign", F.lit(1.0))
    texts = [(1, 0, "a\r\nb  \n\nc"), (1, 1, "b\nd\na"), (1, 2, "a\nb\t\nc\nb"), (1, 3, "x \ty\n"), (1, 5, "a\nb\nc")]
    got = explain_changes(table, spark.createDataFrame(texts, "run_id long, iteration long, recipe_text string")).orderBy("iteration").collect()
    assert [(r.iteration, r.base_iteration, r.kept, r.added_lines, r.removed_lines) for r in got] == [
        (1, 0, False, ["d"], ["c"]), (2, 0, True, [], []), (3, 2, False, ["x \ty"], ["a", "b", "c"]), (4, 2, False, None, None), (5, 2, False, [], [])]
    assert [r.gain if r.gain is None else round(r.gain, 9) for r in got] == [-0.1, 0.2, None, None, 0.0]


def test_any_event_with_another_status_is_a_mismatch(spark):
    ledger = spark.createDataFrame([(1, 0, "feasible"), (1, 1, "failed"), (1, 2, "feasible"), (1, 3, "feasible")], "run_id long, iteration long, status string")
    events = [(1, 0, "feasible", 5), (1, 0, "failed", 3), (1, 0, "infeasible", 3), (1, 1, "failed", 1), (1, 2, None, 1), (1, 9, "failed", 1), (1, 9, "feasible", 2)]
    table = spark.createDataFrame([("trial_end", *e) for e in events], "event string, run_id long, iteration long, status string, ts long")
    assert sorted(tuple(r)[1:] for r in reconcile_events(ledger, table).collect()) == [
        (0, "status_mismatch", "feasible", "infeasible"), (2, "status_mismatch", "feasible", None),
        (3, "missing_in_log", "feasible", None), (9, "missing_in_ledger", None, "feasible")]
