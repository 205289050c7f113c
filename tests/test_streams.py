"""Streams over folders of many small files, with rows made up for the tests."""

import os
from datetime import datetime

from tablelab.sources.tables import SCHEMAS
from tablelab.streaming import runs


def _order(order_id, account_id, day, ingested, amount):
    at = None if day is None else datetime(2022, 5, day, 12)
    return order_id, account_id, at, datetime(2022, 6, ingested), "sku", 1, amount, "web", None, None


def _write(spark, rows, table, folder, files):
    spark.createDataFrame(rows, SCHEMAS[table]).repartition(files).write.mode("append").parquet(folder)


def _batches(folder):
    return sorted(name for name in os.listdir(folder) if name.startswith("batch_id="))


def test_run_stream_takes_many_small_files_at_once(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("log", "state", "checkpoint"))
    line = '{"event": "%s", "ts": "2022-09-01T08:%02d:00Z", "iteration": %d}'
    rows = [(run, line % ("trial_start", i, i), datetime(2022, 9, 1)) for run in (1, 2) for i in range(6)]
    _write(spark, rows, "run_log", source, 6)
    runs.run_status_stream(spark, source, out, checkpoint)
    assert _batches(out) == ["batch_id=0"]
    _write(spark, [rows[0], (1, line % ("trial_end", 30, 0), datetime(2022, 9, 1))], "run_log", source, 1)
    runs.run_status_stream(spark, source, out, checkpoint)
    got = {r.run_id: (r.trials_started, r.trials_ended, r.last_event) for r in runs.read_run_status(spark, out).collect()}
    assert got == {1: (6, 1, "trial_end"), 2: (6, 0, "trial_start")}
