"""Stream jobs run to completion over a table folder: the feed or log is read as a
stream of its files, and the job returns the maintained result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.session import new_folder
from tablelab.sources.tables import table_path
from tablelab.streaming import orders, runs


def _source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern to stream a table from: its own folder, or the one that holds its single file."""
    path = table_path(data_dir, name)
    single = any(f.endswith(f"/{name}.parquet") for f in spark.read.parquet(path).inputFiles())
    return (data_dir, f"{name}.parquet") if single else (path, "*.parquet")


def order_stream_daily(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Orders and amount per account and day from the feed stream, re-sends counted once.

    With the ``folder`` of an earlier run, the stream goes on where that run stopped.
    """
    folder = folder or new_folder(spark, "order_stream")
    source, glob = _source(spark, data_dir, "account_orders")
    orders.run_order_stream(spark, source, f"{folder}/daily", f"{folder}/checkpoint", glob=glob)
    return orders.read_daily_counts(spark, f"{folder}/daily")


def run_status_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Latest state of every run followed from the run-log stream; ``folder`` as in ``order_stream_daily``."""
    folder = folder or new_folder(spark, "run_status")
    source, glob = _source(spark, data_dir, "run_log")
    runs.run_status_stream(spark, source, f"{folder}/state", f"{folder}/checkpoint", glob=glob)
    return runs.read_run_status(spark, f"{folder}/state")
