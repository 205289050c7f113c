"""Each run's latest state, maintained from the run log read as a stream.

A streaming aggregation per run_id keeps the sets of started and ended
iterations and the latest event; sets and maxima ignore repeated lines, so
repeats need no separate de-duplication state. Per-run state is bounded by
the run's trial budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.sources.runlog import parse_lines
from tablelab.sources.tables import SCHEMAS
from tablelab.streaming.files import follow


def run_state(log: DataFrame) -> DataFrame:
    """(run_id, started set, ended set, latest (ts, received_at, event), finished) per run."""
    ev = parse_lines(log).filter("__valid")
    return ev.groupBy("run_id").agg(
        F.collect_set(F.when(F.col("event") == "trial_start", F.col("iteration"))).alias("started"),
        F.collect_set(F.when(F.col("event") == "trial_end", F.col("iteration"))).alias("ended"),
        F.max(F.struct("ts", "received_at", "event")).alias("last"),
        F.max((F.col("event") == "run_end").cast("int")).alias("finished"))


def run_status_stream(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str = "*.parquet",
                      available_now: bool = True):
    """Run (or resume) the stream over the Parquet files of folder ``source`` matching ``glob``."""
    return follow(spark, SCHEMAS["run_log"], run_state, source, out, checkpoint, glob, available_now)


def read_run_status(spark: SparkSession, out: str) -> DataFrame:
    t = spark.read.parquet(out)
    cur = t.groupBy("run_id").agg(F.max_by(F.struct("started", "ended", "last", "finished"), "batch_id").alias("v"))
    return cur.select(
        "run_id", F.size("v.started").cast("bigint").alias("trials_started"),
        F.size("v.ended").cast("bigint").alias("trials_ended"), F.col("v.last.event").alias("last_event"),
        F.col("v.last.ts").alias("last_ts"), (F.col("v.finished") == 1).alias("finished"))
