"""Reading a column as bytes in Arrow batches, and tables kept in the shared folder."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablelab.session import new_folder, remove_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table below the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never costs more than the tasks it was running.
    """
    return _stored(df, new_folder(df.sparkSession, name))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Tables that only the way to a result needs; they are removed at the end of the ``with`` block.

    The result itself must be stored by then, with the function ``keep``. Within
    the block Spark deletes the shuffle files of a query when it ends, not
    whenever the driver happens to collect garbage.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, []

    def __enter__(self) -> Steps:
        self.cleanup = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        return self

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """As the function ``keep``, for as long as the block lasts."""
        self.folders.append(new_folder(self.spark, name))
        return _stored(df, self.folders[-1])

    def __exit__(self, *_) -> None:
        self.spark.conf.set(SHUFFLE_CLEANUP, self.cleanup)
        for folder in self.folders:
            remove_folder(self.spark, folder)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8, null as empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def batch_of(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch with these columns cast to the schema's types."""
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) if not isinstance(c, pa.Array) else c.cast(f.type)
                                       for c, f in zip(columns, schema)], schema=schema)
