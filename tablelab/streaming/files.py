"""Following a folder of Parquet files as a stream whose state and results are kept in folders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A micro-batch has a fixed cost for every state partition, so its size is set by bytes: many small files make one.
BATCH_BYTES = 256 << 20
# State on local disk, with one memory limit for all state partitions of an executor.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def follow(spark: SparkSession, schema: str, state: Callable[[DataFrame], DataFrame], source: str, out: str, checkpoint: str,
           glob: str, available_now: bool):
    """Run (or resume) the streaming aggregation ``state`` over the files of ``source`` that match ``glob``.

    The groups that a micro-batch changed are written below ``out``, under its batch id.
    """
    files = spark.readStream.schema(schema).option("pathGlobFilter", glob).option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = state(files).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    try:
        for key, value in STATE_CONF.items():
            spark.conf.set(key, value)
        query = writer.start()  # takes a copy of the settings
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    if available_now:
        query.awaitTermination()
    return query
