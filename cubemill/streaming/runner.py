"""Helpers for streaming from a landing directory and processing all available micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cubemill.cluster import INITIAL_PARTITIONS, default_settings, is_local
from cubemill.warehouse import Warehouse

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``landing_dir`` using the given schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default, Spark ignores files over a week older than the latest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    batch_fn: Callable[[DataFrame], object],
) -> None:
    """Call ``batch_fn`` on the new or updated rows of each available micro-batch, then stop.

    Offsets and state are checkpointed in the warehouse under ``job_name``, and the next call
    resumes from there. The last batch is replayed after a failure, so ``batch_fn`` must be
    idempotent.
    """
    spark = stream.sparkSession
    settings = {
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # Stateless shuffles are coalesced, so keep their initial partition count. Capping it at
        # the core count would make task size grow with batch size.
        settings[INITIAL_PARTITIONS] = spark.conf.get("spark.sql.shuffle.partitions")
    with default_settings(spark, settings):
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(lambda batch, _: batch_fn(batch))
            .option("checkpointLocation", f"{warehouse.root}/progress/{job_name}")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
