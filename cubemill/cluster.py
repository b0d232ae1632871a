"""Spark session utilities for shared storage, reliable checkpoints and configuration."""

import re
import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
TASK_BYTES = "spark.cubemill.taskBytes"
_DEFAULT_TASK_BYTES = "8m"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Tuning for jobs with many short stages over highly compressible rows. Does not affect results.
_TUNING = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with the recommended tuning settings."""
    return SparkSession.builder.appName(app_name).config(map=_TUNING)


def configure_task_size(spark: SparkSession, table_bytes: int = 0) -> None:
    """Configure partitioning to keep task size bounded for a cube table of ``table_bytes``.

    Spark sizes tasks by compressed bytes. A cell takes a few bytes on disk, about 20 in a shuffle
    and well over 100 in a sort, so default-sized tasks need gigabytes of memory. This limits each
    task to ``spark.cubemill.taskBytes`` of file input, or twice that of shuffle input, and sets
    enough initial shuffle partitions for adaptive query execution to stay within the limit.

    The settings remain on the session because DataFrames are evaluated lazily. Existing settings
    that give smaller tasks are preserved, and a limit of 0 makes this a no-op.
    """
    task_bytes = _parse_byte_size(spark.conf.get(TASK_BYTES, _DEFAULT_TASK_BYTES))
    if not task_bytes:
        return
    size_limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * task_bytes,
    }
    for key, max_bytes in size_limits.items():
        current_value = spark.conf.get(key, None)
        if current_value is None or _parse_byte_size(current_value) > max_bytes:
            spark.conf.set(key, max_bytes)
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    if (required_partitions := 4 * table_bytes // task_bytes) > int(
        spark.conf.get(INITIAL_PARTITIONS, shuffle_partitions)
    ):
        spark.conf.set(INITIAL_PARTITIONS, required_partitions)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="cubemill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the shared directory."""
    return f"{get_shared_root(spark)}/cubemill/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block. Spark recomputes partitions after executor loss."""
    # Without this setting, even a small batch is cached with the full shuffle partition count.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with default_settings(df.sparkSession, coalesce_conf):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def register_pickle_by_value(package: str = "cubemill") -> None:
    """Pickle a package's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[package])


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``4096``, ``16m`` or ``1GB``, into bytes."""
    if not (match := re.fullmatch(r"([0-9]+)([kmgtp]?)b?", size.strip().lower())):
        raise ValueError(f"{size!r} is not a size in bytes")
    return int(match[1]) * 1024 ** ("", *"kmgtp").index(match[2])
