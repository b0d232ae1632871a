"""Read input tables stored in a single directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cubemill.cluster import configure_task_size
from cubemill.schemas import INPUT_SCHEMAS
from cubemill.warehouse.folders import Folder


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def size_tasks_for(spark: SparkSession, path: str) -> None:
    """Apply :func:`~cubemill.cluster.configure_task_size` for the cube table at ``path``."""
    _, table_bytes = Folder(spark, path).usage()
    configure_task_size(spark, table_bytes)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema and tune the session's task size for it."""
    path = input_path(data_dir, table_name)
    size_tasks_for(spark, path)
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)
