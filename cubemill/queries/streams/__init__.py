"""Streaming jobs. Each replays a whole input table as a stream, with a restart midway."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cubemill.queries.scratch import create_scratch_warehouse
from cubemill.sources.inputs import read_input
from cubemill.streaming import loads
from cubemill.warehouse import Warehouse


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed and drop the large ``footnote`` column, which no streaming job uses."""
    return read_input(spark, data_dir, "cell_feed").drop("footnote")
