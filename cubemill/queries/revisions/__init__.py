"""Revision queries: changes between releases and dry runs of loads."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from cubemill.sources.inputs import read_input
from cubemill.warehouse import Warehouse
