"""A layered warehouse of plain Spark tables and views."""

from cubemill.warehouse.layers import Warehouse
from cubemill.warehouse.layouts import Layout, Partition, by_day, by_month, by_year
from cubemill.warehouse.tables import BatchProfile, KeyedTable

__all__ = [
    "BatchProfile",
    "KeyedTable",
    "Layout",
    "Partition",
    "Warehouse",
    "by_day",
    "by_month",
    "by_year",
]
