"""Scratch warehouses seeded from the input tables."""

from pyspark.sql import SparkSession

from cubemill.models.views import LABOUR
from cubemill.schemas import LABOUR_CELLS_SCHEMA, RAW_CELLS_SCHEMA
from cubemill.sources.inputs import input_path, read_input, size_tasks_for
from cubemill.warehouse import Warehouse
from cubemill.warehouse.layers import CELLS


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with a copy of ``raw_cells``, for jobs that modify the raw table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_cells().append(read_input(spark, data_dir, "raw_cells"))
    return warehouse


def create_input_backed_warehouse(
    spark: SparkSession, data_dir: str, labour: bool = False
) -> Warehouse:
    """Create a warehouse whose raw layer points at the input files, for read-only jobs."""
    warehouse = Warehouse.scratch(spark)
    size_tasks_for(spark, input_path(data_dir, "raw_cells"))
    warehouse.attach(CELLS, input_path(data_dir, "raw_cells"), RAW_CELLS_SCHEMA)
    if labour:
        warehouse.attach(
            LABOUR, input_path(data_dir, "labour_cells"), LABOUR_CELLS_SCHEMA
        )
    return warehouse
