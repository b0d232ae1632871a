"""Manage the four warehouse layers and publish models to them."""

import os
import uuid
from datetime import datetime, timezone
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cubemill.cluster import new_shared_path
from cubemill.functions.literals import sql_literal
from cubemill.functions.timecodes import staged_period
from cubemill.schemas import CELL_KEY, RAW_CELLS_SCHEMA
from cubemill.warehouse.comments import column_definitions, view_columns
from cubemill.warehouse.layouts import Layout, by_year
from cubemill.warehouse.tables import KeyedTable

LAYERS = ("raw", "staging", "intermediate", "marts")
CELLS = "raw.cells"
DATASET_BUCKETS = "spark.cubemill.datasetBuckets"


class Warehouse:
    """Catalog schemas ``raw``, ``staging``, ``intermediate`` and ``marts`` under one directory.

    Methods take names such as ``"marts.annual_index"``. ``prefix`` is prepended to each schema
    name so that multiple warehouses can share a catalog.

    The raw table is partitioned by year and into ``dataset_buckets`` buckets; incremental marts use
    the same buckets. The bucket count defaults to the session's ``spark.cubemill.datasetBuckets``,
    or 8. Aim for about 1 GB per year and bucket. The count cannot be changed once the tables
    contain data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        dataset_buckets: int | None = None,
    ):
        self.spark = spark
        # The catalog resolves relative paths against its own directory, not the working directory.
        self.root = root.rstrip("/") if urlparse(root).scheme else os.path.abspath(root)
        self.prefix = prefix
        self.dataset_buckets = int(
            dataset_buckets or spark.conf.get(DATASET_BUCKETS, "8")
        )
        self._opened: dict[str, KeyedTable] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        return cls(spark, new_shared_path(spark, "warehouse"), prefix).create_layers()

    def create_layers(self) -> "Warehouse":
        """Create the schema for each layer if it does not exist."""
        for layer in LAYERS:
            location = sql_literal(self.folder(layer))
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.name(layer)} LOCATION {location}"
            )
        return self

    def name(self, name: str) -> str:
        """Return the prefixed catalog name of a layer, table or view."""
        return self.prefix + name

    def folder(self, name: str) -> str:
        """Return the storage location of a layer or table."""
        return f"{self.root}/{name.replace('.', '/')}"

    def exists(self, name: str) -> bool:
        """Return whether a table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.name(name))

    def read(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.name(name))

    def table(self, name: str, layout: Layout) -> KeyedTable:
        """Get or create a keyed table."""
        if name not in self._opened:
            table = KeyedTable(self.spark, self.name(name), self.folder(name), layout)
            self._opened[name] = table.create_if_absent()
        return self._opened[name]

    def raw_cells(self, name: str = CELLS) -> KeyedTable:
        """Get or create the typed raw table.

        Rows from the feed retain their ``feed_id``, which streaming loads use as a tiebreaker when
        an incoming cell and the stored cell belong to the same run.
        """
        layout = Layout(
            columns=f"{RAW_CELLS_SCHEMA}, feed_id bigint",
            key=CELL_KEY,
            period=by_year(staged_period()),
            dataset_buckets=self.dataset_buckets,
            description="Typed cells, one per dataset, measure, area, category and time",
            required=["loaded_at"],
            bookkeeping=["feed_id"],
        )
        return self.table(name, layout)

    def attach(self, name: str, path: str, schema: str) -> None:
        """Register existing Parquet files as an external table with the given schema."""
        if not self.exists(name):
            self._register(name, path, StructType.fromDDL(schema))

    def publish_view(self, name: str, query: str, description: str = "") -> DataFrame:
        """Create or replace a non-materialized view and return it as a DataFrame."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(name)} "
            f"({view_columns(self.spark.sql(query).columns)}) "
            f"COMMENT {sql_literal(description)} AS {query}"
        )
        return self.read(name)

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table from ``df`` and read it back by name.

        Each build is written to a new timestamped directory, and the table is repointed only after
        the write succeeds. Previous builds are retained for in-flight readers.
        """
        build_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        location = f"{self.folder(name)}/{build_id}"
        table_name = self.name(name)
        df.write.parquet(location)
        if self.exists(name) and self.read(name).dtypes == df.dtypes:
            self.spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION {sql_literal(location)}"
            )
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
            self._register(name, location, df.schema)
        return self.read(name)

    def _register(self, name: str, location: str, schema: StructType) -> None:
        self.spark.sql(
            f"CREATE TABLE {self.name(name)} ({column_definitions(schema)}) "
            f"USING parquet LOCATION {sql_literal(location)}"
        )
