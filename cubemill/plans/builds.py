"""Full and incremental builds of the model layers."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, make_date

from cubemill.models import prices, views
from cubemill.operators import checks
from cubemill.operators.joins import join_lookup
from cubemill.schemas import SERIES_KEY, SERIES_COLUMNS_DDL, VALUE_TYPE
from cubemill.warehouse import (
    KeyedTable,
    Layout,
    Partition,
    Warehouse,
    by_month,
    by_year,
)
from cubemill.warehouse.layouts import UNDATED_PARTITION_ID

log = logging.getLogger(__name__)

AREA_YEARS = "marts.area_years"
CHANGE_RATES = "marts.change_rates"
ANNUAL_INDEX = "marts.annual_index"


def build_layers(warehouse: Warehouse, areas: DataFrame) -> DataFrame:
    """Publish staging, intermediate and mart models in order, then validate and return the mart.

    The mart has one row per dataset, area and year, with mean prices and mean unemployment.
    """
    views.stage_cells(warehouse)
    views.stage_labour(warehouse)
    views.labour_indicators(warehouse)
    monthly = views.area_months(warehouse).withColumn("calendar_year", F.year("period"))

    key = ["dataset_id", "area_code", "calendar_year"]
    metrics = {
        "price_months": count("*").cast("int"),
        "mean_index": avg("mean_index"),
        "labour_months": count("unemployment_pct").cast("int"),
        "mean_unemployment": avg("unemployment_pct"),
    }
    yearly = monthly.groupBy(*key).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    enriched = join_lookup(yearly, areas, ["area_code"], "left")
    mart = warehouse.publish_table(
        AREA_YEARS, enriched.select(*key, "area_name", *metrics)
    )

    checks.enforce(checks.check_not_null(mart, key, AREA_YEARS))
    checks.enforce(checks.check_unique_key(mart, key, AREA_YEARS))
    return mart


@dataclass(frozen=True)
class IncrementalMart:
    """A mart that is updated incrementally by partition and bucketed like the raw table.

    ``model`` builds one year of the mart from the raw rows of that year and the preceding
    ``years_back`` years. ``periods`` returns the mart's period ids for a given year.
    """

    name: str
    layout: Layout
    model: Callable[[DataFrame], DataFrame]
    years_back: int
    periods: Callable[[int], Iterable[int]]

    def table(self, warehouse: Warehouse, name: str | None = None) -> KeyedTable:
        """Return the mart's table, or a table with the same layout under another ``name``."""
        layout = replace(self.layout, dataset_buckets=warehouse.dataset_buckets)
        return warehouse.table(name or self.name, layout)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the stored mart."""
        return self.table(warehouse).read()

    def update(self, warehouse: Warehouse) -> list[Partition]:
        """Update the mart incrementally and return the rewritten partitions.

        The model runs on the years and buckets written since the last update, and only partitions
        whose contents differ are replaced. Changes are detected from the raw table's partition
        versions, because ``loaded_at`` misses deletions and loads of older runs. The versions
        are checkpointed last, so an interrupted update is redone on the next run.
        """
        raw = warehouse.raw_cells()
        checkpoint = warehouse.table(f"{self.name}_inputs", _versions_layout())
        current = {
            (*partition, version) for partition, version in raw.versions().items()
        }
        previous = set(map(tuple, checkpoint.read().collect()))
        changed = {
            (year, bucket)
            for year, bucket, _ in current ^ previous
            if year != UNDATED_PARTITION_ID
        }
        if not changed:
            return []

        year_offsets = range(self.years_back + 1)
        stale = {
            (year + offset, bucket)
            for year, bucket in changed
            for offset in year_offsets
        }
        inputs = {
            (year - offset, bucket) for year, bucket in stale for offset in year_offsets
        }
        partitions = {
            (period, bucket) for year, bucket in stale for period in self.periods(year)
        }
        rewritten = self.table(warehouse).reconcile(
            partitions, self.model(raw.read(inputs))
        )

        schema = checkpoint.read().schema
        versions = pa.table(
            [[row[i] for row in current] for i in range(3)], schema.names
        )
        checkpoint.replace(
            [(UNDATED_PARTITION_ID,)], warehouse.spark.createDataFrame(versions, schema)
        )
        log.info(
            "rewrote %d partitions of %s", len(rewritten), warehouse.name(self.name)
        )
        return rewritten


def change_rate_mart() -> IncrementalMart:
    """Define the monthly change-rate mart. A raw month also affects rates 1 and 12 months later."""
    return IncrementalMart(
        name=CHANGE_RATES,
        layout=Layout(
            columns=f"{SERIES_COLUMNS_DDL}, period date, index_value {VALUE_TYPE}, "
            "mom_pct double, yoy_pct double",
            key=[*SERIES_KEY, "period"],
            period=by_month(col("period")),
            description="The monthly index of each series with its rates of change",
        ),
        model=prices.change_rates,
        years_back=1,
        periods=lambda year: range(year * 100 + 1, year * 100 + 13),
    )


def annual_mart() -> IncrementalMart:
    """Define the annual summary mart."""
    return IncrementalMart(
        name=ANNUAL_INDEX,
        layout=Layout(
            columns=f"{SERIES_COLUMNS_DDL}, calendar_year int, months_observed int, "
            f"mean_index double, min_index {VALUE_TYPE}, max_index {VALUE_TYPE}",
            key=[*SERIES_KEY, "calendar_year"],
            period=by_year(make_date("calendar_year", lit(1), lit(1))),
            description="The mean, low and high of each series in each calendar year",
        ),
        model=prices.annual_summary,
        years_back=0,
        periods=lambda year: [year],
    )


def _versions_layout() -> Layout:
    return Layout(
        columns="raw_year int, raw_bucket int, version string",
        key=["raw_year", "raw_bucket"],
        period=by_year(lit(None).cast("date")),
        description="The state of each raw partition when the mart was last updated",
    )
