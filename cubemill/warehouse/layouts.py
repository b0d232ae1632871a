"""Partition layouts for keyed tables, by time period and dataset hash bucket."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, dayofmonth, lit, month, pmod, xxhash64, year

YEAR_ID = "year_id"
UNDATED_PARTITION_ID = 0

# A period ID, followed by a bucket ID if the table uses dataset buckets.
Partition = tuple[int, ...]


class PeriodPartition(NamedTuple):
    """A partition column name and its expression. Rows with a null date go to partition 0."""

    column: str
    id: Column


def by_year(date: Column) -> PeriodPartition:
    """Partition by year, e.g. ``year_id=2026``."""
    return PeriodPartition(YEAR_ID, year(date))


def by_month(date: Column) -> PeriodPartition:
    """Partition by month, e.g. ``month_id=202606``."""
    return PeriodPartition("month_id", year(date) * 100 + month(date))


def by_day(date: Column) -> PeriodPartition:
    """Partition by day, e.g. ``day_id=20260630``."""
    return PeriodPartition("day_id", by_month(date).id * 100 + dayofmonth(date))


@dataclass(frozen=True)
class Layout:
    """Schema, key and partitioning of a :class:`~cubemill.warehouse.tables.KeyedTable`.

    ``period`` is derived from ``key``, so a key never moves between partitions. Key and
    ``required`` columns must not be null. ``bookkeeping`` lists internal metadata columns, which
    are stored but are optional on write and hidden on read.

    ``dataset_buckets`` subpartitions each period by a hash of ``dataset_id``, so updating a few
    datasets rewrites only their buckets.
    """

    columns: str
    key: Sequence[str]
    period: PeriodPartition
    dataset_buckets: int | None = None
    description: str = ""
    required: Sequence[str] = ()
    bookkeeping: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def partitioning(self) -> dict[str, Column]:
        """Return a mapping of partition column names to their expressions."""
        columns = {
            self.period.column: coalesce(self.period.id, lit(UNDATED_PARTITION_ID))
        }
        if self.dataset_buckets:
            bucket = pmod(xxhash64("dataset_id"), lit(self.dataset_buckets))
            columns[f"bucket_of_{self.dataset_buckets}"] = bucket.cast("int")
        return columns
