"""Parse cell values and deduplicate feed records by cell key."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number

from cubemill.functions.literals import isin_literals
from cubemill.functions.numbers import try_parse_decimal
from cubemill.schemas import CELL_KEY, CODES, SERIES_KEY
from cubemill.scope import TEST_MEASURE

FEED_ORDER = ("run_at", "feed_id")
_DATASET_SLOTS = 8192
# Hash bucket count for skew detection, and the rows above the mean that mark a bucket as skewed.
_SERIES_SLOTS, _CROWD_ROWS = 8192, 250_000


def has_codes() -> Column:
    """Check that all four codes are non-null. Empty or malformed codes still pass."""
    return reduce(and_, (col(code).isNotNull() for code in CODES))


def is_test_row() -> Column:
    """Check whether a row in the raw table is test data."""
    return col("tab_code") == TEST_MEASURE


def parse_cell_value() -> Column:
    """Parse ``value_raw`` as a decimal, returning null if it cannot be parsed."""
    return try_parse_decimal(col("value_raw"))


def build_pruning_filter(cells: DataFrame) -> Column:
    """Build a predicate matching a superset of the datasets, measures and times in ``cells``.

    It prunes a large table before a join without an extra join, combining range predicates that
    push down to the Parquet scan with a bounded set of ``dataset_id`` modulo buckets.
    """
    bucket = f"pmod(dataset_id, {_DATASET_SLOTS})"
    range_cols = ("dataset_id", "tab_code", "time_code")
    min_max_exprs = (f"struct(min({column}), max({column}))" for column in range_cols)
    buckets, *ranges = cells.selectExpr(
        f"collect_set({bucket})", *min_max_exprs
    ).first()
    range_filters = (
        col(column).between(*bounds) for column, bounds in zip(range_cols, ranges)
    )
    return reduce(and_, range_filters, isin_literals(bucket, sorted(buckets)))


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts last by ``order``.

    The remaining columns break ties. Spark also applies the rank limit before the shuffle, so a
    heavily duplicated key is reduced to one row per task.
    """
    tiebreakers = [name for name in rows.columns if name not in (*key, *order)]
    window = Window.partitionBy(*key).orderBy(*map(desc, (*order, *tiebreakers)))
    ranked = rows.withColumn("rank_in_key", row_number().over(window))
    return ranked.filter(col("rank_in_key") == 1).select(*key, *order, *tiebreakers)


def repartition_by_series(feed: DataFrame) -> DataFrame:
    """Drop rows with a null code and repartition by series to make deduplication cheap.

    Rows of a series arrive contiguously, so when colocated they compress well and stay nearly
    sorted, and per-key operations need one sort and no further shuffle. This shuffle does no
    map-side deduplication, so the codes are scanned first and a skewed feed is not repartitioned.
    """
    valid_rows = feed.filter(has_codes())
    partition_cols = (*SERIES_KEY, "tab_code")
    buckets = valid_rows.groupBy(
        pmod(F.hash(*partition_cols), lit(_SERIES_SLOTS))
    ).count()
    skew = buckets.agg(F.max("count") - F.sum("count") / _SERIES_SLOTS).first()[0]
    return (
        valid_rows
        if (skew or 0) > _CROWD_ROWS
        else valid_rows.repartition(*partition_cols)
    )


def get_latest_cells(
    feed: DataFrame, columns: Sequence[str] = ("value_raw", "unit")
) -> DataFrame:
    """Return the latest record for each cell key, by ``run_at`` and then ``feed_id``.

    Rows with a null code have an incomplete key and are dropped.
    """
    valid_rows = feed.filter(has_codes()).select(*CELL_KEY, *FEED_ORDER, *columns)
    return last_per_key(valid_rows, CELL_KEY, FEED_ORDER)


def to_raw_rows(cells: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add the raw table's parsed ``value`` and ``loaded_at`` (``load_time``, else ``run_at``)."""
    loaded_at = col("run_at") if load_time is None else lit(load_time)
    return cells.withColumns({"value": parse_cell_value(), "loaded_at": loaded_at})
