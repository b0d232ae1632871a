"""Pre-load audits of the cell feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    max_by,
    nullif,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from cubemill.cluster import truncate_lineage
from cubemill.functions import timecodes
from cubemill.functions.idsets import id_block, id_count, id_mask
from cubemill.operators.cells import parse_cell_value, has_codes, last_per_key
from cubemill.operators.joins import sort_merge_join, join_lookup, anti_join
from cubemill.schemas import CODES, DIMENSIONS, RUN_CELL_KEY, RUN_KEY
from cubemill.scope import FULL_LOAD_ROWS, MIN_ROWS


def audit_required_columns(feed: DataFrame) -> DataFrame:
    """Report each run's null count per code column and whether the raw table would accept it."""
    masks = {
        "cells": id_mask(),
        **{
            f"null_{code.removesuffix('_code')}": id_mask(col(code).isNull())
            for code in CODES
        },
        "bad_cells": id_mask(~has_codes()),
    }
    blocks = feed.groupBy(*RUN_KEY, id_block()).agg(
        *(mask.alias(name) for name, mask in masks.items())
    )
    counts = blocks.groupBy(*RUN_KEY).agg(*(id_count(name) for name in masks))
    return counts.withColumn("accepted", col("bad_cells") == 0)


def find_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Return the cell keys with multiple feed ids in one run, each with its ``last_feed_id``."""
    return truncate_lineage(
        feed.filter(has_codes())
        .groupBy(*RUN_CELL_KEY)
        .agg(
            F.min("feed_id").alias("first_feed_id"),
            F.max("feed_id").alias("last_feed_id"),
        )
        .filter(col("first_feed_id") < col("last_feed_id"))
        .drop("first_feed_id")
    )


def repeated_keys(feed: DataFrame) -> DataFrame:
    """Count occurrences of each key from :func:`find_duplicate_keys` and flag value conflicts."""
    cells = feed.select(*RUN_CELL_KEY, "feed_id", "value_raw")
    duplicates = join_lookup(cells, find_duplicate_keys(feed), RUN_CELL_KEY).distinct()
    # Wrap the raw value in a struct so that min and max do not ignore nulls.
    raw_value = struct("value_raw")
    return duplicates.groupBy(*RUN_CELL_KEY).agg(
        count("*").alias("occurrences"),
        F.max("feed_id").alias("last_feed_id"),
        (F.min(raw_value) != F.max(raw_value)).alias("conflicting"),
    )


def with_validation_error(feed: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``fault``, each cell's first error: null_code, not_monthly, unknown_area or null."""
    known_areas = areas.select("area_code", lit(True).alias("is_known"))
    validation_error = (
        when(~has_codes(), "null_code")
        .when(~timecodes.is_monthly(), "not_monthly")
        .when(col("is_known").isNull(), "unknown_area")
    )
    cells = join_lookup(feed, known_areas, ["area_code"], "left")
    return cells.select(*feed.columns, validation_error.alias("fault"))


def get_rejected_cells(cells: DataFrame) -> DataFrame:
    """Return invalid or superseded rows from :func:`with_validation_error`, with a ``reason``."""
    superseded = when(col("feed_id") < col("last_feed_id"), "superseded")
    joined = join_lookup(cells, find_duplicate_keys(cells), RUN_CELL_KEY, "left")
    return joined.withColumn("reason", coalesce("fault", superseded)).dropna(
        subset=["reason"]
    )


def count_cells(feed: DataFrame) -> int:
    """Count the delivered cells by distinct feed id."""
    blocks = feed.groupBy(id_block()).agg(id_mask().alias("cells"))
    return blocks.agg(id_count("cells")).first()[0] or 0


def load_row_counts(
    feed: DataFrame, min_rows: int = MIN_ROWS, full_load_rows: int = FULL_LOAD_ROWS
) -> DataFrame:
    """Count delivered rows, fetched cells, keys to be written and missing values per run.

    A run is flagged ``is_thin`` if its key count, relative to the dataset's largest earlier run, is
    below the ratio that the row count check requires: ``min_rows / full_load_rows``.
    """
    delivered_counts = (
        feed.groupBy(*RUN_KEY, id_block())
        .agg(count("*").alias("rows"), id_mask().alias("fetched_cells"))
        .groupBy(*RUN_KEY)
        .agg(F.sum("rows").alias("delivered_rows"), id_count("fetched_cells"))
    )
    key_counts = (
        feed.filter(has_codes())
        .groupBy(*RUN_CELL_KEY)
        .agg(max_by(parse_cell_value().isNull(), "feed_id").alias("is_missing"))
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("keyed_rows"),
            count_if("is_missing").alias("missing_values"),
        )
    )
    runs = sort_merge_join(delivered_counts, key_counts, RUN_KEY, "left").fillna(
        0, ["keyed_rows", "missing_values"]
    )
    run_window = Window.partitionBy("dataset_id").orderBy("run_at")
    expected_rows = F.max("keyed_rows").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_low_volume = col("keyed_rows") * full_load_rows < expected_rows * min_rows
    return runs.withColumns(
        {"expected_rows": expected_rows, "is_thin": is_low_volume.eqNullSafe(True)}
    )


def find_orphan_codes(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the codes in the feed that are missing from their dataset's code lists.

    The feed is aggregated to one row per code before it is joined with the catalog.
    """
    member_key = ("dataset_id", "dimension_id", "code")
    code_columns = [
        col(column).alias(dimension) for column, dimension in DIMENSIONS.items()
    ]
    used_codes = (
        feed.unpivot([*RUN_KEY, "feed_id"], code_columns, "dimension_id", "code")
        .filter(col("code").isNotNull())
        .groupBy(*member_key, id_block())
        .agg(
            id_mask().alias("cells"),
            F.min("run_at").alias("low"),
            F.max("run_at").alias("high"),
        )
        .groupBy(*member_key)
        .agg(
            id_count("cells"),
            F.min("low").alias("first_run_at"),
            F.max("high").alias("last_run_at"),
        )
    )
    return anti_join(used_codes, catalog.select(*member_key).distinct(), member_key)


def audit_time_codes(feed: DataFrame) -> DataFrame:
    """Report each time code, the date staging would derive and whether that date is misleading."""
    codes = (
        feed.filter(col("time_code").isNotNull())
        .groupBy("time_code", "dataset_id", id_block())
        .agg(id_mask().alias("cells"))
        .groupBy("time_code")
        .agg(id_count("cells"), count_distinct("dataset_id").alias("datasets"))
    )
    classification = (
        when(timecodes.is_monthly(), "monthly")
        .when(timecodes.staged_period().isNotNull(), "misleading")
        .otherwise("undated")
    )
    return codes.select(
        "time_code",
        timecodes.year_part().alias("year_part"),
        timecodes.month_part().alias("month_part"),
        timecodes.staged_period().alias("staged_period"),
        classification.alias("verdict"),
        "cells",
        "datasets",
    )


def suggest_code_repairs(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Suggest a catalog code for each orphan code that has exactly one match.

    Matching ignores case, surrounding spaces and leading zeros, which are the changes that a round
    trip through a spreadsheet introduces.
    """
    normalized_code = regexp_replace(upper(trim("code")), "^0+(?=.)", "").alias(
        "spelling"
    )
    unambiguous = (
        catalog.groupBy("dataset_id", "dimension_id", normalized_code)
        .agg(when(F.min("code") == F.max("code"), F.min("code")).alias("listed_code"))
        .dropna()
    )
    orphans = find_orphan_codes(feed, catalog).select("*", normalized_code)
    repairs = sort_merge_join(
        orphans, unambiguous, ["dataset_id", "dimension_id", "spelling"]
    )
    return repairs.select("dataset_id", "dimension_id", "code", "listed_code", "cells")


def detect_unit_changes(feed: DataFrame) -> DataFrame:
    """Return the runs in which a measure's most common unit differs from the previous run's.

    Loading such a run would mix old and new units. An empty unit is treated as null.
    """
    unit = nullif(col("unit"), lit("")).alias("unit")
    most_common_units = (
        feed.filter(col("tab_code").isNotNull())
        .groupBy(*RUN_KEY, "tab_code", unit, id_block())
        .agg(id_mask().alias("cells"))
        .groupBy(*RUN_KEY, "tab_code", "unit")
        .agg(id_count("cells"))
        .transform(last_per_key, [*RUN_KEY, "tab_code"], ["cells", "unit"])
    )
    run_window = Window.partitionBy("dataset_id", "tab_code").orderBy("run_at")
    compared = most_common_units.select(
        *RUN_KEY,
        "tab_code",
        lag("run_at").over(run_window).alias("previous_run_at"),
        lag("unit").over(run_window).alias("old_unit"),
        col("unit").alias("new_unit"),
        "cells",
    )
    unit_changed = ~col("old_unit").eqNullSafe(col("new_unit"))
    return compared.filter(col("previous_run_at").isNotNull() & unit_changed)
