"""Data quality audits of the stored raw table."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lead,
    lit,
    map_from_entries,
    max_by,
    row_number,
    size,
    struct,
    transform,
    when,
)

from cubemill.cluster import truncate_lineage
from cubemill.functions.arrays import array_median, array_sum
from cubemill.functions.numbers import percent_change
from cubemill.functions.timecodes import (
    is_monthly,
    month_number,
    month_span,
    month_start,
    period,
    utc_month,
)
from cubemill.operators import series
from cubemill.operators.cells import parse_cell_value, is_test_row
from cubemill.operators.joins import join_lookup
from cubemill.schemas import CELL_KEY, DIFFERENCE_TYPE, SERIES_KEY
from cubemill.scope import INDEX_MEASURE, MONTHLY_CHANGE_MEASURE, YEARLY_CHANGE_MEASURE


def missing_values(raw: DataFrame) -> DataFrame:
    """Return the count and share of missing values per dataset and missing-value marker."""
    is_missing = col("value").isNull()
    marker = when(is_missing, col("value_raw"))
    counts = truncate_lineage(
        raw.filter(~is_test_row())
        .groupBy("dataset_id", is_missing.alias("is_missing"), marker.alias("marker"))
        .count()
    )
    totals = counts.groupBy("dataset_id").agg(F.sum("count").alias("total"))
    marker_counts = join_lookup(counts.filter("is_missing"), totals, ["dataset_id"])
    return marker_counts.select(
        "dataset_id",
        "marker",
        col("count").alias("missing_cells"),
        (col("count") / col("total")).alias("missing_share"),
    )


def audit_load_freshness(raw: DataFrame) -> DataFrame:
    """Report the last load, latest non-null period and overdue status per dataset and measure.

    A measure is overdue if anything else in the table was loaded in a later calendar month.
    """
    non_test_rows = raw.filter(~is_test_row())
    observed_period = when(col("value").isNotNull(), period())
    load_stats = non_test_rows.groupBy("dataset_id", "tab_code", "loaded_at").agg(
        count("*").alias("rows"), F.max(observed_period).alias("period")
    )
    measure_stats = load_stats.groupBy("dataset_id", "tab_code").agg(
        F.sum("rows").alias("row_count"),
        F.max("loaded_at").alias("last_loaded_at"),
        max_by("rows", "loaded_at").alias("refreshed_rows"),
        F.max("period").alias("newest_period"),
    )
    latest_month = non_test_rows.agg(utc_month(F.max("loaded_at"))).scalar()
    return measure_stats.withColumn(
        "is_overdue", utc_month("last_loaded_at") < latest_month
    )


def find_value_text_mismatches(raw: DataFrame) -> DataFrame:
    """Return cells whose stored value differs from the value parsed from the publisher's text."""
    value = col("value")
    parsed = col("parsed_value")
    finding = (
        when(value.isNull(), "lost")
        .when(parsed.isNull(), "unbacked")
        .otherwise("differs")
    )
    cells = raw.select(
        *CELL_KEY, "value", "value_raw", parse_cell_value().alias("parsed_value")
    )
    return cells.filter(~value.eqNullSafe(parsed)).withColumn("finding", finding)


def cube_gaps(raw: DataFrame) -> DataFrame:
    """Return each dataset's combinations of area, category and month that have no value.

    The full cube is never materialized. Category is the only dimension that grows, so rows are
    grouped by category and each group is diffed against the dataset's small arrays of areas and
    months.
    """
    rows = series.get_index_rows(raw)
    dimensions = rows.groupBy("dataset_id").agg(
        collect_set("area_code").alias("areas"), collect_set("month").alias("months")
    )
    is_blank = col("value").isNull()
    month_coverage = struct(
        collect_list(when(~is_blank, col("month"))).alias("filled"),
        collect_list(when(is_blank, col("month"))).alias("blank"),
    )
    categories = (
        rows.groupBy(*SERIES_KEY)
        .agg(month_coverage.alias("held"))
        .groupBy("dataset_id", "category_code")
        .agg(
            map_from_entries(collect_list(struct("area_code", "held"))).alias("by_area")
        )
    )
    with_dimensions = join_lookup(
        categories, truncate_lineage(dimensions), ["dataset_id"]
    )
    expected = with_dimensions.withColumn("area_code", explode("areas")).select(
        *SERIES_KEY, "months", col("by_area")[col("area_code")].alias("held")
    )
    missing_months = array_except("months", coalesce("held.filled", array()))
    gap_kind = when(array_contains("held.blank", col("month")), "blank").otherwise(
        "absent"
    )
    gaps = expected.withColumn("month", explode(missing_months))
    return gaps.select(*SERIES_KEY, series.period_column(), gap_kind.alias("gap_kind"))


def reconcile_published_rates(raw: DataFrame, tolerance: float = 0.15) -> DataFrame:
    """Compare published monthly and yearly rates with rates computed from the stored index."""
    measure = col("tab_code")
    is_relevant = (
        measure.isin(INDEX_MEASURE, MONTHLY_CHANGE_MEASURE, YEARLY_CHANGE_MEASURE)
        & col("value").isNotNull()
    )
    cells = raw.filter(is_relevant & is_monthly()).select(
        *CELL_KEY,
        "value",
        month_number().alias("month"),
        when(measure == INDEX_MEASURE, col("value")).alias("index"),
    )
    current, prev_month, prev_year = (
        series.lag_months(lag, "index") for lag in (0, 1, 12)
    )
    base = when(measure == MONTHLY_CHANGE_MEASURE, prev_month).otherwise(prev_year)
    rates = cells.withColumns({"current": current, "base": base}).select(
        *CELL_KEY,
        col("value").alias("published_pct"),
        percent_change(col("current"), col("base")).alias("computed_pct"),
    )
    status = _reconciliation_status(
        col("computed_pct"), col("published_pct"), tolerance
    )
    return rates.filter(measure != INDEX_MEASURE).select("*", status)


def jump_outliers(
    raw: DataFrame,
    threshold: int = 10,
    min_mad: Decimal = Decimal("0.1"),
    min_changes: int = 12,
) -> DataFrame:
    """Return monthly changes more than ``threshold`` MADs from their series' median change.

    The median absolute deviation (MAD) is floored at ``min_mad``. All arithmetic is
    decimal, so a change exactly on the limit is never flagged.
    """
    changes = series.with_monthly_change(series.get_non_null_index_rows(raw)).dropna(
        subset=["change"]
    )
    median_change = col("usual_change")
    deviations = transform(
        "changes.change", lambda change: F.abs(change - median_change)
    )
    limit = greatest("spread", lit(min_mad)) * threshold
    outlier_changes = F.filter(
        "changes", lambda x: F.abs(x["change"] - median_change) > limit
    )
    outliers = (
        changes.groupBy(*SERIES_KEY)
        .agg(collect_list(struct("month", "change")).alias("changes"))
        .filter(size("changes") >= min_changes)
        .withColumn("usual_change", array_median(col("changes.change")))
        .withColumn("spread", array_median(deviations))
        .select("*", inline(outlier_changes))
    )
    return outliers.select(
        *SERIES_KEY,
        series.period_column(),
        col("change").cast(DIFFERENCE_TYPE).alias("change_points"),
        median_change.cast("double"),
        col("spread").cast("double"),
    )


def find_stale_periods(raw: DataFrame, min_figures: int = 12) -> DataFrame:
    """Find streaks where a series repeats one value for at least ``min_figures`` observations.

    These often mean that a price is no longer collected. A missing month does not end a streak.
    """
    value = col("value")
    window = series.series_window()
    # Keep only the first and last row of each streak, so no task holds a group per streak.
    boundaries = (
        series.get_non_null_index_rows(raw)
        .withColumns(
            {
                "place": row_number().over(window),
                "starts": ~value.eqNullSafe(F.lag(value).over(window)),
                "ends": ~value.eqNullSafe(lead(value).over(window)),
            }
        )
        .filter(col("starts") | col("ends"))
    )

    def get_start(column: str) -> Column:
        return when(col("starts"), col(column)).otherwise(F.lag(column).over(window))

    streaks = boundaries.withColumns(
        {
            "first_month": get_start("month"),
            "figures": col("place") - get_start("place") + 1,
        }
    )
    return streaks.filter(col("ends") & (col("figures") >= min_figures)).select(
        *SERIES_KEY,
        month_start(col("first_month")).alias("first_period"),
        month_start(col("month")).alias("last_period"),
        "figures",
        value.alias("index_value"),
    )


def reconcile_period_means(raw: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Compare published annual, fiscal-year and quarterly indexes with the mean of their months.

    A period is checked only if all its months have a value. The tolerance allows for both sides
    being rounded to one decimal place.
    """
    cells = raw.filter((col("tab_code") == INDEX_MEASURE) & col("value").isNotNull())
    observation = struct(month_number().alias("month"), "value")
    published = struct("time_code", col("value").alias("published_value"))
    periods = (
        cells.withColumn("is_monthly", is_monthly())
        .groupBy(*SERIES_KEY)
        .agg(
            collect_list(when(col("is_monthly"), observation)).alias("months"),
            collect_list(when(~col("is_monthly"), published)).alias("periods"),
        )
        .select(*SERIES_KEY, "months", inline("periods"))
        .withColumn("span", month_span())
        .dropna(subset=["span"])
    )
    first = col("span.first")
    last = col("span.last")
    period_values = F.filter("months", lambda x: x["month"].between(first, last))[
        "value"
    ]
    month_count = last - first + 1
    mean = when(size("inside") == month_count, array_sum(col("inside")) / month_count)
    return periods.withColumn("inside", period_values).select(
        *SERIES_KEY,
        "time_code",
        "published_value",
        mean.alias("monthly_mean"),
        _reconciliation_status(mean, col("published_value"), tolerance),
    )


def _reconciliation_status(
    computed: Column, published: Column, tolerance: float
) -> Column:
    difference = F.round(F.abs(computed - published), 9)
    status = when(difference <= tolerance, "match").when(
        difference > tolerance, "mismatch"
    )
    return status.otherwise("unchecked").alias("verdict")
