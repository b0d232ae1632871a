"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from cubemill.functions.timecodes import utc_month
from cubemill.operators import series
from cubemill.operators.cells import has_codes
from cubemill.schemas import CELL_KEY, CODES

# A HyperLogLog sketch of 2^bits registers has a standard error of 1.04 / sqrt(2^bits).
_PER_DATASET_BITS = 14
_PER_MONTH_BITS = 16
_QUANTILE_ACCURACY = 1000


def profile_cubes(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series and cells per dataset (about 0.8% error)."""
    hashes = feed.filter(has_codes()).select(
        "dataset_id",
        xxhash64("tab_code", "area_code", "category_code").alias("series"),
        xxhash64(*CODES).alias("cell"),
    )
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(name, _PER_DATASET_BITS)).alias(
            f"{name}_estimate"
        )
        for name in ("series", "cell")
    )
    return hashes.groupBy("dataset_id").agg(
        count("*").alias("delivered_rows"), *estimates
    )


def build_monthly_sketches(feed: DataFrame) -> DataFrame:
    """Count rows and build an HLL sketch of the cell keys (at most 64 KiB) per run month."""
    return (
        feed.filter(has_codes())
        .groupBy(utc_month("run_at").alias("run_month"))
        .agg(
            count("*").alias("delivered_rows"),
            hll_sketch_agg(xxhash64(*CELL_KEY), _PER_MONTH_BITS).alias("sketch"),
        )
    )


def estimate_coverage_growth(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct cells from monthly sketches (about 0.4% error)."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("run_month"))
    return sketches.select(
        "run_month",
        "delivered_rows",
        hll_sketch_estimate("sketch").alias("month_cells"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_cells"),
    )


def estimate_change_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate p5, p50 and p95 of year-over-year inflation per month (0.1% rank error)."""
    quantiles = percentile_approx("rate", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    monthly_stats = (
        series.yearly_rates(series.get_non_null_index_rows(raw))
        .groupBy("month")
        .agg(count("*").alias("rates"), quantiles.alias("quantiles"))
    )
    columns = (
        col("quantiles")[i].alias(name) for i, name in enumerate(["p05", "p50", "p95"])
    )
    return monthly_stats.select(series.period_column(), "rates", *columns)
