"""Sketch-based estimates and statistical models evaluated on held-out data."""

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cubemill.cluster import truncate_lineage
from cubemill.learning import (
    breaks,
    clusters,
    comovement,
    factors,
    imputation,
    revision_risk,
)
from cubemill.learning.accuracy import compute_held_out_error
from cubemill.learning.forecast import forecast
from cubemill.operators import sketches
from cubemill.schemas import SERIES_KEY
from cubemill.sources.inputs import read_input
from cubemill.warehouse import Warehouse

log = logging.getLogger(__name__)


def approx_cube_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series and cells in each dataset's feed."""
    return sketches.profile_cubes(read_input(spark, data_dir, "cell_feed"))


def approx_coverage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cells loaded per month and cumulatively, using stored sketches."""
    monthly_sketches = sketches.build_monthly_sketches(
        read_input(spark, data_dir, "cell_feed")
    )
    stored = Warehouse.scratch(spark).publish_table(
        "marts.coverage_sketches", monthly_sketches
    )
    return sketches.estimate_coverage_growth(stored)


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of year-over-year inflation across all series."""
    return sketches.estimate_change_quantiles(read_input(spark, data_dir, "raw_cells"))


def index_forecast(
    spark: SparkSession, data_dir: str, origin: date = date(2025, 8, 1)
) -> DataFrame:
    """Forecast each series for the six months after ``origin``, and log the error."""
    forecasts = truncate_lineage(
        forecast(read_input(spark, data_dir, "raw_cells"), origin)
    )
    error = compute_held_out_error(forecasts, "forecast_value", "last_value")
    log.info("against the last value: %s", error)
    return forecasts


def missing_cell_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed and held-out values, and log the error on the held-out set."""
    raw = read_input(spark, data_dir, "raw_cells")
    imputed = truncate_lineage(imputation.impute(raw, hide=imputation.held_out()))
    error = compute_held_out_error(imputed, "imputed_value", "previous_value")
    log.info("against the previous value: %s", error)
    return imputed


def seasonal_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the series into four seasonal clusters and store each cluster's mean profile."""
    clustering = clusters.cluster_seasonal_profiles(
        read_input(spark, data_dir, "raw_cells")
    )
    Warehouse.scratch(spark).publish_table(
        "marts.seasonal_profiles", clustering.mean_profiles
    )
    return clustering.series


def revision_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 8, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Train a revision risk model on releases before ``cutoff`` and score the remaining ones."""
    pairs = truncate_lineage(
        revision_risk.build_release_pairs(read_input(spark, data_dir, "cell_feed"))
    )
    is_train = col("next_run_at") < lit(cutoff)
    model_path = Warehouse.scratch(spark).folder("marts.revision_risk_model")
    revision_risk.train(pairs.filter(is_train), model_path)
    scored = revision_risk.score(pairs.filter(~is_train), model_path)
    return scored.select(*SERIES_KEY, "period", "run_at", "changed", "risk")


def common_inflation_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the common factor of each major group's monthly changes for 2024 and 2025."""
    raw = read_input(spark, data_dir, "raw_cells")
    return factors.compute_common_factors(
        raw, first=date(2023, 12, 1), last=date(2025, 12, 1)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities whose prices for a category move together, directly or transitively."""
    return comovement.find_comovement_groups(read_input(spark, data_dir, "raw_cells"))


def structural_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structural breaks in each series' level or trend, such as after a tax change."""
    return breaks.structural_breaks(read_input(spark, data_dir, "raw_cells"))
