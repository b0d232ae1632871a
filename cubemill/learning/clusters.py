"""Cluster price series by seasonal profile."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    avg,
    col,
    count,
    inline,
    lit,
    size,
    struct,
    when,
)

from cubemill.cluster import truncate_lineage
from cubemill.functions.arrays import evaluate_once, standardise, is_non_constant
from cubemill.learning.seasons import collect_histories, median_steps
from cubemill.operators.series import get_non_null_index_rows
from cubemill.schemas import SERIES_KEY

# A centroid has converged once it moves less than this distance. Profiles have unit norm.
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SeasonalClusters:
    """Each series' ``cluster_id`` and ``peak_month``, and each cluster's ``mean_profile``."""

    series: DataFrame
    mean_profiles: DataFrame


def seasonal_profiles(raw_df: DataFrame) -> DataFrame:
    """Return each series' ``peak_month`` and ``profile`` of 12 standardised median monthly changes.

    Series with a missing median change or a constant profile are excluded.
    """

    def build_profile(steps: Column) -> Column:
        peak_month = array_position(steps, array_max(steps)).cast("int")
        is_valid = (size(array_compact(steps)) == 12) & is_non_constant(steps)
        profile_struct = struct(
            peak_month.alias("peak_month"), standardise(steps).alias("profile")
        )
        return when(is_valid, array(profile_struct))

    profiles = evaluate_once(median_steps(col("history")), build_profile)
    return collect_histories(get_non_null_index_rows(raw_df)).select(
        *SERIES_KEY, inline(profiles)
    )


def cluster_seasonal_profiles(
    raw_df: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> SeasonalClusters:
    """Cluster the seasonal profiles with distributed k-means.

    A single initialisation can converge to a local optimum that merges two clusters and splits a
    third, so the lowest-cost model of ``n_init`` runs is used.
    """
    profiles_df = truncate_lineage(seasonal_profiles(raw_df))
    if profiles_df.agg(F.min("profile") < F.max("profile")).first()[0]:
        features_df = profiles_df.withColumn(
            "features", array_to_vector(col("profile"))
        )
        models = (
            KMeans(
                k=n_clusters,
                seed=seed,
                tol=_CONVERGENCE_TOLERANCE,
                predictionCol="cluster_id",
            ).fit(features_df)
            for seed in range(n_init)
        )
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features_df)
    else:
        clustered_df = profiles_df.withColumn("cluster_id", lit(0))
    mean_profile = array(*(avg(col("profile")[month]) for month in range(12)))
    return SeasonalClusters(
        series=clustered_df.select(*SERIES_KEY, "peak_month", "cluster_id"),
        mean_profiles=clustered_df.groupBy("cluster_id").agg(
            count("*").alias("series_count"), mean_profile.alias("mean_profile")
        ),
    )
