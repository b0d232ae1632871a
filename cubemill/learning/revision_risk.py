"""Predict from past releases which index values will be revised in the next release."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    months_between,
)

from cubemill.cluster import truncate_lineage
from cubemill.functions.timecodes import month_start, utc_month
from cubemill.operators.revisions import index_releases
from cubemill.schemas import SERIES_KEY

# Features available at release time.
FEATURE_COLUMNS = ("age_months", "is_missing", "just_changed")
_MAX_AGE_MONTHS = 13
_PRIOR_RELEASES = 0.5


def build_release_pairs(feed_df: DataFrame) -> DataFrame:
    """Return one row per release of an index cell that has a next release, at ``next_run_at``.

    The label ``changed`` is true if the next release differs. The :data:`FEATURE_COLUMNS` are
    derived only from the current and previous releases.
    """
    release_window = Window.partitionBy(*SERIES_KEY, "month").orderBy("run_at")
    value = col("value")
    period = month_start(col("month"))
    age = months_between(utc_month("run_at"), period).cast("int")
    has_previous = lag("run_at").over(release_window).isNotNull()
    pairs_df = index_releases(feed_df).select(
        *SERIES_KEY,
        period.alias("period"),
        "run_at",
        lead("run_at").over(release_window).alias("next_run_at"),
        (~value.eqNullSafe(lead("value").over(release_window))).alias("changed"),
        greatest(least(age, lit(_MAX_AGE_MONTHS)), lit(0)).alias("age_months"),
        value.isNull().alias("is_missing"),
        (has_previous & ~value.eqNullSafe(lag("value").over(release_window))).alias(
            "just_changed"
        ),
    )
    return pairs_df.filter(col("next_run_at").isNotNull())


def train(pairs_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on ``pairs_df`` and save it to a new ``model_path``.

    The features have low cardinality, so the pairs are aggregated in one pass and the fit iterates
    over weighted counts. A pseudocount of 0.5 per class is added as a prior, so training succeeds
    even if the history is empty or has no revisions.
    """
    counts_df = pairs_df.groupBy(*FEATURE_COLUMNS, "changed").agg(
        count("*").cast("double").alias("weight")
    )
    prior_df = pairs_df.sparkSession.range(2).select(
        lit(_MAX_AGE_MONTHS),
        lit(False),
        lit(False),
        col("id") == 1,
        lit(_PRIOR_RELEASES),
    )
    train_df = truncate_lineage(counts_df.union(prior_df).hint("rebalance")).select(
        _build_features(), col("changed").cast("double").alias("label"), "weight"
    )
    LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(
        train_df
    ).save(model_path)


def score(pairs_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk``, the probability of a revision. Requires the :data:`FEATURE_COLUMNS`."""
    model = LogisticRegressionModel.load(model_path)
    scored_df = model.transform(pairs_df.select("*", _build_features()))
    return scored_df.select(
        *pairs_df.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def _build_features() -> Column:
    """Build a vector of age thresholds, their interactions with ``is_missing``, and both flags."""
    is_missing = col("is_missing")
    age_flags = [col("age_months") <= age for age in range(_MAX_AGE_MONTHS)]
    flags = [
        *age_flags,
        *(flag & is_missing for flag in age_flags),
        is_missing,
        col("just_changed"),
    ]
    return array_to_vector(array(*flags).cast("array<double>")).alias("features")
