"""Extract the common price factor of each major group with PCA."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, size, zip_with

from cubemill.cluster import register_pickle_by_value
from cubemill.functions.arrays import standardise, is_non_constant
from cubemill.functions.timecodes import month_start, monthly_code
from cubemill.learning.seasons import collect_histories
from cubemill.operators.series import get_non_null_index_rows, is_major_group


def compute_common_factors(raw_df: DataFrame, first: date, last: date) -> DataFrame:
    """Compute the first principal component of each major group's standardised monthly changes.

    Uses the changes from ``first`` (exclusive) to ``last`` (inclusive), and only series with no
    missing month in that range. Spark aggregates each group's month-by-month Gram matrix, so the
    eigendecomposition runs on a few hundred values regardless of the number of series.
    """
    first_month = first.year * 12 + first.month - 1
    num_months = last.year * 12 + last.month - 1 - first_month
    in_range = col("time_code").between(
        monthly_code(first.year, first.month), monthly_code(last.year, last.month)
    )
    values = col("history.value")
    changes = zip_with(
        F.slice(values, 2, num_months),
        F.slice(values, 1, num_months),
        lambda curr, prev: curr - prev,
    )
    vectors_df = (
        collect_histories(
            get_non_null_index_rows(raw_df.where(in_range & is_major_group()))
        )
        .where((size("history") == num_months + 1) & is_non_constant(changes))
        .select("category_code", standardise(changes).alias("vector"))
    )
    products = array(
        *(F.sum(col("entry") * col("vector")[i]) for i in range(num_months))
    )
    gram_df = (
        vectors_df.select("*", posexplode("vector").alias("place", "entry"))
        .groupBy("category_code", "place")
        .agg(count("*").alias("series_count"), products.alias("products"))
        .where(col("series_count") > 1)
    )
    register_pickle_by_value()
    factors_df = gram_df.groupBy("category_code").applyInPandas(
        _first_principal_component,
        "category_code string, place int, series_count bigint, "
        "factor_value double, explained_share double",
    )
    period = month_start(col("place") + first_month + 1).alias("period")
    return factors_df.select(
        "category_code", period, "factor_value", "series_count", "explained_share"
    )


def _first_principal_component(gram_pdf: pd.DataFrame) -> pd.DataFrame:
    sorted_pdf = gram_pdf.sort_values("place")
    eigenvalues, eigenvectors = np.linalg.eigh(np.stack(sorted_pdf["products"]))
    factor = eigenvectors[:, -1]
    max_abs_idx = np.abs(factor).round(9).argmax()
    return sorted_pdf.drop(columns="products").assign(
        factor_value=factor * np.sign(factor[max_abs_idx]),
        explained_share=eigenvalues[-1] / sorted_pdf["series_count"],
    )
