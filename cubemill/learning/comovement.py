"""Cluster cities by the correlation of their monthly price changes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
    when,
)

from cubemill.cluster import register_pickle_by_value
from cubemill.operators.series import (
    get_non_null_index_rows,
    is_city,
    with_monthly_change,
)
from cubemill.schemas import SERIES_KEY

_GROUP_KEYS = ("dataset_id", "category_code")


def find_comovement_groups(
    raw_df: DataFrame, min_correlation: float = 0.8, min_months: int = 24
) -> DataFrame:
    """Label each city series with its group's smallest area code and the group's size.

    Within a dataset and category, two cities share an edge if their monthly changes have a
    correlation of at least ``min_correlation`` over at least ``min_months`` overlapping months.
    Groups are the connected components of this graph.

    City pairs are never shuffled. The data grows with the number of datasets and categories, so
    Spark partitions by those; each is a small city-by-month matrix that a task processes in NumPy.
    """
    cities_df = (
        get_non_null_index_rows(raw_df).filter(is_city()).repartition(*_GROUP_KEYS)
    )
    change = struct("month", col("change").cast("double").alias("change"))
    grouped_df = (
        with_monthly_change(cities_df)
        .groupBy(*SERIES_KEY)
        .agg(collect_list(when(col("change").isNotNull(), change)).alias("changes"))
        .groupBy(*_GROUP_KEYS)
        .agg(sort_array(collect_list(struct("area_code", "changes"))).alias("cities"))
    )

    @arrow_udf("array<int>")
    def find_representatives(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            matrices = (
                _build_change_matrix(city_changes.values) for city_changes in batch
            )
            representatives = [
                find_group_representatives(matrix, min_correlation, min_months)
                for matrix in matrices
            ]
            yield pa.array(representatives, pa.list_(pa.int32()))

    register_pickle_by_value()
    members_df = grouped_df.select(
        *_GROUP_KEYS,
        col("cities.area_code").alias("codes"),
        posexplode(find_representatives("cities.changes")).alias("place", "leader"),
    )
    return members_df.select(
        "dataset_id",
        col("codes")[col("place")].alias("area_code"),
        "category_code",
        col("codes")[col("leader")].alias("group_code"),
        count("*")
        .over(Window.partitionBy(*_GROUP_KEYS, "leader"))
        .cast("int")
        .alias("group_size"),
    )


def find_group_representatives(
    changes: np.ndarray, min_correlation: float, min_months: int
) -> np.ndarray:
    """Return the smallest row index in each row's group. NaN marks a missing change."""
    representatives = np.arange(len(changes), dtype=np.int32)
    unvisited = np.flatnonzero(np.isfinite(changes).sum(axis=1) >= min_months)
    while len(unvisited) > 1:
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            city = frontier.pop()
            is_neighbour = (
                _correlations(changes[city], changes[unvisited], min_months)
                >= min_correlation
            )
            representatives[unvisited[is_neighbour]] = representatives[city]
            frontier.extend(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
    return representatives


def _correlations(
    city_changes: np.ndarray, other_changes: np.ndarray, min_months: int
) -> np.ndarray:
    """Compute Pearson's r between one city and each other city, rounded to nine decimals.

    The result is NaN if too few months overlap or either series is constant.
    """
    overlap = np.isfinite(city_changes) & np.isfinite(other_changes)
    num_months = overlap.sum(axis=1)

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        # Subtract the minimum first so that a constant series becomes exactly zero.
        row_min = np.where(overlap, values, np.inf).min(axis=1, keepdims=True)
        shifted = np.where(overlap, values - row_min, 0)
        return np.where(
            overlap, shifted - (shifted.sum(axis=1) / num_months)[:, None], 0
        )

    with np.errstate(divide="ignore", invalid="ignore"):
        x = subtract_mean(city_changes)
        y = subtract_mean(other_changes)
        r = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return np.where(num_months >= min_months, r.round(9), np.nan)


def _build_change_matrix(cities: pa.ListArray) -> np.ndarray:
    """Build a matrix with one row per city and one column per month observed in any city."""
    months, changes = (field.to_numpy() for field in cities.flatten().flatten())
    unique_months, col_indices = np.unique(months, return_inverse=True)
    matrix = np.full((len(cities), len(unique_months)), np.nan)
    matrix[np.repeat(np.arange(len(cities)), np.diff(cities.offsets)), col_indices] = (
        changes
    )
    return matrix
