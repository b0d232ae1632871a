"""Category hierarchy models: ancestor paths, the closure table and leaf index rollups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    explode,
    posexplode,
    size,
)

from cubemill.cluster import truncate_lineage
from cubemill.models.baskets import get_positive_weights, weighted_mean
from cubemill.operators.joins import sort_merge_join, join_lookup, anti_join
from cubemill.operators.series import get_non_null_index_rows, period_column
from cubemill.schemas import DIMENSIONS, SERIES_KEY

_CATEGORY_KEY = ("dataset_id", "category_code")


def build_ancestor_paths(catalog: DataFrame) -> DataFrame:
    """Build each category's ``path``: the category, then its distinct ancestors, nearest first.

    ``has_root`` is false if the path reaches a cycle. Paths are built by pointer doubling: each
    iteration appends the next ancestor's path, so a tree of depth d takes log2(d) joins, and no
    task has to hold an entire tree.
    """
    paths = truncate_lineage(
        _get_distinct_categories(catalog).select(
            *_CATEGORY_KEY,
            array("category_code").alias("path"),
            col("parent_code").alias("above"),
        )
    )
    while not paths.filter(_can_extend_path()).isEmpty():
        paths = truncate_lineage(_extend_paths(paths))
    return paths.select(*_CATEGORY_KEY, "path", col("above").isNull().alias("has_root"))


def build_category_closure(catalog: DataFrame) -> DataFrame:
    """Build a closure table of category-ancestor pairs and distances, including self-pairs."""
    pairs = build_ancestor_paths(catalog).select(
        "*", posexplode("path").alias("distance", "ancestor_code")
    )
    is_root = col("has_root") & (col("distance") == size("path") - 1)
    return pairs.select(
        *_CATEGORY_KEY, "ancestor_code", "distance", is_root.alias("is_root")
    )


def roll_up(raw: DataFrame, catalog: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each non-leaf category's weighted mean of its leaves and join the published index."""
    parents = _get_distinct_categories(catalog).select(
        "dataset_id", col("parent_code").alias("category_code")
    )
    leaves = anti_join(
        build_ancestor_paths(catalog), parents.distinct(), _CATEGORY_KEY
    ).select(*_CATEGORY_KEY, F.slice("path", 2, size("path")).alias("ancestors"))
    weighted_leaves = truncate_lineage(
        sort_merge_join(
            get_positive_weights(weights),
            leaves.filter(size("ancestors") > 0),
            _CATEGORY_KEY,
        )
    )
    cells = get_non_null_index_rows(raw)
    rollups = (
        join_lookup(cells, weighted_leaves, SERIES_KEY, salt=False)
        .withColumn("category_code", explode("ancestors"))
        .groupBy(*SERIES_KEY, "month")
        .agg(
            count("*").cast("int").alias("leaf_count"),
            F.sum("weight").alias("weight_sum"),
            weighted_mean().alias("rolled_index"),
        )
    )
    return sort_merge_join(rollups, cells, [*SERIES_KEY, "month"], "left").select(
        *SERIES_KEY,
        period_column(),
        "leaf_count",
        "weight_sum",
        "rolled_index",
        col("value").alias("published_value"),
    )


def _get_distinct_categories(catalog: DataFrame) -> DataFrame:
    categories = catalog.filter(col("dimension_id") == DIMENSIONS["category_code"])
    category_code = col("code").alias("category_code")
    return categories.select("dataset_id", category_code, "parent_code").distinct()


def _can_extend_path() -> Column:
    return col("above").isNotNull() & ~array_contains("path", col("above"))


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each incomplete path, terminating it if its next ancestor is not in the catalog.

    Shared ancestors can skew the join key. Both sides come directly from a shuffle and nothing
    downstream relies on that partitioning, so adaptive query execution splits skewed partitions.
    """
    ancestor_paths = paths.select(
        "dataset_id",
        col("category_code").alias("above"),
        col("path").alias("upper_path"),
        col("above").alias("upper_above"),
    )
    extended = sort_merge_join(
        paths.filter(_can_extend_path()),
        ancestor_paths,
        ["dataset_id", "above"],
        "left",
    ).select(
        *_CATEGORY_KEY,
        array_union("path", coalesce("upper_path", array())).alias("path"),
        col("upper_above").alias("above"),
    )
    return paths.filter(~_can_extend_path()).unionByName(extended).hint("rebalance")
