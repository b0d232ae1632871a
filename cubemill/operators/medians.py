"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, spark_partition_id

from cubemill.cluster import truncate_lineage
from cubemill.operators.joins import sort_merge_join


def distributed_median(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the exact ``median`` of ``value_column`` per group. Values and keys must be non-null.

    Spark's built-in ``median`` holds a whole group in memory. This counts each distinct value and
    range-partitions the counts, so a large group spans many partitions. The partition totals
    identify which partitions contain the median, and only those are ranked.
    """
    value_counts = (
        df.groupBy(*keys, value_column).count().repartitionByRange(*keys, value_column)
    )
    partitioned_counts = truncate_lineage(
        value_counts.withColumn("slice", spark_partition_id())
    )

    group_window = Window.partitionBy(*keys)
    median_partitions = (
        partitioned_counts.groupBy(*keys, "slice")
        .agg(F.sum("count").alias("count"))
        .withColumn("total", F.sum("count").over(group_window))
        .withColumn(
            "before", F.sum("count").over(group_window.orderBy("slice")) - col("count")
        )
        .filter(_contains_median_rank())
        .drop("count")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "slice").orderBy(value_column)
    )
    return (
        sort_merge_join(partitioned_counts, median_partitions, [*keys, "slice"])
        .withColumn("before", col("before") + cumulative_count - col("count"))
        .filter(_contains_median_rank())
        .groupBy(*keys)
        .agg(avg(value_column).alias("median"))
    )


def _contains_median_rank() -> Column:
    """True if the ``count`` ranks after ``before`` include a median rank of ``total`` rows."""
    preceding_count = col("before")
    total = col("total")
    return (preceding_count * 2 <= total) & (
        (preceding_count + col("count")) * 2 >= total
    )
