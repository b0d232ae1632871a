"""Join helpers that choose an explicit strategy for large tables.

Cubes compress to a few bytes per row, so Spark's estimate from file sizes would broadcast tables of
millions of rows. These joins never rely on that estimate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, StringType, StructField

BROADCAST_LIMIT = "spark.cubemill.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_FIELD_BYTES = 16
_SALT_BUCKETS = 16


def sort_merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two large tables on evenly distributed join keys."""
    return left.join(right.hint("merge"), list(keys), how)


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``. Both tables may be large.

    This uses an outer join because Spark would push an anti join below an aggregate that produced
    ``left``, and so shuffle all the unaggregated rows.
    """
    right_keys = right.select(*keys, lit(True).alias("is_matched"))
    joined = sort_merge_join(left, right_keys, keys, "left")
    return joined.filter(col("is_matched").isNull()).select(*left.columns)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt: bool = True,
) -> DataFrame:
    """Join ``df`` with a much smaller ``lookup``, such as one row per dataset or run.

    The lookup is broadcast only if it passes :func:`fits_broadcast`. Otherwise both sides are
    salted and shuffled, since the join keys may be skewed; pass ``salt=False`` for keys that
    cannot be. A salted join shares no partitioning with adjacent stages, which leaves adaptive
    query execution free to split any remaining skewed partitions.

    Filter ``df`` beforehand, since salting blocks predicate pushdown. The lookup is evaluated
    twice, so truncate its lineage if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    if not salt:
        return sort_merge_join(df, lookup, keys, how)
    # Unlike a hash, the partition id spreads exact duplicates; unlike rand(), it is retry-safe.
    salted = df.withColumn("salt", spark_partition_id() % _SALT_BUCKETS)
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    return sort_merge_join(salted, replicated_lookup, [*keys, "salt"], how).drop("salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Check the size of ``df`` against ``spark.cubemill.broadcastBytes``, evaluating it once."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_BYTES))
    )
    if max_bytes <= 0:
        return False
    estimated_bytes = df.agg(F.sum(sum(map(_estimate_bytes, df.schema)))).first()[0]
    return (estimated_bytes or 0) <= max_bytes


def _estimate_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return zeroifnull(octet_length(field.name)) + _FIELD_BYTES
    if isinstance(field.dataType, AtomicType):
        return lit(_FIELD_BYTES)
    return zeroifnull(octet_length(to_json(field.name))) * 2 + _FIELD_BYTES
