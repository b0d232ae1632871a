"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, struct, xxhash64

from cubemill.cluster import truncate_lineage, new_shared_path, register_pickle_by_value
from cubemill.llm.batches import MIB, byte_lengths, release_memory, slice_by_size
from cubemill.operators.joins import sort_merge_join

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, without requiring this library on the executors."""
    register_pickle_by_value()

    def process_batches(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_batches, schema)


def map_texts(
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = 8 * MIB,
) -> Column:
    """Compute one value per text by applying ``func`` to chunks of about ``limit`` bytes."""
    register_pickle_by_value()

    @arrow_udf(return_type)
    def process_texts(batch: pa.Array) -> pa.Array:
        chunks = slice_by_size(byte_lengths(batch), limit)
        values = pa.concat_arrays([func(batch[chunk]) for chunk in chunks])
        release_memory()
        return values

    return process_texts(coalesce(texts.cast("string"), lit("")))


def colocate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Make rows with the same ``key`` contiguous. The caller must bound the row count per key."""
    return df.repartition(key).sortWithinPartitions(key)


def materialise(df: DataFrame, label: str, apart_by: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, so it survives executor loss.

    Unlike a checkpoint, this supports column pruning, and partition pruning on ``apart_by``.
    """
    path = new_shared_path(df.sparkSession, label)
    writer = df.write.option("parquet.block.size", 16 * MIB)
    writer.parquet(path, partitionBy=apart_by, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_skewed(df: DataFrame, summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``summary_df`` with one row per key.

    Adaptive query execution only splits a skewed partition if the join has its own shuffles. The
    summary is materialised first so that the join does not reuse the shuffle from its aggregation.
    """
    return sort_merge_join(df, truncate_lineage(summary_df), keys)


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``keys``, independent of partitioning."""
    num_buckets = 1 << 40
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    return (
        df.filter(bucket < fraction * num_buckets)
        .orderBy(bucket, *keys)
        .limit(max_rows)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, expr: Column, build_columns: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add the columns returned by ``build_columns(expr)``, evaluating ``expr`` only once."""
    name = unique_column_name(df, "value")
    return (
        df.withColumn(name, expr).withColumns(dict(build_columns(col(name)))).drop(name)
    )


def attach(
    df: DataFrame, right_df: DataFrame, join_keys: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left join ``right_df`` as a struct column, and return the result and that column's name.

    ``join_keys`` maps each key column of ``right_df`` to the matching expression on ``df``. The
    struct is null for unmatched rows.
    """
    struct_name = unique_column_name(df, "findings")
    struct_df = right_df.select(struct(*right_df.columns).alias(struct_name))
    join_conditions = [col(struct_name)[key] == expr for key, expr in join_keys.items()]
    return df.join(struct_df.hint("merge"), join_conditions, "left"), struct_name


def document_key() -> dict[str, Column]:
    """Return the composite document key: the id, plus a text hash to disambiguate duplicate ids."""
    return {"doc_id": col("doc_id").cast("long"), "variant": F.hash("text")}
