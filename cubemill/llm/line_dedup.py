"""Deduplication of repeated spans of consecutive lines, in pure Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cubemill.functions.arrays import evaluate_once
from cubemill.llm.frames import attach, document_key, join_skewed

# Use two 64-bit hashes, since a single hash would have collisions on a large corpus.
_WINDOW_HASH_COLUMNS = ["hash_0", "hash_1"]


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove duplicate line spans from ``text`` and add ``n_lines`` and ``n_lines_removed``.

    Lines are split on line feeds and compared exactly. A line is removed if it is in a window of
    ``window_size`` lines that also occurs earlier, either in a smaller ``doc_id`` or earlier in the
    same text. Windows overlap and are computed on the original text. Blank windows are ignored.

    Null and empty texts have no lines and are left unchanged. Rows with a null id also keep their
    text. Duplicate rows count as one document and get the same result; different texts that share
    an id are ordered by hash.

    Windows are shuffled as hashes, and their counts are partially aggregated before the shuffle.
    Texts are shuffled once.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    windows_df = _hash_windows(docs, window_size)
    position = struct("doc_id", "variant", "line")
    duplicates_df = (
        windows_df.groupBy(*_WINDOW_HASH_COLUMNS)
        .agg(F.min(position).alias("first_place"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    line_indices = sequence("line", col("line") + window_size - 1)
    removals_df = (
        join_skewed(windows_df, duplicates_df, _WINDOW_HASH_COLUMNS)
        .filter(position > col("first_place"))
        .groupBy("doc_id", "variant")
        .agg(array_distinct(flatten(collect_set(line_indices))).alias("lines"))
    )

    joined_df, removals_col = attach(docs, removals_df, document_key())
    drop_indices = col(removals_col)["lines"]
    deduplicated_text = evaluate_once(
        _split_lines(), lambda lines: _drop_lines(lines, drop_indices)
    )
    output_columns = {
        "text": when(drop_indices.isNull(), col("text")).otherwise(deduplicated_text),
        "n_lines": when(col("text") != "", array_size(_split_lines()))
        .otherwise(0)
        .cast("long"),
        "n_lines_removed": zeroifnull(array_size(drop_indices)).cast("long"),
    }
    return joined_df.withColumns(output_columns).drop(removals_col)


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the document key, start line and hashes of each non-blank sliding window."""
    key_columns = [expr.alias(name) for name, expr in document_key().items()]
    starts = sequence(lit(0), size("lines") - window_size)
    window_text = array_join(F.slice("lines", col("line") + 1, window_size), "\n")
    hashes = [
        xxhash64(lit(name), "window").alias(name) for name in _WINDOW_HASH_COLUMNS
    ]
    return (
        docs.filter(col("doc_id").isNotNull())
        .select(*key_columns, _split_lines().alias("lines"))
        .withColumn("line", explode(when(size("lines") >= window_size, starts)))
        .withColumn("window", window_text)
        .filter(btrim("window", lit(" \t\r\n")) != "")
        .select("doc_id", "variant", "line", *hashes)
    )


def _drop_lines(lines: Column, drop_indices: Column) -> Column:
    keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
    return array_join(transform(keep_indices, lambda i: lines[i]), "\n")
