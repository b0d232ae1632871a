"""Benchmark decontamination of training documents using a positional index, in pure Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from cubemill.functions.arrays import evaluate_once
from cubemill.llm.frames import with_derived_columns
from cubemill.llm.postings import build_index, count_words, find_phrases, tokenize_words


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int = 13) -> DataFrame:
    """Return each distinct n-gram (``words``) in the benchmark with its ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item with fewer than ``ngram_size``
    words produces a single shorter n-gram, and an item with no words produces none.
    """
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    return (
        benchmark.select("item_id", tokenize_words(col("text")).alias("words"))
        .withColumn("start", explode(when(size("words") > 0, starts)))
        .groupBy(F.slice("words", col("start"), ngram_size).alias("words"))
        .agg(collect_set("item_id").alias("item_ids"))
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_hit_percent: float = 5,
    slop: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and ``contaminated`` columns.

    A word is a hit if it is covered by a match of an n-gram from :func:`build_benchmark_ngrams`. A
    document is contaminated if it has at least one hit and hits make up at least
    ``min_hit_percent`` of its words. ``slop`` allows approximate matches; see
    :func:`cubemill.llm.postings.find_phrases`. Pass a prebuilt ``index`` of ``docs`` to reuse it
    across benchmarks.

    Null and empty texts have no words. Items with a null id produce hits but are omitted from
    ``item_ids``. Each row is evaluated on its own text, even if its id is null or duplicated.
    """

    def build_metrics(matches: Column) -> dict[str, Column]:
        item_ids = flatten(
            transform(matches, lambda match: match["phrase"]["item_ids"])
        )
        return {
            "n_words": count_words(col("text")),
            "n_hit": _count_hits(matches),
            "item_ids": sort_array(array_distinct(item_ids)),
        }

    joined_df, matches = _find_benchmark_matches(
        docs, benchmark, ngram_size, slop, index
    )
    metrics_df = with_derived_columns(joined_df, matches, build_metrics).drop(
        joined_df.columns[-1]
    )
    is_contaminated = _is_contaminated(col("n_hit"), col("n_words"), min_hit_percent)
    return metrics_df.withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_hit_percent: float = 5,
    slop: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows that :func:`measure_contamination` would flag, preserving the input columns."""
    joined_df, matches = _find_benchmark_matches(
        docs, benchmark, ngram_size, slop, index
    )
    is_contaminated = evaluate_once(
        _count_hits(matches),
        lambda hit_count: _is_contaminated(
            hit_count, count_words(col("text")), min_hit_percent
        ),
    )
    return joined_df.filter(~is_contaminated).drop(joined_df.columns[-1])


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    slop: int,
    index: DataFrame | None,
) -> tuple[DataFrame, Column]:
    ngrams = build_benchmark_ngrams(benchmark, ngram_size)
    return find_phrases(
        docs, build_index(docs) if index is None else index, ngrams, slop
    )


def _count_hits(matches: Column) -> Column:
    def get_positions(match: Column) -> Column:
        end_offset = size(match["phrase"]["words"]) - 1
        return flatten(
            transform(match["starts"], lambda i: sequence(i, i + end_offset))
        )

    return size(array_distinct(flatten(transform(matches, get_positions)))).cast("long")


def _is_contaminated(
    hit_count: Column, word_count: Column, min_hit_percent: float
) -> Column:
    return (hit_count > 0) & (100 * hit_count >= min_hit_percent * word_count)
