"""Positional inverted index and phrase search, implemented in pure Spark SQL."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    bit_or,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from cubemill.cluster import truncate_lineage
from cubemill.functions.arrays import evaluate_once
from cubemill.llm.frames import attach, materialise
from cubemill.operators.joins import join_lookup

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def tokenize_words(text: Column) -> Column:
    """Split text into words and lowercase A-Z. Null text returns an empty array."""
    return transform(_split_raw_words(text), _fold_case)


def count_words(text: Column) -> Column:
    """Return the number of words that :func:`tokenize_words` produces."""
    return size(_split_raw_words(text)).cast("long")


def build_index(docs: DataFrame) -> DataFrame:
    """Materialise a posting (``term``, ``document``, ``position``) for every word in ``docs``.

    Terms are 64-bit hashes. The index is sharded by document: each partition of the corpus becomes
    a file sorted by term. This avoids a shuffle and spreads the posting lists of frequent terms
    across all files. The result can be saved to any location and reused for later searches.
    """
    words = docs.select(
        _document_id().alias("document"), posexplode(_split_raw_words(col("text")))
    )
    term = xxhash64(_fold_case(col("col"))).alias("term")
    postings = words.select(term, "document", col("pos").alias("position"))
    return materialise(postings.sortWithinPartitions("term"), "postings")


def find_phrases(
    docs: DataFrame,
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    probes: int = 2,
) -> tuple[DataFrame, Column]:
    """Return all rows of ``docs`` with a helper column, and an expression for each row's matches.

    ``phrases`` has distinct ``words`` arrays and may have other columns. A match is a struct of the
    ``phrase`` row and ``starts``, the zero-based positions of its first word. Every other word must
    be within ``slop`` positions of its expected position, so ``slop=0`` requires an exact match.

    The posting lists of each phrase's ``probes`` rarest terms are shifted by the terms' offsets and
    intersected. The remaining candidate positions are verified against the document's words, so
    neither hash collisions nor duplicate ids can cause false positives.
    """
    if slop < 0 or not 1 <= probes <= 30:
        raise ValueError("slop is at least 0, and probes lies from 1 to 30")
    keyed_phrases = truncate_lineage(
        phrases.filter(size("words") > 0).select(
            xxhash64("words").alias("phrase_id"),
            struct(*phrases.columns).alias("phrase"),
        )
    )
    positions = _intersect_postings(
        index,
        truncate_lineage(_select_rarest_terms(index, keyed_phrases, probes)),
        slop,
    )
    sorted_starts = sort_array(collect_list("start")).alias("starts")
    starts = positions.groupBy("document", "phrase_id").agg(sorted_starts)
    candidates = (
        join_lookup(starts, keyed_phrases, ["phrase_id"])
        .groupBy("document")
        .agg(collect_list(struct("phrase", "starts")).alias("all"))
    )
    joined, candidates_col = attach(docs, candidates, {"document": _document_id()})
    doc_candidates = col(candidates_col)["all"]
    matches = evaluate_once(
        tokenize_words(col("text")),
        lambda words: _verify_candidates(doc_candidates, words, slop),
    )
    return joined, when(doc_candidates.isNotNull(), matches).otherwise(array())


def find_phrase_matches(
    docs: DataFrame, index: DataFrame, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Return one row per :func:`find_phrases` match, with ``doc_id``, ``start`` and ``phrase``."""
    joined, matches = find_phrases(docs, index, phrases, slop)
    return joined.select("doc_id", inline(matches)).select(
        "doc_id", explode("starts").alias("start"), "phrase"
    )


def _split_raw_words(text: Column) -> Column:
    return array_remove(split(coalesce(text.cast("string"), lit("")), _SEPARATORS), "")


def _fold_case(word: Column) -> Column:
    """Lowercase A-Z only. For ASCII words, ``lower`` is equivalent and much faster."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == length(word), lower(word)).otherwise(translated)


def _document_id() -> Column:
    return coalesce(col("doc_id").cast("long"), xxhash64("text"))


def _select_rarest_terms(
    index: DataFrame, phrases: DataFrame, probes: int
) -> DataFrame:
    """Select each phrase's rarest terms, each with its phrase id, offset and own bit flag."""
    terms = phrases.select(
        "phrase_id", posexplode("phrase.words").alias("offset", "word")
    )
    terms = terms.withColumn("term", xxhash64("word"))
    vocabulary = truncate_lineage(terms.select("term").distinct())
    frequencies = (
        join_lookup(index.select("term"), vocabulary, ["term"]).groupBy("term").count()
    )
    sort_key = struct(zeroifnull("count").alias("frequency"), "offset", "term")
    return (
        join_lookup(terms, truncate_lineage(frequencies), ["term"], "left")
        .groupBy("phrase_id")
        .agg(F.slice(sort_array(collect_list(sort_key)), 1, probes).alias("rarest"))
        .filter("rarest[0].frequency > 0")
        .selectExpr(
            "phrase_id",
            "shiftleft(1, size(rarest)) - 1 AS all_bits",
            "posexplode(rarest)",
        )
        .selectExpr(
            "col.term",
            "phrase_id",
            "col.offset",
            "shiftleft(1, pos) AS bit",
            "all_bits",
        )
    )


def _intersect_postings(index: DataFrame, terms: DataFrame, slop: int) -> DataFrame:
    """Return the start positions in each document where all of a phrase's probe terms match."""
    start = col("position") - col("offset")
    return (
        join_lookup(index, terms, ["term"])
        .withColumn(
            "start", explode(sequence(start - slop, start + slop)) if slop else start
        )
        .filter("start >= 0")
        .groupBy("document", "phrase_id", "start", "all_bits")
        .agg(bit_or("bit").alias("bits"))
        .filter("bits = all_bits")
    )


def _verify_candidates(candidates: Column, words: Column, slop: int) -> Column:
    """Filter each candidate to its verified start positions and drop candidates with none."""

    def matches_at(phrase: Column, start: Column) -> Column:
        if not slop:
            return F.slice(words, start + 1, size(phrase)) == phrase

        def is_within_slop(word: Column, offset: Column) -> Column:
            positions = sequence(start + offset - slop, start + offset + slop)
            return exists(
                positions, lambda position: get(words, position).eqNullSafe(word)
            )

        return get(words, start).eqNullSafe(phrase[0]) & array_min(
            transform(phrase, is_within_slop)
        )

    def filter_starts(candidate: Column) -> Column:
        phrase = candidate["phrase"]
        starts = F.filter(
            candidate["starts"], lambda start: matches_at(phrase["words"], start)
        )
        return struct(phrase.alias("phrase"), starts.alias("starts"))

    return F.filter(
        transform(candidates, filter_starts), lambda match: size(match["starts"]) > 0
    )
