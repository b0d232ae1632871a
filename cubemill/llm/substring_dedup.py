"""Exact substring deduplication using sharded suffix arrays.

A *window* is a substring of the minimum length that counts as a duplicate. Spark partitions the
corpus into shards that colocate equal windows, and each shard's suffix array finds every
occurrence after the first:

1. Windows are keyed by their anchor (see :mod:`cubemill.llm.anchors`). Those whose anchor occurs
   only once in the corpus cannot be duplicates and are filtered out.
2. Each anchor gets a shard key (``home``): one page of one of the documents that contain it.
   Adjacent anchors usually share a key, so a copied passage is shuffled to one shard intact.
3. Each shard's suffix array is built by induced sorting, and its longest common prefix (LCP) array
   gives the runs of equal windows.
4. A *hot* anchor (``is_crowded``) would skew its shard, so it is split across as many shard keys as
   its passages need. The windows that remain in each shard are rekeyed by long anchors. Only those
   whose long anchor also repeats are compared individually, and Spark keeps the earliest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    length,
    lit,
    log2,
    pmod,
    rank,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from cubemill.cluster import register_pickle_by_value
from cubemill.llm.anchors import AnchorSpans, find_anchor_spans
from cubemill.llm.batches import (
    MIB,
    lengths_to_bounds,
    byte_lengths,
    concat_bytes,
    concat_ranges,
    run_bounds,
    split_batches,
    split_batches_by_key,
)
from cubemill.llm.frames import (
    Batches,
    attach,
    document_key,
    colocate_by_key,
    join_skewed,
    map_batches,
    materialise,
)
from cubemill.llm.suffix_arrays import permuted_lcp, suffix_array

_PAGE_BYTES = 2048
_SHARD_BYTES = MIB
_NO_WINDOW = np.iinfo(np.int64).max


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, crowd_size: int = 1000
) -> DataFrame:
    """Remove repeated substrings, keeping the first occurrence.

    Returns each document's ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes.

    Texts are processed as UTF-8. A byte is removed if it lies in a substring of ``min_bytes`` that
    also occurs earlier: in a smaller ``doc_id`` or at a lower offset in the same text. Substrings
    may overlap, never cross documents, and are matched against the original input. ``removed``
    lists the maximal spans as ``start`` and exclusive ``stop``. A span boundary may split a
    multi-byte character, so decode ``kept`` leniently.

    Null text is treated as empty. Rows with a null id are excluded from matching and keep all
    their bytes. Duplicate rows count as one document and get the same result; different texts that
    share an id are ordered by hash.

    An anchor with more than ``crowd_size`` occurrences is treated as a hot key. This threshold
    bounds the shard size and has no effect on the result.
    """
    if min_bytes < 8:
        raise ValueError("a repeat must be at least 8 bytes long")
    data = coalesce(col("text").cast("string"), lit("")).cast("binary")
    corpus = docs.withColumns({**document_key(), "data": data}).select(
        *document_key(), "data"
    )

    # Both joins keep every row of the corpus, so that they share one shuffle of the texts.
    join_keys = {"doc_id": col("doc_id")}
    with_plan, plan_col = attach(
        corpus, _plan_passages(corpus, min_bytes, crowd_size), join_keys
    )
    candidates = col(plan_col)["stretches"]
    columns = {
        "data": when(candidates.isNotNull(), col("data")),
        "stretches": candidates,
    }
    passages = map_batches(
        with_plan.withColumns(columns).drop(plan_col),
        partial(_extract_passages, window=min_bytes),
        "doc_id long, variant int, start long, home long, is_crowded boolean, data binary",
    )
    shard_results = map_batches(
        colocate_by_key(passages, "home"),
        partial(_search_shards, window=min_bytes),
        "doc_id long, variant int, start long, windows long, salted long, salt long, data binary",
    )
    stop = col("start") + col("windows") + min_bytes - 1
    spans = collect_set(struct("variant", "start", stop.alias("stop"))).alias("spans")
    removals = (
        _settle_across_shards(shard_results, min_bytes).groupBy("doc_id").agg(spans)
    )

    joined, removals_col = attach(corpus, removals, join_keys)
    doc_spans = F.filter(
        col(removals_col)["spans"], lambda span: span["variant"] == col("variant")
    )
    deduped = _remove_spans(col("data"), sort_array(doc_spans))
    size = length("data").cast("long").alias("n_bytes")
    return joined.select("doc_id", size, deduped.alias("cut")).select(
        "doc_id", "n_bytes", "cut.*"
    )


def _plan_passages(corpus: DataFrame, window: int, crowd_size: int) -> DataFrame:
    """Return each id's candidate duplicate spans (``stretches``) with their shard keys."""
    # Sort so that a retried task assigns the same salt to each span.
    ordered = corpus.filter(col("doc_id").isNotNull()).sortWithinPartitions(
        "doc_id", "variant"
    )
    anchor_spans = map_batches(
        ordered.drop("variant"),
        partial(_extract_anchor_spans, window=window),
        "doc_id long, extent long, salted long, salt long",
    )
    is_repeated = col("salt").isNotNull() | (
        count("*").over(Window.partitionBy("salted")) > 1
    )
    anchor = col("salted").bitwiseXOR(zeroifnull("salt")).alias("anchor")
    flagged = anchor_spans.withColumn("recurs", is_repeated)
    candidates = materialise(
        flagged.filter("recurs").select("doc_id", "extent", anchor), "anchors"
    )
    start = shiftright("extent", 32)
    page = shiftleft(xxhash64("doc_id"), 20) + floor(start / _PAGE_BYTES)
    # Round up to a power of two so that adjacent anchors usually get the same number of splits.
    n_splits = F.pow(2, ceil(log2(count("*") / crowd_size))).cast("long")
    anchor_shards = candidates.groupBy("anchor").agg(
        F.min(page).alias("home"),
        when(count("*") > crowd_size, n_splits).alias("homes"),
    )
    is_hot = col("homes").isNotNull()
    salted_shard_key = xxhash64("home", pmod(xxhash64(page), "homes"))
    shard_key = when(is_hot, salted_shard_key).otherwise(col("home"))
    span = struct("extent", shard_key.alias("home"), is_hot.alias("is_crowded"))
    return (
        join_skewed(candidates, anchor_shards, ["anchor"])
        .groupBy("doc_id")
        .agg(sort_array(collect_set(span)).alias("stretches"))
    )


def _extract_anchor_spans(batches: Batches, window: int) -> Batches:
    """Yield the anchor spans of every text.

    ``extent`` packs the start offset into the high 32 bits and the window count into the low 32.
    """
    for batch in split_batches(batches, "data", 16 * MIB):
        spans = find_anchor_spans(*concat_bytes(batch["data"]), window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(spans.text),
                "extent": spans.start << 32 | spans.stop - spans.start,
                **_salt_anchors(spans),
            }
        )


def _salt_anchors(spans: AnchorSpans) -> dict[str, pa.Array]:
    """Return the ``salted`` anchor and the ``salt`` of each span.

    An anchor that occurs twice in a batch is known to repeat, so its spans are salted to avoid
    skew from frequent anchors. The first salt is 0, so that span still matches other batches.
    """
    order = np.argsort(spans.anchor, kind="stable")
    anchor_counts = np.diff(run_bounds(spans.anchor[order]))
    salt = np.empty_like(order)
    is_repeated = spans.recurs_within.copy()
    salt[order] = concat_ranges(np.zeros_like(anchor_counts), anchor_counts)
    is_repeated[order] |= np.repeat(anchor_counts > 1, anchor_counts)
    return {
        "salted": pa.array(spans.anchor ^ salt),
        "salt": pa.array(salt, mask=~is_repeated),
    }


def _extract_passages(batches: Batches, window: int) -> Batches:
    """Extract candidate spans as passages, merging adjacent spans that share a shard key."""
    for batch in split_batches(
        (batch.drop_null() for batch in batches), "data", 8 * MIB
    ):
        batch = batch.take(
            run_bounds(batch["doc_id"].to_numpy(), batch["variant"].to_numpy())[:-1]
        )
        row = batch["stretches"].value_parent_indices().to_numpy()
        extent, shard_key, is_hot = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["stretches"].flatten().flatten()
        )
        # Texts that share an id share a plan. Once clipped to the text, this only adds candidates.
        start = extent >> 32
        last_start = byte_lengths(batch["data"])[row] - window
        n_windows = np.clip(last_start + 1 - start, 0, extent & 2**32 - 1)
        window_bounds = lengths_to_bounds(n_windows)
        runs = run_bounds(row, shard_key, is_hot, start - window_bounds[:-1])
        first_span = runs[:-1]
        lengths = np.diff(window_bounds[runs])

        # Periodic text can produce arbitrarily long passages, which sort faster split into pages.
        n_pages = -(-lengths // _PAGE_BYTES)
        page_offsets = concat_ranges(np.zeros_like(n_pages), n_pages) * _PAGE_BYTES
        first_span = np.repeat(first_span, n_pages)
        sizes = (
            np.minimum(np.repeat(lengths, n_pages) - page_offsets, _PAGE_BYTES)
            + window
            - 1
        )

        data, bounds = concat_bytes(batch["data"])
        offsets = bounds[row[first_span]] + start[first_span] + page_offsets
        passages = [
            data[offset : offset + size].tobytes()
            for offset, size in zip(offsets, sizes)
        ]
        yield pa.record_batch(
            {
                **_take_document_keys(batch, row[first_span]),
                "start": start[first_span] + page_offsets,
                "home": shard_key[first_span],
                "is_crowded": is_hot[first_span],
                "data": pa.array(passages, pa.binary()),
            }
        )


def _search_shards(batches: Batches, window: int) -> Batches:
    """Find duplicates in each shard. Exact copies of an earlier passage skip the suffix sort."""
    key_cols = ("doc_id", "variant", "start")
    sort_keys = [
        *((name, "ascending") for name in key_cols),
        ("is_crowded", "descending"),
    ]
    for batch in split_batches_by_key(batches, "home", "data", _SHARD_BYTES):
        shard = batch.sort_by(sort_keys)
        codes = shard["data"].dictionary_encode().indices.to_numpy()
        _, first_idx = np.unique(codes, return_index=True)
        yield from _search_shard(shard.take(first_idx), window)

        keys = np.column_stack([shard[name].to_numpy() for name in key_cols])
        duplicates = shard.filter((keys != keys[first_idx[codes]]).any(axis=1))
        yield pa.record_batch(
            {
                **{name: duplicates[name] for name in key_cols},
                "windows": byte_lengths(duplicates["data"]) - window + 1,
                **_known_duplicate_columns(len(duplicates)),
            }
        )


def _search_shard(shard: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the shard's runs of duplicate windows, then its unresolved hot-anchor spans."""
    # End each passage with an invalid UTF-8 byte and its index so matches cannot cross passages.
    chunks = [
        passage + b"\xff" + index.to_bytes(4, "little")
        for index, passage in enumerate(shard["data"].to_pylist())
    ]
    text = b"".join(chunks)
    offsets = lengths_to_bounds([len(chunk) for chunk in chunks])[:-1]
    start = shard["start"].to_numpy()
    n_windows = byte_lengths(shard["data"]) - window + 1
    passages_per_doc = np.diff(
        run_bounds(shard["doc_id"].to_numpy(), shard["variant"].to_numpy())
    )
    doc_idx = np.repeat(np.arange(len(passages_per_doc)), passages_per_doc)

    ranks = np.full(len(text), _NO_WINDOW)
    ranks[concat_ranges(offsets, n_windows)] = concat_ranges(
        (doc_idx << 32) + start, n_windows
    )
    is_duplicate = _find_duplicate_windows(np.frombuffer(text, np.uint8), ranks, window)

    def build_batch(
        positions: np.ndarray, counts: np.ndarray, extra_cols: dict
    ) -> pa.RecordBatch:
        passage_idx = offsets.searchsorted(positions, "right") - 1
        return pa.record_batch(
            {
                **_take_document_keys(shard, passage_idx),
                "start": start[passage_idx] + positions - offsets[passage_idx],
                "windows": counts,
                **extra_cols,
            }
        )

    positions, counts = _find_true_runs(is_duplicate)
    yield build_batch(positions, counts, _known_duplicate_columns(len(positions)))

    is_hot = shard["is_crowded"].to_numpy(zero_copy_only=False)
    is_hot_window = np.zeros_like(is_duplicate)
    is_hot_window[concat_ranges(offsets[is_hot], n_windows[is_hot])] = True
    positions, counts = _find_true_runs(is_hot_window & ~is_duplicate)
    if len(positions):
        run_bytes = _covered_bytes(text, positions, counts, window)
        spans = find_anchor_spans(*concat_bytes(run_bytes), window, long=True)
        positions, counts = (
            positions[spans.text] + spans.start,
            spans.stop - spans.start,
        )
        data = _covered_bytes(text, positions, counts, window)
        yield build_batch(positions, counts, {**_salt_anchors(spans), "data": data})


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs of True in ``mask``, which must end in False."""
    starts, stops = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
    return starts, stops - starts


def _covered_bytes(
    text: bytes, starts: np.ndarray, counts: np.ndarray, window: int
) -> pa.Array:
    """Return the bytes covered by each run of ``counts`` windows."""
    stops = starts + counts + window - 1
    return pa.array(
        [text[start:stop] for start, stop in zip(starts, stops)], pa.binary()
    )


def _known_duplicate_columns(rows: int) -> dict[str, pa.Array]:
    """Return null anchor and data columns, since known duplicates need no further comparison."""
    nulls = pa.nulls(rows, pa.int64())
    return {"salted": nulls, "salt": nulls, "data": pa.nulls(rows, pa.binary())}


def _find_duplicate_windows(
    text: np.ndarray, ranks: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the positions whose window equals one with a smaller rank."""
    order = suffix_array(text)
    runs = np.flatnonzero((permuted_lcp(text, order) < window)[order])
    ordered_ranks = ranks[order]
    min_ranks = np.repeat(
        np.minimum.reduceat(ordered_ranks, runs), np.diff(runs, append=len(text))
    )
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[order[(ordered_ranks > min_ranks) & (ordered_ranks != _NO_WINDOW)]] = (
        True
    )
    return is_duplicate


def _settle_across_shards(shard_results: DataFrame, window: int) -> DataFrame:
    """Return the duplicate windows found within shards, plus hot-anchor duplicates across them."""
    is_resolved = col("data").isNull()
    resolved_salt = when(is_resolved, F.hash("doc_id", "start"))
    has_match = count("*").over(Window.partitionBy("salted", resolved_salt)) > 1
    flagged = shard_results.withColumn(
        "recurs", is_resolved | col("salt").isNotNull() | has_match
    )

    max_step = when(is_resolved, 0).otherwise(col("windows") - 1).cast("int")
    exploded = flagged.filter("recurs").withColumn(
        "step", explode(sequence(lit(0), max_step))
    )
    candidates = exploded.withColumns(
        {
            "start": col("start") + col("step"),
            "windows": when(is_resolved, col("windows")).otherwise(1),
            "data": substring("data", col("step") + 1, window),
        }
    )
    rank_spec = Window.partitionBy("data", resolved_salt).orderBy(
        "doc_id", "variant", "start"
    )
    return candidates.withColumn(
        "is_later", is_resolved | (rank().over(rank_spec) > 1)
    ).filter("is_later")


def _remove_spans(data: Column, sorted_spans: Column) -> Column:
    """Return a struct of the merged spans (``removed``) and the remaining bytes (``kept``)."""
    register_pickle_by_value()
    span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    result_type = pa.struct({"removed": pa.list_(span_type), "kept": pa.binary()})

    @arrow_udf("removed array<struct<start: long, stop: long>>, kept binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = (
            _remove_byte_spans(text.as_py(), spans.as_py() or [])
            for text, spans in zip(texts, span_lists)
        )
        return pa.array(results, result_type, size=len(texts))

    return remove_spans_udf(data, sorted_spans)


def _remove_byte_spans(
    data: bytes, sorted_spans: list[dict]
) -> tuple[list[dict], bytes]:
    merged, chunks, cursor = [], [], 0
    for span in sorted_spans:
        if not merged or span["start"] > cursor:
            chunks.append(data[cursor : span["start"]])
            merged.append({"start": span["start"]})
        merged[-1]["stop"] = cursor = max(cursor, span["stop"])
    return merged, b"".join([*chunks, data[cursor:]])


def _take_document_keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(rows) for name in ("doc_id", "variant")}
