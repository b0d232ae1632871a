"""Near-duplicate document detection with SuperMinHash and locality-sensitive hashing (LSH).

Documents with identical shingle sets are deduplicated first. Two remaining documents form a
candidate pair when their signatures match in a band, that is, when they share an LSH *bucket*.
Pairs are never materialised: candidates are compared in groups of bounded size (*cells*), where
edges are verified on the full shingle sets and a union-find skips already connected pairs.

1. Each candidate is assigned to the cell of its *leader*, the smallest id in any of its buckets.
   This connects a group of near duplicates of any size in linear time.
2. In each bucket that still spans several components, documents outside the largest component are
   screened against all others, block by block, using a bound with no false negatives. Those that
   pass are verified in a second set of cells, so every candidate pair is resolved.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from cubemill.cluster import truncate_lineage
from cubemill.llm import sketches
from cubemill.llm.batches import (
    MIB,
    concat_bytes,
    run_bounds,
    split_batches,
    split_batches_by_key,
)
from cubemill.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from cubemill.llm.frames import (
    Batches,
    attach,
    colocate_by_key,
    join_skewed,
    map_batches,
    materialise,
    unique_column_name,
)
from cubemill.operators.joins import sort_merge_join

# A document uses one unit of cell capacity (the "seats" column) per this many shingles.
_SHINGLES_PER_SIZE_UNIT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents with a shingle Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A-Z are lowercased. ``miss_chance`` is the maximum
    probability that a pair exactly at the threshold shares no bucket (a false negative).
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold lies above 0 and up to 1"
            )

    def band_slots(self) -> int:
        """Return the largest (most selective) band size that satisfies ``miss_chance``."""
        total = sketches.SIGNATURE_SLOTS
        for slots in range(total, 0, -1):
            if (1 - self.threshold**slots) ** (total // slots) <= self.miss_chance:
                return slots
        raise ValueError(
            f"a threshold of {self.threshold} is too low for that chance of a miss"
        )

    def tolerance(self) -> Fraction:
        """Return the maximum symmetric difference of a match as a fraction of summed set sizes."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (1 - threshold) / (1 + threshold)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_seats: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Null, empty and blank texts have no shingles and match nothing. A row with a null id also
    matches nothing: it has no component and is kept. Rows with the same id share their edges.

    ``cell_seats`` is the target number of documents per cell. It does not affect the result.
    """
    sketch_df = _build_sketches(docs, similarity)
    components = _find_components(docs, sketch_df, similarity, cell_seats)
    return _with_component(
        sketch_df.select("doc_id", "n_shingles"), components
    ).withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_seats: int = 128,
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` keeps, with all their columns.

    Rows with the same id are deduplicated to the one whose text sorts first. Rows with a null id
    are deduplicated by text.
    """
    components = _find_components(
        docs, _build_sketches(docs, similarity), similarity, cell_seats
    )
    key_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "place")
    keyed = docs.withColumn(
        key_col, coalesce(col("doc_id").cast("long"), xxhash64("text"))
    )
    joined, edge_col = attach(keyed, components, {"node": col(key_col)})
    dedup_window = Window.partitionBy(key_col).orderBy(col("text").asc_nulls_last())
    return (
        joined.filter(col(edge_col).isNull())
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .drop(key_col, edge_col, rank_col)
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def _build_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch_fn = partial(
        _sketch_texts,
        shingle_words=similarity.shingle_words,
        band_slots=similarity.band_slots(),
    )
    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>, parity binary"
    return materialise(map_batches(_select_texts(docs), sketch_fn, schema), "sketches")


def _sketch_texts(batches: Batches, shingle_words: int, band_slots: int) -> Batches:
    for batch in split_batches(batches, "text", 4 * MIB):
        sets = sketches.build_shingle_sets(batch["text"], shingle_words)
        digests = [
            xxhash.xxh3_128_digest(sets.members(row)) for row in range(len(batch))
        ]
        buckets = sketches.band_keys(sketches.super_minhash(sets), band_slots)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "digest": digests,
                "buckets": pa.array(list(buckets)),
                "parity": [
                    bitmap.tobytes() for bitmap in sketches.parity_bitmaps(sets)
                ],
            }
        )


def _find_components(
    docs: DataFrame, sketch_df: DataFrame, similarity: SimilarityConfig, cell_seats: int
) -> DataFrame:
    """Return an edge from each non-root document to its component's root (the smallest id)."""
    eligible = sketch_df.filter("doc_id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = (
        any_value(name).alias(name) for name in ("n_shingles", "buckets", "parity")
    )
    unique_sketches = materialise(
        eligible.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *sketch_aggs),
        "originals",
    )
    duplicate_edges = sort_merge_join(
        eligible.select("digest", col("doc_id").alias("node")),
        unique_sketches.select("digest", col("doc_id").alias("parent")),
        ["digest"],
    ).filter("node != parent")

    candidates = _find_candidates(unique_sketches)
    candidate_texts = sort_merge_join(
        _select_texts(docs), candidates, ["doc_id"], "left_semi"
    )
    texts = materialise(candidate_texts.distinct(), "texts")

    def verify_edges(assignments: DataFrame) -> DataFrame:
        cells = colocate_by_key(sort_merge_join(assignments, texts, ["doc_id"]), "cell")
        # Truncate the lineage, or a task would need a second Python worker for the union-find.
        return truncate_lineage(
            map_batches(
                cells, partial(_verify_group_edges, similarity=similarity), EDGE_SCHEMA
            )
        )

    leader_edges = connected_components(
        verify_edges(_assign_leader_groups(candidates, cell_seats))
    )
    tiles = _build_unresolved_tiles(
        _with_component(candidates, leader_edges), cell_seats
    )
    unresolved = map_batches(
        colocate_by_key(tiles, "tile"),
        partial(_screen_tiles, tolerance=similarity.tolerance()),
        "cell long, doc_id long, component_id long",
    )
    edges = leader_edges.union(verify_edges(unresolved.distinct()))
    return connected_components(edges.union(duplicate_edges.drop("digest")))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = sort_merge_join(
        df, components.toDF("doc_id", "component_id"), ["doc_id"], "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _find_candidates(unique_sketches: DataFrame) -> DataFrame:
    """Return the documents that share a bucket, with their shared ``buckets`` and ``leader``."""
    postings = unique_sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = (
        postings.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    candidates = (
        join_skewed(postings, shared_buckets, ["bucket"])
        .groupBy("doc_id")
        .agg(F.min("leader").alias("leader"), collect_set("bucket").alias("buckets"))
    )
    size_units = ceil(col("n_shingles") / _SHINGLES_PER_SIZE_UNIT).alias("seats")
    metadata = unique_sketches.select("doc_id", "n_shingles", "parity", size_units)
    return materialise(sort_merge_join(candidates, metadata, ["doc_id"]), "candidates")


def _hash_block_id(n_blocks: Column, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id"), n_blocks)


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _assign_leader_groups(candidates: DataFrame, cell_seats: int) -> DataFrame:
    """Assign each candidate to a cell with its leader.

    Large groups are hash-partitioned into blocks. The leader is replicated to every block and each
    other member to two, so the blocks connect even if the leader matches none of the members.
    """
    members = candidates.filter("doc_id != leader").select("doc_id", "leader", "seats")
    n_blocks = ceil(2 * F.sum("seats") / cell_seats).alias("blocks")
    leaders = truncate_lineage(members.groupBy("leader").agg(n_blocks))
    block_ids = array_distinct(
        array(*(_hash_block_id(col("blocks"), seed) for seed in (1, 2)))
    )
    member_blocks = sort_merge_join(members, leaders, ["leader"]).select(
        "doc_id", "leader", explode(block_ids).alias("block")
    )
    leader_blocks = leaders.select(
        "leader", "leader", explode(_index_range(col("blocks")))
    )
    return member_blocks.union(leader_blocks).select(
        xxhash64("leader", "block").alias("cell"),
        "doc_id",
        col("doc_id").alias("component_id"),
    )


def _build_unresolved_tiles(candidates: DataFrame, cell_seats: int) -> DataFrame:
    """Build tiles (pairs of blocks) that cover every cross-component pair within each bucket.

    The blocks of a bucket's largest component (its core) are numbered last and are not paired with
    each other. A bucket that fits in one cell is a single block.
    """
    members = (
        truncate_lineage(candidates)
        .withColumn("bucket", explode("buckets"))
        .drop("buckets")
    )
    core_size = when(F.sum("seats") > cell_seats, F.max("seats")).otherwise(0)
    largest_component = F.max(struct("seats", "component_id"))["component_id"]
    unresolved_buckets = (
        members.groupBy("bucket", "component_id")
        .agg(F.sum("seats").alias("seats"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            when(core_size > 0, largest_component).alias("core"),
            ceil(core_size / cell_seats).alias("core_blocks"),
            ceil((F.sum("seats") - core_size) / cell_seats).alias("outer_blocks"),
        )
        .filter("components > 1")
    )
    in_core = col("component_id") == col("core")
    n_outer = col("outer_blocks")
    n_core = col("core_blocks")
    pair_cols = ("block", "partner")
    return (
        join_skewed(members, unresolved_buckets, ["bucket"])
        .withColumn(
            "block",
            when(in_core, n_outer + _hash_block_id(n_core, 3)).otherwise(
                _hash_block_id(n_outer, 3)
            ),
        )
        .withColumn(
            "partner",
            explode(_index_range(when(in_core, n_outer).otherwise(n_outer + n_core))),
        )
        .withColumn("tile", xxhash64("bucket", least(*pair_cols), greatest(*pair_cols)))
        .select("tile", "doc_id", "component_id", "n_shingles", "parity")
    )


def _candidate_edges(
    components: np.ndarray, sizes: np.ndarray, parity: np.ndarray, tolerance: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row with earlier rows of other components that pass the size and parity bounds."""
    for row in range(1, len(components)):
        others = np.flatnonzero(components[:row] != components[row])
        hamming = np.bitwise_count(parity[others] ^ parity[row]).sum(
            axis=1, dtype=np.int64
        )
        min_difference = np.maximum(hamming, np.abs(sizes[others] - sizes[row]))
        max_allowed = (
            (sizes[others] + sizes[row]) * tolerance.numerator // tolerance.denominator
        )
        if len(candidates := others[min_difference <= max_allowed]):
            yield row, candidates


def _screen_tiles(batches: Batches, tolerance: Fraction) -> Batches:
    """Build one cell per tile from the documents that have a candidate edge in that tile.

    The cell id is a hash of its member ids, so identical cells from different bands deduplicate.
    """
    for batch in split_batches_by_key(batches, "tile", "parity", 4 * MIB):
        ids, components, sizes = (
            batch[name].to_numpy() for name in ("doc_id", "component_id", "n_shingles")
        )
        parity = (
            concat_bytes(batch["parity"])[0].view(np.uint64).reshape(len(batch), -1)
        )
        cell_ids = np.zeros(len(batch), np.uint64)
        is_candidate = np.zeros(len(batch), bool)
        for start, stop in pairwise(run_bounds(batch["tile"].to_numpy()).tolist()):
            tile = slice(start, stop)
            tile_mask = is_candidate[tile]
            edges = _candidate_edges(
                components[tile], sizes[tile], parity[tile], tolerance
            )
            for row, others in edges:
                tile_mask[row] = tile_mask[others] = True
            cell_ids[tile] = xxhash.xxh3_64_intdigest(np.sort(ids[tile][tile_mask]))
        assignments = {
            "cell": cell_ids.view(np.int64),
            "doc_id": ids,
            "component_id": components,
        }
        yield pa.record_batch(assignments).filter(is_candidate)


def _verify_group_edges(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Verify candidates on full shingle sets and yield edges that connect each cell's matches."""
    tolerance = similarity.tolerance()
    for batch in split_batches_by_key(batches, "cell", "text", 4 * MIB):
        sets = sketches.build_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = sets.sizes
        parity = sketches.parity_bitmaps(sets)
        components = batch["component_id"].to_numpy()
        union_find = UnionFind()
        for start, stop in pairwise(run_bounds(batch["cell"].to_numpy()).tolist()):
            cell = slice(start, stop)
            labels = components[cell].copy()
            for row, others in _candidate_edges(
                labels, sizes[cell], parity[cell], tolerance
            ):
                shingles = sets.members(start + row)
                while len(others):
                    other, others = others[0], others[1:]
                    if _are_similar(shingles, sets.members(start + other), tolerance):
                        union_find.union(int(labels[row]), int(labels[other]))
                        labels[labels == labels[row]] = labels[other]
                        others = others[labels[others] != labels[row]]
        yield union_find.links()


def _are_similar(left: np.ndarray, right: np.ndarray, tolerance: Fraction) -> bool:
    difference = len(np.setxor1d(left, right, assume_unique=True))
    return (
        difference * tolerance.denominator
        <= (len(left) + len(right)) * tolerance.numerator
    )
