"""Approximate nearest neighbour search with a permutation index.

Each vector is represented by its nearest pivots, in order, and added to their posting lists
(Amato, Gennaro and Savino, "MI-File", 2014). Nearby vectors rank the pivots similarly. A query
therefore reads the posting lists of its own nearest pivots, orders the candidates by the Spearman
footrule distance between the two rankings, and reranks only the top ones by exact distance.

The index is hash-partitioned into shards by id, so dense regions and duplicate vectors cannot
overload a task. Query blocks are replicated to every shard, which returns only its local top k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from cubemill.cluster import truncate_lineage
from cubemill.llm.batches import lengths_to_bounds, concat_ranges
from cubemill.llm.frames import Batches, bounded_sample, map_batches, materialise

_VECTOR_BATCH_SIZE = 1024
_MAX_PIVOTS = np.iinfo(np.int16).max
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and ``embedding`` of rows that are valid for indexing and search.

    A valid row has an id and a non-null, non-empty, non-zero vector with only finite components.
    Rows with the same id are deduplicated to the vector that sorts first. Single-precision vectors
    are stored and shuffled as is, and upcast only when computing distances.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    return (
        embeddings.filter(col("vec_id").isNotNull())
        .filter(is_finite & exists(vector, lambda component: component != 0))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
    )


@dataclass(frozen=True)
class PermutationIndex:
    """Pivots and materialised ``entries``, which hold each vector's ordered ``nearest_pivots``."""

    pivots: np.ndarray
    prefix: int
    entries: DataFrame

    @classmethod
    def build(
        cls, embeddings: DataFrame, pivots: int = 1024, prefix: int = 128
    ) -> "PermutationIndex":
        """Sample ``pivots`` pivot vectors and index each vector by its ``prefix`` nearest ones.

        Only rows that pass :func:`filter_valid_vectors` are indexed. Vectors whose dimension is
        not the most common one cannot be compared and are excluded.
        """
        if not 1 <= pivots <= _MAX_PIVOTS or prefix < 1:
            raise ValueError(
                f"pivots lies from 1 to {_MAX_PIVOTS}, and prefix is at least 1"
            )
        vectors = truncate_lineage(filter_valid_vectors(embeddings))
        dim_counts = vectors.groupBy(size("embedding").alias("length")).count()
        most_common = dim_counts.orderBy(desc("count"), "length").first()
        dim = most_common.length if most_common else 0
        eligible = vectors.filter(size("embedding") == dim)
        sample = [
            row.embedding
            for row in bounded_sample(eligible, ["vec_id"], pivots).collect()
        ]
        pivot_matrix = np.unique(np.array(sample).reshape(len(sample), dim), axis=0)
        prefix = min(prefix, len(pivot_matrix))
        return cls(
            pivot_matrix,
            prefix,
            materialise(_with_pivots(vectors, pivot_matrix, prefix), "permutations"),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        rerank_share: float = 0.1,
        min_rerank: int = 300,
        shard_rows: int = 8192,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The result has ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the Euclidean
        distance in double precision, and ties go to the smaller id. A query never matches its own
        id, and returns no rows unless it is itself valid for indexing.

        In each shard of about ``shard_rows`` vectors, the top ``rerank_share`` by footrule distance
        (at least ``min_rerank``, plus ties) are reranked by exact distance. ``rerank_share=1``
        makes the search exact. Each task holds one shard and about ``block_rows`` queries.
        """
        query_df = truncate_lineage(
            _with_pivots(filter_valid_vectors(queries), self.pivots, self.prefix)
        )
        n_shards = max(1, math.ceil(self.entries.count() / shard_rows))
        n_blocks = max(1, math.ceil(query_df.count() / block_rows))
        entries = self.entries.withColumns(
            {"shard": _hash_partition_id(n_shards), "is_query": lit(False)}
        )
        query_df = query_df.withColumns(
            {"block": _hash_partition_id(n_blocks), "is_query": lit(True)}
        )
        n_pivots = len(self.pivots)

        def search_tile(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, n_pivots, k, rerank_share, max(min_rerank, k + 1))

        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            entries.withColumn("block", _explode_partition_ids(n_blocks))
            .unionByName(query_df.withColumn("shard", _explode_partition_ids(n_shards)))
            .groupBy("shard", "block")
            .applyInArrow(search_tile, "query_id long, vec_id long, score double")
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    keys = ["query_id", "vec_id"]
    joined = exact.select(keys).join(
        retrieved.select(*keys, lit(1).alias("hit")), keys, "left"
    )
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


class InvertedFileIndex:
    """A shard's posting lists, mapping each pivot to the rows that list it and its rank in each."""

    def __init__(self, nearest_pivots: np.ndarray, pivots: int):
        self.size, self.prefix = nearest_pivots.shape
        pivot_ids = nearest_pivots.ravel()
        self.bounds = lengths_to_bounds(np.bincount(pivot_ids, minlength=pivots))
        sort_order = pivot_ids.argsort(kind="stable").astype(np.int32)
        self.rows, self.places = np.divmod(sort_order, self.prefix)

    def footrule(self, nearest_pivots: np.ndarray) -> np.ndarray:
        """Compute each row's footrule distance to a query, reading only its pivots' posting lists.

        A pivot missing from a ranking is ranked just past its end. Disjoint rankings therefore
        have distance ``prefix * (prefix + 1)``, and each shared pivot reduces that distance.
        """
        starts = self.bounds[nearest_pivots]
        lengths = self.bounds[nearest_pivots + 1] - starts
        postings = concat_ranges(starts, lengths)
        query_ranks = np.repeat(np.arange(self.prefix, dtype=np.int32), lengths)
        weights = 2 * (self.prefix - np.maximum(query_ranks, self.places[postings]))
        return self.prefix * (self.prefix + 1) - np.bincount(
            self.rows[postings], weights, self.size
        )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_partitions - 1)))


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _with_pivots(vectors: DataFrame, pivots: np.ndarray, prefix: int) -> DataFrame:
    squared_norms = np.square(pivots).sum(axis=1)

    def rank_pivots(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                chunk = batch.slice(start, _VECTOR_BATCH_SIZE)
                # Omit the vector's own squared norm, which is the same for every pivot.
                distances = (
                    squared_norms - 2 * _to_matrix(chunk["embedding"]) @ pivots.T
                )
                nearest = distances.argsort(axis=1)[:, :prefix].astype(np.int16)
                yield chunk.append_column("nearest_pivots", pa.array(list(nearest)))

    schema = f"{vectors.schema.toDDL()}, nearest_pivots array<smallint>"
    return map_batches(
        vectors.filter(size("embedding") == pivots.shape[1]), rank_pivots, schema
    )


def _search_tile(
    tile: pa.Table, pivots: int, k: int, rerank_share: float, min_rerank: int
) -> pa.Table:
    """Return the ``k`` nearest neighbours within one shard for each query in one block."""
    queries = tile.filter(tile["is_query"])
    shard = tile.filter(pc.invert(tile["is_query"]))
    if not len(queries) or not len(shard):
        return _NEIGHBOUR_SCHEMA.empty_table()
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"]).astype(np.float64)
    index = InvertedFileIndex(_to_matrix(shard["nearest_pivots"]), pivots)
    kth = min(len(ids), max(min_rerank, math.ceil(rerank_share * len(ids)))) - 1

    results = []
    for query_id, vector, nearest_pivots in zip(
        queries["vec_id"].to_numpy(),
        _to_matrix(queries["embedding"]),
        _to_matrix(queries["nearest_pivots"]),
    ):
        footrule = index.footrule(nearest_pivots)
        rows = np.flatnonzero(
            (footrule <= np.partition(footrule, kth)[kth]) & (ids != query_id)
        )
        scores = np.sqrt(np.square(vectors[rows] - vector).sum(axis=1))
        top_k = np.lexsort((ids[rows], scores))[:k]
        results.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_NEIGHBOUR_SCHEMA
    )
