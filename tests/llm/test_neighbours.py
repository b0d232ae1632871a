import math

import numpy as np
import pytest

from cubemill.llm import queries
from cubemill.llm.neighbours import InvertedFileIndex, PermutationIndex, recall
from tests.llm.corpus import get_executed_plan, read_rows, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(vectors, query_ids, k=10):
    """Map ``(query_id, rank, vec_id)`` to Euclidean distance using brute-force k-NN search."""
    neighbours = {}
    for query_id in query_ids:
        candidate_ids = vectors.keys() - {query_id}
        ranked = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )
        neighbours |= {
            (query_id, rank, vec_id): distance
            for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
        }
    return neighbours


def test_inverted_file_index_computes_footrule_distance():
    pivot_lists = np.random.default_rng(0).random((50, 20)).argsort(axis=1)[:, :6]
    ranks = np.full((50, 20), 6)
    np.put_along_axis(ranks, pivot_lists, np.arange(6), axis=1)
    expected = np.abs(ranks - ranks[0]).sum(axis=1)
    assert (
        InvertedFileIndex(pivot_lists, 20).footrule(pivot_lists[0]).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_query_recall_is_at_least_90_percent(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    expected = find_exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    result_df = queries.nearest_neighbours(spark, data_dir)
    actual = sorted(result_df.collect())
    assert [row[:2] for row in actual] == sorted(key[:2] for key in expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-14
        )
    hits = {(query_id, vec_id) for query_id, _, vec_id in expected} & {
        row[::2] for row in actual
    }
    assert len(hits) >= 0.9 * len(expected)
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)


def test_sharded_blocked_search_matches_brute_force_and_breaks_ties_by_id(spark):
    points = np.random.default_rng(1).normal(size=(900, 12))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = spark.createDataFrame(list(vectors.items()), EMBEDDINGS_SCHEMA)
    index = PermutationIndex.build(embeddings_df, 128, 32)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    exact_df = index.search(queries_df, rerank_share=1, shard_rows=300, block_rows=5)
    expected = find_exact_neighbours(vectors, range(0, 900, 50))
    assert {row[:3]: row.score for row in exact_df.collect()} == pytest.approx(expected)
    assert (
        0.9
        <= recall(index.search(queries_df, min_rerank=15, shard_rows=300), exact_df)
        <= 1
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (2, [1.0, 3.0]),
        (3, [5.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += enumerate(invalid_vectors, 4)
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    )
    assert sorted(
        PermutationIndex.build(embeddings_df).search(embeddings_df).collect()
    ) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 4.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 5.0),
        (3, 1, 1, 4.0),
        (3, 2, 2, 5.0),
    ]


def test_float32_embeddings_keep_their_type_and_distances_use_float64(spark):
    points = np.array([[3e38, 0.1], [-3e38, 0.2], [1e-40, 0], [0.1, 0.7]], np.float32)
    vectors = dict(enumerate(points.tolist()))
    float64_df = spark.createDataFrame(
        [*vectors.items(), (9, [math.nan, 1.0])], EMBEDDINGS_SCHEMA
    )
    float32_df = float64_df.selectExpr("vec_id", "CAST(embedding AS array<float>)")
    index = PermutationIndex.build(float32_df)
    assert dict(index.entries.dtypes)["embedding"] == "array<float>"
    expected = pytest.approx(find_exact_neighbours(vectors, vectors), rel=1e-14)
    for queries_df in (float32_df, float64_df):
        assert {
            row[:3]: row.score for row in index.search(queries_df).collect()
        } == expected


def test_rejects_too_many_pivots(spark):
    with pytest.raises(ValueError, match="pivots"):
        PermutationIndex.build(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA), pivots=2**15
        )


def test_empty_index_returns_no_rows(spark):
    queries_df = spark.createDataFrame([(1, [1.0])], EMBEDDINGS_SCHEMA)
    assert (
        PermutationIndex.build(queries_df.limit(0)).search(queries_df).collect() == []
    )
