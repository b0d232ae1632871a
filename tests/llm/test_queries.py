"""Test every built-in query against degenerate tables of null and empty values."""

import pytest

from cubemill.llm import queries

DEGENERATE_TABLES = {
    "documents": (
        "doc_id long, text string",
        [(None, None), (2, ""), (3, " "), (4, ",")],
    ),
    "pages": (
        "page_id long, url string, html string",
        [(None, None, None), (1, "", "")],
    ),
    "labels": ("doc_id long, toxic int", [(None, None), (2, 1), (3, 1), (4, 0)]),
    "benchmark": ("item_id long, text string", [(None, None), (1, "")]),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(None, None), (0, []), (100, [0.0])],
    ),
}


@pytest.fixture(scope="module")
def hollow_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("hollow")
    for name, (schema, rows) in DEGENERATE_TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize(
    "query, rows",
    [
        (queries.page_texts, 2),
        (queries.toxicity_scores, 4),
        (queries.token_counts, 4),
        (queries.duplicate_groups, 4),
        (queries.packed_pieces, 4),
        (queries.repeated_substrings, 4),
        (queries.repeated_lines, 4),
        (queries.archived_pages, 2),
        (queries.benchmark_hits, 4),
        (queries.nearest_neighbours, 0),
    ],
)
def test_query_handles_null_and_empty_values(spark, hollow_dir, query, rows):
    assert len(query(spark, hollow_dir).collect()) == rows
