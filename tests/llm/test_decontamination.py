import random

from cubemill.llm import queries
from cubemill.llm.decontamination import drop_contaminated, measure_contamination
from cubemill.llm.postings import build_index, find_phrase_matches
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    to_sorted_tuples,
    get_executed_plan,
    prose,
    uncoalesced,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.benchmark_hits(spark, data_dir)
    assert_matches_sql(result_df, queries.plain_sql("benchmark_hits"), data_dir)
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_edge_case_rows_match_brute_force_without_broadcast(spark, no_broadcast):
    question, rng = prose(1, 30), random.Random(5)
    items = [
        (10, question),
        *[(9, prose(1, 14))] * 2,
        (1, "a, B"),
        (2, "Éa"),
        (3, None),
    ]
    items += [(4, "?!"), (None, "b b b"), (5, "words found in no document")]
    rows = [
        (n, " ".join(rng.choices(["a", "B.", "ÉA", "éa", "_"], k=n))) for n in range(25)
    ]
    rows += [
        (30, question.replace(" ", " - ")),
        (30, "another text"),
        *[(31, prose(1, 13))] * 2,
    ]
    rows += [(32, prose(1, 12)), (None, question), (None, "clean"), (33, None)]
    rows += [(40 + n, prose(1, 13) + " " + prose(2, 247 + n)) for n in (0, 1)]
    rows += [(50, prose(3, 100_000) + " " + question)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    benchmark_df = with_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA))
    expected = [(*row, *brute_force.contamination(row[1], items)) for row in rows]

    with uncoalesced(spark):
        index = build_index(docs_df)
        contamination_df = measure_contamination(docs_df, benchmark_df, index=index)
        actual = contamination_df[
            "doc_id", "text", "n_words", "n_hit", "item_ids", "contaminated"
        ].collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    clean_df = drop_contaminated(docs_df, benchmark_df, index=index)
    assert clean_df.columns == docs_df.columns
    expected_clean = [row[:2] for row in expected if not row[-1]]
    assert to_sorted_tuples(clean_df["doc_id", "text"].collect()) == to_sorted_tuples(
        expected_clean
    )


def test_phrase_matching_allows_position_shifts_within_slop(spark):
    texts = ["red fox runs far", "a red old fox runs far", "red runs fox far"]
    docs_df = documents(
        spark, list(enumerate([*texts, "red a b fox runs far", "fox runs far"]))
    )
    index = build_index(docs_df)
    phrases_df = spark.createDataFrame(
        [(texts[0].split(), "fox")], "words array<string>, name string"
    )
    for slop, expected in ((0, [(0, 0)]), (1, [(0, 0), (1, 1), (2, 0)])):
        matches_df = find_phrase_matches(docs_df, index, phrases_df, slop).select(
            "doc_id", "start", "phrase.name"
        )
        assert sorted(matches_df.collect()) == [(*match, "fox") for match in expected]


def test_handles_empty_documents_or_benchmark(spark):
    items_df, empty_items_df = (
        spark.createDataFrame(rows, ITEMS_SCHEMA) for rows in ([(1, "a b")], [])
    )
    assert measure_contamination(documents(spark, []), items_df).collect() == []
    docs_df = documents(spark, [(1, "a b")])
    assert measure_contamination(docs_df, empty_items_df).collect() == [
        (1, "a b", 2, 0, [], False)
    ]
