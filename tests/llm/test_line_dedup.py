import random

from cubemill.llm import queries
from cubemill.llm.line_dedup import remove_repeated_lines
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    to_sorted_tuples,
    get_executed_plan,
    uncoalesced,
    with_conflicting_columns,
)


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.repeated_lines(spark, data_dir)
    assert_matches_sql(result_df, queries.plain_sql("repeated_lines"), data_dir)
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_overlapping_windows_match_brute_force(spark):
    rng = random.Random(1)
    lines = ["a", "b", "A", "c ", "", " ", "é"]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randrange(14)))
        for doc_id in range(-5, 120)
    }
    texts[500] = "\n".join(str(line % 40_000) for line in range(100_000))
    with uncoalesced(spark):
        actual = remove_repeated_lines(
            documents(spark, list(texts.items())[::-1])
        ).collect()
    assert {
        row.doc_id: row.text for row in actual
    } == brute_force.without_repeated_lines(texts)


def test_handles_edge_case_rows(spark):
    passage = "one\ntwo\nthree"
    rows = [
        (1, passage),
        (1, passage),
        (2, passage + "\nown"),
        (2, "other"),
        (3, passage),
    ]
    rows += [(3, passage), (None, passage), (4, None), (5, "")]
    deduped_df = remove_repeated_lines(with_conflicting_columns(documents(spark, rows)))
    assert to_sorted_tuples(
        deduped_df["doc_id", "text", "n_lines", "n_lines_removed"].collect()
    ) == [
        *[(1, passage, 3, 0)] * 2,
        (2, "other", 1, 0),
        (2, "own", 4, 3),
        *[(3, "", 3, 3)] * 2,
        (4, None, 0, 0),
        (5, "", 0, 0),
        (None, passage, 3, 0),
    ]
    assert deduped_df.select("findings", "lines").distinct().collect() == [
        ("theirs", "theirs")
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
