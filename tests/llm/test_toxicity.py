import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cubemill.llm import inputs, queries
from cubemill.llm.abuse_grammar import PRIOR_WEIGHTS, ClauseMatcher
from cubemill.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from cubemill.llm.transducers import Arc, Transducer
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    prose,
    read_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
MATCHER = ClauseMatcher()

# The abusive sentences in this file are synthetic test data.
CLAUSE_CASES = [
    ("What a stupid plan", {"insult": 1}),
    ("YOU’RE a pathetic,worthless person!", {"insult": 2, "aimed": 2}),
    ("You are not an idiot", {"negated": 1}),
    ("No. You idiot", {"insult": 1, "aimed": 1}),
    (
        "A caller said you are an idiot\nYou moron",
        {"reported": 1, "insult": 1, "aimed": 1},
    ),
    ('The word "moron" is rude, moron', {"reported": 1, "insult": 1}),
    ("I will hurt you", {"threat": 1}),
    ("Ich werde dich töten", {"threat": 1}),
    ("I will never hurt you", {}),
    ("This will kill the process; you can restart it", {}),
    ("", {}),
]


@pytest.mark.parametrize("text, patterns", CLAUSE_CASES)
def test_patterns_are_matched_per_clause(text, patterns):
    features, _, _ = MATCHER.match(pa.array(["not", text, "idiot"]))
    assert {name: n for name, n in zip(PRIOR_WEIGHTS, features[1]) if n} == patterns


@settings(deadline=None)
@given(st.lists(st.integers(0, 2)))
def test_transducer_composition_matches_sequential_application(symbols):
    running_sum = Transducer.of(
        0, range(3), lambda state, n: Arc((state + n) % 3, (state + n) % 3, ("a",) * n)
    )
    repeat_detector = Transducer.of(
        0, range(3), lambda state, n: Arc(n, n, ("b",) * (state == n))
    )
    sums = [sum(symbols[: n + 1]) % 3 for n in range(len(symbols))]
    ones = [1] * len(symbols)
    expected = running_sum.path_weights(symbols, ones) + repeat_detector.path_weights(
        sums, ones
    )
    assert running_sum.compose(repeat_detector).path_weights(symbols, ones) == expected


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    result = queries.toxicity_scores(spark, data_dir)
    scores = {row.doc_id: row for row in result.collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 3 == 1) for n, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scores.values()
    )
    training_labels = inputs.read_training_labels(spark, data_dir).collect()
    assert not any(scores[row.doc_id].held_out for row in training_labels)

    labels = [
        row for row in read_rows(data_dir, "labels") if scores[row["doc_id"]].held_out
    ]
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    flagged_ids = {row["doc_id"] for row in labels if scores[row["doc_id"]].predicted}
    assert len(toxic_ids & flagged_ids) >= 0.98 * len(flagged_ids)
    # About 5% of the texts labelled toxic are junk with no abusive words left, which limits recall.
    assert len(toxic_ids & flagged_ids) >= 0.9 * len(toxic_ids)
    assert "Exchange" not in get_executed_plan(result)


def test_learns_insult_prefix_from_dirty_labels(spark):
    rows = [(n, prose(n, 30) + f" zorg{n}x, zorg{n}y" * (n < 15)) for n in range(80)]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (80, None), (None, "x")])
    )
    labels = [
        *((n, int(n < 15)) for n in range(81)),
        (0, 0),
        (20, None),
        (None, 1),
        (999, 1),
    ]
    model = ToxicityModel.fit(
        docs, with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert model.matcher.insults.keys() - MATCHER.insults.keys() == {"zorg*"}
    unseen_scores = (
        model.score(pa.array(["Zorgish zorgling", prose(500, 30)]))
        .field("score")
        .to_pylist()
    )
    assert unseen_scores[0] > 0.7 and unseen_scores[1] == 0


def test_scores_edge_case_rows(spark):
    long_toxic_text = prose(1, 100_000) + ". I will hurt you, you idiot." * 5
    rows = [
        (1, None),
        (None, ""),
        (2, "You idiot"),
        (2, "You idiot"),
        (3, long_toxic_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scores = [row.score for row in score_toxicity(docs, ToxicityModel()).collect()]
    assert scores[:2] == [0, 0] and scores[2] == scores[3] and min(scores[2:]) > 0.7
    assert drop_toxic(docs, ToxicityModel()).collect() == docs.take(2)


def test_empty_input_returns_default_model_and_no_rows(spark):
    docs = documents(spark, [])
    assert (
        ToxicityModel.fit(docs, spark.createDataFrame([], LABELS_SCHEMA))
        == ToxicityModel()
    )
    assert score_toxicity(docs, ToxicityModel()).collect() == []
