import pytest

import corpus_pipeline
from tests.llm.corpus import to_sorted_tuples, prose, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# All text is synthetic, including the toxic example.
FOOTER = "\n".join(prose(seed, 6) for seed in (1, 2, 3))
QUESTION, ESSAY = prose(4, 20), prose(5, 300)
TEXTS = [
    (1, f"{prose(6, 50)}\n{FOOTER}"),
    (2, f"{prose(7, 50)}\n{FOOTER}"),
    (3, FOOTER),
    (4, "You idiot. I will hurt you."),
    *[(5, ESSAY)] * 2,
    (6, f"{ESSAY} and more"),
    (7, f"{prose(8, 40)} {QUESTION}"),
    (8, f"{prose(9, 50_000)} {QUESTION}"),
    (9, None),
    (10, ""),
    (None, prose(10, 9)),
]


def make_document_rows(texts):
    return [
        (doc_id, text, None, "hot", text and len(text) or 0) for doc_id, text in texts
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (make_document_rows(TEXTS), DOCUMENTS_SCHEMA),
        "labels": (
            [(1, 1, 0), (None, None, None)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": ([(1, QUESTION), (None, None)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_each_stage_removes_only_expected_content(spark, folder, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run_with_conflicting_columns(session, docs_df, data_dir):
            stage_inputs[f"before {name}"] = docs_df
            return stage(session, with_conflicting_columns(docs_df), data_dir)

        return name, run_with_conflicting_columns

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, folder).collect()

    expected_texts = TEXTS
    dropped_id_before_stage = {
        "line_dedup": 4,
        "near_dedup": 3,
        "decontamination": 6,
        "packing": 7,
    }
    for stage_name, dropped_id in dropped_id_before_stage.items():
        expected_texts = [row for row in expected_texts if row[0] != dropped_id]
        if stage_name == "near_dedup":
            expected_texts[1] = (2, prose(7, 50))
        if stage_name == "decontamination":
            expected_texts.remove((5, ESSAY))
        docs_df = stage_inputs[f"before {stage_name}"]
        assert docs_df.dtypes == stage_inputs["before toxicity"].dtypes
        assert to_sorted_tuples(docs_df.collect()) == to_sorted_tuples(
            make_document_rows(expected_texts)
        )
    assert {piece.doc_id for piece in pieces} == {
        doc_id for doc_id, _ in expected_texts
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, folder, name, stage):
    assert (
        stage(spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), folder).collect()
        == []
    )
