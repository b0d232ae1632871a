"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)``. ``data_dir`` contains the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last returns only the columns of
``documents``. Null and empty texts pass all filters and are packed as a single end-of-text token;
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cubemill.llm import inputs
from cubemill.llm.decontamination import drop_contaminated
from cubemill.llm.frames import materialise
from cubemill.llm.line_dedup import remove_repeated_lines
from cubemill.llm.near_duplicates import drop_near_duplicates
from cubemill.llm.packing import pack_documents
from cubemill.llm.toxicity import ToxicityModel, drop_toxic

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more. Rows are scored on their text only."""
    model = ToxicityModel.fit(docs, inputs.read_training_labels(spark, data_dir))
    return drop_toxic(docs.select(DOCUMENT_COLUMNS), model)


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove repeats of earlier three-line spans and drop documents with no lines left.

    ``n_chars`` is recomputed for shortened texts. Duplicate rows are processed identically and
    left for the next stage to deduplicate.
    """
    has_removed_lines = col("n_lines_removed") > 0
    return (
        remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
        .filter(~has_removed_lines | (col("n_lines_removed") < col("n_lines")))
        .withColumn(
            "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, clustering documents at 80% similarity of five-word shingles.

    The row with the smallest id in each cluster is kept. Rows with a null id are deduplicated by text.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words are covered by benchmark 13-grams."""
    benchmark_df = inputs.read_table(spark, data_dir, "benchmark")
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark_df)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split each document into chunks of token ids and pack them into 4,096-token sequences."""
    return pack_documents(docs, inputs.load_training_encoding())


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output in shared storage."""
    docs = inputs.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name)
    return docs
