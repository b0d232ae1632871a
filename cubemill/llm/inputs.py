"""Corpus table readers and default settings for the built-in jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cubemill.llm.encoding import Encoding
from cubemill.sources.inputs import input_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(input_path(data_dir, table))


def is_held_out() -> Column:
    """Return a predicate for the test split: one third of ids, excluded from training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out test split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_training_encoding(directory: str | None = None) -> Encoding:
    """Return the encoding for sequence packing: BPE with end-of-word markers and EOS id 2."""
    return Encoding(
        tokenizer_file("word_bpe_49k.json", directory), end_id=2, by_word=True
    )
