"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string"
TABLES = ("documents", "pages", "labels", "benchmark", "embeddings")

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    """value findings variant start line lines window data home anchor score n_clauses
    n_tokens n_lines n_words n_hit item_ids contaminated identity place node parent component_id
    term document position pos col words ids offset sequence_id payload digest original shard block
    rank is_toxic count kept""".split()
)


def prose(seed, num_words):
    """Generate text of random words that rarely repeat, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=6)) for _ in range(num_words)
    )


def documents(spark, rows, num_partitions=3):
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(num_partitions)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("theirs")))


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def assert_matches_sql(result_df, sql, data_dir):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = pa.table(conn.sql(sql))
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    sort_key = actual.column_names[0]
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )


@contextmanager
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles stay partitioned like large ones."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
