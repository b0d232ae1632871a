"""Queries that apply each text operator to a full table. Each takes ``(spark, data_dir)``.

Where a query has a plain SQL equivalent, it is stored in this package as ``<query>.sql``.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    substring_index,
)

from cubemill.cluster import new_shared_path
from cubemill.llm import archives, inputs
from cubemill.llm.decontamination import measure_contamination
from cubemill.llm.extraction import BlockClassifier, extract_main_text
from cubemill.llm.inputs import read_table
from cubemill.llm.line_dedup import remove_repeated_lines
from cubemill.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from cubemill.llm.neighbours import PermutationIndex
from cubemill.llm.packing import pack_documents
from cubemill.llm.substring_dedup import remove_repeated_substrings
from cubemill.llm.token_counts import UnigramVocabulary, count_tokens
from cubemill.llm.toxicity import ToxicityModel, score_toxicity


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, BlockClassifier.fit(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, inputs.read_training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        inputs.is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
        "n_clauses",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        inputs.tokenizer_file("piece_bpe_32k.model")
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counts.select("doc_id", "n_pre_tokens", "n_tokens", "log_prob")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), similarity
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), inputs.load_training_encoding()
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 100 bytes.

    Returns each document's removal counts and a digest of its remaining content.
    """
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans in the documents, keeping the first occurrence."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_lines_removed")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to shared storage, read the records back and return their metadata.

    Length and digest are computed from the payload for responses. Revisits have no payload, so
    their values are read from the header.
    """
    path = new_shared_path(spark, "archive")
    archives.write_pages(read_table(spark, data_dir, "pages"), path)
    page_id, original_id = map(
        archives.numeric_field, (archives.PAGE_ID, archives.ORIGINAL_PAGE_ID)
    )
    payload_cols = [
        length("payload").cast("long"),
        archives.base32_sha1(col("payload")),
    ]
    header_cols = [
        archives.numeric_field(archives.PAYLOAD_LENGTH),
        substring_index("payload_digest", ":", -1),
    ]
    responses = archives.read_records(spark, path).filter("record_type = 'response'")
    revisits = archives.read_records(spark, path, payloads=False).filter(
        "record_type = 'revisit'"
    )
    return (
        responses.select(page_id, *payload_cols, "record_type", original_id)
        .union(revisits.select(page_id, *header_cols, "record_type", original_id))
        .toDF("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 13-gram overlap with benchmark items and summarise the items hit."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0")
    )


def plain_sql(query_name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query."""
    return (files(__name__) / f"{query_name}.sql").read_text(encoding="utf-8")
