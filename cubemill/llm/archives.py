"""Archive web pages as WARC records with deduplicated payloads."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    regexp_replace,
    sha1,
    sha2,
    substring,
    translate,
    try_element_at,
    unhex,
    when,
)

from cubemill.cluster import truncate_lineage
from cubemill.llm import warc_source
from cubemill.operators.joins import sort_merge_join

# Custom header fields that trace a record to its source row without reading other records.
PAGE_ID = "Page-ID"
ORIGINAL_PAGE_ID = "Refers-To-Page-ID"
PAYLOAD_LENGTH = "Payload-Length"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_pages(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Append one record per row of ``pages_df`` (``page_id``, ``url``, ``html``) to ``output_dir``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among duplicate payloads of
    at least ``min_revisit_bytes``, the smallest ``page_id`` is written as a response and the rest
    as revisits that refer to it. Rows tied on the smallest id are all responses. Null ids sort
    last, and the header field for a null id or URL is omitted. ``date`` defaults to now.

    ``output_dir`` must be accessible from every executor. Duplicates are counted by digest before
    any shuffle, and the pages are shuffled once.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_df = pages_df.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        # Deduplicate on SHA-256, since the archive's SHA-1 digest is open to collision attacks.
        unhex(sha2(payload, 256)).alias("identity"),
    )
    originals_df = (
        hashed_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("identity")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined_df = sort_merge_join(
        hashed_df, truncate_lineage(originals_df), ["identity"], "left"
    )
    records_df = _to_warc_records(joined_df, date or datetime.now(timezone.utc))
    warc_source.register(pages_df.sparkSession)
    records_df.write.format("warc").mode("append").save(output_dir)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read WARC records from a file or directory; see :mod:`cubemill.llm.warc_source`.

    Call this again for each query, because Spark retains the filters it has pushed down to a loaded
    Python data source. A corrupt archive fails the read with an error that names the file.
    """
    warc_source.register(spark)
    return spark.read.format("warc").option("payloads", payloads).load(path)


def numeric_field(name: str) -> Column:
    """Extract a header field that has no dedicated column and cast it to long."""
    return try_element_at("fields", lit(name.lower())).try_cast("long")


def base32_sha1(data: Column) -> Column:
    """Compute the WARC payload digest: SHA-1 encoded as 32 uppercase base32 digits."""
    hex_digest = sha1(data)
    groups = (conv(substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 41, 10))
    digits = concat(*(lpad(group, 8, "0") for group in groups))
    return translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def _to_warc_records(pages_df: DataFrame, date: datetime) -> DataFrame:
    page_id = col("page_id")
    original_id = col("original")
    payload_length = length("payload")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(page_id)
    fields = {
        PAGE_ID: page_id,
        PAYLOAD_LENGTH: payload_length,
        ORIGINAL_PAGE_ID: when(is_revisit, original_id),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
    }
    names = map(lit, fields)
    values = (value.cast("string") for value in fields.values())
    header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return pages_df.withColumn("digest", base32_sha1(col("payload"))).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_id).alias("record_id"),
        lit(f"{date.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        col("url").alias("target_uri"),
        concat(lit("sha1:"), "digest").alias("payload_digest"),
        when(is_revisit, _record_id(original_id)).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(array(*names), array(*values)).alias("fields"),
        concat(lit(header_prefix), payload_length.cast("string")).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID, so that a revisit can reference its response without a lookup."""
    hex_digest = md5(concat_ws(":", page_id.cast("string"), "digest"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
