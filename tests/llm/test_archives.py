import gzip
import io

import pyarrow as pa
import pytest
from pyspark.sql import datasource as source

from cubemill.llm import archives, queries
from cubemill.llm.warc_records import (
    WarcError,
    encode_record,
    gzip_member,
    read_records,
)
from cubemill.llm.warc_source import WarcReader, WarcWriter
from tests.llm.corpus import (
    assert_matches_sql,
    to_sorted_tuples,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
FRAMINGS = {
    "plain": bytes,
    "gzip": gzip.compress,
    "sized": lambda record: gzip_member(record, 1),
}

# Synthetic WARC records.
BLOCKS = [
    b"",
    prose(1, 5000).encode(),
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
]
RECORDS = [
    encode_record({"WARC-Type": record_type, "WARC-Target-URI": uri}, block)
    for record_type, uri, block in zip(
        ["warcinfo", "resource", "metadata"],
        [None, "http://a.example/" + "x" * 5000, "b"],
        BLOCKS,
    )
]


def read_record_types(path, *filters):
    reader = WarcReader({"path": str(path)})
    assert list(reader.pushFilters(list(filters))) == []
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row["record_type"] for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("frame", FRAMINGS.values(), ids=FRAMINGS)
def test_blocks_can_be_read_or_skipped(frame):
    data = b"".join(map(frame, RECORDS))
    assert [record.read_block() for record in read_records(io.BytesIO(data))] == BLOCKS
    metadata_records = (
        record
        for record in read_records(io.BytesIO(data))
        if record.fields["warc-type"] == "metadata"
    )
    assert [record.read_block() for record in metadata_records] == BLOCKS[2:]


@pytest.mark.parametrize("frame", FRAMINGS.values(), ids=FRAMINGS)
def test_truncated_archive_error_includes_file_name(frame, tmp_path):
    (tmp_path / "cut.warc").write_bytes(frame(RECORDS[1])[:-900])
    with pytest.raises(WarcError, match="cut.warc"):
        read_record_types(tmp_path)


def test_filtered_out_payloads_are_not_decoded(tmp_path):
    members = [gzip_member(record, 1) for record in RECORDS]
    assert gzip.decompress(b"".join(members)) == b"".join(RECORDS)
    # Corrupt the second record's payload so that decoding it fails.
    members[1] = members[1][:-500] + bytes(500)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    resource_filter = source.EqualTo(("record_type",), "resource")
    assert read_record_types(tmp_path, source.Not(resource_filter)) == [
        "warcinfo",
        "metadata",
    ]
    host_filter = source.StringStartsWith(("target_uri",), "http://a.example/")
    assert read_record_types(tmp_path, source.Not(host_filter)) == ["metadata"]
    with pytest.raises(WarcError):
        read_record_types(tmp_path, resource_filter)


def test_small_files_share_a_partition_and_hidden_files_are_ignored(tmp_path):
    for name, size in {"a": 40, "b": 40, "c": 500, "d": 40, ".attempt": 40}.items():
        (tmp_path / f"{name}.warc").write_bytes(bytes(size))
    partitions = WarcReader(
        {"path": tmp_path.as_uri(), "partition_bytes": "100"}
    ).partitions()
    assert [[path[-6] for path in partition.value] for partition in partitions] == [
        ["a", "b"],
        ["c"],
        ["d"],
    ]


@pytest.mark.parametrize("gzip_level", ["0", "6"])
def test_only_committed_task_attempt_is_read(tmp_path, gzip_level):
    writer = WarcWriter(
        {"path": str(tmp_path), "gzip_level": gzip_level, "file_bytes": "1"}
    )
    batch = pa.record_batch({"record_type": ["resource"] * 2, "payload": [b"a", b"b"]})
    _orphaned, aborted, committed = (writer.write(iter([batch])) for _ in range(3))
    assert read_record_types(tmp_path) == []
    writer.abort([aborted, None])
    writer.commit([committed])
    assert read_record_types(tmp_path) == ["resource"] * 2
    assert len(committed.names) == 2


def test_header_filters_are_pushed_down_to_scan(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(RECORDS))
    condition = "record_type IN ('resource', 'warcinfo') AND content_length > 0"
    filtered_df = archives.read_records(spark, str(tmp_path)).filter(condition)
    assert [row.payload for row in filtered_df.collect()] == [BLOCKS[1]]
    assert "BatchScan" in get_executed_plan(
        filtered_df
    ) and " Filter " not in get_executed_plan(filtered_df)


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.archived_pages(spark, data_dir)
    assert_matches_sql(result_df, queries.plain_sql("archived_pages"), data_dir)


def test_query_reports_original_payload_size_and_digest_for_revisits(
    spark, data_dir, tmp_path
):
    rows = [
        (5, "u", "é"),
        (3, "u", "é"),
        (4, None, None),
        (9, "u", ""),
        (7, "u", "own"),
    ]
    spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = sorted(queries.archived_pages(spark, str(tmp_path)).collect())
    assert [
        (page_id, size, record_type, original_id)
        for page_id, size, _, record_type, original_id in actual
    ] == [
        (3, 2, "response", None),
        (4, 0, "response", None),
        (5, 2, "revisit", 3),
        (7, 3, "response", None),
        (9, 0, "revisit", 4),
    ]
    assert (
        actual[1].payload_digest
        == actual[4].payload_digest
        == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    long_text = prose(2, 300_000)
    archive_dir = str(tmp_path / "archive")
    rows = [
        (1, "a\r\nWARC-Type: x", long_text),
        (None, None, long_text),
        (2, "é", "ab"),
        (3, "c", "ab"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[0]], PAGES_SCHEMA)
    )
    archives.write_pages(pages_df, archive_dir, min_revisit_bytes=3)
    records = archives.read_records(spark, archive_dir).collect()
    actual = [
        (
            record.fields.get("page-id"),
            record.record_type,
            record.target_uri,
            record.payload,
        )
        for record in records
    ]
    assert to_sorted_tuples(actual) == [
        *[("1", "response", "a%0D%0AWARC-Type: x", long_text.encode())] * 2,
        ("2", "response", "é", b"ab"),
        ("3", "response", "c", b"ab"),
        (None, "revisit", None, b""),
    ]
    original_ids = {
        record.record_id for record in records if record.fields.get("page-id") == "1"
    }
    assert {record.refers_to for record in records} == {None, *original_ids}


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archives.write_pages(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "archive")
    )
    assert archives.read_records(spark, str(tmp_path / "archive")).collect() == []
