"""The ``warc`` data source, which exposes web archives as a table with one row per record.

Filters on header columns are pushed down and evaluated as soon as a header is parsed, so the
content blocks of non-matching records are never decoded. Set ``payloads=false`` to skip all blocks.

Paths can be on any file system that PyArrow supports: shared mounts, HDFS, S3 or GCS.
"""

import gzip
import io
import operator
import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cubemill.cluster import register_pickle_by_value
from cubemill.llm.batches import MIB, slice_by_size
from cubemill.llm.warc_records import (
    WarcError,
    encode_record,
    gzip_member,
    read_records,
    split_http,
)

# Header fields with a dedicated column. The rest go in the ``fields`` map, keyed by lowercase name.
NAMED_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
_HEADER_COLUMN_TYPES = {
    **dict.fromkeys(NAMED_FIELDS, pa.string()),
    "content_length": pa.int64(),
}
_RECORD_SCHEMA = pa.schema(
    {
        **_HEADER_COLUMN_TYPES,
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
_BATCH_BYTES, _ROW_BYTES = 8 * MIB, 1024
_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable filter pushdown."""
    register_pickle_by_value()
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(source.DataSource):
    """Reads a file or a directory of ``.warc`` and ``.warc.gz`` files, and appends to a directory.

    Read options: ``payloads`` and ``partition_bytes`` (size limit for packing small files into one
    partition). Write options: ``gzip_level`` (0 for no compression) and ``file_bytes`` (file
    rollover size). Writes require only the ``record_type``, ``record_id`` and ``date`` columns.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(_RECORD_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or name a new folder"
            )
        if missing := {"record_type", "record_id", "date"} - set(schema.names):
            raise ValueError(f"records need the columns {', '.join(sorted(missing))}")
        return WarcWriter(self.options)


class WarcReader(source.DataSourceReader):
    """Reads one partition per large file or group of small files, with header filter pushdown."""

    def __init__(self, options: Mapping[str, str]):
        self.location = options["path"]
        self.with_payloads = options.get("payloads", "true").lower() != "false"
        self.partition_bytes = int(options.get("partition_bytes", 16 * MIB))
        self.conditions: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self.conditions = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[source.InputPartition]:
        filesystem, path = _resolve_location(self.location)
        archives = [filesystem.get_file_info(path)]
        if not archives[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            archives = sorted(filter(_is_archive, entries), key=lambda file: file.path)
        groups = slice_by_size([file.size for file in archives], self.partition_bytes)
        partition_paths = [[file.path for file in archives[group]] for group in groups]
        return [source.InputPartition(paths) for paths in partition_paths or [[]]]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(self._read_file, partition.value))
        for first in rows:
            batch = _take_until_size(chain([first], rows), _BATCH_BYTES, _size_of_row)
            yield pa.RecordBatch.from_pylist(list(batch), _RECORD_SCHEMA)

    def _read_file(self, path: str) -> Iterator[dict]:
        filesystem, _ = _resolve_location(self.location)
        try:
            with io.BufferedReader(filesystem.open_input_file(path), MIB // 4) as file:
                for fields, read_block in read_records(file):
                    row = {
                        col: fields.pop(key.lower(), None)
                        for col, key in NAMED_FIELDS.items()
                    }
                    row |= {
                        "content_length": int(fields.pop("content-length")),
                        "file": path,
                    }
                    if all(
                        _evaluate_filter(condition, row)
                        for condition in self.conditions
                    ):
                        content = (
                            _parse_content(row, read_block())
                            if self.with_payloads
                            else {}
                        )
                        yield {**row, **content, "fields": fields}
        except (WarcError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise WarcError(f"{path}: {error}") from error


@dataclass
class WrittenFiles(source.WriterCommitMessage):
    """Commit message listing the files written by one task."""

    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes hidden temporary files and renames those of successful tasks on commit.

    Output from failed or lost task attempts stays hidden, so retries never duplicate records.
    """

    def __init__(self, options: Mapping[str, str]):
        self.location = options["path"]
        self.gzip_level = int(options.get("gzip_level", 1))
        self.file_bytes = int(options.get("file_bytes", 128 * MIB))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, output_dir = _resolve_location(self.location)
        filesystem.create_dir(output_dir)
        rows = (
            row
            for batch in iterator
            for start in range(0, len(batch), 256)
            for row in batch.slice(start, 256).to_pylist()
        )
        records, names = map(self._encode, rows), []
        for first in records:
            names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self.gzip_level else ''}")
            with filesystem.open_output_stream(
                f"{output_dir}/.{names[-1]}", None, MIB
            ) as file:
                for record in _take_until_size(
                    chain([first], records), self.file_bytes, len
                ):
                    file.write(record)
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, output_dir = _resolve_location(self.location)
        filesystem.create_dir(output_dir)
        for name in _written_file_names(messages):
            filesystem.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, output_dir = _resolve_location(self.location)
        for name in _written_file_names(messages):
            filesystem.delete_file(f"{output_dir}/.{name}")

    def _encode(self, row: dict) -> bytes:
        fields = {field: row.get(col) for col, field in NAMED_FIELDS.items()}
        block = row.get("payload") or b""
        if (http_head := row.get("http_head")) is not None:
            block = http_head.encode("latin-1", "replace") + b"\r\n\r\n" + block
        record = encode_record(fields | dict(row.get("fields") or ()), block)
        return gzip_member(record, self.gzip_level) if self.gzip_level else record


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    has_scheme = bool(urlparse(location).scheme)
    return fs.FileSystem.from_uri(location if has_scheme else os.path.abspath(location))


def _is_archive(file: fs.FileInfo) -> bool:
    name = file.base_name
    return (
        file.is_file
        and name.endswith((".warc", ".warc.gz"))
        and not name.startswith(".")
    )


def _written_file_names(messages: list[WrittenFiles | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _take_until_size(items: Iterator, limit: int, size_fn: Callable) -> Iterator:
    """Yield items until their cumulative size reaches or exceeds ``limit``."""
    for item in items:
        yield item
        if (limit := limit - size_fn(item)) <= 0:
            return


def _size_of_row(row: dict) -> int:
    return _ROW_BYTES + len(row.get("payload", b""))


def _parse_content(row: dict, block: bytes) -> dict:
    if block and (row["content_type"] or "").startswith("application/http"):
        return dict(zip(("http_head", "payload"), split_http(block)))
    return {"payload": block}


def _is_header_filter(condition: source.Filter) -> bool:
    if isinstance(condition, source.Not):
        return _is_header_filter(condition.child)
    supported = (
        *_COMPARISONS,
        source.In,
        source.IsNull,
        source.IsNotNull,
        source.EqualNullSafe,
    )
    return (
        isinstance(condition, supported)
        and ".".join(condition.attribute) in _HEADER_COLUMN_TYPES
    )


def _evaluate_filter(condition: source.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning ``None`` for unknown."""
    if isinstance(condition, source.Not):
        return (
            None
            if (result := _evaluate_filter(condition.child, row)) is None
            else not result
        )
    value = row[condition.attribute[0]]
    if isinstance(condition, (source.IsNull, source.IsNotNull)):
        return (value is None) == isinstance(condition, source.IsNull)
    if isinstance(condition, source.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, source.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
