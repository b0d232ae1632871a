"""Read and write WARC (ISO 28500) records, uncompressed or with one gzip member per record."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_BLANK_LINE = b"\r\n\r\n"
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")

# A gzip header whose "sl" extra field stores the member's compressed and uncompressed sizes.
# Crawlers write it so that readers can skip a record without decompressing it.
_SIZED_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_TWO_NUMBERS, _TWO_NUMBERS_BYTES = "<II", 8
_MEMBER_HEADER_BYTES = len(_SIZED_MEMBER_PREFIX) + _TWO_NUMBERS_BYTES
_PEEK_BYTES = 1024


class WarcError(ValueError):
    """Raised when an archive is corrupt or truncated."""


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and a lazy reader for its content block.

    ``read_block`` may be called at most once, before advancing to the next record.
    """

    fields: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding header control characters."""
    lines = (
        _CONTROL_CHARACTERS.sub(lambda match: quote(match[0]), f"{name}: {value}")
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    )
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its size in the header."""
    # Strip the zlib header and checksum to get the raw deflate data.
    deflated = zlib.compress(record, level)[2:-4]
    member_size = _MEMBER_HEADER_BYTES + len(deflated) + _TWO_NUMBERS_BYTES
    size_field = struct.pack(_TWO_NUMBERS, member_size, len(record))
    trailer = struct.pack(_TWO_NUMBERS, zlib.crc32(record), len(record))
    return b"".join([_SIZED_MEMBER_PREFIX, size_field, deflated, trailer])


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a buffered, seekable archive, decoding content blocks on demand.

    Unread blocks are skipped with a seek if the file is uncompressed or its gzip members store
    their size. In other gzip files they must be decompressed, and are then discarded.
    """
    offset = 0
    while (header := file.read(_MEMBER_HEADER_BYTES))[
        :-_TWO_NUMBERS_BYTES
    ] == _SIZED_MEMBER_PREFIX:
        member_size, _ = struct.unpack_from(
            _TWO_NUMBERS, header, len(_SIZED_MEMBER_PREFIX)
        )
        yield _peek_member(file, header, offset + member_size)
        _skip_to(file, offset := offset + member_size)
    file.seek(offset)
    yield from _read_stream(
        gzip.GzipFile(fileobj=file) if header[:2] == b"\x1f\x8b" else file
    )


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its decoded head (start line and headers) and raw body."""
    head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return head.decode("latin-1"), b"".join(body)


def _peek_member(file: BinaryIO, gzip_header: bytes, end: int) -> Record:
    """Decompress just enough of a gzip member to parse the record header."""
    inflater, buffer, pending = zlib.decompressobj(wbits=31), b"", gzip_header
    while _BLANK_LINE not in buffer:
        pending += file.read(max(0, min(_PEEK_BYTES, end - file.tell())))
        chunk, pending = (
            inflater.decompress(pending, _PEEK_BYTES),
            inflater.unconsumed_tail,
        )
        if not chunk:
            raise WarcError("a record's header has no end")
        buffer += chunk
    warc_header, _, block_prefix = buffer.partition(_BLANK_LINE)
    fields = _read_fields(io.BytesIO(warc_header + _BLANK_LINE))
    length = int(fields["content-length"])

    def read_block() -> bytes:
        block = block_prefix + inflater.decompress(
            pending + file.read(end - file.tell())
        )
        if not inflater.eof:
            raise WarcError("the last record is cut short")
        return block[:length]

    return Record(fields, read_block)


def _read_stream(stream: BinaryIO) -> Iterator[Record]:
    while fields := _read_fields(stream):
        end = stream.tell() + (length := int(fields["content-length"]))
        yield Record(fields, lambda size=length: stream.read(size))
        _skip_to(stream, end)


def _skip_to(stream: BinaryIO, position: int) -> None:
    if stream.tell() < position:
        stream.seek(position - 1)
        if not stream.read(1):
            raise WarcError("the last record is cut short")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse the next record's header fields, or return an empty dict at the end of the archive."""
    lines = (
        line.decode(errors="replace").rstrip("\r\n")
        for line in iter(stream.readline, b"")
    )
    version = next(filter(None, lines), None)
    if version is None:
        return {}
    if not version.startswith("WARC/"):
        raise WarcError(f"a record begins with {version[:40]!r}")
    fields, name = {}, ""
    for line in lines:
        if not line:
            if not fields.get("content-length", "").isdecimal():
                raise WarcError("a record does not state its length")
            return fields
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.lower()] = value.strip(" \t")
    raise WarcError("a record's header has no end")
