"""Online, bounded-space bin packing of tokenised documents into training sequences."""

import bisect
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cubemill.llm.batches import MIB, split_batches
from cubemill.llm.encoding import ID_TYPE, Encoding
from cubemill.llm.frames import Batches, map_batches, materialise

# A sequence id is the partition id followed by a per-partition counter of this many bits.
_SERIAL_BITS = 32
_PARTITIONS_PER_MERGE = 8
_SEQUENCES_PER_BATCH = 256
_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "start", "length", "doc_tokens"], pa.int64()),
        **dict.fromkeys(["sequence_id", "offset"], pa.int64()),
        "ids": pa.binary(),
        "is_leftover": pa.bool_(),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass(order=True)
class Sequence:
    """A training sequence being packed, ordered by ascending remaining capacity (``room``)."""

    room: int
    sequence_id: int
    pieces: list[Piece] = field(default_factory=list, compare=False)

    def take(self, piece: Piece) -> Piece | None:
        """Append as much of ``piece`` as fits and return the remainder, if any."""
        piece, remainder = (
            piece.split(self.room) if len(piece.ids) > self.room else (piece, None)
        )
        # Copy the ids so that the source batch can be freed.
        self.pieces.append(piece._replace(ids=piece.ids.copy()))
        self.room -= len(piece.ids)
        return remainder


class BestFitPacker:
    """Online best-fit bin packer with a bounded number of open sequences."""

    def __init__(
        self, capacity: int, open_windows: int, max_padding: int, first_id: int = 0
    ):
        self.capacity = capacity
        self.open_windows = open_windows
        self.max_padding = max_padding
        self.open: list[Sequence] = []
        self._ids = count(first_id)

    def place(self, piece: Piece | None) -> Iterator[Sequence]:
        """Add a piece to the best-fitting sequence and yield any completed sequences.

        If the piece fits nowhere and no new sequence can be opened, the fullest one is closed. If
        its padding would exceed ``max_padding``, it is first filled with the start of the piece.
        """
        while piece is not None:
            best_idx = bisect.bisect_left(
                self.open, len(piece.ids), key=lambda seq: seq.room
            )
            if best_idx < len(self.open):
                seq = self.open.pop(best_idx)
            elif len(self.open) < self.open_windows or len(piece.ids) >= self.capacity:
                seq = Sequence(self.capacity, next(self._ids))
            elif (seq := self.open.pop(0)).room <= self.max_padding:
                yield seq
                continue
            piece = seq.take(piece)
            if seq.room:
                bisect.insort(self.open, seq)
            else:
                yield seq


def merge_leftovers(
    sequences: Iterable[Sequence], max_padding: int
) -> Iterator[Sequence]:
    """Fill the fullest sequences from the emptiest, splitting only to satisfy ``max_padding``."""
    pending = deque(sorted(sequences))
    while pending:
        target = pending.popleft()
        while pending and target.room > min(
            max_padding, len(pending[-1].pieces[-1].ids) - 1
        ):
            source = pending[-1]
            piece = source.pieces.pop()
            source.room += len(piece.ids)
            if (remainder := target.take(piece)) is not None:
                source.take(remainder)
            if not source.pieces:
                pending.pop()
        yield target


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    capacity: int = 4096,
    open_windows: int = 32,
    max_padding: int = 16,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens and return one row per piece.

    Each row has ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, and the token ``ids`` as little-endian uint32.
    Sequence ids are unique but not consecutive.

    Each partition is packed best-fit with up to ``open_windows`` open sequences. Only those still
    open at the end are shuffled, to be merged in groups of eight partitions. A document is split
    if it exceeds ``capacity``, or to keep a sequence's padding within ``max_padding``, a limit met
    by all but one sequence per merge. With ``max_padding=capacity``, only documents longer than
    ``capacity`` are split.

    A null or empty text is encoded as just the end token. Every row is packed, even if its id is
    null or duplicated.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding at least 0"
        )
    encoder = encoding.shipped(docs.sparkSession)

    def pack_partition(batches: Batches) -> Batches:
        first_id = TaskContext.get().partitionId() << _SERIAL_BITS
        packer = BestFitPacker(capacity, open_windows, max_padding, first_id)
        documents = (
            Piece(doc_id, len(ids), 0, ids)
            for batch in split_batches(batches, "text", 20 * MIB)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder().documents(batch["text"])
            )
        )
        completed = chain.from_iterable(map(packer.place, documents))
        while sequences := list(islice(completed, _SEQUENCES_PER_BATCH)):
            yield _to_rows(sequences)
        yield _to_rows(packer.open, is_leftover=True)

    def merge_group(table: pa.Table) -> pa.Table:
        return pa.table(
            _to_rows(merge_leftovers(_from_rows(table, capacity), max_padding))
        )

    schema = from_arrow_schema(_PIECE_SCHEMA).toDDL()
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    # Materialise so that a task retry cannot repack pieces under sequence ids already in use.
    pieces = materialise(
        map_batches(texts, pack_partition, schema), "pieces", apart_by="is_leftover"
    )
    partition_id = shiftright("sequence_id", _SERIAL_BITS)
    merged = (
        pieces.where("is_leftover")
        .groupBy(floor(partition_id / _PARTITIONS_PER_MERGE).alias("merge"))
        .applyInArrow(merge_group, schema)
    )
    return pieces.where("NOT is_leftover").unionByName(merged).drop("is_leftover")


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and piece ``lengths``.

    Sequences are padded to ``capacity`` unless their token count is a power of two.
    """
    ordered = sort_array(collect_list(struct("offset", "length", "ids")))
    n_tokens = F.sum("length")
    n_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity) * ID_TYPE.itemsize
    )
    ids = aggregate(ordered["ids"], lit(b""), lambda acc, chunk: concat(acc, chunk))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        rpad(ids, n_bytes.cast("int"), padding).alias("ids"),
        ordered["length"].alias("lengths"),
    )


def _to_rows(
    sequences: Iterable[Sequence], is_leftover: bool = False
) -> pa.RecordBatch:
    rows = []
    for seq in sequences:
        offset = 0
        for doc_id, doc_tokens, start, ids in seq.pieces:
            position = (seq.sequence_id, offset)
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    *position,
                    ids.tobytes(),
                    is_leftover,
                )
            )
            offset += len(ids)
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECE_SCHEMA)))


def _from_rows(table: pa.Table, capacity: int) -> Iterable[Sequence]:
    sequences: dict[int, Sequence] = {}
    for row in table.sort_by("offset").to_pylist():
        seq = sequences.setdefault(
            row["sequence_id"], Sequence(capacity, row["sequence_id"])
        )
        ids = np.frombuffer(row["ids"], ID_TYPE)
        seq.take(Piece(row["doc_id"], row["doc_tokens"], row["start"], ids))
    return sequences.values()
