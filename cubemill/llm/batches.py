"""Utilities for processing Arrow batches within a task in chunks of bounded byte size."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIB = 1 << 20


def release_memory() -> None:
    """Release unused memory to the OS, since executors keep idle Python workers alive."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. A larger item gets its own slice."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], payload_col: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``payload_col`` holds at most about ``max_bytes`` in each."""
    for batch in batches:
        for chunk in slice_by_size(byte_lengths(batch[payload_col]), max_bytes):
            yield batch[chunk]


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, payload_col: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like :func:`split_batches` for rows sorted by ``key_col``, but split only between keys."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_bounds = run_bounds(rows[key_col].to_numpy())
        *full_chunks, last_chunk = slice_by_size(
            np.add.reduceat(byte_lengths(rows[payload_col]), group_bounds[:-1]),
            max_bytes,
        )
        for chunk in full_chunks:
            yield rows[group_bounds[chunk.start] : group_bounds[chunk.stop]]
        remainder = rows[group_bounds[last_chunk.start] :]
    if remainder is not None:
        yield remainder


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one integer per distinct word, over the words of each text."""
        return np.diff(lengths_to_bounds(word_values[self.codes])[self.bounds])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode so costly work runs once per unique word."""
    tokens = pc.ascii_split_whitespace(texts)
    bounds = lengths_to_bounds(pc.list_value_length(tokens).fill_null(0).to_numpy())
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        bounds - empty_indices.searchsorted(bounds),
    )
