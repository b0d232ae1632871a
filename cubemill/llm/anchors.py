"""Compute anchors: content-defined fingerprints used as keys to group identical text spans.

A window's anchor is its fixed-length substring with the minimum hash (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Identical windows have the same anchor, and adjacent windows usually
share one, so a text has far fewer anchors than windows.
"""

from typing import NamedTuple

import numpy as np

from cubemill.llm.batches import run_bounds, splitmix64
from cubemill.llm.suffix_arrays import sliding_uint64_view

# Process windows in blocks that fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
# Hash collisions only group more windows together, so 48 bits are enough.
_ANCHOR_MASK = np.uint64(2**48 - 1)


class AnchorSpans(NamedTuple):
    """Runs of windows that share an anchor, with window start offsets in ``[start, stop)``."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    recurs_within: np.ndarray


def find_anchor_spans(
    data: np.ndarray, bounds: np.ndarray, window: int, long: bool = False
) -> AnchorSpans:
    """Group the windows of each text ``data[bounds[i]:bounds[i + 1]]`` into spans by anchor.

    An anchor covers a third of a window, or 90% if ``long`` is true, in whole 8-byte words.
    """
    anchor_bytes = window * 9 // 10 if long else window // 3
    change_offsets, anchors = _find_anchor_changes(
        data, window, max(1, anchor_bytes // 8)
    )
    start_limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    split_points = np.sort(np.concatenate([change_offsets, bounds, start_limits]))
    start, stop = split_points[:-1], split_points[1:]
    text_indices = np.searchsorted(bounds[:-1], start, "right") - 1
    is_valid = (start < stop) & (start < start_limits[text_indices])
    text_indices = text_indices[is_valid]
    start = start[is_valid]
    stop = stop[is_valid]
    anchor = anchors[np.searchsorted(change_offsets, start, "right") - 1]

    # Periodic text repeats the same anchor, so merge consecutive repeats into one span.
    runs = run_bounds(text_indices, anchor)
    first, last = runs[:-1], runs[1:] - 1
    text_offsets = bounds[text_indices[first]]
    return AnchorSpans(
        text_indices[first],
        start[first] - text_offsets,
        stop[last] - text_offsets,
        anchor[first],
        last > first,
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new anchors' hashes."""
    num_candidates = window - 8 * anchor_words + 1
    position_mask = np.uint64((1 << (_BLOCK_SIZE + window).bit_length()) - 1)
    positions = np.arange(_BLOCK_SIZE + window, dtype=np.uint64)
    change_offsets = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_position = -1
    for block_start in range(0, len(data) - window + 1, _BLOCK_SIZE):
        hashes = _substring_hashes(
            data[block_start : block_start + _BLOCK_SIZE + window - 1], anchor_words
        )
        minima = _sliding_minimum(
            hashes & ~position_mask | positions[: len(hashes)], num_candidates
        )
        anchor_positions = (minima & position_mask).view(np.int64)
        change_indices = np.flatnonzero(
            np.diff(anchor_positions, prepend=prev_position - block_start) != 0
        )
        change_offsets.append(change_indices + block_start)
        anchors.append(hashes[anchor_positions[change_indices]] & _ANCHOR_MASK)
        prev_position = anchor_positions[-1] + block_start
    return np.concatenate(change_offsets), np.concatenate(anchors).view(np.int64)


def _substring_hashes(data: np.ndarray, num_words: int) -> np.ndarray:
    """Hash the ``8 * num_words`` bytes starting at each offset."""
    word_hashes = splitmix64(sliding_uint64_view(data).copy())
    count = len(word_hashes) - 8 * (num_words - 1)
    hashes = word_hashes[:count].copy()
    for word_idx in range(1, num_words):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[8 * word_idx : 8 * word_idx + count]
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
