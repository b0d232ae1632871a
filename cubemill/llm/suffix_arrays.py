"""Suffix array and longest common prefix (LCP) construction for one shard, in NumPy.

Suffix sorting uses SA-IS: Nong, Zhang and Chan, "Linear suffix array construction by almost pure
induced sorting" (2009). LCP construction follows Kärkkäinen, Manzini and Puglisi, "Permuted
longest-common-prefix array" (2009).
"""

import numpy as np

from cubemill.llm.batches import lengths_to_bounds, concat_ranges

_EMPTY = -1
_WAVE_BITS = 14
_SHORTEST_WAVE = 256
_LONGEST_WAVE = 1 << _WAVE_BITS


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order."""
    return _sort_suffixes(np.append(text.astype(np.uint16) + 1, np.uint16(0)))[1:]


def permuted_lcp(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``order``, indexed by text position.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position. Only the remaining, irreducible values need comparisons, done eight bytes at a time.
    """
    size = len(text)
    phi = np.full(size, size, np.int32)
    phi[order[1:]] = order[:-1]
    uint64_view = sliding_uint64_view(np.append(text, np.zeros(8, np.uint8)))
    irreducible = np.ones(size, bool)
    irreducible[1:] = (phi[1:] != phi[:-1] + 1) | (text[:-1] != text[phi[1:] - 1])

    match_ends = np.zeros(size, np.int32)
    starts = pos = np.flatnonzero(irreducible)
    pred_pos = phi[starts]
    while len(starts):
        difference = uint64_view[pos] ^ uint64_view[pred_pos]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(pos, pred_pos))
        match_ends[starts] = pos + step
        active = np.flatnonzero(step == 8)
        starts = starts[active]
        pos = pos[active] + 8
        pred_pos = pred_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def sliding_uint64_view(text: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes starting at each position as little-endian integers."""
    return np.ndarray(len(text) - 7, "<u8", np.ascontiguousarray(text), strides=1)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end in a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)

    lms_by_symbol = (
        np.sort(symbols[lms_starts].astype(np.int64) << 32 | lms_starts) & 2**32 - 1
    )
    _, s_suffixes = _induce(symbols, is_s_type, lms_by_symbol)
    seeds = s_suffixes.compress(is_lms.take(s_suffixes))
    names = _name_substrings(
        symbols, lms_starts, np.cumsum(is_lms, dtype=np.int32)[seeds] - 1
    )
    if int(names.max()) + 1 < len(names):
        seeds = lms_starts[_sort_suffixes(names)]

    l_suffixes, s_suffixes = _induce(symbols, is_s_type, seeds)
    _, is_l_slot = _buckets(symbols.compress(~is_s_type), symbols.compress(is_s_type))
    order = np.empty(len(symbols), np.int32)
    order[is_l_slot], order[~is_l_slot] = l_suffixes, s_suffixes
    return order


def _classify(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, i.e. those smaller than the next suffix.

    A run of equal symbols takes the type of its last position.
    """
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_run = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _name_substrings(
    symbols: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the leftmost S-type (LMS) substrings, given their sorted ``order``."""
    starts = lms_starts[order]
    lengths = np.diff(lms_starts, append=lms_starts[-1])[order] + 1
    differs = np.append(False, lengths[1:] != lengths[:-1])
    ties = np.flatnonzero(~differs)[1:]
    positions = concat_ranges(starts[ties], lengths[ties])
    prev_positions = positions + np.repeat(
        starts[ties - 1] - starts[ties], lengths[ties]
    )
    mismatches = np.flatnonzero(symbols[positions] != symbols[prev_positions])
    differs[
        ties[lengths_to_bounds(lengths[ties]).searchsorted(mismatches, "right") - 1]
    ] = True
    ranks = np.cumsum(differs)
    names = np.empty(len(order), np.min_scalar_type(ranks[-1]))
    names[order] = ranks
    return names


def _induce(
    symbols: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L-type and S-type suffixes, each in the order induced by the sorted ``seeds``."""
    l_suffixes = _scan_buckets(symbols, ~is_s_type, seeds)
    l_seeds = l_suffixes.compress(is_s_type.take(l_suffixes - 1))
    # The S-type pass mirrors the L-type pass. It cannot induce the sentinel, which sorts first.
    is_inducible = np.append(is_s_type[:-1], False)
    s_suffixes = _scan_buckets(symbols.max() - symbols, is_inducible, l_seeds[::-1])
    return l_suffixes, np.append(np.int32(len(symbols) - 1), s_suffixes[::-1])


def _buckets(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket two symbol arrays together; return bucket offsets and a mask of ``first``'s slots."""
    n_buckets = int(max(first.max(initial=0), second.max(initial=0))) + 1
    counts = np.column_stack(
        [np.bincount(group, minlength=n_buckets) for group in (first, second)]
    )
    is_first = np.repeat(np.tile([True, False], n_buckets), counts.ravel())
    return lengths_to_bounds(counts.ravel())[:-1:2].copy(), is_first


def _scan_buckets(
    symbols: np.ndarray, is_inducible: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Run one induced sorting pass, inserting each inducible predecessor at its bucket's head.

    All slots before the first empty one are final, so they are scanned as one vectorized block.
    """
    heads, is_induced = _buckets(symbols.compress(is_inducible), symbols.take(seeds))
    slots = np.full(len(is_induced), _EMPTY)
    slots[~is_induced] = seeds
    prev_symbol = np.roll(np.where(is_inducible, symbols, np.int32(-1)), 1)
    indices = np.arange(_LONGEST_WAVE)
    cursor, block_size = 0, _SHORTEST_WAVE
    while cursor < len(slots):
        block = slots[cursor : cursor + block_size]
        if block[first_empty := block.argmin()] == _EMPTY:
            block = block[:first_empty]
        cursor += len(block)
        block_size = min(_SHORTEST_WAVE + 3 * len(block), _LONGEST_WAVE)

        # Sort keys pack a predecessor's symbol and block offset. Non-inducible ones are negative.
        keys = (
            prev_symbol.take(block).astype(np.int64) << _WAVE_BITS
            | indices[: len(block)]
        )
        keys.sort()
        keys = keys[keys.searchsorted(0) :]
        buckets = keys >> _WAVE_BITS
        ranks = indices[: len(keys)]
        first_in_bucket = ranks.copy()
        first_in_bucket[1:] *= buckets[1:] != buckets[:-1]
        target_slots = (
            heads.take(buckets) + ranks - np.maximum.accumulate(first_in_bucket)
        )
        slots[target_slots] = block.take(keys & _LONGEST_WAVE - 1) - 1
        heads[buckets] = target_slots + 1
    return slots[is_induced]
