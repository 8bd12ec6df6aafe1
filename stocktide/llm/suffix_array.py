"""Build a shard's suffix array by induced sorting (SA-IS) and its permuted longest-common-prefix (PLCP) array.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).

A suffix is S-type if it is smaller than the next suffix and L-type if it is larger. An LMS (leftmost S-type) suffix
is an S-type suffix that directly follows an L-type suffix.
"""

import numpy as np

from stocktide.llm.batches import lengths_to_offsets

_EMPTY = -1

# With fewer consecutive filled slots than this, a plain loop is faster than vectorized operations.
_MIN_VECTORIZED_BATCH_SIZE = 96


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of `data` in lexicographic order."""
    symbols = np.append(np.frombuffer(data, np.uint8).astype(np.int32) + 1, np.int32(0))
    return _sort_suffixes(symbols)[1:] if data else np.empty(0, np.int64)


def build_plcp_array(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix and its predecessor in `suffix_array`, indexed by text position.

    If a suffix and its predecessor are preceded by the same byte, the value is one less than at the previous position.
    Only the remaining, irreducible values are computed by comparing bytes.
    """
    previous = np.full(len(data), len(data))
    previous[suffix_array[1:]] = suffix_array[:-1]
    preceding_byte = np.concatenate(
        [[-1], np.frombuffer(data, np.uint8)[:-1], [-2]], dtype=np.int16
    )
    irreducible = np.flatnonzero(
        preceding_byte[: len(data)] != preceding_byte[previous]
    )
    match_ends = np.zeros(len(data), np.int64)
    limits = len(data) - np.maximum(irreducible, previous[irreducible])
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, previous[irreducible], limits
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(data))


def sliding_uint64_words(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset from 0 to `len(data)` inclusive."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of two or more symbols that end in a unique 0 sentinel."""
    is_s_type = _classify_suffix_types(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _SuffixBuckets(symbols, is_s_type)
    approx_order = buckets.induce(
        _sort_by_key(symbols[lms_positions], lms_positions)[1]
    )
    sorted_lms = approx_order[is_lms[approx_order]]
    ranks = _rank_lms_substrings(
        symbols, lms_positions, (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    )
    has_ties = ranks.max() + 1 < len(ranks)
    return buckets.induce(
        lms_positions[_sort_suffixes(ranks)] if has_ties else sorted_lms
    )


def _classify_suffix_types(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A run of equal symbols takes the type of its last position."""
    is_s_type = np.append(symbols[:-1] < symbols[1:], True)
    ties = np.flatnonzero(symbols[:-1] == symbols[1:])
    run_ends = np.flatnonzero(np.diff(ties, append=-1) != 1)
    is_s_type[ties] = np.repeat(
        is_s_type[ties[run_ends] + 1], np.diff(run_ends, prepend=-1)
    )
    return is_s_type


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the LMS substrings given their sorted `order`. Equal substrings share a rank."""
    symbols = symbols.astype(np.min_scalar_type(symbols.max()))
    starts = lms_positions[order]
    lengths = np.append(np.diff(lms_positions) + 1, 1)[order]
    candidates = (
        np.flatnonzero((np.diff(lengths) == 0) & (np.diff(symbols[starts]) == 0)) + 1
    )
    left, right, sizes = (
        x * symbols.itemsize
        for x in (starts[candidates], starts[candidates - 1], lengths[candidates])
    )
    is_new = np.ones(len(order), bool)
    is_new[candidates] = (
        _common_prefix_lengths(symbols.tobytes(), left, right, sizes) < sizes
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


class _SuffixBuckets:
    """Suffixes bucketed by first symbol, with L-type suffixes before S-type suffixes in each bucket."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray):
        self.symbols = symbols
        sizes = np.bincount(2 * symbols + is_s_type, minlength=2 * symbols.max() + 2)
        self.larger_sizes = sizes[0::2]
        self.smaller_sizes = sizes[1::2]
        # Target bucket for each suffix's predecessor. The second (S-type) pass indexes buckets in reverse.
        self.sends_larger = np.append(
            np.int32(_EMPTY), ((symbols + 1) * ~is_s_type - 1)[:-1]
        )
        self.sends_smaller = np.append(
            np.int32(_EMPTY), ((symbols.max() - symbols + 1) * is_s_type - 1)[:-1]
        )

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from sorted LMS `seeds`: L-type left to right, then S-type right to left."""
        seed_sizes = np.bincount(self.symbols[seeds], minlength=len(self.larger_sizes))
        slots, is_seed = _induced_sort_pass(
            self.larger_sizes, seed_sizes, seeds, self.sends_larger
        )
        # The sentinel has no successor to induce it, so it remains a seed alongside the L-type suffixes.
        is_seed[0], is_sentinel = False, np.arange(len(seed_sizes)) == 0
        free_sizes = self.smaller_sizes - is_sentinel
        seed_sizes = self.larger_sizes + is_sentinel
        return _induced_sort_pass(
            free_sizes[::-1],
            seed_sizes[::-1],
            slots[~is_seed][::-1],
            self.sends_smaller,
        )[0][::-1]


def _induced_sort_pass(
    free_sizes: np.ndarray,
    seed_sizes: np.ndarray,
    seeds: np.ndarray,
    targets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Lay out each bucket as free slots followed by seeds, then scan the slots and insert each suffix's predecessor.

    All slots up to the next empty one are already known, so they can be processed as a single batch.
    """
    sizes = np.column_stack([free_sizes, seed_sizes]).ravel()
    is_seed = np.repeat(np.tile([False, True], len(free_sizes)), sizes)
    next_free = lengths_to_offsets(sizes)[:-1:2].copy()
    slots = np.full(len(is_seed), _EMPTY)
    slots[is_seed] = seeds
    offset, batch_size = 0, _MIN_VECTORIZED_BATCH_SIZE
    while offset < len(slots):
        lookahead = slots[offset : offset + 4 * batch_size]
        min_idx = int(lookahead.argmin())
        batch_size = min_idx if lookahead[min_idx] == _EMPTY else len(lookahead)
        if batch_size < _MIN_VECTORIZED_BATCH_SIZE:
            batch_size = _MIN_VECTORIZED_BATCH_SIZE
            _induce_sequential(
                slots[offset : offset + batch_size].data,
                slots.data,
                next_free.data,
                targets.data,
            )
        else:
            _induce_vectorized(lookahead[:batch_size], slots, next_free, targets)
        offset += batch_size
    return slots, is_seed


def _induce_sequential(
    suffixes: memoryview, slots: memoryview, next_free: memoryview, targets: memoryview
) -> None:
    for suffix in suffixes:
        bucket = targets[suffix]
        if bucket != _EMPTY:
            slots[next_free[bucket]] = suffix - 1
            next_free[bucket] += 1


def _induce_vectorized(
    suffixes: np.ndarray, slots: np.ndarray, next_free: np.ndarray, targets: np.ndarray
) -> None:
    buckets = targets[suffixes]
    source_idx = (buckets != _EMPTY).nonzero()[0]
    buckets, source_idx = _sort_by_key(buckets[source_idx], source_idx)
    rank_in_bucket = np.arange(len(source_idx))
    rank_in_bucket[1:] -= np.maximum.accumulate(
        rank_in_bucket[1:] * (buckets[1:] != buckets[:-1])
    )
    slot_idx = next_free[buckets] + rank_in_bucket
    slots[slot_idx] = suffixes[source_idx] - 1
    next_free[buckets] = slot_idx + 1


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = keys.astype(np.int64) << 32 | positions
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


def _common_prefix_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions, capped at `limits`.

    The stride doubles for as long as a pair keeps matching.
    """
    words = sliding_uint64_words(data)
    lengths = _count_trailing_zero_bytes(words[left] ^ words[right])
    active, compared = np.flatnonzero((lengths == 8) & (limits > 8)), 8
    while len(active):
        offsets = np.arange(compared, 2 * compared, 8)[:, None]
        left_words, right_words = (
            words[np.minimum(side[active] + offsets, len(data))]
            for side in (left, right)
        )
        equal_bytes = _count_trailing_zero_bytes(left_words ^ right_words)
        compared = 2 * compared
        lengths[active] = np.where(
            equal_bytes == 8, compared, offsets + equal_bytes
        ).min(axis=0)
        active = active[(lengths[active] == compared) & (limits[active] > compared)]
    return np.minimum(lengths, limits)


def _count_trailing_zero_bytes(words: np.ndarray) -> np.ndarray:
    return (np.bitwise_count(~words & (words - 1)) >> 3).astype(np.int64)
