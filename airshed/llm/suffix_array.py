"""Two-stage suffix sorting (Itoh and Tanaka, SPIRE 1999) of a byte buffer within a single task.

Suffixes are compared only up to `depth` bytes, which is enough to find duplicates of that length.
This also bounds the work on periodic text.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from airshed.llm.arrays import run_start_mask, lengths_to_offsets

_WORD, _WIDEST_STEP = 8, 64


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of `data`, sorted by their first `depth` bytes."""
    if not len(data):
        return np.empty(0, np.int64)
    is_s_type = _s_type_mask(data)
    return _induced_sort(
        data, is_s_type, _sort_by_prefix(data, np.flatnonzero(is_s_type), depth)
    )


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each entry in `suffixes` and the previous one, up to `depth`."""
    words = _words(_pad_with_zeros(data, depth), "<u8")
    lcp = np.zeros(len(suffixes), np.int64)
    pairs = np.arange(1, len(suffixes))
    left = suffixes[:-1]
    right = suffixes[1:]
    max_lcp = np.minimum(depth, len(data) - np.maximum(left, right))
    for offset in range(0, depth, _WORD):
        diff_bits = words[offset:].take(left) ^ words[offset:].take(right)
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lcp[pairs] = offset + (trailing_zeros >> 3).astype(np.int64)
        equal_indices = np.flatnonzero(diff_bits == 0)
        pairs = pairs[equal_indices]
        left = left[equal_indices]
        right = right[equal_indices]
    lcp[1:] = np.minimum(lcp[1:], max_lcp)
    return lcp


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Mark S-type suffixes (smaller than the next suffix): those whose leading run is followed by a larger byte."""
    is_run_start = run_start_mask(data)
    run_values = data[is_run_start]
    return np.append(run_values[:-1] < run_values[1:], False)[
        np.cumsum(is_run_start) - 1
    ]


def _sort_by_prefix(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Stage one: sort by the first 8-byte word, then break ties using progressively wider chunks."""
    padded = _pad_with_zeros(data, depth)
    keys = _words(padded, ">u8").take(suffixes)
    order = np.argsort(keys)
    suffixes, keys, tied_indices = (
        suffixes[order],
        keys[order],
        np.arange(len(suffixes)),
    )
    offset = _WORD
    while True:
        is_run_start = run_start_mask(keys)
        is_tied = ~(
            is_run_start & np.append(is_run_start[1:], True)[: len(is_run_start)]
        )
        tied_indices = tied_indices[is_tied]
        groups = np.cumsum(is_run_start)[is_tied]
        if offset >= depth or not len(tied_indices):
            break
        width = min(offset, _WIDEST_STEP, depth - offset)
        chunks = sliding_window_view(padded[offset:], width)[suffixes[tied_indices]]
        keys = (
            np.hstack([groups.astype(">u4").view(np.uint8).reshape(-1, 4), chunks])
            .view(f"S{4 + width}")
            .ravel()
        )
        order = np.argsort(keys, kind="stable")
        suffixes[tied_indices], keys = suffixes[tied_indices][order], keys[order]
        offset += width
    # Padding makes a short suffix tie with one that continues with zero bytes; the shorter one must sort first.
    suffixes[tied_indices] = suffixes[tied_indices][
        np.lexsort((-suffixes[tied_indices], groups))
    ]
    return suffixes


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Stage two: scan the buckets from left to right, inducing the position of each suffix's L-type predecessor."""
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_type_starts = bucket_offsets[1:] - np.bincount(
        data[sorted_s_suffixes], minlength=256
    )
    suffixes = np.empty(len(data), np.int64)
    has_l_type_predecessor = np.append(False, ~is_s_type[:-1])

    def insert_suffixes(starts: np.ndarray, heads: np.ndarray) -> None:
        buckets = data[starts]
        order = np.argsort(buckets, kind="stable")
        sizes = np.bincount(buckets, minlength=256)
        suffixes[
            np.arange(len(starts))
            + np.repeat(heads - lengths_to_offsets(sizes)[:-1], sizes)
        ] = starts[order]
        heads += sizes

    def induce_predecessors(start: int, end: int) -> None:
        block = suffixes[start:end]
        insert_suffixes(block[has_l_type_predecessor[block]] - 1, bucket_heads)

    insert_suffixes(sorted_s_suffixes, s_type_starts.copy())
    bucket_heads = bucket_offsets[:-1].copy()
    # The empty suffix sorts first, so start by inducing its predecessor, the suffix at the last byte.
    insert_suffixes(np.array([len(data) - 1]), bucket_heads)
    for bucket in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[bucket]
        # A run of identical bytes appends suffixes to the bucket currently being scanned.
        while cursor < bucket_heads[bucket]:
            start, cursor = cursor, bucket_heads[bucket]
            induce_predecessors(start, cursor)
        induce_predecessors(s_type_starts[bucket], bucket_offsets[bucket + 1])
    return suffixes


def _pad_with_zeros(data: np.ndarray, depth: int) -> np.ndarray:
    return np.concatenate([data, np.zeros(depth + _WORD, np.uint8)])


def _words(padded: np.ndarray, dtype: str) -> np.ndarray:
    """Read the eight bytes starting at each offset as a uint64."""
    return np.ndarray(len(padded) - _WORD + 1, dtype, padded, strides=1).astype(
        np.uint64
    )
