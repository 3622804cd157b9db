"""NumPy utilities for processing Arrow batches in Spark tasks."""

import re
import sys
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa

CHUNK_CHARS = 1 << 20

_LOW_BITS = 10
_NON_WORD_PATTERN = re.compile(r"\W")
# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up `keys` by binary search and return the indices of the matches in `keys` and in `sorted_keys`."""
    positions = np.searchsorted(sorted_keys, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matched = in_bounds[sorted_keys[positions[in_bounds]] == keys[in_bounds]]
    return matched, positions[matched]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each uint64 value with the SplitMix64 finalizer. Distinct values never collide."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def hash_spans(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span from one start offset to the next, ignoring trailing zeros."""
    if not len(starts):
        return np.empty(0, np.uint64)
    # Polynomial hash. Dividing by the power at the start of each span makes it position-independent.
    terms = np.multiply.outer(*_power_factors(_GOLDEN, len(values))).ravel()[
        : len(values)
    ]
    terms *= values
    high, low = _power_factors(pow(_GOLDEN, -1, 1 << 64), len(values))
    return mix64(
        np.add.reduceat(terms, starts)
        * high[starts >> _LOW_BITS]
        * low[starts & len(low) - 1]
    )


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes and the value offsets into that view."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_byte_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_normalized_chunks(
    texts: pa.Array, digits: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the texts in batches of about a million lowercase code points, with non-word characters set to 0.

    Words consist of letters, plus digits if `digits` is true. Long texts are split into chunks at word boundaries.
    Each batch holds the code points, the index of the 0 preceding each chunk, and the row index of each chunk.
    """
    row_indices, chunks, batch_chars = [], [], 0
    for row_index, text in enumerate(texts):
        for chunk in _split_text(text.as_py()):
            row_indices.append(row_index)
            chunks.append(chunk)
            batch_chars += len(chunk)
            if batch_chars >= CHUNK_CHARS:
                yield *_normalize_chunks(chunks, digits), np.array(row_indices)
                row_indices, chunks, batch_chars = [], [], 0
    if row_indices:
        yield *_normalize_chunks(chunks, digits), np.array(row_indices)


def _split_text(text: str) -> Iterator[str]:
    start = 0
    while boundary := _NON_WORD_PATTERN.search(text, start + CHUNK_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _normalize_chunks(chunks: list[str], digits: bool) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(f" {'  '.join(chunks)} ".encode("utf-32-le"), np.uint32)
    return (
        _normalization_table(digits).take(code_points),
        lengths_to_offsets([len(chunk) + 2 for chunk in chunks])[:-1],
    )


@cache
def _normalization_table(digits: bool) -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    table = code_points * (np.strings.isalnum if digits else np.strings.isalpha)(
        characters
    )
    for code_point in np.flatnonzero(np.strings.istitle(characters) & (table > 0)):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table


def _power_factors(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two small tables whose flattened outer product gives at least `count` consecutive powers of `base`."""
    low = np.cumprod(np.full(1 << _LOW_BITS, base, np.uint64))
    return np.cumprod(np.full((count >> _LOW_BITS) + 1, low[-1])), low
