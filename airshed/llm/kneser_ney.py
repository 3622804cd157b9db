"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Each n-gram is packed into 64 bits, with its last character in the lowest bits. For each order, a model stores
n-gram and context hashes in sorted arrays, which are compact to broadcast and support vectorized lookups.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from airshed.llm.arrays import find, iter_normalized_chunks, mix64, lengths_to_offsets

ORDER = 4

_SYMBOL_BITS = 64 // ORDER
_DEFAULT_DISCOUNT = 0.75


def iter_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each character of the texts, in chunks of about one million.

    Texts are normalized to lowercase words, each followed by one separator, so digits, punctuation and layout
    are ignored. Each chunk holds the n-grams, the start offset of each text segment, and each segment's row index.
    """
    for codes, segment_starts, row_indices in iter_normalized_chunks(
        texts, digits=False
    ):
        keep_mask = codes != 0
        keep_mask[1:] |= codes[:-1] != 0
        lengths = np.add.reduceat(keep_mask, segment_starts, dtype=np.int64)
        if not lengths.any():
            continue
        lengths, row_indices = lengths[lengths > 0], row_indices[lengths > 0]
        starts = lengths_to_offsets(lengths)[:-1]
        # Reverse the 16-bit symbols so that each n-gram can be read as one little-endian integer.
        symbols = np.append(
            codes[keep_mask][::-1].astype("<u2"), np.zeros(ORDER - 1, "<u2")
        )
        ngrams = np.ndarray(len(symbols) - ORDER + 1, "<u8", symbols, strides=2)[
            ::-1
        ].copy()
        for prefix_len in range(1, ORDER):
            ngrams[(starts + prefix_len - 1)[lengths >= prefix_len]] &= _suffix_mask(
                prefix_len
            )
        yield ngrams, starts, row_indices


@dataclass(frozen=True)
class _HashArray:
    """A key-to-float lookup table, stored as parallel arrays sorted by key hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "_HashArray":
        hashes = mix64(keys)
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], values[sort_indices].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        values = np.full(len(hashes), default)
        found, positions = find(self.hashes, hashes)
        values[found] = self.values[positions]
        return values


class KneserNeyModel:
    """A single-language model of the probability of a character given the preceding characters."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        """Fit the model from the distinct highest-order n-grams and their counts."""
        self._orders: list[tuple[_HashArray, _HashArray]] = []
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        for order in range(ORDER, 0, -1):
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else _DEFAULT_DISCOUNT
            contexts, context_idx, num_successors = np.unique(
                ngrams >> _SYMBOL_BITS, return_inverse=True, return_counts=True
            )
            context_totals = np.bincount(context_idx, counts)
            discounted_probs = _HashArray.of(
                ngrams, (counts - discount) / context_totals[context_idx]
            )
            self._orders.insert(
                0,
                (
                    discounted_probs,
                    _HashArray.of(contexts, discount * num_successors / context_totals),
                ),
            )
            # Lower orders use continuation counts (distinct preceding characters) instead of raw counts.
            ngrams, counts = np.unique(
                ngrams & _suffix_mask(order - 1), return_counts=True
            )

    def __len__(self) -> int:
        """Return the number of highest-order n-grams."""
        return len(self._orders[-1][0].hashes)

    def surprisal(self, lookups: "Lookups") -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probability = 2.0**-_SYMBOL_BITS
        for (discounted_probs, weights), (
            (ngrams, ngram_idx),
            (contexts, context_idx),
        ) in zip(self._orders, lookups.orders):
            probability = (
                discounted_probs.get(ngrams, 0.0)[ngram_idx]
                + weights.get(contexts, 1.0)[context_idx] * probability
            )
        return -np.log2(probability)


class Lookups:
    """Sorted, distinct n-gram and context hashes for each order, computed once to score all languages."""

    def __init__(self, ngrams: np.ndarray):
        suffixes = (ngrams & _suffix_mask(order) for order in range(1, ORDER + 1))
        self.orders = [
            tuple(
                np.unique(mix64(keys), return_inverse=True)
                for keys in (suffix, suffix >> _SYMBOL_BITS)
            )
            for suffix in suffixes
        ]


def _suffix_mask(num_symbols: int) -> np.uint64:
    return np.uint64((1 << _SYMBOL_BITS * num_symbols) - 1)
