"""Blocked Bloom filters over 64-bit hashes. Each hash sets bits in one machine word, so a lookup is a single read."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from airshed.llm.arrays import mix64, lengths_to_offsets

_HASHES_PER_WORD = 4
_BITS_PER_HASH = 6


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard index for each hash."""
    return ((hashes >> 40) % num_shards).astype(np.int64)


def build_duplicate_filter(
    chunks: Iterable[np.ndarray], num_hashes: int, max_words: int
) -> np.ndarray:
    """Build a Bloom filter of at most `max_words` words containing every duplicate among `num_hashes` hashes.

    Each hash is added to a "seen" filter, and to a "duplicates" filter if it was already seen. The
    duplicates filter is then OR-folded down to the size its entries require.
    """
    seen = np.zeros(_required_word_count(num_hashes), np.uint64)
    duplicates = np.zeros_like(seen)
    num_duplicates = 0
    for chunk in chunks:
        hashes, counts = np.unique(chunk, return_counts=True)
        word_indices = hashes & np.uint64(len(seen) - 1)
        masks = _bit_masks(hashes)
        is_duplicate = (counts > 1) | (seen[word_indices] & masks == masks)
        num_duplicates += np.count_nonzero(
            is_duplicate & (duplicates[word_indices] & masks != masks)
        )
        np.bitwise_or.at(duplicates, word_indices[is_duplicate], masks[is_duplicate])
        np.bitwise_or.at(seen, word_indices, masks)
    num_words = min(
        len(duplicates),
        _required_word_count(num_duplicates),
        1 << max(1, max_words).bit_length() - 1,
    )
    return np.bitwise_or.reduce(duplicates.reshape(-1, num_words))


@dataclass(frozen=True)
class ShardedFilter:
    """Per-shard Bloom filters concatenated into a single array."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, shards: Sequence[np.ndarray]) -> "ShardedFilter":
        """Concatenate one filter per shard. The word count of each must be a power of two."""
        return cls(
            np.concatenate(shards), lengths_to_offsets([len(shard) for shard in shards])
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but false negatives are not."""
        shard_ids = assign_shards(hashes, len(self.offsets) - 1)
        masks = _bit_masks(hashes)
        start = self.offsets[shard_ids]
        end = self.offsets[shard_ids + 1]
        return (
            self.words[start + (hashes.view(np.int64) & (end - start - 1))] & masks
            == masks
        )


def _required_word_count(num_hashes: int) -> int:
    return 1 << (int(num_hashes) // _HASHES_PER_WORD).bit_length()


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    mixed_hashes = mix64(hashes)
    masks = np.zeros(len(hashes), np.uint64)
    for index in range(_BITS_PER_HASH):
        masks |= np.uint64(1) << (mixed_hashes >> 6 * index & 63)
    return masks
