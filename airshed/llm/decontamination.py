"""Detect benchmark contamination in training documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that contains it.
As in LSH Ensemble (Zhu et al., VLDB 2016), items are therefore partitioned by size, and each partition converts
the containment threshold to its own similarity threshold. Documents are split into windows of the partition's
size, so similarity does not drop with document length. Every candidate is verified against its exact shingles.

The benchmark index is broadcast in size-limited blocks, and the corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    inline_outer,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from airshed.llm.arrays import (
    iter_normalized_chunks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
)
from airshed.llm.frames import sanitize_utf8, resolve_column, schema_with_leading_column
from airshed.llm.shipping import prepare_python_tasks
from airshed.scratch import materialize

_NARROWEST_WINDOW, _WIDEST_WINDOW = 8, 64
_WINDOWS_PER_STEP = 1024
_PREFILTER_BITS = 24


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    miss_rate: float = 1e-6,
    block_bytes: int = 128 << 20,
) -> DataFrame:
    """Return one row per match between a document and an `(item_id, text)` row of `benchmark`.

    The output columns are the document ID, `item_id` and `containment`: the fraction of the item's distinct
    shingles found anywhere in the document, which must be at least `threshold`. Words are lowercased runs of
    letters and digits. There are no false positives, and the false negative probability per pair is at most
    `miss_rate`. The corpus is scanned once per `block_bytes` of benchmark text.

    A text with fewer than `shingle_words` words is a single shingle, so such an item only matches a document
    consisting of exactly those words. Texts that are null or have no words match nothing. Benchmark items are
    deduplicated, duplicate documents are reported separately, and IDs may be null.
    """
    config = _Search(shingle_words, threshold, miss_rate)
    result = None
    for matches in _iter_block_matches(
        benchmark, config, sanitize_utf8(text_column), block_bytes
    ):
        # Use an outer generator so Spark does not infer a filter that would run the search a second time.
        rows = docs.select(resolve_column(id_column), inline_outer(matches)).where(
            col("containment").isNotNull()
        )
        result = rows if result is None else result.union(rows)
    return result


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    text_column: str = "text",
    miss_rate: float = 1e-6,
    block_bytes: int = 128 << 20,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving all other rows unchanged."""
    config = _Search(shingle_words, threshold, miss_rate)
    for block_id, matches in enumerate(
        _iter_block_matches(benchmark, config, sanitize_utf8(text_column), block_bytes)
    ):
        docs = (materialize(docs) if block_id else docs).where(F.size(matches) == 0)
    return docs


@dataclass(frozen=True)
class _Search:
    shingle_words: int
    threshold: float
    miss_rate: float

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingle_words must be positive, and threshold and miss_rate must be shares"
            )

    def bands(self, min_item_size: int, window_size: int) -> int:
        """Return the number of single-row LSH bands a partition needs to meet `miss_rate`.

        In each band, an item's minimum-hash shingle occurs in a matching document with probability at least
        `threshold`. It then only needs to be the minimum of its window, wherever the item's other shingles occur.
        """
        similarity = self.threshold * min_item_size / (min_item_size + window_size - 1)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-similarity))


@dataclass(frozen=True)
class _SizePartition:
    """Sorted band values for the items in one size class, with a bitmap prefilter that rejects most non-matches."""

    window: int
    bands: int
    values: np.ndarray
    items: np.ndarray
    sieve: np.ndarray

    def probe(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into `signatures` and the items with a matching band value."""
        hits = np.flatnonzero(
            self.sieve.take(_prefilter_slots(signatures, len(self.sieve)))
        )
        starts, ends = (
            np.searchsorted(self.values, signatures[hits], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(hits, ends - starts),
            self.items[concat_ranges(starts, ends - starts)],
        )


class _BenchmarkIndex:
    """An LSH index over one block of benchmark items."""

    def __init__(self, items: pa.Table, config: _Search):
        self._ids, self._texts = (column.combine_chunks() for column in items.columns)
        self._search = config
        hashes, counts = _hash_shingles(self._texts, config.shingle_words)
        hash_sets = [
            np.unique(shingles)
            for shingles in np.split(hashes, lengths_to_offsets(counts)[1:-1])
        ]
        buckets = {}
        for item, shingles in enumerate(hash_sets):
            if len(shingles):
                window_size = min(
                    _WIDEST_WINDOW,
                    max(_NARROWEST_WINDOW, 1 << (len(shingles) - 1).bit_length()),
                )
                buckets.setdefault(window_size, []).append(item)
        self._partitions = [
            self._partition(size, members, hash_sets)
            for size, members in sorted(buckets.items())
        ]

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the `(item_id, containment)` pairs of the items contained in each text."""
        candidates = {}
        for row, item in sorted(set(self._candidates(texts))):
            candidates.setdefault(row, []).append(item)
        return [
            self._verified(texts, row, candidates[row]) if row in candidates else []
            for row in range(len(texts))
        ]

    def _partition(
        self, window_size: int, items: list[int], hash_sets: list[np.ndarray]
    ) -> _SizePartition:
        sizes = [len(hash_sets[item]) for item in items]
        hashes = np.concatenate([hash_sets[item] for item in items])
        bands = self._search.bands(min(sizes), window_size)
        starts = lengths_to_offsets(sizes)[:-1]
        values = np.concatenate(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in _permutation_multipliers(bands)
            ]
        )
        prefilter = np.zeros(
            1 << min(_PREFILTER_BITS, (64 * len(values)).bit_length()), bool
        )
        prefilter[_prefilter_slots(values, len(prefilter))] = True
        order = np.argsort(values)
        return _SizePartition(
            window_size,
            bands,
            values[order],
            np.tile(np.int32(items), bands)[order],
            prefilter,
        )

    def _candidates(self, texts: pa.Array) -> Iterator[tuple[int, int]]:
        """Yield `(row, item)` index pairs where a window of the row collides with the item in some band."""
        hashes, counts = _hash_shingles(texts, self._search.shingle_words)
        offsets = lengths_to_offsets(counts)
        window_counts = -(-counts // _WIDEST_WINDOW)
        rows = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[rows] + _WIDEST_WINDOW * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        multipliers = _permutation_multipliers(
            max((partition.bands for partition in self._partitions), default=0)
        )
        for batch_start in range(0, len(rows), _WINDOWS_PER_STEP):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_STEP)
            # One column per maximum-size window. Each text's final window is padded with its last shingle.
            matrix = hashes[
                np.minimum(
                    starts[batch] + np.arange(_WIDEST_WINDOW)[:, None],
                    offsets[rows[batch] + 1] - 1,
                )
            ]
            for partition, signatures in zip(
                self._partitions, self._signatures(matrix, multipliers)
            ):
                flat_indices, items = partition.probe(signatures.ravel())
                yield from zip(
                    rows[batch][flat_indices % matrix.shape[1]].tolist(), items.tolist()
                )

    def _signatures(
        self, matrix: np.ndarray, multipliers: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the MinHash signatures for each partition, with one minimum per window and band."""
        signatures = [
            np.empty(
                (partition.bands, _WIDEST_WINDOW // partition.window, matrix.shape[1]),
                np.uint64,
            )
            for partition in self._partitions
        ]
        permuted = np.empty_like(matrix)
        for band, multiplier in enumerate(multipliers):
            minima = np.multiply(matrix, multiplier, out=permuted)
            for signature in signatures:
                if band < len(signature):
                    minima = minima.reshape(
                        signature.shape[1], -1, matrix.shape[1]
                    ).min(axis=1, out=signature[band])
        return signatures

    def _verified(self, texts: pa.Array, row: int, items: list[int]) -> list[tuple]:
        shingle_words = self._search.shingle_words
        shingles_by_item = {
            item: set(_iter_shingles(self._texts, item, shingle_words))
            for item in items
        }
        matched = (
            set()
            .union(*shingles_by_item.values())
            .intersection(_iter_shingles(texts, row, shingle_words))
        )
        scores = (
            (item, len(shingles & matched) / len(shingles))
            for item, shingles in shingles_by_item.items()
        )
        return [
            (self._ids[item].as_py(), score)
            for item, score in scores
            if score >= self._search.threshold
        ]


def _iter_block_matches(
    benchmark: DataFrame, config: _Search, text: Column, block_bytes: int
) -> Iterator[Column]:
    """Yield one array column per benchmark block, listing that block's items contained in `text`."""
    spark = benchmark.sparkSession
    prepare_python_tasks(spark)
    items = benchmark.select("item_id", sanitize_utf8("text").alias("text")).distinct()
    result_type = ArrayType(
        schema_with_leading_column(items, "item_id", "containment double")
    )

    def build_matches_column(block: DataFrame) -> Column:
        broadcast_index = spark.sparkContext.broadcast(
            _BenchmarkIndex(block.toArrow(), config)
        )

        @arrow_udf(result_type)
        def find_contained_items(texts: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_index.value.matches(texts), to_arrow_type(result_type)
            )

        return find_contained_items(text)

    # Count each item as at least 1 KiB of text, since even a short item's signature uses about that much memory.
    total_bytes = (
        items.agg(F.sum(greatest(octet_length("text"), lit(1024)))).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_id in range(num_blocks):
        yield build_matches_column(
            items.where(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id)
        )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the shingle count per text."""
    chunks = []
    word_counts = np.zeros(len(texts), np.int64)
    for code_points, chunk_starts, rows in iter_normalized_chunks(texts, digits=True):
        in_word = code_points != 0
        word_starts = np.flatnonzero(in_word[1:] & ~in_word[:-1]) + 1
        chunks.append(hash_spans(code_points, word_starts))
        np.add.at(
            word_counts,
            rows,
            np.diff(
                np.searchsorted(word_starts, chunk_starts), append=len(word_starts)
            ),
        )

    # Zero-pad short texts to the length of one shingle.
    padding = np.where(word_counts > 0, np.maximum(0, shingle_words - word_counts), 0)
    word_hashes = np.insert(
        np.concatenate([np.empty(0, np.uint64), *chunks]),
        np.repeat(np.cumsum(word_counts), padding),
        0,
    )
    chunks.clear()
    hashes = np.zeros(max(0, len(word_hashes) - shingle_words + 1), np.uint64)
    for offset, weight in enumerate(_permutation_multipliers(shingle_words)):
        hashes += word_hashes[offset : offset + len(hashes)] * weight
    counts = np.maximum(0, word_counts + padding - shingle_words + 1)
    is_valid = np.repeat(
        np.tile([True, False], len(texts)),
        np.column_stack([counts, word_counts + padding - counts]).ravel(),
    )
    return hashes[is_valid[: len(hashes)]], counts


def _iter_shingles(
    texts: pa.Array, row: int, shingle_words: int
) -> Iterator[tuple[str, ...]]:
    words = []
    for code_points, _, _ in iter_normalized_chunks(texts.slice(row, 1), digits=True):
        words += np.maximum(code_points, ord(" ")).tobytes().decode("utf-32-le").split()
    return zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )


def _permutation_multipliers(count: int) -> np.ndarray:
    """Return `count` odd multipliers, each defining a different permutation of the 64-bit hash space."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def _prefilter_slots(values: np.ndarray, num_slots: int) -> np.ndarray:
    return values.view(np.int64) & num_slots - 1
