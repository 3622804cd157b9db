"""SentencePiece encoding and decoding of a corpus.

Texts are pre-tokenized into words at boundaries that no piece can span, and each distinct word in the corpus is
segmented once. Joining the token ids back to the documents is skewed, so the join is split in two: a bounded
number of frequent words is broadcast, and only occurrences of the remaining words are shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_list,
    flatten,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
)

from airshed.llm.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    run_start_mask,
    find,
    lengths_to_offsets,
    hash_spans,
)
from airshed.llm.frames import (
    join_results,
    sanitize_utf8,
    keep_most_frequent,
    resolve_column,
    row_key,
    schema_with_leading_column,
    stepwise,
)
from airshed.llm.lattice import segment_words
from airshed.llm.piece_model import PieceModel
from airshed.llm.shipping import prepare_python_tasks
from airshed.operators.joins import lookup_join
from airshed.scratch import materialize, unique_name

MAX_WORD_BYTES = 512

_CHUNK_BYTES = 1 << 20
_MAX_BROADCAST_WORD_BYTES = 32
_MAX_COMPRESSION_RATIO = 4
_WORD_BYTES_PER_TASK = 1 << 18


def encode(
    docs: DataFrame,
    model: PieceModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_words: int = 500_000,
    with_decoded: bool = False,
) -> DataFrame:
    """Replace the text column with `ids`, an array of token ids. `broadcast_words` does not affect the result.

    The ids match SentencePiece's own encoder, with two exceptions. A literal U+2581 is encoded as bytes rather than
    as a space, so that every text round-trips through `decode`. A span longer than `MAX_WORD_BYTES` with no
    safe split point is segmented in chunks of that length.

    `with_decoded` also adds the text that `decode` would return for the ids. This is cheaper than calling `decode`
    on the result before it is written, which would make Spark assemble the ids twice.

    Null texts encode to null and empty texts to an empty array. Invalid UTF-8 is replaced with U+FFFD. Document ids
    may be null or duplicated; each row still gets its own result.
    """
    spark = docs.sparkSession
    prepare_python_tasks(spark)
    join_key = row_key(id_column, text_column)
    text_bytes = sanitize_utf8(text_column).cast("binary")
    texts_df = docs.select(join_key.alias("doc"), text_bytes.alias("bytes"))
    splitter = _PreTokenizer(model)
    with stepwise(spark) as workspace:
        counts_df = texts_df.select("bytes").mapInArrow(
            partial(_count_words, splitter), "word string, count bigint"
        )
        words_df = workspace.keep(
            counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        # A lattice is on the order of 100 times larger than its word, so size partitions for the lattices.
        num_partitions = math.ceil(
            (words_df.agg(F.sum(octet_length("word"))).first()[0] or 1)
            / _WORD_BYTES_PER_TASK
        )
        partitioned_df = words_df.repartition(
            max(num_partitions, spark.sparkContext.defaultParallelism), "word"
        )
        lexicon_df = workspace.keep(segment_words(partitioned_df, model))

        short_words_df = lexicon_df.filter(
            octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
        )
        frequent_words = (
            keep_most_frequent(short_words_df, broadcast_words)
            .select("word", "ids")
            .toArrow()
        )
        dictionary = spark.sparkContext.broadcast(
            _FrequentWordLookup(splitter, frequent_words)
        )
        rare_words_df = texts_df.mapInArrow(
            partial(_extract_rare_words, dictionary),
            schema_with_leading_column(texts_df, "doc", "place int, word string"),
        )
        ordered_words = sort_array(collect_list(struct("place", "ids")))
        rare_ids_df = materialize(
            lookup_join(rare_words_df, lexicon_df.drop("count"), ["word"], "inner")
            .repartition("doc")
            .dropDuplicates(["doc", "place", "ids"])
            .groupBy("doc")
            .agg(
                flatten(
                    transform(ordered_words, lambda word: array_append(word.ids, -1))
                )
            )
        )

    decoder = spark.sparkContext.broadcast(_Decoder(model))

    @arrow_udf("ids array<int>, decoded binary")
    def assemble(compressed_texts: pa.Array, rare_ids: pa.Array) -> pa.Array:
        ids = dictionary.value.assemble(_decompress(compressed_texts), rare_ids)
        decoded = (
            decoder.value.join_pieces(ids)
            if with_decoded
            else pa.nulls(len(ids), pa.binary())
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    # Pre-compress the texts: they dominate the final shuffle, and Spark's shuffle compression is lightweight.
    key_column = unique_name("key")
    compressed_column = unique_name("packed")
    compressed = arrow_udf(_compress, "binary")(
        when(resolve_column(text_column).isNotNull(), text_bytes)
    )
    compressed_df = docs.withColumns(
        {key_column: join_key, compressed_column: compressed}
    ).drop(text_column)
    joined_df, rare_ids_column = join_results(
        compressed_df, col(key_column), rare_ids_df
    )
    assembled = assemble(compressed_column, rare_ids_column)
    output_columns = {"ids": assembled.ids} | (
        {text_column: _decode_utf8(assembled.decoded)} if with_decoded else {}
    )
    return joined_df.withColumns(output_columns).drop(
        key_column, compressed_column, rare_ids_column
    )


def decode(
    docs: DataFrame,
    model: PieceModel,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode the token ids in `ids_column` and add the result as `text_column`.

    Null arrays decode to null and empty arrays to an empty string. Control symbols, null ids and out-of-vocabulary
    ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    prepare_python_tasks(docs.sparkSession)
    decoder = docs.sparkSession.sparkContext.broadcast(_Decoder(model))

    @arrow_udf("binary")
    def join_pieces(ids: pa.Array) -> pa.Array:
        return decoder.value.join_pieces(ids)

    return docs.withColumn(
        text_column, _decode_utf8(join_pieces(resolve_column(ids_column)))
    )


class _PreTokenizer:
    """Splits text at character boundaries where the byte pair spanning the boundary occurs in no piece."""

    def __init__(self, model: PieceModel):
        self._dummy_prefix = model.dummy_prefix
        self._cuts = np.ones((256, 256), bool)
        self._cuts[:, 0x80:0xC0] = False
        for left, right in {
            pair for piece in model.pieces for pair in pairwise(piece.encode())
        }:
            self._cuts[left, right] = False

    def words(self, texts: pa.Array) -> Iterator[tuple[slice, pa.Array, np.ndarray]]:
        """Split texts into words, yielding `(row slice, words, per-row word offsets)` for each chunk of rows."""
        for row_slice in _iter_chunk_slices(np.diff(to_byte_buffers(texts)[1])):
            data, offsets = to_byte_buffers(texts[row_slice])
            if self._dummy_prefix:
                non_empty = np.diff(offsets) > 0
                data = np.insert(data, offsets[:-1][non_empty], ord(" "))
                offsets = offsets + lengths_to_offsets(non_empty)
            split_mask = np.ones(len(data) + 1, bool)
            split_mask[1:-1] = self._cuts.ravel().take(
                data[:-1].astype(np.uint16) << 8 | data[1:]
            )
            split_mask[offsets] = True
            boundaries = np.flatnonzero(split_mask)
            oversized = np.flatnonzero(np.diff(boundaries) > MAX_WORD_BYTES)
            for word_idx in oversized:
                forced_splits = np.arange(
                    boundaries[word_idx], boundaries[word_idx + 1], MAX_WORD_BYTES
                )
                while (
                    is_continuation_byte := data[forced_splits] & 0xC0 == 0x80
                ).any():
                    forced_splits -= is_continuation_byte
                split_mask[forced_splits] = True
            boundaries = np.flatnonzero(split_mask) if len(oversized) else boundaries
            yield row_slice, from_byte_buffers(data, boundaries), np.searchsorted(
                boundaries, offsets
            )


class _FrequentWordLookup:
    """A lookup table from frequent words to their token ids, sorted by word hash."""

    def __init__(self, splitter: _PreTokenizer, frequent_words: pa.Table):
        self._splitter = splitter
        words = frequent_words["word"].combine_chunks().cast(pa.binary())
        hashes = _hashes(words)
        sort_indices = np.argsort(hashes)
        self._hashes = hashes[sort_indices]
        self._words = words.take(sort_indices)
        self._ids = (
            frequent_words["ids"]
            .combine_chunks()
            .cast(pa.list_(pa.int32()))
            .take(sort_indices)
        )

    def rare_words(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """Yield `(row indices, positions within each row, words)` for words missing from the lookup table."""
        for row_slice, words, row_offsets in self._splitter.words(texts):
            positions, word_codes = self._places(words)
            rare_indices = np.flatnonzero((positions < 0).take(word_codes))
            row_indices = np.searchsorted(row_offsets, rare_indices, "right") - 1
            yield row_slice.start + row_indices, (
                rare_indices - row_offsets[row_indices]
            ).astype(np.int32), words.take(rare_indices)

    def assemble(self, texts: pa.Array, rare_ids: pa.Array) -> pa.Array:
        """Return each text's token ids. `rare_ids` holds its rare words' ids in order, with -1 after each word."""
        chunks, lengths = [], []
        for row_slice, words, row_offsets in self._splitter.words(texts):
            flat_ids = rare_ids[row_slice].flatten().to_numpy()
            word_ends = np.flatnonzero(flat_ids < 0)
            rare_id_lists = pa.ListArray.from_arrays(
                np.append(0, word_ends - np.arange(len(word_ends))),
                flat_ids[flat_ids >= 0],
            )
            positions, word_codes = self._places(words)
            word_codes[(positions < 0).take(word_codes)] = len(positions) + np.arange(
                len(rare_id_lists)
            )
            ids = pa.concat_arrays(
                [self._ids.take(pa.array(positions, mask=positions < 0)), rare_id_lists]
            ).take(word_codes)
            chunks.append(ids.values)
            lengths.append(np.diff(ids.offsets.to_numpy()[row_offsets]))
        offsets = lengths_to_offsets(np.concatenate(lengths))
        return pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(chunks), mask=texts.is_null()
        )

    def _places(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's table position (-1 if missing) and each word's index among the distinct words."""
        encoded = pc.dictionary_encode(words)
        hashes = _hashes(encoded.dictionary)
        sort_indices = np.argsort(hashes)
        found, table_indices = find(self._hashes, hashes[sort_indices])
        is_match = pc.equal(
            self._words.take(table_indices),
            encoded.dictionary.take(sort_indices[found]),
        ).to_numpy(zero_copy_only=False)
        positions = np.full(len(hashes), -1)
        positions[sort_indices[found[is_match]]] = table_indices[is_match]
        return positions, encoded.indices.to_numpy().astype(np.intp)


class _Decoder:
    """Maps token ids to bytes. Out-of-vocabulary ids map to an empty byte string."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array([*model.surfaces(), b""], pa.large_binary())
        self._prefix = b" " * model.dummy_prefix

    def join_pieces(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        texts = []
        lengths = ids.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        for row_slice in _iter_chunk_slices(lengths * np.dtype(np.uint64).itemsize):
            flat_ids = (
                ids[row_slice]
                .flatten()
                .cast(pa.int64())
                .fill_null(-1)
                .to_numpy()
                .view(np.uint64)
            )
            data, offsets = to_byte_buffers(
                self._surfaces.take(np.minimum(flat_ids, len(self._surfaces) - 1))
            )
            decoded = from_byte_buffers(
                data, offsets[lengths_to_offsets(lengths[row_slice])]
            ).to_pylist()
            texts += (text.removeprefix(self._prefix) for text in decoded)
        return pa.array(
            texts, pa.binary(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )


def _decode_utf8(text_bytes: Column) -> Column:
    return make_valid_utf8(text_bytes.cast("string"))


def _iter_chunk_slices(row_sizes: np.ndarray) -> Iterator[slice]:
    """Yield row slices of roughly `_CHUNK_BYTES` each, to bound the size of a task's temporary arrays."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(row_sizes)[:-1] // _CHUNK_BYTES)
    ).tolist() or [0]
    yield from (slice(start, end) for start, end in pairwise([*starts, len(row_sizes)]))
    # Arrow's memory pool would otherwise retain the freed memory for the lifetime of the worker.
    pa.default_memory_pool().release_unused()


def _hashes(words: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffers(words)
    return hash_spans(data, offsets[:-1])


def _count_words(
    splitter: _PreTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_counts = pa.chunked_array(
            [pc.value_counts(words) for _, words, _ in splitter.words(batch["bytes"])]
        )
        totals = (
            pa.Table.from_struct_array(chunk_counts)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        yield from pa.table(
            {"word": totals["values"].cast(pa.string()), "count": totals["counts_sum"]}
        ).to_batches()


def _extract_rare_words(
    dictionary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_indices, positions, words in dictionary.value.rare_words(
            batch["bytes"]
        ):
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(row_indices),
                    "place": positions,
                    "word": words.cast(pa.string()),
                }
            )


def _compress(texts: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor(level=1)

    def compress_and_pad(text: bytes) -> bytes:
        # Batches are sized in bytes, so zero-padding bounds their decompressed size at negligible shuffle cost.
        return compressor.compress(text).ljust(
            len(text) // _MAX_COMPRESSION_RATIO, b"\0"
        )

    return pa.array(
        [compress_and_pad(text.as_py()) if text.is_valid else None for text in texts],
        pa.binary(),
    )


def _decompress(compressed_texts: pa.Array) -> pa.Array:
    decompressor = zstandard.ZstdDecompressor()
    texts = [
        decompressor.decompress(blob.as_py()) if blob.is_valid else None
        for blob in compressed_texts
    ]
    return pa.array(texts, pa.large_binary())
