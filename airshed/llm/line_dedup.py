"""Cross-document line deduplication, for removing boilerplate such as menus, footers and licence notices.

The first pass adds line hashes to two sharded Bloom filters: one for lines seen once and one for lines seen
twice. The large seen-once filter stays local to each shard, and only the seen-twice filter is broadcast.
The second pass shuffles only the candidate lines that match this filter and compares them by text,
so false positives cost time but never remove a line.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from airshed.llm import bloom
from airshed.llm.arrays import from_byte_buffers, to_byte_buffers, run_start_mask
from airshed.llm.frames import (
    join_results,
    let,
    resolve_column,
    row_key,
    schema_with_leading_column,
    stepwise,
    text_or_empty,
)
from airshed.llm.shipping import prepare_python_tasks
from airshed.scratch import materialize

_LINES_PER_CHUNK = 1 << 16
_MAX_KEY_CACHE_BYTES = 4 << 20


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = 128 << 20,
    with_counts: bool = True,
) -> DataFrame:
    """Deduplicate lines across documents. If `with_counts`, add `n_lines` (the original count) and `n_dropped`.

    Texts are split on line feeds. The deduplication key is the line with ASCII whitespace trimmed and A-Z
    lowercased. Lines whose key has at least `min_chars` code points are kept only in the lowest-id document
    containing that key. Repeats within that document are preserved.

    The broadcast Bloom filter is capped at `max_filter_bytes` and needs about two bytes per duplicate key.
    An undersized filter causes more lines to be shuffled but does not change the result.

    A null text counts as one empty line and stays null. Rows with the same id are treated as one document, so
    duplicate rows get the same result. Null ids sort last.
    """
    prepare_python_tasks(docs.sparkSession)
    join_key = row_key(id_column, text_column)
    text = text_or_empty(text_column)
    texts_df = docs.select(join_key.alias("doc"), text.cast("binary").alias("bytes"))
    duplicate_filter = docs.sparkSession.sparkContext.broadcast(
        _build_duplicate_line_filter(texts_df, min_chars, max_filter_bytes)
    )
    schema = schema_with_leading_column(texts_df, "doc", "key binary, lines array<int>")
    with stepwise(docs.sparkSession) as workspace:
        # Row order determines which candidates carry a key, so materialize them to keep task retries consistent.
        candidates_df = workspace.keep(
            texts_df.mapInArrow(
                partial(_find_candidate_lines, duplicate_filter, min_chars), schema
            )
        )
        duplicates_df = materialize(_confirm_duplicate_lines(candidates_df))
    duplicate_filter.unpersist()

    joined_df, indices_column = join_results(docs, join_key, duplicates_df)
    deduped_text = let(
        split(text, "\n"), lambda lines: _remove_lines(lines, col(indices_column))
    )
    output_columns = {
        text_column: when(
            col(indices_column).isNull(), resolve_column(text_column)
        ).otherwise(deduped_text)
    }
    if with_counts:
        output_columns["n_lines"] = size(split(text, "\n")).cast("bigint")
        output_columns["n_dropped"] = coalesce(array_size(indices_column), lit(0)).cast(
            "bigint"
        )
    return joined_df.withColumns(output_columns).drop(indices_column)


def _confirm_duplicate_lines(candidates_df: DataFrame) -> DataFrame:
    """Return the line indices to drop per `doc`: known duplicates (null key) and lines also found under a lower id."""
    is_known_duplicate = col("key").isNull()
    min_doc_id = F.min("doc.id").over(Window.partitionBy("key", "beaten_doc"))
    return (
        candidates_df.withColumn("beaten_doc", when(is_known_duplicate, col("doc")))
        .withColumn("goes", is_known_duplicate | ~col("doc.id").eqNullSafe(min_doc_id))
        .filter("goes")
        .groupBy("doc")
        .agg(flatten(collect_set("lines")).alias("numbers"))
    )


def _remove_lines(lines: Column, drop_indices: Column) -> Column:
    keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
    return array_join(transform(keep_indices, lambda idx: lines[idx]), "\n")


def _build_duplicate_line_filter(
    texts_df: DataFrame, min_chars: int, max_bytes: int
) -> bloom.ShardedFilter:
    shards = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_shard_filter(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        hash_chunks = (
            to_byte_buffers(batch["hashes"])[0].view(np.uint64)
            for batch in chain([first_batch], batches)
        )
        bitset = bloom.build_duplicate_filter(
            hash_chunks,
            first_batch["shard_bytes"][0].as_py() // 8,
            max_bytes // 8 // shards,
        )
        yield pa.record_batch({"shard": [key[0].as_py()], "words": [bitset.tobytes()]})

    filters_df = (
        texts_df.select("bytes")
        .mapInArrow(
            partial(_hashes_by_shard, shards, min_chars), "shard bigint, hashes binary"
        )
        .withColumn(
            "shard_bytes", F.sum(length("hashes")).over(Window.partitionBy("shard"))
        )
        .groupBy("shard")
        .applyInArrow(build_shard_filter, "shard bigint, words binary")
    )
    shard_filters = dict(filters_df.collect())
    return bloom.ShardedFilter.of(
        [
            np.frombuffer(shard_filters.get(shard, bytes(8)), np.uint64)
            for shard in range(shards)
        ]
    )


def _iter_keyed_lines(
    texts: pa.Array, row_order: list[int], min_chars: int
) -> Iterator[tuple[list[tuple], np.ndarray]]:
    """Yield chunks of `(row index, key, line indices)`, one entry per distinct key in a text, with the key hashes."""
    entries = []
    for row_idx in row_order:
        indices_by_key = {}
        for line_idx, line in enumerate(texts[row_idx].as_py().lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                indices_by_key.setdefault(key, []).append(line_idx)
        entries += [
            (row_idx, key, line_indices) for key, line_indices in indices_by_key.items()
        ]
        if entries and (len(entries) >= _LINES_PER_CHUNK or row_idx == row_order[-1]):
            yield entries, np.array(
                [xxh3_64_intdigest(key) for _, key, _ in entries], np.uint64
            )
            entries = []


def _hashes_by_shard(
    shards: int, min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packed line hashes grouped by shard. Each hash is emitted at most twice per chunk."""
    for batch in batches:
        for _, hashes in _iter_keyed_lines(
            batch["bytes"], list(range(len(batch))), min_chars
        ):
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            hashes = np.repeat(unique_hashes, np.minimum(counts, 2))
            hashes = hashes[np.argsort(bloom.assign_shards(hashes, shards))]
            shard_ids = bloom.assign_shards(hashes, shards)
            starts = np.flatnonzero(run_start_mask(shard_ids))
            packed = from_byte_buffers(
                hashes.view(np.uint8), 8 * np.append(starts, len(hashes))
            )
            yield pa.record_batch(
                {"shard": shard_ids[starts], "hashes": packed.cast(pa.binary())}
            )


def _find_candidate_lines(
    twice: Broadcast, min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's candidate duplicate lines, meaning those that match the Bloom filter `twice`.

    A key is emitted only for the lowest document id the task has seen with it so far. Other occurrences are known
    duplicates and get a null key, which limits shuffle skew from lines that appear in every document.
    """
    min_rank_by_key = {}
    for batch in batches:
        doc_ids = batch["doc"].field("id")
        ranks = [(doc_id is None, doc_id) for doc_id in doc_ids.to_pylist()]
        for entries, hashes in _iter_keyed_lines(
            batch["bytes"], pc.sort_indices(doc_ids).to_pylist(), min_chars
        ):
            if sum(map(len, min_rank_by_key)) > _MAX_KEY_CACHE_BYTES:
                min_rank_by_key.clear()
            row_indices, keys, line_index_lists = [], [], []
            for entry_idx in np.flatnonzero(twice.value.may_hold(hashes)).tolist():
                row_idx, key, line_indices = entries[entry_idx]
                min_rank_by_key[key] = min(
                    ranks[row_idx], min_rank_by_key.get(key, ranks[row_idx])
                )
                row_indices.append(row_idx)
                keys.append(key if min_rank_by_key[key] == ranks[row_idx] else None)
                line_index_lists.append(line_indices)
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(pa.array(row_indices, pa.int64())),
                    "key": pa.array(keys, pa.binary()),
                    "lines": pa.array(line_index_lists, pa.list_(pa.int32())),
                }
            )
