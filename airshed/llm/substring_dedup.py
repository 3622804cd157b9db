"""Exact deduplication of long byte substrings using sharded suffix arrays.

A single suffix array over the corpus cannot be built in parallel, so the corpus is partitioned such that
identical windows always land in the same shard. Each window selects one of its substrings as a content-defined
anchor (minimizer). Consecutive windows with the same anchor form a segment, and segments are sharded by anchor.

Only text that may contain duplicates is shuffled. Segments whose anchor occurs only once are filtered out,
and identical segments are sorted once, weighted by their count. If a skewed anchor still has too many distinct
segments for one shard, they are repartitioned using a longer anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    length,
    lit,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from airshed.llm.arrays import (
    to_byte_buffers,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
)
from airshed.llm.frames import (
    join_results,
    row_key,
    schema_with_leading_column,
    stepwise,
    text_or_empty,
)
from airshed.llm.shipping import prepare_python_tasks
from airshed.llm.suffix_array import build_lcp_array, build_suffix_array
from airshed.operators.joins import lookup_join
from airshed.scratch import Workspace, materialize

_POSITION_BITS = 17
_WINDOWS_PER_BLOCK = 1 << 16
_WINDOWS_PER_SEGMENT = 1024
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPANS = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class _Search:
    window: int
    anchor: int
    shard_bytes: int

    def finer(self) -> "_Search":
        """Return a copy with a longer anchor, up to the full window, where only identical windows share an anchor."""
        return replace(self, anchor=self.window - (self.window - self.anchor) // 8)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 1 << 19,
) -> DataFrame:
    """Add `removed_spans`, the maximal duplicate byte ranges `[start, end)`, and `kept_bytes`, the remaining bytes.

    A byte is removed if it is part of a substring of `min_bytes` UTF-8 bytes that also occurs at another
    position in any row. All occurrences are removed, including overlapping ones, and matches never cross
    document boundaries. A span may split a multibyte character, so `kept_bytes` is binary. `shard_bytes`
    controls how much text is sorted at a time and does not affect the result.

    Null text is treated as empty. Ids may be null or duplicated: every row counts as an occurrence of its text.
    """
    if not 1 <= min_bytes <= _WINDOWS_PER_BLOCK:
        raise ValueError(f"min_bytes must lie between 1 and {_WINDOWS_PER_BLOCK}")
    prepare_python_tasks(docs.sparkSession)
    key = row_key(id_column, text_column)
    text_bytes = text_or_empty(text_column).cast("binary")
    texts = docs.select(
        key.alias("key"),
        text_bytes.alias("bytes"),
        lit(1).cast("bigint").alias("copies"),
    )
    search = _Search(min_bytes, max(1, min_bytes // 3), shard_bytes)
    with stepwise(docs.sparkSession) as workspace:
        duplicate_ranges = _find_duplicate_ranges(
            texts.filter(length("bytes") >= min_bytes), search, workspace
        )
        spans = materialize(_merge_overlapping_spans(duplicate_ranges))

    joined, spans_column = join_results(docs, key, spans)
    deduped_bytes = arrow_udf(_remove_spans, "binary")(
        when(col(spans_column).isNotNull(), text_bytes), spans_column
    )
    output_columns = {
        "removed_spans": coalesce(spans_column, array().cast(_SPANS)),
        "kept_bytes": coalesce(deduped_bytes, text_bytes),
    }
    return joined.withColumns(output_columns).drop(spans_column)


def _find_duplicate_ranges(
    texts: DataFrame, search: _Search, workspace: Workspace
) -> DataFrame:
    """Given `(key, bytes, copies)` rows, return `(key, start, end)` ranges covering exactly the duplicate windows."""
    schema = schema_with_leading_column(
        texts,
        "key",
        "copies bigint, offset int, size int, anchor bigint, picks int, digest binary",
    )
    segments = workspace.keep(
        texts.mapInArrow(partial(_split_into_segments, search), schema)
    )
    duplicate_anchors = (
        segments.groupBy("anchor")
        .agg(expr("sum(copies * picks) AS uses"))
        .filter("uses > 1")
        .select("anchor")
    )
    candidates = workspace.keep(
        lookup_join(segments.drop("picks"), duplicate_anchors, ["anchor"], "left_semi")
    )
    distinct_segments, n_skewed = workspace.keep_counted(
        _deduplicate_segments(texts, candidates, search), col("crowded")
    )

    duplicate_ranges = (
        distinct_segments.filter(~col("crowded"))
        .repartition("anchor")
        .dropDuplicates(["anchor", "digest"])
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_shards, search), "digest binary, start bigint, end bigint"
        )
    )
    if n_skewed:
        skewed_segments = distinct_segments.filter("crowded").select(
            col("digest").alias("key"), "bytes", "copies"
        )
        # The recursive search returns many overlapping ranges. Merge them before joining to every copy of the segment.
        spans = _merge_overlapping_spans(
            _find_duplicate_ranges(skewed_segments, search.finer(), workspace)
        )
        duplicate_ranges = duplicate_ranges.union(spans.select("key", inline("spans")))
    matches = lookup_join(candidates, duplicate_ranges, ["digest"], "inner")
    return matches.select(
        "key",
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end")),
    )


def _deduplicate_segments(
    texts: DataFrame, candidates: DataFrame, search: _Search
) -> DataFrame:
    """Return each distinct candidate with its bytes, copy count and whether its anchor's segments overflow a shard."""
    distinct_segments = candidates.groupBy("anchor", "digest", "size").agg(
        F.sum("copies").alias("copies"), F.min(struct("key", "offset")).alias("place")
    )
    needs_split = (F.sum("size") > search.shard_bytes) & lit(
        search.anchor < search.window
    )
    skewed_anchors = (
        distinct_segments.groupBy("anchor")
        .agg(needs_split.alias("crowded"))
        .filter("crowded")
    )
    is_skewed = col("crowded").isNotNull().alias("crowded")
    segments_by_key = (
        lookup_join(distinct_segments, skewed_anchors, ["anchor"])
        .groupBy(col("place.key").alias("key"))
        .agg(
            collect_list(
                struct("anchor", "digest", "copies", is_skewed, "place.offset", "size")
            ).alias("wanted")
        )
    )
    schema = (
        "anchor bigint, digest binary, copies bigint, crowded boolean, bytes binary"
    )
    return (
        texts.join(segments_by_key, "key")
        .select("bytes", "wanted")
        .mapInArrow(_extract_segment_bytes, schema)
    )


def _merge_overlapping_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into one sorted array of spans per key."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.distinct()
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _split_into_segments(
    search: _Search, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = to_byte_buffers(batch["bytes"])
        view = memoryview(data)
        for block_start in range(0, len(data) - search.window + 1, _WINDOWS_PER_BLOCK):
            rows, starts, ends, anchors, anchor_counts = _find_block_segments(
                data, offsets, block_start, search
            )
            digests = [
                xxh3_128_digest(view[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "copies": batch["copies"].take(rows),
                    "offset": (starts - offsets[rows]).astype(np.int32),
                    "size": (ends - starts).astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "picks": anchor_counts.astype(np.int32),
                    "digest": pa.array(digests, pa.binary()),
                }
            )


def _find_block_segments(
    data: np.ndarray, offsets: np.ndarray, block_start: int, search: _Search
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, end, anchor hash and anchor position count of each segment starting in a block."""
    anchor_positions = _find_anchor_positions(
        data[block_start : block_start + _WINDOWS_PER_BLOCK + search.window - 1], search
    )
    is_boundary = run_start_mask(anchor_positions)
    for boundaries in (
        offsets - block_start,
        offsets - block_start - search.window + 1,
    ):
        is_boundary[
            boundaries[(boundaries >= 0) & (boundaries < len(anchor_positions))]
        ] = True
    starts = block_start + np.flatnonzero(is_boundary)
    ends = (
        np.append(starts[1:], block_start + len(anchor_positions)) + search.window - 1
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    within_text = ends <= offsets[rows + 1]
    rows, starts, ends = rows[within_text], starts[within_text], ends[within_text]

    view = memoryview(data)[block_start:]
    anchor_size = search.anchor
    anchors = np.array(
        [
            xxh3_64_intdigest(view[pos : pos + anchor_size])
            for pos in anchor_positions[starts - block_start].tolist()
        ],
        np.uint64,
    )
    # In periodic text, the anchor position advances with each period even though the anchor bytes stay the same.
    is_run_start = (
        run_start_mask(anchors)
        | run_start_mask(rows)
        | run_start_mask(starts // _WINDOWS_PER_SEGMENT)
    )
    anchor_counts = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
    return (
        rows[is_run_start],
        starts[is_run_start],
        ends[np.roll(is_run_start, -1)],
        anchors[is_run_start],
        anchor_counts,
    )


def _find_anchor_positions(data: np.ndarray, search: _Search) -> np.ndarray:
    """Return each window's anchor offset: the leftmost position whose leading bytes have the minimum hash."""
    n_positions = len(data) - search.anchor + 1
    n_candidates = search.window - search.anchor + 1
    prefixes = np.ndarray(
        n_positions, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    hashes = (prefixes << np.uint64(8 * max(0, 8 - search.anchor))) * _ODD_MULTIPLIER
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    rolling_min = hashes & ~position_mask | np.arange(n_positions, dtype=np.uint64)
    width = 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return rolling_min & position_mask


def _extract_segment_bytes(
    batches: Iterator[pa.RecordBatch], rows_per_batch: int = 8192
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = to_byte_buffers(batch["bytes"])
        segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        starts = (
            np.repeat(offsets[:-1], batch["wanted"].value_lengths().to_numpy())
            + segments["offset"].to_numpy()
        )
        ends = starts + segments["size"].to_numpy()
        for chunk_start in range(0, len(segments), rows_per_batch):
            chunk = slice(chunk_start, chunk_start + rows_per_batch)
            segment_bytes = pa.array(
                [
                    data[start:end].tobytes()
                    for start, end in zip(starts[chunk], ends[chunk])
                ],
                pa.binary(),
            )
            yield segments[chunk].drop_columns(["offset", "size"]).append_column(
                "bytes", segment_bytes
            )


def _search_shards(
    search: _Search, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack segments, already sorted by anchor, into shards without splitting an anchor group, and search each shard."""
    shard, shard_size, last_anchor = [], 0, None
    for batch in batches:
        for segment in batch.to_pylist():
            if shard_size >= search.shard_bytes and segment["anchor"] != last_anchor:
                yield _search_shard(shard, search.window)
                shard, shard_size = [], 0
            shard.append(segment)
            shard_size = shard_size + len(segment["bytes"])
            last_anchor = segment["anchor"]
    if shard:
        yield _search_shard(shard, search.window)


def _search_shard(segments: list[dict], window_size: int) -> pa.RecordBatch:
    data = np.frombuffer(b"".join(segment["bytes"] for segment in segments), np.uint8)
    offsets = lengths_to_offsets([len(segment["bytes"]) for segment in segments])
    n_windows = np.diff(offsets) - window_size + 1
    # Weight each suffix by its segment's copy count, or zero if its window crosses into the next segment.
    weights = np.zeros(len(data), np.int64)
    weights[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
        [segment["copies"] for segment in segments], n_windows
    )

    suffixes = build_suffix_array(data, window_size)
    is_new_window = build_lcp_array(data, suffixes, window_size) < window_size
    occurrences = np.add.reduceat(weights[suffixes], np.flatnonzero(is_new_window))
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = (occurrences > 1)[np.cumsum(is_new_window) - 1]

    starts = np.flatnonzero(is_duplicate & (weights > 0))
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    is_run_start = run_start_mask(starts - np.arange(len(starts))) | run_start_mask(
        segment_indices
    )
    segment_offsets = offsets[segment_indices[is_run_start]]
    return pa.record_batch(
        {
            "digest": pa.array(
                [segments[i]["digest"] for i in segment_indices[is_run_start]],
                pa.binary(),
            ),
            "start": starts[is_run_start] - segment_offsets,
            "end": starts[np.roll(is_run_start, -1)] + window_size - segment_offsets,
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, row_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    rows = zip(texts, spans.to_pylist())
    return pa.array(
        [
            row_spans and strip_spans(text.as_py(), row_spans)
            for text, row_spans in rows
        ],
        pa.binary(),
    )
