"""Near-duplicate document detection with SimHash (Charikar, STOC 2002; Manku, Jain and Das Sarma, WWW 2007).

Each fingerprint is split into blocks. Two fingerprints within Hamming distance `d` differ in at most `d`
blocks, so they share a bucket in at least one of the hash tables that omit `d` blocks. With `3 * d` blocks,
a bucket key has about 43 bits, which keeps random collisions rare across billions of documents.

Fingerprints are deduplicated first, so the remaining 21 or so bits bound the size of every bucket
regardless of data skew.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    row_number,
    struct,
    to_json,
    transform,
)
from xxhash import xxh64_intdigest

from airshed.llm.arrays import find
from airshed.llm.frames import resolve_column, row_key, stepwise, text_or_empty
from airshed.llm.shipping import prepare_python_tasks
from airshed.operators.components import connected_components
from airshed.operators.joins import lookup_join
from airshed.scratch import Workspace, materialize, unique_name

SEED = 42
MAX_DISTANCE = 4

_SHINGLES_PER_BATCH = 1 << 15
_PROBES_PER_BATCH = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_join_bucket_size: int = 32,
) -> DataFrame:
    """Return each row's id, 64-bit `fingerprint` and `component_id` (the smallest id in its group).

    Text is split on ASCII whitespace, and only A-Z are lowercased. A fingerprint bit is set if it is set in
    the XXH64 hash of more than half of the shingles, including duplicates. Groups are the connected
    components formed by linking fingerprints within Hamming distance `max_distance`. Buckets with more than
    `max_join_bucket_size` fingerprints are searched without a self-join, which gives the same result.

    Text shorter than `shingle_words` words forms one shingle. Null or blank text has fingerprint zero and is
    matched like any other. Duplicate rows are preserved. Null ids sort last.
    """
    with stepwise(docs.sparkSession) as workspace:
        fingerprints = workspace.keep(
            _compute_fingerprints(docs, shingle_words, id_column, text_column)
        )
        representatives = _assign_representatives(
            fingerprints, max_distance, max_join_bucket_size, workspace
        )
        columns = (
            col("doc.id").alias(id_column),
            "fingerprint",
            col("leader.doc.id").alias("component_id"),
        )
        return materialize(
            lookup_join(fingerprints, representatives, ["fingerprint"]).select(*columns)
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_join_bucket_size: int = 32,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, choosing the smallest id.

    Ties on the id are broken by text hash, then by the remaining columns.
    """
    with stepwise(docs.sparkSession) as workspace:
        fingerprints = _compute_fingerprints(
            docs, shingle_words, id_column, text_column
        )
        representatives = materialize(
            _assign_representatives(
                fingerprints, max_distance, max_join_bucket_size, workspace
            )
            .select("leader.doc")
            .distinct()
        )
    key_column = unique_name("key")
    rank_column = unique_name("rank")
    tiebreaker = to_json(
        struct(*(resolve_column(name) for name in docs.columns if name != text_column))
    )
    return (
        docs.withColumn(key_column, row_key(id_column, text_column))
        .join(representatives.toDF(key_column), key_column, "left_semi")
        .withColumn(
            rank_column,
            row_number().over(Window.partitionBy(key_column).orderBy(tiebreaker)),
        )
        .filter(col(rank_column) == 1)
        .drop(key_column, rank_column)
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_join_bucket_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return `(src, dst)` edges that connect distinct fingerprints within `max_distance`, directly or transitively."""
    masks = lit(np.array(_table_masks(max_distance), np.uint64).view(np.int64))
    bucket_keys = ["table", "blocks"]
    entries = fingerprints.select(
        "fingerprint", posexplode(masks).alias("table", "mask")
    )
    entries = entries.select(
        "table",
        col("fingerprint").bitwiseAND(col("mask")).alias("blocks"),
        "fingerprint",
    )
    is_oversized = col("size") > max_join_bucket_size
    entries_with_size = entries.withColumn(
        "size", count("*").over(Window.partitionBy(*bucket_keys))
    )
    candidates, n_oversized = workspace.keep_counted(
        entries_with_size.filter("size > 1"), is_oversized
    )

    small_buckets = candidates.filter(~is_oversized).drop("size")
    diff_bits = col("src").bitwiseXOR(col("dst"))
    first_matching_table = (
        array_position(transform(masks, lambda mask: diff_bits.bitwiseAND(mask)), 0) - 1
    )
    edges = (
        small_buckets.toDF(*bucket_keys, "src")
        .join(small_buckets.toDF(*bucket_keys, "dst"), bucket_keys)
        .filter((col("src") < col("dst")) & (bit_count(diff_bits) <= max_distance))
        .filter(col("table") == first_matching_table)
        .select("src", "dst")
    )
    if not n_oversized:
        return edges

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        return _find_spanning_edges(bucket["fingerprint"].to_numpy(), max_distance)

    return edges.union(
        candidates.filter(is_oversized)
        .groupBy(*bucket_keys)
        .applyInArrow(find_bucket_edges, "src bigint, dst bigint")
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    prepare_python_tasks(docs.sparkSession)

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    text_bytes = text_or_empty(text_column).cast("binary")
    return docs.select(
        row_key(id_column, text_column).alias("doc"),
        simhash(text_bytes).alias("fingerprint"),
    )


def _assign_representatives(
    fingerprints: DataFrame,
    max_distance: int,
    max_join_bucket_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Map each distinct `fingerprint` to its group's representative document, `leader`."""
    sort_key = struct(col("doc.id").isNull().alias("nameless"), "doc")
    distinct_fingerprints = workspace.keep(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_hamming_edges(
        distinct_fingerprints, max_distance, max_join_bucket_size, workspace
    )
    components = connected_components(edges, workspace.keep).toDF(
        "fingerprint", "component"
    )
    members = distinct_fingerprints.join(components, "fingerprint", "left")
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    return lookup_join(members, representatives, ["component"]).select(
        "fingerprint", "leader"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, skip, None)
                for skip in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _table_masks(max_distance: int) -> list[int]:
    """Return one bitmask per hash table, selecting the blocks that form its bucket key."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    n_blocks = max(1, 3 * max_distance)
    block_masks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return [
        sum(key_blocks)
        for key_blocks in combinations(block_masks, n_blocks - max_distance)
    ]


def _find_spanning_edges(fingerprints: np.ndarray, max_distance: int) -> pa.Table:
    """Connect an oversized bucket in linear time by probing Hamming neighbors instead of comparing all pairs."""
    values = np.sort(fingerprints.view(np.uint64))
    varying_bits = int(np.bitwise_or.reduce(values ^ values[0]))
    bits = [1 << bit for bit in range(64) if varying_bits >> bit & 1]
    flip_masks = np.array(
        [
            sum(combo)
            for n in range(1, max_distance + 1)
            for combo in combinations(bits, n)
        ],
        np.uint64,
    )
    roots = np.arange(len(values))
    batch_size = max(1, _PROBES_PER_BATCH // len(values))
    for start in range(0, len(flip_masks), batch_size):
        probe_indices, neighbor_indices = find(
            values, (flip_masks[start : start + batch_size, None] ^ values).ravel()
        )
        roots = _union_sets(roots, probe_indices % len(values), neighbor_indices)
    is_non_root = roots != np.arange(len(values))
    signed_values = values.view(np.int64)
    return pa.table(
        {"src": signed_values[roots[is_non_root]], "dst": signed_values[is_non_root]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each `(left, right)` pair with vectorized union-find and return every node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
