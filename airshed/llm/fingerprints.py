"""Bottom-k sketches of word shingles (Broder, 1997; Beyer et al., SIGMOD 2007), using only native Spark expressions.

A sketch is the sorted array of the `k` smallest distinct shingle hashes of a text. It is a uniform sample of
the shingles, and sketches can be merged to get the sketch of a union. Estimates are exact for sets with fewer
than `k` shingles. Otherwise the relative error is about `1 / sqrt(k)`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from airshed.functions.columns import ColumnOrName
from airshed.llm.frames import let, resolve_column, text_or_empty
from airshed.scratch import unique_name

SKETCH_SIZE = 128

_HEX_DIGITS = 16


def sketch(text: ColumnOrName, k: int = SKETCH_SIZE, shingle_words: int = 5) -> Column:
    """Compute the bottom-k sketch of a text after lowercasing it and splitting on whitespace.

    A text with fewer than `shingle_words` words is a single shingle. Null or blank text gives an empty sketch.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "A sketch needs at least two hashes, and a shingle at least one word"
        )

    def compute_bottom_k(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda i: shiftrightunsigned(xxhash64(F.slice(words, i, shingle_words)), 1),
        )
        return F.slice(
            sort_array(array_distinct(hashes)), 1, least(size(words), lit(k))
        )

    return let(
        array_remove(split(lower(text_or_empty(text)), r"\s+"), ""), compute_bottom_k
    )


def fingerprint_documents(
    docs: DataFrame,
    k: int = SKETCH_SIZE,
    shingle_words: int = 5,
    text_column: str = "text",
) -> DataFrame:
    """Add the columns `sketch` and `n_shingles` (estimated distinct shingle count) without a shuffle."""
    sketched_docs = docs.withColumn("sketch", sketch(text_column, k, shingle_words))
    return sketched_docs.withColumn("n_shingles", estimate_distinct_count("sketch", k))


def merge_sketches(
    left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Merge two sketches into the sketch of their union. Null sketches are treated as empty throughout this module."""
    return F.slice(
        sort_array(array_union(_sketch_or_empty(left), _sketch_or_empty(right))), 1, k
    )


def merge_sketches_by_key(
    df: DataFrame,
    keys: Sequence[str],
    k: int = SKETCH_SIZE,
    sketch_column: str = "sketch",
) -> DataFrame:
    """Merge sketches grouped by `keys`, e.g. all chapters of a book or documents of a source. Null keys are kept.

    Each group is first reduced within 256 hash buckets, so no single task collects all hashes of a large group.
    """
    hash_column = unique_name("value")
    bucket_column = unique_name("share")
    rank_column = unique_name("rank")
    key_columns = [resolve_column(key) for key in keys]
    bottom_k = (
        df.select(
            *key_columns,
            explode_outer(resolve_column(sketch_column)).alias(hash_column),
        )
        .distinct()
        .withColumn(bucket_column, col(hash_column) % 256)
        .withColumn(
            rank_column,
            row_number().over(
                Window.partitionBy(*key_columns, bucket_column).orderBy(hash_column)
            ),
        )
        .filter(col(rank_column) <= k)
    )
    return bottom_k.groupBy(*key_columns).agg(
        F.slice(sort_array(collect_list(hash_column)), 1, k).alias(sketch_column)
    )


def estimate_jaccard(
    left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate Jaccard similarity as the fraction of the union sketch found in both inputs, or 1 if both are empty."""

    def compute_similarity(union: Column) -> Column:
        intersection = array_intersect(
            array_intersect(union, _sketch_or_empty(left)), _sketch_or_empty(right)
        )
        return coalesce(try_divide(size(intersection), size(union)), lit(1.0))

    return let(merge_sketches(left, right, k), compute_similarity)


def estimate_containment(
    query: ColumnOrName, target: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles of `query` that occur in `target`. An empty `query` gives 1.

    Only hashes in the range covered by both sketches are comparable. Returns null if `target` is so much
    larger than `query` that there are no comparable hashes.
    """
    query, target = _sketch_or_empty(query), _sketch_or_empty(target)
    comparable_hashes = F.filter(
        query, lambda value: coalesce(value <= get(target, k - 1), lit(True))
    )
    intersection = array_intersect(query, target)
    return when(size(query) == 0, 1.0).otherwise(
        try_divide(size(intersection), size(comparable_hashes))
    )


def estimate_distinct_count(hashes: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the sketch's `k`-th smallest hash."""
    hashes = _sketch_or_empty(hashes)
    return coalesce(
        (k - 1) * 2.0**63 / (get(hashes, k - 1) + 1.0), size(hashes).cast("double")
    )


def to_hex(hashes: ColumnOrName) -> Column:
    """Serialize a sketch as a string with 16 lowercase hex digits per hash."""
    hex_values = transform(
        _sketch_or_empty(hashes), lambda value: lpad(F.hex(value), _HEX_DIGITS, "0")
    )
    return lower(array_join(hex_values, ""))


def from_hex(text: ColumnOrName) -> Column:
    """Deserialize a sketch from a string produced by `to_hex`."""
    hex_values = regexp_extract_all(text_or_empty(text), lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_values, lambda value: conv(value, 16, 10).cast("bigint"))


def _sketch_or_empty(hashes: ColumnOrName) -> Column:
    return coalesce(resolve_column(hashes), array().cast("array<bigint>"))
