"""Prefilter a large table by the keys of a smaller one, without shuffling the large table.

The smaller table's keys are hashed into one broadcast Bloom filter per day. Each filter has at most
`_BLOCKS` rows, so the broadcast size is bounded by the number of days rather than keys. There are no
false negatives: a saturated filter just passes all of that day's rows to the downstream exact join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from airshed.functions.times import day_of

_BLOCKS = 1024
_WORDS_PER_BLOCK = 8


def split_by_keys(
    df: DataFrame, other_df: DataFrame, key_cols: Sequence[str], time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key might be in `other_df` and rows whose key definitely is not.

    `time_col` is the key column used to derive the day. A null in it never matches; the other key
    columns are null-safe.
    """
    # Align the key types, since equal values only have the same hash if their types match.
    keys_df = other_df.select(
        *(col(name).cast(df.schema[name].dataType).alias(name) for name in key_cols)
    )
    grouped_keys = keys_df.groupBy(
        day_of(time_col).alias("_day"), expr(_block_index_sql(key_cols)).alias("_block")
    )
    bloom_df = broadcast(grouped_keys.agg(*map(expr, _words(key_cols))))
    might_match = (day_of(time_col) == col("_day")) & expr(_might_contain_sql(key_cols))
    return df.join(bloom_df, might_match, "left_semi"), df.join(
        bloom_df, might_match, "left_anti"
    )


def split_by_keys_sql(
    table: str, other_table: str, key_cols: Sequence[str], day_col: str
) -> tuple[str, str]:
    """Build two subqueries equivalent to `split_by_keys`. Both tables need `day_col` and matching key types."""
    bloom_sql = f"SELECT {day_col} AS _day, {_block_index_sql(key_cols)} AS _block, {', '.join(_words(key_cols))} FROM {other_table} GROUP BY ALL"
    left = f"SELECT /*+ BROADCAST(f) */ * FROM {table}"
    right = f"({bloom_sql}) f ON {day_col} = _day AND {_might_contain_sql(key_cols)}"
    return f"({left} LEFT SEMI JOIN {right})", f"({left} LEFT ANTI JOIN {right})"


def _hash_sql(key_cols: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key_cols)})"


def _block_index_sql(key_cols: Sequence[str]) -> str:
    return (
        f"(shiftright({_hash_sql(key_cols)}, {6 * _WORDS_PER_BLOCK}) & {_BLOCKS - 1})"
    )


def _bit_masks_sql(key_cols: Sequence[str]) -> dict[str, str]:
    """Return SQL for the single-bit mask that a key sets in each word of its block."""
    bit_positions = (
        f"int(shiftright({_hash_sql(key_cols)}, {6 * word}) & 63)"
        for word in range(_WORDS_PER_BLOCK)
    )
    return {
        f"_word_{word}": f"shiftleft(1L, {position})"
        for word, position in enumerate(bit_positions)
    }


def _words(key_cols: Sequence[str]) -> list[str]:
    return [
        f"bit_or({mask}) AS {word}" for word, mask in _bit_masks_sql(key_cols).items()
    ]


def _might_contain_sql(key_cols: Sequence[str]) -> str:
    return " AND ".join(
        [
            f"{_block_index_sql(key_cols)} = _block",
            *(
                f"({word} & {mask}) != 0"
                for word, mask in _bit_masks_sql(key_cols).items()
            ),
        ]
    )
