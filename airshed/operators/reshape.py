"""Projection, pivot and unpivot operators. Column names in lists are matched case-insensitively."""

import operator
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when
from pyspark.sql.types import StringType

from airshed.functions.columns import ColumnOrName, as_column, as_literal, quote
from airshed.functions.text import to_identifier


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names of `df` that are not in `excluded`, preserving their order."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_lower]


def select_except(
    df: DataFrame, excluded: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns except `excluded`, adding `prefix` and `suffix` to each name."""
    selected_columns = columns_except(df, excluded)
    if not selected_columns:
        raise ValueError("Every column is excluded")
    return df.select(
        *(
            col(quote(name)).alias(f"{prefix}{name}{suffix}")
            for name in selected_columns
        )
    )


def empty_text_to_null(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace "" with null in string columns, optionally limited to `columns`. Whitespace-only strings are kept."""
    skipped_columns = set() if columns is None else set(columns_except(df, columns))
    string_columns = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in skipped_columns
    ]
    return df.withColumns(
        {name: nullif(col(quote(name)), lit("")) for name in string_columns}
    )


def unpivot(
    df: DataFrame,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and value column in a single scan, retaining null values.

    The columns in `keep` are identifier columns and those in `remove` are dropped. All others are
    cast to `cast_to` and unpivoted.
    """
    value_columns = columns_except(df, [*keep, *remove])
    if not value_columns:
        raise ValueError("No column is left to unpivot")
    values = [col(quote(name)).cast(cast_to).alias(name) for name in value_columns]
    return df.unpivot([quote(name) for name in keep], values, field_name, value_name)


def pivot_columns(
    column: ColumnOrName,
    values: Iterable[Any],
    *,
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, Column], Column] = operator.eq,
    then_value: Any = 1,
    else_value: Any = 0,
    prefix: str = "",
    suffix: str = "",
    plain_names: bool = False,
) -> list[Column]:
    """Build one conditional aggregate per value, to pass to `agg` alone or with other aggregates.

    Each expression aggregates `then_value` where `compare(column, value)` is true and `else_value`
    otherwise, so by default it counts matches and returns 0 if there are none. Pass `F.count_distinct`
    or `F.sum_distinct` for a distinct aggregate. `plain_names` normalises aliases to lowercase identifiers.
    """
    agg_exprs = []
    for value in values:
        is_match = compare(as_column(column), as_literal(value))
        agg_expr = aggregate(
            when(is_match, as_literal(then_value)).otherwise(as_literal(else_value))
        )
        name = f"{prefix}{value}{suffix}"
        agg_exprs.append(agg_expr.alias(to_identifier(name) if plain_names else name))
    return agg_exprs


def pivot(
    df: DataFrame,
    group_by: Sequence[ColumnOrName],
    column: ColumnOrName,
    values: Iterable[Any],
    **options: Any,
) -> DataFrame:
    """Pivot to one row per group and one column per value in a single shuffle. See `pivot_columns` for options."""
    return df.groupBy(*group_by).agg(*pivot_columns(column, values, **options))
