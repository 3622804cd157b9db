"""Discover and read relations that are selected at runtime and may not exist."""

import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from airshed.functions.columns import as_literal
from airshed.operators.frequencies import value_counts
from airshed.operators.union import union_relations
from airshed.sources.warehouse import UnknownRelation, Warehouse, split_relation_name

_WILDCARDS = {"%": ".*", "_": "."}


def find_relations(
    warehouse: Warehouse, pattern: str, layer_pattern: str = "%", exclude: str = ""
) -> list[str]:
    """List relations whose layer matches `layer_pattern` and whose table name matches `pattern` but not `exclude`.

    All three are case-insensitive SQL LIKE patterns, so "events%" matches tables by prefix.
    """
    matches = []
    for name in warehouse.names():
        layer, table = split_relation_name(name)
        if (
            _matches_like(layer, layer_pattern)
            and _matches_like(table, pattern)
            and not _matches_like(table, exclude)
        ):
            matches.append(name)
    return matches


def read_matching(
    warehouse: Warehouse,
    pattern: str,
    layer_pattern: str = "%",
    exclude: str = "",
    columns: Sequence[str] = (),
) -> DataFrame:
    """Union the relations matched by `find_relations` by column name, optionally selecting only `columns`.

    `source_relation` holds each row's table name, qualified only if the tables span multiple layers.
    """
    names = find_relations(warehouse, pattern, layer_pattern, exclude)
    if not names:
        raise UnknownRelation(f"No relation matches {layer_pattern}.{pattern}")
    is_single_layer = len({split_relation_name(name)[0] for name in names}) == 1
    relations = {
        split_relation_name(name)[1] if is_single_layer else name: warehouse.read(name)
        for name in names
    }
    return union_relations(relations, include=columns)


def column_values(
    warehouse: Warehouse,
    name: str,
    column: str,
    where: Column | str = "true",
    order_by: Sequence[Column] | None = None,
    default: Sequence[Any] | None = None,
) -> DataFrame:
    """Return `value_counts` for a column of the named relation, e.g. to find pivot values.

    If the relation is missing or no row matches `where`, fall back to the `default` values, each with
    a count of 0. Without a default, a missing relation raises an error.
    """
    if default is not None and (
        not warehouse.exists(name) or warehouse.read(name).filter(where).isEmpty()
    ):
        defaults_df = warehouse.spark.tvf.explode(array(*map(as_literal, default)))
        return defaults_df.selectExpr("col AS value", "0L AS n_records")
    return value_counts(warehouse.read(name), column, where, order_by)


def _matches_like(text: str, pattern: str) -> bool:
    regex = "".join(_WILDCARDS.get(char, re.escape(char)) for char in pattern)
    return re.fullmatch(regex, text, re.IGNORECASE) is not None
