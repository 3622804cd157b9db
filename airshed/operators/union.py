"""Unions of tables with different schemas."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructField

from airshed.functions.columns import quote
from airshed.functions.numbers import parse_number


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns. A balanced tree keeps plan analysis fast for hundreds of inputs."""
    if not dfs:
        raise ValueError("There is nothing to stack")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def union_relations(
    relations: Mapping[str, DataFrame],
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_types: Mapping[str, str] | None = None,
    source_column: str | None = "source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """Union named tables by column name (case-insensitive), without a shuffle.

    Missing columns are filled with null. Each column takes its type from `column_types`, falling back
    to the first table that contains it; values that fail to cast become null. `where` filters each
    table before the union, and `source_column` records each row's source table.
    """
    if include and exclude:
        raise ValueError("Give either include or exclude, not both")
    fields = _collect_fields_by_name(relations.values())
    available_names = fields.keys() - {name.lower() for name in exclude}
    type_overrides = {
        name.lower(): DataType.fromDDL(ddl)
        for name, ddl in (column_types or {}).items()
    }
    target_fields = {
        key: StructField(
            fields[key].name, type_overrides.get(key, fields[key].dataType)
        )
        for key in map(str.lower, include or fields)
        if key in available_names
    }
    if not target_fields:
        raise ValueError(f"No column is left to stack from {list(relations)}")

    aligned_dfs = []
    for name, df in relations.items():
        source_fields = _collect_fields_by_name([df])
        lineage_columns = [lit(name).alias(source_column)] if source_column else []
        columns = [
            _cast_field(source_fields.get(key), f.dataType).alias(f.name)
            for key, f in target_fields.items()
        ]
        aligned_dfs.append(
            (df if where is None else df.filter(where)).select(
                *lineage_columns, *columns
            )
        )
    return union_all(aligned_dfs)


def _collect_fields_by_name(dfs: Iterable[DataFrame]) -> dict[str, StructField]:
    fields: dict[str, StructField] = {}
    for df in dfs:
        for field in df.schema:
            fields.setdefault(field.name.lower(), field)
    return fields


def _cast_field(field: StructField | None, target_type: DataType) -> Column:
    if field is None:
        return lit(None).cast(target_type)
    column = col(quote(field.name))
    if isinstance(field.dataType, StringType) and isinstance(
        target_type, DoubleType | FloatType
    ):
        column = parse_number(column)
    return column.try_cast(target_type)
