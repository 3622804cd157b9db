"""Table-level row counts: a blocking minimum-count check and a non-blocking report."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from airshed.operators.union import union_all
from airshed.quality.suite import Reader
from airshed.runtime import run_concurrently, create_small_df

logger = logging.getLogger(__name__)


class RowCountError(ValueError):
    """Raised when a table has fewer rows than the required minimum."""


def row_count_gate(tables: Mapping[str, DataFrame], min_rows: int = 1) -> DataFrame:
    """Return each table's `row_count` and a `passed` flag indicating whether it meets `min_rows`."""
    count_dfs = [
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return union_all(count_dfs).withColumns(
        {
            "min_rows": lit(min_rows).cast("bigint"),
            "passed": col("row_count") >= min_rows,
        }
    )


def enforce_row_counts(tables: Mapping[str, DataFrame], min_rows: int = 1) -> None:
    """Raise `RowCountError` if any tables are below `min_rows`, listing each with its count and the minimum."""
    failures = row_count_gate(tables, min_rows).filter(~col("passed")).collect()
    if failures:
        raise RowCountError(
            "; ".join(
                f"{row.table_name} has {row.row_count} rows, the minimum is {min_rows}"
                for row in failures
            )
        )


def report_row_counts(
    spark: SparkSession, read: Reader, relations: Sequence[str]
) -> DataFrame:
    """Return each relation's `row_count` and a `status` of "populated", "empty" or "error"."""
    rows = run_concurrently(
        spark, *(partial(_count_relation_rows, read, name) for name in relations)
    )
    return create_small_df(
        spark, rows, "relation string, row_count bigint, status string"
    )


def _count_relation_rows(read: Reader, name: str) -> tuple[str, int | None, str]:
    unqualified_name = name.rpartition(".")[2]
    try:
        row_count = read(name).count()
    except Exception as error:
        logger.warning("Cannot count %s: %s", name, error)
        return unqualified_name, None, "error"
    return unqualified_name, row_count, "populated" if row_count else "empty"
