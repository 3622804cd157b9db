"""Test helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from airshed.operators.merge import apply_revisions_sql
from airshed.runtime import create_small_df
from airshed.scratch import unique_name
from airshed.sources.tables import SCHEMAS
from airshed.sources.warehouse import Warehouse


def at(text: str) -> datetime:
    """Parse a string such as "03-10 02:00" or "03-10" as a naive datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_df(spark, schema: str, *rows) -> DataFrame:
    """Create a DataFrame using a DDL schema or a named input table's schema. Scalars become single-column rows."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return create_small_df(spark, tuples, SCHEMAS.get(schema, schema))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column's values, sorted with nulls first."""
    return [value for (value,) in collect_rows(df, column)]


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the order used by `collect_rows`: nulls first, NaNs last."""
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def plan_of(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(directory) -> set[Path]:
    """Recursively list the Parquet files in a local directory."""
    return set(Path(str(directory).removeprefix("file:")).rglob("*.parquet"))


def count_parquet_rows(files) -> int:
    """Return the total row count of local Parquet files."""
    return sum(pq.read_metadata(path).num_rows for path in files)


def resolve_revisions(
    stored: DataFrame,
    revisions: DataFrame,
    key_columns: list[str],
    value_columns: list[str],
    version_columns: list[str],
):
    """Apply `revisions` to `stored` and return the rows that a view over them would expose."""
    query = apply_revisions_sql(
        "{stored}",
        "{revisions}",
        stored.columns,
        key_columns,
        value_columns,
        version_columns,
    )
    return stored.sparkSession.sql(query, stored=stored, revisions=revisions)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse directory with an empty catalog, simulating a new process without a metastore."""
    return Warehouse(
        warehouse.spark, str(warehouse.root), unique_name("reopened") + "_"
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows (in any order) match the DuckDB result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    assert_same_rows(
        _to_tuples(_multiset_difference(actual, expected)),
        _to_tuples(_multiset_difference(expected, actual)),
    )
    return actual.num_rows


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets. Doubles use a tolerance because summation order can vary."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _multiset_difference(left: pa.Table, right: pa.Table) -> pa.Table:
    """Compute `left EXCEPT ALL right` in DuckDB, so Python only compares rows without an exact match."""
    with duckdb.connect() as connection:
        connection.register("these", left)
        connection.register("those", right)
        return pa.table(
            connection.sql("SELECT * FROM these EXCEPT ALL SELECT * FROM those")
        )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(value):
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
