"""DataFrame and column helpers shared by the corpus operators."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    log2,
    make_valid_utf8,
    map_from_arrays,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from airshed.functions.columns import ColumnOrName, quote
from airshed.scratch import Workspace, unique_name

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def resolve_column(column: ColumnOrName) -> Column:
    """Convert a literal column name, which may contain dots, to a Column. Columns are returned unchanged."""
    return col(quote(column)) if isinstance(column, str) else column


def text_or_empty(column: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(resolve_column(column), lit(""))


def sanitize_utf8(column: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, for character-level processing."""
    return make_valid_utf8(text_or_empty(column))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key for joining results back to rows. It distinguishes different texts with the same ID."""
    return F.struct(
        resolve_column(id_column).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def join_results(
    docs: DataFrame, join_key: Column, results: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join `docs` with `results`, which has one `(key, value)` row per key.

    Returns the joined DataFrame and the generated name of the value column.
    """
    key_column = unique_name("key")
    value_column = unique_name("value")
    joined = docs.withColumn(key_column, join_key).join(
        results.toDF(key_column, value_column), key_column, "left"
    )
    return joined.drop(key_column), value_column


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, evaluating the struct once."""
    name = unique_name("fields")
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it in every lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def schema_with_leading_column(
    df: DataFrame, column: str, trailing_ddl: str
) -> StructType:
    """Build a nullable schema from `column` of `df`, followed by the fields in `trailing_ddl`."""
    return StructType(
        [df.schema[column], *StructType.fromDDL(trailing_ddl)]
    ).toNullable()


def keep_most_frequent(
    counts: DataFrame, limit: int, group_column: str | None = None
) -> DataFrame:
    """Keep at most `limit` rows with the highest `count`, dividing the limit evenly across `group_column` values.

    The cutoff comes from a log-scale histogram, which avoids sorting the rows and keeps or drops ties together.
    """
    group_key = col(group_column) if group_column else lit("")
    bucket = floor(8 * log2("count"))
    histogram = (
        counts.groupBy(group_key.alias("owner"), bucket.alias("step")).count().collect()
    )
    limit_per_group = limit // max(1, len({row.owner for row in histogram}))
    running_totals, cutoffs = Counter(), {}
    for group, bucket_id, row_count in sorted(histogram, key=lambda row: -row.step):
        running_totals[group] += row_count
        if running_totals[group] <= limit_per_group:
            cutoffs[group] = bucket_id
    if not cutoffs:
        return counts.filter(lit(False))
    return counts.filter(
        bucket >= map_from_arrays(lit([*cutoffs]), lit([*cutoffs.values()]))[group_key]
    )


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace in which each step's shuffle files are deleted as soon as its result is written.

    Spark would otherwise retain them until garbage collection, and a corpus-sized shuffle for every
    step of a job would fill the executors' disks.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Workspace(spark) as workspace:
            yield workspace
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
