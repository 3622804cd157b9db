"""Gap-free integer series and date spines."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, month, timestamp_add, year

from airshed.functions.columns import ColumnOrName, as_column, as_literal

_ROWS_PER_TASK = 20_000_000
_SECONDS = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400, "week": 604_800}
_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate the integers 1 to `upper_bound` as `generated_number`, with each task producing its own range."""
    if upper_bound <= 0:
        raise ValueError(f"The upper bound must be positive, not {upper_bound}")
    num_partitions = max(
        min(spark.sparkContext.defaultParallelism, upper_bound),
        upper_bound // _ROWS_PER_TASK,
    )
    return spark.range(1, upper_bound + 1, numPartitions=num_partitions).toDF(
        "generated_number"
    )


def date_spine(spark: SparkSession, period: str, start: date, end: date) -> DataFrame:
    """Generate the start of each period from `start` (inclusive) to `end` (exclusive) as `date_<period>`.

    The column holds dates if `start` is a date and the period is a day or longer, and wall-clock
    timestamps otherwise.
    """
    if period not in _SECONDS and period not in _MONTHS:
        raise ValueError(
            f"period must be one of {[*_SECONDS, *_MONTHS]}, not {period!r}"
        )
    start_ts = _to_datetime(start)
    end_ts = _to_datetime(end)
    if start_ts >= end_ts:
        raise ValueError(f"The range from {start} to {end} is empty")
    if period in _SECONDS:
        steps = (end_ts - start_ts) // timedelta(seconds=_SECONDS[period])
    else:
        steps = (
            12 * (end_ts.year - start_ts.year) + end_ts.month - start_ts.month
        ) // _MONTHS[period]
    period_start = _period_start(period, start, col("generated_number") - 1)
    return (
        generate_series(spark, steps + 1)
        .filter(period_start < as_literal(end_ts))
        .select(period_start.alias(f"date_{period}"))
    )


def count_per_period(
    df: DataFrame,
    time_column: ColumnOrName,
    period: str,
    start: date,
    end: date,
    name: str = "row_count",
) -> DataFrame:
    """Count the rows of `df` in each period of a date spine, filling empty periods with 0."""
    spine_df = date_spine(df.sparkSession, period, start, end)
    ts = as_column(time_column).cast("timestamp_ntz")
    start_ts = _to_datetime(start)
    if period in _SECONDS:
        index = floor((ts - as_literal(start_ts)).cast("long") / _SECONDS[period])
    else:
        index = floor(
            (12 * (year(ts) - start_ts.year) + month(ts) - start_ts.month)
            / _MONTHS[period]
        )
        # If a period starts mid-month, earlier days of that month belong to the previous period.
        index = index - (_period_start(period, start, index) > ts).cast("int")
    counts_df = (
        df.filter((ts >= as_literal(start_ts)) & (ts < as_literal(_to_datetime(end))))
        .groupBy(index.alias("index"))
        .count()
        .select(
            _period_start(period, start, col("index")).alias(spine_df.columns[0]),
            "count",
        )
    )
    return spine_df.join(counts_df, spine_df.columns, "left").select(
        *spine_df.columns, coalesce("count", lit(0)).alias(name)
    )


def _period_start(period: str, start: date, index: Column) -> Column:
    ts = timestamp_add(period, index, as_literal(_to_datetime(start)))
    is_date_grain = period in _MONTHS or _SECONDS[period] >= _SECONDS["day"]
    return ts.cast("date") if is_date_grain and not isinstance(start, datetime) else ts


def _to_datetime(value: date) -> datetime:
    return value if isinstance(value, datetime) else datetime.combine(value, time.min)
