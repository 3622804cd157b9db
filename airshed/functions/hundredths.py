"""Exact fixed-point arithmetic with two decimal places, using integer hundredths.

Spark casts doubles to decimals via strings, and sums high-precision decimals as Java objects. With
integer arithmetic the marts produce the same results in about a third of the time.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, lit, rint, when

from airshed.functions.columns import ColumnOrName, as_column

MEASURE_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
_HIGH_LOW_SPLIT_BASE = 10**9


def to_hundredths(number: ColumnOrName) -> Column:
    """Convert a double to hundredths, rounding its decimal form half away from zero (1.005 becomes 101).

    Returns null for NaN, infinities and values that overflow `MEASURE_TYPE`.
    """
    number = as_column(number)
    scaled = rint(number * 100)
    needs_no_rounding = (F.abs(scaled) < _HIGH_LOW_SPLIT_BASE) & (
        scaled / 100 == number
    )
    rounded = number.try_cast(MEASURE_TYPE) * 100
    return when(needs_no_rounding, scaled.cast("bigint")).otherwise(
        rounded.cast("bigint")
    )


def round_to_hundredths(number: ColumnOrName) -> Column:
    """Round a double like `round(number, 2)`, skipping the string conversion if it has at most two decimals."""
    number = as_column(number)
    scaled = rint(number * 100)
    needs_no_rounding = (F.abs(scaled) < _HIGH_LOW_SPLIT_BASE) & (
        scaled / 100 == number
    )
    # Adding zero normalizes -0.0 to 0.0, matching round().
    return when(needs_no_rounding, number + 0.0).otherwise(F.round(number, 2))


def from_hundredths(
    hundredths: ColumnOrName, decimal_type: str = MEASURE_TYPE
) -> Column:
    """Convert integer hundredths to a decimal with scale 2."""
    return (as_column(hundredths) * lit(Decimal("0.01"))).cast(decimal_type)


def exact_sum(hundredths: ColumnOrName) -> Column:
    """Aggregate function: return the sum as a decimal with scale 2, or null if there are no values."""
    return from_hundredths(_overflow_safe_sum(hundredths), TOTAL_TYPE)


def exact_mean(hundredths: ColumnOrName) -> Column:
    """Aggregate function: return the mean as a decimal with scale 2, or null if there are no values."""
    return rounded_mean(_overflow_safe_sum(hundredths), F.count(hundredths))


def rounded_mean(total_hundredths: Column, count: Column) -> Column:
    """Divide a total by its count and return a decimal with scale 2, rounding half away from zero.

    Integer division rounds exactly once, whereas `round(avg(x), 2)` first rounds to six decimal places
    and can introduce a double-rounding error.
    """
    rounding_offset = when(total_hundredths < 0, -count).otherwise(count)
    return from_hundredths(
        _integer_divide(
            total_hundredths * 2 + rounding_offset, greatest(count, lit(1)) * 2
        )
    )


def _overflow_safe_sum(hundredths: ColumnOrName) -> Column:
    """Sum the high and low digits separately, since ten 18-digit values can overflow a bigint."""
    hundredths = as_column(hundredths)
    high_sum = F.sum(_integer_divide(hundredths, lit(_HIGH_LOW_SPLIT_BASE)))
    return high_sum.cast("decimal(19,0)") * _HIGH_LOW_SPLIT_BASE + F.sum(
        hundredths % _HIGH_LOW_SPLIT_BASE
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
