"""Queries that apply each data quality rule to the stored tables and return its violations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airshed import quality
from airshed.functions.columns import as_literal
from airshed.functions.text import tidy_name
from airshed.models.marts import POLLUTANTS
from airshed.models.observations import with_normalized_names
from airshed.queries.common import CHECK_TIME
from airshed.queries.sql_fragments import POLLUTANT_LIST, NORMALISED_READINGS
from airshed.sources.tables import read_table

SENSOR = ("city_name", "station_name", "pollutant_type")
# The month covered by the weather archive.
ARCHIVE_START = datetime(2024, 2, 1)
ARCHIVE_END = datetime(2024, 3, 1)
_ARCHIVED_MONTH = "(SELECT * FROM weather_hourly WHERE year(timestamp) = 2024 AND month(timestamp) = 2)"


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather rows with null humidity."""
    return quality.NotNull("humidity").violations(
        read_table(spark, data_dir, "weather_hourly")
    )


CHECK_NOT_NULL_SQL = "SELECT * FROM weather_hourly WHERE humidity IS NULL"


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate record IDs."""
    return quality.Unique("record_id").violations(
        read_table(spark, data_dir, "aqi_records")
    )


CHECK_UNIQUE_SQL = """
SELECT record_id AS unique_field, count(*) AS n_records FROM aqi_records GROUP BY 1 HAVING n_records > 1
"""


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate natural keys in the readings table."""
    rule = quality.UniqueCombination(["timestamp", "city", "parameter", "location"])
    return rule.violations(read_table(spark, data_dir, "air_quality"))


CHECK_UNIQUE_COMBINATION_SQL = """
SELECT timestamp, city, parameter, location FROM air_quality GROUP BY ALL HAVING count(*) > 1
"""


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `parameter` values that do not exactly match a known pollutant."""
    return quality.AcceptedValues("parameter", POLLUTANTS).violations(
        read_table(spark, data_dir, "air_quality")
    )


CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT parameter AS value_field, count(*) AS n_records FROM air_quality
WHERE parameter NOT IN {POLLUTANT_LIST} GROUP BY 1
"""


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units in the readings that the marts cannot aggregate with micrograms per cubic metre."""
    rule = quality.NotAcceptedValues("unit", ["ppb", "ppm", "mg/m3"])
    return rule.violations(read_table(spark, data_dir, "air_quality"))


CHECK_NOT_ACCEPTED_VALUES_SQL = """
SELECT DISTINCT unit AS value_field FROM air_quality WHERE unit IN ('ppb', 'ppm', 'mg/m3')
"""


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather rows whose humidity is NaN or outside the range 0 to 100."""
    return quality.AcceptedRange("humidity", 0, 100).violations(
        read_table(spark, data_dir, "weather_hourly")
    )


CHECK_ACCEPTED_RANGE_SQL = "SELECT * FROM weather_hourly WHERE humidity < 0 OR humidity > 100 OR isnan(humidity)"


def check_expression_is_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather rows with negative wind speed or precipitation, or an implausibly low temperature."""
    rule = quality.ExpressionIsTrue(
        "windspeed >= 0 AND precipitation >= 0 AND temperature > -90"
    )
    return rule.violations(read_table(spark, data_dir, "weather_hourly"))


CHECK_EXPRESSION_IS_TRUE_SQL = """
SELECT * FROM weather_hourly WHERE windspeed < 0 OR precipitation < 0 OR temperature <= -90
"""


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose station name is empty or contains only spaces."""
    readings_df = read_table(spark, data_dir, "air_quality").select("id", "location")
    return quality.NotEmptyString("location").violations(readings_df)


CHECK_NOT_EMPTY_STRING_SQL = (
    "SELECT id, '' AS location FROM air_quality a WHERE trim(a.location, ' ') = ''"
)


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensors that never reported a non-null value."""
    readings_df = with_normalized_names(read_table(spark, data_dir, "air_quality"))
    return quality.AtLeastOne("value", group_by=SENSOR).violations(readings_df)


CHECK_AT_LEAST_ONE_SQL = f"""
SELECT city_name, station_name, pollutant_type, count(value) AS n_values
FROM ({NORMALISED_READINGS}) GROUP BY ALL HAVING n_values = 0
"""


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stuck sensors, which reported only one distinct value."""
    readings_df = with_normalized_names(read_table(spark, data_dir, "air_quality"))
    return quality.NotConstant("value", group_by=SENSOR).violations(readings_df)


CHECK_NOT_CONSTANT_SQL = f"""
SELECT city_name, station_name, pollutant_type, count(DISTINCT value) AS n_distinct
FROM ({NORMALISED_READINGS}) GROUP BY ALL HAVING n_distinct = 1
"""


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities where less than 95% of hourly rows have non-null humidity."""
    rule = quality.NotNullProportion("humidity", at_least=0.95, group_by=["city"])
    return rule.violations(read_table(spark, data_dir, "weather_hourly"))


CHECK_NOT_NULL_PROPORTION_SQL = """
SELECT city, count(humidity) / count(*) AS not_null_proportion FROM weather_hourly
GROUP BY city HAVING 20 * count(humidity) < 19 * count(*)
"""


def check_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations whose latest reading is more than a day old."""
    rule = quality.Recency(
        "timestamp", "day", 1, as_of=CHECK_TIME, group_by=["city_name", "station_name"]
    )
    return rule.violations(
        with_normalized_names(read_table(spark, data_dir, "air_quality"))
    )


CHECK_RECENCY_SQL = f"""
SELECT city_name, station_name, max(timestamp) AS most_recent, TIMESTAMP '2024-03-14 08:00' AS threshold
FROM ({NORMALISED_READINGS}) GROUP BY 1, 2 HAVING most_recent < threshold
"""


def check_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and duplicate timestamps in each city's hourly weather."""
    hourly_df = read_table(spark, data_dir, "weather_hourly").withColumn(
        "city_name", tidy_name("city")
    )
    return quality.SequentialValues(
        "timestamp", period="hour", group_by=["city_name"]
    ).violations(hourly_df)


CHECK_SEQUENTIAL_VALUES_SQL = """
SELECT upper(trim(city, ' ')) AS city_name, timestamp,
       lag(timestamp) OVER (PARTITION BY city_name ORDER BY timestamp) AS previous_timestamp
FROM weather_hourly QUALIFY timestamp <> previous_timestamp + INTERVAL 1 HOUR
"""


def check_sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in the ID sequence across the whole readings table."""
    return quality.SequentialValues("id").violations(
        read_table(spark, data_dir, "air_quality")
    )


CHECK_SEQUENTIAL_IDS_SQL = """
SELECT id, lag(id) OVER (ORDER BY id) AS previous_id FROM air_quality QUALIFY id <> previous_id + 1
"""


def check_mutually_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calibration periods that have invalid bounds or overlap the sensor's next period."""
    rule = quality.MutuallyExclusiveRanges(
        "valid_from",
        "valid_to",
        group_by=["station_id", "parameter"],
        identify_by=["period_id"],
    )
    return rule.violations(read_table(spark, data_dir, "sensor_periods"))


CHECK_MUTUALLY_EXCLUSIVE_RANGES_SQL = """
SELECT period_id, station_id, parameter, valid_from AS lower_bound, valid_to AS upper_bound,
       lead(valid_from) OVER sensor AS next_lower_bound, (valid_from < valid_to) IS TRUE AS bounds_ok,
       lead(period_id) OVER sensor IS NULL OR (valid_to <= lead(valid_from) OVER sensor) IS TRUE AS next_ok
FROM sensor_periods
WINDOW sensor AS (PARTITION BY station_id, parameter ORDER BY valid_from NULLS LAST, valid_to NULLS LAST, period_id)
QUALIFY NOT (bounds_ok AND next_ok)
"""


def check_relationships_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null readings whose city does not match an active city in `cities`."""
    cities_df = read_table(spark, data_dir, "cities")
    rule = quality.Relationship(
        "city",
        cities_df,
        "city",
        child_where="value IS NOT NULL",
        parent_where="is_active",
    )
    return rule.violations(read_table(spark, data_dir, "air_quality")).select(
        "id", "city"
    )


CHECK_RELATIONSHIPS_WHERE_SQL = """
SELECT id, city FROM air_quality WHERE value IS NOT NULL AND city NOT IN (SELECT city FROM cities WHERE is_active)
"""


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-city row counts between the hourly weather and the archive for the archived month."""
    rule = quality.EqualRowCount(
        read_table(spark, data_dir, "weather_archive"), group_by=["city"]
    )
    return rule.violations(_read_archived_month(spark, data_dir))


CHECK_EQUAL_ROWCOUNT_SQL = f"""
SELECT coalesce(a.city, b.city) AS city, coalesce(a.n, 0) AS count_a, coalesce(b.n, 0) AS count_b,
       abs(count_a - count_b) AS diff_count
FROM (SELECT city, count(*) AS n FROM {_ARCHIVED_MONTH} GROUP BY 1) a
FULL JOIN (SELECT city, count(*) AS n FROM weather_archive GROUP BY 1) b ON a.city IS NOT DISTINCT FROM b.city
"""


def check_fewer_rows_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the archive has fewer rows per city than the hourly weather it was extracted from."""
    rule = quality.FewerRowsThan(
        read_table(spark, data_dir, "weather_hourly"), group_by=["city"]
    )
    return rule.violations(read_table(spark, data_dir, "weather_archive"))


CHECK_FEWER_ROWS_THAN_SQL = """
SELECT coalesce(a.city, b.city) AS city, coalesce(a.n, 0) AS count_our_model,
       coalesce(b.n, 0) AS count_comparison_model,
       if(count_our_model = count_comparison_model, 1,
          greatest(count_our_model - count_comparison_model, 0)) AS row_count_delta
FROM (SELECT city, count(*) AS n FROM weather_archive GROUP BY 1) a
FULL JOIN (SELECT city, count(*) AS n FROM weather_hourly GROUP BY 1) b ON a.city IS NOT DISTINCT FROM b.city
"""


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that differ between the hourly weather and the archive for the archived month."""
    archive_df = read_table(spark, data_dir, "weather_archive")
    rule = quality.Equality(
        archive_df, ["city", "timestamp", "temperature", "windspeed"]
    )
    return rule.violations(_read_archived_month(spark, data_dir))


CHECK_EQUALITY_SQL = f"""
WITH stored AS (SELECT city, timestamp, temperature, windspeed FROM {_ARCHIVED_MONTH}),
exported AS (SELECT city, timestamp, temperature, windspeed FROM weather_archive)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM stored EXCEPT FROM exported)
UNION ALL SELECT 'b_minus_a', * FROM (FROM exported EXCEPT FROM stored)
"""


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamps whose row counts differ between the archive and that month's hourly weather."""
    rule = quality.CardinalityEquality(
        "timestamp", read_table(spark, data_dir, "weather_archive"), "timestamp"
    )
    return rule.violations(_read_archived_month(spark, data_dir))


CHECK_CARDINALITY_EQUALITY_SQL = f"""
SELECT * FROM (
    SELECT timestamp AS value, count(*) AS num_rows FROM {_ARCHIVED_MONTH} GROUP BY 1
    UNION ALL SELECT timestamp, count(*) FROM weather_archive GROUP BY 1)
GROUP BY ALL HAVING count(*) = 1
"""


def _read_archived_month(spark: SparkSession, data_dir: str) -> DataFrame:
    timestamp_col = col("timestamp")
    in_month = (timestamp_col >= as_literal(ARCHIVE_START)) & (
        timestamp_col < as_literal(ARCHIVE_END)
    )
    return read_table(spark, data_dir, "weather_hourly").filter(in_month)
