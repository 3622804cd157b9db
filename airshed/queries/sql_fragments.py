"""DuckDB SQL fragments shared across the query modules."""

RUN_TIME_SQL = "TIMESTAMP '2024-03-22 08:00'"
POLLUTANT_LIST = "('PM25', 'PM10', 'O3', 'NO2', 'CO', 'SO2')"

NORMALISED_READINGS = """
SELECT *, upper(trim(city, ' ')) AS city_name, trim(location, ' ') AS station_name,
       upper(parameter) AS pollutant_type
FROM air_quality
"""
VALID_READINGS = (
    f"SELECT * FROM ({NORMALISED_READINGS}) WHERE isfinite(value) AND value >= 0"
)


def round_two_decimals(expr: str) -> str:
    """Return SQL that rounds a double to two decimals via its string form, so that 1.005 gives 1.01."""
    return f"try_cast({expr}::VARCHAR AS DECIMAL(18, 2))"


def exact_mean(measure: str) -> str:
    """Return SQL for the mean of a two-decimal column, rounded only once, half away from zero."""
    total = f"(sum({measure}) * 100)::HUGEINT"
    count = f"count({measure})"
    return f"((sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})))::BIGINT * 0.01)::DECIMAL(18, 2)"


def parse_finite_number(expr: str) -> str:
    """Return SQL that casts a string to a double, yielding null if it is invalid or non-finite."""
    return f"if(isfinite(try_cast({expr} AS DOUBLE)), try_cast({expr} AS DOUBLE), NULL)"


def parse_timestamp(expr: str) -> str:
    """Return SQL that strictly parses a yyyy-MM-dd HH:mm:ss timestamp, yielding null if it is invalid."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"if(strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr}, {parsed}, NULL)"


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x85\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def extract_host(url: str) -> str:
    """Return SQL that extracts the host from a URL."""
    without_scheme = f"replace(replace(replace({url}, 'android-app://', ''), 'http://', ''), 'https://', '')"
    return f"regexp_extract({without_scheme}, '^[^/?]*')"


def has_valid_coordinates(table: str) -> str:
    """Return a SQL predicate that checks for a valid latitude and longitude."""
    latitude = f"{table}.latitude"
    longitude = f"{table}.longitude"
    return f"(abs({latitude}) <= 90 AND abs({longitude}) <= 180 AND NOT isnan({latitude} + {longitude}))"


def distance_miles(a: str, b: str) -> str:
    """Return SQL for the haversine distance in miles between the coordinates of table aliases `a` and `b`."""
    return f"""2 * 3961 * asin(least(1, sqrt(
        sin(radians({b}.latitude - {a}.latitude) / 2) ^ 2
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
          * sin(radians({b}.longitude - {a}.longitude) / 2) ^ 2)))"""


def over(query: str, **tables: str) -> str:
    """Wrap `query` in CTEs that override the named input tables with the given subqueries."""
    input_ctes = ", ".join(
        f"new_{name} AS ({source})" for name, source in tables.items()
    )
    alias_ctes = ", ".join(f"{name} AS (SELECT * FROM new_{name})" for name in tables)
    return (
        f"WITH {input_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({query}))"
    )


def with_loaded_tables(query: str, **load_queries: str) -> str:
    """Return `query` with each named raw table replaced by the result of its load query."""
    return over(
        query,
        **{
            table: f"SELECT *, stored_id AS id FROM ({sql})"
            for table, sql in load_queries.items()
        },
    )


def with_initial_load(query: str, **load_queries: str) -> str:
    """Wrap `query` as `with_loaded_tables` does, but start from empty raw tables."""
    empty_tables = {
        table: f"SELECT * FROM {table} WHERE false" for table in load_queries
    }
    return over(with_loaded_tables(query, **load_queries), **empty_tables)
