"""Functions for extracting URL components.

These operate on the raw string, so unlike `parse_url` they accept URLs without a scheme and never
raise. Case and ports are preserved, and nothing is percent-decoded.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    lit,
    nullif,
    replace,
    split_part,
    substr,
    substring_index,
    when,
)

from airshed.functions.columns import ColumnOrName, as_column

# Schemes to strip, in this order, wherever they occur in a URL.
HOST_SCHEMES = ("android-app://", "http://", "https://")
PATH_SCHEMES = ("http://", "https://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host: the substring between the scheme and the first "/" or "?"."""
    return _substring_before(
        _substring_before(_strip_schemes(url, HOST_SCHEMES), "/"), "?"
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path: the substring between the first "/" after the host and the query string.

    A host followed only by a query string has an empty path, and a bare host is returned unchanged.
    """
    schemeless_url = _strip_schemes(url, PATH_SCHEMES)
    path_and_query = substr(schemeless_url, instr(schemeless_url, "/") + 1)
    return (
        when(schemeless_url.contains("/"), _substring_before(path_and_query, "?"))
        .when(schemeless_url.contains("?"), "")
        .otherwise(schemeless_url)
    )


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the value after the first `name=`; null if missing or empty. Note that "id" also matches "uid="."""
    value = _substring_before(split_part(as_column(url), lit(f"{name}="), lit(2)), "&")
    return nullif(value, lit(""))


def _substring_before(text: Column, delimiter: str) -> Column:
    return substring_index(text, delimiter, 1)


def _strip_schemes(url: ColumnOrName, schemes: tuple[str, ...]) -> Column:
    url = as_column(url)
    for scheme in schemes:
        url = replace(url, lit(scheme))
    return url
