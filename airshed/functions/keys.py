"""Deterministic surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

from airshed.functions.columns import ColumnOrName, as_column

# Null placeholder and field separator. Existing warehouse keys were generated with these values,
# so changing either would re-key every table.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_key(fields: Sequence[ColumnOrName], null_as: str = NULL_MARKER) -> Column:
    """Return the MD5 hash of `fields`, cast to strings and concatenated.

    `null_as=""` produces legacy keys, in which nulls and empty strings collide. String formats for doubles
    and timestamps vary between engines, so format them first if the key must be portable.
    """
    if isinstance(fields, ColumnOrName):
        raise TypeError("Pass a list of fields, not a single one")
    string_fields = [
        coalesce(as_column(field).cast("string"), lit(null_as)) for field in fields
    ]
    return md5(concat_ws(SEPARATOR, *string_fields))
