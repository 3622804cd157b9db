"""Name normalization."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, trim, upper

from airshed.functions.columns import ColumnOrName

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def tidy_name(text: ColumnOrName) -> Column:
    """Normalize a name for reporting by trimming spaces and converting it to upper case."""
    return upper(trim(text))


def strip_white_space(text: ColumnOrName) -> Column:
    """Strip all leading and trailing Unicode whitespace, unlike `trim`, which removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def to_identifier(label: str) -> str:
    """Convert `label` to a column name that needs no quoting: "PM2.5 - raw" becomes "pm25_raw"."""
    words = [
        re.sub(r"\W", "", word, flags=re.ASCII)
        for word in re.split("[ -]+", label.lower())
    ]
    name = "_".join(words)
    return f"_{name}" if name[:1].isdigit() else name
