"""Format-preserving pseudonymization of PII, using only native Spark expressions and no shuffle.

Each validated number, date or address is replaced with another valid value in the same format. The mapping is a
keyed permutation: equal values get the same pseudonym across documents, distinct values never collide, and
anyone with the secret can reverse it.

The key derived from the secret appears in the query plan, so protect plans and event logs as you would the
secret itself. Pseudonyms preserve value frequencies and formats, so they do not anonymize the data.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from airshed.llm import feistel
from airshed.llm.frames import let, resolve_column, expand_struct
from airshed.llm.identifiers import PiiFormat, standard_formats

# Match standalone values only, not parts of a word or a longer numeric sequence. A date may be followed by a time.
_LEFT_BOUNDARY = r"(?<![\p{L}\p{N}])(?<!\d[.-])"
_RIGHT_BOUNDARY = r"(?!(?!T\d\d:)[\p{L}\p{N}])(?![.-]\d)"


def pseudonymize(
    docs: DataFrame,
    secret: str,
    text_column: str = "text",
    formats: Sequence[PiiFormat] | None = None,
) -> DataFrame:
    """Replace PII in the text and add `replaced`, an ordered array of each replacement's `kind` and new `value`.

    The default formats cover email addresses, IBANs, card, social security and phone numbers, IPv4 addresses
    and numeric dates from 1800 to 2199. Values that fail checksum, range or calendar validation are unchanged.

    Rows are processed independently, so duplicate rows get the same result. Null or empty text is unchanged
    and gets an empty array.
    """
    return expand_struct(
        docs,
        _replace_pii(text_column, formats or standard_formats(), secret, inverse=False),
    )


def depseudonymize(
    docs: DataFrame,
    secret: str,
    text_column: str = "text",
    formats: Sequence[PiiFormat] | None = None,
) -> DataFrame:
    """Reverse `pseudonymize`, given the same secret and formats. `replaced` then lists the original values."""
    return expand_struct(
        docs,
        _replace_pii(text_column, formats or standard_formats(), secret, inverse=True),
    )


def _replace_pii(
    text_column: str, formats: Sequence[PiiFormat], secret: str, inverse: bool
) -> Column:
    text = resolve_column(text_column)
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"
    matches = coalesce(
        regexp_extract_all(text, lit(pattern), 0), array().cast("array<string>")
    )

    def build_result(replacements: Column) -> Column:
        parts = zip_with(
            split(text, pattern),
            replacements,
            lambda gap, repl: concat_ws("", gap, repl.value),
        )
        return struct(
            when(size(replacements) == 0, text)
            .otherwise(array_join(parts, ""))
            .alias(text_column),
            F.filter(replacements, lambda repl: repl.kind.isNotNull()).alias(
                "replaced"
            ),
        )

    return let(
        transform(
            matches, lambda value: _build_replacement(value, formats, secret, inverse)
        ),
        build_result,
    )


def _build_replacement(
    value: Column, formats: Sequence[PiiFormat], secret: str, inverse: bool
) -> Column:
    """Return a match's `kind` and new `value`, or a null kind and the original value if no format validates it."""
    candidate_indices = (
        when(value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), i))
        for i, fmt in enumerate(formats)
    )

    def apply_format(format_index: Column) -> Column:
        def dispatch(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *(
                    when(format_index == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                )
            )

        def permute_symbols(symbols: Column) -> Column:
            return let(
                symbols.radix,
                lambda radices: feistel.permute(
                    symbols.value, radices, kind, secret, inverse
                ),
            )

        kind = lit([fmt.kind for fmt in formats])[format_index]
        permuted = let(dispatch(lambda fmt: fmt.read(value)), permute_symbols)
        formatted = let(
            permuted,
            lambda new_symbols: dispatch(lambda fmt: fmt.write(value, new_symbols)),
        )
        return struct(
            kind.alias("kind"),
            when(format_index.isNull(), value).otherwise(formatted).alias("value"),
        )

    return let(coalesce(*candidate_indices), apply_format)
