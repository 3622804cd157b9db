"""Checks declared in a TOML file, so they can be added without code changes.

    [[check]]
    name = "humidity_is_a_percentage"
    kind = "accepted_range"
    table = "raw.weather_hourly"
    column = "humidity"
    minimum = 0
    maximum = 100

`kind` selects the rule, and the rule's parameters are given by name. Every check also accepts:

    where        a SQL predicate that filters the rows to check
    define       a TOML table of derived columns, as SQL expressions
    warn_above   the number of failures allowed without a warning (default 0)
    error_above  the number of failures allowed without an error (default 0); use `inf` to only warn

The `other` and `parent` parameters reference a second table by name.
"""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from airshed.quality import comparisons, groups, rows, sequences
from airshed.quality.rule import Custom, Rule
from airshed.quality.suite import Check, Reader, above

RULE_TYPES = {
    "not_null": rows.NotNull,
    "accepted_range": rows.AcceptedRange,
    "accepted_values": rows.AcceptedValues,
    "not_accepted_values": rows.NotAcceptedValues,
    "expression_is_true": rows.ExpressionIsTrue,
    "not_empty_string": rows.NotEmptyString,
    "unique": groups.Unique,
    "unique_combination": groups.UniqueCombination,
    "at_least_one": groups.AtLeastOne,
    "not_constant": groups.NotConstant,
    "not_null_proportion": groups.NotNullProportion,
    "recency": groups.Recency,
    "sequential_values": sequences.SequentialValues,
    "mutually_exclusive_ranges": sequences.MutuallyExclusiveRanges,
    "relationship": comparisons.Relationship,
    "equal_row_count": comparisons.EqualRowCount,
    "fewer_rows_than": comparisons.FewerRowsThan,
    "equality": comparisons.Equality,
    "cardinality_equality": comparisons.CardinalityEquality,
}
_TABLE_PARAMETERS = ("other", "parent")


def parse_checks(toml: str, reader: Reader) -> list[Check]:
    """Parse checks from TOML text, using `reader` to load the comparison tables they reference.

    An invalid declaration becomes a check that reports the error when run, so it does not block other checks.
    """
    declarations = tomllib.loads(toml).get("check")
    if not declarations or not isinstance(declarations, list):
        raise ValueError("The file declares no [[check]]")
    return [
        _build_check(dict(fields), f"check_{index}", reader)
        for index, fields in enumerate(declarations, 1)
    ]


def _build_check(fields: dict[str, Any], default_name: str, reader: Reader) -> Check:
    name = str(fields.pop("name", default_name))
    relation = str(fields.pop("table", ""))
    column = str(fields["column"]) if "column" in fields else None
    try:
        where = fields.pop("where", "true")
        definitions = fields.pop("define", None)
        warn_if, error_if = (
            above(float(fields.pop(option, 0)))
            for option in ("warn_above", "error_above")
        )
        if (kind := fields.pop("kind", None)) not in RULE_TYPES:
            raise ValueError(f"The kind {kind!r} is none of {', '.join(RULE_TYPES)}")
        rule = RULE_TYPES[kind](
            **{
                key: reader(value) if key in _TABLE_PARAMETERS else value
                for key, value in fields.items()
            }
        )
    except Exception as error:
        return Check(name, relation, _make_error_rule(error), column)
    rule = _DerivedColumnsRule(rule, definitions) if definitions else rule
    return Check(name, relation, rule, column, where, warn_if, error_if)


def _make_error_rule(error: Exception) -> Rule:
    def raise_error(_: DataFrame) -> DataFrame:
        raise error

    return Custom(raise_error)


@dataclass(frozen=True)
class _DerivedColumnsRule(Rule):
    """Add derived columns to the table before evaluating the wrapped rule."""

    rule: Rule
    definitions: Mapping[str, str]

    def violations(self, df: DataFrame) -> DataFrame:
        return self.rule.violations(
            df.withColumns({name: expr(sql) for name, sql in self.definitions.items()})
        )

    def failures(self) -> Column:
        return self.rule.failures()
