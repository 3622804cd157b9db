"""Data-quality rules, and suites that run them and report the results."""

from airshed.quality.comparisons import (
    CardinalityEquality,
    Equality,
    EqualRowCount,
    FewerRowsThan,
    Relationship,
)
from airshed.quality.groups import (
    AtLeastOne,
    NotConstant,
    NotNullProportion,
    Recency,
    Unique,
    UniqueCombination,
)
from airshed.quality.rows import (
    AcceptedRange,
    AcceptedValues,
    ExpressionIsTrue,
    NotAcceptedValues,
    NotEmptyString,
    NotNull,
)
from airshed.quality.rule import Custom, RowRule, Rule
from airshed.quality.sequences import MutuallyExclusiveRanges, SequentialValues
from airshed.quality.suite import Check, Report, Result, above, run_checks

__all__ = [
    "AcceptedRange",
    "AcceptedValues",
    "AtLeastOne",
    "CardinalityEquality",
    "Check",
    "Custom",
    "EqualRowCount",
    "Equality",
    "ExpressionIsTrue",
    "FewerRowsThan",
    "MutuallyExclusiveRanges",
    "NotAcceptedValues",
    "NotConstant",
    "NotEmptyString",
    "NotNull",
    "NotNullProportion",
    "Recency",
    "Relationship",
    "Report",
    "Result",
    "RowRule",
    "Rule",
    "SequentialValues",
    "Unique",
    "UniqueCombination",
    "above",
    "run_checks",
]
