"""Base classes for data-quality rules."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if


class Rule(ABC):
    """A data-quality constraint that a table should satisfy."""

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows, values or groups in `df` that violate the rule."""

    def failures(self) -> Column:
        """Return the aggregate that computes the failure count from the violations (0 if the rule passes)."""
        return count("*")


class RowRule(Rule):
    """A rule that validates each row independently. A suite runs all row-level rules on a table in one scan."""

    @abstractmethod
    def broken(self, df: DataFrame) -> Column:
        """Return a predicate that is true for rows of `df` that violate the rule. A null result passes."""

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.broken(df))

    def tally(self, is_violation: Column) -> Column:
        """Return an aggregate that computes the same count as `failures` directly on the checked table."""
        return count_if(is_violation)


@dataclass(frozen=True)
class Custom(Rule):
    """A rule defined by a function that takes a DataFrame and returns its violations."""

    find: Callable[[DataFrame], DataFrame]

    def violations(self, df: DataFrame) -> DataFrame:
        return self.find(df)
