"""Ordinary least squares regression computed from a single aggregation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

from airshed.functions.numbers import varies

# Floating-point error in the correlation between zero-centred features. Features are treated as
# collinear if they are linearly dependent within this tolerance.
_NUMERICAL_TOLERANCE = 1e-14


@dataclass(frozen=True)
class LinearModel:
    """A fitted intercept and weights. If `unique` is false, this is one of many equally good solutions."""

    intercept: float
    weights: Mapping[str, float]
    training_rows: int
    unique: bool

    def prediction(self) -> Column:
        """Return an expression that predicts the target from the feature columns."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def rounded(self, decimals: int) -> "LinearModel":
        """Return a copy with rounded coefficients, since their last digits depend on task summation order."""
        weights = {
            name: round(weight, decimals) for name, weight in self.weights.items()
        }
        return LinearModel(
            round(self.intercept, decimals), weights, self.training_rows, self.unique
        )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Regress `target` on `features` without regularization, ignoring rows where any of them is null.

    Spark computes the means and covariances in a single scan using numerically stable updates.
    Only the resulting small linear system is solved on the driver.
    """
    columns = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    training_df = df.select(*(col(name).cast("double") for name in columns)).dropna()
    row_count, means, has_variance, pair_covariances = training_df.agg(
        count("*"),
        array(*map(avg, columns)),
        array(*map(varies, features)),
        array(*(covar_pop(columns[i], columns[j]) for i, j in index_pairs)),
    ).first()
    if row_count == 0:
        return LinearModel(0.0, dict.fromkeys(features, 0.0), 0, unique=False)

    covariance = np.empty((len(columns), len(columns)))
    for (i, j), pair_covariance in zip(index_pairs, pair_covariances):
        covariance[i, j] = covariance[j, i] = pair_covariance
    # Solve on the correlation matrix so the collinearity check is independent of feature scale.
    stddevs = np.sqrt(np.where(has_variance, np.diag(covariance)[:-1], np.inf))
    tolerance = _NUMERICAL_TOLERANCE * (1 + np.max(np.abs(means[:-1]) / stddevs))
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    solution, _, rank, _ = np.linalg.lstsq(
        correlation, covariance[:-1, -1] / stddevs, rcond=tolerance
    )
    weights = solution / stddevs
    intercept = float(means[-1] - weights @ means[:-1])
    is_unique = row_count > len(features) and int(rank) == len(features)
    return LinearModel(
        intercept, dict(zip(features, weights.tolist())), row_count, is_unique
    )
