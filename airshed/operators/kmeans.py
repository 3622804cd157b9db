"""Deterministic k-means that is independent of row order and partitioning.

Multiple k-means++ runs are initialized, fitted and scored together, each on the full dataset. Every step
is a single aggregation shared by all runs, and only centroids are collected to the driver. By contrast,
MLlib's KMeans uses a single initialization, sampled per partition.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    from_json,
    get,
    inline,
    lit,
    log,
    min_by,
    posexplode,
    shiftrightunsigned,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from airshed.functions.numbers import varies
from airshed.scratch import Workspace, materialize

Centroids = list[list[float]]

# The last digits of floating-point sums vary with task order; rounding makes runs reproducible.
_SIGNIFICANT_DIGITS = 10
_CENTROIDS_TYPE = "array<array<double>>"


def assign_clusters(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    name: str = "cluster",
    tolerance: float = 0.01,
    seed: int = 0,
    starts: int = 12,
    max_iterations: int = 100,
) -> DataFrame:
    """Assign each row a cluster ID from 0 to `k - 1`, dropping rows with missing `features`.

    Each feature is scaled to mean 0 and standard deviation 1. Each of the `starts` runs converges once the
    fraction of rows closer to another cluster's mean than to their own is at most `tolerance`. The converged
    run with the lowest sum of squares is used. Raises `RuntimeError` if no run converges within
    `max_iterations`. With `k` or more distinct points, no cluster is empty.
    """
    complete_df = materialize(df.dropna(subset=list(features)))
    scaled_cols = _standardise(complete_df, features)
    with Workspace(df.sparkSession) as workspace:
        feature_cols = (
            column.alias(f"x{index}") for index, column in enumerate(scaled_cols)
        )
        points_df, point_count = workspace.keep_counted(
            complete_df.groupBy(*feature_cols).agg(count("*").alias("weight"))
        )
        if not point_count:
            return complete_df.withColumn(name, lit(0))
        centroids = _fit_best_centroids(
            points_df,
            _init_kmeans_plus_plus(points_df, min(k, point_count), starts, seed),
            tolerance,
            max_iterations,
        )
    distances = _squared_distances(
        scaled_cols, _array_literal(sorted(centroids), _CENTROIDS_TYPE), len(centroids)
    )
    return complete_df.withColumn(name, _argmin(distances))


def _standardise(df: DataFrame, features: Sequence[str]) -> list[Column]:
    columns = [col(name).cast("double") for name in features]
    stddev_exprs = (when(varies(column), stddev_pop(column)) for column in columns)
    means, stddevs = df.agg(array(*map(avg, columns)), array(*stddev_exprs)).first()
    return [
        (
            (column - _round_significant(mean)) / _round_significant(stddev)
            if stddev
            else lit(0.0)
        )
        for column, mean, stddev in zip(columns, means, stddevs)
    ]


def _init_kmeans_plus_plus(
    points_df: DataFrame, k: int, starts: int, seed: int
) -> list[Centroids]:
    """Sample `k` initial centroids for each run using k-means++.

    A point's probability is proportional to its weight times its squared distance to the nearest centroid
    already chosen. Sampling takes the minimum of weighted exponential variates derived from point hashes,
    so it is independent of row order.
    """
    feature_cols = _feature_columns(points_df)
    centroids_by_run = [[] for _ in range(starts)]
    for num_chosen in range(k):
        sampling_weight = col("weight") * (
            array_min(_squared_distances(feature_cols, col("centres"), num_chosen))
            if num_chosen
            else 1
        )
        uniform = (
            shiftrightunsigned(
                xxhash64(*feature_cols, "start", lit([num_chosen, seed])), 12
            )
            + 1
        ) / 2.0**52
        sampled_df = (
            points_df.select(
                "*",
                posexplode(
                    _array_literal(centroids_by_run, f"array<{_CENTROIDS_TYPE}>")
                ).alias("start", "centres"),
            )
            .groupBy("start")
            .agg(
                min_by(array(*feature_cols), try_divide(-log(uniform), sampling_weight))
            )
        )
        for run_id, point in sampled_df.collect():
            centroids_by_run[run_id].append(point)
    return centroids_by_run


def _fit_best_centroids(
    points_df: DataFrame, starts: list[Centroids], tolerance: float, max_iterations: int
) -> Centroids:
    """Run Lloyd's algorithm from each initialization and return the lowest-cost converged centroids.

    Each iteration compares assignments under the previous centroids (`before`) and the updated ones (`now`).
    """
    feature_cols = _feature_columns(points_df)
    weight = col("weight")
    k = len(starts[0])
    distances = {
        f"to_{name}": _squared_distances(feature_cols, col(name), k)
        for name in ("before", "now")
    }
    labels = {"was": _argmin(col("to_before")), "label": _argmin(col("to_now"))}
    agg_exprs = [
        F.sum(weight).alias("size"),
        F.sum(weight * (col("label") != col("was")).cast("int")).alias("moved"),
        F.sum(weight * get("to_now", "was")).alias("cost"),
        array(
            *(F.sum(weight * feature) / F.sum(weight) for feature in feature_cols)
        ).alias("mean"),
    ]
    active_runs = [
        {"start": run_id, "before": centroids, "now": centroids}
        for run_id, centroids in enumerate(starts)
    ]
    converged_runs = []
    for iteration in range(max_iterations):
        state = _array_literal(
            active_runs,
            f"array<struct<start int, before {_CENTROIDS_TYPE}, now {_CENTROIDS_TYPE}>>",
        )
        labelled_df = (
            points_df.select("*", inline(state))
            .withColumns(distances)
            .withColumns(labels)
        )
        clusters_by_run = defaultdict(list)
        for cluster in sorted(
            labelled_df.groupBy("start", "label").agg(*agg_exprs).collect()
        ):
            clusters_by_run[cluster.start].append(cluster)

        remaining_runs = []
        for run in active_runs:
            clusters = clusters_by_run[run["start"]]
            # From the third iteration on, the `before` centroids are themselves means computed from all rows.
            if iteration >= 2 and _sum_metric(
                clusters, "moved"
            ) <= tolerance * _sum_metric(clusters, "size"):
                converged_runs.append(
                    (
                        _round_significant(_sum_metric(clusters, "cost")),
                        run["start"],
                        run["before"],
                    )
                )
            elif len(clusters) == k:
                remaining_runs.append(
                    run
                    | {
                        "before": run["now"],
                        "now": [
                            list(map(_round_significant, c.mean)) for c in clusters
                        ],
                    }
                )
        if not (active_runs := remaining_runs):
            break
    if not converged_runs:
        raise RuntimeError(
            f"None of {len(starts)} starts settled with {k} clusters in {max_iterations} iterations"
        )
    return min(converged_runs)[-1]


def _feature_columns(points_df: DataFrame) -> list[Column]:
    return [col(name) for name in points_df.columns if name != "weight"]


def _array_literal(value: object, data_type: str) -> Column:
    """Encode nested lists as a single literal so Spark's generated code stays the same across iterations."""
    return from_json(lit(json.dumps(value)), data_type)


def _squared_distances(
    feature_cols: Sequence[Column], centroids: Column, num_centroids: int
) -> Column:
    offsets_by_centroid = (
        [
            feature - centroids[label][index]
            for index, feature in enumerate(feature_cols)
        ]
        for label in range(num_centroids)
    )
    return array(
        *(sum(offset * offset for offset in offsets) for offsets in offsets_by_centroid)
    )


def _argmin(values: Column) -> Column:
    return (array_position(values, array_min(values)) - 1).cast("int")


def _sum_metric(clusters: list[Row], metric: str) -> float:
    return sum(cluster[metric] for cluster in clusters)


def _round_significant(number: float) -> float:
    return float(f"{number:.{_SIGNIFICANT_DIGITS}g}")
