"""Test sketches and models against exact results, brute-force implementations and held-out data."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, var_pop, when

from airshed.analytics import forecast, pollution, weather
from airshed.models.marts import DAILY_WEATHER_MEASURES
from airshed.operators import sketches
from airshed.operators.clipping import sigma_clip
from airshed.operators.kmeans import assign_clusters
from airshed.operators.regression import fit_least_squares
from airshed.queries import estimates
from airshed.queries.common import compute_combined_daily
from airshed.queries.models import MART_COMBINED_DAILY_SQL
from airshed.queries.sql_fragments import NORMALISED_READINGS, VALID_READINGS
from airshed.scratch import materialize
from tests.support import assert_same_rows, at, make_df, collect_rows, run_sql

FIRST_SCORED_DAY = date(2024, 3, 8)


@pytest.fixture(scope="module")
def large_data(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def sorted_groups(medium_data):
    sql = f"SELECT city_name, pollutant_type, list(value ORDER BY value) FROM ({VALID_READINGS}) GROUP BY ALL"
    return {
        (city, pollutant): values
        for city, pollutant, values in fetch_sql_rows(medium_data, sql)
    }


@pytest.fixture(scope="module")
def dashboard(spark, medium_data):
    return materialize(compute_combined_daily(spark, medium_data))


def fetch_sql_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def reference_clipped_stats(values, max_passes=10):
    retained, passes = values, 0
    while passes < max_passes and len(set(retained)) > 1:
        mean, threshold = statistics.mean(retained), 3 * statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= threshold]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    return (
        len(values),
        len(retained),
        min(retained),
        max(retained),
        statistics.mean(retained),
        passes,
    )


def cluster_cost(points, labels):
    """Return the k-means inertia, the fraction of points nearest their own centroid, and nearest-centroid labels."""
    cluster_ids, labels = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(len(cluster_ids))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    return (
        assigned_distances.sum(),
        np.mean(assigned_distances <= distances.min(axis=1)),
        distances.argmin(axis=1),
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, medium_data, sorted_groups
):
    rows = estimates.approx_pollutant_quantiles(spark, medium_data).collect()
    assert len(rows) == len(sorted_groups)
    for city, pollutant, count, *quantiles in rows:
        values = sorted_groups[city, pollutant]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.98), quantiles):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_quantiles_handle_hot_key_across_many_partitions(spark):
    hot_key_df = spark.range(0, 1_000_000, 1, 300).selectExpr(
        "'hot' AS name", "double(id * 7919 % 1000000) AS x"
    )
    other_keys_df = make_df(
        spark,
        "name string, x double",
        (None, 3.0),
        (None, None),
        (None, math.nan),
        ("none", None),
    )
    quantiles_df = sketches.approx_quantiles(
        hot_key_df.union(other_keys_df), ["name"], "x", {"median": 0.5, "high": 0.98}
    )
    expected_quantiles = [pytest.approx(rank, abs=2_000) for rank in (500_000, 980_000)]
    assert collect_rows(quantiles_df) == [
        (None, 1, 3.0, 3.0),
        ("hot", 1_000_000, *expected_quantiles),
    ]


def test_approx_column_profile_is_within_tolerance(spark, large_data):
    profile = estimates.approx_column_profile(spark, large_data).collect()
    assert len(profile) == 8
    for column, row_count, null_count, distinct_count in profile:
        sql = f"SELECT count(*) AS a, count(*) - count({column}) AS b, count(DISTINCT {column}) AS c FROM air_quality"
        assert [
            (row_count, null_count, pytest.approx(distinct_count, rel=0.03))
        ] == fetch_sql_rows(large_data, sql)


def test_profile_counts_empty_strings_and_nan_as_non_null(spark):
    df = make_df(
        spark,
        "a string, b double, c int",
        ("", math.nan, None),
        (" ", math.nan, None),
        (None, 0.0, None),
    )
    assert collect_rows(sketches.profile_columns(df)) == [
        ("a", 3, 1, 2),
        ("b", 3, 0, 2),
        ("c", 3, 3, 0),
    ]
    assert collect_rows(sketches.profile_columns(df.limit(0))) == [
        (name, 0, 0, 0) for name in "abc"
    ]


def test_frequent_values_finds_all_frequent_cities(spark, large_data):
    exact_counts = dict(
        fetch_sql_rows(
            large_data,
            f"SELECT city_name, count(*) FROM ({NORMALISED_READINGS}) GROUP BY 1",
        )
    )
    approx_counts = dict(estimates.approx_frequent_values(spark, large_data).collect())
    total = sum(exact_counts.values())
    assert (
        approx_counts.keys()
        >= {city for city, count in exact_counts.items() if count >= 0.01 * total}
        != set()
    )
    for city, estimate in approx_counts.items():
        assert (
            exact_counts[city] >= 0.008 * total
            and abs(estimate - exact_counts[city]) <= 0.001 * total
        )


def test_frequent_values_finds_value_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    value = expr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 3 = 0 THEN -2 WHEN id % 200 = 1 THEN -3 ELSE id END"
    )
    approx_counts = dict(
        sketches.frequent_values(
            spark.range(0, 600_000, 1, 300), value, 0.01, 0.001
        ).collect()
    )
    assert approx_counts == {
        -1: pytest.approx(6_000, abs=600),
        -2: pytest.approx(198_000, abs=600),
    }


def test_clipped_ranges_match_python_reference(spark, medium_data, sorted_groups):
    expected = [
        (*group, *reference_clipped_stats(values))
        for group, values in sorted_groups.items()
    ]
    assert_same_rows(
        collect_rows(estimates.clipped_value_ranges(spark, medium_data)), expected
    )


def test_sigma_clip_matches_python_reference_on_edge_cases(spark):
    rng = random.Random(2)
    groups = {
        None: [rng.lognormvariate(2, 1) for _ in range(400)],
        "single": [4.0],
        "constant": [0.1] * 30,
        "constant but for a spike": [0.1] * 30 + [999.0],
        "right on the limit": [5.0] * 17 + [2.0, 8.0],
        "large and narrow": [1e9 + rng.random() for _ in range(50)] + [1e9 + 40],
        "never done": [1.0] * 40 + [10.0**power for power in range(1, 15)],
    }
    df = make_df(
        spark,
        "name string, x double",
        *((name, x) for name, values in groups.items() for x in values),
    )
    expected = [
        (name, *reference_clipped_stats(values)) for name, values in groups.items()
    ]
    assert_same_rows(collect_rows(sigma_clip(df, ["name"], "x")), expected)


def test_sigma_clip_keeps_decimal_values_at_threshold_and_drops_those_just_beyond(
    spark,
):
    def make_group(tenths, distance, excess):
        return [tenths / 10] * 17 + [
            (tenths - distance) / 10,
            (tenths + distance) / 10 + excess,
        ]

    cases = [
        (*spread, excess)
        for spread in product([76, 180, 333, 9_999_991], range(1, 20))
        for excess in (0.0, 1e-4)
    ]
    df = make_df(
        spark,
        "tenths int, distance int, beyond double, x double",
        *((*c, x) for c in cases for x in make_group(*c)),
    )
    clipped_df = sigma_clip(df, ["tenths", "distance", "beyond"], "x", max_passes=1)
    assert set(collect_rows(clipped_df, "beyond", "kept")) == {(0.0, 19), (1e-4, 18)}


def test_regression_matches_numpy_least_squares(spark, medium_data):
    columns = [*DAILY_WEATHER_MEASURES, "avg_pm25"]
    rows = fetch_sql_rows(
        medium_data, f"SELECT {', '.join(columns)} FROM ({MART_COMBINED_DAILY_SQL})"
    )
    data = np.array([(1, *row) for row in rows if None not in row], dtype=float)
    weights = np.linalg.lstsq(data[:, :-1], data[:, -1])[0].tolist()
    expected = [
        (term, weight, len(data))
        for term, weight in zip(["intercept", *columns], weights)
    ]
    assert_same_rows(
        collect_rows(estimates.pm25_weather_regression(spark, medium_data)), expected
    )


@pytest.mark.parametrize(
    ("rows", "second_input", "unique"),
    [
        (50, "id * id", True),
        (50, "0.1", False),
        (50, "1e6 - 0.3 * id", False),
        (2, "id * id", False),
    ],
)
def test_fit_is_unique_only_with_linearly_independent_features(
    spark, rows, second_input, unique
):
    df = spark.range(rows).selectExpr(
        "id + 1e6 AS a", f"{second_input} AS b", "3 + 2 * a - b AS y"
    )
    model = fit_least_squares(df, ["a", "b"], "y")
    assert (model.unique, model.training_rows) == (unique, rows)
    assert df.agg(F.max(F.abs(model.prediction() - col("y")))).first()[0] < 1e-6


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_persistence_baseline_on_held_out_week(spark, data_root, scale):
    rows = estimates.pm25_next_day_forecast(spark, str(data_root / scale)).collect()
    holdout_sql = f"""
        WITH days AS (SELECT * FROM ({MART_COMBINED_DAILY_SQL}) WHERE avg_pm25 IS NOT NULL)
        SELECT d.date, d.city_name, p.avg_pm25 AS previous, d.avg_pm25 AS actual
        FROM days d JOIN days p ON p.city_name = d.city_name AND p.date = d.date - INTERVAL 1 DAY
        WHERE d.date >= '{FIRST_SCORED_DAY}'"""
    assert_same_rows(
        [row[:4] for row in rows], fetch_sql_rows(str(data_root / scale), holdout_sql)
    )
    previous, actual, predicted = np.array([row[2:] for row in rows], dtype=float).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert np.abs(predicted - actual).mean() <= 0.9 * np.abs(previous - actual).mean()


def test_forecast_is_deterministic_and_has_no_target_leakage(dashboard):
    cutoff = at("03-11")
    on_or_after_cutoff = col("date") >= lit(cutoff.date())
    perturbed_df = dashboard.withColumn(
        "avg_pm25", col("avg_pm25") + when(on_or_after_cutoff, 500).otherwise(0)
    )

    def collect_predictions(daily_df):
        rows = collect_rows(
            forecast.forecast_next_day(daily_df, FIRST_SCORED_DAY),
            "date",
            "city_name",
            "predicted_pm25",
        )
        return [row for row in rows if row[0] <= cutoff]

    assert (
        collect_predictions(perturbed_df.repartition(5))
        == collect_predictions(dashboard)
        != []
    )


def test_forecast_falls_back_to_previous_day_without_training_data(dashboard):
    rows = forecast.forecast_next_day(dashboard, date(2024, 1, 1)).collect()
    assert rows and all(row.predicted_pm25 == float(row.previous_pm25) for row in rows)


def test_day_type_clusters_converge_with_cost_close_to_best_random_restart(
    spark, large_data
):
    sql = f"SELECT date, city_name, avg_pm25, {', '.join(DAILY_WEATHER_MEASURES)} FROM ({MART_COMBINED_DAILY_SQL})"
    daily_rows = sorted(
        row for row in fetch_sql_rows(large_data, sql) if None not in row[3:]
    )
    clustered_rows = collect_rows(estimates.weather_day_types(spark, large_data))
    assert [row[:3] for row in clustered_rows] == [row[:3] for row in daily_rows]
    assert {row[3] for row in clustered_rows} == set(range(5))

    points = np.array([row[3:] for row in daily_rows], dtype=float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    reference_costs = []
    rng = np.random.default_rng(0)
    for _ in range(10):
        labels = (
            ((points[:, None] - rng.choice(points, 5, replace=False)) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        for _ in range(40):
            cost, _, labels = cluster_cost(points, labels)
        reference_costs.append(cost)
    cost, stable_fraction, _ = cluster_cost(points, [row[3] for row in clustered_rows])
    assert stable_fraction >= 0.99 and cost <= 1.05 * min(reference_costs)


def test_day_types_do_not_depend_on_partitioning(dashboard):
    assert collect_rows(
        weather.cluster_days_by_weather(dashboard.repartition(7))
    ) == collect_rows(weather.cluster_days_by_weather(dashboard))


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_each_distinct_point_gets_own_cluster_when_k_is_large_enough(spark, distinct):
    df = spark.range(20_000).selectExpr(
        f"if(id < {distinct}, id, 0) AS a", "7 AS constant"
    )
    clusters = collect_rows(
        assign_clusters(df, ["a", "constant"], 5).distinct(), "a", "cluster"
    )
    assert clusters == [(i, i) for i in range(distinct)]


def test_assign_clusters_raises_if_not_converged(spark):
    df = spark.range(2_000).selectExpr("sin(id) AS a", "cos(3 * id) * id AS b")
    with pytest.raises(RuntimeError, match="settled"):
        assign_clusters(df, ["a", "b"], 5, tolerance=0, starts=2, max_iterations=3)


def test_single_outlier_in_large_dataset_gets_own_cluster(spark):
    df = spark.range(50_000).selectExpr(
        "sin(id) AS a", "if(id = 77, 1e6, cos(3 * id)) AS b"
    )
    cluster_sizes_df = assign_clusters(df, ["a", "b"], 3).groupBy("cluster").count()
    assert min(row["count"] for row in cluster_sizes_df.collect()) == 1


def test_day_at_exactly_two_standard_deviations_is_not_an_anomaly(spark):
    series = {
        "edge": ["0.1", "0.2", "0.3", "0.4"],
        "beyond": ["0.1", "0.2", "0.3", "0.41"],
        "flat": ["0.1"] * 4,
    }
    rows = [
        (at("03-08") + timedelta(n), city, Decimal(t))
        for city, temperatures in series.items()
        for n, t in enumerate(temperatures)
    ]
    df = make_df(
        spark,
        "date timestamp_ntz, city_name string, avg_temperature decimal(18,2)",
        *rows,
    )
    anomalies_df = weather.detect_temperature_anomalies(df).filter("unusual")
    assert collect_rows(anomalies_df, "date", "city_name") == [(at("03-11"), "beyond")]


def test_constant_column_is_detected_despite_nonzero_merged_variance(spark):
    daily_df = spark.range(0, 33, 1, 3).selectExpr(
        "id AS date",
        "'ÅBY' AS city_name",
        "id * id AS avg_pm25",
        "id AS avg_temperature",
        "id % 2 AS avg_humidity",
        "id % 3 AS avg_windspeed",
        "0.1 AS total_precipitation",
    )
    assert daily_df.agg(var_pop("total_precipitation")).first()[0] > 0
    null_correlations_df = pollution.weather_correlation(daily_df).filter(
        "correlation IS NULL"
    )
    assert collect_rows(null_correlations_df, "measure", "days") == [
        ("total_precipitation", 33)
    ]
    assert set(
        collect_rows(
            pollution.weather_regression(daily_df), "coefficient", "training_rows"
        )
    ) == {(None, 33)}
    zero_precipitation_df = daily_df.withColumn("total_precipitation", lit(0))
    assert collect_rows(weather.cluster_days_by_weather(daily_df)) == collect_rows(
        weather.cluster_days_by_weather(zero_precipitation_df)
    )
