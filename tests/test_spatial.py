"""Tests comparing proximity searches and connected components with brute-force results."""

import math
import random

import numpy as np
import pytest

from airshed.operators.components import connected_components
from airshed.operators.spatial import CELL_CAPACITY, cluster_by_distance, nearest_within
from tests.support import assert_same_rows, make_df, collect_rows

POINT_SCHEMA = "id bigint, latitude double, longitude double"
INVALID_POSITIONS = [(None, 0.0), (-999.0, -999.0), (math.nan, 0.0), (90.1, 0.0)]
EDGE_CASE_POSITIONS = [(48.0, 11.0), (0.0, 180.0), (89.9999, 0.0), (0.0, 0.0)]


def random_positions(rng, centre, stddev_degrees, count):
    """Sample positions around a centre, wrapping at the pole and the antimeridian."""
    positions = []
    for _ in range(count):
        latitude, longitude = (rng.gauss(mean, stddev_degrees) for mean in centre)
        if abs(centre[0]) > 89:
            latitude = 90 - abs(90 - latitude)
            longitude = rng.uniform(-180, 180)
        positions.append((latitude, (longitude + 180) % 360 - 180))
    return positions


def pairwise_distances(a, b):
    (lat1, lon1), (lat2, lon2) = (
        np.radians(a).T[:, :, None],
        np.radians(b).T[:, None, :],
    )
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 3961 * 1.60934 * np.arcsin(np.sqrt(haversine.clip(max=1)))


def reference_components(node_count, edges):
    """Return the smallest node ID in each node's component, using union-find."""
    parents = list(range(node_count))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return [find_root(node) for node in range(node_count)]


def numbered(spark, positions):
    return make_df(
        spark,
        POINT_SCHEMA,
        *((point_id, *position) for point_id, position in enumerate(positions)),
    )


@pytest.mark.parametrize("count", [3, 10 * CELL_CAPACITY], ids=["sparse", "crowded"])
def test_nearest_within_matches_brute_force(spark, count):
    rng = random.Random(count)
    targets = [
        p
        for centre in EDGE_CASE_POSITIONS
        for stddev in (0.002, 0.3)
        for p in random_positions(rng, centre, stddev, count)
    ]
    targets += targets[:5] * 40
    points = [
        p
        for centre in EDGE_CASE_POSITIONS
        for stddev in (0.002, 0.8)
        for p in random_positions(rng, centre, stddev, 60)
    ]
    points += [targets[0], targets[0], (-60.0, 3.0)]

    expected = [
        (
            (point_id, int(distances.argmin()), float(distances.min()))
            if distances.min() <= 50
            else (point_id, None, None)
        )
        for point_id, distances in enumerate(pairwise_distances(points, targets))
    ]
    expected += [
        (len(points) + offset, None, None) for offset in range(len(INVALID_POSITIONS))
    ]
    nearest_df = nearest_within(
        numbered(spark, points + INVALID_POSITIONS),
        numbered(spark, targets + INVALID_POSITIONS),
        50,
    )
    assert_same_rows(collect_rows(nearest_df), expected)


def test_nearest_within_breaks_ties_by_smallest_id(spark):
    targets_df = make_df(spark, POINT_SCHEMA, (9, 20.0, 0.25), (4, 20.0, -0.25))
    assert collect_rows(
        nearest_within(make_df(spark, POINT_SCHEMA, (1, 20.0, 0.0)), targets_df, 50),
        "nearest_id",
    ) == [(4,)]


def test_cluster_by_distance_matches_brute_force(spark):
    rng = random.Random(5)
    points = [
        p
        for centre in EDGE_CASE_POSITIONS
        for p in random_positions(rng, centre, 0.005, 150)
    ]
    # Dense groups with centres farther apart than the threshold, so connectivity depends on their outermost points.
    points += [
        p
        for step in range(12)
        for p in random_positions(
            rng, (30 + step * 0.00103, 30), 0.00003, 3 * CELL_CAPACITY
        )
    ]
    points += [
        (-5.0, (179.98 + step * 0.00089 + 180) % 360 - 180) for step in range(60)
    ]
    points += [(0.0, 0.0)] * 200
    rng.shuffle(points)

    labels = reference_components(
        len(points) + len(INVALID_POSITIONS),
        np.argwhere(pairwise_distances(points, points) <= 0.1).tolist(),
    )
    expected = [
        (point_id, label, labels.count(label)) for point_id, label in enumerate(labels)
    ]
    assert (
        collect_rows(
            cluster_by_distance(numbered(spark, points + INVALID_POSITIONS), 0.1)
        )
        == expected
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(2_000)]
        + [(3_000, n) for n in range(2_001, 3_000)]
        + [(3_001, 3_001)]
    )
    nodes_by_component = {}
    for node, component in collect_rows(
        connected_components(make_df(spark, "src bigint, dst bigint", *edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(2_001)),
        list(range(2_001, 3_001)),
        [3_001],
    ]
