"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import xxhash64

from airshed.llm.shipping import prepare_python_tasks
from airshed.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from airshed.scratch import Workspace
from tests.llm.support import (
    clashing_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, sort_rows, collect_rows


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


@pytest.mark.parametrize(
    ("max_distance", "joined_bucket"), [(1, 32), (2, 1000), (2, 3), (3, 8)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, max_distance, joined_bucket
):
    rng, fingerprints = random.Random(max_distance), set()
    for _ in range(4):
        centre, noisy_bits = rng.getrandbits(64), rng.sample(range(64), 22)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(noisy_bits, rng.randrange(6)))
            for _ in range(90)
        )
        fingerprints |= {(centre ^ mask) - 2**63 for mask in flip_masks}
    prepare_python_tasks(spark)
    with Workspace(spark) as workspace:
        fingerprints_df = make_df(spark, "fingerprint bigint", *fingerprints)
        edges = find_hamming_edges(
            fingerprints_df, max_distance, joined_bucket, workspace
        ).collect()
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_edges
    )
    assert (
        4
        < len(set(reference_components(fingerprints, reference_edges).values()))
        < len(fingerprints)
    )


def test_fingerprints_and_groups_match_reference(spark):
    base_words = random_text(0, 900).split()
    near_duplicates = [
        " ".join(base_words[:i] + ["other"] + base_words[i + 1 :])
        for i in range(0, 900, 25)
    ]
    edge_cases = [
        None,
        "",
        " \t",
        "One",
        "one  TWO",
        "É b c d",
        "é\x0bb\nc d",
        "a\xa0b c",
        "go " * 70_000,
        random_text(1, 50),
    ]
    texts = [*near_duplicates, *edge_cases, near_duplicates[3]]

    def extract_shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        return [
            " ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
        ]

    distinct_shingles = {
        shingle for text in texts for shingle in extract_shingles(text)
    }
    hashes = dict(
        make_df(spark, "shingle string", *distinct_shingles)
        .select("shingle", xxhash64("shingle"))
        .collect()
    )

    def compute_fingerprint(text):
        doc_hashes = [hashes[shingle] for shingle in extract_shingles(text)]
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in doc_hashes) > len(doc_hashes)
        )

    fingerprints = list(map(compute_fingerprint, texts))
    ids = range(len(texts))
    groups = reference_components(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    rows = collect_rows(
        find_near_duplicate_groups(with_clashing_columns(make_documents(spark, *texts)))
    )
    assert [(n, value % 2**64, group_id) for n, value, group_id in rows] == [
        (n, fingerprints[n], min(groups[n])) for n in ids
    ]
    assert len({fingerprints[n] for n in groups[0]}) > 5


def test_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (random_text(seed, 60) for seed in range(3))
    docs = make_documents(
        spark,
        (4, text_a),
        (4, text_a),
        (9, f" {text_a}\n"),
        (None, text_a),
        (4, text_b),
        *[(None, text_c)] * 2,
    )
    rows = drop_near_duplicates(with_clashing_columns(docs)).collect()
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(
        [(4, text_a), (4, text_b), (None, text_c)]
    )
    assert (
        clashing_columns_preserved(rows)
        and rows[0].__fields__ == with_clashing_columns(docs).columns
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark)).collect() == []
