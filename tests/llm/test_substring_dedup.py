"""Tests for suffix array construction and substring deduplication against brute-force references."""

import os.path
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import substring_dedup
from airshed.llm.substring_dedup import remove_duplicate_substrings
from airshed.llm.suffix_array import build_lcp_array, build_suffix_array
from airshed.operators.joins import lookup_join
from tests.llm.support import (
    clashing_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"\0" * 20]), max_size=40
).map(b"".join)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(REPETITIVE_BYTES | st.binary(max_size=60), st.sampled_from([1, 8, 13, 100, 900]))
def test_suffix_array_is_sorted_and_lcp_array_matches_reference(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
    assert build_lcp_array(data, suffixes, depth)[1:].tolist() == expected_lcp


def assert_matches_brute_force(docs, min_bytes, **options):
    rows = remove_duplicate_substrings(
        with_clashing_columns(docs), min_bytes, **options
    ).collect()
    texts = [(row.text or "").encode() for row in rows]
    substring_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    for row, text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_bytes + 1):
            if substring_counts[text[i : i + min_bytes]] > 1:
                removed_mask[i : i + min_bytes] = True
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if removed
        ]
        assert row.removed_spans == [(run[0], run[-1] + 1) for run in runs]
        assert row.kept_bytes == np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
    assert len(rows) == docs.count() and clashing_columns_preserved(rows)
    return {row.doc_id: row.removed_spans for row in rows}


def test_removes_400_byte_duplicates_and_handles_edge_cases(spark):
    def random_letters(seed, count):
        return "".join(random.Random(seed).choices("abcdefgh", k=count))

    at_threshold = random_letters(1, 400)
    below_threshold = random_letters(2, 399)
    split_text = random_letters(3, 600)
    long_text = random_text(4, 30_000)
    spans = assert_matches_brute_force(
        make_documents(
            spark,
            f"<{at_threshold}>",
            f"[{at_threshold}]{below_threshold}",
            f"({below_threshold})",
            split_text[:300],
            split_text[300:],
            split_text,
            "a" * 400,
            "b" * 401,
            "né" * 3000,
            long_text,
            "!" + long_text[60_000:70_000] + "?" + long_text[100:900],
            None,
            "",
            (None, random_text(5, 100)),
            (None, random_text(5, 100) + " more"),
            *[(50, random_text(6, 100))] * 2,
            (50, random_text(7, 100)),
        ),
        400,
    )
    assert [spans[doc_id] for doc_id in range(8)] == [
        [(1, 401)],
        [(1, 401)],
        [],
        [],
        [],
        [],
        [],
        [(0, 401)],
    ]


def test_passage_repeated_in_many_contexts_is_split_across_shards(spark):
    passage = random_text(0, 6)
    texts = [
        f"{random_text(doc_id % 23, 9)} {passage} {random_text(doc_id % 31 + 50, 9)}"
        for doc_id in range(60)
    ]
    assert_matches_brute_force(
        make_documents(spark, *texts, texts[0]), 60, shard_bytes=300
    )


def test_near_duplicates_produce_one_lookup_row_per_digest(spark, monkeypatch):
    rows_per_digest = []

    def spy_lookup_join(rows, lookup, keys, how="left"):
        if keys == ["digest"]:
            rows_per_digest.extend(
                Counter(bytes(row[0]) for row in lookup.collect()).values()
            )
        return lookup_join(rows, lookup, keys, how)

    monkeypatch.setattr(substring_dedup, "lookup_join", spy_lookup_join)
    text = random_text(0, 40)
    near_duplicates = [f"{text[:i]}#{text[i:]}" for i in range(0, len(text), 7)]
    assert_matches_brute_force(
        make_documents(spark, *near_duplicates), 60, shard_bytes=600
    )
    assert max(rows_per_digest) == 1


def test_removes_short_duplicates_over_small_alphabet(spark):
    rng = random.Random(2)
    assert_matches_brute_force(
        make_documents(spark, *("".join(rng.choices("a\0é", k=n)) for n in range(60))),
        11,
    )


def test_handles_empty_input_and_rejects_invalid_min_bytes(spark):
    assert remove_duplicate_substrings(make_documents(spark)).collect() == []
    with pytest.raises(ValueError, match="min_bytes"):
        remove_duplicate_substrings(make_documents(spark), 0)
