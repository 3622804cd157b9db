"""Tests for bottom-k sketches against exact shingle sets."""

import re

import pytest
from pyspark.sql.functions import lit

from airshed.llm import fingerprints as fp
from tests.llm.support import (
    clashing_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, plan_of, collect_rows


def numbered(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def collect_estimates(spark, *pairs, k=fp.SKETCH_SIZE):
    sketches_df = make_df(spark, "a string, b string", *pairs).select(
        *(fp.sketch(name, k).alias(name) for name in "ab")
    )
    estimates = (
        fp.estimate_jaccard("a", "b", k),
        fp.estimate_containment("a", "b", k),
        fp.estimate_distinct_count("a", k),
    )
    return sketches_df.select(*estimates).collect()


def test_estimates_are_exact_for_small_texts(spark):
    assert collect_estimates(
        spark,
        (numbered(0, 24), numbered(10, 44)),
        ("Ä b\n c", " ä B c "),
        ("a b c", "a b c d"),
        ("go " * 100_000, "go go go go go"),
        (None, " "),
        ("word", None),
    ) == [(0.25, 0.5, 20), (1, 1, 1), (0, 0, 1), (1, 1, 1), (1, 1, 0), (0, 0, 1)]


def test_estimates_are_within_tolerance_for_large_texts(spark):
    pairs = (numbered(0, 20_004), numbered(5_000, 45_004)), ("x", numbered(0, 90_000))
    overlapping, imbalanced = collect_estimates(spark, *pairs, k=512)
    assert overlapping == pytest.approx((1 / 3, 0.75, 20_000), rel=0.15)
    assert imbalanced == (0, None, 1)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    chunks = [(1, numbered(start, start + 104)) for start in range(0, 5000, 100)]
    edge_cases = [chunks[0], (1, None), (None, "nameless"), (2, "")]
    sketches_df = fp.fingerprint_documents(
        with_clashing_columns(make_documents(spark, *chunks, *edge_cases))
    )
    merged_df = fp.merge_sketches_by_key(sketches_df, ["doc_id"])
    expected_df = fp.fingerprint_documents(
        make_documents(spark, (1, numbered(0, 5004)), (None, "nameless"), (2, None))
    )
    assert collect_rows(merged_df) == collect_rows(expected_df, "doc_id", "sketch")

    left, right, expected = (
        fp.sketch(lit(numbered(*span))) for span in ((0, 504), (500, 900), (0, 900))
    )
    assert spark.range(1).select(fp.merge_sketches(left, right) == expected).first()[0]


def test_hex_encoding_round_trips_and_other_columns_are_preserved(spark):
    sketches_df = fp.fingerprint_documents(
        with_clashing_columns(make_documents(spark, random_text(1, 500), None))
    )
    rows = sketches_df.withColumns(
        {"hex": fp.to_hex("sketch"), "again": fp.from_hex(fp.to_hex("sketch"))}
    ).collect()
    assert [len(row.hex) for row in rows] == [16 * fp.SKETCH_SIZE, 0]
    assert all(row.again == row.sketch for row in rows) and clashing_columns_preserved(
        rows
    )
    assert not re.search("Python|Arrow|Exchange", plan_of(sketches_df))


def test_handles_empty_input(spark):
    assert (
        fp.merge_sketches_by_key(
            fp.fingerprint_documents(make_documents(spark)), ["doc_id"]
        ).collect()
        == []
    )
