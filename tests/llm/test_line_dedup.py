"""Tests for Bloom filters, and for line deduplication against brute-force and SQL references."""

import random

import numpy as np
import pytest

from airshed.llm import bloom, queries
from airshed.llm.line_dedup import dedup_lines
from tests.llm.support import (
    clashing_columns_preserved,
    make_documents,
    random_text,
    fetch_sql_rows,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_rows


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    chunks = [
        hashes[:100_000],
        np.append(hashes[100_000:], hashes[-500:]),
        hashes[:500],
    ]
    duplicate_filter = bloom.ShardedFilter.of(
        [bloom.build_duplicate_filter(chunks, 201_000, max_words=1 << 20)]
    )
    assert (
        duplicate_filter.may_hold(hashes[:500]).all()
        and duplicate_filter.may_hold(hashes[-500:]).all()
    )
    assert duplicate_filter.may_hold(hashes[500:-500]).mean() < 0.01
    assert duplicate_filter.words.nbytes <= 4096


def test_key_normalization_length_threshold_and_edge_cases(spark):
    footer = "All rights reserved"
    docs = make_documents(
        spark,
        (
            5,
            f"own line of five\n\t{footer.upper()} \r\néééééééééé\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n{footer}\n",
        ),
        (2, f"{footer}\néééééééééé\nééééééééé\n{footer}"),
        (7, footer),
        (8, f"\xa0{footer}"),
        (9, None),
        (10, ""),
        *[(11, f"a line under one id\n{footer}")] * 2,
        (11, f"{footer}\na line under one id"),
        (None, "own line of five\nonly without an id"),
    )
    rows = dedup_lines(with_clashing_columns(docs)).collect()
    assert sort_rows(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows
    ) == [
        (None, "only without an id", 2, 1),
        (2, f"{footer}\néééééééééé\nééééééééé\n{footer}", 4, 0),
        (5, "own line of five\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n", 7, 3),
        (7, "", 1, 1),
        (8, f"\xa0{footer}", 1, 0),
        (9, None, 1, 0),
        (10, "", 1, 0),
        *[(11, "a line under one id", 2, 1)] * 3,
    ]
    assert clashing_columns_preserved(rows)


@pytest.mark.parametrize("max_filter_bytes", [1, 1 << 20])
def test_result_is_independent_of_filter_size(spark, max_filter_bytes):
    rng = random.Random(4)
    texts = [
        [random_text(rng.randrange(2000), 3) for _ in range(8)]
        + ["a line in every text"]
        for _ in range(300)
    ]
    texts += [
        [f"line number {number}" for number in range(start, start + 70_000)]
        for start in (0, 30_000)
    ]
    first_doc_by_line = {}
    expected_lines = [
        [
            line
            for line in lines
            if len(line) < 10 or first_doc_by_line.setdefault(line, n) == n
        ]
        for n, lines in enumerate(texts)
    ]
    rows = list(enumerate(map("\n".join, texts)))
    rng.shuffle(rows)
    result = dedup_lines(
        make_documents(spark, *rows),
        max_filter_bytes=max_filter_bytes,
        with_counts=False,
    )
    assert collect_rows(result) == list(enumerate(map("\n".join, expected_lines)))


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents(spark)).collect() == []


def test_query_matches_reference_sql(spark, medium_data):
    assert collect_rows(queries.line_dedup(spark, medium_data)) == fetch_sql_rows(
        medium_data, queries.KEPT_LINES_SQL
    )
