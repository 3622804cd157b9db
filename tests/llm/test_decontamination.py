"""Tests for benchmark decontamination against a brute-force reference. All items are synthetic."""

import random
import re

from airshed.llm import queries
from airshed.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    clashing_columns_preserved,
    make_documents,
    random_text,
    fetch_sql_rows,
    with_clashing_columns,
)
from tests.support import make_df, sort_rows, plan_of, collect_rows


def make_benchmark(spark, *texts):
    rows = [
        text if isinstance(text, tuple) else (item_id, text)
        for item_id, text in enumerate(texts)
    ]
    return with_clashing_columns(make_df(spark, "item_id bigint, text string", *rows))


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def test_detects_exact_truncated_split_and_reformatted_items_of_varying_size(spark):
    rng = random.Random(3)
    items = [
        random_text(f"item {size}", size)
        for size in (5, 6, 9, 13, 14, 21, 37, 69, 300, 2000)
    ]
    texts = []
    for doc_id in range(200):
        words = rng.choice(items).split()
        words = words[: len(words) - rng.randint(0, len(words) // 3)]
        if doc_id % 3 == 0:
            words.insert(len(words) // 2, random_text(-doc_id, 200))
        passage = ",\n".join(words).upper() if doc_id % 2 else " ".join(words)
        texts.append(
            f"{random_text(doc_id, rng.randint(0, 400))} {passage} {random_text(doc_id + 0.5, rng.randint(0, 400))}"
        )

    item_shingles = list(map(shingles, items))
    doc_shingles = list(map(shingles, texts))
    overlaps = (
        (d, i, len(item & doc) / len(item))
        for d, doc in enumerate(doc_shingles)
        for i, item in enumerate(item_shingles)
    )
    expected = [pair for pair in overlaps if pair[2] >= 0.8]
    assert 50 < len(expected) < 150 and any(pair[2] == 0.8 for pair in expected)
    docs = make_documents(spark, *texts)
    assert (
        collect_rows(find_contamination(docs, make_benchmark(spark, *items)))
        == expected
    )
    assert (
        collect_rows(
            find_contamination(docs, make_benchmark(spark, *items), block_bytes=15_000)
        )
        == expected
    )
    clean_df = drop_contaminated(
        docs, make_benchmark(spark, *items), block_bytes=15_000
    )
    assert {row.doc_id for row in clean_df.collect()} == set(range(200)) - {
        pair[0] for pair in expected
    }


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = random_text(1, 30)
    chunk_spanning_text = f"{'filler ' * 149_790}{item} {'filler ' * 1000}"
    items = make_benchmark(
        spark, (7, item), (7, item), (None, "Two words"), (8, None), (9, "?!")
    )
    docs = make_documents(
        spark,
        None,
        "",
        "...",
        "two, WORDS",
        "two words more",
        chunk_spanning_text,
        *[(None, item)] * 2,
    )
    docs = with_clashing_columns(docs)
    assert collect_rows(find_contamination(docs, items)) == sort_rows(
        [(3, None, 1.0), (5, 7, 1.0), *[(None, 7, 1.0)] * 2]
    )
    clean_rows = drop_contaminated(docs, items).collect()
    assert sorted(row.doc_id for row in clean_rows) == [
        0,
        1,
        2,
        4,
    ] and clashing_columns_preserved(clean_rows)


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents(spark), make_benchmark(spark, "an item")
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents(spark, "a text"), make_benchmark(spark)
        ).count()
        == 1
    )


def test_query_matches_reference_sql_in_one_pass_without_shuffle(spark, medium_data):
    matches_df = queries.decontamination(spark, medium_data)
    assert (
        collect_rows(matches_df)
        == fetch_sql_rows(medium_data, queries.CONTAINED_ITEMS_SQL)
        != []
    )
    assert plan_of(matches_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in plan_of(matches_df)
