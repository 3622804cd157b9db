"""Tests for Kneser-Ney models against a reference formula, and for language identification on held-out texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airshed.llm import queries
from airshed.llm.kneser_ney import ORDER, KneserNeyModel, Lookups, iter_ngrams
from airshed.llm.language_id import drop_rejected, identify_language, train_identifier
from airshed.llm.tables import read_corpus_table
from tests.llm.support import (
    clashing_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_rows

# Syllables for three synthetic languages. The last one is never used to train a model.
NORTH = ("sk", "ar", "vin", "ø", "hel", "tor")
SOUTH = ("ba", "na", "lo", "mi", "ção")
EAST = ("xu", "zhe", "qi", "wo")
LABELLED_SCHEMA = "text string, lang string"


def packed_ngrams(text):
    return np.concatenate([ngrams for ngrams, _, _ in iter_ngrams(pa.array([text]))])


def reference_ngrams(text):
    padded = " " * (ORDER - 1) + text + " "
    return [padded[i : i + ORDER] for i in range(len(text) + 1)]


def reference_probability(counts: Counter, ngram: str) -> float:
    lower_order_prob = (
        reference_probability(Counter(g[1:] for g in counts), ngram[1:])
        if len(ngram) > 1
        else 2**-16
    )
    n1, n2 = (sum(count == n for count in counts.values()) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    successor_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_probabilities_match_reference_and_sum_to_one():
    train_text = random_text(1, 150)
    test_text = random_text(2, 8) + " quiz"
    model = KneserNeyModel(*np.unique(packed_ngrams(train_text), return_counts=True))
    expected = [
        -math.log2(reference_probability(Counter(reference_ngrams(train_text)), ngram))
        for ngram in reference_ngrams(test_text)
    ]
    assert model.surprisal(
        Lookups(packed_ngrams(test_text.upper().replace(" ", ", 7 ")))
    ) == pytest.approx(expected, abs=1e-5)
    for ngram in packed_ngrams(test_text)[::15]:
        all_continuations = ngram >> 16 << 16 | np.arange(1 << 16, dtype=np.uint64)
        assert np.exp2(
            -model.surprisal(Lookups(all_continuations))
        ).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (random_text(n, 5 + n % 90, syllables), lang)
        for lang, syllables in (("no", NORTH), ("so", SOUTH))
        for n in range(400)
    ]
    edge_cases = [
        (None, "no"),
        ("", "so"),
        ("123", "digits"),
        (random_text(0, 500, EAST), None),
        rows[0],
    ]
    return train_identifier(
        with_clashing_columns(
            make_df(spark, LABELLED_SCHEMA, *rows, *edge_cases)
        ).coalesce(3)
    )


def test_accepts_known_languages_and_rejects_others(spark, identifier):
    long_text = (random_text(1003, 3000, SOUTH) + " ") * 60
    texts = [
        random_text(1001, 6, NORTH),
        *[random_text(1002, 40, SOUTH).upper()] * 2,
        long_text,
        random_text(1, 40, EAST),
        "日本語の文",
    ]
    docs = with_clashing_columns(make_documents(spark, *texts, None, "", "12 + 3 = ²!"))
    rows = identify_language(docs, identifier).collect()
    assert [(row.lang_pred, row.rejected) for row in rows[:4]] == [
        ("no", False),
        *[("so", False)] * 3,
    ]
    assert all(row.lang_pred in ("no", "so") and row.rejected for row in rows[4:6])
    assert {
        (row.lang_pred, row.score, row.cross_entropy, row.rejected) for row in rows[6:]
    } == {("und", 0, None, True)}
    assert (
        all(0.99 < row.score <= 1 for row in rows[:4])
        and rows[1].cross_entropy == rows[2].cross_entropy
    )
    assert clashing_columns_preserved(rows)
    assert drop_rejected(docs, identifier).collect() == docs.collect()[:4]


def test_breaks_ties_alphabetically_and_limits_model_size(spark):
    tied_df = make_df(
        spark, LABELLED_SCHEMA, (random_text(1, 300), "b"), (random_text(1, 300), "a")
    )
    small_identifier = train_identifier(tied_df, max_ngrams=100)
    predictions = identify_language(
        make_documents(spark, random_text(2, 9)), small_identifier
    )
    assert collect_rows(predictions, "lang_pred", "score", "rejected") == [
        ("a", 0.5, False)
    ]
    assert 0 < sum(len(model) for model in small_identifier.models.values()) <= 100


def test_handles_empty_inputs(spark, identifier):
    assert identify_language(make_documents(spark), identifier).collect() == []
    predictions = identify_language(
        make_documents(spark, "text", None),
        train_identifier(make_df(spark, LABELLED_SCHEMA)),
    )
    assert collect_rows(predictions, "doc_id", "lang_pred", "rejected") == [
        (0, "und", False),
        (1, "und", True),
    ]


def test_accuracy_on_held_out_documents(spark, medium_data):
    labels_df = read_corpus_table(spark, medium_data, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.language_id(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.99 * len(rows) > 0
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)
