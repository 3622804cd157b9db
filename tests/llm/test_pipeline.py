"""Tests for the corpus pipeline on a synthetic corpus with one case targeting each stage."""

import pytest

import corpus_pipeline
from airshed.llm import piece_codec
from airshed.llm.piece_model import PieceModel
from airshed.llm.queries import PIECE_MODEL_FILE
from airshed.llm.shipping import vocabulary_path
from airshed.llm.tables import SCHEMAS
from tests.llm.support import (
    clashing_columns_preserved,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df

ITEM = random_text("item", 30)
FOOTER = random_text("footer", 8)


def table(spark, *rows):
    return make_df(
        spark,
        SCHEMAS["documents"],
        *((doc_id, text, lang, "web", len(text or "")) for doc_id, text, lang in rows),
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    make_df(spark, SCHEMAS["benchmark"], (0, ITEM)).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return data_dir


def test_applies_every_stage_and_preserves_clean_documents(spark, folder):
    clean_texts = {
        doc_id: random_text(doc_id, 40 + doc_id % 50) for doc_id in range(400)
    }
    footer_doc_bodies = {400: random_text(400, 50), 401: random_text(401, 50)}
    rows_to_drop = [
        (500, "zzq xkcd qwrtz " * 30, None),
        (501, None, "xx"),
        (502, clean_texts[7].replace(" ", "  "), "xx"),
        (503, f"{random_text(503, 80)} {ITEM} {random_text(504, 80)}", "xx"),
    ]
    texts = clean_texts | {
        doc_id: f"{text}\n{FOOTER}" for doc_id, text in footer_doc_bodies.items()
    }
    rows = [(doc_id, text, "xx") for doc_id, text in texts.items()]
    table(spark, *rows, *rows_to_drop).coalesce(2).write.parquet(
        str(folder / "documents.parquet")
    )

    model = PieceModel.load(vocabulary_path(PIECE_MODEL_FILE))
    result = piece_codec.decode(
        corpus_pipeline.run(spark, str(folder)), model
    ).collect()
    assert {
        row.doc_id: row.text for row in result
    } == clean_texts | footer_doc_bodies | {400: f"{footer_doc_bodies[400]}\n{FOOTER}"}
    assert all(
        row.round_trip and row.n_chars == len(row.text) and row.n_tokens == len(row.ids)
        for row in result
    )


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("language_id", 4),
        ("line_dedup", 6),
        ("simhash_near_dedup", 4),
        ("decontamination", 5),
        ("sentencepiece", 6),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, rows_left):
    stage = dict(corpus_pipeline.STAGES)[name]
    duplicate_row = (3, random_text(3, 20), "xx")
    long_row = (4, "long " * 250_000, "xx")
    edge_cases = [
        (1, None, "xx"),
        (2, "", None),
        duplicate_row,
        duplicate_row,
        (None, ITEM, None),
        long_row,
    ]
    docs = with_clashing_columns(table(spark, *edge_cases)).coalesce(2)
    result = stage(spark, docs, str(folder))
    empty_result = stage(spark, docs.filter("false"), str(folder))
    rows = result.collect()
    assert len(rows) == rows_left and clashing_columns_preserved(rows)
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes
    assert name == "sentencepiece" or result.dtypes == docs.dtypes
