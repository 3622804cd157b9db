"""Tests for SentencePiece encoding against the upstream library and brute force, and for lossless round trips."""

import random
from itertools import pairwise, product

import pytest
import sentencepiece
from pyspark.sql.functions import col

from airshed.llm import piece_codec
from airshed.llm.lattice import segment_words
from airshed.llm.piece_model import PieceModel
from airshed.llm.queries import PIECE_MODEL_FILE
from airshed.llm.shipping import vocabulary_path
from airshed.llm.tables import read_corpus_table
from tests.llm.support import (
    clashing_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, plan_of, collect_values

BYTE_IDS = list(range(256))
WORDS = [
    "".join(letters) for size in range(1, 8) for letters in product("abc", repeat=size)
] + ["aéb", "𝔸"]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(vocabulary_path(PIECE_MODEL_FILE))


def make_random_model(seed, merges):
    """Build a model of random pieces over a three-letter alphabet. Merge priorities are arbitrary and include ties."""
    rng = random.Random(seed)
    multi_char_pieces = rng.sample([word for word in WORDS if 2 <= len(word) <= 4], 70)
    scores = (-rng.randrange(40) if merges else -rng.uniform(1, 9) for _ in range(73))
    return PieceModel(
        dict(zip([*"abc", *multi_char_pieces], enumerate(scores, 256))),
        BYTE_IDS,
        merges,
    )


def pieces_to_ids(pieces, model):
    return [
        n
        for piece in pieces
        for n in ([model.pieces[piece][0]] if piece in model.pieces else piece.encode())
    ]


def collect_segmentations(spark, model):
    result = segment_words(make_df(spark, "word string", *WORDS), model)
    assert "Python" not in plan_of(result)
    return dict(result.collect())


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    model = make_random_model(1, merges=False)

    def enumerate_paths(word):
        prefixes = [
            word[:n]
            for n in range(1, len(word) + 1)
            if n == 1 or word[:n] in model.pieces
        ]
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in enumerate_paths(word[len(prefix) :])
            ]
            if word
            else [[]]
        )

    def score_path(path):
        return sum(
            model.pieces.get(piece, (None, model.unknown_score))[1] for piece in path
        )

    for word, ids in collect_segmentations(spark, model).items():
        best_score = max(map(score_path, enumerate_paths(word)))
        assert ids in [
            pieces_to_ids(path, model)
            for path in enumerate_paths(word)
            if score_path(path) == pytest.approx(best_score)
        ]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bpe_segmentation_matches_greedy_merging(spark, seed):
    model = make_random_model(seed, merges=True)

    def find_merge_candidates(symbols):
        return [
            (-model.pieces[a + b][1], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in model.pieces
        ]

    def apply_merges(symbols):
        while candidates := find_merge_candidates(symbols):
            _, i = min(candidates)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    assert collect_segmentations(spark, model) == {
        word: pieces_to_ids(apply_merges(list(word)), model) for word in WORDS
    }


def test_token_ids_match_sentencepiece_and_round_trip(spark, small_data, model):
    reference = sentencepiece.SentencePieceProcessor(
        model_file=str(vocabulary_path(PIECE_MODEL_FILE))
    )
    rng = random.Random(5)
    pieces = [*model.pieces, *" " * 3000, "\n", "\t", "\0", "𝔸", "<s>", "<0x41>"]
    texts = collect_values(read_corpus_table(spark, small_data, "documents"), "text")
    texts += ["".join(rng.choices(pieces, k=20)) for _ in range(200)]
    texts += [
        "",
        " ",
        *(" " * n + "x" + "-" * n for n in range(1, 70)),
        (random_text(1, 2000) + "\n") * 160,
    ]
    known_mismatches = ["a▁b", "é" * 1500 + "ab" * 900, None]
    null_id_rows = [(None, "Zyxwvut one"), (None, "Zyxwvut one"), (None, "Qwxzvb two")]

    docs = with_clashing_columns(
        make_documents(spark, *texts, *known_mismatches, *null_id_rows)
    )
    encoded = piece_codec.encode(
        docs.withColumn("original", col("text")), model, broadcast_words=300
    )
    rows = piece_codec.decode(encoded, model).toArrow().to_pylist()
    assert len(rows) == len(texts) + 6 and clashing_columns_preserved(rows)
    for row in rows:
        assert row["text"] == row["original"]
        assert row["original"] in known_mismatches or row["ids"] == reference.encode(
            row["original"]
        )


def test_encode_with_decoded_assembles_token_ids_once(spark):
    model = make_random_model(1, merges=True)
    texts = [None, "", " ", "abc  cab é", "abc  cab é", "a▁b " * 300_000]
    docs = with_clashing_columns(make_documents(spark, *texts))
    result = piece_codec.encode(docs, model, broadcast_words=3, with_decoded=True)
    assert (
        result._jdf.queryExecution().optimizedPlan().toString().count("assemble(") == 1
    )
    rows = sorted(result.collect(), key=lambda row: row.doc_id)
    assert [row.text for row in rows] == texts and clashing_columns_preserved(rows)
    assert (
        sorted(
            piece_codec.decode(result.drop("text"), model).collect(),
            key=lambda row: row.doc_id,
        )
        == rows
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    hello_id = model.pieces[" Hello"][0]
    lead_byte_id = model.byte_ids[0xC3]
    ids_df = make_df(
        spark,
        "ids array<bigint>",
        None,
        [],
        [1, hello_id, None, -5, 10**12, hello_id, 2],
        [lead_byte_id],
    )
    assert [row.text for row in piece_codec.decode(ids_df, model).collect()] == [
        None,
        "",
        "Hello Hello",
        "�",
    ]


def test_encode_handles_input_without_words(spark):
    model = make_random_model(1, merges=True)
    assert piece_codec.encode(make_documents(spark), model).collect() == []
    assert dict(
        piece_codec.encode(make_documents(spark, None, ""), model).collect()
    ) == {0: None, 1: []}
