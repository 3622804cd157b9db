"""Tests for chat formatting. All turns are synthetic."""

import random

from pyspark.sql.functions import asc_nulls_last, col

from airshed.llm import chat
from airshed.llm.tables import SCHEMAS
from tests.llm.support import with_clashing_columns
from tests.support import make_df, plan_of


def formatted(spark, *turns, **options):
    chats = chat.format_chats(
        with_clashing_columns(make_df(spark, SCHEMAS["conversations"], *turns)),
        **options,
    )
    text = col("formatted")
    parsed_columns = {
        "turns": chat.parse_turns(text),
        "masked": chat.extract_loss_text(text, col("loss_spans")),
    }
    return (
        chats.withColumns(parsed_columns)
        .orderBy("conv_id", asc_nulls_last("segment"))
        .collect()
    )


def test_merges_adjacent_same_role_turns_and_masks_only_their_text(spark):
    (row,) = formatted(
        spark,
        (1, 2, "assistant", "two"),
        (1, 0, "user", "𝔸?"),
        (1, 1, "assistant", "one"),
    )
    assert (
        row.formatted
        == "<|im_start|>user\n𝔸?<|im_end|>\n<|im_start|>assistant\none<|im_sep|>two<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["one", "two"]
    assert (row.n_messages, row.masked) == (2, "onetwo")
    assert row.turns == [("user", "𝔸?"), ("assistant", "one"), ("assistant", "two")]


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        ">",
        "\\",
        "\n",
        "\r",
        "$1",
        "%",
        " ",
        "é",
        chat.START,
        chat.SEPARATOR,
        chat.END,
        "assistant",
    ]

    def random_string():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_string()]), random_string())
            for _ in range(6)
        ]
        for _ in range(200)
    ]
    rows = formatted(
        spark,
        *(
            (conv_id, turn, *message)
            for conv_id, turns in enumerate(chats)
            for turn, message in enumerate(turns)
        ),
    )
    assert [row.turns for row in rows] == chats
    assert [row.masked for row in rows] == [
        "".join(text for role, text in turns if role == "assistant") for turns in chats
    ]
    assert all(row.formatted.count(chat.START) == row.n_messages for row in rows)


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "x<|" * 400_000
    null_conv_row, numbered_row, null_turn_row = formatted(
        spark,
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (None, 0, "assistant", long_text),
    )
    assert numbered_row.turns == [("user", "a"), ("user", "a"), ("user", "b"), ("", "")]
    assert (null_turn_row.segment, null_turn_row.turns) == (None, [("user", "last")])
    assert null_conv_row.masked == long_text


def test_splits_long_conversation_into_bounded_segments(spark):
    turns = [(("user", "assistant")[turn % 2], str(turn)) for turn in range(25)]
    rows = formatted(
        spark,
        *((1, turn, *message) for turn, message in enumerate(turns)),
        turns_per_segment=10,
    )
    assert [row.turns for row in rows] == [turns[:10], turns[10:20], turns[20:]]


def test_handles_empty_input_and_shuffles_once_without_python_udfs(spark):
    assert formatted(spark) == []
    plan = plan_of(
        chat.format_chats(make_df(spark, SCHEMAS["conversations"], (1, 0, "user", "a")))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan
