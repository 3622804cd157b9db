"""Format chat turns as training text with a loss mask, using only native Spark expressions.

A message is rendered as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline.
Consecutive turns with the same role are merged into one message, with `<|im_sep|>` between their texts.

Every special token starts with `<|`. Text is escaped by inserting a backslash between those two characters,
in addition to any already there. This prevents special token injection and keeps the escaping reversible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from airshed.llm.frames import let, text_or_empty

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", turns_per_segment: int = 1024
) -> DataFrame:
    """Format rows of `(conv_id, turn, role, text)` as `(conv_id, segment, formatted, loss_spans, n_messages)`.

    `loss_spans` contains the code point ranges `[start, end)` of the texts written by `trained_role`.

    To bound row size, conversations are split into segments of `turns_per_segment` turn numbers; a typical
    conversation has only segment 0. Segments can be concatenated in order, and no message spans two segments.

    A null text or role is treated as empty. Rows are ordered by turn, then role and text. Rows with a null turn
    come last, in a null segment. Duplicate rows are kept, and rows with a null `conv_id` form one conversation.
    """
    if turns_per_segment < 1:
        raise ValueError("turns_per_segment must be positive")
    turn = struct(
        "turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text")
    )
    segments = (
        turns.select(
            "conv_id",
            floor(col("turn") / turns_per_segment).alias("segment"),
            turn.alias("turn"),
        )
        .groupBy("conv_id", "segment")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumn(
            "messages", aggregate("turns", array().cast(_MESSAGES_TYPE), _merge_turn)
        )
    )
    return segments.select(
        "conv_id",
        "segment",
        array_join(transform("messages", _render_message), "").alias("formatted"),
        _compute_loss_spans(col("messages"), trained_role).alias("loss_spans"),
        size("messages").cast("bigint").alias("n_messages"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into `(role, text)` turns, splitting any that were merged."""

    def parse_message(message: Column) -> Column:
        role = url_decode(message[0]).alias("role")
        texts = split(message[1], rf"\Q{SEPARATOR}\E")
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    bodies = regexp_extract_all(formatted, lit(rf"(?s)\Q{START}\E(.*?)\Q{END}\E"), 1)
    return flatten(
        transform(bodies, lambda body: let(split(body, "\n", 2), parse_message))
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by `loss_spans`, unescaped and concatenated in order without a separator."""
    texts = transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span.start + 1, span.end - span.start)),
    )
    return array_join(texts, "")


def escape(text: Column) -> Column:
    """Escape any sequence in `text` that could be parsed as a special token."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Restore text escaped by `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _merge_turn(messages: Column, turn: Column) -> Column:
    def make_message_array(texts: Column) -> Column:
        return array(struct(turn.role.alias("role"), texts.alias("texts")))

    last = try_element_at(messages, lit(-1))
    text = array(escape(turn.text))
    merged = concat(
        F.slice(messages, 1, size(messages) - 1),
        make_message_array(concat(last.texts, text)),
    )
    return when(last.role == turn.role, merged).otherwise(
        concat(messages, make_message_array(text))
    )


def _render_header(message: Column) -> Column:
    return concat(lit(START), url_encode(message.role), lit("\n"))


def _render_message(message: Column) -> Column:
    return concat(
        _render_header(message), array_join(message.texts, SEPARATOR), lit(END)
    )


def _compute_loss_spans(messages: Column, trained_role: str) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.cast("bigint").alias("at"), spans.alias("spans"))

    def accumulate_message(state: Column, message: Column) -> Column:
        def accumulate_text(acc: Column, text: Column) -> Column:
            end = acc.at + length(text)
            spans = array_append(
                acc.spans, struct(acc.at.alias("start"), end.alias("end"))
            )
            return make_state(
                end + len(SEPARATOR),
                when(message.role == trained_role, spans).otherwise(acc.spans),
            )

        def finish_message(acc: Column) -> Column:
            return make_state(acc.at - len(SEPARATOR) + len(END), acc.spans)

        initial_state = make_state(
            state.at + length(_render_header(message)), state.spans
        )
        return aggregate(message.texts, initial_state, accumulate_text, finish_message)

    return aggregate(
        messages, make_state(lit(0), array().cast(_SPANS_TYPE)), accumulate_message
    ).spans
