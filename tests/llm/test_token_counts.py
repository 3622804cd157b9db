"""Tests for token counts and their running totals."""

from dataclasses import replace

import pytest
import tokenizers
from pyspark.sql.functions import lit

from airshed.llm.shipping import vocabulary_path
from airshed.llm.token_counts import (
    Tokenizer,
    TokenLedger,
    count_tokens,
    to_delete_deltas,
    to_insert_deltas,
    revisions,
)
from airshed.sources.files import StoragePath
from tests.llm.support import (
    clashing_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_rows

TOKEN_COUNTS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens bigint"
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load(vocabulary_path("byte_bpe_50k.tiktoken"))


def make_token_counts(spark, *rows):
    return with_clashing_columns(make_df(spark, TOKEN_COUNTS_SCHEMA, *rows)).withColumn(
        "n_docs", lit("mine")
    )


def test_counts_match_hugging_face_tokenizer(spark, tokenizer):
    reference = tokenizers.Tokenizer.from_file(
        str(vocabulary_path("byte_bpe_50k.json"))
    )
    reference.encode_special_tokens = True
    texts = [
        None,
        "",
        "It's 𝔸  test<|endoftext|>\n\n",
        *[random_text(1, 50)] * 2,
        random_text(2, 20_000),
    ]
    rows = count_tokens(
        with_clashing_columns(make_documents(spark, *texts)), tokenizer
    ).collect()
    assert [row.n_tokens for row in rows] == [
        len(reference.encode(text or "").ids) for text in texts
    ]
    assert clashing_columns_preserved(rows)


def test_counts_tokens_in_long_whitespace_run(spark, tokenizer):
    # This vocabulary has no multi-space tokens, and the last space merges with the following word.
    assert (
        count_tokens(make_documents(spark, "a" + " " * 1_500_000 + "b"), tokenizer)
        .first()
        .n_tokens
        == 1_500_001
    )


def test_version_changes_with_vocabulary_or_pattern(tokenizer):
    variants = [
        tokenizer,
        replace(tokenizer, ranks=tokenizer.ranks[:-20]),
        replace(tokenizer, pattern="."),
    ]
    assert len({variant.version for variant in variants}) == 3


def test_ledger_applies_inserts_updates_and_deletes_idempotently(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.totals().collect() == []
    web = ("web", "en", "v1", 10)
    unlabelled = ("web", None, "v1", 7)
    book = ("books", "fr", "v1", None)
    batches = {
        0: to_insert_deltas(
            make_token_counts(
                spark, web, web, unlabelled, unlabelled, book, ("web", "en", "v2", 8)
            )
        ),
        "fix 1/2: labels-é": revisions(
            make_token_counts(spark, unlabelled),
            make_token_counts(spark, ("web", "en", "v1", 9)),
        ),
        "withdrawal": to_delete_deltas(
            make_token_counts(spark, book, (None, "de", "v1", 3))
        ),
        "nothing": to_insert_deltas(make_token_counts(spark)),
    }
    assert all(ledger.commit(deltas, batch_id) for batch_id, deltas in batches.items())
    reopened = TokenLedger(spark, str(tmp_path))
    assert not any(
        reopened.commit(deltas, batch_id) for batch_id, deltas in batches.items()
    )
    assert reopened.batch_ids() == list(map(str, batches))
    assert collect_rows(reopened.totals()) == [
        (None, "de", "v1", -1, -3),
        ("web", None, "v1", 1, 7),
        ("web", "en", "v1", 3, 29),
        ("web", "en", "v2", 1, 8),
    ]


def test_batch_without_commit_marker_is_ignored_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def raise_os_error(_):
        raise OSError("stopped")

    ledger = TokenLedger(spark, str(tmp_path))
    deltas = to_insert_deltas(make_token_counts(spark, ("web", "en", "v1", 10)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoragePath, "touch", raise_os_error)
        ledger.commit(deltas, 1)
    assert ledger.totals().collect() == []
    assert ledger.commit(deltas, 1)
    assert collect_rows(ledger.totals()) == [("web", "en", "v1", 1, 10)]


def test_ledger_commits_streaming_micro_batches(spark, tmp_path, tokenizer):
    docs = make_documents(spark, "one two", "three").withColumns(
        {"source": lit("web"), "lang": lit("en")}
    )
    docs.write.parquet(str(tmp_path / "landed"))
    ledger = TokenLedger(spark, str(tmp_path / "totals"))
    stream = to_insert_deltas(
        count_tokens(
            spark.readStream.schema(docs.schema).parquet(str(tmp_path / "landed")),
            tokenizer,
        )
    )
    writer = stream.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    ).trigger(availableNow=True)
    writer.foreachBatch(ledger.commit).start().awaitTermination()
    assert collect_rows(ledger.totals()) == [("web", "en", tokenizer.version, 2, 3)]
