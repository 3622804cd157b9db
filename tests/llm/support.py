"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airshed.llm.tables import SCHEMAS
from tests.support import make_df, sort_rows

# Names that the operators use for their intermediate columns.
CLASHING_NAMES = (
    "key",
    "value",
    "doc",
    "bytes",
    "count",
    "rank",
    "lines",
    "word",
    "start",
    "end",
    "size",
    "a.b",
)


def make_documents(spark, *texts) -> DataFrame:
    """Build a `(doc_id, text)` DataFrame with up to three partitions. A text without an ID uses its index."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id bigint, text string", *rows).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def clashing_columns_preserved(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def random_text(
    seed,
    num_words: int,
    syllables=("ka", "lo", "mi", "ren", "tu", "sha", "vor", "é", "di", "pa"),
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the corpus tables in `data_dir` and return the sorted rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{Path(data_dir, table)}.parquet'"
            )
        return sort_rows(connection.sql(sql).fetchall())
