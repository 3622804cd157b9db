"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

Totals are additive, so the cost of applying a batch of inserts, deletes and updates scales with the
batch size rather than the corpus size.
"""

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import quote, unquote

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from airshed.llm.frames import sanitize_utf8
from airshed.llm.shipping import prepare_python_tasks, read_vocabulary
from airshed.runtime import create_small_df
from airshed.scratch import unique_name
from airshed.sources.files import StoragePath

DIMENSIONS = ("source", "lang", "tokenizer_version")
# Pre-tokenization pattern that the 50,000-token family of byte-level BPE vocabularies applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_docs bigint, n_tokens bigint"
_LONG_WHITESPACE_PATTERN = re.compile(r"(?<!\s)(\s{100000,})(?!\S)")


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer, defined by the contents of a rank file and a pre-tokenization pattern."""

    name: str
    ranks: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: Path | str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Read a `.tiktoken` file, which holds a base64 token and its rank on each line."""
        return cls(Path(path).stem, read_vocabulary(path), pattern)

    @property
    def version(self) -> str:
        """The tokenizer name plus a hash of the ranks and pattern, which together determine token counts."""
        return f"{self.name}@{hashlib.sha256(self.ranks + self.pattern.encode()).hexdigest()[:12]}"


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add `tokenizer_version` and `n_tokens` (zero for null or empty text). Special tokens count as ordinary text."""
    prepare_python_tasks(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(broadcast_tokenizer.value)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    output_columns = {
        "tokenizer_version": lit(tokenizer.version),
        "n_tokens": token_count(sanitize_utf8(text_column)),
    }
    return docs.withColumns(output_columns)


def to_insert_deltas(doc_counts: DataFrame) -> DataFrame:
    """Return deltas that add documents and their token counts to the totals."""
    return _to_signed_deltas(doc_counts, 1)


def to_delete_deltas(doc_counts: DataFrame) -> DataFrame:
    """Return deltas that subtract documents from the totals. Counts must match those originally inserted."""
    return _to_signed_deltas(doc_counts, -1)


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that update documents' counts, sources or languages from `before` to `after`."""
    return to_delete_deltas(before).union(to_insert_deltas(after))


class TokenLedger:
    """Running token totals stored in a folder. Supports only one writer at a time.

    Each commit writes a new snapshot of the totals, then an empty marker file whose name encodes the sequence
    number, snapshot directory and batch id. A job that fails before writing the marker leaves the totals unchanged.

    A null source or language forms its own group. Duplicate rows are each counted. Groups with zero documents
    and zero tokens are dropped, and deleting rows that were never inserted shows up as a negative total.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = StoragePath(spark, folder)

    def batch_ids(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [batch_id for _, batch_id in self._commits()]

    def totals(self) -> DataFrame:
        """Return the current `n_docs` and `n_tokens` per source, language and tokenizer version."""
        commits = self._commits()
        if not commits:
            return create_small_df(self._spark, [], _TOTALS_SCHEMA)
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            str(self._folder / commits[-1][0])
        )

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply `deltas` unless `batch_id` is already committed, and return whether they were applied.

        The signature matches a streaming `foreachBatch` callback, where it counts every row exactly once.
        """
        committed_ids = self.batch_ids()
        if str(batch_id) in committed_ids:
            return False
        totals = (
            self.totals()
            .unionByName(deltas.select(*DIMENSIONS, "n_docs", "n_tokens"))
            .groupBy(*DIMENSIONS)
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .filter("n_docs <> 0 OR n_tokens <> 0")
        )
        version = unique_name("totals")
        totals.write.parquet(str(self._folder / version))
        (
            self._folder
            / "commits"
            / f"{len(committed_ids):010d}-{version}-{quote(str(batch_id), safe='')}"
        ).touch()
        return True

    def _commits(self) -> list[tuple[str, str]]:
        markers = (name.split("-", 2) for name in (self._folder / "commits").children())
        return [(version, unquote(batch_id)) for _, version, batch_id in markers]


def _to_signed_deltas(doc_counts: DataFrame, sign: int) -> DataFrame:
    return doc_counts.select(
        *(col(name).cast("string") for name in DIMENSIONS),
        lit(sign).cast("bigint").alias("n_docs"),
        (sign * coalesce("n_tokens", lit(0))).cast("bigint").alias("n_tokens"),
    )


class _TokenCounter:
    """Counts tokens with tiktoken within a single Spark task."""

    def __init__(self, tokenizer: Tokenizer):
        lines = map(bytes.split, tokenizer.ranks.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._splitting = self._encoding(tokenizer.pattern)

    def count(self, text: str) -> int:
        try:
            return len(self._splitting.encode_to_numpy(text, disallowed_special=()))
        except ValueError:
            # The regex engine overflows on runs of about a million whitespace characters. Encode each as one pre-token.
            parts = _LONG_WHITESPACE_PATTERN.split(text)
            no_split_encoding = self._encoding(r"(?s).+")
            if len(parts) == 1:
                raise
            return sum(map(self.count, parts[::2])) + sum(
                len(no_split_encoding.encode_ordinary(run)) for run in parts[1::2]
            )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "counter", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
