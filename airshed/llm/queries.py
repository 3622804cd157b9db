"""Predefined corpus queries, each applying one operator to a full table in the input directory.

Queries that can be expressed in SQL are followed by a constant holding the equivalent DuckDB query, which reads
views named after the tables. The tests compare the two results.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from airshed.llm import piece_codec
from airshed.llm.decontamination import find_contamination
from airshed.llm.frames import text_or_empty
from airshed.llm.language_id import identify_language, train_identifier
from airshed.llm.line_dedup import dedup_lines
from airshed.llm.piece_model import PieceModel
from airshed.llm.pseudonyms import pseudonymize
from airshed.llm.shipping import vocabulary_path
from airshed.llm.simhash import find_near_duplicate_groups
from airshed.llm.substring_dedup import remove_duplicate_substrings
from airshed.llm.tables import read_corpus_table

PIECE_MODEL_FILE = "piece_bpe_32k.model"
# Lets the query run reproducibly without configuration. This secret is public and provides no protection.
DEMO_SECRET = "airshed demonstration"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings and hash the remaining bytes."""
    n_bytes = octet_length(text_or_empty("text")).cast("bigint")
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, shingle_words=5, threshold=0.8)


CONTAINED_ITEMS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id,
        unnest(list_transform(range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')))
            AS shingle
    FROM worded WHERE len(words) > 0
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
)
SELECT d.id AS doc_id, i.id AS item_id, count(*) / any_value(i.size) AS containment
FROM shingles d JOIN items i USING (shingle)
WHERE NOT d.is_item
GROUP BY d.id, i.id
HAVING containment >= 0.8
"""


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using AIRSHED_PSEUDONYM_SECRET as the secret if it is set."""
    secret = os.environ.get("AIRSHED_PSEUDONYM_SECRET", DEMO_SECRET)
    pseudonymized = pseudonymize(
        read_corpus_table(spark, data_dir, "documents"), secret
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        size("replaced").cast("bigint").alias("n_replaced"),
        "replaced",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of lines in earlier documents and hash the remaining text."""
    deduped = dedup_lines(read_corpus_table(spark, data_dir, "documents"), min_chars=10)
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


KEPT_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM numbered
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language after training on two thirds of the corpus; `held_out` marks the test split."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    predictions = identify_language(
        docs, train_identifier(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 2."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def sentencepiece(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return tokenize_documents(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize `docs` with the 32,000-piece vocabulary, replacing the text with `ids`, `n_tokens` and `round_trip`."""
    model = PieceModel.load(vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir))
    encoded = piece_codec.encode(
        docs.withColumn("text_sha256", sha2("text", 256)), model, with_decoded=True
    )
    output_columns = {
        "n_tokens": coalesce(array_size("ids"), lit(0)).cast("bigint"),
        "round_trip": sha2("text", 256).eqNullSafe(col("text_sha256")),
    }
    return encoded.withColumns(output_columns).drop("text")
