"""Language identification with one character-level language model per language.

Each text is assigned the language whose model gives the lowest cross-entropy. The text is rejected if that
cross-entropy is unusually high for the language, based on a threshold calibrated on held-out documents.
Training is a single aggregation of n-gram counts; prediction needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    get,
    lit,
    log2,
    nullif,
    pmod,
    struct,
    xxhash64,
)

from airshed.llm.frames import (
    sanitize_utf8,
    let,
    keep_most_frequent,
    resolve_column,
    expand_struct,
)
from airshed.llm.kneser_ney import KneserNeyModel, Lookups, iter_ngrams
from airshed.llm.shipping import prepare_python_tasks
from airshed.scratch import Workspace

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_SAMPLES = 20
# Above roughly this length, topic and style contribute more cross-entropy variance than sampling noise does.
_STABLE_ENTROPY_CHARS = 1000
# Lower bound on the threshold, in interquartile ranges, because small samples cannot estimate the tail.
_MIN_REJECTION_THRESHOLD = 5


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their median cross-entropies (`typical`), and the excess-entropy threshold (`limit`)."""

    models: dict[str, KneserNeyModel]
    typical: dict[str, float] = field(default_factory=dict)
    limit: float = float("inf")


def train_identifier(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    false_rejection_rate: float = 0.001,
    max_ngrams: int = 2_000_000,
) -> LanguageIdentifier:
    """Train a language identifier on all rows that have a label and at least one letter.

    A 10% holdout set is first used to calibrate the rejection threshold, so that at most `false_rejection_rate`
    of the holdout is rejected. The final models are fitted on all texts. To bound the broadcast size, they keep
    only each language's most frequent highest-order n-grams, up to `max_ngrams` in total.

    Duplicate rows are counted each time they occur. With fewer than 20 holdout texts, calibration is skipped
    and only texts without letters will be rejected.
    """
    prepare_python_tasks(docs.sparkSession)
    text = sanitize_utf8(text_column)
    is_holdout = pmod(xxhash64(text), lit(_CALIBRATION_FOLDS)) == 0
    labelled_df = docs.filter(resolve_column(label_column).isNotNull()).select(
        resolve_column(label_column).cast("string").alias("lang"),
        is_holdout.alias("held_back"),
        text.alias("text"),
    )
    counts_df = (
        labelled_df.mapInArrow(
            _count_ngrams, "lang string, held_back boolean, gram bigint, count bigint"
        )
        .groupBy("lang", "gram")
        .agg(
            F.sum("count").alias("count"),
            expr("sum(if(held_back, 0, count))").alias("seen"),
        )
    )
    with Workspace(docs.sparkSession) as workspace:
        ngram_counts = keep_most_frequent(
            workspace.keep(counts_df), max_ngrams, "lang"
        ).toArrow()
    uncalibrated = LanguageIdentifier(_fit_models(ngram_counts, "seen"))
    calibrated = _calibrate(
        uncalibrated, labelled_df.filter("held_back"), false_rejection_rate
    )
    return replace(calibrated, models=_fit_models(ngram_counts, "count"))


def identify_language(
    docs: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score`, `cross_entropy` and `rejected` columns, based only on each row's text.

    `score`, from 0 to 1, is the confidence in `lang_pred` among the trained languages, and `cross_entropy` is in
    bits per character. `rejected` flags texts that are probably in none of those languages. Ties are broken by
    language name in ascending order.

    Null texts and texts without letters are labelled "und" with score 0 and are rejected. If the identifier has
    no models, all other texts are also labelled "und" but are not rejected.
    """
    return expand_struct(
        docs, _predict_language(docs.sparkSession, identifier, text_column)
    )


def drop_rejected(
    docs: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Filter out the rows of `docs` that `identify_language` rejects, leaving the others unchanged."""
    return docs.filter(
        ~_predict_language(docs.sparkSession, identifier, text_column).rejected
    )


def _predict_language(
    spark: SparkSession, identifier: LanguageIdentifier, text_column: str
) -> Column:
    languages = lit([*identifier.models]).cast("array<string>")
    median_entropies = lit(
        [identifier.typical.get(lang) for lang in identifier.models]
    ).cast("array<double>")

    def build_prediction(best: Column) -> Column:
        excess = (
            best.bits - get(median_entropies, best.language)
        ) / _cross_entropy_spread(nullif(best.chars, lit(0)))
        return struct(
            coalesce(get(languages, best.language), lit(UNDETERMINED)).alias(
                "lang_pred"
            ),
            coalesce(best.posterior, lit(0.0)).alias("score"),
            best.bits.alias("cross_entropy"),
            coalesce(excess > identifier.limit, best.chars == 0).alias("rejected"),
        )

    return let(
        _best_language(spark, identifier, sanitize_utf8(text_column)), build_prediction
    )


def _cross_entropy_spread(num_chars):
    """Return the relative spread of cross-entropy for a given text length. Accepts a column or an array."""
    return (1 / num_chars + 1 / _STABLE_ENTROPY_CHARS) ** 0.5


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = pa.table(
            {
                "lang": batch["lang"],
                "held_back": batch["held_back"],
                "row": np.arange(len(batch)),
            }
        )
        for group in (
            labels.group_by(["lang", "held_back"], use_threads=False)
            .aggregate([("row", "list")])
            .to_pylist()
        ):
            texts = batch["text"].take(group["row_list"])
            chunk_counts = [
                pc.value_counts(ngrams.view(np.int64))
                for ngrams, _, _ in iter_ngrams(texts)
            ]
            if chunk_counts:
                counts = pa.Table.from_struct_array(pa.concat_arrays(chunk_counts))
                for totals in (
                    counts.group_by("values", use_threads=False)
                    .aggregate([("counts", "sum")])
                    .to_batches()
                ):
                    key_columns = {
                        name: pa.repeat(group[name], len(totals))
                        for name in ("lang", "held_back")
                    }
                    yield pa.record_batch(
                        {
                            **key_columns,
                            "gram": totals["values"],
                            "count": totals["counts_sum"],
                        }
                    )


def _fit_models(ngram_counts: pa.Table, count_column: str) -> dict[str, KneserNeyModel]:
    models = {}
    for lang in sorted(ngram_counts["lang"].unique().to_pylist()):
        lang_counts = ngram_counts.filter(pc.field("lang") == lang)
        models[lang] = KneserNeyModel(
            lang_counts["gram"].to_numpy().view(np.uint64),
            lang_counts[count_column].to_numpy(),
        )
    return models


def _best_language(
    spark: SparkSession, identifier: LanguageIdentifier, text: Column
) -> Column:
    """Return a struct of the number of `chars` scored, the best `language` index, and its `bits` and `posterior`."""
    models = spark.sparkContext.broadcast([*identifier.models.values()])

    @arrow_udf("chars bigint, language int, bits double, posterior double")
    def best_language(texts: pa.Array) -> pa.Array:
        num_chars, total_bits = _score_texts(texts, models.value)
        safe_num_chars = np.maximum(num_chars, 1)
        entropies = total_bits / safe_num_chars
        null_mask = (num_chars == 0) | (not models.value)
        # Characters are not independent, so normalize each cross-entropy margin by its expected spread.
        odds = np.exp2(
            (entropies.min(axis=0) - entropies) / _cross_entropy_spread(safe_num_chars)
        )
        best = (
            entropies.argmin(axis=0).astype(np.int32),
            entropies.min(axis=0),
            1 / odds.sum(axis=0),
        )
        columns = [
            pa.array(num_chars),
            *(pa.array(values, mask=null_mask) for values in best),
        ]
        return pa.StructArray.from_arrays(
            columns, ["chars", "language", "bits", "posterior"]
        )

    return best_language(text)


def _score_texts(
    texts: pa.Array, models: list[KneserNeyModel]
) -> tuple[np.ndarray, np.ndarray]:
    num_chars = np.zeros(len(texts), np.int64)
    total_bits = np.zeros((max(1, len(models)), len(texts)))
    for ngrams, starts, row_indices in iter_ngrams(texts):
        encoded = pc.dictionary_encode(ngrams)
        lookups = Lookups(encoded.dictionary.to_numpy())
        ngram_idx = encoded.indices.to_numpy().astype(np.intp)
        np.add.at(num_chars, row_indices, np.diff(starts, append=len(ngrams)))
        for model_bits, model in zip(total_bits, models):
            np.add.at(
                model_bits,
                row_indices,
                np.add.reduceat(model.surprisal(lookups).take(ngram_idx), starts),
            )
    return num_chars, total_bits


def _calibrate(
    identifier: LanguageIdentifier, holdout_df: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Estimate median cross-entropies and the rejection threshold from a histogram of correctly classified texts."""
    languages = [*identifier.models]
    best = _best_language(holdout_df.sparkSession, identifier, col("text"))
    bins = F.round(col("best.bits"), 2).alias("bits"), F.round(
        2 * log2("best.chars")
    ).alias("half_octaves")
    histogram = (
        holdout_df.select("lang", best.alias("best"))
        .groupBy("lang", "best.language", *bins)
        .count()
        .collect()
    )
    correct_bins = [
        row
        for row in histogram
        if row.language is not None and languages[row.language] == row.lang
    ]
    if sum(row["count"] for row in correct_bins) < _MIN_CALIBRATION_SAMPLES:
        return identifier

    labels, _, bits, length_bins, counts = map(np.array, zip(*correct_bins))
    medians = {
        lang: float(
            _weighted_quantile(bits[labels == lang], counts[labels == lang], 0.5)
        )
        for lang in set(labels.tolist())
    }
    excess = (
        bits - [medians[lang] for lang in labels.tolist()]
    ) / _cross_entropy_spread(2 ** (length_bins / 2))
    q1, q3, tail_quantile = _weighted_quantile(
        excess, counts, [0.25, 0.75, 1 - false_rejection_rate]
    )
    # Add one bin width so that texts in the last bin stay within the threshold regardless of rounding.
    threshold = (
        max(tail_quantile, _MIN_REJECTION_THRESHOLD * (q3 - q1))
        + 0.01 * _STABLE_ENTROPY_CHARS**0.5
    )
    return replace(identifier, typical=medians, limit=float(threshold))


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantiles: float | list[float]
) -> np.ndarray:
    return np.quantile(values, quantiles, weights=weights, method="inverted_cdf")
