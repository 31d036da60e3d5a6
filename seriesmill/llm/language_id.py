"""Identify a text's language by the lowest cross-entropy under character n-gram models, or reject the text."""

import math
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    map_from_arrays,
    percentile,
    try_element_at,
    when,
)

from seriesmill.llm.batches import sanitise_text
from seriesmill.llm.frames import in_fold, checkpoint, checkpoint_result
from seriesmill.llm.kneser_ney import (
    NgramModel,
    as_models,
    count_ngrams,
    compute_cross_entropies,
    estimate,
    keys_of,
)
from seriesmill.llm.model_table import ModelTable
from seriesmill.scratch import scratch_scope, staged

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 20
_INVERSE_TEMPERATURE_GRID = (0.125, 0.25, 0.5, 1.0, 2.0, 4.0)
_SCORE_SCHEMA = "struct<lang: string, bits: double, handicaps: array<double>>"


def _confidence(margins: Column, inverse_temperature: float) -> Column:
    return 1 / aggregate(
        margins, lit(0.0), lambda acc, margin: acc + exp(-inverse_temperature * margin)
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language models with a softmax inverse temperature (`sharpness`) and rejection thresholds (`max_bits`)."""

    models: ModelTable[list[NgramModel]]
    languages: list[str]
    order: int
    sharpness: float = 1.0
    max_bits: dict[str, float] = field(default_factory=dict)

    def _with_fit(self, docs: DataFrame) -> DataFrame:
        """Add a `fit` struct with the best `lang`, its `bits` per character and each language's margin to the best.

        The struct is null if the text has no letters or there are no models. Margins (`handicaps`) are in bits
        per character, multiplied by the square root of the text length because their noise shrinks at that rate.
        """
        languages = np.array(self.languages or [UNDETERMINED])
        order = self.order

        def score_batch(models: list[NgramModel], texts: pa.Array) -> pa.Array:
            bits, n_symbols = compute_cross_entropies(models, order, texts)
            if not models:
                bits = np.zeros((len(texts), 1))
                n_symbols = np.zeros(len(texts))
            min_bits = bits.min(axis=1)
            margins = (bits - min_bits[:, None]) * np.sqrt(n_symbols)[:, None]
            fields = [
                languages[bits.argmin(axis=1)],
                min_bits,
                pa.array(list(margins), pa.list_(pa.float64())),
            ]
            return pa.StructArray.from_arrays(
                fields, ["lang", "bits", "handicaps"], mask=pa.array(n_symbols == 0)
            )

        return self.models.with_column(docs, "fit", "text", score_batch, _SCORE_SCHEMA)

    def calibration(
        self, holdout: DataFrame, false_rejections: float
    ) -> tuple[float, dict[str, float]]:
        """Return the inverse temperature with the lowest log loss and `max_bits`, fitted on held-out labelled texts.

        A language with too few held-out texts falls back to the highest threshold of the others, if any.
        """
        predictions = self._with_fit(holdout).select(col("lang").alias("label"), "fit")
        predictions = (
            checkpoint(predictions)
            .filter(col("fit").isNotNull())
            .select("label", "fit.*")
        )
        is_correct = col("label") == col("lang")

        def log_loss(inverse_temperature: float) -> Column:
            confidence = _confidence(col("handicaps"), inverse_temperature)
            return F.round(
                F.sum(
                    -log(when(is_correct, confidence).otherwise(1 - confidence) + 1e-6)
                ),
                3,
            )

        losses = predictions.agg(*map(log_loss, _INVERSE_TEMPERATURE_GRID)).first()
        # Round first so that the exact percentile only has to buffer on the order of a thousand distinct values.
        threshold = percentile(ceil(col("bits") * 100) / 100, 1 - false_rejections)
        thresholds = (
            predictions.filter(is_correct)
            .groupBy("lang")
            .agg(threshold, count("*").alias("n"))
        )
        thresholds = {
            lang: bits
            for lang, bits, _ in thresholds.filter(
                col("n") >= _MIN_CALIBRATION_TEXTS
            ).collect()
        }
        return (
            self.sharpness
            if None in losses
            else min(zip(losses, _INVERSE_TEMPERATURE_GRID))[1]
        ), thresholds

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, predicted language `lang_pred`, probability `score`, `bits` and `rejected`.

        A text is rejected if its `bits` per character exceed the predicted language's threshold, as happens for
        unknown languages. Null and empty texts and those without letters are rejected as 'und' with score 0, as
        is every text if no models were trained. Ties go to the first language in alphabetical order. Long texts
        are scored in full, in chunks. Duplicate rows and null ids are preserved, empty input returns no rows,
        and other columns are ignored. No shuffle is needed when the models are broadcast.
        """
        predictions = self._with_fit(docs.select("doc_id", "text"))
        thresholds = map_from_arrays(
            lit([UNDETERMINED, *self.max_bits]), lit([0.0, *self.max_bits.values()])
        )
        threshold = coalesce(
            try_element_at(thresholds, "fit.lang"),
            lit(max(self.max_bits.values(), default=math.inf)),
        )
        return predictions.select(
            "doc_id",
            coalesce("fit.lang", lit(UNDETERMINED)).alias("lang_pred"),
            coalesce(_confidence(col("fit.handicaps"), self.sharpness), lit(0.0)).alias(
                "score"
            ),
            "fit.bits",
            coalesce(col("fit.bits") > threshold, lit(True)).alias("rejected"),
        )


def _build_uncalibrated_identifier(
    counts: DataFrame, order: int, max_broadcast_rows: int
) -> LanguageIdentifier:
    model_rows = checkpoint_result(counts.sparkSession, lambda: estimate(counts, order))
    languages = sorted(
        row.lang for row in model_rows.filter(col("key") == "").select("lang").collect()
    )
    build_models = partial(as_models, languages=languages, order=order)
    models = ModelTable(
        model_rows, partial(keys_of, order=order), build_models, max_broadcast_rows
    )
    return LanguageIdentifier(models, languages, order)


def fit_language_identifier(
    labelled_docs: DataFrame,
    order: int = 4,
    false_rejections: float = 0.01,
    max_broadcast_rows: int = 4_000_000,
) -> LanguageIdentifier:
    """Train on the full `text` of every row whose `lang` is neither null nor 'und', including duplicate rows.

    N-grams are pre-aggregated in each task and only the counts are shuffled, so a dominant language does not
    cause skew. No n-grams or contexts are pruned. Models with up to `max_broadcast_rows` entries, at 16 bytes
    each, are broadcast; larger ones are joined to the texts. For calibration, models are first trained with a
    tenth of the texts held out. `false_rejections` is the allowed false rejection rate on that holdout set.
    """
    if order < 2:
        raise ValueError("order must be at least 2.")
    texts = labelled_docs.filter(col("lang") != UNDETERMINED).select(
        "lang", sanitise_text().alias("text")
    )
    texts = texts.withColumn("calibrates", in_fold(col("text"), _CALIBRATION_FOLDS))
    with staged(count_ngrams(texts, order)) as counts:
        with scratch_scope():
            uncalibrated = _build_uncalibrated_identifier(
                counts.filter(~col("calibrates")), order, max_broadcast_rows
            )
            inverse_temperature, max_bits = uncalibrated.calibration(
                texts.filter("calibrates"), false_rejections
            )
        return replace(
            _build_uncalibrated_identifier(counts, order, max_broadcast_rows),
            sharpness=inverse_temperature,
            max_bits=max_bits,
        )
