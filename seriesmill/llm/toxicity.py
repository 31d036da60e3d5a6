"""Detect toxic passages as text segments whose token log-odds sum to a significantly high score.

A token's score compares its probability in toxic and clean texts. Non-toxic tokens score slightly below
zero, so a passage ends where toxic tokens become sparse. By the extreme-value theory of Karlin and Altschul
(1990), a clean text of n tokens is expected to have K n exp(-S) segments scoring at least S. A text's evidence
is the sum of its segments' scores in excess of the chance level, which corrects for text length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    log,
    log1p,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from seriesmill.llm import batches
from seriesmill.llm.frames import in_fold, checkpoint
from seriesmill.llm.model_table import ModelTable
from seriesmill.llm.segments import find_maximal_segments
from seriesmill.scratch import scratch_scope, staged

# Sorted feature hashes and their log-odds.
Scores = tuple[np.ndarray, np.ndarray]

# A token without its own score falls back to the score of its prefix, which covers inflected forms.
_STEM_LENGTH = 5
_CALIBRATION_FOLDS = 4
_COUNT_COLUMNS = ("clean", "toxic", "toxic_texts")
# Default intercept and slope of the logistic curve that maps log(1 + evidence) to a probability.
_DEFAULT_CALIBRATION = (-3.0, 2.5)
_PASSAGE_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "log_odds": pa.float64(),
    "p_value": pa.float64(),
}
_FINDING_SCHEMA = "struct<evidence double, passages array<struct<start long, end long, log_odds double, p_value double>>>"


def _hash_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and stem hashes. The lowest bit is 0 for words and 1 for stems."""
    stems = pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH).dictionary_encode()
    stem_hashes = batches.hash_strings(stems.dictionary)[stems.indices.to_numpy()]
    return (batches.hash_strings(vocabulary) << 1).view(np.int64), (
        stem_hashes | 1
    ).view(np.int64)


def _feature_keys(texts: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate(
            _hash_features(
                batches.split_words(batches.normalise_texts(texts)).vocabulary
            )
        )
    )


def _sorted_scores(rows: pa.Table) -> Scores:
    rows = rows.sort_by("key")
    return rows["key"].to_numpy(), rows["log_odds"].to_numpy()


def _count_batch_features(
    texts: pa.Array, labels: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the features of labelled texts and their `_COUNT_COLUMNS` counts, first for words and then for stems."""
    words = batches.split_words(batches.normalise_texts(texts))
    text_indices, codes = batches.distinct_per_text(words.owners, words.codes)
    is_toxic = labels[text_indices] == 1
    for hashes in _hash_features(words.vocabulary):
        features, word_to_feature = np.unique(hashes, return_inverse=True)
        feature_indices = word_to_feature[codes]
        _, distinct_toxic_indices = batches.distinct_per_text(
            text_indices[is_toxic], feature_indices[is_toxic]
        )
        occurrences = (
            feature_indices[~is_toxic],
            feature_indices[is_toxic],
            distinct_toxic_indices,
        )
        yield features, *(
            np.bincount(indices, minlength=len(features)) for indices in occurrences
        )


def _count_features(examples: DataFrame) -> DataFrame:
    """Count `clean` and `toxic` occurrences and `toxic_texts` per `feature`, separately for the calibration fold.

    Within a text, a word counts once regardless of repetition, and a stem counts once per distinct word. This
    lets the model learn related insults from a few texts even when each individual variant is rare.
    """

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for is_holdout in (False, True):
                fold = batch.filter(pc.equal(batch["calibrates"], is_holdout))
                labels = fold["toxic"].to_numpy()
                for texts in batches.pieces(fold["text"]):
                    for features, *counts in _count_batch_features(texts, labels):
                        yield pa.record_batch(
                            [np.full(len(features), is_holdout), features, *counts],
                            schema.names,
                        )
                    labels = labels[len(texts) :]

    schema = StructType.fromDDL(
        f"calibrates boolean, feature long, {', '.join(f'{name} long' for name in _COUNT_COLUMNS)}"
    )
    return _sum_feature_counts(
        examples.mapInArrow(count_partition, schema), "calibrates"
    )


def _sum_feature_counts(counts: DataFrame, *group_columns: str) -> DataFrame:
    return counts.groupBy("feature", *group_columns).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted features with their log-odds, the default `harmless` score for other tokens, and the calibration `curve`."""

    log_odds: ModelTable[Scores]
    harmless: float
    curve: tuple[float, float] = _DEFAULT_CALIBRATION

    def _with_finding(
        self, docs: DataFrame, text_column: str = "text", max_p_value: float = 0.0
    ) -> DataFrame:
        default_score = self.harmless

        def score_text(scores: np.ndarray, normalised_text: pa.StringScalar) -> dict:
            # With log-odds scores, the extreme-value distribution has scale 1 and K is the penalty per non-toxic token.
            threshold = math.log(max(1.0, -default_score * len(scores)))
            segments = [
                segment
                for segment in find_maximal_segments(scores)
                if segment[2] > threshold
            ]
            candidates = [
                (*segment, -math.expm1(-math.exp(threshold - segment[2])))
                for segment in segments
            ]
            if passages := [
                passage for passage in candidates if passage[3] < max_p_value
            ]:
                in_token = np.frombuffer(
                    normalised_text.as_py().encode("utf-32-le"), "<u4"
                ) != ord(" ")
                starts, ends = (
                    np.flatnonzero(np.diff(in_token, prepend=False, append=False))
                    .reshape(-1, 2)
                    .T
                )
                passages = [
                    (starts[first], ends[stop - 1], *stats)
                    for first, stop, *stats in passages
                ]
            return {
                "evidence": sum(score - threshold for *_, score in segments),
                "passages": passages,
            }

        def score_batch(log_odds: Scores, texts: pa.Array) -> pa.Array:
            normalised_texts = batches.normalise_texts(texts)
            words = batches.split_words(normalised_texts)
            word_scores, stem_scores = (
                batches.lookup_sorted(*log_odds, keys, default_score)
                for keys in _hash_features(words.vocabulary)
            )
            scores = np.where(word_scores > 0, word_scores, stem_scores)[words.codes]
            findings = [{"evidence": 0.0, "passages": []}] * len(texts)
            for i in np.unique(words.owners[scores > 0]).tolist():
                findings[i] = score_text(
                    scores[words.offsets[i] : words.offsets[i + 1]], normalised_texts[i]
                )
            return pa.array(
                findings,
                pa.struct(
                    {
                        "evidence": pa.float64(),
                        "passages": pa.list_(pa.struct(_PASSAGE_FIELDS)),
                    }
                ),
            )

        return self.log_odds.with_column(
            docs, "finding", text_column, score_batch, _FINDING_SCHEMA
        )

    def _probability(self, evidence: Column) -> Column:
        return 1 / (1 + exp(-self.curve[0] - self.curve[1] * log1p(evidence)))

    def fitted_curve(self, holdout_df: DataFrame) -> tuple[float, float]:
        """Fit a logistic regression of `toxic` on the evidence of held-out texts, aggregated into a few hundred bins.

        A weak prior regularises the fit towards the default when the sample is small or perfectly separable.
        """
        level = F.round(log1p("finding.evidence"), 1).alias("level")
        bins = (
            self._with_finding(holdout_df)
            .select(level, "toxic")
            .groupBy("level")
            .agg(F.sum("toxic"), count("*"))
        )
        levels, n_toxic, n_texts = (
            np.array(sorted(bins.collect()), float).reshape(-1, 3).T
        )
        design = np.column_stack([np.ones_like(levels), levels])
        prior = np.array(_DEFAULT_CALIBRATION)
        # The curvature of the logistic loss is at most 1/4, so steps based on this bound never overshoot.
        step = np.linalg.inv(design.T * n_texts @ design / 4 + np.eye(2))
        coefficients = prior.copy()
        for _ in range(10_000):
            expected = n_texts * (1 + np.tanh(design @ coefficients / 2)) / 2
            coefficients += step @ (
                design.T @ (n_toxic - expected) + prior - coefficients
            )
        return float(coefficients[0]), max(0.0, float(coefficients[1]))

    def score(self, docs: DataFrame, max_p_value: float = 0.05) -> DataFrame:
        """Return each row's `doc_id`, toxicity probability (`score`) and significant `passages`.

        A passage has a `start` and an exclusive `end` in code points, its `log_odds`, and the `p_value` of such
        a segment in a clean text of the same length. Score ties are resolved in favour of the shortest segment.
        Null and empty texts get the zero-evidence score, and long texts are not truncated.
        Duplicate rows and null ids are preserved, empty input gives empty output, and other columns are
        ignored. No shuffle is needed when the scores are broadcast.
        """
        scored_df = self._with_finding(
            docs.select("doc_id", "text"), max_p_value=max_p_value
        )
        return scored_df.select(
            "doc_id",
            self._probability(col("finding.evidence")).alias("score"),
            "finding.passages",
        )

    def drop_toxic(self, docs: DataFrame, max_score: float = 0.5) -> DataFrame:
        """Return the rows that score below `max_score`, preserving all columns."""
        scored_df = self._with_finding(
            docs.select(struct("*").alias("row")), "row.text"
        )
        return scored_df.filter(
            self._probability(col("finding.evidence")) < max_score
        ).select("row.*")


def _estimate_model(
    counts: DataFrame, prior: float, max_broadcast_rows: int
) -> ToxicityModel:
    """Score the features significantly overrepresented in toxic texts, correcting for multiple testing.

    The Dirichlet prior adds `prior` pseudocounts to each feature, split in proportion to the class totals.
    """
    toxic = col("toxic")
    clean = col("clean")
    is_word = col("feature") % 2 == 0
    is_recurring = col("toxic_texts") > 1
    totals = counts.agg(
        F.sum(when(is_word, toxic)), F.sum(when(is_word, clean)), count_if(is_recurring)
    ).first()
    n_toxic, n_clean, n_tested = ((total or 0) + 1 for total in totals)
    toxic_share = n_toxic / (n_toxic + n_clean)

    def log_likelihood_term(observed: Column, expected_share: float) -> Column:
        return when(
            observed > 0, observed * log(observed / ((toxic + clean) * expected_share))
        ).otherwise(0)

    log_odds = (
        log(toxic / toxic_share + prior) - log(clean / (1 - toxic_share) + prior)
    ).alias("log_odds")
    is_significant = log_likelihood_term(toxic, toxic_share) + log_likelihood_term(
        clean, 1 - toxic_share
    ) > math.log(n_tested)
    selected_features = counts.filter(is_significant & (log_odds > 2) & is_recurring)
    n_selected_occurrences = (
        selected_features.filter(is_word).agg(F.sum(toxic)).first()[0] or 1
    )
    scores_df = checkpoint(
        selected_features.select(col("feature").alias("key"), log_odds)
    )
    default_score = math.log1p(-n_selected_occurrences / (n_toxic + 1))
    return ToxicityModel(
        ModelTable(scores_df, _feature_keys, _sorted_scores, max_broadcast_rows),
        default_score,
    )


def _sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    """Deduplicate labels by id and downsample by id hash to at most `max_examples` rows."""
    labels_by_doc = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    sampled_labels = checkpoint(
        labels_by_doc.agg(F.max("toxic").cast("long").alias("toxic"))
    )
    fraction = 1.0
    while (n_labels := sampled_labels.count()) > max_examples:
        fraction *= 0.99 * max_examples / n_labels
        sampled_labels = sampled_labels.filter(
            shiftrightunsigned(xxhash64("doc_id"), 1) < fraction * 2**63
        )
    return sampled_labels


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float = 1.0,
    max_examples: int = 5_000_000,
    max_broadcast_rows: int = 5_000_000,
) -> ToxicityModel:
    """Fit a model on the full texts of up to `max_examples` ids labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Null labels and ids are skipped, and conflicting labels resolve to toxic. Documents are not deduplicated.
    Without toxic examples, no token is scored as toxic. The calibration curve is fitted on a held-out quarter
    of the texts using scores trained on the rest; the final scores are trained on all texts.

    `max_examples` keeps the labels small enough to broadcast, which avoids shuffling the texts. Up to
    `max_broadcast_rows` scores (16 bytes each) are also broadcast; larger score tables are joined to the texts.
    """
    examples = docs.select("doc_id", "text").join(
        broadcast(_sample_labels(labels, max_examples)), "doc_id"
    )
    is_holdout = in_fold(col("text"), _CALIBRATION_FOLDS).alias("calibrates")
    examples = examples.select(
        batches.sanitise_text().alias("text"), "toxic", is_holdout
    )
    with staged(_count_features(examples)) as counts:
        with scratch_scope():
            initial_model = _estimate_model(
                counts.filter(~col("calibrates")), prior, max_broadcast_rows
            )
            curve = initial_model.fitted_curve(examples.filter("calibrates"))
        return replace(
            _estimate_model(_sum_feature_counts(counts), prior, max_broadcast_rows),
            curve=curve,
        )
