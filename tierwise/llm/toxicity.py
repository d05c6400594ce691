"""Toxic span detection and document toxicity scoring with a conditional random field (CRF)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as sf

from tierwise.llm.crf import FEATURE_BITS, SequenceBatch, Crf
from tierwise.llm.sampling import sample_texts, text_summary
from tierwise.llm.words import Words, letters_and_digits
from tierwise.llm.workers import make_text_udf

THRESHOLD = 0.3

# Prefix lengths used as features alongside the full word, so the model generalises to unseen inflections.
_STEM_LENGTHS = (3, 4, 5, 6, 7)

# Minimum lift (toxic vs. clean frequency) and log-likelihood ratio for a feature to count as a toxicity cue.
_CUE_LIFT, _CUE_STRENGTH = 20, 7
# Per-text cap on a feature's count, and the minimum strength of a cue relative to the text's strongest cue.
_MAX_COUNT, _CUE_SHARE = 3, 0.1

# Added to the word count when computing toxic word density, to avoid extreme values for very short texts.
_PADDING_WORDS = 100

_PENALTY, _ITERATIONS = 1.0, 30
_PREDICTION_SCHEMA = (
    "score double, spans array<struct<start: int, end: int, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level toxicity tagger with a logistic calibration curve that produces document scores.

    The curve has three slopes: for the most likely toxic word, the remaining words, and toxic word density. This lets
    the training labels determine whether a single ambiguous word is enough to flag a long document.
    """

    tagger: Crf
    intercept: float
    slopes: tuple[float, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_chars: int = 2_000_000
    ) -> ToxicityModel:
        """Fit on a sample of whole documents, up to ``sample_chars`` characters per class.

        ``labels`` has columns doc_id and toxic (1 or 0). Rows with nulls are ignored, and a document is toxic if any
        of its labels is 1. Word labels are derived by weak supervision: a word in a toxic document is positive if it
        rarely occurs in clean ones. If either class is missing, no word is positive and every score is 0.
        """
        doc_labels = labels.groupBy("doc_id").agg((sf.max("toxic") > 0).alias("label"))
        labelled = docs.select("doc_id", *text_summary()).join(doc_labels, "doc_id")
        sample = sample_texts(docs, labelled, sample_chars, max_labels=2)
        words = Words(
            [text for texts in sample.values() for text in texts], letters_and_digits
        )
        toxic = np.array(
            [label for label, texts in sample.items() for _ in texts], bool
        )
        batch = _extract_word_features(words)
        tagger = Crf.fit(
            batch, _label_words(batch, words.owners(), toxic), _PENALTY, _ITERATIONS
        )
        intercept, *slopes = _fit_calibration_curve(
            _pool_marginals(words, tagger.marginals(batch)), toxic
        ).tolist()
        return cls(tagger, intercept, tuple(slopes))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, a score in [0, 1] and the toxic spans for each document. Text with no words scores 0.

        A span is a run of consecutive words, each with a toxicity probability above 0.5. It holds start (inclusive)
        and end (exclusive) code point offsets, and the maximum probability among its words.
        """
        return docs.select("doc_id", self._verdict().alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter ``docs`` to rows scoring below ``threshold``, preserving all columns."""
        return docs.filter(self._verdict()["score"] < threshold)

    def _verdict(self) -> Column:
        return make_text_udf(self._judge, _PREDICTION_SCHEMA)("text")

    def _judge(self, texts: list[str]) -> list[tuple[float, list]]:
        words = Words(texts, letters_and_digits)
        batch = _extract_word_features(words)
        marginals = self.tagger.marginals(batch)
        # The sample's class balance does not reflect the corpus, so rescale to give a score of 0 with no evidence.
        floor = _sigmoid(self.intercept)
        scores = (
            _sigmoid(self.intercept + _pool_marginals(words, marginals) @ self.slopes)
            - floor
        ) / (1 - floor)
        return list(
            zip(
                scores.clip(0, 1).tolist(),
                _extract_spans(words, batch.first, marginals),
                strict=True,
            )
        )


def _extract_word_features(words: Words) -> SequenceBatch:
    hashes = (words.hashes(length) for length in (None, *_STEM_LENGTHS))
    features = np.stack(
        [(value >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for value in hashes]
    )
    return SequenceBatch(features, np.diff(words.owners(), prepend=-1) != 0)


def _label_words(
    batch: SequenceBatch, text_ids: np.ndarray, toxic: np.ndarray
) -> np.ndarray:
    """Derive weak labels: flag words in toxic texts whose cue strength meets the absolute and relative thresholds."""
    in_toxic_text = toxic[text_ids]
    if in_toxic_text.all() or not in_toxic_text.any():
        return np.zeros(len(text_ids), bool)
    strengths = np.max(
        [
            _compute_log_likelihood_ratios(template, text_ids, toxic)
            for template in batch.features
        ],
        axis=0,
    )
    max_strengths = np.zeros(len(toxic))
    np.maximum.at(max_strengths, text_ids, strengths)
    return in_toxic_text & (
        strengths >= np.maximum(_CUE_STRENGTH, _CUE_SHARE * max_strengths[text_ids])
    )


def _compute_log_likelihood_ratios(
    features: np.ndarray, text_ids: np.ndarray, toxic: np.ndarray
) -> np.ndarray:
    """Return the toxic vs. clean log-likelihood ratio of each word's feature, or 0 if its lift is too low."""
    _, feature_ids = np.unique(features, return_inverse=True)
    pairs, counts = np.unique(feature_ids * len(toxic) + text_ids, return_counts=True)
    (feature, text), counts = np.divmod(pairs, len(toxic)), np.minimum(
        counts, _MAX_COUNT
    )
    n_toxic = np.bincount(feature, counts * toxic[text])
    n_clean = np.bincount(feature, counts * ~toxic[text])
    toxic_rate = n_toxic / (n_toxic + n_clean)
    base_rate = n_toxic.sum() / counts.sum()
    tiny = np.finfo(float).tiny
    llr = n_toxic * np.log((toxic_rate + tiny) / base_rate) + n_clean * np.log(
        (1 - toxic_rate + tiny) / (1 - base_rate)
    )
    return np.where(
        n_toxic / base_rate >= _CUE_LIFT * n_clean / (1 - base_rate), llr, 0
    )[feature_ids]


def _pool_marginals(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Pool word marginals into one row per text: the maximum, the L2 norm of the rest, and a length-normalised L2 norm.

    Unlike a sum, the L2 norm barely increases as non-toxic words are added.
    """
    text_ids = words.owners()
    max_marginals = np.zeros(len(words.counts))
    np.maximum.at(max_marginals, text_ids, marginals)
    sum_squares = np.bincount(text_ids, marginals**2, len(words.counts))
    density = sum_squares * _PADDING_WORDS / (words.counts + _PADDING_WORDS)
    return np.column_stack(
        [
            max_marginals,
            np.sqrt((sum_squares - max_marginals**2).clip(0)),
            np.sqrt(density),
        ]
    )


def _fit_calibration_curve(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit the intercept and slopes, dropping features with a negative slope so toxic words never lower a score."""
    design_matrix = np.column_stack([np.ones(len(toxic)), features])
    if len(set(toxic)) < 2:
        return np.zeros(design_matrix.shape[1])
    while (weights := _fit_logistic_regression(design_matrix, toxic))[1:].min() < 0:
        design_matrix[:, 1 + weights[1:].argmin()] = 0
    return weights


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_ITERATIONS):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + l2_penalty * weights
        )
    return weights


def _extract_spans(
    words: Words, is_first: np.ndarray, marginals: np.ndarray
) -> list[list[tuple[int, int, float]]]:
    tagged = marginals > 0.5
    continues = tagged & np.roll(tagged, 1) & ~is_first
    span_starts = np.flatnonzero(tagged & ~continues)
    span_ends = np.flatnonzero(tagged & ~np.roll(continues, -1))
    (start_offsets, end_offsets), text_ids = words.offsets(), words.owners()
    spans = [[] for _ in words.counts]
    for first, last in zip(span_starts, span_ends, strict=True):
        spans[text_ids[first]].append(
            (start_offsets[first], end_offsets[last], marginals[first : last + 1].max())
        )
    return spans


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
