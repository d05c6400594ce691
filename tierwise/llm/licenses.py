"""Licence notice detection using a positional inverted index of each template's rarest words."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.llm.license_templates import TEMPLATES, Template
from tierwise.llm.words import Words, all_but_ascii_punctuation
from tierwise.llm.workers import make_text_udf

_OOV_WORD_ID = -1
_FINDINGS_SCHEMA = "n_words long, matches array<struct<first_word: long, last_word: long, label: string, score: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    n_anchors: int = 3,
    slack: int = 4,
) -> DataFrame:
    """Return doc_id, n_words and all licence matches, in text order, for each row. An empty text has no matches.

    A first pass weights the template words by their inverse document frequency in ``docs``. Each template is indexed
    by the ``n_anchors`` rarest words in its key phrases. Where a text contains all of them at the expected offsets,
    within ``slack`` words, the key phrases are verified. A match holds the label, the zero-based positions of the first
    and last key phrase words, and a score: the weighted fraction of template words found near their expected positions.
    Only the key phrases determine whether a template matches, since the score drops as they become common in ``docs``.
    """
    vocabulary = _Vocabulary.of([template.wording for template in templates])
    weights = _inverse_document_frequencies(docs, vocabulary)
    patterns = [
        _Pattern.of(template, vocabulary, weights, n_anchors) for template in templates
    ]
    findings = make_text_udf(
        _InvertedIndex(vocabulary, patterns, slack).scan, _FINDINGS_SCHEMA
    )("text")
    return docs.select("doc_id", findings.alias("findings")).select(
        "doc_id", "findings.*"
    )


class _Match(NamedTuple):
    first_word: int
    last_word: int
    label: str
    score: float


@dataclass(frozen=True)
class _Vocabulary:
    """The distinct template words, with ids assigned in hash order."""

    hashes: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> _Vocabulary:
        return cls(np.unique(Words(texts, all_but_ascii_punctuation).hashes()))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Encode each text as an array of word ids."""
        words = Words(texts, all_but_ascii_punctuation)
        hashes = words.hashes()
        candidate_ids = np.searchsorted(self.hashes[:-1], hashes)
        word_ids = np.where(
            self.hashes[candidate_ids] == hashes, candidate_ids, _OOV_WORD_ID
        )
        return [word_ids[start:end] for start, end in pairwise(words.bounds)]

    def words_used(self, texts: list[str]) -> list[list[int]]:
        return [
            list(set(word_ids[word_ids != _OOV_WORD_ID].tolist()))
            for word_ids in self.encode(texts)
        ]


@dataclass(frozen=True, eq=False)
class _Pattern:
    """A template encoded as word ids and their weights. ``phrases`` and ``anchors`` hold offsets into ``words``."""

    label: str
    words: np.ndarray
    weights: np.ndarray
    phrases: list[tuple[int, int]]
    anchors: list[int]

    @classmethod
    def of(
        cls,
        template: Template,
        vocabulary: _Vocabulary,
        weights: np.ndarray,
        n_anchors: int,
    ) -> _Pattern:
        parts = vocabulary.encode(template.parts())
        word_ids = np.concatenate(parts)
        phrase_spans = list(
            pairwise(np.cumsum([len(part) for part in parts]).tolist())
        )[::2]
        required_offsets = [
            offset for start, end in phrase_spans for offset in range(start, end)
        ]
        if not required_offsets:
            raise ValueError(f"the template for {template.label} has no key phrase")
        anchor_offsets = sorted(
            required_offsets, key=lambda offset: -weights[word_ids[offset]]
        )[:n_anchors]
        return cls(
            template.label, word_ids, weights[word_ids], phrase_spans, anchor_offsets
        )

    def verify(
        self, word_ids: np.ndarray, match_start: int, slack: int
    ) -> _Match | None:
        """Return the match for this template starting near ``match_start``, or None if any key phrase is missing."""
        shifts = sorted(range(-slack, slack + 1), key=abs)
        span_bounds = []
        for start, end in self.phrases:
            spans = (
                (match_start + start + shift, match_start + end + shift)
                for shift in shifts
                if match_start + start + shift >= 0
            )
            span = next(
                (
                    (a, b)
                    for a, b in spans
                    if np.array_equal(word_ids[a:b], self.words[start:end])
                ),
                None,
            )
            if span is None:
                return None
            span_bounds.extend(span)
        match_mask = [
            word_id
            in word_ids[max(0, expected_pos - slack) : max(0, expected_pos + slack + 1)]
            for expected_pos, word_id in enumerate(self.words, match_start)
        ]
        return _Match(
            min(span_bounds),
            max(span_bounds) - 1,
            self.label,
            self.weights[match_mask].sum() / self.weights.sum(),
        )


class _InvertedIndex:
    """Maps each anchor word to a postings list of (pattern, offset) pairs."""

    def __init__(
        self, vocabulary: _Vocabulary, patterns: list[_Pattern], slack: int
    ) -> None:
        self._vocabulary, self._slack = vocabulary, slack
        self._postings = defaultdict(list)
        for pattern in patterns:
            for offset in pattern.anchors:
                self._postings[int(pattern.words[offset])].append((pattern, offset))
        # The extra trailing entry is for out-of-vocabulary words.
        self._is_anchor = np.isin(
            np.arange(len(vocabulary.hashes) + 1), list(self._postings)
        )

    def scan(self, texts: list[str]) -> list[tuple[int, list[_Match]]]:
        return [
            (len(word_ids), self._matches(word_ids))
            for word_ids in self._vocabulary.encode(texts)
        ]

    def _matches(self, word_ids: np.ndarray) -> list[_Match]:
        verified = (
            pattern.verify(word_ids, start, self._slack)
            for pattern, start in self._candidates(word_ids)
        )
        matches_by_score = sorted(
            filter(None, verified), key=lambda match: (match.score, match.last_word)
        )
        return sorted(
            {
                (match.first_word, match.label): match for match in matches_by_score
            }.values()
        )

    def _candidates(self, word_ids: np.ndarray) -> Iterator[tuple[_Pattern, int]]:
        """Yield (pattern, start) wherever all of a pattern's anchors imply the same start position, within the slack."""
        starts_by_pattern = defaultdict(lambda: defaultdict(list))
        positions = np.flatnonzero(self._is_anchor[word_ids])
        for position, word_id in zip(
            positions.tolist(), word_ids[positions].tolist(), strict=True
        ):
            for pattern, offset in self._postings[word_id]:
                starts_by_pattern[pattern][offset].append(position - offset)
        for pattern, starts_by_anchor in starts_by_pattern.items():
            rarest_anchor, *other_anchors = pattern.anchors
            for start in starts_by_anchor[rarest_anchor]:
                if all(
                    _contains_within_tolerance(
                        starts_by_anchor[offset], start, self._slack
                    )
                    for offset in other_anchors
                ):
                    yield pattern, start


def _contains_within_tolerance(
    sorted_values: list[int], target: int, tolerance: int
) -> bool:
    return bisect_left(sorted_values, target - tolerance) < bisect_left(
        sorted_values, target + tolerance + 1
    )


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: _Vocabulary
) -> np.ndarray:
    """Compute smoothed IDF weights over all rows. Only one count per vocabulary word is collected to the driver."""
    doc_words = docs.select(
        sf.explode_outer(
            make_text_udf(vocabulary.words_used, "array<int>")("text")
        ).alias("word")
    )
    counts = dict(doc_words.groupBy("word").count().collect())
    doc_frequencies = np.array(
        [counts.get(word_id, 0) for word_id in range(len(vocabulary.hashes))]
    )
    return 1 + np.log((1 + docs.count()) / (1 + doc_frequencies))
