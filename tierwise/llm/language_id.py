"""Language identification based on how well a text compresses against a sample of each language."""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.llm.sampling import sample_texts, text_summary
from tierwise.llm.workers import make_text_udf

UNDETERMINED = "und"

# Lower levels miss too many dictionary matches.
_COMPRESSION_LEVEL = 6
# Compress in chunks of this many bytes, since a long text would mostly match itself rather than the dictionary.
_CHUNK_BYTES = 4096
_IGNORED_BYTES = (string.punctuation + string.digits).encode()


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one raw-content Zstandard dictionary per language, most common language first."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls, docs: DataFrame, sample_chars: int = 400_000, max_languages: int = 256
    ) -> LanguageModel:
        """Build a dictionary for each ``lang`` from distinct, untruncated texts, up to ``sample_chars`` characters.

        Rows with no lang or no letters are ignored. Raises an error if there are more than ``max_languages`` languages.
        """
        labelled = docs.filter(sf.col("text").rlike(r"\p{L}")).select(
            sf.col("lang").alias("label"), *text_summary()
        )
        samples = sample_texts(docs, labelled, sample_chars, max_languages)
        return cls(
            {
                language: _normalise_text(" ".join(texts))
                for language, texts in samples.items()
            }
        )

    def identify(self, docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Return doc_id, best_guess, margin, confidence and language for each row.

        ``best_guess`` is the language with the smallest compressed size; ties go to the more common language.
        ``margin`` is the fraction of bytes saved over the runner-up. ``confidence``, from 0 to 1, is the best guess's
        normalised weight, where each extra compressed byte halves a language's weight. ``language`` is the best guess,
        or ``und`` if the margin is below ``min_margin``. If the text has no letters or the model has no dictionaries,
        the best guess is also ``und`` and both scores are 0.
        """
        prediction = make_text_udf(
            self._guess_all, "best_guess string, margin double, confidence double"
        )("text")
        predictions = docs.select("doc_id", prediction.alias("guess")).select(
            "doc_id", "guess.*"
        )
        meets_margin = sf.col("margin") >= min_margin
        return predictions.withColumn(
            "language",
            sf.when(meets_margin, sf.col("best_guess")).otherwise(UNDETERMINED),
        )

    def _guess_all(self, texts: list[str]) -> list[tuple[str, float, float]]:
        return [self._guess(text) for text in texts]

    def _guess(self, text: str) -> tuple[str, float, float]:
        if not self.dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        content = _normalise_text(text)
        chunks = [
            content[offset : offset + _CHUNK_BYTES]
            for offset in range(0, len(content), _CHUNK_BYTES)
        ]
        sizes = {
            language: sum(len(compressor.compress(chunk)) for chunk in chunks)
            for language, compressor in self._compressors.items()
        }
        best, *others = sorted(sizes, key=sizes.get)
        margin = 1 - sizes[best] / sizes[others[0]] if others else 1.0
        return (
            best,
            margin,
            1 / sum(0.5 ** (size - sizes[best]) for size in sizes.values()),
        )

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        return {
            language: _build_compressor(content)
            for language, content in self.dictionaries.items()
        }


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )


def _normalise_text(text: str) -> bytes:
    """Case-fold the text and strip digits and ASCII punctuation, which reflect formatting more than language."""
    return f" {text.casefold()} ".encode().translate(None, _IGNORED_BYTES)
