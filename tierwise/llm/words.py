"""Vectorised word splitting and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np

Alphabet = Callable[[str], str]
"""Maps a character to its normalised form, or to an empty string if it is a word separator."""

_HASH_BASE = 0x9E3779B97F4A7C15
_BMP_SIZE = 0x10000


def letters_and_digits(character: str) -> str:
    """Lowercase Unicode letters, marks and digits; treat any other character as a separator."""
    return character.lower() if unicodedata.category(character)[0] in "LMN" else ""


def all_but_whitespace(character: str) -> str:
    """Treat whitespace as a separator and lowercase any other character."""
    return "" if character.isspace() else character.lower()


def all_but_ascii_punctuation(character: str) -> str:
    """Lowercase ASCII alphanumerics, treat other ASCII characters as separators, and leave non-ASCII unchanged."""
    return letters_and_digits(character) if character.isascii() else character


class Words:
    """The flattened words of a batch of texts. Text ``i`` covers word indices ``bounds[i]:bounds[i + 1]``.

    Characters outside the Basic Multilingual Plane, such as emoji, are always word characters and are not normalised.
    """

    def __init__(self, texts: Sequence[str], alphabet: Alphabet) -> None:
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        codes = _build_code_table(alphabet).take(code_points)
        word_boundaries = np.flatnonzero(np.diff(codes != 0)) + 1
        self._starts = word_boundaries[0::2]
        self._ends = word_boundaries[1::2]
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._sums = np.cumsum(codes * _powers(_HASH_BASE, len(codes)))
        self._inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(codes))
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets within its text, in code points."""
        text_offsets = np.repeat(self._text_starts[:-1], self.counts)
        return self._starts - text_offsets, self._ends - text_offsets

    def hashes(self, length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``length`` characters."""
        ends = (
            self._ends
            if length is None
            else np.minimum(self._ends, self._starts + length)
        )
        rolling_hashes = (
            self._sums[ends - 1] - self._sums[self._starts - 1]
        ) * self._inverse_powers[self._starts]
        return splitmix64(rolling_hashes, length or 0)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = values + np.uint64(_HASH_BASE * (seed + 1) % (1 << 64))
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _build_code_table(alphabet: Alphabet) -> np.ndarray:
    """Build a lookup table indexed by code point: 0 for word separators, otherwise a positive code."""
    table = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    normalised = (alphabet(chr(code_point)) for code_point in range(_BMP_SIZE))
    table[:_BMP_SIZE] = [
        ord(characters[0]) + 1 if characters else 0 for characters in normalised
    ]
    return table


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
