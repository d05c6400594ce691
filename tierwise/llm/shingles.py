"""Word shingling: shingle hashes, MinHash signatures and exact set intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tierwise.llm.words import Words, all_but_whitespace, splitmix64

SIGNATURE_LENGTH = 64

_MULTIPLIERS = splitmix64(np.arange(SIGNATURE_LENGTH, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_CELLS_PER_PRODUCT = 1 << 22


class Shingles:
    """Hashed shingles of ``width`` lower-cased words for a batch of texts. A shorter or empty text has one shingle."""

    def __init__(self, texts: Sequence[str], width: int) -> None:
        words = Words(texts, all_but_whitespace)
        # Pad each text with ``width`` zeros, so that a short text still yields one full-width shingle.
        padded = np.zeros(len(words) + width * len(texts), np.uint64)
        padded[np.arange(len(words)) + width * words.owners()] = words.hashes()
        n_windows = len(padded) - width + 1
        factors = splitmix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
        combined = sum(
            padded[offset : offset + n_windows] * factor
            for offset, factor in enumerate(factors)
        )
        self.counts = np.maximum(words.counts - width + 1, 1)
        self._bounds = np.cumsum([0, *self.counts])
        shifts = words.bounds[:-1] + width * np.arange(len(texts)) - self._bounds[:-1]
        self._hashes = splitmix64(
            combined[np.arange(self._bounds[-1]) + np.repeat(shifts, self.counts)]
        )

    def digests(self) -> list[bytes]:
        """Return a 16-byte digest per text. Texts with the same multiset of shingles have the same digest."""
        halves = [
            np.add.reduceat(hashes, self._bounds[:-1])
            for hashes in (self._hashes, splitmix64(self._hashes))
        ]
        return [digest.tobytes() for digest in np.column_stack(halves)]

    def signatures(self) -> np.ndarray:
        """Return one MinHash signature per text. The fraction of matching positions estimates Jaccard similarity."""
        hashes32 = self._hashes.astype(np.uint32)
        minima = [
            np.minimum.reduceat(hashes32 * multiplier, self._bounds[:-1])
            for multiplier in _MULTIPLIERS
        ]
        return np.column_stack(minima).view(np.int32)

    def sets(self) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        sorted_hashes = (
            np.sort(self._hashes[start:end]) for start, end in pairwise(self._bounds)
        )
        return [
            hashes[np.append(True, hashes[1:] != hashes[:-1])]
            for hashes in sorted_hashes
        ]


def count_pairwise_overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, with a zero diagonal.

    Tokens that occur in only one set are excluded from the matrix product.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    _, token_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    set_ids = set_ids[is_shared[token_ids]]
    columns = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]
    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    n_columns = is_shared.sum()
    chunk_size = _CELLS_PER_PRODUCT // len(sets)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, 0)
    return overlaps
