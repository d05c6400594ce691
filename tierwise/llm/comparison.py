"""Compare the shingle sets in a tile: filter candidates by sketch, then verify them exactly on the full texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.llm.components import local_components
from tierwise.llm.expressions import disable_broadcast
from tierwise.llm.shingles import SIGNATURE_LENGTH, Shingles, count_pairwise_overlaps
from tierwise.llm.workers import map_groups

# A pair is verified unless its sketch similarity is more than this many standard deviations below the threshold.
_SKETCH_TOLERANCE = 4
_TEXT_BATCH_SIZE = 64


@dataclass(frozen=True)
class ShingleComparator:
    """Finds ``width``-word shingle sets whose Jaccard similarity reaches ``threshold``, without emitting each pair."""

    threshold: float
    width: int

    def screen(self, tiles: DataFrame) -> DataFrame:
        """Return the rows with a candidate match in their tile. Connected candidates share a ``circle`` ID."""
        schema = "tile long, first_node long, node long, side int, earlier array<long>"
        candidates = map_groups(tiles, "tile", self._screen, schema)
        return candidates.select(
            sf.xxhash64("tile", "first_node").alias("circle"), "node", "side", "earlier"
        )

    def verify(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Return each matched node's ``links`` count (weighted by copies) and smallest connected node per circle."""
        members = candidates.join(disable_broadcast(texts), "node")
        return map_groups(
            members, "circle", self._verify, "node long, root long, links long"
        )

    def cores(self, blocks: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the nodes, with copy counts, that form a clique per ``group`` without needing pairwise comparison.

        A block's centroid is the set of shingles found in most of its sets. Jaccard distance is a metric, so any two
        sets within half the maximum distance of one centroid must match. Blocks of near-duplicates share a centroid.
        """
        members = blocks.join(disable_broadcast(texts), "node")
        cores = map_groups(
            members, "block", self._core, "node long, copies long, centre binary"
        )
        return cores.select("node", "copies", sf.xxhash64("centre").alias("group"))

    def _screen(self, rows: Iterator[dict]) -> Iterator[dict]:
        members = list(rows)
        if len(members) < 2 or set.intersection(
            *(set(member["earlier"]) for member in members)
        ):
            return
        sketches = np.frombuffer(
            b"".join(member["sketch"] for member in members), np.uint8
        ).reshape(len(members), -1)
        agreement = np.array(
            [(sketches == sketch).sum(axis=1, dtype=np.uint8) for sketch in sketches]
        )
        stddev = sqrt(SIGNATURE_LENGTH * self.threshold * (1 - self.threshold))
        candidates = agreement >= int(
            SIGNATURE_LENGTH * self.threshold - _SKETCH_TOLERANCE * stddev
        )
        if candidates.sum() == len(members):
            return
        candidates &= _build_comparison_mask(members)
        for member, root, has_match in zip(
            members, local_components(candidates), candidates.any(axis=1), strict=True
        ):
            if has_match:
                yield {**member, "first_node": members[root]["node"]}

    def _verify(self, rows: Iterator[dict]) -> Iterator[dict]:
        members = sorted(rows, key=lambda member: member["node"])
        sets = self._sets(members)
        overlaps = count_pairwise_overlaps(sets)
        sizes = np.array([len(shingles) for shingles in sets], np.int32)
        adjacency = (
            overlaps / (sizes[:, None] + sizes - overlaps) >= self.threshold
        ) & _build_comparison_mask(members)
        link_counts = adjacency @ np.array([member["copies"] for member in members])
        for member, root, link_count in zip(
            members, local_components(adjacency), link_counts, strict=True
        ):
            if link_count:
                yield {
                    "node": member["node"],
                    "root": members[root]["node"],
                    "links": link_count,
                }

    def _core(self, rows: Iterator[dict]) -> Iterator[dict]:
        members = list(rows)
        sets = self._sets(members)
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        centroid = shingles[2 * counts > len(members)]
        centroid_digest = sha256(centroid.tobytes()).digest()
        for member, shingle_set in zip(members, sets, strict=True):
            overlap = len(np.intersect1d(shingle_set, centroid, assume_unique=True))
            if (
                1 - overlap / (len(shingle_set) + len(centroid) - overlap)
                < (1 - self.threshold) / 2
            ):
                yield {
                    "node": member["node"],
                    "copies": member["copies"],
                    "centre": centroid_digest,
                }

    def _sets(self, members: list[dict]) -> list[np.ndarray]:
        texts = [member["text"] for member in members]
        batches = (
            texts[start : start + _TEXT_BATCH_SIZE]
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        return [
            shingles
            for batch in batches
            for shingles in Shingles(batch, self.width).sets()
        ]


def _build_comparison_mask(members: list[dict]) -> np.ndarray:
    sides = np.array([member["side"] for member in members], np.int8)
    already_compared = (
        count_pairwise_overlaps(
            [np.array(member["earlier"], np.int64) for member in members]
        )
        > 0
    )
    return (
        (sides[:, None] + sides == 0)
        & ~already_compared
        & ~np.eye(len(members), dtype=bool)
    )
