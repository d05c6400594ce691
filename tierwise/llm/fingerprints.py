"""Bottom-k sketches of a text's word shingles, as column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as sf

from tierwise.llm.corpus import split_words
from tierwise.llm.expressions import indices, let

_HASH_RANGE = 2.0**63


@dataclass(frozen=True)
class BottomK:
    """Builds and compares bottom-k sketches: the ``k`` smallest distinct shingle hashes, in ascending order.

    A shingle is ``width`` consecutive words, split on ASCII whitespace and case-sensitive. A shorter text is a single
    shingle. A null or blank text has an empty sketch, which is similar only to itself and contained in every other.
    Estimates are exact for fewer than ``k`` hashes and otherwise have a relative error of about 1 / sqrt(k). Long texts
    are sketched in chunks of ``part_shingles`` shingles, which are then merged.
    """

    k: int = 128
    width: int = 5
    part_shingles: int = 4096

    def __post_init__(self) -> None:
        if self.k < 2 or min(self.width, self.part_shingles) < 1:
            raise ValueError(f"a setting is out of range: {self}")

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, sketch and n_shingles (the estimated number of distinct shingles) for each row."""
        sketches = docs.select("doc_id", self.sketch(sf.col("text")).alias("sketch"))
        return sketches.withColumn("n_shingles", self.distinct_count(sf.col("sketch")))

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a text column."""

        def sketch_words(word_hashes: Column) -> Column:
            n_shingles = sf.greatest(
                sf.size(word_hashes) - self.width + 1,
                sf.least(sf.size(word_hashes), sf.lit(1)),
            )

            def merge_chunk(acc: Column, chunk_start: Column) -> Column:
                starts = sf.sequence(
                    chunk_start,
                    sf.least(chunk_start + self.part_shingles, n_shingles) - 1,
                )
                return self.merge(
                    acc,
                    sf.transform(
                        starts, lambda start: self._shingle_hash(word_hashes, start)
                    ),
                )

            return sf.aggregate(
                indices(n_shingles, self.part_shingles),
                sf.array().cast("array<long>"),
                merge_chunk,
            )

        return let(
            sf.transform(
                split_words(sf.coalesce(text, sf.lit(""))),
                lambda word: sf.xxhash64(word),
            ),
            sketch_words,
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingles."""
        return sf.slice(sf.sort_array(sf.array_union(left, right)), 1, self.k)

    def merge_by(self, sketches: DataFrame, *keys: str) -> DataFrame:
        """Merge the ``sketch`` column by group. For k up to 1,000, each task sends only k hashes to a group's window."""
        hashes = sketches.select(
            sf.struct(*keys).alias("group"), sf.explode_outer("sketch").alias("hash")
        )
        rank = sf.dense_rank().over(
            Window.partitionBy("group").orderBy(sf.asc_nulls_last("hash"))
        )
        bottom_k = (
            hashes.distinct()
            .withColumn("place", rank)
            .filter(sf.col("place") <= self.k)
        )
        merged = bottom_k.groupBy("group").agg(
            sf.sort_array(sf.collect_list("hash")).alias("sketch")
        )
        return merged.select("group.*", "sketch")

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of the merged sketch's hashes that appear in both sketches."""

        def intersection_ratio(union: Column) -> Column:
            return _size_ratio(
                sf.array_intersect(sf.array_intersect(left, right), union), union
            )

        return let(self.merge(left, right), intersection_ratio)

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of the shingles in ``query`` that also appear in ``reference``.

        Only hashes within the range covered by the reference sketch can be compared. The result is null if a non-empty
        query has no hashes in that range.
        """
        max_hash = sf.coalesce(sf.get(reference, self.k - 1), sf.lit(2**63 - 1))
        in_range = sf.filter(query, lambda value: value <= max_hash)
        return sf.when(
            (sf.size(in_range) > 0) | (sf.size(query) == 0),
            _size_ratio(sf.array_intersect(in_range, reference), in_range),
        )

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        return sf.coalesce(
            (self.k - 1) * _HASH_RANGE / sf.get(sketch, self.k - 1),
            sf.size(sketch).cast("double"),
        )

    def _shingle_hash(self, word_hashes: Column, start: Column) -> Column:
        return sf.shiftrightunsigned(
            sf.xxhash64(
                *(sf.get(word_hashes, start + offset) for offset in range(self.width))
            ),
            1,
        )


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return sf.array_join(
        sf.transform(sketch, lambda value: sf.lpad(sf.hex(value), 16, "0")), ""
    )


def from_hex(encoded: Column) -> Column:
    """Decode a sketch encoded by :func:`to_hex`."""
    hex_hashes = sf.regexp_extract_all(encoded, sf.lit(".{16}"), 0)
    return sf.transform(hex_hashes, lambda digits: sf.conv(digits, 16, 10).cast("long"))


def _size_ratio(subset: Column, superset: Column) -> Column:
    return sf.coalesce(sf.try_divide(sf.size(subset), sf.size(superset)), sf.lit(1.0))
