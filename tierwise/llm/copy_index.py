"""A persistent index for deduplicating new batches against a corpus, with support for inserts and deletes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as sf

from tierwise.llm.cuckoo import CuckooFilter, DigestSet
from tierwise.llm.exact_dedup import content, sha256_digest, drop_duplicates
from tierwise.llm.workers import map_rows
from tierwise.sources import files
from tierwise.sources.literals import literal_table
from tierwise.sources.scratch import materialize

_FILTER_SCHEMA = "shard long, slots binary, keys array<binary>"
_ENTRY_SCHEMA = "shard long, digest binary, doc_id long, content binary"


@dataclass(frozen=True)
class DedupIndex:
    """Stores a cuckoo filter and its keys per shard, plus each indexed text's content. Updates return a new index.

    Text equality is defined by :mod:`tierwise.llm.exact_dedup`. A lookup shuffles two bytes per filter slot and
    verifies only the filter hits against the stored content.
    """

    shards: int
    filters: DataFrame
    entries: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, shards: int) -> DedupIndex:
        """Create an empty index. Choose ``shards`` so that no shard will exceed about a million texts."""
        return cls(
            shards,
            literal_table(spark, [], _FILTER_SCHEMA),
            literal_table(spark, [], _ENTRY_SCHEMA),
        )

    @classmethod
    def load(cls, spark: SparkSession, index_dir: str) -> DedupIndex:
        """Load an index written by :meth:`save`."""
        filters = spark.read.schema(_FILTER_SCHEMA).parquet(f"{index_dir}/filters")
        entries = spark.read.schema(_ENTRY_SCHEMA).parquet(f"{index_dir}/entries")
        return cls(int(files.read_text(spark, f"{index_dir}/shards")), filters, entries)

    def save(self, index_dir: str) -> None:
        """Write the index to a new directory."""
        self.filters.write.parquet(f"{index_dir}/filters")
        self.entries.write.parquet(f"{index_dir}/entries")
        files.write_text(
            self.filters.sparkSession, f"{index_dir}/shards", str(self.shards)
        )

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, is_copy and copy_of (the ID of the matching indexed document, if any) for each row."""
        return self._matched(docs).select("doc_id", "is_copy", "copy_of")

    def insert(self, docs: DataFrame) -> DedupIndex:
        """Add the texts that are not yet indexed, each under the ID of the row that ``drop_duplicates`` keeps."""
        unmatched = self._matched(
            drop_duplicates(docs.select("doc_id", "text"))
        ).filter("NOT is_copy")
        added = materialize(unmatched.select(self.entries.columns), "added_texts")
        return DedupIndex(
            self.shards,
            self._changed_filters(added, live=True),
            self.entries.unionByName(added),
        )

    def delete(self, docs: DataFrame) -> DedupIndex:
        """Remove the texts in ``docs``, regardless of the ID they are indexed under. Unindexed texts are ignored."""
        deleted = materialize(
            self._matched(docs).filter("is_copy").select("shard", "digest").distinct(),
            "gone_texts",
        )
        entries = self.entries.join(deleted, ["shard", "digest"], "left_anti")
        return DedupIndex(
            self.shards, self._changed_filters(deleted, live=False), entries
        )

    def _matched(self, docs: DataFrame) -> DataFrame:
        hashed = docs.select("doc_id", content().alias("content")).withColumn(
            "digest", sha256_digest("content")
        )
        hashed = hashed.withColumn("shard", sf.pmod(sf.xxhash64("digest"), self.shards))
        probes = _colocate_filters_and_requests(
            self.filters.drop("keys"), hashed.select("shard", "digest").distinct()
        )
        hits = materialize(
            map_rows(probes, _probe_filters, "digest binary"), "filter_hits"
        )
        candidates = self.entries.join(hits, "digest", "left_semi")
        candidates = candidates.selectExpr(
            "digest", "content", "doc_id AS copy_of", "true AS is_copy"
        )
        return hashed.join(candidates, ["digest", "content"], "left").fillna(
            False, ["is_copy"]
        )

    def _changed_filters(self, entries: DataFrame, live: bool) -> DataFrame:
        changes = entries.select("shard", "digest", sf.lit(live).alias("live"))
        return materialize(
            map_rows(
                _colocate_filters_and_requests(self.filters, changes),
                _apply_changes,
                _FILTER_SCHEMA,
                1,
            ),
            "filters",
        )


def _colocate_filters_and_requests(
    filters: DataFrame, requests: DataFrame
) -> DataFrame:
    """Partition by shard and sort so that each shard's filter row, if any, precedes its requests."""
    combined = filters.unionByName(requests, allowMissingColumns=True)
    return combined.repartition("shard").sortWithinPartitions(
        "shard", sf.asc_nulls_first("digest")
    )


def _probe_filters(rows: Iterator[dict]) -> Iterator[dict]:
    for _, shard_rows in groupby(rows, itemgetter("shard")):
        shard_filter = CuckooFilter.empty()
        for row in shard_rows:
            if row["slots"]:
                shard_filter = CuckooFilter(row["slots"])
            elif row["digest"] in shard_filter:
                yield row


def _apply_changes(rows: Iterator[dict]) -> Iterator[dict]:
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        digests = DigestSet()
        for row in shard_rows:
            if row["slots"]:
                digests = DigestSet(row["keys"], row["slots"])
            elif row["live"]:
                digests.add(row["digest"])
            else:
                digests.discard(row["digest"])
        yield {
            "shard": shard,
            "slots": bytes(digests.filter),
            "keys": sorted(digests.keys),
        }
