"""Exact deduplication using sharded cuckoo filters.

Two texts are duplicates if their *content* (the text with ASCII whitespace removed) is equal. A cuckoo filter over the
stored digests identifies most unseen content. It can return false positives, so every hit is verified against the
content stored for that digest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as sf

from tierwise.llm.corpus import (
    WHITESPACE,
    document_key,
    filter_documents_by_key,
    text_or_empty,
)
from tierwise.llm.cuckoo import DigestSet
from tierwise.llm.workers import map_groups, map_rows
from tierwise.sources.scratch import materialize

TASK_CHARS = 1 << 24

# Shards are smaller than the per-task limit by this factor, so each task gets many shards and the load stays balanced.
_SHARDS_PER_LOAD = 256

_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"
_GROUP_SCHEMA = f"digest binary, key {_KEY_TYPE}, n_chars int, group_size long"


def content() -> Column:
    """Return the ``text`` column as UTF-8 bytes with whitespace removed. Null is treated as empty."""
    return reduce(
        lambda text, char: sf.replace(text, sf.lit(char)), WHITESPACE, text_or_empty()
    ).cast("binary")


def sha256_digest(value: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a column."""
    return sf.unhex(sf.sha2(value, 256))


def find_duplicates(docs: DataFrame, task_chars: int = TASK_CHARS) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (the content digest) for each row.

    Exactly one row per duplicate group is kept, even if entire rows are identical: the one with the most code points,
    with ties broken by smallest doc_id. Null, empty and blank texts are duplicates of each other. Each task buffers at
    most about ``task_chars`` characters at a time.
    """
    return _join_canonical_keys(docs, task_chars).select(
        "key.doc_id",
        sf.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (sf.col("row") == sf.col("keep_row")).alias("kept"),
        sf.lower(sf.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, task_chars: int = TASK_CHARS) -> DataFrame:
    """Return the rows that :func:`find_duplicates` marks as kept, with all their columns."""
    total_chars = docs.agg(sf.sum(sf.length("text"))).first()[0]
    return filter_documents_by_key(
        docs, _group_by_content(docs, total_chars, task_chars).select("key")
    )


def _join_canonical_keys(docs: DataFrame, task_chars: int) -> DataFrame:
    with_row_ids = _build_singleton_groups(docs).select(
        "key", "n_chars", "digest", sf.monotonically_increasing_id().alias("row")
    )
    digests = materialize(with_row_ids, "digests")
    groups = _group_by_content(
        docs, digests.agg(sf.sum("n_chars")).first()[0], task_chars
    )
    first_rows = digests.groupBy("digest", "key").agg(sf.min("row").alias("keep_row"))
    canonical_rows = groups.join(first_rows, ["digest", "key"]).selectExpr(
        "digest", "key AS keeper", "keep_row", "group_size"
    )
    return digests.join(canonical_rows, "digest")


def _build_singleton_groups(docs: DataFrame) -> DataFrame:
    """Convert each row to a duplicate group of size 1."""
    n_chars = sf.length(text_or_empty()).alias("n_chars")
    contents = docs.select(
        document_key().alias("key"), n_chars, content().alias("content")
    )
    return contents.withColumns(
        {"digest": sha256_digest("content"), "group_size": sf.lit(1)}
    )


def _group_by_content(
    docs: DataFrame, total_chars: int | None, task_chars: int
) -> DataFrame:
    """Return one row per distinct content. A map-side combine keeps heavily duplicated texts from skewing a shard."""
    combined = map_rows(
        _build_singleton_groups(docs),
        partial(_merge_duplicates, flush_at=task_chars),
        f"{_GROUP_SCHEMA}, content binary",
    )
    n_shards = 1 + _SHARDS_PER_LOAD * (total_chars or 0) // task_chars
    sharded = combined.withColumn("shard", sf.pmod(sf.xxhash64("digest"), n_shards))
    return materialize(
        map_groups(sharded, "shard", _merge_duplicates, _GROUP_SCHEMA), "copy_groups"
    )


def _merge_duplicates(
    entries: Iterable[dict], flush_at: float = float("inf")
) -> Iterator[dict]:
    """Merge entries with equal content, flushing whenever the buffer reaches ``flush_at`` bytes to bound memory use."""
    store = _ContentStore()
    for entry in entries:
        store.admit(entry)
        if store.size >= flush_at:
            yield from store
            store = _ContentStore()
    yield from store


class _ContentStore:
    """Duplicate groups bucketed by digest prefix, with a cuckoo filter to skip most lookups of unseen content."""

    _ENTRY_BYTES = 1000

    def __init__(self) -> None:
        self._live = DigestSet()
        self._buckets = defaultdict(list)
        self.size = 0

    def __iter__(self) -> Iterator[dict]:
        return (group for bucket in self._buckets.values() for group in bucket)

    def admit(self, entry: dict) -> None:
        """Merge an entry into the group with the same content, or create a new group."""
        digest = entry["digest"]
        group = self._verify(entry) if digest in self._live.filter else None
        if group is None:
            self._live.add(digest)
            self._buckets[digest[:2]].append(entry)
            self.size += len(entry["content"]) + self._ENTRY_BYTES
        else:
            group.update(
                min(group, entry, key=_canonical_sort_key),
                group_size=group["group_size"] + entry["group_size"],
            )

    def _verify(self, entry: dict) -> dict | None:
        bucket = self._buckets[entry["digest"][:2]]
        return next(
            (group for group in bucket if group["content"] == entry["content"]), None
        )


def _canonical_sort_key(entry: dict) -> tuple:
    key = entry["key"]
    return -entry["n_chars"], key["unnamed"], key["doc_id"], key["text_hash"]
