"""Jaccard similarity self-join over word shingles, using the Chosen Path algorithm.

Identical shingle sets collapse into one *node*. ``chosen_path`` assigns similar nodes to the same buckets, ``tiles``
splits the buckets into bounded units of work, ``comparison`` finds the links (similar pairs) in each tile, and
``components`` clusters the linked nodes into connected components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.llm import tiles
from tierwise.llm.chosen_path import assign_leaf_buckets
from tierwise.llm.comparison import ShingleComparator
from tierwise.llm.components import connected_components
from tierwise.llm.corpus import document_key, filter_documents_by_key, text_or_empty
from tierwise.llm.expressions import (
    aggregate_for_skew_join,
    disable_broadcast,
    with_group_aggregates,
)
from tierwise.llm.shingles import Shingles
from tierwise.llm.workers import make_text_udf
from tierwise.sources.scratch import materialize

# A set gains one unit of weight per this many shingles, which bounds a bucket's text size as well as its member count.
_SHINGLES_PER_WEIGHT = 500


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is lower-cased and split on whitespace. A text of fewer than ``width`` words is a single shingle, so null,
    empty and blank texts link only to each other. Every link is verified against the full texts. A pair exactly at the
    threshold is found with probability at least ``recall``, and more similar pairs are far less likely to be missed.
    Each task compares at most about twice ``bucket_size`` sets at a time, and counts links rather than emitting pairs.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.999
    bucket_size: int = 1000

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.width >= 1
            and self.bucket_size >= 2
        ):
            raise ValueError(f"a setting is out of range: {self}")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, class_id, class_size and n_links (the number of other rows it links to) for each row.

        A class is a cluster of transitively linked rows, identified by its smallest doc_id.
        Identical rows are linked like any other duplicates.
        """
        digests, shingle_sets = self._sets(docs)
        clusters = _assign_clusters(
            shingle_sets, self._links(docs, shingle_sets, count_all=True)
        )
        members = digests.join(disable_broadcast(clusters.drop("key")), "digest")
        return members.selectExpr(
            "key.doc_id", "leader.doc_id AS class_id", "class_size", "n_links"
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the row with the smallest doc_id in each cluster, with all its columns."""
        _, shingle_sets = self._sets(docs)
        nodes = shingle_sets.join(
            disable_broadcast(
                _find_components(self._links(docs, shingle_sets, count_all=False))
            ),
            "node",
            "left",
        )
        return filter_documents_by_key(
            docs,
            nodes.groupBy(sf.coalesce("group", "node")).agg(sf.min("key").alias("key")),
        )

    def _sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's shingle set digest, and one node per digest with its ``copies`` count and smallest key."""
        summary_udf = make_text_udf(
            self._summarise,
            "digest binary, weight long, signature array<int>, sketch binary",
        )
        summary_structs = docs.select(
            document_key().alias("key"), summary_udf("text").alias("summary")
        )
        summaries = materialize(summary_structs.select("key", "summary.*"), "summaries")
        distinct_sets = summaries.groupBy(
            "digest", "weight", "signature", "sketch"
        ).agg(sf.min("key").alias("key"), sf.count("*").alias("copies"))
        shingle_sets = materialize(
            distinct_sets.withColumn("node", sf.monotonically_increasing_id()), "sets"
        )
        return summaries.select("key", "digest"), shingle_sets

    def _summarise(self, texts: list[str]) -> list[tuple]:
        shingles = Shingles(texts, self.width)
        signatures = shingles.signatures()
        sketches = [sketch.tobytes() for sketch in signatures.astype(np.uint8)]
        weights = 1 + shingles.counts // _SHINGLES_PER_WEIGHT
        return list(zip(shingles.digests(), weights, signatures, sketches, strict=True))

    def _links(
        self, docs: DataFrame, shingle_sets: DataFrame, count_all: bool
    ) -> DataFrame:
        """Return rows of a ``node``, a ``root`` it is connected to, and a partial count of its ``links``.

        Unless ``count_all`` is set, nodes already connected by the intra-block pass are not compared again. The cost
        of a large near-duplicate cluster is then linear in its size.
        """
        comparator = ShingleComparator(self.threshold, self.width)
        leaf_buckets = assign_leaf_buckets(
            shingle_sets, self.threshold, self.recall, self.bucket_size
        )
        memberships = materialize(
            tiles.build_bucket_memberships(leaf_buckets, shingle_sets), "members"
        )
        oversized_bucket_members = memberships.filter("size(crowds) > 0")
        candidates = materialize(
            comparator.screen(tiles.build_intra_block_tiles(memberships)), "suspects"
        )
        nodes_to_compare = candidates.select("node").union(
            oversized_bucket_members.select("node")
        )
        texts = _get_node_texts(
            docs,
            shingle_sets.join(disable_broadcast(nodes_to_compare), "node", "left_semi"),
        )
        if oversized_bucket_members.isEmpty():
            return materialize(comparator.verify(candidates, texts), "links")

        texts = materialize(texts, "suspected_texts")
        if count_all:
            cores = materialize(
                comparator.cores(
                    tiles.assign_primary_blocks(
                        oversized_bucket_members, self.bucket_size
                    ),
                    texts,
                ),
                "cores",
            )
            links = materialize(
                comparator.verify(_mark_shared_cores(cores, candidates), texts).union(
                    _build_core_links(cores)
                ),
                "links",
            )
            resolved_groups = cores.drop("copies")
        else:
            resolved_groups = _find_components(
                materialize(comparator.verify(candidates, texts), "links")
            )
            links = resolved_groups.selectExpr("node", "group AS root", "0L AS links")
        cross_block_candidates = comparator.screen(
            tiles.across_crowds(
                oversized_bucket_members, resolved_groups, self.bucket_size
            )
        )
        return links.union(
            materialize(comparator.verify(cross_block_candidates, texts), "links")
        )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    texts = docs.select(
        document_key().alias("key"), text_or_empty().alias("text")
    ).join(disable_broadcast(nodes), "key")
    return texts.select("node", "copies", "text").dropDuplicates(["node"])


def _mark_shared_cores(cores: DataFrame, candidates: DataFrame) -> DataFrame:
    """Mark nodes in the same core as already compared, so that their links are not counted twice."""
    joined = candidates.join(disable_broadcast(cores.drop("copies")), "node", "left")
    return joined.withColumn(
        "earlier", sf.array_compact(sf.array_append("earlier", sf.col("group")))
    ).drop("group")


def _build_core_links(cores: DataFrame) -> DataFrame:
    with_totals = with_group_aggregates(
        cores,
        ["group"],
        sf.min("node").alias("root"),
        sf.sum("copies").alias("all_copies"),
    )
    return with_totals.selectExpr("node", "root", "all_copies - copies AS links")


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.filter("root < node")).withColumnRenamed(
        "root", "group"
    )


def _assign_clusters(shingle_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``leader``, ``class_size`` and ``n_links`` to each shingle set. Only linked sets are aggregated."""
    components = disable_broadcast(_find_components(links))
    degrees = (
        links.groupBy("node")
        .agg(sf.sum("links").alias("links"))
        .join(components, "node", "left")
    )
    linked_nodes = degrees.selectExpr("node", "links", "coalesce(group, node) AS root")
    min_key = sf.min("key").alias("first")
    cluster_size = sf.sum("copies").alias("size")
    cluster_stats = disable_broadcast(
        aggregate_for_skew_join(
            shingle_sets.join(disable_broadcast(linked_nodes), "node"),
            ["root"],
            min_key,
            cluster_size,
        )
    )
    return shingle_sets.join(
        disable_broadcast(linked_nodes.join(cluster_stats, "root")), "node", "left"
    ).selectExpr(
        *("digest", "key"),
        "coalesce(first, key) AS leader",
        "coalesce(size, copies) AS class_size",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
