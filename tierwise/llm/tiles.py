"""Partition the sets in leaf buckets into tiles: bounded groups that are each compared by a single task.

A tile's rows have ``node``, ``sketch``, ``side`` and ``earlier``. Two rows are compared if their sides sum to 0 and
their ``earlier`` ids are disjoint. This ensures that each pair is compared once, however many buckets it shares.

An oversized bucket (listed in the ``crowds`` column) is split into several blocks. Pairs are compared within each block
first, and then across blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from tierwise.llm.expressions import (
    aggregate_for_skew_join,
    disable_broadcast,
    with_group_aggregates,
)


def build_bucket_memberships(leaves: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each bucketed node's sketch, weight, block ids (``own_blocks``) and oversized buckets (``crowds``)."""
    block_ids = sf.expr(
        "collect_list(xxhash64(path, pmod(xxhash64(node, path), blocks))) AS own_blocks"
    )
    oversized_buckets = sf.expr(
        "collect_list(path) FILTER (WHERE blocks > 1) AS crowds"
    )
    sketches = disable_broadcast(sets.select("node", "sketch", "weight"))
    return (
        leaves.groupBy("node").agg(block_ids, oversized_buckets).join(sketches, "node")
    )


def build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block for the comparisons within that block."""
    exploded = members.withColumn("tile", sf.explode("own_blocks"))
    return exploded.selectExpr(
        "tile",
        "node",
        "sketch",
        "0 AS side",
        "filter(own_blocks, id -> id < tile) AS earlier",
    )


def assign_primary_blocks(members: DataFrame, bucket_size: int) -> DataFrame:
    """Assign each member to exactly one ``block``, shared with nodes that have the same first oversized bucket."""
    primary_buckets = members.select(
        "node", "weight", sf.array_min("crowds").alias("home")
    )
    sized = with_group_aggregates(
        primary_buckets,
        ["home"],
        sf.ceil(sf.sum("weight") / bucket_size).alias("blocks"),
    )
    return sized.selectExpr(
        "node", "xxhash64(home, pmod(xxhash64(node), blocks)) AS block"
    )


def across_crowds(
    members: DataFrame, settled: DataFrame, bucket_size: int
) -> DataFrame:
    """Build the tiles for the remaining comparisons in oversized buckets.

    A pair is skipped if its nodes have the same ``group`` in ``settled`` or share an earlier oversized bucket. Each
    bucket's largest such group gets dedicated blocks with negative ids, which are paired only with non-negative blocks.
    """
    rows = members.withColumn("path", sf.explode("crowds")).join(
        disable_broadcast(settled), "node", "left"
    )
    rows = rows.selectExpr(
        *("path", "node", "sketch", "weight"),
        "concat(own_blocks, filter(crowds, id -> id < path), array_compact(array(group))) AS earlier",
        "coalesce(group, nullif(array_min(crowds), path)) AS party",
    )
    group_weights = rows.groupBy("path", "party").agg(sf.sum("weight").alias("load"))
    max_group_weight = "max(if(party IS NULL, 0, load))"
    layouts = aggregate_for_skew_join(
        group_weights,
        ["path"],
        sf.expr(
            "(max(struct(load, party)) FILTER (WHERE party IS NOT NULL)).party AS largest"
        ),
        sf.expr(f"ceil({max_group_weight} / {bucket_size}) AS settled_blocks"),
        sf.expr(
            f"ceil((sum(load) - {max_group_weight}) / {bucket_size}) AS open_blocks"
        ),
    )
    node_hash = "xxhash64(path, node)"
    block_pairs = rows.join(layouts.filter("open_blocks > 0"), "path").selectExpr(
        *("path", "node", "sketch", "earlier"),
        f"if(party = largest, -1 - pmod({node_hash}, settled_blocks), pmod({node_hash}, open_blocks)) AS block",
        "explode(sequence(if(party = largest, 0, -settled_blocks), open_blocks - 1)) AS other_block",
    )
    tile_expr = "xxhash64(path, least(block, other_block), greatest(block, other_block)) AS tile"
    return block_pairs.selectExpr(
        tile_expr, "node", "sketch", "int(sign(block - other_block)) AS side", "earlier"
    )
