"""Bucket similar sets with the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

A bucket is split by sampling MinHash signature positions, 1 / threshold of them on average. Sets with the same token
at a sampled position go to the same child bucket. A pair at the threshold is therefore expected to share one child of
every bucket it shares, while less similar pairs are quickly separated.
"""

from __future__ import annotations

from functools import reduce
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as sf

from tierwise.llm.expressions import disable_broadcast, with_group_aggregates
from tierwise.llm.shingles import SIGNATURE_LENGTH
from tierwise.sources.scratch import materialize

# The depth at which bucket sizes are first computed, and the depth assumed for planning runs until one is observed.
_FIRST_DEPTH, _PLANNED_DEPTH = 2, 5


def assign_leaf_buckets(
    sets: DataFrame, threshold: float, recall: float, bucket_size: int
) -> DataFrame:
    """Return each ``node`` with the ``path`` and ``blocks`` count of every leaf bucket it shares with another node.

    ``sets`` has node, signature and weight (at least 1) columns. A bucket with a total weight of at most
    ``bucket_size`` is a leaf with one block. A larger bucket whose sets are too similar for a split to shrink it is a
    leaf with several blocks. Runs are added until a pair at the threshold shares a bucket with probability ``recall``,
    even on the deepest path of any run.

    All runs sample the same signatures, so they are only conditionally independent given the number of matching
    signature positions in a pair. The miss probability is therefore tracked separately for each match count.
    """
    leaves = []
    n_runs = 0
    miss_probs = _agreement_probabilities(threshold)
    depth = _PLANNED_DEPTH
    while n_new := _runs_needed(miss_probs, _miss_rates(threshold, depth), recall):
        seeds = sf.sequence(sf.lit(n_runs).cast("long"), sf.lit(n_runs + n_new - 1))
        roots = sets.select(
            "node", "weight", "signature", sf.explode(seeds).alias("path")
        )
        levels = _descend(sets, roots, threshold, bucket_size)
        depth = _FIRST_DEPTH + len(levels) - 1
        leaves = leaves + levels
        n_runs = n_runs + n_new
        miss_probs = miss_probs * _miss_rates(threshold, depth) ** n_new
    blocks = sf.least(sf.ceil(sf.col("load") / bucket_size), "members").alias("blocks")
    return reduce(DataFrame.unionByName, leaves).select("node", "path", blocks)


def _descend(
    sets: DataFrame, roots: DataFrame, threshold: float, bucket_size: int
) -> list[DataFrame]:
    """Return the leaf bucket members per level. Signatures are shuffled only for the few sets that need more splits."""
    paths = roots.withColumn("load", sf.lit(float("inf")))
    for _ in range(_FIRST_DEPTH):
        paths = _expand_paths(paths, threshold)
    levels = [_find_shared_buckets(paths.drop("signature"), threshold, bucket_size)]
    oversized = (
        levels[0]
        .filter("NOT final")
        .join(disable_broadcast(sets.select("node", "signature")), "node")
    )
    while not levels[-1].filter("NOT final").isEmpty():
        levels.append(
            _find_shared_buckets(
                _expand_paths(oversized.drop("members"), threshold),
                threshold,
                bucket_size,
            )
        )
        oversized = levels[-1].filter("NOT final")
    return [
        level.filter("final").select("node", "path", "members", "load")
        for level in levels
    ]


def _find_shared_buckets(
    paths: DataFrame, threshold: float, bucket_size: int
) -> DataFrame:
    """Drop singleton buckets and flag leaves by comparing each ``load`` with ``bucket_size`` and the parent's load."""
    size_aggs = sf.count("*").alias("members"), sf.sum("weight").alias("load")
    shared = with_group_aggregates(
        paths.withColumnRenamed("load", "parent_load"), ["path"], *size_aggs
    ).filter("members > 1")
    is_leaf = (sf.col("load") <= bucket_size) | (
        sf.col("load") >= threshold * sf.col("parent_load")
    )
    return materialize(
        shared.withColumn("final", is_leaf).drop("parent_load"), "buckets"
    )


def _expand_paths(paths: DataFrame, threshold: float) -> DataFrame:
    """Explode each path into its children. The sampled signature positions depend only on the path."""
    uniform_draw = sf.xxhash64("path") / 2.0**64 + 0.5
    branches = sf.explode(
        sf.sequence(sf.lit(1), sf.floor(uniform_draw + 1 / threshold).cast("int"))
    )
    return (
        paths.withColumn("branch", branches)
        .withColumn("path", _hash_child_path())
        .drop("branch")
    )


def _hash_child_path() -> Column:
    position = sf.pmod(sf.xxhash64("path", "branch"), SIGNATURE_LENGTH).cast("int")
    return sf.xxhash64("path", "branch", sf.col("signature")[position])


def _agreement_probabilities(threshold: float) -> np.ndarray:
    """Return the binomial distribution of the number of matching signature positions for a pair at the threshold."""
    n = SIGNATURE_LENGTH
    return np.array(
        [comb(n, k) * threshold**k * (1.0 - threshold) ** (n - k) for k in range(n + 1)]
    )


def _runs_needed(miss_probs: np.ndarray, miss_rates: np.ndarray, recall: float) -> int:
    """Return the number of extra runs needed to reach ``recall``. Pairs with no matching position are never found."""
    if miss_probs[0] >= 1 - recall:
        raise ValueError(
            f"signatures of {SIGNATURE_LENGTH} places cannot reach a recall of {recall} at this threshold"
        )
    n_runs = 0
    while miss_probs @ miss_rates**n_runs > 1 - recall:
        n_runs += 1
    return n_runs


def _miss_rates(threshold: float, depth: int) -> np.ndarray:
    """Return, per match count, the probability that a pair shares no bucket in one run after ``depth`` splits."""
    n_branches, extra_branch_prob = divmod(1 / threshold, 1)
    agreement = np.linspace(0, 1, SIGNATURE_LENGTH + 1)
    miss_rates = np.zeros_like(agreement)
    for _ in range(depth):
        branch_miss_rates = 1 - agreement * (1 - miss_rates)
        miss_rates = branch_miss_rates**n_branches * (
            1 - extra_branch_prob * (1 - branch_miss_rates)
        )
    return miss_rates
