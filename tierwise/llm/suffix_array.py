"""A distributed suffix array with longest common prefixes (LCP) over multiple symbol sequences.

Each sequence occupies a contiguous range of ``position`` values. ``remaining`` is the number of symbols left in the
sequence, including the current one. Suffixes do not cross sequence boundaries.
"""

from __future__ import annotations

from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as sf

from tierwise.llm.expressions import with_prefix_sum
from tierwise.sources.scratch import materialize


def sort_suffixes(symbols: DataFrame) -> DataFrame:
    """Rank all suffixes by prefix doubling. ``symbols`` has the columns position, remaining and symbol (a binary hash).

    The result has position, remaining and three more columns. ``rank`` is the number of smaller suffixes, so equal
    suffixes tie. ``head`` is the rank by the first symbol alone. ``split_at`` is the prefix length already sorted when
    the suffix was first distinguished from its predecessor; their LCP is at least that length, but less than twice it.

    Each iteration doubles the sorted prefix length by ordering on a suffix's rank, then on the rank of the suffix that
    starts where the sorted prefix ends. A sequence is excluded from later iterations once all its ranks are final.
    """
    block_width = isqrt(symbols.count()) + 1
    unsorted = symbols.selectExpr(
        "position", "remaining", "0L AS rank", "0 AS split_at", "symbol AS follower"
    )
    ranked = _refine_ranks(
        unsorted, 0, sf.substring(sf.hex("follower"), 1, 3)
    ).withColumn("head", sf.col("rank"))
    finished, prefix_length = [], 1
    while True:
        suffixes = materialize(_with_next_rank(ranked, prefix_length), "suffixes")
        finished.append(
            suffixes.filter("in_place").select(
                "position", "remaining", "rank", "head", "split_at"
            )
        )
        unsorted = suffixes.filter("NOT in_place")
        if unsorted.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        ranked = _refine_ranks(
            unsorted, prefix_length, sf.expr(f"follower div {block_width}")
        )
        prefix_length *= 2


def compute_lcp(suffixes: DataFrame) -> DataFrame:
    """Return ``head``, ``lcp`` and ``repeat`` for each rank from :func:`sort_suffixes`.

    ``lcp`` is the LCP length with the next smaller suffix; ``repeat`` is the maximum LCP length with any suffix at
    another position.

    Symbols are compared only for irreducible pairs: adjacent suffixes whose match cannot be extended to the left. Any
    other pair's LCP is one less than that of the pair at the previous position, which bounds the comparisons by
    n log n (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    pairs = materialize(_pair_adjacent_suffixes(suffixes), "neighbours")
    unresolved = pairs.filter("NOT extensible AND split_at < at_most")
    probes = unresolved.selectExpr(
        "rank",
        "position",
        "other",
        "explode(sequence(split_at, at_most - 1)) AS offset",
    )
    own_symbols = suffixes.selectExpr("position AS own_at", "head AS own_symbol")
    other_symbols = suffixes.selectExpr("position AS other_at", "head AS other_symbol")
    mismatches = (
        probes.join(own_symbols, sf.expr("position + offset = own_at"))
        .join(other_symbols, sf.expr("other + offset = other_at"))
        .filter("own_symbol != other_symbol")
        .groupBy("rank")
        .agg(sf.min("offset").alias("mismatch"))
    )
    end_of_match = sf.expr(
        "CASE WHEN NOT extensible THEN position + coalesce(mismatch, at_most) END"
    )
    lcp = sf.max(end_of_match).over(_sequence_window()) - sf.col("position")
    prefixes = pairs.join(mismatches, "rank", "left").withColumn("lcp", lcp)
    prefixes = materialize(
        prefixes.select("rank", "head", "lcp", "other_rank", "size", "remaining"),
        "prefixes",
    )
    next_lcps = prefixes.selectExpr("other_rank AS rank", "lcp AS next_lcp")
    repeat_expr = "greatest(lcp, next_lcp, if(size > 1, remaining, 0)) AS repeat"
    return prefixes.join(next_lcps, "rank", "left").selectExpr(
        "rank", "head", "lcp", repeat_expr
    )


def _sequence_window() -> WindowSpec:
    return Window.partitionBy(sf.col("position") + sf.col("remaining")).orderBy(
        "position"
    )


def _refine_ranks(suffixes: DataFrame, prefix_length: int, block: Column) -> DataFrame:
    """Break rank ties by ``follower``. Only distinct pairs are sorted, so duplicates do not skew the sort."""
    pairs = suffixes.groupBy("rank", "follower").agg(sf.count("*").alias("size"))
    pairs = with_prefix_sum(
        pairs, "smaller", sf.col("size"), ["rank"], block, ["follower"]
    )
    return suffixes.join(pairs, ["rank", "follower"]).withColumns(
        {
            "rank": sf.expr("rank + smaller"),
            "split_at": sf.expr(f"if(smaller > 0, {prefix_length}, split_at)"),
        }
    )


def _with_next_rank(ranked: DataFrame, prefix_length: int) -> DataFrame:
    """Add the rank ``prefix_length`` positions ahead, and a flag for whether all ranks in the sequence are final."""
    rows = ranked.withColumn("end", sf.col("position") + sf.col("remaining"))
    window = Window.partitionBy("end").orderBy("position")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_sorted = (
        sf.every(sf.expr(f"size = 1 OR remaining < {prefix_length}"))
        .over(full_window)
        .alias("in_place")
    )
    next_rank = sf.lead("rank", prefix_length, -1).over(window).alias("follower")
    return rows.select(
        "position", "remaining", "rank", "head", "split_at", next_rank, is_sorted
    )


def _pair_adjacent_suffixes(suffixes: DataFrame) -> DataFrame:
    """Pair the first suffix of each rank with the last of the previous rank, and add an upper bound on their LCP."""
    ranks = (
        suffixes.withColumn("before", sf.lag("head").over(_sequence_window()))
        .groupBy("rank", "head", "split_at", "remaining")
        .agg(
            sf.count("*").alias("size"),
            sf.min("position").alias("position"),
            sf.min_by("before", "position").alias("before"),
            sf.max("position").alias("last"),
            sf.max_by("before", "position").alias("before_last"),
        )
    )
    ranks = materialize(ranks, "ranks")
    previous = ranks.selectExpr(
        "rank + size AS rank",
        "rank AS other_rank",
        "last AS other",
        "before_last AS before_other",
        "remaining AS other_remaining",
    )
    return ranks.join(previous, "rank", "left").selectExpr(
        *(
            "rank",
            "head",
            "split_at",
            "size",
            "position",
            "remaining",
            "other",
            "other_rank",
        ),
        "coalesce(before = before_other AND split_at > 0, false) AS extensible",
        "least(greatest(2 * split_at - 1, 0), remaining, other_remaining) AS at_most",
    )
