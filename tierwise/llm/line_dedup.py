"""Line-level deduplication: removes later occurrences of repeated runs of lines, using a suffix array over line ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as sf

from tierwise.llm.corpus import document_key, text_or_empty
from tierwise.llm.expressions import (
    indices,
    let,
    aggregate_for_skew_join,
    disable_broadcast,
    with_prefix_max,
    with_group_aggregates,
)
from tierwise.llm.suffix_array import compute_lcp, sort_suffixes
from tierwise.sources.scratch import materialize, materialized

# Matches any character except whitespace and punctuation. ASCII symbols, such as the "=" and "|" in separator lines,
# count as punctuation.
_CONTENT_PATTERN = r"[^\p{IsWhite_Space}\p{P}\p{Punct}]"


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return doc_id, deduplicated text, n_lines, removed_lines (zero-based) and longest_repeat for each row.

    A line is removed if it is part of a run of consecutive lines that has content (more than whitespace and
    punctuation) and also starts at an earlier position, in the same document or in one with a smaller doc_id. Only the
    first occurrence of a content line is therefore kept, however short it is, while blank or punctuation-only lines are
    removed only together with a content line. Lines are split on ``\\n`` and compared exactly. ``longest_repeat`` is
    the length in lines of the document's longest run that also occurs elsewhere, earlier or later.

    A null text counts as one empty line. Rows with the same id and text are one document, and each gets its result.
    """
    lines = _find_repeated_lines(docs)
    suffixes = sort_suffixes(lines)
    ranked_lines = lines.join(suffixes.select("position", "rank"), "position")
    removals = materialize(
        _find_lines_to_remove(ranked_lines, compute_lcp(suffixes)), "removals"
    )
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    joined = texts.join(disable_broadcast(removals), "key", "left")
    removed_indices = sf.coalesce("removed_lines", sf.array())
    return joined.select(
        "key.doc_id",
        let(
            sf.split("text", "\n"),
            lambda all_lines: _remove_lines(all_lines, removed_indices),
        ).alias("text"),
        sf.size(sf.split("text", "\n")).alias("n_lines"),
        removed_indices.alias("removed_lines"),
        sf.coalesce("longest_repeat", sf.lit(0)).alias("longest_repeat"),
    )


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, as symbol sequences. A repeated run cannot span a unique line."""
    split_docs = docs.select(
        document_key().alias("key"), sf.split(text_or_empty(), "\n").alias("lines")
    )
    exploded = split_docs.selectExpr("key", "posexplode(lines) AS (line_no, line)")
    has_content = sf.col("line").rlike(_CONTENT_PATTERN).alias("has_content")
    hashed = exploded.select(
        "key", "line_no", sf.unhex(sf.md5("line")).alias("symbol"), has_content
    )
    with materialized(hashed, "lines") as lines:
        repeated_symbols = aggregate_for_skew_join(
            lines, ["symbol"], sf.count("*").alias("copies")
        ).filter("copies > 1")
        repeated_lines = lines.join(
            repeated_symbols, "symbol", "left_semi"
        ).dropDuplicates(["key", "line_no"])
        return materialize(_build_sequences(repeated_lines), "repeated_lines")


def _build_sequences(lines: DataFrame) -> DataFrame:
    """Assign each line a position for the suffix array, and list the ``lengths`` of the tight runs that start there.

    A run is *tight* if it has exactly one content line, which is its first or last line. Every run with content is
    covered by tight runs, and there are at most twice as many tight runs as lines.
    """
    reverse_window = Window.partitionBy("key").orderBy(sf.desc("line_no"))
    following_lines = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    line_no = sf.col("line_no")
    segmented = lines.withColumns(
        {
            "stretch": line_no + sf.row_number().over(reverse_window),
            "to_content": sf.min(sf.when(sf.col("has_content"), line_no)).over(
                following_lines
            )
            - line_no,
        }
    )
    with_remaining = segmented.withColumn(
        "remaining",
        sf.max(line_no).over(Window.partitionBy("key", "stretch")) - line_no + 1,
    )
    return with_remaining.sortWithinPartitions("key", "line_no").selectExpr(
        "monotonically_increasing_id() AS position",
        "remaining",
        "symbol",
        "struct(key, line_no) AS place",
        "CASE WHEN has_content THEN sequence(1, least(to_content, remaining))"
        " WHEN to_content < remaining THEN array(to_content + 1) ELSE array() END AS lengths",
    )


def _find_lines_to_remove(ranked_lines: DataFrame, lcp_df: DataFrame) -> DataFrame:
    """Return each document's lines in later occurrences of tight runs. Together these cover the maximal runs."""
    runs = sf.collect_list(sf.struct("length", "origin")).alias("runs")
    first_occurrences = (
        _find_first_occurrences(ranked_lines, lcp_df).groupBy("rank").agg(runs)
    )
    runs_by_rank = materialize(
        lcp_df.select("rank", "repeat").join(first_occurrences, "rank", "left"), "runs"
    )
    duplicate_length = sf.expr(
        "array_max(filter(runs, run -> run.origin != place).length)"
    )
    duplicate_indices = sf.sequence(
        "place.line_no", sf.col("place.line_no") + duplicate_length - 1
    )
    return (
        ranked_lines.join(runs_by_rank, "rank")
        .groupBy("place.key")
        .agg(
            sf.sort_array(
                sf.array_distinct(sf.flatten(sf.collect_list(duplicate_indices)))
            ).alias("removed_lines"),
            sf.max("repeat").alias("longest_repeat"),
        )
    )


def _find_first_occurrences(ranked_lines: DataFrame, lcp_df: DataFrame) -> DataFrame:
    """Return the location of each tight run's first occurrence (``origin``), keyed by suffix rank and run length.

    Suffixes that start with the same run form an interval of the suffix array. The interval begins where the longest
    common prefix (LCP) with the previous suffix is shorter than the run.
    """
    runs = (
        ranked_lines.select("rank", "place", sf.explode("lengths").alias("length"))
        .groupBy("rank", "length")
        .agg(sf.min("place").alias("place"))
        .join(lcp_df.select("rank", "head", "lcp"), "rank")
        .selectExpr(
            "rank",
            "length",
            "place",
            "head",
            "CASE WHEN lcp < length THEN rank END AS opens",
        )
    )
    # Blocks grow with their index, so for n suffixes sharing a head, both block size and block count are O(sqrt(n)).
    block = sf.expr("floor(sqrt(rank - head))")
    materialized_runs = materialize(runs, "tight_runs")
    runs = with_prefix_max(
        materialized_runs,
        "opened",
        sf.col("opens"),
        ["head", "length"],
        block,
        ["rank"],
    )
    with_intervals = runs.withColumn("interval", sf.coalesce("opens", "opened"))
    return with_group_aggregates(
        with_intervals, ["interval", "length"], sf.min("place").alias("origin")
    )


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    retained_indices = sf.array_except(indices(sf.size(lines)), removed_indices)
    return sf.array_join(
        sf.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
    )
