"""Size-bounded stratified sampling of labelled texts for training classifiers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as sf

from tierwise.llm.corpus import text_or_empty
from tierwise.llm.expressions import with_prefix_sum
from tierwise.sources.scratch import materialized

# Added to each text's length, so that the character budget also bounds the number of texts.
_TEXT_OVERHEAD = 100
# Oversample by this multiple of the budget before sorting, so that a label is very unlikely to be underfilled.
_HEADROOM = 8
_BLOCKS_PER_BUDGET = 32


def text_summary() -> list[Column]:
    """Return the hash and cost columns for :func:`sample_texts`, so labels can be joined without shuffling text."""
    return [
        sf.xxhash64(text_or_empty()).alias("text_hash"),
        (sf.length(text_or_empty()) + _TEXT_OVERHEAD).alias("cost"),
    ]


def sample_texts(
    docs: DataFrame, labelled: DataFrame, chars_per_label: int, max_labels: int
) -> dict[object, list[str]]:
    """Sample distinct, untruncated texts from ``docs``, up to a total of ``chars_per_label`` characters per label.

    ``labelled`` must have ``label`` and the :func:`text_summary` columns; rows with a null label are ignored. Sampling
    is hash-based and deterministic. Labels are ordered by descending total text size. Raises ``ValueError`` if there
    are more than ``max_labels`` labels.
    """
    eligible = labelled.filter(
        sf.col("label").isNotNull() & (sf.col("cost") <= chars_per_label)
    )
    with materialized(
        eligible.select("label", "text_hash", "cost").distinct(), "labelled"
    ) as candidates:
        totals = candidates.groupBy("label").agg(sf.sum("cost").alias("total"))
        labels = [
            row.label
            for row in totals.orderBy(sf.desc("total"), "label").take(max_labels + 1)
        ]
        if len(labels) > max_labels:
            raise ValueError(f"there are more than {max_labels} different labels")
        scaled_hash = (sf.col("text_hash") / 2.0**64 + 0.5) * sf.col("total")
        oversampled = candidates.join(sf.broadcast(totals), "label").filter(
            scaled_hash <= _HEADROOM * chars_per_label
        )
        block = sf.floor(_BLOCKS_PER_BUDGET * scaled_hash / chars_per_label)
        running_costs = with_prefix_sum(
            oversampled, "spent", sf.col("cost"), ["label"], block, ["text_hash"]
        )
        sampled = running_costs.filter(
            sf.col("spent") + sf.col("cost") <= chars_per_label
        )
        texts = docs.select(*text_summary(), text_or_empty().alias("text")).join(
            sf.broadcast(sampled), "text_hash"
        )
        rows = texts.select("text_hash", "label", "text").distinct().collect()
    by_label = defaultdict(list)
    for row in sorted(rows):
        by_label[row.label].append(row.text)
    return {label: by_label[label] for label in labels if label in by_label}
