"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as sf

from tierwise.sources.literals import literal_table

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key row score digest content node size target taken weight block position rank line symbol label cost sketch "
    "identity doc guess verdict findings encoded summary kept part turns text_hash _block"
).split()


def table(spark, rows, schema="doc_id long, text string", partitions=3):
    """Build a repartitioned DataFrame with extra columns that collide with the operators' internal column names."""
    extra_columns = {name: sf.lit("in the way") for name in CLASHING_NAMES}
    return (
        literal_table(spark, rows, schema)
        .repartition(partitions)
        .withColumns(extra_columns)
    )


def make_documents_df(spark, texts, partitions=3):
    return table(spark, list(enumerate(texts)), partitions=partitions)


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def collect_multiset(df):
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.collect()
    )


def generate_text(
    seed,
    num_words,
    syllables=("ba", "ke", "lo", "mi", "nu", "ra", "so", "te", "vi", "zu"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
