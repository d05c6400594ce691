"""Training corpus pipeline: toxicity filtering, exact and near deduplication, source mixing, and tokenization.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as sf

from tierwise.llm.corpus import read_documents
from tierwise.llm.exact_dedup import drop_duplicates
from tierwise.llm.jaccard_join import JaccardJoin
from tierwise.llm.queries import fit_toxicity, build_default_mixture
from tierwise.llm.tokenization import SentencePieceCodec
from tierwise.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``."""
    return fit_toxicity(docs, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest ID."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return JaccardJoin().drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and trim documents to each source's target share of words. Documents with no words are dropped."""
    return (
        build_default_mixture(docs)
        .documents()
        .withColumn("n_chars", sf.length("text").cast("long"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs and verify that they decode to the original text."""
    return SentencePieceCodec.load().encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared scratch storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
