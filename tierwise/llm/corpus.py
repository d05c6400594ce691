"""Schemas and readers for the corpus tables, and helpers for document text and keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as sf

from tierwise.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

WHITESPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annotator labels, which cover a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations, one row per turn."""
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        table_path(data_dir, "conversations")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return sf.coalesce(sf.col("text"), sf.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return sf.regexp_extract_all(text, sf.lit(f"[^{WHITESPACE}]+"), 0)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set, which must not be used for training. False for null IDs."""
    return sf.expr("crc32(cast(doc_id AS string)) % 4 <=> 2")


def document_key() -> Column:
    """Build a null-safe join key shared by rows with the same ID and text. It sorts by ID, with nulls last."""
    return sf.struct(
        sf.isnull("doc_id").alias("unnamed"),
        "doc_id",
        sf.xxhash64(text_or_empty()).alias("text_hash"),
    )


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`document_key` is in ``keys.key``, deduplicated by key."""
    keyed_docs = docs.select(
        document_key().alias("key"), sf.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return keyed_docs.join(keys, "key", "left_semi").select("row.*")
