"""Corpus operators with their default settings, each exposed as a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as sf

from tierwise.llm import toxicity
from tierwise.llm.corpus import is_held_out, read_documents, read_labels
from tierwise.llm.exact_dedup import find_duplicates
from tierwise.llm.jaccard_join import JaccardJoin
from tierwise.llm.language_id import UNDETERMINED, LanguageModel
from tierwise.llm.license_templates import PHRASES
from tierwise.llm.licenses import scan_licenses
from tierwise.llm.line_dedup import drop_repeated_lines
from tierwise.llm.mixing import Mixture, MixtureConfig, cyclic_weights
from tierwise.llm.tokenization import SentencePieceCodec


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    return SentencePieceCodec.load().encode(read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, unless they are blank or only punctuation."""
    return drop_repeated_lines(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    scores = fit_toxicity(docs, data_dir).score(docs)
    predicted = (sf.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "spans"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and best score. The base columns cover only marker phrase matches."""
    phrase_matches = sf.filter(
        "matches",
        lambda match: match["label"].isin([phrase.label for phrase in PHRASES]),
    )
    findings = scan_licenses(read_documents(spark, data_dir)).withColumn(
        "base", phrase_matches
    )
    return findings.select(
        "doc_id",
        "n_words",
        sf.size("base").cast("long").alias("n_base"),
        sf.array_min("base.first_word").alias("first_word"),
        sf.array_max("base.first_word").alias("last_word"),
        _format_labels(sf.col("base.label")).alias("base_labels"),
        _format_labels(sf.col("matches.label")).alias("labels"),
        sf.coalesce(sf.array_max("matches.score"), sf.lit(0.0)).alias("score"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which document in it to keep."""
    return find_duplicates(read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without the held-out documents.

    Ambiguous predictions are marked as rejected.
    """
    docs = read_documents(spark, data_dir)
    predictions = LanguageModel.fit(docs.filter(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        sf.col("best_guess").alias("lang_pred"),
        sf.col("confidence").alias("score"),
        "margin",
        (sf.col("language") == UNDETERMINED).alias("rejected"),
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard threshold 0.8, five-word shingles)."""
    return JaccardJoin().classes(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the default mixture samples from each document."""
    return build_default_mixture(read_documents(spark, data_dir)).usage()


def fit_toxicity(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding the held-out set."""
    return toxicity.ToxicityModel.fit(
        docs, read_labels(docs.sparkSession, data_dir).filter(~is_held_out())
    )


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5 times the corpus word count, with cyclic weights 5, 2, 1 and at most two epochs."""
    return MixtureConfig(volume=1.5, max_epochs=2).mix(
        docs, cyclic_weights(docs, (5, 2, 1))
    )


def _format_labels(labels: Column) -> Column:
    return sf.array_join(sf.sort_array(sf.array_distinct(labels)), ",")
