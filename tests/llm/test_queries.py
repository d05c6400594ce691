"""Tests for the built-in corpus queries on realistic sample data."""

import zlib

import pandas as pd
import pytest

from tests.comparison import assert_matches_sql
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.llm.texts import collect_multiset
from tierwise.llm import queries, queries_sql


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def read(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def misleading_dir(sample_dir, tmp_path_factory):
    """Copy the sample corpus, deliberately corrupting the label and language of every held-out document."""
    corpus_dir = tmp_path_factory.mktemp("misleading")
    docs = read(sample_dir, "documents")
    labels = read(sample_dir, "labels")
    docs.loc[docs.doc_id.map(held_out), "lang"] = "xx"
    labels.loc[labels.doc_id.map(held_out), "toxic"] ^= 1
    docs.to_parquet(corpus_dir / "documents.parquet")
    labels.to_parquet(corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_exact_duplicates_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        queries_sql.EXACT_DUPLICATES,
        sample_dir,
    )


def test_license_findings_match_sql_and_retain_base_labels(spark, sample_dir):
    findings_df = queries.license_findings(spark, sample_dir)
    assert_matches_sql(
        findings_df.drop("labels", "score"), queries_sql.LICENSE_PHRASES, sample_dir
    )
    rows = findings_df.collect()
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all(0.5 <= row.score <= 1 if row.labels else row.score == 0 for row in rows)


def test_source_mix_upsamples_by_50_percent(spark, sample_dir):
    usage_df = queries.source_mix(spark, sample_dir)
    assert_matches_sql(
        usage_df.drop("target", "taken"), queries_sql.SOURCE_SIZES, sample_dir
    )
    usage_pdf = usage_df.toPandas()
    assert usage_pdf.taken.sum() == pytest.approx(
        1.5 * usage_pdf["size"].sum(), abs=usage_pdf.target.nunique()
    )


def test_near_duplicate_clusters_match_brute_force(spark, sample_dir):
    docs = read(sample_dir, "documents")
    assert collect_multiset(
        queries.near_duplicate_clusters(spark, sample_dir)
    ) == brute_force_clusters(list(zip(docs.doc_id, docs.text)))


def test_toxicity_model_is_accurate_without_holdout_leakage(
    spark, sample_dir, misleading_dir
):
    scores = queries.toxicity_scores(spark, sample_dir).toPandas()
    assert (
        list(scores.held_out) == list(scores.doc_id.map(held_out))
        and scores.score.between(0, 1).all()
    )
    holdout = scores.merge(read(sample_dir, "labels")).query("held_out")
    assert (holdout.predicted == holdout.toxic).mean() >= 0.9 and holdout.query(
        "toxic == 1"
    ).predicted.mean() >= 0.5
    assert list(
        queries.toxicity_scores(spark, misleading_dir).toPandas().score
    ) == pytest.approx(list(scores.score))


def test_language_model_is_accurate_without_holdout_leakage(
    spark, sample_dir, misleading_dir
):
    predictions = queries.language_predictions(spark, misleading_dir).toPandas()
    holdout = predictions.merge(read(sample_dir, "documents")).query("held_out")
    assert (
        holdout.lang_pred == holdout.lang
    ).mean() >= 0.95 and predictions.score.between(0, 1).all()
