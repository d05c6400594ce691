"""End-to-end tests of the corpus pipeline, from raw documents to tokens, with injected edge cases."""

import pytest

import corpus_pipeline
from tests.llm.test_toxicity import insulting
from tests.llm.texts import generate_text, table
from tierwise.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from tierwise.sources.literals import literal_table
from tierwise.sources.scratch import materialize

CLEAN, TOXIC = range(100), range(100, 140)
INJECTED_TEXTS = {
    200: generate_text(0, 60).replace(" ", "  "),
    201: f"{generate_text(1, 60)} end",
    202: insulting(202),
    203: None,
    204: "",
    205: generate_text(205, 50_000),
    None: generate_text(206, 60),
}


def write_corpus(spark, corpus_dir, texts, labels):
    rows = [
        (doc_id, text, None, [None, "a", "b"][n % 3], len(text or ""))
        for n, (doc_id, text) in enumerate(texts)
    ]
    literal_table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    literal_table(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return rows


def test_each_stage_removes_only_expected_documents(spark, out):
    texts = [
        *((n, generate_text(n, 60)) for n in (*CLEAN, 2)),
        *((n, insulting(n)) for n in TOXIC),
        *INJECTED_TEXTS.items(),
    ]
    rows = write_corpus(
        spark, out, texts, [(n, None, int(n in TOXIC)) for n in (*CLEAN, *TOXIC)]
    )
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, out), name)
        outputs[name] = docs.collect()

    def get_doc_ids(name):
        return sorted(-1 if row.doc_id is None else row.doc_id for row in outputs[name])

    assert get_doc_ids("toxicity") == sorted([-1, *CLEAN, 2, 200, 201, 203, 204, 205])
    assert get_doc_ids("exact_dedup") == [-1, *CLEAN[1:], 200, 201, 203, 205]
    assert get_doc_ids("near_dedup") == [-1, *CLEAN[1:], 200, 203, 205]
    words_before, words_after = (
        sum(len((row.text or "").split()) for row in outputs[name])
        for name in ("near_dedup", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert all(row.n_chars == len(row.text) for row in outputs["mixing"])
    assert get_doc_ids("tokenization") == get_doc_ids("mixing") and all(
        row.round_trip for row in outputs["tokenization"]
    )


def test_empty_corpus_produces_no_tokens(spark, out):
    write_corpus(spark, out, [], [])
    assert corpus_pipeline.run(spark, out).count() == 0
