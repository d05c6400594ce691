import random
from itertools import product

import numpy as np
import pytest

from tests.llm.texts import collect_by_id, make_documents_df, generate_text, table
from tierwise.llm.crf import SequenceBatch, Crf, pair_marginals
from tierwise.llm.toxicity import ToxicityModel

# Nonsense words that stand in for real insults.
INSULTS = ("grobfax", "grobfen", "grobfut", "xulpic")
LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        insulting(seed) if seed % 4 == 0 else generate_text(seed, 60)
        for seed in range(200)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(200)] + [
        (0, 1),
        (4, 0),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    return ToxicityModel.fit(
        make_documents_df(spark, [*texts, None]), table(spark, labels, LABELS_SCHEMA)
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = (1, 4, 6)
    transitions = rng.normal(size=(3, 2))
    emissions = rng.normal(size=sum(lengths)) * 3
    is_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    tag_sequences = np.array(list(product((0, 1), repeat=len(is_start))))
    prev_tags = np.where(is_start, 2, np.roll(tag_sequences, 1, axis=1))
    weights = np.exp(
        tag_sequences @ emissions + transitions[prev_tags, tag_sequences].sum(axis=1)
    )
    marginals = pair_marginals(emissions, is_start, transitions)[:, 1].sum(axis=0)
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())


def test_transitions_propagate_tag_to_ambiguous_token():
    def make_batch(*sequences):
        return SequenceBatch(
            np.concatenate(sequences)[None],
            np.concatenate([np.arange(len(s)) == 0 for s in sequences]),
        )

    crf = Crf.fit(
        make_batch(*[[1, 3], [2, 3]] * 50),
        np.array([True, True, False, False] * 50),
        0.1,
        50,
    )
    assert (crf.marginals(make_batch([1, 3], [2, 3])) > 0.5).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_classifies_unseen_texts(spark, model):
    texts = [
        insulting(seed) if seed % 2 else generate_text(seed, 60)
        for seed in range(1000, 1060)
    ]
    rows = collect_by_id(model.score(make_documents_df(spark, texts)))
    assert [rows[doc_id].score >= 0.3 for doc_id in range(60)] == [False, True] * 30


def test_spans_use_code_point_offsets_and_cover_unseen_inflections(spark, model):
    text = "🙂 bäke lomi GROBFAX, xulpic! nura sote grobfoo"
    spans = model.score(make_documents_df(spark, [text])).first().spans
    assert [text[span.start : span.end] for span in spans] == [
        "GROBFAX, xulpic",
        "grobfoo",
    ]


def test_long_texts_are_not_truncated(spark, model):
    clean_text = generate_text(7, 200_000)
    rows = collect_by_id(
        model.score(
            make_documents_df(
                spark, [clean_text, f"{clean_text} grobfax xulpic grobfen"]
            )
        )
    )
    assert rows[0].score < 0.3 < rows[1].score


@pytest.mark.parametrize("one_is_toxic", [False, True])
def test_training_labels_determine_whether_single_insult_is_toxic(spark, one_is_toxic):
    def make_texts(seeds):
        generators = (
            insulting,
            lambda seed: f"{generate_text(seed, 200)} {INSULTS[seed // 10 % 4]}",
            lambda seed: generate_text(seed, 200),
        )
        return [generators[(seed % 10 > 2) + (seed % 10 > 3)](seed) for seed in seeds]

    expected = [True] * 3 + [one_is_toxic] + [False] * 6
    labels_df = table(
        spark, [(seed, int(expected[seed % 10])) for seed in range(300)], LABELS_SCHEMA
    )
    fitted_model = ToxicityModel.fit(
        make_documents_df(spark, make_texts(range(300))), labels_df
    )
    rows = collect_by_id(
        fitted_model.score(make_documents_df(spark, make_texts(range(500, 540))))
    )
    assert [rows[doc_id].score >= 0.3 for doc_id in range(40)] == expected * 4


def test_handles_nulls_duplicates_and_empty_input(spark, model):
    docs = table(
        spark, [(None, None), (1, ""), (1, ""), (2, " ?! "), (3, insulting(1))]
    )
    assert sorted(row.score for row in model.score(docs).collect())[:4] == [0] * 4
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 4
    assert model.score(table(spark, [])).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0), (1, 0)]])
def test_scores_are_zero_unless_trained_on_both_classes(spark, labels):
    docs = make_documents_df(spark, [insulting(0), generate_text(1, 30)])
    assert [
        row.score
        for row in ToxicityModel.fit(docs, table(spark, labels, LABELS_SCHEMA))
        .score(docs)
        .collect()
    ] == [0, 0]
