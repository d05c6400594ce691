import random
import re

import pytest

from tests.llm.texts import collect_by_id, make_documents_df, generate_text, table
from tierwise.llm.license_templates import PHRASES, TEMPLATES, Template
from tierwise.llm.licenses import scan_licenses


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text),
    )


def labels(spark, texts):
    rows = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    return [
        {match.label: match.score for match in rows[doc_id].matches}
        for doc_id in range(len(texts))
    ]


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "cc by",
        "General Public",
        "license",
        "all rights",
        "reserved",
        "ccé",
        "K",
        "by ",
    ]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(" -_\n") for _ in range(40))
        for _ in range(100)
    ]
    rows = collect_by_id(scan_licenses(make_documents_df(spark, texts), PHRASES))
    for doc_id, tokens in enumerate(map(words, texts)):
        phrases = [(phrase.label, words(phrase.wording)) for phrase in PHRASES]
        expected = [
            (i, label)
            for i in range(len(tokens))
            for label, ngram in phrases
            if tokens[i : i + len(ngram)] == ngram
        ]
        assert rows[doc_id].n_words == len(tokens)
        assert [
            (match.first_word, match.label) for match in rows[doc_id].matches
        ] == expected


def test_every_template_matches_when_embedded_in_text(spark):
    result = labels(
        spark,
        [
            f"{generate_text(1, 30)} {''.join(template.parts())} {generate_text(2, 30)}"
            for template in TEMPLATES
        ],
    )
    assert [
        scores.get(template.label) for scores, template in zip(result, TEMPLATES)
    ] == [1.0] * len(TEMPLATES)


def test_fuzzy_match_requires_exact_key_phrases(spark):
    reworded, other_version, scattered = labels(
        spark,
        [
            "Distributed under the Apache License (see below), Version 2.0",
            "Licensed under the Apache License, Version 1.1",
            f"Licensed under the Apache License {generate_text(1, 20)} Version 2.0",
        ],
    )
    assert 0.5 < reworded["apache-2.0"] < 1
    assert other_version == scattered == {}


def test_labels_truncated_notice_regardless_of_frequency(spark):
    result = labels(
        spark,
        [f"MIT License\n{generate_text(seed, 10)}" for seed in range(50)]
        + ["under the bridge"],
    )
    assert [set(scores) for scores in result] == [{"mit"}] * 50 + [set()]
    assert 0 < result[0]["mit"] < 0.5


def test_lower_scoring_match_does_not_replace_best_match_for_label(spark):
    (scores,) = labels(
        spark,
        [
            f"under the GNU General Public License, version 2 {generate_text(1, 6)} version 2"
        ],
    )
    assert scores["gpl-2.0"] == 1.0


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "CC-BY"),
        (2, "CC-BY"),
        (3, f"{generate_text(1, 200_000)} All rights reserved"),
    ]
    result = scan_licenses(table(spark, rows)).collect()
    actual = sorted(
        (row.n_words, [match.first_word for match in row.matches]) for row in result
    )
    assert actual == [(0, []), (0, []), (2, [0]), (2, [0]), (200_003, [200_000])]
    assert scan_licenses(table(spark, [])).count() == 0


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(
            make_documents_df(spark, ["text"]),
            [Template("loose", "nothing is mandatory")],
        )
