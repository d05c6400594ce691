import pytest
from pyspark.sql import functions as sf

from tests.llm.texts import (
    collect_multiset,
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
)
from tierwise.llm.fingerprints import BottomK, from_hex, to_hex
from tierwise.sources.literals import literal_table


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def collect_estimates(spark, sketcher, pairs):
    a, b = sf.col("a"), sf.col("b")
    pairs_df = literal_table(spark, pairs, "a string, b string")
    sketches = pairs_df.withColumns({"a": sketcher.sketch(a), "b": sketcher.sketch(b)})
    return sketches.select(
        sketcher.resemblance(a, b),
        sketcher.containment(a, b),
        sketcher.distinct_count(a),
    ).collect()


@pytest.mark.parametrize(("words", "tolerance"), [(200, 1e-12), (20_000, 0.12)])
def test_estimates_are_exact_below_k_and_within_tolerance_above(
    spark, words, tolerance
):
    tokens = generate_text(1, 2 * words).split()
    pairs = [
        (" ".join(tokens[:words]), " ".join(tokens[offset : offset + words]))
        for offset in (0, words // 4, words)
    ]
    pairs.append((" ".join(tokens[:words]), " ".join(tokens)))
    for pair, (resemblance, containment, count) in zip(
        pairs, collect_estimates(spark, BottomK(k=512), pairs)
    ):
        a, b = map(shingles, pair)
        assert resemblance == pytest.approx(len(a & b) / len(a | b), abs=tolerance)
        assert containment == pytest.approx(len(a & b) / len(a), abs=tolerance)
        assert count == pytest.approx(len(a), rel=tolerance)


def test_sketch_is_independent_of_chunk_size(spark):
    docs = make_documents_df(
        spark, [generate_text(n_words, n_words) for n_words in (1, 5, 6, 11, 12, 3000)]
    )
    assert collect_multiset(
        BottomK(part_shingles=7).fingerprint(docs)
    ) == collect_multiset(BottomK().fingerprint(docs))


def test_merge_keeps_k_smallest_hashes_per_group(spark):
    sketcher = BottomK(k=16)
    rows = [(seed % 2 or None, generate_text(seed // 4, 40)) for seed in range(40)] + [
        (5, None)
    ]
    sketches = sketcher.fingerprint(table(spark, rows))
    sketch_rows = sketches.collect()
    assert {
        doc_id: row.sketch
        for doc_id, row in collect_by_id(sketcher.merge_by(sketches, "doc_id")).items()
    } == {
        doc_id: sorted(
            {
                value
                for row in sketch_rows
                if row.doc_id == doc_id
                for value in row.sketch
            }
        )[:16]
        for doc_id in (None, 1, 5)
    }


def test_sketches_round_trip_through_hex(spark):
    sketches = BottomK().fingerprint(
        make_documents_df(spark, ["", "a", generate_text(1, 100_000)])
    )
    assert (
        sketches.filter(from_hex(to_hex(sf.col("sketch"))) != sf.col("sketch")).count()
        == 0
    )


def test_handles_edge_case_rows(spark):
    pairs = [
        (None, " "),
        ("", "some words"),
        ("some words", ""),
        ("a b", "a\nb"),
        ("tiny", generate_text(1, 100_000)),
    ]
    estimates = list(map(tuple, collect_estimates(spark, BottomK(), pairs)))
    assert estimates == [(1, 1, 0), (0, 1, 0), (0, 0, 1), (1, 1, 1), (0, None, 1)]
    assert list(
        collect_multiset(
            BottomK().fingerprint(table(spark, [(None, "x " * 50)] * 2))
        ).values()
    ) == [2]
    assert BottomK().fingerprint(table(spark, [])).count() == 0
