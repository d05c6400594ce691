import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import collect_multiset, make_documents_df, generate_text, table
from tierwise.llm import chosen_path, tiles
from tierwise.llm.components import connected_components
from tierwise.llm.jaccard_join import JaccardJoin
from tierwise.llm.shingles import Shingles
from tierwise.sources import scratch
from tierwise.sources.literals import literal_table


def make_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force_clusters(rows, threshold=0.8):
    shingle_sets = [make_shingles(text) for _, text in rows]
    adjacency = [
        {i for i, b in enumerate(shingle_sets) if len(a & b) / len(a | b) >= threshold}
        for a in shingle_sets
    ]
    expected = Counter()
    for (doc_id, _), neighbors in zip(rows, adjacency):
        component = set(neighbors)
        while (
            frontier := set().union(*(adjacency[node] for node in component))
            - component
        ):
            component |= frontier
        cluster_id = min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )
        expected[doc_id, cluster_id, len(component), len(neighbors) - 1] += 1
    return expected


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_shingles_are_independent_of_batching():
    texts = [
        "",
        "one",
        "a b c d",
        "a b c d e",
        "A  b\nc d e",
        "x " * 20,
        generate_text(1, 50),
        "",
    ]
    batched = [hashes.tolist() for hashes in Shingles(texts, 5).sets()]
    assert batched == [Shingles([text], 5).sets()[0].tolist() for text in texts]
    assert list(map(len, batched)) == [len(make_shingles(text)) for text in texts]


@pytest.mark.parametrize("bucket_size", [1000, 16])
def test_clusters_and_link_counts_match_brute_force(spark, bucket_size):
    shared_prefix = generate_text(1, 60)
    chain_words = generate_text(2, 400).split()
    texts = [
        f"{shared_prefix} {generate_text(seed, 1 + seed % 40)}"
        for seed in range(100, 160)
    ]
    texts += [
        apply_random_edits(generate_text(3, 200), seed % 4, seed) for seed in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        apply_random_edits(generate_text(seed // 2, 90), seed % 2 * 2, seed)
        for seed in range(1000, 1060)
    ]
    join = JaccardJoin(bucket_size=bucket_size)
    docs = make_documents_df(spark, texts)
    expected = brute_force_clusters(list(enumerate(texts)))
    assert collect_multiset(join.classes(docs)) == expected
    assert sorted(
        row.doc_id for row in join.drop_near_copies(docs).collect()
    ) == sorted({row[1] for row in expected})


def test_dense_cluster_compares_only_outliers_exhaustively(spark, monkeypatch):
    captured = []
    monkeypatch.setattr(
        tiles,
        "across_crowds",
        lambda *args, original=tiles.across_crowds: captured.append(original(*args))
        or captured[0],
    )
    docs = make_documents_df(
        spark,
        [
            f"{generate_text(1, 30)} {number} {generate_text(2, 30)}"
            for number in range(600)
        ],
    )
    assert collect_multiset(
        JaccardJoin(bucket_size=50).classes(docs).drop("doc_id")
    ) == {(0, 600, 599): 600}
    assert captured[0].filter("side = 0").select("node").distinct().count() <= 6


def test_plans_avoid_auto_broadcast_joins(spark, monkeypatch, capsys):
    def explain_and_materialize(df, path, original=scratch._write_and_read):
        df.explain()
        return original(df, path)

    monkeypatch.setattr(scratch, "_write_and_read", explain_and_materialize)
    docs = make_documents_df(
        spark,
        [
            f"{generate_text(1, 30)} {number} {generate_text(2, 30)}"
            for number in range(600)
        ],
    )
    JaccardJoin(bucket_size=50).classes(docs).explain()
    assert set(re.findall(r"\w+Join\b", capsys.readouterr().out)) == {"SortMergeJoin"}


def test_meets_target_recall_for_pairs_at_threshold(spark):
    texts = [
        generate_text(seed, n_words) for seed in range(1000) for n_words in (44, 54)
    ]
    assert JaccardJoin().classes(make_documents_df(spark, texts)).filter(
        "n_links = 1"
    ).count() >= 0.998 * len(texts)


@pytest.mark.parametrize("depth", [4, 5, 8])
def test_repetitions_with_shared_signatures_meet_target_recall_on_deep_paths(
    spark, monkeypatch, depth
):
    seeds = set()

    def fake_descend(sets, roots, *_):
        seeds.update(row.path for row in roots.collect())
        return [roots.selectExpr("node", "path", "2 AS members", "2 AS load")] * (
            depth - 1
        )

    monkeypatch.setattr(chosen_path, "_descend", fake_descend)
    sets = spark.range(1).selectExpr(
        "id AS node", "1 AS weight", "array(0) AS signature"
    )
    chosen_path.assign_leaf_buckets(sets, threshold=0.8, recall=0.999, bucket_size=1000)
    # Simulate the paths shared by pairs at the threshold: each path branches with probability 0.25
    # and survives only if the two signatures match at its sampled position.
    rng = np.random.default_rng(0)
    match_rate = rng.binomial(64, 0.8, 1_000_000) / 64
    n_paths = np.full(len(match_rate), len(seeds))
    for _ in range(depth):
        n_paths = rng.binomial(n_paths + rng.binomial(n_paths, 0.25), match_rate)
    assert (n_paths > 0).mean() >= 0.999


def test_rejects_unattainable_recall_target(spark):
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardJoin(threshold=0.05).classes(make_documents_df(spark, ["text"]))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (None, "alone"),
        (None, "twin"),
        (1, "Twin"),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "again"),
        (5, "again"),
    ]
    rows += [
        (6, long_text),
        (7, apply_random_edits(long_text, 500, 1)),
        (8, f"{generate_text(1, 50_000)} {generate_text(2, 50_000)}"),
    ]
    docs = table(spark, rows)
    assert collect_multiset(JaccardJoin().classes(docs)) == brute_force_clusters(rows)
    deduped_df = JaccardJoin().drop_near_copies(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [None, 1, 2, 5, 6, 8]
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classes(table(spark, [])).count() == 0


def test_long_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(501, 500)]
    roots = dict(
        connected_components(
            literal_table(spark, edges, "node long, root long")
        ).collect()
    )
    assert roots == {**dict.fromkeys(range(1, 200), 0), 501: 500}
