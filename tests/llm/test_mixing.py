import random
from collections import Counter
from dataclasses import replace
from itertools import cycle

import pytest
from pyspark.sql import functions as sf

from tests.llm.texts import collect_multiset, table
from tierwise.llm.mixing import MixtureConfig, cyclic_weights, permute
from tierwise.sources.literals import literal_table

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixtureConfig(volume=1.5, max_epochs=2, block_words=16, shard_blocks=50)


def make_corpus():
    """Build a corpus whose words encode their document ID and position, so they can be traced through mixing."""
    rng = random.Random(0)
    sources = rng.choices(["a", "B", "c", "é", "hot", None], [1, 3, 3, 2, 9, 2], k=200)
    sizes = [3000, *rng.choices(range(60), k=199)]
    rows = [
        (
            doc_id,
            " \n".join(f"{doc_id}.{i}" for i in range(sizes[doc_id])),
            sources[doc_id],
        )
        for doc_id in range(200)
    ]
    return [*rows, (200, None, "a"), (201, "", "silent"), (None, "no id", "c")]


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        s for s in weights if budget * weights[s] / sum(weights.values()) > 2 * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def mix(docs, config=RECIPE):
    return config.mix(docs, cyclic_weights(docs, (5, 2, 1)))


@pytest.fixture(scope="module")
def mixture(spark):
    return mix(table(spark, make_corpus(), SCHEMA))


def test_sources_meet_targets_within_max_epochs(mixture):
    source_by_id = {doc_id: source for doc_id, _, source in make_corpus()}
    sizes = Counter()
    sampled_counts = Counter()
    for _, text, source in make_corpus():
        sizes[source] += len((text or "").split())
    targets = compute_expected_targets(sizes)
    rows = mixture.usage().collect()
    assert len(rows) == len(make_corpus())
    for row in rows:
        source = source_by_id[row.doc_id]
        sampled_counts[source] += row.taken
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 2 * row["size"]
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_block_and_document_word_counts_match_usage(mixture):
    blocks = mixture.blocks().collect()
    assert sorted(50 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert (
        max(Counter((b.source, b.epoch) for b in blocks if len(b.words) != 16).values())
        == 1
    )
    assert (
        max(Counter((b.epoch, word) for b in blocks for word in b.words).values()) == 1
    )
    word_counts = Counter(word for block in blocks for word in block.words)
    words_per_doc = Counter(
        word.split(".")[0] for word in word_counts.elements() if "." in word
    )
    assert (
        +Counter(
            {
                str(r.doc_id): r.taken
                for r in mixture.usage().collect()
                if r.doc_id is not None
            }
        )
        == words_per_doc
    )
    documents = mixture.documents()
    assert documents.columns == mixture.docs.columns
    assert (
        Counter(word for row in documents.collect() for word in row.text.split())
        == word_counts
    )


def test_usage_counts_only_words_packed_into_blocks(mixture):
    filtered = replace(mixture, docs=mixture.docs.filter("doc_id % 2 = 0"))
    packed_counts = Counter(
        int(word.split(".")[0])
        for block in filtered.blocks().collect()
        for word in block.words
    )
    assert (
        packed_counts
        and {row.doc_id: row.taken for row in filtered.usage().collect() if row.taken}
        == packed_counts
    )


def test_shards_preserve_source_proportions(mixture):
    slots = mixture.pieces.select("shard", "slot", "source_no").distinct().collect()
    totals = Counter(row.source_no for row in slots)
    counts = Counter((row.shard, row.source_no) for row in slots)
    for shard in range(len(slots) // 50):
        for source, total in totals.items():
            expected = 50 * total / len(slots)
            assert abs(counts[shard, source] - expected) <= 4 * expected**0.5 + 1


def test_blocks_are_independent_of_input_order_and_partitioning(spark, mixture):
    assert collect_multiset(
        mix(table(spark, make_corpus()[::-1], SCHEMA, partitions=7)).blocks()
    ) == collect_multiset(mixture.blocks())


def test_includes_duplicate_rows_and_excludes_unweighted_sources(spark):
    docs = table(
        spark, [(1, "x y", "a"), (1, "x y", "a"), (2, "z", "b"), (3, "z", "c")], SCHEMA
    )
    weights = literal_table(
        spark, [("a", 1.0), ("b", 0.0), ("absent", 9.0)], "source string, weight double"
    )
    mixture = MixtureConfig(volume=10, max_epochs=3).mix(docs, weights)
    assert collect_multiset(mixture.usage()) == {
        (1, 2, 4, 12.0, 6): 2,
        (2, 1, 1, 0.0, 0): 1,
        (3, 1, 1, 0.0, 0): 1,
    }
    assert collect_multiset(mixture.documents().select("text")) == {("x y",): 6}


def test_empty_input_returns_no_rows(spark):
    mixture = mix(table(spark, [], SCHEMA))
    assert (
        mixture.usage().count()
        == mixture.blocks().count()
        == mixture.documents().count()
        == 0
    )


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_indices_are_permuted(spark, size):
    permuted = [
        row[0]
        for row in spark.range(size)
        .select(permute(sf.col("id"), sf.lit(size), sf.lit(7)))
        .collect()
    ]
    assert sorted(permuted) == list(range(size))
    assert sum(index == new_index for index, new_index in enumerate(permuted)) <= 5
