import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.texts import (
    collect_multiset,
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
)
from tierwise.llm.copy_index import DedupIndex
from tierwise.llm.cuckoo import CuckooFilter, DigestSet
from tierwise.llm.exact_dedup import drop_duplicates, find_duplicates


def digest(value):
    return hashlib.sha256(str(value).encode()).digest()


def find_false_positive(text):
    """Return a string that triggers a false positive in a cuckoo filter containing only ``text``."""
    cuckoo_filter = CuckooFilter.empty()
    cuckoo_filter.add(digest(text))
    return next(
        str(n)
        for n in range(10**7)
        if digest(n)[:2] == digest(text)[:2] and digest(n) in cuckoo_filter
    )


def brute_force_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return Counter(
        (member[2], min(members)[2], len(members), rank == 0, digest(content).hex())
        for content, members in groups.items()
        for rank, member in enumerate(sorted(members))
    )


def test_cuckoo_filter_resizes_and_removes_deleted_keys():
    digests = DigestSet()
    for number in range(5000):
        digests.add(digest(number))
    assert digests.filter.buckets == 2048
    for number in range(2500, 7500):
        digests.discard(digest(number))
    restored = CuckooFilter(bytes(digests.filter))
    assert all(digest(number) in restored for number in range(2500))
    assert sum(digest(number) in restored for number in range(2500, 22_500)) < 10


@pytest.mark.parametrize("task_chars", [2000, 10**7])
def test_duplicate_groups_match_brute_force(spark, task_chars):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices("ab🙂 \t\n\x0b\x0c\r ", k=rng.randrange(6))))
        for doc_id in range(900)
    ]
    rows += [
        (1000, None),
        (None, "only"),
        (None, "twin"),
        (1001, "twin"),
        (7, "again"),
        (7, "again"),
    ]
    rows += [
        (1002, generate_text(1, 100_000)),
        (1003, generate_text(1, 100_000) + " "),
        (1004, generate_text(1, 100_000) + "."),
    ]
    docs = table(spark, rows)
    expected = brute_force_duplicates(rows)
    assert collect_multiset(find_duplicates(docs, task_chars)) == expected
    deduped_df = drop_duplicates(docs, task_chars)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df.select("doc_id")) == Counter(
        row[:1] for row in expected if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_duplicates(table(spark, [])).count()
        == drop_duplicates(table(spark, [])).count()
        == 0
    )


def test_lookup_rejects_filter_false_positive(spark):
    index = DedupIndex.empty(spark, shards=1).insert(
        make_documents_df(spark, ["known"])
    )
    assert (
        not index.lookup(make_documents_df(spark, [find_false_positive("known")]))
        .first()
        .is_copy
    )


def test_index_reflects_inserts_and_deletes(spark, out):
    initial_index = DedupIndex.empty(spark, shards=2).insert(
        make_documents_df(spark, [f"text {number}" for number in range(300)])
    )
    initial_index.save(out)
    deletes_df = table(
        spark, [(None, "text1"), (9, "text 2"), (9, "text 2"), (0, "never")]
    )
    index = DedupIndex.load(spark, out).delete(deletes_df)
    index = index.insert(table(spark, [(500, "text 2"), (501, "text  3"), (502, None)]))
    result = collect_by_id(
        index.lookup(
            make_documents_df(
                spark, ["text 0", "text 1", "text 2", "text 3", "", "new"]
            )
        )
    )
    assert [result[doc_id].copy_of for doc_id in range(6)] == [
        0,
        None,
        500,
        3,
        502,
        None,
    ]
    assert (
        index.entries.count()
        == sum(len(row["keys"]) for row in index.filters.collect())
        == 300
    )
