import hashlib
import os.path
import random
import string
import unicodedata
from collections import Counter

import pytest

from tests.llm.texts import collect_multiset, collect_by_id, generate_text, table
from tierwise.llm.line_dedup import drop_repeated_lines
from tierwise.llm.suffix_array import compute_lcp, sort_suffixes
from tierwise.sources.literals import literal_table


def shared(first, second):
    return len(os.path.commonprefix([first, second]))


def has_content(line):
    return not all(
        char.isspace()
        or char in string.punctuation
        or "P" in unicodedata.category(char)
        for char in line
    )


def brute_force_line_dedup(texts):
    """Return (deduplicated text, line count, removed line indices, longest repeat length) per text, in input order."""
    docs = [text.split("\n") for text in texts]
    positions = [
        (doc_id, line_no)
        for doc_id, lines in enumerate(docs)
        for line_no in range(len(lines))
    ]
    removed_by_doc = [set() for _ in docs]
    longest_repeats = [0 for _ in docs]
    for doc_id, line_no in positions:
        for other_id, other_line_no in set(positions) - {(doc_id, line_no)}:
            lcp = shared(docs[doc_id][line_no:], docs[other_id][other_line_no:])
            longest_repeats[doc_id] = max(longest_repeats[doc_id], lcp)
            if (other_id, other_line_no) < (doc_id, line_no) and any(
                map(has_content, docs[doc_id][line_no : line_no + lcp])
            ):
                removed_by_doc[doc_id] |= set(range(line_no, line_no + lcp))
    return [
        (
            "\n".join(line for i, line in enumerate(lines) if i not in removed),
            len(lines),
            tuple(sorted(removed)),
            repeat,
        )
        for lines, removed, repeat in zip(docs, removed_by_doc, longest_repeats)
    ]


def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    rng = random.Random(4)
    base = "".join(rng.choices("ab", k=14))
    words = [
        base,
        base,
        base[:-1] + "c",
        "c" + base[3:],
        "a" * 11,
        "ab" * 6,
        "a",
        "banana",
    ]
    rows, suffixes = [], {}
    for word in words:
        symbols = [hashlib.md5(letter.encode()).digest() for letter in word]
        for i, symbol in enumerate(symbols):
            suffixes[len(rows)] = symbols[i:]
            rows.append((len(rows), len(word) - i, symbol))
    ranked_df = sort_suffixes(
        literal_table(spark, rows, "position long, remaining int, symbol binary")
    )
    sorted_suffixes = sorted(suffixes.values())
    assert {row.position: row.rank for row in ranked_df.collect()} == {
        position: sorted_suffixes.index(suffix) for position, suffix in suffixes.items()
    }
    lcps = [0, *map(shared, sorted_suffixes, sorted_suffixes[1:]), 0]
    assert {
        row.rank: (row.lcp, row.repeat) for row in compute_lcp(ranked_df).collect()
    } == {
        rank: (lcps[rank], max(lcps[rank : rank + 2]))
        for rank in map(sorted_suffixes.index, sorted_suffixes)
    }


@pytest.mark.parametrize("seed", [1, 12])
def test_line_dedup_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    lines = ["", "}", "ab", "größe", "a long repeated line"]
    texts = [
        "\n".join(
            rng.choice(lines) if rng.random() < 0.9 else str(rng.random())
            for _ in range(n_lines)
        )
        for n_lines in rng.choices(range(1, 9), k=50)
    ]
    texts += texts[:5]
    expected = Counter(
        (doc_id, *row) for doc_id, row in enumerate(brute_force_line_dedup(texts))
    )
    assert (
        collect_multiset(drop_repeated_lines(table(spark, list(enumerate(texts)))))
        == expected
    )


def test_deduplicates_short_lines_but_preserves_blank_and_punctuation_lines(spark):
    short_lines = ["Home", "7", "是", "🙂"]
    exempt_lines = ["", "}", "=" * 80, " \t " * 30, "« … »\n\n---"]
    prefixes = [f"top {n}\n{exempt_lines[n % 5]}\nmiddle {n}" for n in range(60)]
    texts = [f"{prefixes[n]}\n{short_lines[n % 4]}\nend {n}" for n in range(60)]
    rows = collect_by_id(drop_repeated_lines(table(spark, list(enumerate(texts)))))
    assert [rows[n].text for n in range(60)] == texts[:4] + [
        f"{prefixes[n]}\nend {n}" for n in range(4, 60)
    ]


def test_handles_edge_case_rows(spark):
    line = generate_text(1, 20)
    other_line = generate_text(2, 20)
    long_text = "\n".join(f"line {number}" for number in range(30_000))
    rows = [
        (None, line),
        (5, f"{line}\nshort"),
        (5, f"{line}\nshort"),
        (7, f"short\n{other_line}\n{other_line}"),
    ]
    rows += [(8, None), (9, ""), (10, f"{long_text}\n{line}")]
    result_df = drop_repeated_lines(table(spark, rows)).cache()
    assert result_df.count() == len(rows)
    assert {doc_id: row.text for doc_id, row in collect_by_id(result_df).items()} == {
        None: "",
        5: f"{line}\nshort",
        7: other_line,
        8: "",
        9: "",
        10: long_text,
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(table(spark, [])).count() == 0
