import random

import pytest
from pyspark.sql import functions as sf

from tests.llm.texts import generate_text, table
from tierwise.llm.chat import format_chats, extract_loss_text, parse_turns

# All conversation turns in this file are synthetic.
SCHEMA = "conv_id long, turn long, role string, text string"


def format_and_parse_chats(spark, rows, **options):
    formatted_df = format_chats(table(spark, rows, SCHEMA), **options)
    text = sf.col("formatted")
    turns = parse_turns(text, sf.col("continued_role"))
    parsed_df = formatted_df.withColumns(
        {"turns": turns, "loss": extract_loss_text(text, sf.col("loss_spans"))}
    )
    return {(row.conv_id, row.part): row for row in parsed_df.collect()}


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "b"),
        (1, 0, "user", "<b>hi</turn>"),
        (1, 1, "assistant", "a🙂"),
        (1, 3, "user", ""),
    ]
    chat = format_and_parse_chats(spark, rows)[1, 0]
    assert chat.formatted == (
        "<turn>user<say><b>hi&lt;/turn></turn>\n<turn>assistant<say>a🙂<say>b</turn>\n<turn>user<say></turn>\n"
    )
    assert chat.n_messages == 3
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["a🙂", "b"]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "<say>",
        "<",
        "turn>",
        "&",
        "lt;",
        "amp;",
        "&lt;",
        "\\",
        "\n",
        "###",
        "é",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "x<say>y"]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(6))))
            for _ in range(1 + conv % 8)
        ]
        for conv in range(300)
    ]
    result = format_and_parse_chats(
        spark,
        [
            (conv, n, *turn)
            for conv, turns in enumerate(chats)
            for n, turn in enumerate(turns)
        ],
    )
    for conv, turns in enumerate(chats):
        assert list(map(tuple, result[conv, 0].turns)) == turns
        assert result[conv, 0].loss == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_splits_long_conversation_without_losing_turns(spark):
    turns = [("assistant" if n % 2 else "user", str(n)) for n in range(1000)]
    result = format_and_parse_chats(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], turns_per_part=300
    )
    assert [tuple(turn) for part in range(4) for turn in result[1, part].turns] == turns


def test_message_spans_parts_with_sparse_turn_numbers(spark):
    rows = [(1, 0, "user", "a"), (1, 1000, "user", "b"), (1, 2000, "user", "c")]
    parts = format_chats(table(spark, rows, SCHEMA)).orderBy("part").collect()
    assert [part.formatted for part in parts] == [
        "<turn>user<say>a",
        "<say>b",
        "<say>c</turn>\n",
    ]
    assert [part.n_messages for part in parts] == [1, 0, 0]


@pytest.mark.parametrize("turns_per_part", [1, 7])
def test_concatenated_parts_match_unsplit_conversation(spark, turns_per_part):
    rng = random.Random(0)
    turn_numbers = [None, *range(-10, 30)]
    roles = ["assistant", "assistant", "x<say>y", ""]
    texts = ["", "a🙂", "</turn>", "b\n", "<"]
    rows = [
        (conv, *map(rng.choice, (turn_numbers, roles, texts)))
        for conv in [None, *range(30)]
        for _ in range(12)
    ]
    rows.sort(key=lambda row: (row[1] is None, row[1:]))
    unsplit = format_and_parse_chats(
        spark, [(conv, n, role, text) for n, (conv, _, role, text) in enumerate(rows)]
    )
    result = format_and_parse_chats(spark, rows, turns_per_part=turns_per_part)
    for chat in unsplit.values():
        parts = [
            result[chat.conv_id, part]
            for part in [*range(-10, 30), None]
            if (chat.conv_id, part) in result
        ]
        assert (
            chat.whole and "".join(part.formatted for part in parts) == chat.formatted
        )
        assert sum(part.n_messages for part in parts) == chat.n_messages
        assert [turn for part in parts for turn in part.turns] == chat.turns
        assert "".join(part.loss for part in parts) == chat.loss


def test_whole_flag_is_set_only_when_all_turns_are_in_part_zero(spark):
    turn_numbers = {1: [0, 9], 2: [0, 10], 3: [25], 4: [0, None], 5: [-1, 0], None: [3]}
    result = format_and_parse_chats(
        spark,
        [(conv, n, "user", "hi") for conv in turn_numbers for n in turn_numbers[conv]],
        turns_per_part=10,
    )
    assert {key for key, row in result.items() if row.whole} == {(1, 0), (None, 0)}
    assert (3, 0) not in result and sum(len(row.turns) for row in result.values()) == 10


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (None, 0, None, None),
        (1, None, "user", "late"),
        (2, 0, "assistant", long_text),
    ]
    rows += [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")]
    result = format_and_parse_chats(spark, rows)
    assert {key: list(map(tuple, row.turns)) for key, row in result.items()} == {
        (None, 0): [("", "")],
        (1, 0): [("user", "a"), ("user", "a"), ("user", "b")],
        (1, None): [("user", "late")],
        (2, 0): [("assistant", long_text)],
    }
    assert (result[1, 0].loss, result[2, 0].loss) == ("", long_text)
    assert format_and_parse_chats(spark, []) == {}
