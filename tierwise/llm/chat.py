"""Format conversations for training and parse them back, using only native Spark expressions.

A message is ``<turn>role<say>text</turn>`` plus a newline. Consecutive turns with the same role are merged into one
message, in which each text keeps its own ``<say>``. A marker inside a role or text has its ``<`` escaped as ``&lt;``,
and an ``&`` that could be mistaken for an escape sequence is escaped as ``&amp;``. This prevents turn injection and
keeps the format lossless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as sf

from tierwise.llm.expressions import let

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>"
_MESSAGE_END = f"{CLOSE}\n"


def format_chats(
    turns: DataFrame, target_role: str = "assistant", turns_per_part: int = 512
) -> DataFrame:
    """Return the ``formatted`` text, n_messages and the loss_spans of ``target_role`` texts per conv_id and part.

    ``turns`` has conv_id, turn, role and text columns. Part n starts at turn number ``n * turns_per_part``, so a very
    long conversation is split across rows and tasks. ``whole`` is true if the row is part 0 and is the only part.
    Span start and end are code point offsets with an exclusive end, as in a Python slice.

    Concatenating the parts in order gives the same text for any part size. A message may therefore continue into the
    next part, which records its role as ``continued_role``. It counts towards n_messages in the part where it starts.

    A null role or text is treated as empty. Turns with a null number sort last, in a null part, and all rows with a
    null conv_id form one conversation. Rows with duplicate turn numbers are all kept, ordered by role and text.
    """
    merged = let(
        sf.transform("turns.text", escape),
        lambda texts: _merge_consecutive_turns(
            sf.transform("turns.role", escape), texts
        ),
    )
    parts = _split_into_parts(turns, turns_per_part).withColumn("messages", merged)
    is_continuation = sf.col("continued_role").isNotNull()
    return parts.select(
        "conv_id",
        "part",
        "whole",
        _render_messages(sf.col("messages"), is_continuation, sf.col("runs_on")).alias(
            "formatted"
        ),
        (sf.size("messages") - is_continuation.cast("int")).alias("n_messages"),
        _compute_loss_spans(
            sf.col("messages"), is_continuation, escape(sf.lit(target_role))
        ).alias("loss_spans"),
        "continued_role",
    )


def parse_turns(formatted: Column, continued_role: Column | None = None) -> Column:
    """Parse formatted text into its original (role, text) turns. Pass ``continued_role`` to parse a single part."""

    def parse_message(fields: Column) -> Column:
        role = unescape(fields[0]).alias("role")
        texts = sf.slice(fields, 2, sf.size(fields))
        return sf.transform(
            texts, lambda text: sf.struct(role, unescape(text).alias("text"))
        )

    if continued_role is not None:
        prefix = sf.concat(sf.lit(OPEN), escape(continued_role))
        formatted = sf.concat(sf.coalesce(prefix, sf.lit("")), formatted)
    bodies = sf.regexp_extract_all(
        formatted, sf.lit(rf"(?s){OPEN}(.*?)(?:{CLOSE}|\z)"), 1
    )
    return sf.flatten(
        sf.transform(
            sf.transform(bodies, lambda body: sf.split(body, SAY)), parse_message
        )
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without a separator."""
    texts = sf.transform(
        loss_spans,
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return sf.array_join(sf.transform(texts, unescape), "")


def escape(text: Column) -> Column:
    """Escape chat markers and ambiguous ampersands. Other markup is preserved so that models learn it unchanged."""
    amp_escaped = sf.regexp_replace(text, "&(?=amp;|lt;)", "&amp;")
    return sf.regexp_replace(amp_escaped, f"(?={OPEN}|{SAY}|{CLOSE})<", "&lt;")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return sf.replace(
        sf.replace(text, sf.lit("&lt;"), sf.lit("<")), sf.lit("&amp;"), sf.lit("&")
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect each part's sorted ``turns``. Adjacent roles are unioned in as null-turn rows to share the shuffle."""
    turns_with_part = turns.select(
        "conv_id",
        sf.floor(sf.col("turn") / turns_per_part).alias("part"),
        sf.expr(
            "struct(turn, coalesce(role, '') AS role, coalesce(text, '') AS text) AS turn"
        ),
    )
    role_aggs = (sf.max(name).alias(name) for name in ("role_before", "role_after"))
    return (
        turns_with_part.unionByName(
            _get_adjacent_roles(turns_with_part), allowMissingColumns=True
        )
        .groupBy("conv_id", "part")
        .agg(sf.sort_array(sf.collect_list("turn")).alias("turns"), *role_aggs)
        .selectExpr(
            *("conv_id", "part", "turns"),
            "part <=> 0 AND role_before IS NULL AND role_after IS NULL AS whole",
            "CASE WHEN role_before = turns[0].role THEN role_before END AS continued_role",
            "role_after <=> element_at(turns, -1).role AS runs_on",
        )
    )


def _get_adjacent_roles(turns: DataFrame) -> DataFrame:
    """Return the roles just before and after each part that has a neighbour. Text is kept out of the window."""
    turn_role = sf.struct("turn.turn", "turn.role")
    bounds = turns.groupBy("conv_id", "part").agg(
        sf.min(turn_role).alias("first"), sf.max(turn_role).alias("last")
    )
    part_window = Window.partitionBy("conv_id").orderBy(sf.asc_nulls_last("part"))
    return bounds.select(
        "conv_id",
        "part",
        sf.lag("last.role").over(part_window).alias("role_before"),
        sf.lead("first.role").over(part_window).alias("role_after"),
    ).filter("role_before IS NOT NULL OR role_after IS NOT NULL")


def _merge_consecutive_turns(roles: Column, texts: Column) -> Column:
    """Merge consecutive same-role turns into messages. Roles are run-length encoded to avoid copying texts."""

    def add_turn(runs: Column, role: Column) -> Column:
        last = sf.try_element_at(runs, sf.lit(-1))
        extended = sf.array_append(
            sf.slice(runs, 1, sf.size(runs) - 1),
            last.withField("length", last["length"] + 1),
        )
        start = sf.coalesce(last["first"] + last["length"], sf.lit(1))
        appended = sf.array_append(
            runs,
            sf.struct(
                role.alias("role"), start.alias("first"), sf.lit(1).alias("length")
            ),
        )
        return sf.when(last["role"] == role, extended).otherwise(appended)

    def build_message(run: Column) -> Column:
        return sf.struct(
            run["role"].alias("role"),
            sf.slice(texts, run["first"], run["length"]).alias("texts"),
        )

    empty_runs = sf.array().cast("array<struct<role: string, first: int, length: int>>")
    return sf.transform(sf.aggregate(roles, empty_runs, add_turn), build_message)


def _render_messages(
    messages: Column, is_continuation: Column, continues_in_next: Column
) -> Column:
    """Render a part's text, omitting the prefix or suffix where a message crosses a part boundary."""

    def render(message: Column, index: Column) -> Column:
        prefix = sf.when(is_continuation & (index == 0), "").otherwise(
            sf.concat(sf.lit(OPEN), message["role"])
        )
        suffix = sf.when(
            continues_in_next & (index == sf.size(messages) - 1), ""
        ).otherwise(_MESSAGE_END)
        return sf.concat(sf.concat_ws(SAY, prefix, message["texts"]), suffix)

    return sf.array_join(sf.transform(messages, render), "")


def _compute_loss_spans(
    messages: Column, is_continuation: Column, target_role: Column
) -> Column:
    """Compute the start and end offsets of each ``target_role`` text in the rendered output."""

    def advance(state: Column, delta: Column | int) -> Column:
        return state.withField("at", state["at"] + delta)

    def scan_message(state: Column, message: Column) -> Column:
        def scan_text(acc: Column, length: Column) -> Column:
            start = acc["at"] + len(SAY)
            appended = sf.array_append(
                acc["spans"],
                sf.struct(start.alias("start"), (start + length).alias("end")),
            )
            spans = sf.when(message["role"] == target_role, appended).otherwise(
                acc["spans"]
            )
            return sf.struct((start + length).alias("at"), spans.alias("spans"))

        after_prefix = advance(state, sf.length(message["role"]) + len(OPEN))
        lengths = sf.transform(message["texts"], lambda text: sf.length(text))
        return sf.aggregate(
            lengths,
            after_prefix,
            scan_text,
            lambda acc: advance(acc, len(_MESSAGE_END)),
        )

    initial_state = sf.expr(
        "struct(0 AS at, cast(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    omitted_length = sf.when(
        is_continuation, sf.length(messages[0]["role"]) + len(OPEN)
    ).otherwise(0)
    return sf.aggregate(
        messages,
        advance(initial_state, -omitted_length),
        scan_message,
        lambda state: state["spans"],
    )
