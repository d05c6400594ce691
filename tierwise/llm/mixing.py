"""Mix sources according to target weights and pack them into shards of fixed-length word blocks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as sf

from tierwise.llm.corpus import WHITESPACE, document_key, text_or_empty, split_words
from tierwise.llm.expressions import indices, let, with_prefix_sum
from tierwise.operators.ranking import with_row_index
from tierwise.sources.scratch import materialize

_TICKETS_PER_ROW = 4096
_SHUFFLE_ROUNDS = 24


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the distinct sources, ordered by code point with nulls last."""
    index = (
        sf.row_number().over(Window.orderBy(sf.asc_nulls_last("source"))) - 1
    ) % len(cycle)
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", sf.lit(list(map(float, cycle)))[index])
    )


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling and packing settings for a data mixture.

    The total budget, ``volume`` times the corpus word count, is allocated to sources by weight. Each source is capped
    at ``max_epochs`` times its own word count, and any excess is redistributed to the others. A source's documents are
    packed in pseudorandom order into blocks of ``block_words`` words. Only its last block in each epoch can be shorter.
    """

    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.volume < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(f"a setting is out of range: {self}")

    def mix(self, docs: DataFrame, weights: DataFrame) -> Mixture:
        """Deterministically mix ``docs``, which must include a source column, by ``weights`` (source, weight).

        Each source contributes its target word count, rounded to an integer. Null is treated as a regular source, and
        sources without a positive weight contribute nothing. Words are split on ASCII whitespace, and a null text has
        no words. Duplicate rows are sampled as separate documents.
        """
        size = sf.size(split_words(text_or_empty())).cast("long").alias("size")
        doc_sizes = materialize(
            docs.select(
                _document_source_key(),
                size,
                sf.monotonically_increasing_id().alias("row"),
            ),
            "sizes",
        )
        sources = materialize(self._targets(doc_sizes, weights), "sources")
        rows = materialize(self._line_up(doc_sizes, sources), "lined_up")
        pieces = (
            self._slots(sources)
            .join(self._pack(rows), ["source_no", "block"])
            .filter("offset < length")
        )
        pieces = pieces.withColumn(
            "n_words", sf.expr("least(n_words, length - offset)")
        ).drop("length")
        return Mixture(docs, rows, pieces)

    def _targets(self, doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute each source's target word count by water-filling.

        Sources reach their caps in order of words per unit of weight, and each capped source raises the others' share.
        """
        source_sizes = doc_sizes.groupBy("identity.source").agg(
            sf.sum("size").alias("source_size")
        )
        valid_weights = (
            weights.filter("weight > 0")
            .groupBy(sf.expr("source AS named"))
            .agg(sf.expr("max(weight) AS weight"))
        )
        sources = source_sizes.join(valid_weights, sf.expr("source <=> named"), "left")
        cap = sf.when(
            sf.col("weight") > 0, self.max_epochs * sf.col("source_size")
        ).otherwise(0)
        cap_per_weight = cap / sf.col("weight")
        global_window = Window.partitionBy()
        allocated = sf.sum(cap).over(Window.orderBy(cap_per_weight, "source")) - cap
        remaining_weight = sf.sum("weight").over(
            Window.orderBy(cap_per_weight.desc(), sf.desc("source"))
        )
        levels = sources.withColumn(
            "level",
            (self.volume * sf.sum("source_size").over(global_window) - allocated)
            / remaining_weight,
        )
        return levels.select(
            "source",
            "source_size",
            sf.row_number().over(Window.orderBy("source")).alias("source_no"),
            sf.least(
                cap.cast("double"),
                sf.col("weight") * sf.max("level").over(global_window),
            ).alias("target"),
        )

    def _line_up(self, doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
        """Order each source's rows pseudorandomly and add ``start``, the row's word offset within its source."""
        rows = doc_sizes.join(sources, sf.expr("identity.source <=> source")).drop(
            "source"
        )
        rows = rows.withColumn("lot", sf.xxhash64(sf.lit(self.seed), "identity"))
        return with_prefix_sum(
            rows,
            "start",
            sf.col("size"),
            ["source_no"],
            sf.shiftright("lot", 52),
            ["lot", "row"],
        )

    def _pack(self, rows: DataFrame) -> DataFrame:
        """Split rows into pieces at block boundaries.

        A piece starts at ``first_word`` in its document and at ``offset`` in its block.
        """
        width = self.block_words
        block_expr = f"explode(sequence(start div {width}, (start + size - 1) div {width})) AS block"
        overlaps = rows.filter("size > 0").selectExpr("*", block_expr)
        return overlaps.selectExpr(
            *("source_no", "block", "row", "identity"),
            f"greatest(block * {width} - start, 0) AS first_word",
            f"greatest(start - block * {width}, 0) AS offset",
            f"least(start + size, (block + 1) * {width}) - greatest(start, block * {width}) AS n_words",
        )

    def _slots(self, sources: DataFrame) -> DataFrame:
        """Assign a source, epoch, block index and ``length`` in words to each slot of each shard.

        A source's slots are numbered across shards, and each epoch maps those numbers through a permutation of the
        source's full blocks. The trailing partial block is not permuted.
        """
        width = self.block_words
        quotas = sources.filter("round(target) > 0").selectExpr(
            "source_no",
            "source_size",
            "bigint(round(target)) AS quota",
            f"(source_size + {width - 1}) div {width} AS n_blocks",
            f"quota div source_size * n_blocks + (quota % source_size + {width - 1}) div {width} AS n_slots",
        )
        slots = with_prefix_sum(
            self._draw_sources(quotas),
            "draw",
            sf.lit(1),
            ["source_no"],
            sf.col("shard"),
            ["slot"],
        )
        assignments = slots.join(quotas, "source_no").selectExpr(
            *("shard", "slot", "source_no"),
            f"source_size div {width} AS n_full",
            "draw div n_blocks AS epoch",
            "draw % n_blocks AS turn",
            f"least({width}, quota - epoch * source_size - turn * {width}) AS length",
        )
        key = sf.xxhash64(sf.lit(self.seed), "source_no", "epoch")
        index, n_full = sf.col("turn"), sf.col("n_full")
        block = sf.when(index < n_full, permute(index, n_full, key)).otherwise(index)
        return assignments.select(
            "shard", "slot", "source_no", "epoch", block.alias("block"), "length"
        )

    def _draw_sources(self, quotas: DataFrame) -> DataFrame:
        """Assign sources to shard slots by sampling without replacement from ``n_slots`` entries per source.

        Per-shard counts are therefore multinomial, conditioned on the totals. Sampling with replacement would miss a
        small source's target and could exceed its epoch limit.
        """
        batch_starts = sf.explode(indices(sf.col("n_slots"), _TICKETS_PER_ROW)).alias(
            "first"
        )
        source_slots = (
            quotas.select("source_no", "n_slots", batch_starts)
            .repartition(
                quotas.sparkSession.sparkContext.defaultParallelism,
                "source_no",
                "first",
            )
            .withColumn(
                "last", sf.least(sf.col("first") + _TICKETS_PER_ROW, "n_slots") - 1
            )
            .selectExpr("source_no", "explode(sequence(first, last)) AS ticket")
        )
        hashed = source_slots.withColumn(
            "lot", sf.xxhash64(sf.lit(self.seed), "source_no", "ticket")
        )
        indexed = with_row_index(
            hashed, [sf.col("lot"), sf.col("source_no"), sf.col("ticket")]
        )
        return indexed.selectExpr(
            "source_no",
            f"position div {self.shard_blocks} AS shard",
            f"position % {self.shard_blocks} AS slot",
        )


@dataclass(frozen=True)
class Mixture:
    """A mixing plan that maps ``pieces`` of the input ``rows`` to shard slots. Document text is read lazily."""

    docs: DataFrame
    rows: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target and the sampled word count, including repeats, per input row.

        Words are counted in the packed :meth:`blocks`, so the counts reflect the actual output.
        """
        counts = (
            self._packed()
            .select(sf.inline("parts"))
            .groupBy("row")
            .agg(sf.sum(sf.size("words")).alias("taken"))
        )
        return self.rows.join(counts, "row", "left").selectExpr(
            "identity.key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        )

    def blocks(self) -> DataFrame:
        """Return the mixed data: one row per shard and slot, with the block's source, epoch, words and doc_ids."""
        return self._packed().selectExpr(
            "* EXCEPT (parts)",
            "flatten(parts.words) AS words",
            "parts.doc_id AS doc_ids",
        )

    def documents(self) -> DataFrame:
        """Return each input row, with all columns, once per epoch that samples it, keeping only the sampled words."""
        doc_epochs = self.pieces.groupBy("identity", "row", "epoch").agg(
            sf.sum("n_words").alias("taken"),
            sf.expr("sort_array(collect_list(struct(first_word, n_words))) AS cuts"),
        )
        doc_epochs = doc_epochs.join(self.rows.select("row", "size"), "row").withColumn(
            "whole", sf.expr("taken = size")
        )
        rows = self._with_docs(doc_epochs, "whole", "cuts").select(
            "doc", sf.inline("wanted")
        )
        text = sf.when(sf.col("whole"), sf.col("doc.text")).otherwise(
            _extract_excerpts(sf.col("doc.text"), sf.col("cuts"))
        )
        return rows.select(sf.col("doc").withField("text", text).alias("doc")).select(
            "doc.*"
        )

    def _packed(self) -> DataFrame:
        """Return each block with its ordered ``parts``: the row, doc_id and words of every piece.

        Each piece is shuffled once for all epochs, as a single string, which is far smaller than an array.
        """

        def attach_text(words: Column, piece: Column) -> Column:
            longest_span = sf.slice(
                words, piece["first_word"] + 1, sf.array_max(piece["uses"]["n_words"])
            )
            return piece.withField("text", sf.array_join(longest_span, " "))

        keys = ("block", "offset", "first_word")
        uses = "collect_list(struct(shard, slot, epoch, n_words)) AS uses"
        joined = self._with_docs(
            self.pieces.groupBy("identity", "row", *keys).agg(sf.expr(uses)),
            *keys,
            "uses",
        )
        excerpts = let(
            split_words(sf.col("doc.text")),
            lambda words: sf.transform(
                "wanted", lambda piece: attach_text(words, piece)
            ),
        )
        pieces = joined.select(
            "row", "doc.doc_id", "doc.source", sf.inline(excerpts)
        ).repartition("source", "block")
        exploded = pieces.select("*", sf.inline("uses")).withColumn(
            "words", sf.expr("slice(split(text, ' '), 1, n_words)")
        )
        parts = sf.expr(
            "sort_array(collect_list(struct(offset, row, doc_id, words))) AS parts"
        )
        return (
            exploded.groupBy("shard", "slot", "source", "epoch", "block")
            .agg(parts)
            .drop("block")
        )

    def _with_docs(self, selections: DataFrame, *fields: str) -> DataFrame:
        """Collect ``fields`` into a ``wanted`` array per sampled row, and join the input row as ``doc``.

        Aggregating before the join ensures that a long text is shuffled only once.
        """
        grouped = selections.groupBy("identity", "row").agg(
            sf.collect_list(sf.struct(*fields)).alias("wanted")
        )
        # Cast the join key up front; an implicit cast in the join would shuffle the texts a second time.
        join_key = (
            _document_source_key()
            .cast(grouped.schema["identity"].dataType)
            .alias("identity")
        )
        docs = self.docs.select(join_key, sf.struct("*").alias("doc")).dropDuplicates(
            ["identity"]
        )
        return docs.join(grouped, "identity")


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table or sort: each round
    pairs up the indices, and a hash bit decides whether each pair is swapped.
    """

    def swap_or_not(current: Column, step: Column) -> Column:
        partner = sf.pmod(sf.pmod(sf.xxhash64(key, step), size) - current, size)
        return sf.when(
            sf.xxhash64(key, step, sf.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return sf.aggregate(
        sf.sequence(sf.lit(1), sf.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _document_source_key() -> Column:
    return sf.struct(document_key().alias("key"), "source").alias("identity")


def _extract_excerpts(text: Column, spans: Column) -> Column:
    """Concatenate the given word ``spans`` of ``text``, preserving each word's trailing whitespace."""

    def concat_spans(words: Column) -> Column:
        excerpts = sf.transform(
            spans, lambda span: sf.slice(words, span["first_word"] + 1, span["n_words"])
        )
        return sf.array_join(sf.flatten(excerpts), "")

    return let(
        sf.regexp_extract_all(text, sf.lit(f"[^{WHITESPACE}]+[{WHITESPACE}]*"), 0),
        concat_spans,
    )
