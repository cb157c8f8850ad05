"""Weighted source mixing in blocks of a fixed number of words.

Each source's documents are concatenated and split into blocks. The output is a series of shards with a
fixed number of slots. Each shard samples how many of its slots go to each source, and a source fills its
slots with its blocks in a pseudorandom order that changes every epoch. All randomness comes from hashing
the seed, so reruns and task retries are deterministic. Only built-in Spark functions are used, and the mix
is planned on word counts alone: no text is shuffled until it is requested.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.llm import columns
from casemart.operators.joins import splittable_join
from casemart.operators.offsets import with_offsets
from casemart.storage.workspace import ScratchSpace, materialize

_SHUFFLE_ROUNDS = 24
_SHARDS_PER_SECTION = 4096
_SPAN_WORDS_SQL = "slice(words, p.first_word + 1, p.n_words)"
_ROW_KEY = ["doc_id", "source", "text_hash"]


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources, ordered by name with nulls last."""
    return F.get(
        F.lit([float(weight) for weight in weights]), F.col("source_no") % len(weights)
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``range(size)`` seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table or sort.
    """

    def swap(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap
    )


@dataclass(frozen=True)
class Mix:
    """A planned mix of ``docs``.

    ``sources`` has one row per source, with its size, weight and target. ``packed`` gives each document's
    word ``offset`` within its source. ``pieces`` lists the spans that fill each ``shard`` and ``slot``:
    ``n_words`` words of a document starting at ``first_word``, in the source's ``epoch``.
    """

    docs: DataFrame
    sources: DataFrame
    packed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and target, and its sampled word count (``taken``)."""
        join_keys = ["source_no", "offset", "size"]
        sampled_counts = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        targets = self.sources.select("source_no", "source_size", "target")
        return splittable_join(
            self.packed.join(sampled_counts, join_keys, "left"), targets, "source_no"
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the mixed blocks: the ``words`` and ``source`` of every ``shard`` and ``slot``."""
        doc_spans = self._with_documents().select(
            "source", "offset", "pieces", F.col("document.text").alias("text")
        )
        span_words = F.expr(
            f"transform(pieces, p -> struct(p.shard, p.slot, {_SPAN_WORDS_SQL} AS words))"
        )
        # Pass the words through a separate generator (explode) so the text is split once, not once per span.
        with_words = doc_spans.select(
            "source",
            "offset",
            "pieces",
            F.explode(F.array(columns.words())).alias("words"),
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("offset", "words")))
        by_slot = with_words.select("source", "offset", F.inline(span_words)).groupBy(
            "shard", "slot", "source"
        )
        return by_slot.agg(F.flatten(sorted_spans["words"]).alias("words"))

    def documents(self) -> DataFrame:
        """Return the sampled rows of ``docs``, once for each epoch that uses any of their words.

        If an epoch samples only some blocks of a document, the text is those words joined by spaces. Rows with
        the same id, source and text all take their other columns from the row that sorts first as JSON.
        """
        sampled_docs = self._with_documents().withColumn("text", F.col("document.text"))
        is_fully_sampled = F.expr(
            "aggregate(pieces, 0L, (total, p) -> total + p.n_words) = size"
        )
        sampled_docs = sampled_docs.withColumn(
            "words", F.when(~is_fully_sampled, columns.words())
        )
        partial_text_sql = (
            f"array_join(flatten(transform(pieces, p -> {_SPAN_WORDS_SQL})), ' ')"
        )
        output_doc = F.col("document").withField(
            "text", F.expr(f"if(words IS NULL, text, {partial_text_sql})")
        )
        return sampled_docs.select(F.inline(F.array(output_doc)))

    def _with_documents(self) -> DataFrame:
        """Return one row per document and epoch, with its sorted ``pieces`` and its full row as ``document``."""
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("first_word", "n_words", "shard", "slot"))
        )
        doc_epochs = self.pieces.groupBy(*_ROW_KEY, "offset", "size", "epoch").agg(
            sorted_spans.alias("pieces")
        )
        join_key = F.struct(*_row_key()).alias("key")
        tiebreaker = columns.tiebreak(self.docs).alias("turn")
        keyed_docs = self.docs.select(
            join_key, tiebreaker, F.struct("*").alias("document")
        )
        deduped_docs = keyed_docs.groupBy("key").agg(
            F.min_by("document", "turn").alias("document")
        )
        return doc_epochs.withColumn("key", F.struct(*_ROW_KEY)).join(
            deduped_docs, "key"
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_slots: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the word count of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weight`` is evaluated for each source, and may use ``source``, ``source_no`` and ``source_size``. Targets
    are capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight. Each
    source meets its target to the nearest word, and no word is sampled more than ``max_epochs`` times. Only
    the last block of an epoch and the last block sampled from a source can be partial.

    A null source is treated as a separate source. Null or empty texts have no words and are never sampled;
    long texts span multiple blocks. Rows with null or duplicate ids are packed like any other. Empty input
    gives an empty mix. Targets are computed in a single task, on one small row per source.
    """
    with ScratchSpace(docs.sparkSession, "mix") as scratch:
        sizes = docs.select(
            *_row_key(), F.array_size(columns.words()).cast("long").alias("size")
        )
        sizes = scratch.materialize(sizes, "sizes")
        sources = _allocate_targets(sizes, weight, share, max_epochs)
        sources = materialize(_with_quotas(sources, block_words), "mix-sources")
        packed = materialize(_pack_documents(sizes, sources, seed), "mix-documents")
        counts = scratch.materialize(
            _sample_shard_counts(sources, shard_slots, seed), "counts"
        )
        slots = _assign_slots(counts, sources, block_words, seed)
        return Mix(
            docs,
            sources,
            packed,
            materialize(
                _join_slots_to_documents(packed, slots, block_words), "mix-pieces"
            ),
        )


def _row_key() -> list[Column]:
    return [
        columns.doc_id(),
        F.col("source").cast("string").alias("source"),
        columns.text_hash(),
    ]


def _exclusive_prefix_sum(value: Column | str, window: Window) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _allocate_targets(
    sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Allocate word targets by water-filling: in proportion to weight, up to each source's cap.

    Sources saturate in order of cap / weight. Assuming that only the preceding sources are saturated gives
    a candidate level (words per unit of weight) at each source, and the true level is the maximum of these.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    cap = F.col("source_size") * max_epochs
    global_window = Window.partitionBy()
    saturation_level = F.try_divide(cap, "weight")
    remaining_words = F.sum("source_size").over(
        global_window
    ) * share - _exclusive_prefix_sum(
        cap, Window.orderBy(saturation_level.asc_nulls_last(), "source_no")
    )
    remaining_weight = F.sum("weight").over(
        Window.orderBy(saturation_level.desc_nulls_first(), F.desc("source_no"))
    )
    sources = sources.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return sources.withColumn(
        "target", F.least(cap.cast("double"), F.col("weight") * level)
    ).drop("level")


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's number of ``blocks``, its slot ``quota`` and its cumulative offset (``first_ticket``)."""

    def block_count_sql(word_count_sql: str) -> str:
        return f"(({word_count_sql}) + {block_words - 1}) DIV {block_words}"

    quota_sql = (
        f"(goal DIV source_size) * blocks + {block_count_sql('goal % source_size')}"
    )
    return (
        sources.withColumns(
            {
                "goal": F.round("target").cast("long"),
                "blocks": F.expr(block_count_sql("source_size")),
            }
        )
        .withColumn("quota", F.expr(f"if(goal = 0, 0, {quota_sql})"))
        .withColumn(
            "first_ticket", _exclusive_prefix_sum("quota", Window.orderBy("source_no"))
        )
    )


def _pack_documents(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Compute each document's word offset within its source, with documents concatenated in hash order."""
    with_source_no = splittable_join(
        sizes, sources.select("source", "source_no"), "source", nulls_match=True
    )
    # Sections are hash ranges, so their number affects parallelism but not the ordering.
    section_bits = (
        int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
        + 2
    )
    return with_offsets(
        with_source_no.withColumn(
            "turn", F.xxhash64(F.lit(seed), "doc_id", "text_hash")
        ),
        "offset",
        "size",
        by=["source_no"],
        section=F.shiftright("turn", 64 - section_bits),
        order=["turn", "doc_id", "text_hash"],
    ).drop("turn")


def _sample_shard_counts(sources: DataFrame, shard_slots: int, seed: int) -> DataFrame:
    """Sample each shard's multinomial slot counts per source.

    Every slot draws an index (``ticket``), and each source has an index range proportional to its target.
    Sampling is without replacement, which fixes the per-source totals: counts vary randomly between shards,
    but no source misses its target or exceeds its cap.
    """
    total_slots = sources.agg(F.sum("quota")).first()[0] or 0
    draws = sources.sparkSession.range(total_slots).select(
        F.expr(f"id DIV {shard_slots}").alias("shard"),
        permute_index(F.col("id"), F.lit(max(total_slots, 1)), F.lit(seed)).alias(
            "ticket"
        ),
    )
    buckets_sql = f"explode(sequence(first_ticket DIV {shard_slots}, (first_ticket + quota - 1) DIV {shard_slots}))"
    ranges = sources.where("quota > 0").selectExpr(
        "source_no", "first_ticket", "quota", f"{buckets_sql} AS book"
    )
    candidates = draws.withColumn("book", F.expr(f"ticket DIV {shard_slots}")).join(
        ranges, "book"
    )
    matched = candidates.where("ticket - first_ticket BETWEEN 0 AND quota - 1")
    return matched.groupBy("shard", "source_no").agg(F.count("*").alias("draws"))


def _assign_slots(
    counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each slot a source, ``epoch`` and ``block``, with the source's remaining word budget (``owes``)."""
    section = F.expr(f"shard DIV {_SHARDS_PER_SECTION}")
    counts = with_offsets(
        counts,
        "first_draw",
        "draws",
        by=["source_no"],
        section=section,
        order=["shard"],
    )
    draws = (
        splittable_join(
            counts,
            sources.select("source_no", "source_size", "blocks", "goal"),
            "source_no",
        )
        .repartition("shard")
        .withColumn(
            "draw", F.expr("explode(sequence(first_draw, first_draw + draws - 1))")
        )
        .selectExpr("*", "draw DIV blocks AS epoch", "draw % blocks AS turn")
    )
    # Keep a source's partial block last in every epoch, so the words consumed follow from the position.
    position = F.col("turn")
    full_blocks = F.expr(f"source_size DIV {block_words}")
    shuffled_block = permute_index(
        position, full_blocks, F.xxhash64(F.lit(seed), "source_no", "epoch")
    )
    window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "source_no", "draw"), "source_no", "draw"
    )
    return draws.select(
        "shard",
        (F.row_number().over(window) - 1).alias("slot"),
        "source_no",
        "epoch",
        F.when(position < full_blocks, shuffled_block)
        .otherwise(position)
        .alias("block"),
        F.expr(f"goal - epoch * source_size - turn * {block_words}").alias("owes"),
    )


def _join_slots_to_documents(
    packed: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    """Join each slot to the documents that overlap its block, on source and block index."""
    block_index = F.expr(
        f"explode(sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words}))"
    )
    joined = (
        packed.where("size > 0")
        .withColumn("block", block_index)
        .join(slots, ["source_no", "block"])
    )
    start_sql = f"greatest(offset, block * {block_words})"
    end_sql = (
        f"least(offset + size, block * {block_words} + least(owes, {block_words}))"
    )
    return joined.selectExpr(
        *("shard", "slot", "source_no", "epoch", "block", *_ROW_KEY, "offset", "size"),
        f"CAST({start_sql} - offset AS INT) AS first_word",
        f"CAST({end_sql} - {start_sql} AS INT) AS n_words",
    ).where("n_words > 0")
