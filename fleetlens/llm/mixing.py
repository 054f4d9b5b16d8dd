"""Mixing sources to target weights in fixed-length blocks, in built-in expressions.

Each source's documents are laid end to end and cut into blocks of words. Every slot of an output
shard draws a source. A source's draws are numbered through the shards, and each number is sent
through a pseudorandom permutation of that source's blocks, a new one in every epoch.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    columns_except,
    pack_rows,
    row_key,
    get_shuffle_partitions,
    text_of,
    unpack_rows,
    split_words,
)
from fleetlens.llm.offsets import with_offsets
from fleetlens.operators.fences import with_computed_once
from fleetlens.session import materialize

Weights = Callable[[Column, Column], Column]
"""A source's weight, from its name and its number from 0 by code point, the null source last."""

MAX_SOURCES = 100_000

_SHUFFLE_ROUNDS = 32
_TICKETS_PER_ROW = 1024


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Weights that repeat over the sources in order."""
    return lambda _, number: F.array(*map(F.lit, cycle))[number % len(cycle)]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Weights by the name of the source."""

    def weight(name: Column, _: Column) -> Column:
        table = F.create_map(
            *[F.lit(part) for entry in weights.items() for part in entry]
        )
        return F.coalesce(table[name], F.lit(default))

    return weight


def _div(number: Column, divisor: Column | int) -> Column:
    return F.call_function("div", number, F.lit(divisor))


def _ceil_div(number: Column, divisor: Column | int) -> Column:
    return _div(number + divisor - 1, divisor)


def permute(index: Column, size: Column, key: Column) -> Column:
    """Where the permutation of 0 to ``size - 1`` that ``key`` picks sends ``index``.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which fits any size.
    """

    def swap_or_not(value: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - value, size)
        heads = F.xxhash64(key, step, F.greatest(value, partner)) < 0
        return F.when(heads, partner).otherwise(value)

    steps = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(steps, index.cast("long"), swap_or_not)


@dataclass(frozen=True)
class Recipe:
    """What to mix: ``volume`` times the corpus's words, no source over ``max_epochs`` times."""

    weights: Weights
    volume: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


def _compute_source_targets(sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Number the sources and share the volume by weight, resharing what a cap cuts off.

    In order of cap per weight, any number of leading sources may be the capped ones. The right
    choice is the one that leaves the most words per unit of weight for the others.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.col("weight")
    cap = recipe.max_epochs * F.col("source_size").cast("double")
    weighted = sizes.withColumn("source_number", number).withColumn(
        "weight", recipe.weights(F.col("source"), F.col("source_number")).cast("double")
    )
    by_room = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source_number"
    )
    everyone = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    capped_words, capped_weight = (
        F.coalesce(F.sum(value).over(earlier), F.lit(0.0)) for value in (cap, weight)
    )
    words_left = recipe.volume * F.sum("source_size").over(everyone) - capped_words
    level = F.try_divide(words_left, F.sum(weight).over(everyone) - capped_weight)
    target = F.least(cap, weight * F.max("level").over(everyone))
    levelled = weighted.withColumn("level", F.when(weight > 0, level).otherwise(0.0))
    return levelled.withColumn("target", target).drop("level")


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's ``quota`` of words and its range among the tickets, one per block drawn."""
    size = F.greatest("source_size", F.lit(1))
    quota = F.round("target").cast("long")
    blocks = _ceil_div(size, block_words)
    tickets = _div(quota, size) * blocks + _ceil_div(quota % size, block_words)
    counted = sources.withColumns(
        {"quota": quota, "blocks": blocks, "tickets": tickets}
    )
    in_order = Window.orderBy("source_number")
    everyone = in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counted.withColumns(
        {
            "first_ticket": F.sum("tickets").over(in_order) - F.col("tickets"),
            "all_tickets": F.sum("tickets").over(everyone),
        }
    )


def _sample_sources(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """The source of every ``slot`` of every ``shard``.

    The slots draw the tickets without replacement. A shard's source counts thus follow the
    multinomial law of the targets, conditioned on each source meeting its quota over all shards.
    """
    last = F.col("first_ticket") + F.col("tickets") - 1
    first = F.col("first")
    firsts = F.sequence("first_ticket", last, F.lit(_TICKETS_PER_ROW))
    run = F.sequence(first, F.least(last, first + _TICKETS_PER_ROW - 1))
    tickets = (
        sources.where(F.col("tickets") > 0)
        .withColumn("first", F.explode(firsts))
        .repartition(get_shuffle_partitions(sources), "first")
        .withColumn("ticket", F.explode(run))
    )
    place = permute(F.col("ticket"), F.col("all_tickets"), F.lit(recipe.seed))
    return with_computed_once(tickets, place=place).select(
        "source_number",
        _div(F.col("place"), recipe.shard_blocks).alias("shard"),
        (F.col("place") % recipe.shard_blocks).alias("slot"),
    )


def _choose_blocks(slots: DataFrame, sources: DataFrame, recipe: Recipe) -> DataFrame:
    """The ``epoch``, ``block`` and ``block_length`` that fill each slot.

    A source's short last block ends each of its epochs, and its last draw stops at the quota.
    """
    pair = ["source_number", "shard"]
    earlier_shards = F.sum("count").over(
        Window.partitionBy("source_number").orderBy("shard")
    )
    counts = (
        slots.groupBy(*pair)
        .count()
        .withColumn("first_draw", earlier_shards - F.col("count"))
    )
    draw = (
        F.col("first_draw")
        + F.row_number().over(Window.partitionBy(*pair).orderBy("slot"))
        - 1
    )
    drawn = (
        slots.join(counts, pair)
        .withColumn("draw", draw)
        .join(F.broadcast(sources), "source_number")
        .withColumn("epoch", _div(F.col("draw"), F.col("blocks")))
    )
    turn = F.col("draw") % F.col("blocks")
    size = F.col("source_size")
    full_blocks = _div(size, recipe.block_words)
    key = F.xxhash64(F.lit(recipe.seed), "source_number", "epoch")
    block = F.when(turn < full_blocks, permute(turn, full_blocks, key)).otherwise(turn)
    words_left = (
        F.least(size, F.col("quota") - F.col("epoch") * size)
        - turn * recipe.block_words
    )
    length = F.least(words_left, F.lit(recipe.block_words))
    chosen = with_computed_once(drawn, block=block, block_length=length)
    return chosen.select(
        "shard", "slot", "source_number", "source", "epoch", "block", "block_length"
    )


def _join_blocks(chosen: DataFrame, layout: DataFrame, block_words: int) -> DataFrame:
    """Cut the documents at the block borders, and join the parts to the slots by block index."""
    start = F.col("offset")
    end = F.col("offset") + F.col("size")
    touched = F.sequence(_div(start, block_words), _div(end - 1, block_words))
    parts = layout.where(F.col("size") > 0).withColumn("block", F.explode(touched))
    block_start = F.col("block") * block_words
    first = F.greatest(start, block_start)
    n_words = F.least(end, block_start + F.col("block_length")) - first
    return (
        chosen.join(parts, ["source_number", "block"])
        .withColumns({"first_word": first - start, "n_words": n_words})
        .where(F.col("n_words") > 0)
        .drop("block_length")
    )


def _whole_row_key(docs: DataFrame) -> list[Column]:
    """A row key that also tells rows apart by their other columns."""
    identifier, _ = row_key()
    others = F.struct(*columns_except(docs, ["text"])).cast("string")
    return [identifier, F.xxhash64(text_of(), others).alias("digest")]


@dataclass(frozen=True)
class Mixture:
    """A planned mix. ``spans`` says which words of which document fill each slot of each shard."""

    docs: DataFrame
    sources: DataFrame
    layout: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Per input row: ``size``, words ``taken``, and its source's size and ``target``."""
        place = ["source_number", "offset", "size"]
        taken = self.spans.groupBy(*place).agg(F.sum("n_words").alias("taken"))
        return (
            self.layout.join(taken, place, "left")
            .join(F.broadcast(self.sources), "source_number")
            .select("doc_id", "size", "source_size", "target", "taken", "source")
            .fillna({"taken": 0})
        )

    def blocks(self) -> DataFrame:
        """The mix itself: ``shard``, ``slot``, ``source`` and the block's ``tokens``."""
        slot = ["shard", "slot", "source"]
        span = F.struct(*slot, "offset", "first_word", "n_words")
        wanted = self.spans.groupBy(*ROW_KEY, "offset").agg(
            F.collect_list(span).alias("spans")
        )
        rows = with_computed_once(
            self._with_rows(wanted), words=split_words(text_of("row.text"))
        )
        parts = F.transform(
            "spans", lambda part: part.withField("tokens", _span_words(part))
        )
        in_order = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
        grouped = rows.select(F.inline(parts)).groupBy(*slot)
        return grouped.agg(F.flatten(in_order["tokens"]).alias("tokens"))

    def documents(self) -> DataFrame:
        """The mix as input rows: one per ``epoch`` that takes from a document.

        A text that is taken whole is unchanged; any other is its taken words, joined by spaces.
        """
        spans = F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
            "spans"
        )
        is_cut = (F.sum("n_words") < F.max("size")).alias("is_cut")
        wanted = self.spans.groupBy(*ROW_KEY, "offset", "epoch").agg(spans, is_cut)
        words = F.when(F.col("is_cut"), split_words(text_of("row.text")))
        rows = with_computed_once(self._with_rows(wanted), words=words)
        taken = F.array_join(F.flatten(F.transform("spans", _span_words)), " ")
        return unpack_rows(
            rows, text=F.coalesce(taken, "row.text"), epoch=F.col("epoch")
        )

    def _with_rows(self, wanted: DataFrame) -> DataFrame:
        rows = pack_rows(self.docs, *_whole_row_key(self.docs)).dropDuplicates(ROW_KEY)
        return wanted.join(rows, ROW_KEY)


def _span_words(span: Column) -> Column:
    return F.slice(
        "words", span["first_word"].cast("int") + 1, span["n_words"].cast("int")
    )


def mix_sources(docs: DataFrame, recipe: Recipe) -> Mixture:
    """Plan the mix of ``docs``, which also need a ``source``. Planning shuffles no text.

    Each source gives its target to the nearest word, and a word is not taken again before all of
    its source have been. A null source is a source like any other, a text without words is never
    taken, and repeated rows are documents of their own. The same input and recipe give the same
    mix, however the input is partitioned. Only the table of sources, whose size is checked, is
    held in one task or broadcast.
    """
    size = F.regexp_count(text_of(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    source = F.col("source").cast("string")
    sized = materialize(docs.select("doc_id", *_whole_row_key(docs), source, size))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if sizes.count() > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources; group them first")
    sources = materialize(
        _with_quotas(_compute_source_targets(sizes, recipe), recipe.block_words)
    )
    numbers = F.broadcast(
        sources.select(F.col("source").alias("name"), "source_number")
    )
    numbered = sized.join(numbers, source.eqNullSafe(F.col("name"))).drop(
        "source", "name"
    )
    layout = materialize(
        with_offsets(numbered, "source_number", F.col("size"), recipe.seed)
    )
    chosen = _choose_blocks(
        materialize(_sample_sources(sources, recipe)), sources, recipe
    )
    return Mixture(
        docs, sources, layout, _join_blocks(chosen, layout, recipe.block_words)
    )
