"""Mix sources according to target weights, using fixed-length token blocks.

The documents of each source are concatenated and split into blocks. Each output shard samples its per-source block
counts from a multinomial distribution. The k-th draw from a source is mapped to a block by a pseudorandom
permutation of that source's block indexes. Each epoch uses a new permutation, so blocks are sampled without
replacement within an epoch. An equi-join on the block index then assigns documents to slots.

All steps are DataFrame operations on a few numeric columns per document. Tokens are words separated by ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from venuescout.functions.arrays import let
from venuescout.llm.rows import ROW_KEY, wrap_with_key, row_key, apply_dedup_decisions
from venuescout.llm.texts import doc_id
from venuescout.operators.skew import skew_join
from venuescout.operators.tables import repartition_by_keys
from venuescout.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_GAP = r"[\x20\x09-\x0D]*"

# Each source is packed in parallel, partitioned by this many leading bits of each document's sort hash.
_PART_BITS = 12
_TICKET_CELLS = 4096
_SHUFFLE_ROUNDS = 24
_DUPLICATES_PER_CHUNK = 4096
_POSITION_COLUMNS = ("shard", "slot", "position")


def _div(a: Column, b: Column | int) -> Column:
    return call_function("div", a, lit(b))


def _exclusive_cumsum(value: Column | str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def round_robin_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources in code point order, with the null source last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return array(*(lit(float(weight)) for weight in weights))[
        source_index % len(weights)
    ]


def _weights_from_mapping(weights: Mapping[str | None, float]) -> Column:
    source = col("source")
    return coalesce(
        *(
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        lit(0.0),
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a keyed permutation of 0 to `size` - 1, for any size.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012).
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        return when(
            xxhash64(key, round_number, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _compute_targets(
    sizes: DataFrame, weight: Column, share: float, max_epochs: float
) -> DataFrame:
    """Return one row per source with its token `target`: its weight times a shared level, limited to its cap.

    The level is found by water-filling. Sources are sorted by the level at which they reach their caps, and each
    yields a candidate level that exhausts the budget if exactly the preceding sources are capped. The maximum
    candidate is the level that iteratively redistributing the excess would converge to.
    """
    sources = sizes.groupBy("stream", "source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    cap = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    global_window = Window.partitionBy()
    cap_order = [try_divide(cap, col("weight")), col("stream")]
    remaining_budget = F.sum("source_size").over(global_window) * float(
        share
    ) - _exclusive_cumsum(cap, Window.orderBy(*cap_order))
    uncapped_weight = col("weight") + _exclusive_cumsum(
        "weight", Window.orderBy(*map(desc, cap_order))
    )
    sources = sources.withColumn("level", try_divide(remaining_budget, uncapped_weight))
    return sources.withColumn(
        "target", least(cap, F.max("level").over(global_window) * col("weight"))
    ).drop("level")


def _with_quotas(sources: DataFrame, max_epochs: float, block_tokens: int) -> DataFrame:
    """Add the integer token `quota`, the number of `blocks` per epoch, and the number of `slots` the quota fills."""
    size = col("source_size")
    quota = least(F.round("target").cast("long"), floor(size * float(max_epochs)))
    blocks = _div(size + block_tokens - 1, block_tokens)
    slots = when(
        size > 0,
        _div(quota, size) * blocks
        + _div(quota % size + block_tokens - 1, block_tokens),
    )
    sources = sources.withColumns(
        {"quota": quota, "blocks": blocks, "slots": slots.otherwise(0)}
    )
    return sources.withColumn(
        "first_ticket", _exclusive_cumsum("slots", Window.orderBy("stream"))
    )


def _explode_duplicates(row_counts: DataFrame) -> DataFrame:
    """Explode each row into `twins` copies, indexed from 0 by `twin`. Large counts are split across tasks."""
    last_index = col("twins") - 1
    chunks = row_counts.where("twins > 1").withColumn(
        "twin", explode(sequence(lit(1), last_index, lit(_DUPLICATES_PER_CHUNK)))
    )
    chunk_indices = sequence(
        "twin", least(col("twin") + _DUPLICATES_PER_CHUNK - 1, last_index)
    )
    duplicates = repartition_by_keys(chunks, *ROW_KEY, "twin").withColumn(
        "twin", explode(chunk_indices)
    )
    return (
        row_counts.withColumn("twin", lit(0).cast("long"))
        .unionByName(duplicates)
        .drop("twins")
    )


def _with_token_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's token `offset` within its source, with documents in pseudorandom order."""
    sort_hash = xxhash64(lit(seed), *ROW_KEY, "twin")
    partitioned = sizes.withColumns(
        {"place": sort_hash, "part": shiftright(sort_hash, 64 - _PART_BITS)}
    )
    part_sizes = partitioned.groupBy("stream", "part").agg(
        F.sum("size").alias("tokens")
    )
    part_offset = _exclusive_cumsum(
        "tokens", Window.partitionBy("stream").orderBy("part")
    )
    partitioned = partitioned.join(
        part_sizes.select("stream", "part", part_offset.alias("part_offset")),
        ["stream", "part"],
    )
    offset = col("part_offset") + _exclusive_cumsum(
        "size", Window.partitionBy("stream", "part").orderBy("place", "row")
    )
    return partitioned.select(*sizes.columns, offset.alias("offset"))


def _shard_draws(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Return the range [`first_draw`, `stop_draw`) of each source's draws assigned to each `shard`.

    Each slot samples a random integer (`ticket`), and each source covers a ticket range as wide as its slot count.
    Sampling noise makes the totals inexact, so cumulative counts are rescaled to end exactly at that slot count.
    """
    sources = sources.where(col("slots") > 0).select("stream", "slots", "first_ticket")
    total_slots = sources.agg(F.sum("slots")).first()[0] or 1
    cell_width = total_slots // _TICKET_CELLS + 1
    first = col("first_ticket")
    last = col("first_ticket") + col("slots") - 1
    source_cells = sources.withColumn(
        "cell", explode(sequence(_div(first, cell_width), _div(last, cell_width)))
    )
    ticket = pmod(xxhash64(lit(seed), "id"), lit(total_slots))
    tickets = sources.sparkSession.range(total_slots).select(
        _div(col("id"), shard_blocks).alias("shard"),
        ticket.alias("ticket"),
        _div(ticket, cell_width).alias("cell"),
    )
    draw_counts = (
        tickets.join(source_cells, "cell")
        .where(col("ticket").between(first, last))
        .groupBy("stream", "shard")
        .count()
    )
    # Assign sources so small that they were never sampled to the last shard.
    draw_counts = sources.join(draw_counts, "stream", "left").fillna(
        {"shard": (total_slots - 1) // shard_blocks, "count": 1}
    )
    by_source = Window.partitionBy("stream")
    prior_draws = _exclusive_cumsum("count", by_source.orderBy("shard"))
    total_draws = F.sum("count").over(by_source)

    def rescale(count: Column) -> Column:
        return _div(
            count.cast("decimal(18, 0)") * col("slots").cast("decimal(18, 0)"),
            total_draws,
        )

    bounds = {
        "first_draw": rescale(prior_draws),
        "stop_draw": rescale(prior_draws + col("count")),
    }
    return (
        draw_counts.withColumns(bounds)
        .where("first_draw < stop_draw")
        .select("stream", "shard", *bounds)
    )


def _assign_slots(
    sources: DataFrame, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each `shard` and `slot` a source, an `epoch`, a `block` index and the `length` to read from that block."""
    draws = repartition_by_keys(
        _shard_draws(sources, shard_blocks, seed).join(sources, "stream"),
        "stream",
        "shard",
    )
    draws = draws.withColumn(
        "draw", explode(sequence("first_draw", col("stop_draw") - 1))
    )
    size = col("source_size")
    epoch = _div(col("draw"), col("blocks"))
    draw_in_epoch = col("draw") % col("blocks")
    full_blocks = _div(size, block_tokens)
    # A source's trailing partial block comes last in every epoch, so the token count before each draw is known.
    key = xxhash64(lit(seed), "stream", epoch)
    block = when(
        draw_in_epoch < full_blocks, permute_index(draw_in_epoch, full_blocks, key)
    ).otherwise(full_blocks)
    length = least(
        lit(block_tokens),
        least(size, col("quota") - epoch * size) - draw_in_epoch * block_tokens,
    )
    by_shard = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "stream", "draw"), "stream", "draw"
    )
    slot = row_number().over(by_shard) - 1
    return draws.select(
        "shard",
        slot.alias("slot"),
        "stream",
        epoch.alias("epoch"),
        block.alias("block"),
        length.alias("length"),
    )


def _fill_slots(
    packed_docs: DataFrame, slots: DataFrame, block_tokens: int
) -> DataFrame:
    """Explode each document into the blocks it overlaps and left-join them to the slots that use those blocks."""
    start = col("offset")
    stop = col("offset") + col("size")
    block_indices = when(
        start < stop, sequence(_div(start, block_tokens), _div(stop - 1, block_tokens))
    )
    # Give each empty document a unique block index that matches no slot, so empty documents cannot skew the join.
    doc_blocks = packed_docs.withColumn(
        "block", explode(block_indices.otherwise(array(-1 - col("row"))))
    )
    block_start = col("block") * block_tokens
    span_start = greatest(start, block_start)
    span_stop = least(stop, block_start + coalesce("length", lit(0)))
    span = {
        "position": span_start - block_start,
        "first_token": span_start - start,
        "tokens": greatest(span_stop - span_start, lit(0)),
    }
    # Force a sort-merge join: Spark estimates the size of `slots` from the ranges before the explode and would broadcast it.
    return doc_blocks.join(
        slots.hint("merge"), ["stream", "block"], "left"
    ).withColumns(span)


@dataclass(frozen=True)
class Mix:
    """A sampled mix of `docs`. `sources` has one row per source, with its `source_size`, `weight` and `target`."""

    docs: DataFrame
    sources: DataFrame
    _pieces: DataFrame
    _sizes: DataFrame
    _key: list[Column]
    _text_column: str

    def layout(self) -> DataFrame:
        """Return the spans in each `shard` and `slot`: `tokens` tokens of `doc_id` from `first_token`, at `position`."""
        columns = [
            *_POSITION_COLUMNS,
            "source",
            "epoch",
            "block",
            "doc_id",
            "first_token",
            "tokens",
        ]
        return self._pieces.where("tokens > 0").select(*columns)

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, total tokens `taken` and `source` for every input row.

        `placed` is a sorted array of each `shard` and `slot` containing the document, with the number of `tokens`.
        """
        placements = collect_list(
            when(col("tokens") > 0, struct("shard", "slot", "tokens"))
        )
        aggregations = F.sum("tokens").alias("taken"), sort_array(placements).alias(
            "placed"
        )
        doc_usage = self._pieces.groupBy("row", "doc_id", "size", "stream").agg(
            *aggregations
        )
        enriched = skew_join(
            doc_usage,
            self.sources.select("stream", "source", "source_size", "target"),
            ["stream"],
        )
        return enriched.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "placed"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with the input columns, one row per document passage per epoch.

        A document that is fully sampled in an epoch is unchanged. Otherwise, each contiguous span of sampled words
        becomes the text of one row, preserving the whitespace after each word. Rows are ordered by the shard, slot
        and position of their first word.
        """
        start = col("first_token")
        stop = col("first_token") + col("tokens")
        stops = collect_set(stop)
        spans = collect_list(
            struct(
                start.cast("int").alias("start"),
                struct(*_POSITION_COLUMNS).alias("place"),
            )
        )
        doc_epochs = self._pieces.where("tokens > 0").groupBy(
            *ROW_KEY, "row", "epoch", "size"
        )
        doc_epochs = doc_epochs.agg(
            (F.sum("tokens") == col("size")).alias("whole"),
            sort_array(spans).alias("starts"),
            stops.alias("joints"),
            sort_array(array_except(stops, collect_set(start)))
            .cast("array<int>")
            .alias("stops"),
        )
        starts = F.filter("starts", lambda span: ~array_contains("joints", span.start))
        doc_epochs = doc_epochs.withColumn("starts", starts).drop("joints")
        # Duplicate rows already have their own per-epoch rows, so join to a single copy for the text.
        unique_docs = apply_dedup_decisions(
            wrap_with_key(self.docs, self._key),
            self._sizes.withColumn("kept", lit(True)),
        )
        text = col("document")[self._text_column].cast("string")

        def extract_passages(words: Column) -> Column:
            return zip_with(
                "starts.start",
                "stops",
                lambda a, b: array_join(F.slice(words, a + 1, b - a), ""),
            )

        passages = let(regexp_extract_all(text, lit(_WORD + _GAP), 0), extract_passages)
        exploded = posexplode(when(col("whole"), array(text)).otherwise(passages))
        passage_rows = skew_join(doc_epochs, unique_docs, ROW_KEY).select(
            "document", "starts", exploded.alias("index", "passage")
        )
        updated_doc = col("document").withField(self._text_column, col("passage"))
        positioned_docs = passage_rows.select(
            updated_doc.alias("document"), expr("starts[index].place AS place")
        )
        return positioned_docs.orderBy(
            *(f"place.{name}" for name in _POSITION_COLUMNS)
        ).select("document.*")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    block_tokens: int = 1024,
    shard_blocks: int = 16_384,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Sample a mix of `share` times the total token count, allocated across sources by `weights`.

    `weights` maps sources to weights, or is an expression over one row per `source` with its `source_size`. Sources
    without a positive weight are excluded. Each target is capped at `max_epochs` times the source size; the excess
    is redistributed to the other sources by weight, and the mix falls short only if all are capped. Each source
    contributes its target to the nearest token. Only the last block of each epoch of a source can be shorter than
    `block_tokens`, and a shard has about `shard_blocks` blocks. The result depends on `seed`, but not on partitioning.

    Null is treated as a regular source. Null, empty or blank texts have size 0 and are never sampled, and long texts
    span as many blocks as needed. Rows with null or duplicate ids, including identical rows, are separate documents,
    each with its own position. Extra columns, regardless of name, are only passed through to `Mix.documents`. Empty
    input produces an empty mix.
    """
    if min(block_tokens, shard_blocks) < 1 or min(share, max_epochs) < 0:
        raise ValueError(
            "Blocks and shards need a positive size, and share and max_epochs must not be negative"
        )
    key = row_key(id_column, text_column, source_column)
    source = col(source_column).cast("string")
    token_count = coalesce(
        regexp_count(col(text_column).cast("string"), lit(_WORD)), lit(0)
    )
    sizes = docs.select(
        doc_id(id_column),
        *key,
        source.alias("source"),
        # Encode the source as a non-null join key.
        coalesce(concat(lit("="), source), lit("")).alias("stream"),
        token_count.cast("long").alias("size"),
    )
    row_counts = materialize(
        sizes.groupBy(*sizes.columns).agg(F.count("*").alias("twins"))
    )
    sizes = materialize(
        _explode_duplicates(row_counts).withColumn("row", monotonically_increasing_id())
    )
    weight = weights if isinstance(weights, Column) else _weights_from_mapping(weights)
    sources = materialize(
        _with_quotas(
            _compute_targets(sizes, weight, share, max_epochs), max_epochs, block_tokens
        )
    )
    spans = _fill_slots(
        _with_token_offsets(sizes, seed),
        _assign_slots(sources, block_tokens, shard_blocks, seed),
        block_tokens,
    )
    return Mix(docs, sources, spans, sizes, key, text_column)
