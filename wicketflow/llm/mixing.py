"""Weighted mixing of data sources in fixed-size blocks of words.

1. The documents of each source are concatenated and split into fixed-size blocks.
2. The number of slots allocated to each source is sampled for each output shard.
3. A source's slots are numbered across shards. Slot ``i`` is mapped to a block by a pseudorandom
   permutation of the source's blocks, with a new permutation for each epoch.
4. Slots and blocks are joined on the block index.

The counts in step 2 are multinomial samples, conditioned on each source's total. Unconditioned
samples would miss each target by about its square root, and could exceed the epoch limit for a
small source.

Planning uses only built-in expressions on sizes and offsets. Text is shuffled only when requested,
and neither a large source nor the list of sources has to fit in a single task.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wicketflow.llm.checkpoints import store, store_with_row_ids
from wicketflow.llm.columns import (
    FINGERPRINT_COLUMNS,
    SPACE,
    WORD,
    fingerprint,
    let,
    pack_row,
    quotient,
    unpack_row,
    sanitise_text,
    words,
)
from wicketflow.operators.joins import salted_join
from wicketflow.operators.ordered import (
    running_count,
    with_running_aggregates,
    sum_following,
    running_sum,
)
from wicketflow.runtime import parallelism

# Maps a source's name and its rank by name (zero-based, nulls last) to its weight.
Weighting = Callable[[Column, Column], Column]

_SHUFFLE_ROUNDS = 48
_SLOTS_PER_ROW = 16_384


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Build a weighting that looks up sources by name, falling back to ``default_weight``."""

    def get_weight(source: Column, _rank: Column) -> Column:
        cases = [when(source.eqNullSafe(name), float(w)) for name, w in weights.items()]
        return coalesce(*cases, lit(float(default_weight)))

    return get_weight


@dataclass(frozen=True)
class Mixture:
    """A materialised mixing plan that can be read as usage statistics, documents or blocks.

    ``spans`` has one row per range of a document's words assigned to a ``shard`` and ``slot``.
    ``texts`` is not materialised with the plan; it is re-read from the input on demand.
    """

    documents: DataFrame
    sources: DataFrame
    spans: DataFrame
    texts: DataFrame

    def usage(self) -> DataFrame:
        """Return documents with ``size``, ``source_size``, ``target`` and ``taken``, without text."""
        words_taken = self.spans.groupBy("row_id").agg(F.sum("length").alias("taken"))
        sources = self.sources.select("key", "source_size", "target")
        with_sources = salted_join(
            self.documents, sources, ["key"], "inner", spread_by=["row_id"]
        )
        with_counts = with_sources.join(words_taken, "row_id", "left")
        stats = unpack_row(
            with_counts, "size", "source_size", "target", taken=zeroifnull("taken")
        )
        return stats.drop("text")

    def excerpts(self) -> DataFrame:
        """Return one row per sampled document and epoch, containing only the sampled words."""
        spans = sort_array(collect_list(struct("start", "length"))).alias("spans")
        epoch_spans = self.spans.groupBy("row_id", "epoch").agg(
            spans, F.sum("length").alias("taken")
        )
        text = col("text")

        def concat_spans(spaced_words: Column) -> Column:
            parts = transform(
                "spans", lambda s: F.slice(spaced_words, s.start + 1, s.length)
            )
            return array_join(flatten(parts), "")

        partial_text = let(
            regexp_extract_all(text, lit(f"{WORD}[{SPACE}]*"), 0), concat_spans
        )
        excerpt = when(col("taken") == col("size"), text).otherwise(partial_text)
        return unpack_row(self._with_texts(epoch_spans), text=excerpt)

    def blocks(self) -> DataFrame:
        """Return the mixed data: the ``source`` and ``words`` for each ``shard`` and ``slot``."""
        span = struct("shard", "slot", "offset", "start", "length")
        doc_spans = self.spans.groupBy("row_id").agg(collect_list(span).alias("spans"))

        def add_span_words(text_words: Column) -> Column:
            return transform(
                "spans",
                lambda s: s.withField(
                    "words", F.slice(text_words, s.start + 1, s.length)
                ),
            )

        parts = self._with_texts(doc_spans).select(
            "source", inline(let(words(col("text")), add_span_words))
        )
        ordered_words = sort_array(collect_list(struct("offset", "words")))["words"]
        return parts.groupBy("shard", "slot", "source").agg(
            flatten(ordered_words).alias("words")
        )

    def _with_texts(self, doc_spans: DataFrame) -> DataFrame:
        documents = store(self.documents.join(doc_spans, "row_id"))
        texts = self.texts.dropDuplicates(FINGERPRINT_COLUMNS)
        return salted_join(
            documents, texts, FINGERPRINT_COLUMNS, "inner", spread_by=["row_id"]
        )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    total_words: int | None = None,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``total_words`` (default: the corpus size) from ``docs`` by ``source``.

    The word budget is allocated by weight. Each source is capped at ``max_epochs`` epochs, and any
    shortfall is redistributed to the others. Each source contributes its target, rounded to a whole
    word. All blocks are full, except a source's last block and the one that completes its target.

    Null is treated as a regular source. Sources without a positive weight and texts without words
    are never sampled. Duplicate rows count as separate documents. The result depends only on the
    rows and the ``seed``, not on row order or partitioning.
    """
    if min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "The epochs and the sizes of blocks and shards must be positive."
        )
    fingerprint_cols = fingerprint("doc_id", "text")
    documents = store_with_row_ids(
        docs.select(
            pack_row(docs).withField("text", lit("")).alias("row"),
            *fingerprint_cols,
            "source",
            coalesce(concat(lit("="), "source"), lit("null")).alias("key"),
            F.size(words(sanitise_text())).cast("long").alias("size"),
        )
    )
    targets = _with_targets(
        _compute_source_weights(documents, weighting), total_words, max_epochs
    )
    sources = _with_slots(targets, block_words)
    shard_counts = _draw_shard_counts(sources, shard_blocks, seed)
    slots = _assign_blocks(shard_counts, sources, block_words, seed)
    spans = store(_fill_slots(slots, _split_into_blocks(documents, block_words, seed)))
    return Mixture(documents, sources, spans, docs.select(*fingerprint_cols, "text"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table
    and works for any size. Each round pairs up the indices and swaps each pair with probability 1/2.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - position, size)
        should_swap = xxhash64(key, round_no, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("long"), swap_or_not)


def _compute_source_weights(documents: DataFrame, weighting: Weighting) -> DataFrame:
    sizes = store(
        documents.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    )
    ranked = with_running_aggregates(
        sizes, [], [isnull("source"), "source"], rank=running_count()
    )
    weight = greatest(
        weighting(col("source"), col("rank") - 1).cast("double"), lit(0.0)
    )
    return store(ranked.withColumn("weight", weight))


def _with_targets(
    sources: DataFrame, total_words: int | None, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: ``min(level * weight, cap)``.

    Sources saturate in order of ``cap / weight``. Each source yields a candidate level by assuming
    that all earlier sources are saturated. No candidate exceeds the true level and one equals it,
    so the maximum is used.
    """
    if total_words is None:
        total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = col("source_size") * max_epochs
    weight = col("weight")
    running_totals = with_running_aggregates(
        sources.where(weight > 0),
        [],
        [(cap / weight).alias("full_at"), "rank"],
        caps_so_far=running_sum(cap),
        later_weight=sum_following(weight),
    )
    remaining = total_words - (col("caps_so_far") - cap)
    level = (
        running_totals.agg(F.max(remaining / (weight + col("later_weight")))).first()[0]
        or 0.0
    )
    return sources.withColumn("target", least(cap.cast("double"), level * weight))


def _with_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota``, its block and slot counts, and a running total of slots."""

    def count_blocks(size: Column) -> Column:
        return quotient(size + block_words - 1, block_words)

    quota = F.round("target").cast("long")
    size = greatest("source_size", lit(1))
    n_slots = quotient(quota, size) * count_blocks(size) + count_blocks(quota % size)
    with_counts = sources.withColumns(
        {"quota": quota, "blocks": count_blocks(size), "slots": n_slots}
    )
    return store(
        with_running_aggregates(
            with_counts, [], ["rank"], slots_so_far=running_sum("slots")
        )
    )


def _draw_shard_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the ``count`` of slots for each source in each ``shard``.

    Shards sample without replacement from the pooled slots of all sources.
    """
    total_slots = sources.agg(F.sum("slots")).first()[0] or 0
    end = col("slots_so_far")
    chunk_starts = sequence(end - col("slots"), end - 1, lit(_SLOTS_PER_ROW))
    chunks = sources.where("slots > 0").select(
        "key", end, explode(chunk_starts).alias("first")
    )
    slot_ids = sequence("first", least(col("first") + _SLOTS_PER_ROW, end) - 1)
    permuted_index = permute_index(
        col("ticket"), lit(max(total_slots, 1)).cast("long"), lit(seed)
    )
    return store(
        chunks.repartition(parallelism(sources.sparkSession), "first")
        .select("key", explode(slot_ids).alias("ticket"))
        .groupBy("key", quotient(permuted_index, shard_blocks).alias("shard"))
        .count()
    )


def _assign_blocks(
    shard_counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each ``shard`` and ``slot`` a source ``block`` and the remaining word quota (``due``)."""
    running_totals = store(
        with_running_aggregates(
            shard_counts, ["key"], ["shard"], end=running_sum("count")
        )
    )
    sizes = sources.select("key", "source_size", "blocks", "quota")
    end = col("end")
    size = col("source_size")
    n_blocks = col("blocks")
    slots = (
        salted_join(running_totals, sizes, ["key"], "inner", spread_by=["shard"])
        # Each row is a few bytes but explodes into many slots, so Spark would use too few tasks.
        .repartition(parallelism(shard_counts.sparkSession), "shard").withColumn(
            "index", explode(sequence(end - col("count"), end - 1))
        )
    )
    epoch = quotient("index", n_blocks)
    step = col("index") % n_blocks
    # Keep a source's trailing partial block last, so a slot's word offset follows from its index.
    n_full_blocks = quotient(size, block_words)
    permuted_block = permute_index(
        step, n_full_blocks, xxhash64(lit(seed), "key", epoch)
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "key", "index")
    )
    return slots.select(
        "key",
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        epoch.alias("epoch"),
        when(step < n_full_blocks, permuted_block).otherwise(step).alias("block"),
        (col("quota") - epoch * size - step * block_words).alias("due"),
    )


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each document into word spans, one per source ``block`` that it overlaps."""
    sort_key = xxhash64(lit(seed), *FINGERPRINT_COLUMNS).alias("draw")
    non_empty_docs = documents.where("size > 0").select(
        "key", "row_id", sort_key, "size"
    )
    with_offsets = with_running_aggregates(
        non_empty_docs, ["key"], ["draw", "row_id"], end=running_sum("size")
    )
    doc_end = col("end")
    doc_start = doc_end - col("size")
    block_ids = sequence(
        quotient(doc_start, block_words), quotient(doc_end - 1, block_words)
    )
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    return with_offsets.withColumn("block", explode(block_ids)).select(
        "key",
        "block",
        "row_id",
        (span_start - doc_start).alias("start"),
        (span_start - block_start).alias("offset"),
        (least(doc_end, block_start + block_words) - span_start).alias("length"),
    )


def _fill_slots(slots: DataFrame, block_spans: DataFrame) -> DataFrame:
    remaining_quota = col("due") - col("offset")
    # Spark estimates both sides before they are exploded, and might broadcast a large one.
    spans = (
        slots.hint("merge")
        .join(block_spans, ["key", "block"])
        .where(remaining_quota > 0)
    )
    length = least("length", remaining_quota).alias("length")
    return spans.select("shard", "slot", "offset", "epoch", "row_id", "start", length)
