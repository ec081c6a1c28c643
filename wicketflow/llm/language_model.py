"""Text scoring with a byte-level context-tree model and a word-unigram baseline.

Both models grow with the corpus, so neither is ever broadcast or collected. Instead:

1. Texts are hash-partitioned into blocks. Each block emits its distinct words and grams with their
   counts in its training texts, so even a hot key has only one row per block.
2. These counts are aggregated into the models, then joined back to build per-block lookup tables.
3. Each block loads its lookup tables and then scores its texts.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from wicketflow.llm.arrays import (
    CountAccumulator,
    as_bytes,
    sliding_uint64,
    concat_ranges,
    segment_sums,
    slice_batches_by_bytes,
    split_words,
)
from wicketflow.llm.checkpoints import store
from wicketflow.llm.columns import sanitise_text
from wicketflow.llm.context_tree import (
    SHARD_DEPTH,
    Level,
    compute_top_level_sums,
    log_probabilities,
)
from wicketflow.llm.execution import map_partitions, map_shards, shard_count
from wicketflow.operators.joins import union_all

# Words never contain a newline, so it can serve as the end token and the initial context padding.
_END_TOKEN = "\n"

_BLOCK_BYTES = 32 * 2**20
_BATCH_BYTES = 2 * 2**20
_GRAMS_PER_SHARD = 2**18
_LOOKUP_ROWS_PER_BLOCK = 64

_REQUESTS_SCHEMA = pa.schema(
    {"block": "int32", "word": "string", "gram": "int64", "count": "int64"}
)
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double, n_bytes long, bits_per_byte double"
)


def score_with_context_tree(
    docs: DataFrame, held_out: Column | bool = False, depth: int = 4
) -> DataFrame:
    """Score each document using models trained on all documents that are not ``held_out``.

    A text's tokens are its ASCII-lowercased words plus an end token; a null or empty text has only
    the end token. Of these ``n_tokens``, ``n_known`` occur among the ``train_tokens``.
    ``base_score`` is their unigram log10 probability with add-0.5 smoothing.

    ``score`` is the log10 probability of the text's ``n_bytes`` bytes: the space-separated words
    followed by an end byte. Each byte is predicted from the preceding ``depth`` bytes, and the
    model is not updated during scoring. ``bits_per_byte`` is the corresponding code length.

    Duplicate rows all count towards training, and a null ``held_out`` is treated as false. With no
    training data, every byte costs eight bits.
    """
    if not SHARD_DEPTH <= depth <= 6:
        raise ValueError(f"The depth must be between {SHARD_DEPTH} and 6 bytes.")
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(lit(held_out), lit(False)).alias("held_out"),
        sanitise_text().alias("text"),
    )
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    num_blocks = shard_count(docs.sparkSession, total_bytes, _BLOCK_BYTES)
    texts = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), num_blocks).cast("int")
    )

    count_keys = partial(_count_block_keys, depth=depth)
    schema = "block int, word string, gram long, count long"
    block_counts = store(
        map_partitions(texts.repartitionById(num_blocks, "block"), count_keys, schema)
    )
    vocabulary = store(_sum_counts_by_key(block_counts, "word"))
    totals = (
        vocabulary.where("value > 0")
        .agg(zeroifnull(F.sum("value")), count("*"))
        .first()
    )
    lookups = [
        _lookup_model_entries(block_counts, vocabulary, "word"),
        _lookup_model_entries(
            block_counts,
            _fit_ngram_model(store(_sum_counts_by_key(block_counts, "gram")), depth),
            "gram",
        ),
    ]

    combined = union_all([texts, *lookups]).repartitionById(num_blocks, "block")
    score = partial(
        _score_block, depth=depth, tokens=totals[0], distinct_tokens=totals[1]
    )
    return store(
        map_partitions(
            combined.sortWithinPartitions(isnotnull("text")), score, _SCORES_SCHEMA
        )
    )


def _sum_counts_by_key(block_counts: DataFrame, key: str) -> DataFrame:
    return (
        block_counts.where(isnotnull(key))
        .groupBy(key)
        .agg(F.sum("count").alias("value"))
    )


def _fit_ngram_model(counts: DataFrame, depth: int) -> DataFrame:
    """Compute the natural log probability (``value``) of each ``gram`` in the corpus."""
    spark = counts.sparkSession
    nearest_bytes = shiftright("gram", 8 * (depth - SHARD_DEPTH)) % 256**SHARD_DEPTH
    num_shards = shard_count(spark, counts.count(), _GRAMS_PER_SHARD)
    sharded = counts.withColumn("shard", pmod(xxhash64(nearest_bytes), num_shards))

    def compute_partial_sums(shard: pa.Table) -> dict:
        return compute_top_level_sums(
            shard["gram"].to_numpy(), shard["value"].to_numpy(), depth
        )

    sums = map_shards(
        sharded,
        compute_partial_sums,
        "key long, zeros double, ones double, log_children double",
    )
    # Safe to collect: at most 255 decisions times 256 contexts.
    nodes = (
        sums.groupBy("key")
        .sum("zeros", "ones", "log_children")
        .toArrow()
        .sort_by("key")
    )
    keys, zeros, ones, log_children = (column.to_numpy() for column in nodes.columns)
    bc_top_level = spark.sparkContext.broadcast(
        Level(keys, np.stack([zeros, ones]), log_children)
    )

    def predict_shard(shard: pa.Table) -> dict:
        grams = shard["gram"].to_numpy()
        freqs = shard["value"].to_numpy()
        return {
            "gram": grams,
            "value": log_probabilities(grams, freqs, depth, bc_top_level.value),
        }

    return map_shards(sharded, predict_shard, "gram long, value double")


def _lookup_model_entries(
    block_counts: DataFrame, model: DataFrame, key: str
) -> DataFrame:
    """Return the model entries each block needs, as a few arrays in a column named ``key``."""
    entries = block_counts.where(isnotnull(key)).select("block", key).join(model, key)
    buckets = entries.groupBy("block", pmod(F.hash(key), _LOOKUP_ROWS_PER_BLOCK))
    return store(
        buckets.agg(collect_list(struct(key, "value")).alias(key)).select("block", key)
    )


def _tokenise(texts: pa.Array, depth: int) -> dict[str, tuple[pa.Array, np.ndarray]]:
    """Return the flattened words and grams of all texts, each with per-text counts."""
    words = split_words(pc.ascii_lower(texts))
    joined = (
        pc.binary_join(words, pa.scalar(" ", texts.type))
        .fill_null("")
        .cast(pa.string())
    )
    data, lengths = as_bytes(
        pc.binary_join_element_wise(_END_TOKEN * depth, joined, _END_TOKEN, "")
    )
    within_text = np.ones(len(data), bool)
    within_text[
        concat_ranges(np.cumsum(lengths) - depth, np.full(len(lengths), depth))
    ] = False
    grams = sliding_uint64(data)[within_text]
    grams &= 256 ** (depth + 1) - 1
    return {
        "word": (words.flatten(), np.diff(words.offsets.to_numpy()).astype(np.int64)),
        "gram": (pa.array(grams), lengths - depth),
    }


def _count_block_keys(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    counters = {"word": CountAccumulator(), "gram": CountAccumulator()}
    block = None
    for batch in slice_batches_by_bytes(batches, "text", _BATCH_BYTES):
        block = batch["block"][0]
        is_train = pc.invert(batch["held_out"]).cast(pa.int8()).to_numpy()
        for key, (values, counts) in _tokenise(batch["text"], depth).items():
            counters[key].add(**{key: values}, count=np.repeat(is_train, counts))
        counters["word"].add(
            word=pa.array([_END_TOKEN], batch["text"].type), count=[is_train.sum()]
        )
    if block is None:
        return
    for counter in counters.values():
        sums = counter.take()
        columns = {
            field.name: pa.nulls(len(sums), field.type) for field in _REQUESTS_SCHEMA
        }
        columns.update(
            zip(sums.column_names, sums.columns), block=pa.repeat(block, len(sums))
        )
        yield from pa.table(columns).cast(_REQUESTS_SCHEMA).to_batches(2**16)


def _score_block(
    batches: Iterator[pa.RecordBatch], depth: int, tokens: int, distinct_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Score the texts in one block. Lookup rows must precede text rows in the input."""
    head = []
    for batch in batches:
        head.append(batch)
        if batch["text"].null_count < len(batch):
            break
    if not head:
        return
    lookups = pa.Table.from_batches(head)
    models = {
        key: pc.list_flatten(lookups[key]).combine_chunks().flatten()
        for key in ("word", "gram")
    }

    def lookup_values(key: str, query_keys: pa.Array) -> np.ndarray:
        keys, values = models[key]
        return values.to_numpy()[pc.index_in(query_keys, value_set=keys).to_numpy()]

    end_count = lookup_values("word", pa.array([_END_TOKEN]))[0]
    log_total = math.log10(tokens + 0.5 * (distinct_tokens + 1))
    first_texts = head[-1].slice(head[-1]["text"].null_count)
    for batch in slice_batches_by_bytes(
        chain([first_texts], batches), "text", 2 * _BATCH_BYTES
    ):
        (words, n_words), (grams, n_bytes) = _tokenise(batch["text"], depth).values()
        counts = lookup_values("word", words)
        log_probability = segment_sums(lookup_values("gram", grams), n_bytes)
        log_counts = segment_sums(np.log10(counts + 0.5), n_words) + math.log10(
            end_count + 0.5
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": n_words + 1,
                "n_known": segment_sums(np.sign(counts), n_words) + np.sign(end_count),
                "train_tokens": np.full(len(batch), tokens),
                "base_score": log_counts - (n_words + 1) * log_total,
                "score": log_probability / math.log(10),
                "n_bytes": n_bytes,
                "bits_per_byte": -log_probability / math.log(2) / n_bytes,
            }
        )
