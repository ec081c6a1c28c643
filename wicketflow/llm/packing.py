"""Packing documents into training sequences, with similar documents next to each other.

Each document's hashed token counts are randomly projected to a few dimensions, and documents are
sorted by the Hilbert curve index of the result. Their tokens are concatenated in that order and
split into sequences, so only the final sequence needs padding.

Texts are tokenised once, and the token ids are shuffled once. The sort is range-partitioned on
sampled boundaries, which can also split any number of duplicates with the same key.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from wicketflow.llm.arrays import (
    as_binaries,
    as_bytes,
    segment_ids,
    concat_ranges,
    sigmoid,
    slice_batches_by_bytes,
)
from wicketflow.llm.checkpoints import store_with_row_ids
from wicketflow.llm.columns import sanitise_text
from wicketflow.llm.execution import map_partitions, map_texts
from wicketflow.llm.hilbert import hilbert_keys
from wicketflow.llm.tokenization import Vocabulary, encoder_for
from wicketflow.operators.ordered import with_running_aggregates, running_sum

_HASH_BITS = 10
_DIMENSIONS, _BITS_PER_DIMENSION = 6, 10
_BATCH_BYTES = 4 * 2**20

_TOKENISED_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " curve_key long, ids binary"
)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, sequence_length: int = 2048, seed: int = 0
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece of a document in a sequence.

    A document is encoded as its token ids plus the end-of-text id, ``doc_tokens`` in total; null or
    empty text yields only the end-of-text id. Each piece holds ``length`` tokens from ``start`` as
    little-endian 32-bit ``ids``, and is placed at ``offset`` in sequence ``sequence_id``. Ties on
    ``curve_key`` are broken by ``doc_id`` (nulls first), then by content hash. Duplicate rows are
    packed once per occurrence.
    """
    if sequence_length < 1:
        raise ValueError("The sequence length must be positive.")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary.path).read_text("utf-8")
    )
    texts = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    tokenise = partial(
        _tokenise, definition=definition, vocabulary=vocabulary, seed=seed
    )
    tokenised = map_texts(texts, tokenise, _TOKENISED_SCHEMA, _BATCH_BYTES)
    with_row_ids = store_with_row_ids(tokenised.withColumn("content", xxhash64("ids")))
    sort_cols = ["curve_key", "doc_id", "content", "row_id"]
    with_offsets = with_running_aggregates(
        with_row_ids, [], sort_cols, end=running_sum("doc_tokens")
    )
    return map_partitions(
        with_offsets,
        partial(_split_at_sequence_boundaries, sequence_length=sequence_length),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, unpadded ``length`` and the start offset
    of each piece (``boundaries``), for masking cross-document attention.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        rpad(token_ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        F.sum("length").alias("length"),
        sorted_pieces["offset"].alias("boundaries"),
    )


def curve_keys(ids: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """Compute each document's Hilbert key from its token ids.

    Feature vectors use the square roots of counts so that frequent tokens do not dominate. The
    vectors and projection are integer-valued, so keys are deterministic across machines and batches.
    """
    feature_indices = (ids * np.uint32(0x9E3779B1)) >> np.uint32(32 - _HASH_BITS)
    projection = np.random.default_rng(seed).choice(
        [-1.0, 1.0], (2**_HASH_BITS, _DIMENSIONS)
    )
    points = np.zeros((len(lengths), _DIMENSIONS))
    for point, doc_features in zip(
        points, np.split(feature_indices, np.cumsum(lengths)[:-1])
    ):
        vector = np.rint(
            16 * np.sqrt(np.bincount(doc_features, minlength=len(projection)))
        )
        point[:] = vector @ projection / np.sqrt(max(vector @ vector, 1))
    # The coordinates are approximately normal; the sigmoid spreads them evenly over the grid.
    cells = sigmoid(1.7 * points) * (2**_BITS_PER_DIMENSION - 1)
    return hilbert_keys(cells.astype(np.int64), _BITS_PER_DIMENSION)


def _tokenise(
    batch: pa.RecordBatch, definition: Broadcast, vocabulary: Vocabulary, seed: int
) -> dict:
    """Tokenise a batch. Ids use the smallest dtype that fits until they are split into pieces."""
    encoder = encoder_for(definition.value, vocabulary.by_word)
    ids, lengths = encoder.encode(batch["text"])
    downcast_ids = ids.astype(
        np.min_scalar_type(max(encoder.largest_id, vocabulary.end_id))
    )
    return {
        "doc_id": batch["doc_id"],
        "curve_key": curve_keys(ids, lengths, seed),
        "doc_tokens": lengths + 1,
        "ids": as_binaries(
            np.insert(downcast_ids, np.cumsum(lengths), vocabulary.end_id), lengths + 1
        ),
    }


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], sequence_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, "ids", _BATCH_BYTES):
        doc_ends = batch["end"].to_numpy()
        token_counts = batch["doc_tokens"].to_numpy()
        doc_starts = doc_ends - token_counts
        first_sequence_ids = doc_starts // sequence_length
        piece_counts = (doc_ends - 1) // sequence_length - first_sequence_ids + 1
        doc_indices = segment_ids(piece_counts)
        sequence_ids = concat_ranges(first_sequence_ids, piece_counts)
        piece_starts = np.maximum(
            doc_starts[doc_indices], sequence_ids * sequence_length
        )
        lengths = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
            - piece_starts
        )
        data, _ = as_bytes(batch["ids"])
        ids = data.view(f"u{len(data) // token_counts.sum()}").astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_starts - doc_starts[doc_indices],
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "sequence_id": sequence_ids,
                "offset": piece_starts % sequence_length,
                "curve_key": batch["curve_key"].take(doc_indices),
                "ids": as_binaries(ids, lengths),
            }
        )
