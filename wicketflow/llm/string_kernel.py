"""The gap-weighted subsequence kernel (Lodhi et al., "Text classification using string kernels").

Word similarity is based on shared three-character subsequences, which need not be contiguous. Each
skipped character multiplies an occurrence's weight by a decay factor. Occurrences that skip more
than ``MAX_SKIPPED_CHARS`` are dropped, so the cost is linear in word length. Both word boundaries
count as characters. The kernel is normalised to 1 for identical words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wicketflow.llm.arrays import (
    GOLDEN_RATIO,
    CountAccumulator,
    code_points,
    mix64,
    segment_ids,
    concat_ranges,
    runs,
    segment_offsets,
)

DECAY = 0.6
MAX_SKIPPED_CHARS = 3

_CHARS_PER_BATCH = 2**14
_HASH_BITS, _SKIP_BITS = 44, 2


class Embedding(NamedTuple):
    """Words as sparse unit vectors: a ``weight`` for each ``word`` and hashed ``subsequence``."""

    word: np.ndarray
    subsequence: np.ndarray
    weight: np.ndarray


def embed(words: Sequence[str]) -> Iterator[Embedding]:
    """Yield batches of sparse feature vectors whose dot products equal the kernel."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    for start, count in zip(*runs(segment_offsets(lengths) // _CHARS_PER_BATCH)):
        word, subsequence, weight = _embed(words[start : start + count])
        yield Embedding(word + start, subsequence, weight)


def _embed(words: Sequence[str]) -> Embedding:
    characters, lengths = code_points([f" {word} " for word in words])
    word_ids = segment_ids(lengths)
    third_hash = mix64(characters.astype(np.uint64))
    second_hash = third_hash * GOLDEN_RATIO
    first_hash = second_hash * GOLDEN_RATIO

    # Bit-pack each occurrence into one integer so a single sort groups by word and subsequence.
    occurrences = []
    for skipped in range(MAX_SKIPPED_CHARS + 1):
        span = skipped + 2
        starts = np.flatnonzero(word_ids[:-span] == word_ids[span:])
        endpoint_hashes = first_hash[starts] + third_hash[starts + span]
        word_and_skip_bits = word_ids[starts] << (_HASH_BITS + _SKIP_BITS) | skipped
        for middle in range(1, span):
            hashes = (endpoint_hashes + second_hash[starts + middle]) >> np.uint64(
                64 - _HASH_BITS
            )
            occurrences.append(word_and_skip_bits | hashes.view(np.int64) << _SKIP_BITS)
    sorted_occurrences = np.sort(np.concatenate(occurrences))
    keys = sorted_occurrences >> _SKIP_BITS
    skips = sorted_occurrences & (2**_SKIP_BITS - 1)

    run_starts, _ = runs(keys)
    weight = np.add.reduceat(
        (DECAY ** np.arange(MAX_SKIPPED_CHARS + 1))[skips], run_starts
    )
    word = keys[run_starts] >> _HASH_BITS
    subsequence = keys[run_starts] & (2**_HASH_BITS - 1)
    return Embedding(
        word, subsequence, weight / np.sqrt(np.bincount(word, weight**2))[word]
    )


def kernel_matrix(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Compute the kernel for every word-landmark pair by joining on subsequence hashes."""
    landmark_features = Embedding(*map(np.concatenate, zip(*embed(landmarks))))
    order = np.argsort(landmark_features.subsequence)
    landmark_features = Embedding(*(field[order] for field in landmark_features))
    matrix = np.zeros(len(words) * len(landmarks), np.float32)
    for batch in embed(words):
        starts = np.searchsorted(landmark_features.subsequence, batch.subsequence)
        counts = (
            np.searchsorted(landmark_features.subsequence, batch.subsequence, "right")
            - starts
        )
        batch_idx = segment_ids(counts)
        landmark_idx = concat_ranges(starts, counts)
        products = (
            batch.weight[batch_idx] * landmark_features.weight[landmark_idx]
        ).astype(np.float32)
        np.add.at(
            matrix,
            batch.word[batch_idx] * len(landmarks)
            + landmark_features.word[landmark_idx],
            products,
        )
    return matrix.reshape(len(words), len(landmarks))


@dataclass(frozen=True)
class KernelSum:
    """A weighted sum of kernels, stored as sorted ``subsequences`` and their ``weights``.

    Evaluation is a lookup per subsequence rather than a kernel computation per word in the sum.
    """

    subsequences: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str], coefficients: np.ndarray) -> "KernelSum":
        acc = CountAccumulator()
        acc.add(subsequence=np.zeros(0, np.int64), count=np.zeros(0))
        for batch in embed(words):
            acc.add(
                subsequence=batch.subsequence,
                count=batch.weight * coefficients[batch.word],
            )
        sums = acc.take().sort_by("subsequence")
        return cls(sums["subsequence"].to_numpy(), sums["count"].to_numpy())

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        subsequences = pa.array(self.subsequences)
        weights = np.r_[self.weights, 0]
        values = np.zeros(len(words))
        for batch in embed(words):
            indices = (
                pc.index_in(batch.subsequence, value_set=subsequences)
                .fill_null(-1)
                .to_numpy()
            )
            np.add.at(values, batch.word, batch.weight * weights[indices])
        return values
