"""Numpy and Arrow helpers for the work inside a task.

A batch of texts is handled as one flat array of words or characters, with the length of each text.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``size`` bytes plus one value in each."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        firsts, counts = runs(segment_offsets(lengths) // size)
        yield from map(batch.slice, firsts, counts)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive segments begins."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive segments, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` for each start and length."""
    positions = np.repeat(starts - segment_offsets(lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal values."""
    firsts = np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])
    return firsts, np.diff(firsts, append=len(values))


def distinct_values(values: np.ndarray, kind: str | None = None) -> np.ndarray:
    """The values in ascending order, each once. The stable ``kind`` is quicker on sorted runs."""
    ordered = np.sort(values, kind=kind)
    is_first = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_first[1:])
    return ordered[is_first]


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each segment, which does not depend on its neighbours even in rounding."""
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(values, segment_offsets(lengths)[lengths > 0])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values in which every output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and the length of each."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def as_binaries(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary value for each segment of ``values``."""
    offsets = pa.array(np.r_[0, np.cumsum(lengths)] * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text; null for a text without any."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def flatten_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and how many each text has."""
    lists = split_words(texts)
    return lists.flatten(), np.diff(lists.offsets.to_numpy()).astype(np.int64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as a little-endian integer."""
    return np.ndarray(
        len(data), "<i8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, computed eight bytes at a time."""
    data, lengths = as_bytes(strings)
    chunk_counts = (lengths + 7) >> 3
    owner = segment_ids(chunk_counts)
    skipped = concat_ranges(0, chunk_counts) << 3
    remaining = lengths[owner] - skipped
    foreign_bits = (np.maximum(8 - remaining, 0) << 3).view(np.uint64)
    chunks = sliding_uint64(data)[segment_offsets(lengths)[owner] + skipped].view(
        np.uint64
    )
    chunks <<= foreign_bits
    return segment_sums(
        mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO), chunk_counts
    )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts, and how many each text has."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths


def translate(characters: np.ndarray, rule: Callable[[str], str]) -> np.ndarray:
    """Each character replaced by ``rule(character)``, which is called once per distinct one."""
    present = np.flatnonzero(np.bincount(characters))
    table = np.zeros(present.max(initial=0) + 1, np.uint32)
    table[present] = [ord(rule(chr(character))) for character in present]
    return table[characters]


class CountAccumulator:
    """Sums the column ``count`` by all other columns, in memory that follows the distinct keys."""

    def __init__(self):
        self.parts: list[pa.Table] = []

    def __len__(self) -> int:
        return sum(map(len, self.parts))

    def add(self, **columns: pa.Array | np.ndarray) -> None:
        self.parts.append(_sum_counts(pa.table(columns)))
        if len(self) > 4 * len(self.parts[0]):
            self.parts = [self.take()]

    def take(self) -> pa.Table:
        """The sums of what was added since the last call."""
        parts, self.parts = self.parts, []
        return _sum_counts(pa.concat_tables(parts))


def _sum_counts(table: pa.Table) -> pa.Table:
    keys = [name for name in table.column_names if name != "count"]
    sums = table.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    return sums.rename_columns({"count_sum": "count"})
