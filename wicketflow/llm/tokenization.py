"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wicketflow.llm.arrays import (
    flatten_words,
    concat_ranges,
    segment_sums,
    segment_offsets,
)

_WORDS_PER_CALL = 256
_MOST_REMEMBERED_BYTES = 48 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """The path to a tokenizer's JSON file and its end-of-document token id.

    Set ``by_word`` if the tokenizer splits on whitespace and discards it. A word's token ids are
    then independent of context, so each distinct word is tokenised once, which is several times
    faster.
    """

    path: str | os.PathLike
    end_id: int
    by_word: bool = False


class TextEncoder:
    """Tokenises whole texts."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.largest_id = max(self.tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        token_ids = [
            self.tokenizer.encode(t, add_special_tokens=False).ids
            for t in texts.to_pylist()
        ]
        return np.fromiter(chain(*token_ids), np.uint32), np.fromiter(
            map(len, token_ids), np.int64
        )


class WordEncoder(TextEncoder):
    """Caches token ids per word and tokenises only cache misses. The cache is cleared when full."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_counts = flatten_words(texts)
        encoded = words.dictionary_encode()
        cache_idx = self._look_up(encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        starts = self.bounds[cache_idx]
        lengths = self.bounds[cache_idx + 1] - self.bounds[cache_idx]
        lengths = lengths[word_ids].astype(np.int64)
        return self.ids[concat_ranges(starts[word_ids], lengths)], segment_sums(
            lengths, word_counts
        )

    def _forget(self) -> None:
        self.words = pa.chunked_array([], pa.string())
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int32)

    def _look_up(self, distinct: pa.Array) -> np.ndarray:
        """Return each word's cache index, adding any words that are not yet cached."""
        if self.words.nbytes > _MOST_REMEMBERED_BYTES:
            self._forget()
        distinct = distinct.cast(pa.string())
        input_idx = pc.index_in(self.words, value_set=distinct).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct), -1)
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self.words) + np.arange(len(misses))
        self._learn(distinct.take(misses))
        return cache_idx

    def _learn(self, words: pa.Array) -> None:
        ids, bounds = [self.ids], [self.bounds]
        widths = pc.utf8_length(words).to_numpy() + 1
        word_strings = words.to_numpy(zero_copy_only=False)
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = slice(batch_start, batch_start + _WORDS_PER_CALL)
            encoding = self.tokenizer.encode(
                " ".join(word_strings[batch]), add_special_tokens=False
            )
            token_starts = [start for start, _ in encoding.offsets]
            ends = np.searchsorted(
                token_starts, segment_offsets(widths[batch]) + widths[batch]
            )
            ids.append(np.array(encoding.ids, np.uint32))
            bounds.append((bounds[-1][-1] + ends).astype(np.int32))
        self.words = pa.chunked_array([*self.words.chunks, words])
        self.ids, self.bounds = np.concatenate(ids), np.concatenate(bounds)


@lru_cache(maxsize=1)
def encoder_for(definition: str, by_word: bool) -> TextEncoder:
    """Return an encoder, cached per process so a Python worker reuses it across tasks."""
    return WordEncoder(definition) if by_word else TextEncoder(definition)
