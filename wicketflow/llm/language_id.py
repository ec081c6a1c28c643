"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a text or language. Each text is assigned the
language whose profile has the smallest out-of-place distance from its own.

N-grams are extracted from lowercased, space-padded words, with all non-letters treated as spaces.
They are represented as 32-bit hashes, which also break ties between equal counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull

from wicketflow.llm.arrays import (
    CountAccumulator,
    code_points,
    runs,
    slice_batches_by_bytes,
    translate,
)
from wicketflow.llm.checkpoints import store
from wicketflow.llm.columns import sanitise_text
from wicketflow.llm.execution import map_partitions, map_texts
from wicketflow.operators.ordered import top_n_per_group

UNDETERMINED = "und"

_MAX_LANGUAGES = 500
_MAX_BUFFERED_NGRAMS = 2**21
_BATCH_BYTES = 2**20
_BLANK = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram rank profiles.

    ``ranks`` has one row per entry in the sorted ``ngrams``, with -1 where a language lacks it.
    """

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int
    longest: int

    def identify(self, ngrams: np.ndarray) -> tuple[str, float]:
        """Return the closest language for a text's n-grams and a similarity score from 0 to 1."""
        profile = _most_frequent(ngrams, self.size)
        if not len(profile) or not self.languages:
            return UNDETERMINED, 0.0
        rows = np.searchsorted(self.ngrams, profile).clip(max=len(self.ngrams) - 1)
        text_ranks = np.flatnonzero(self.ngrams[rows] == profile)
        ranks = self.ranks[rows[text_ranks]]
        scores = np.where(
            ranks < 0, 0, self.size - np.abs(ranks - text_ranks[:, None])
        ).sum(axis=0)
        max_distance = self.size * len(profile)
        distances = max_distance - scores
        return self.languages[distances.argmin()], 1 - distances.min() / max_distance


def fit_language_profiles(
    docs: DataFrame, size: int = 400, longest: int = 4
) -> LanguageProfiles:
    """Build a profile per ``lang`` from its top ``size`` n-grams of up to ``longest`` characters.

    All documents with a non-null language are counted, including duplicates.
    """
    labelled = docs.where(isnotnull("lang")).select(
        "lang", sanitise_text().alias("text")
    )
    partial_counts = map_partitions(
        labelled,
        partial(_count_ngrams, longest=longest),
        "lang string, ngram long, count long",
    )
    counts = partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    top_ngrams = store(
        top_n_per_group(counts, ["lang"], [desc("count"), "ngram"], size, "rank")
    )
    if top_ngrams.where("rank = 1").count() > _MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {_MAX_LANGUAGES} values.")

    entries = top_ngrams.toArrow()
    languages, columns = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    ngrams, rows = np.unique(
        entries["ngram"].to_numpy().astype(np.uint32), return_inverse=True
    )
    ranks = np.full((len(ngrams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[rows, columns] = entries["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size, longest)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    An n-gram's out-of-place distance is the difference between its two ranks, or the profile size
    if the language lacks it. Scores range from 0 for disjoint profiles to 1 for identical ones.
    Ties go to the first language by name. Null texts and texts without letters get ``und`` with a
    score of 0, as do all texts if no languages were fitted. Results depend only on the text, so
    duplicates get identical results.
    """
    bc_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def identify_batch(batch: pa.RecordBatch) -> dict:
        hashes, lengths = ngram_hashes(
            batch["text"].to_pylist(), bc_profiles.value.longest
        )
        hashes_by_text = np.hsplit(hashes, lengths.cumsum()[:-1])
        languages, scores = zip(
            *(bc_profiles.value.identify(h[h > 0]) for h in hashes_by_text)
        )
        return {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}

    texts = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    return store(
        map_texts(
            texts, identify_batch, "doc_id long, lang_pred string, score double", 2**17
        )
    )


def ngram_hashes(texts: list[str], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash at each position (one row per n) and each text's padded length.

    The hash is 0 for n-grams that contain only spaces or span more than one word.
    """
    characters, lengths = code_points([f" {text} " for text in texts])
    characters = translate(characters, lambda c: c.lower()[0] if c.isalpha() else " ")
    count = len(characters)
    characters = np.concatenate([characters, np.full(longest, _BLANK, np.uint32)])
    is_letter = characters != _BLANK

    hashes = np.empty((longest, count), np.uint32)
    rolling_hash = np.zeros(count, np.uint32)
    has_letter = np.zeros(count, bool)
    within_word = np.ones(count, bool)
    for offset, row in enumerate(hashes):
        rolling_hash += characters[offset : offset + count]
        rolling_hash *= _HASH_MULTIPLIER
        has_letter |= is_letter[offset : offset + count]
        np.multiply(rolling_hash, has_letter & within_word, out=row)
        if offset > 0:
            within_word &= is_letter[offset : offset + count]
    return hashes, lengths


def _count_unique(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_ngrams = np.sort(ngrams)
    starts, counts = runs(sorted_ngrams)
    return sorted_ngrams[starts], counts


def _most_frequent(ngrams: np.ndarray, size: int) -> np.ndarray:
    distinct, counts = _count_unique(ngrams)
    sort_keys = distinct - (counts << 32)
    if len(sort_keys) > size:
        sort_keys = np.partition(sort_keys, size)[:size]
    return np.sort(sort_keys).astype(np.uint32)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    counter = CountAccumulator()
    for batch in batches:
        for language in batch["lang"].unique():
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for chunk in slice_batches_by_bytes([language_batch], "text", _BATCH_BYTES):
                hashes, _ = ngram_hashes(chunk["text"].to_pylist(), longest)
                ngrams, counts = _count_unique(hashes[hashes > 0])
                counter.add(
                    lang=pa.repeat(language, len(counts)),
                    ngram=ngrams.astype(np.int64),
                    count=counts,
                )
        if len(counter) > _MAX_BUFFERED_NGRAMS:
            yield from counter.take().to_batches()
    if len(counter):
        yield from counter.take().to_batches()
