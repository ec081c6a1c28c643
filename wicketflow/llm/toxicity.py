"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

Scores are max-pooled over words and sentences, so surrounding text does not dilute a toxic word.
The kernel tolerates inserted, doubled and missing letters. Before it is applied, non-letter
characters within words are removed and spaced-out letters are joined.

The SVM is trained on labelled sentences with the multiple-instance method of Andrews,
Tsochantaridis and Hofmann (2002). Training alternates between selecting a representative word (the
witness) for each sentence and fitting a standard SVM on those words. The kernel is approximated
with the Nystroem method, using a fixed number of landmark words.

Platt scaling converts margins to probabilities. It is fitted on out-of-fold margins, since an SVM
is overconfident on its own training examples. A text's second-highest margin also gets a learned
weight, which matters when a toxic word has a benign meaning too.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wicketflow.llm.arrays import (
    code_points,
    distinct_values,
    flatten_words,
    runs,
    sigmoid,
    slice_batches_by_bytes,
    segment_offsets,
    translate,
)
from wicketflow.llm.checkpoints import store
from wicketflow.llm.columns import sanitise_text
from wicketflow.llm.execution import map_texts
from wicketflow.llm.string_kernel import KernelSum, kernel_matrix
from wicketflow.llm.training import (
    LabelledSample,
    SampleLimits,
    minimise,
    sample_labelled,
)

_SENTENCE_BREAK = r"[.!?]\s+|\n"
_MAX_TRAINING_ROUNDS = 8
_CLEAN_WORDS_PER_ROUND = 1024
_STRONG_ODDS_RATIO = 10
_RANK_BOOST = 1e6
_FOLDS = 3
_CLEAN_MARGIN = -1.0
_BATCH_BYTES = 16 * 2**20
_CHARS_PER_BATCH = 2**18

# Prior means and regularisation strengths for the sigmoid's two slopes and its offset.
_PRIOR_SIGMOID = np.array([3.0, 0.0, 0.0])
_PRIOR_FIRMNESS = np.array([0.5, 2.0, 0.0])


class KernelSVM(NamedTuple):
    """A trained SVM whose margins are about 1 for toxic words and at most -1 for other words."""

    kernels: KernelSum
    bias: float

    def margins(self, words: np.ndarray) -> np.ndarray:
        return self.kernels(words) + self.bias


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated SVM: log-odds are ``slopes`` times a text's top two margins, plus ``offset``."""

    machine: KernelSVM
    slopes: np.ndarray
    offset: float


class _TokenizedTexts(NamedTuple):
    """Texts stored as concatenated ``vocabulary`` indices, with the word count of each text."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray


class _Examples(NamedTuple):
    """SVM training examples: the word id, document index and label of each word occurrence."""

    words: np.ndarray
    documents: np.ndarray
    is_toxic: np.ndarray

    def where(self, mask: np.ndarray) -> "_Examples":
        return _Examples(*(field[mask] for field in self))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    num_landmarks: int = 512,
    cost: float = 4.0,
) -> ToxicityModel:
    """Fit a model on a sample of the documents in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Documents may be single sentences. Longer ones are split: every sentence of a clean document is
    labelled clean, and the highest-scoring sentence of a toxic document is labelled toxic. ``cost``
    is the SVM's penalty for margin violations (C). Duplicate passages do not inflate the toxicity
    statistics of their words. If either class has no words, the model predicts the smoothed toxic
    base rate.
    """
    sample = sample_labelled(docs, labels, "toxic", limits)
    sentence_lists = pc.split_pattern_regex(sample.texts, _SENTENCE_BREAK)
    vocabulary, words, lengths = _tokenize(sentence_lists.flatten())
    sentences = _TokenizedTexts(vocabulary, words, lengths[lengths > 0])
    sentence_docs = pc.list_parent_indices(sentence_lists).to_numpy()[lengths > 0]
    in_toxic_doc = sample.labels[sentence_docs] > 0
    if in_toxic_doc.all() or not in_toxic_doc.any():
        base_rate = (sample.weights @ (sample.labels > 0) + 0.1) / (
            sample.weights.sum() + 1
        )
        return ToxicityModel(
            _constant_svm(0.0), np.zeros(2), np.log(base_rate / (1 - base_rate))
        )

    examples, svm, margins = _fit_alternating(
        sentences, sentence_docs, in_toxic_doc, num_landmarks, cost
    )
    doc_starts, _ = runs(sentence_docs)
    doc_indices = sentence_docs[doc_starts]
    doc_lengths = np.add.reduceat(sentences.lengths, doc_starts)
    doc_folds = np.random.default_rng(0).permutation(len(sample.labels)) % _FOLDS
    word_folds = np.repeat(doc_folds[doc_indices], doc_lengths)
    oof_margins = np.zeros(len(words))
    for fold in range(_FOLDS):
        train_examples = examples.where(doc_folds[examples.documents] != fold)
        fold_svm = _train_svm(vocabulary, train_examples, margins, num_landmarks, cost)
        unique_words, inverse = np.unique(
            words[word_folds == fold], return_inverse=True
        )
        oof_margins[word_folds == fold] = fold_svm.margins(vocabulary[unique_words])[
            inverse
        ]
    top_margins, _ = _top_two_margins(oof_margins, doc_lengths)
    return ToxicityModel(svm, *_calibrate(top_margins, sample, doc_indices))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id``, toxicity ``score`` from 0 to 1, and ``worst_word``.

    ``worst_word`` is the word with the highest margin; ties go to the first. Null texts and texts
    without letters score 0 and have a null ``worst_word``. Results depend only on the text, so
    duplicates get identical results.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        local_model, (vocabulary, words, lengths) = broadcast_model.value, _tokenize(
            batch["text"]
        )
        margins = local_model.machine.margins(vocabulary)
        top_margins, max_idx = _top_two_margins(margins[words], lengths[lengths > 0])
        scores = np.zeros(len(batch))
        worst_words = np.full(len(batch), None)
        scores[lengths > 0] = sigmoid(
            top_margins @ local_model.slopes + local_model.offset
        )
        worst_words[lengths > 0] = vocabulary[words[max_idx]]
        return {
            "doc_id": batch["doc_id"],
            "score": scores,
            "worst_word": pa.array(worst_words, pa.string()),
        }

    texts = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    return store(
        map_texts(
            texts,
            score_batch,
            "doc_id long, score double, worst_word string",
            _BATCH_BYTES,
        )
    )


def normalize_texts(texts: list[str]) -> list[str]:
    """Lowercase texts, keep only letters and spaces, and join spaced-out letters."""

    def normalize_char(character: str) -> str:
        return (
            character.lower()[0]
            if character.isalpha()
            else " " if character.isspace() else "\0"
        )

    characters, lengths = code_points([f"  {text} " for text in texts])
    characters = translate(characters, normalize_char)
    characters[segment_offsets(lengths)] = ord("\n")
    characters = characters[characters > 0]
    blank = characters <= ord(" ")
    between_single_letters = (
        blank[:-4] & ~blank[1:-3] & blank[2:-2] & ~blank[3:-1] & blank[4:]
    )
    characters = np.delete(characters, np.flatnonzero(between_single_letters) + 2)
    return characters.tobytes().decode("utf-32-le").split("\n")[1:]


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    batches = slice_batches_by_bytes(
        [pa.record_batch({"text": texts})], "text", _CHARS_PER_BATCH
    )
    normalized = [
        pa.array(normalize_texts(batch["text"].to_pylist())) for batch in batches
    ]
    words, lengths = flatten_words(
        pa.chunked_array(normalized, pa.string()).combine_chunks()
    )
    encoded = words.dictionary_encode()
    return _TokenizedTexts(
        encoded.dictionary.to_numpy(zero_copy_only=False),
        encoded.indices.to_numpy(),
        lengths,
    )


def _segment_argmax(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the index in ``values`` of the first maximum of each non-empty segment."""
    starts = segment_offsets(lengths)
    max_idx = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, starts), lengths)
    )
    return max_idx[np.searchsorted(max_idx, starts)]


def _top_two_margins(
    margins: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top two margins of each non-empty segment and the index of the highest.

    The second margin is floored at ``_CLEAN_MARGIN`` so short texts do not score as cleaner than
    long ones.
    """
    max_idx = _segment_argmax(margins, lengths)
    remaining = np.maximum(margins, _CLEAN_MARGIN)
    remaining[max_idx] = _CLEAN_MARGIN
    return (
        np.c_[
            margins[max_idx], np.maximum.reduceat(remaining, segment_offsets(lengths))
        ],
        max_idx,
    )


def _fit_alternating(
    sentences: _TokenizedTexts,
    sentence_docs: np.ndarray,
    in_toxic_doc: np.ndarray,
    num_landmarks: int,
    cost: float,
) -> tuple[_Examples, KernelSVM, np.ndarray]:
    """Run multiple-instance training and return the final examples, SVM and vocabulary margins.

    Every word in a clean sentence must be classified as clean, so selected negatives stay in the
    training set across rounds. The hardest negatives are added first. Significantly toxic words are
    always included, so they are learned even if they only co-occur with a more toxic word.
    """
    vocabulary, words, lengths = sentences
    stats = _WordStats(sentences, sentence_docs, in_toxic_doc)
    toxic_mask = np.repeat(in_toxic_doc, lengths)
    toxic_words = words[toxic_mask]
    clean_words = words[~toxic_mask]
    toxic_docs = sentence_docs[in_toxic_doc]
    _, sentence_counts = runs(toxic_docs)
    is_significant = stats.is_telling[toxic_words]
    occurrences = _Examples(
        toxic_words, np.repeat(toxic_docs, lengths[in_toxic_doc]), is_significant
    )
    seed_positives = occurrences.where(is_significant)

    margins = stats.first_guess()
    negative_words = np.zeros(0, words.dtype)
    for _ in range(_MAX_TRAINING_ROUNDS):
        scores = (
            np.where(stats.is_harmless, -np.inf, margins)
            + _RANK_BOOST * stats.is_telling
        )
        witnesses = toxic_words[
            _segment_argmax(scores[toxic_words], lengths[in_toxic_doc])
        ]
        max_idx = _segment_argmax(scores[witnesses], sentence_counts)
        is_ambiguous = ~(stats.is_harmless | stats.is_telling)[witnesses[max_idx]]
        mined_positives = _Examples(
            witnesses[max_idx], toxic_docs[max_idx], is_ambiguous
        ).where(is_ambiguous)

        clean_witnesses = clean_words[
            _segment_argmax(margins[clean_words], lengths[~in_toxic_doc])
        ]
        candidates = np.setdiff1d(clean_witnesses, negative_words)
        negative_words = np.r_[
            negative_words,
            _top_k(candidates, margins[candidates], _CLEAN_WORDS_PER_ROUND),
        ]
        negatives = stats.clean_uses.where(
            np.isin(stats.clean_uses.words, negative_words)
        )

        examples = _Examples(
            *map(np.concatenate, zip(seed_positives, mined_positives, negatives))
        )
        svm = _train_svm(vocabulary, examples, margins, num_landmarks, cost)
        margins = svm.margins(vocabulary)
    return examples, svm, margins


def _train_svm(
    vocabulary: np.ndarray,
    examples: _Examples,
    margins: np.ndarray,
    num_landmarks: int,
    cost: float,
) -> KernelSVM:
    """Train an SVM using the most frequent toxic and highest-margin clean words as landmarks."""
    toxic_words, toxic_counts = np.unique(
        examples.words[examples.is_toxic], return_counts=True
    )
    clean_words, clean_counts = np.unique(
        examples.words[~examples.is_toxic], return_counts=True
    )
    if not len(toxic_words) or not len(clean_words):
        return _constant_svm(_CLEAN_MARGIN)
    landmarks = _top_k(toxic_words, toxic_counts, num_landmarks // 2)
    landmarks = np.r_[
        landmarks,
        _top_k(clean_words, margins[clean_words], num_landmarks - len(landmarks)),
    ]
    signed_costs = cost * np.r_[toxic_counts, -clean_counts]
    return _solve_svm(
        vocabulary[np.r_[toxic_words, clean_words]], signed_costs, vocabulary[landmarks]
    )


def _constant_svm(margin: float) -> KernelSVM:
    return KernelSVM(KernelSum.of([], np.zeros(0)), margin)


def _top_k(items: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return items[np.argsort(-scores, kind="stable")[:k]]


class _WordStats:
    """Each word's document frequency in toxic documents and occurrence count in clean ones.

    ``is_telling`` marks words more strongly associated with toxic documents than any word would be
    by chance. ``is_harmless`` marks words with no clear association. Only occurrences whose two
    bigrams are new are counted; otherwise duplicates of one toxic document would make all its
    words significant.
    """

    def __init__(
        self,
        sentences: _TokenizedTexts,
        sentence_docs: np.ndarray,
        in_toxic_doc: np.ndarray,
    ):
        self.vocabulary, words, lengths = sentences
        vocab_size = len(self.vocabulary)
        toxic_mask = np.repeat(in_toxic_doc, lengths)
        doc_word_keys = np.repeat(sentence_docs, lengths) * vocab_size + words
        clean_keys = distinct_values(doc_word_keys[~toxic_mask])
        self.clean_uses = _Examples(
            clean_keys % vocab_size,
            clean_keys // vocab_size,
            np.zeros(len(clean_keys), bool),
        )
        new_toxic_keys, new_clean_keys = (
            doc_word_keys[mask][_has_new_bigrams(words[mask])]
            for mask in (toxic_mask, ~toxic_mask)
        )
        self.in_toxic = np.bincount(
            distinct_values(new_toxic_keys) % vocab_size, minlength=vocab_size
        )
        self.in_clean = np.bincount(new_clean_keys % vocab_size, minlength=vocab_size)
        self.odds = len(new_toxic_keys) / len(new_clean_keys)
        self.is_harmless = (
            self.in_toxic <= _STRONG_ODDS_RATIO * self.odds * self.in_clean
        )
        log_likelihood_ratio = self._surprise(self.in_toxic, self.in_clean)
        self.is_telling = ~self.is_harmless & (
            log_likelihood_ratio > np.log(vocab_size)
        )

    def first_guess(self) -> np.ndarray:
        """Return initial word scores from their subsequences' association with toxic documents."""
        toxic, clean = (
            KernelSum.of(self.vocabulary, n) for n in (self.in_toxic, self.in_clean)
        )
        strength = np.sqrt(np.abs(self._surprise(toxic.weights, clean.weights)))
        sign = np.sign(toxic.weights - self.odds * clean.weights)
        return KernelSum(toxic.subsequences, sign * strength)(self.vocabulary)

    def _surprise(
        self, toxic_counts: np.ndarray, clean_counts: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood ratio of the observed counts against the overall class odds."""
        expected_clean = (toxic_counts + clean_counts) / (1 + self.odds)
        cells = (toxic_counts, self.odds * expected_clean), (
            clean_counts,
            expected_clean,
        )
        return sum(
            observed * np.log(np.where(observed > 0, observed / expected, 1))
            for observed, expected in cells
        )


def _has_new_bigrams(words: np.ndarray) -> np.ndarray:
    """Return a mask of the words whose left and right bigrams are both first occurrences."""
    bigrams = words[:-1].astype(np.int64) << 32 | words[1:]
    is_new = np.zeros(len(bigrams), bool)
    is_new[np.unique(bigrams, return_index=True)[1]] = True
    return np.r_[True, is_new] & np.r_[is_new, True]


def _solve_svm(
    words: np.ndarray, signed_costs: np.ndarray, landmarks: np.ndarray
) -> KernelSVM:
    """Fit an SVM with squared hinge loss on Nystroem features ``K(words, landmarks) K^(-1/2)``."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    stable = eigenvalues > 1e-4
    whitening = eigenvectors[:, stable] / np.sqrt(eigenvalues[stable])
    features = (kernel_matrix(words, landmarks) @ whitening).astype(np.float64)
    labels = np.sign(signed_costs)

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = parameters[:-1], parameters[-1]
        slack = np.maximum(1 - labels * (features @ weights + bias), 0)
        margin_gradients = -2 * signed_costs * slack
        value = weights @ weights / 2 + np.abs(signed_costs) @ slack**2
        return (
            value,
            np.r_[weights + margin_gradients @ features, margin_gradients.sum()],
        )

    solution = minimise(loss, np.zeros(features.shape[1] + 1), tolerance=1e-5)
    return KernelSVM(KernelSum.of(landmarks, whitening @ solution[:-1]), solution[-1])


def _calibrate(
    top_margins: np.ndarray, sample: LabelledSample, doc_indices: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit Platt scaling on the documents' margins and labels, and return the slopes and offset."""
    is_toxic = sample.labels[doc_indices] > 0
    weights = sample.weights[doc_indices]
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    features = np.c_[top_margins, np.ones(len(top_margins))]

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ parameters
        deviations = parameters - _PRIOR_SIGMOID
        errors = weights * (sigmoid(logits) - targets)
        value = (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + _PRIOR_FIRMNESS @ deviations**2 / 2
        )
        return value, errors @ features + _PRIOR_FIRMNESS * deviations

    *slopes, offset = minimise(loss, _PRIOR_SIGMOID)
    # A second toxic word must never lower the score, so refit without it if its slope is negative.
    if slopes[1] < 0:
        return _calibrate(top_margins * [1, 0], sample, doc_indices)
    return np.array(slopes), offset
