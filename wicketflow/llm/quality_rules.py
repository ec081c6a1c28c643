"""Quality filtering with weak supervision: rules vote instead of acting as hard filters.

Each rule labels a document good or bad, or abstains. Rule accuracies are estimated from their
agreement across the corpus, and the weighted votes are combined into a probability. This prevents
a single outlier metric from rejecting a good document.

All row-level work uses built-in expressions. Assessment scans the texts once, without a shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wicketflow.llm.checkpoints import store
from wicketflow.llm.columns import (
    FINGERPRINT_COLUMNS,
    SPACE,
    fingerprint,
    has_word,
    let,
    pack_row,
    unpack_row,
    sanitise_text,
    words,
)
from wicketflow.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from wicketflow.operators.joins import skew_safe_anti_join

_WINDOW_WORDS = 8
_MIN_WORDS = 20
_MAX_REPEATED_PERCENT = 30

# Vote patterns are collected to the driver, and there can be up to 3 ** len(rules) of them.
_MAX_RULES = 12

# Metrics computed as regex match counts.
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": rf"[^\p{{L}}{SPACE}\p{{M}}]",
    "n_shouts": r"\p{Lu}{2,}+",
    "n_mark_runs": r"[!?#*$%&|<>=~_]{2,}+",
    "n_sentence_ends": rf"[.!?](?![^{SPACE}\"')])|[。！？।؟]",
    "n_short_words": rf"[{SPACE}]\p{{L}}{{1,3}}+(?![^{SPACE},.])",
    "n_letterless_words": rf"[{SPACE}][^\p{{L}}{SPACE}]++(?![^{SPACE}])",
}


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes bad if ``bad`` holds, else good if ``good`` holds.

    Both are SQL predicates on the text metrics. The rule abstains if neither holds or the text has
    no words.
    """

    good: str
    bad: str

    def vote(self) -> Column:
        abstain_if_empty = when(col("n_words") == 0, ABSTAIN)
        return (
            abstain_if_empty.when(expr(self.bad), BAD)
            .when(expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


PROSE_RULES = {
    "symbols": Rule(
        good="n_symbols <= 0.02 * n_words", bad="n_symbols > 0.1 * n_words"
    ),
    "letters": Rule(
        good="n_non_letters <= 0.08 * word_chars",
        bad="n_non_letters > 0.25 * word_chars",
    ),
    "real_words": Rule(
        good="n_letterless_words <= 0.05 * n_words",
        bad="n_letterless_words > 0.2 * n_words",
    ),
    # Short words are a proxy for stop words; a stop word list would be language-specific.
    "function_words": Rule(
        good="n_short_words >= 0.2 * n_words", bad="n_short_words < 0.1 * n_words"
    ),
    "word_length": Rule(
        good="word_chars BETWEEN 3.5 * n_words AND 7 * n_words",
        bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    "shouting": Rule(good="n_shouts <= 0.1 * n_words", bad="n_shouts > 0.3 * n_words"),
    "mark_runs": Rule(
        good="n_mark_runs <= 0.02 * n_words", bad="n_mark_runs > 0.1 * n_words"
    ),
    "sentence_length": Rule(
        good="n_words BETWEEN 4 * n_sentence_ends AND 40 * n_sentence_ends",
        bad="n_words NOT BETWEEN 2 * n_sentence_ends AND 100 * (n_sentence_ends + 1)",
    ),
    "repeated_lines": Rule(good="n_dup_lines = 0", bad="n_dup_lines > 0.3 * n_lines"),
    "repeated_passages": Rule(
        good="n_repeat_words <= 0.1 * n_words", bad="n_repeat_words > 0.3 * n_words"
    ),
    # Vocabulary size grows roughly with the square root of text length (Heaps' law).
    "vocabulary": Rule(
        good="n_distinct_words >= 4 * sqrt(n_words)",
        bad="n_distinct_words < 2 * sqrt(n_words)",
    ),
}


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = PROSE_RULES,
    min_probability: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return each document's columns (or those in ``keep``), text metrics and quality assessment.

    ``votes`` holds each rule's vote (1 good, -1 bad, 0 abstain), and ``quality`` is the probability
    that the document is good. ``base_failed`` flags texts under 20 words, including null and empty
    ones, and texts with over 30% of their words in repeated passages. ``kept`` is true if the
    document passes these checks and its quality is at least ``min_probability``. Duplicate rows
    each count towards the accuracy estimates.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"Give between 1 and {_MAX_RULES} rules.")
    votes = struct(*(rule.vote().alias(name) for name, rule in rules.items()))
    texts = docs.select(pack_row(docs, keep), sanitise_text().alias("text"))
    votes_df = store(_compute_text_metrics(texts).withColumn("votes", votes))

    quality = fit_rules(votes_df).posterior_column(
        [col("votes")[name] for name in rules]
    )
    too_repetitive = 100 * col("n_repeat_words") > _MAX_REPEATED_PERCENT * col(
        "n_words"
    )
    base_failed = (col("n_words") < _MIN_WORDS) | too_repetitive
    return unpack_row(
        votes_df,
        *votes_df.drop("row").columns,
        quality=quality,
        base_failed=base_failed,
        kept=~base_failed & (quality >= min_probability),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = PROSE_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged. No text is checkpointed."""
    fingerprint_cols = fingerprint("doc_id", "text")
    assessed_df = assess_quality(
        docs.select("text", *fingerprint_cols),
        rules,
        min_probability,
        FINGERPRINT_COLUMNS,
    )
    packed_df = docs.select(pack_row(docs), *fingerprint_cols)
    return unpack_row(
        skew_safe_anti_join(
            packed_df, assessed_df.where("NOT kept"), FINGERPRINT_COLUMNS
        )
    )


def fit_rules(votes_df: DataFrame) -> LabelModel:
    """Estimate rule accuracies from all documents, in the field order of ``votes``."""
    pattern_counts = votes_df.groupBy("votes").count().collect()
    num_rules = len(votes_df.schema["votes"].dataType)
    return fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, num_rules
    )


def _compute_text_metrics(texts: DataFrame) -> DataFrame:
    text = col("text")
    text_words = col("words")
    lines = col("lines")
    tokenized_df = texts.select(
        "row",
        # Prepend a space so patterns that start with whitespace also match the first word.
        concat(lit(" "), text).alias("text"),
        words(text).alias("words"),
        F.filter(split(text, "\n"), has_word).alias("lines"),
    )
    metrics = {
        "n_words": size(text_words),
        "word_chars": length(array_join(text_words, "")),
        "n_distinct_words": size(array_distinct(text_words)),
        "n_repeat_words": _count_words_in_repeated_ngrams(text_words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
    } | {
        name: regexp_count(text, lit(pattern))
        for name, pattern in _COUNT_PATTERNS.items()
    }
    return tokenized_df.select(
        "row", *(c.cast("long").alias(name) for name, c in metrics.items())
    )


def _count_words_in_repeated_ngrams(text_words: Column) -> Column:
    """Count the words covered by 8-grams that occur more than once, in O(n log n) time."""

    def count_repeated_words(hashes: Column) -> Column:
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(_repeated_ngram_positions(hashes), _count_covered_words)
        )

    too_short = size(text_words) <= _WINDOW_WORDS
    return when(too_short, 0).otherwise(
        let(_ngram_hashes(text_words, _WINDOW_WORDS), count_repeated_words)
    )


def _ngram_hashes(text_words: Column, n: int) -> Column:
    """Hash each word n-gram by recursively combining its halves. ``n`` must be a power of two."""
    if n == 1:
        return text_words

    def combine_halves(halves: Column) -> Column:
        count = size(halves) - n // 2
        left_halves = F.slice(halves, 1, count)
        right_halves = F.slice(halves, 1 + n // 2, count)
        return zip_with(
            left_halves, right_halves, lambda left, right: xxhash64(left, right)
        )

    return let(_ngram_hashes(text_words, n // 2), combine_halves)


def _repeated_ngram_positions(hashes: Column) -> Column:
    """Return the ascending positions of repeated n-grams, found as adjacent sorted hashes."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, index + step)["hash"] for step in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    indexed_ngrams = transform(
        hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
    )
    return sort_array(let(sort_array(indexed_ngrams), find_duplicate_starts))


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return least(start - get(starts, index - 1), lit(_WINDOW_WORDS))

    return aggregate(
        transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
    )
