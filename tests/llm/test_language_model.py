"""Test context-tree scores against the recursive definition and the baseline against SQL."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    split,
    read_sql,
)
from wicketflow.llm.context_tree import log_gamma
from wicketflow.llm.language_model import score_with_context_tree
from wicketflow.llm.queries import in_fold, language_model_scores

_DEPTH = 3


def _iter_bit_contexts(text: str | None):
    """Yield (bit prefix within the byte, preceding bytes in reverse, bit) for each bit of text."""
    data = b"\n" * _DEPTH + " ".join(split(lower_ascii(text))).encode() + b"\n"
    for pos in range(_DEPTH, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[pos - _DEPTH : pos][::-1], int(bits[bit_index])


def _weighted_probability(
    observations: list[tuple[bytes, int]], depth: int = 0
) -> float:
    """Return the context-tree weighting (CTW) probability of the (context, bit) observations."""
    kt_estimate, counts = 1.0, [0, 0]
    for _, bit in observations:
        kt_estimate *= (counts[bit] + 0.5) / (sum(counts) + 1)
        counts[bit] += 1
    if depth == _DEPTH:
        return kt_estimate
    children = defaultdict(list)
    for context, bit in observations:
        children[context[depth]].append((context, bit))
    return (
        kt_estimate
        + math.prod(
            _weighted_probability(child, depth + 1) for child in children.values()
        )
    ) / 2


def test_scores_match_weighted_probability_ratio(session):
    train_texts = [
        "The cat  sat.",
        "the cat sat on the mat",
        "thé chat\n",
        None,
        "aaaaaaaa",
        "aaaaaaaa",
    ]
    held_out_texts = ["the mat sat", "\N{CRICKET BAT AND BALL}", ""]
    trees = defaultdict(list)
    for text in train_texts:
        for prefix, context, bit in _iter_bit_contexts(text):
            trees[prefix].append((context, bit))

    def compute_score(text: str | None) -> float:
        steps = (
            (trees[prefix], (context, bit))
            for prefix, context, bit in _iter_bit_contexts(text)
        )
        return sum(
            math.log10(
                _weighted_probability([*train_obs, obs])
                / _weighted_probability(train_obs)
            )
            for train_obs, obs in steps
        )

    rows = list(enumerate([*train_texts, *held_out_texts]))
    is_held_out = col("doc_id") >= len(train_texts)
    scored_df = score_with_context_tree(documents(session, rows), is_held_out, _DEPTH)
    assert_same_rows(
        scored_df.select("doc_id", "score"),
        [(n, compute_score(text)) for n, text in rows],
    )


def test_baseline_matches_reference_sql_and_noise_has_more_bits_per_byte(
    session, tmp_path
):
    docs = documents(
        session, [*((n, generate_text(n)) for n in range(40)), *EDGE_CASE_ROWS]
    )
    docs.withColumn("held_out", in_fold(1, 5)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scored_rows = language_model_scores(session, tmp_path).collect()

    unique_id_filter = "WHERE doc_id <> 9008"
    expected = run_sql(
        f"FROM ({read_sql('unigram_scores')}) {unique_id_filter}", tmp_path
    ).fetchall()
    assert_same_rows(
        [row[:6] for row in scored_rows if row.doc_id not in (None, 9008)], expected
    )
    assert len(scored_rows) == 40 + len(EDGE_CASE_ROWS)
    bpb_by_id = {row.doc_id: row.bits_per_byte for row in scored_rows}
    held_out_bpb = [
        row.bits_per_byte
        for row in scored_rows
        if row.held_out and 0 <= row.doc_id < 40
    ]
    assert 1.5 < min(held_out_bpb) and max(held_out_bpb) < 3 < bpb_by_id[9006]


def test_untrained_model_scores_eight_bits_per_byte(session):
    scored_df = score_with_context_tree(
        documents(session, [(1, "a b"), (2, None)]), held_out=True
    )
    metrics_df = scored_df.select(
        "n_tokens", "n_known", "train_tokens", "base_score", "bits_per_byte"
    )
    assert_same_rows(metrics_df, [(3, 0, 0, 0.0, 8.0), (1, 0, 0, 0.0, 8.0)])


def test_log_gamma_is_accurate_for_small_and_huge_counts():
    values = [0.5, 1.0, 1.5, 7.0, 1000.5, 1e15]
    assert log_gamma(np.array(values)) == pytest.approx(
        list(map(math.lgamma, values)), abs=1e-12, rel=1e-12
    )
