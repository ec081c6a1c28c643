"""Test text metrics against reference SQL, and the label model on votes of known accuracy."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sql
from wicketflow.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from wicketflow.llm.quality_rules import assess_quality
from wicketflow.llm.queries import quality_verdicts
from wicketflow.storage import read_table

pytestmark = pytest.mark.usefixtures("without_python_tasks")


def test_text_metrics_match_sql_specification(session, tmp_path):
    eight_gram = "a b c d e f g h"
    texts = [
        eight_gram,
        "x " * 8,
        "x " * 9,
        f"{eight_gram} i {eight_gram} i j\n{eight_gram}",
        "a\n\n\na\n a\na\r\n<#|>",
    ]
    rows = [
        *enumerate(texts),
        *(row for row in EDGE_CASE_ROWS if row[0] not in (None, 9007, 9008)),
    ]
    documents(session, rows).write.parquet(f"{tmp_path}/documents.parquet")
    metrics_df = quality_verdicts(session, tmp_path).drop("kept", "quality")
    assert_same_rows(
        metrics_df, run_sql(read_sql("text_measurements"), tmp_path).fetchall()
    )


def test_verdicts_agree_with_held_out_labels(session, tables):
    verdicts_df = quality_verdicts(session, tables)
    expected = run_sql(read_sql("text_measurements"), tables).fetchall()
    assert_same_rows(verdicts_df.drop("kept", "quality"), expected)

    predictions_df = verdicts_df.where("NOT base_failed").select(
        "doc_id", col("kept").cast("int")
    )
    labelled_df = predictions_df.join(read_table(session, tables, "labels"), "doc_id")
    keep_rates = dict(labelled_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_tolerates_single_bad_vote_but_rejects_junk(session):
    repeated_heading_text = "\n".join(
        f"Chorus\n{generate_text(f'verse {verse}', 30)}" for verse in range(4)
    )
    junk_rows = [(-n, "$$$ ".join(generate_text(n).split())) for n in range(1, 20)]
    rows = [
        (0, repeated_heading_text),
        *((n, generate_text(n)) for n in range(1, 100)),
        *junk_rows,
        *EDGE_CASE_ROWS,
    ]
    verdicts = assess_quality(documents(session, rows)).drop("text").collect()

    [flagged_row] = [row for row in verdicts if row.doc_id == 0]
    assert flagged_row.votes.repeated_lines == BAD and flagged_row.words == "clash"
    kept_ids = Counter(row.doc_id for row in verdicts if row.kept)
    assert kept_ids == Counter([*range(100), 9007, 9008, 9008, 9008, None])
    assert len(verdicts) == len(rows)


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.9, 0.8, 0.95, 0.5])
    accuracy_on_bad = np.array([0.6, 0.9, 0.7, 0.3, 0.5])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN

    model = fit_label_model(Counter(map(tuple, votes.tolist())), rules=5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
