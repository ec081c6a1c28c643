"""Test the language, toxicity and quality models against reference code and held-out documents."""

import math
import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.comparison import assert_same_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from wicketflow.llm import queries
from wicketflow.llm.language_id import (
    fit_language_profiles,
    identify_languages,
    ngram_hashes,
)
from wicketflow.llm.quality_classifier import (
    fit_quality_model,
    grade_quality,
    ordinal_loss,
)
from wicketflow.llm.string_kernel import (
    DECAY,
    MAX_SKIPPED_CHARS,
    KernelSum,
    kernel_matrix,
)
from wicketflow.llm.toxicity import fit_toxicity_model, score_toxicity
from wicketflow.llm.training import SampleLimits, sample_labelled
from wicketflow.storage import read_table

_LETTERLESS_DOC_IDS = {9001, 9002, 9003, -(2**63)}


def _build_profile(texts: list[str], size: int) -> list[str]:
    counts = Counter(
        ngram
        for text in texts
        for word in re.findall(r"[^\W\d_]+", text.lower())
        for n in range(1, 4)
        for ngram in (f" {word} "[i : i + n] for i in range(len(word) + 3 - n))
        if ngram != " "
    )
    return sorted(
        counts, key=lambda g: (-counts[g], ngram_hashes([g], 3)[0][len(g) - 1, 1])
    )[:size]


def test_predicted_language_minimizes_out_of_place_distance(session):
    train_texts = {
        "de": ["Der Hund läuft über die Straße.", "Die Katze schläft auf dem Dach"],
        "en": ["The dog runs across the street.", "The cat sleeps on the roof"],
        "en-copy": ["The cat sleeps on the roof", "The dog runs across the street."],
        "ru": ["Собака бежит через улицу"],
    }
    train_rows = [
        (0, text, lang) for lang, texts in train_texts.items() for text in texts
    ]
    train_rows += [(0, None, "xx"), (0, "the the the", None)]
    schema = "doc_id long, text string, lang string"
    profiles = fit_language_profiles(
        documents(session, train_rows, schema), size=50, longest=3
    )
    reference_profiles = {
        lang: _build_profile(texts, 50) for lang, texts in train_texts.items()
    }

    def find_nearest_language(text: str | None) -> tuple[str, float]:
        if not (profile := _build_profile([text or ""], 50)):
            return "und", 0.0
        distance, lang = min(
            (
                sum(
                    abs(i - ranks.index(g)) if g in ranks else 50
                    for i, g in enumerate(profile)
                ),
                lang,
            )
            for lang, ranks in reference_profiles.items()
        )
        return lang, 1 - distance / (50 * len(profile))

    rows = [
        (1, "the street cat"),
        (2, "DIE STRAßE, der Hund!"),
        (3, "улица"),
        (4, "日本"),
        *EDGE_CASE_ROWS,
    ]
    result_df = identify_languages(documents(session, rows), profiles)
    assert_same_rows(
        result_df, [(doc_id, *find_nearest_language(text)) for doc_id, text in rows]
    )
    assert [find_nearest_language(text)[0] for _, text in rows[:3]] == [
        "en",
        "de",
        "ru",
    ]


def test_language_id_accuracy_on_held_out_documents(session, tables):
    docs = read_table(session, tables, "documents")
    held_out_df = (
        queries.document_languages(session, tables)
        .where("held_out")
        .join(docs, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98


def test_kernel_matches_brute_force_subsequence_sum():
    def vectorize(word: str) -> dict[str, float]:
        padded, weights = f" {word} ", Counter()
        for positions in combinations(range(len(padded)), 3):
            if (skipped := positions[-1] - positions[0] - 2) <= MAX_SKIPPED_CHARS:
                weights["".join(padded[pos] for pos in positions)] += DECAY**skipped
        return {
            subseq: weight / math.hypot(*weights.values())
            for subseq, weight in weights.items()
        }

    words = ["a", "aaaaaaa", "dolt", "doxlt", "tölpel", "banana", "bandana"]
    vectors = list(map(vectorize, words))
    expected = np.array(
        [[sum(a[k] * b.get(k, 0) for k in a) for b in vectors] for a in vectors]
    )
    assert kernel_matrix(words, words) == pytest.approx(expected, abs=1e-6)
    assert KernelSum.of(words, np.arange(7.0))(words) == pytest.approx(
        expected @ np.arange(7.0)
    )


def test_detects_insults_in_obfuscated_and_long_texts(session):
    insults = ["blockhead", "nincompoop", "scoundrel"]
    sentences = [
        (n, f"{generate_text(n, 4)} {insults[n % 3] * (n < 60)} {generate_text(-n, 4)}")
        for n in range(400)
    ]
    labels = [(n, int(n < 60)) for n in range(400)] + [
        (None, 1),
        (399, None),
        (0, 1),
        (777, 1),
    ]
    labels = documents(
        session, [*labels, (9001, 1), (9007, 0)], "doc_id long, toxic long"
    )
    model = fit_toxicity_model(
        documents(session, [*sentences, *EDGE_CASE_ROWS]), labels
    )

    obfuscations = [
        "blocxkhead",
        "NINCOMPOOOP!",
        "s.c.o.u.n.d.r.e.l",
        "b l o c k h e a d",
        "scoundrl",
    ]
    toxic_texts = [
        f"{generate_text('x', 31)} you {word} now" for word in obfuscations
    ] + [f"{LONG_TEXT} scoundrel"]
    rows = [
        *enumerate(toxic_texts),
        *((n, generate_text(n + 1000)) for n in range(100, 150)),
        *EDGE_CASE_ROWS,
    ]
    scored_rows = score_toxicity(documents(session, rows), model).collect()
    assert len(scored_rows) == len(rows)
    assert {row.doc_id for row in scored_rows if row.score >= 0.3} == set(
        range(len(toxic_texts))
    )
    assert {row[1:] for row in scored_rows if row.doc_id in _LETTERLESS_DOC_IDS} == {
        (0.0, None)
    }


def _predict_toxic(
    session, toxic_texts: list[str], clean_texts: list[str], test_texts: list[str]
) -> list[bool]:
    rows = [
        (n, text, int(n < len(toxic_texts)))
        for n, text in enumerate([*toxic_texts, *clean_texts])
    ]
    train_df = documents(session, rows, "doc_id long, text string, toxic long")
    model = fit_toxicity_model(train_df, train_df)
    scored_df = score_toxicity(documents(session, enumerate(test_texts)), model)
    return [row.score >= 0.3 for row in sorted(scored_df.collect())]


def test_ambiguous_words_are_toxic_only_when_they_co_occur(session):
    # In this synthetic data, clean texts mention at most one animal and toxic texts mention two.
    animals = ["weasel", "donkey", "vulture", "jackal"]

    def make_text(seed: int, num_mentions: int) -> str:
        mentions = [
            f"{animals[(seed + n) % 4]} {generate_text((seed, n), 5)}"
            for n in range(num_mentions)
        ]
        return " ".join([generate_text(seed, 15), *mentions])

    toxic_texts = [make_text(seed, 2) for seed in range(120)]
    clean_texts = [make_text(seed, int(seed < 180)) for seed in range(120, 1500)]
    test_texts = [make_text(2000 + seed, seed % 3) for seed in range(12)]
    assert (
        _predict_toxic(session, toxic_texts, clean_texts, test_texts)
        == [False, False, True] * 4
    )


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(session):
    words = f"{generate_text('copied', 300)} blockhead".split(" ")
    near_duplicates = [
        " ".join([*words[:n], generate_text(-n, 1), *words[n + 1 :]])
        for n in range(0, 280, 2)
    ]
    toxic_texts = [
        f"{generate_text(seed, 12)} blockhead {generate_text(-seed, 12)}"
        for seed in range(1, 40)
    ]
    clean_texts = [generate_text(seed) for seed in range(100, 400)]
    test_texts = [
        generate_text("copied", 300),
        f"{generate_text('other')} blockhead",
        near_duplicates[0],
    ]
    assert _predict_toxic(
        session, [*toxic_texts, *near_duplicates], clean_texts, test_texts
    ) == [False, True, True]


def test_learns_insult_from_single_example(session):
    clean_texts = [generate_text(seed, 9) for seed in range(30)]
    test_texts = [f"{generate_text('a', 20)} blockhead", generate_text("b", 20)]
    assert _predict_toxic(session, ["blockhead"], clean_texts, test_texts) == [
        True,
        False,
    ]


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(session, tables):
    labels_df = read_table(session, tables, "labels")
    held_out_df = (
        queries.toxicity_scores(session, tables)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.6 and positive_rates[0] < 0.05


@pytest.mark.parametrize(("label", "expected"), [(0, 0.1 / 3), (1, 2.1 / 3)])
def test_single_class_model_predicts_smoothed_prior(session, label, expected):
    docs = documents(session, [(1, "some words"), (2, "other words")])
    model = fit_toxicity_model(docs, docs.withColumn("toxic", lit(label)))
    assert_same_rows(
        score_toxicity(docs, model), [(1, expected, "some"), (2, expected, "other")]
    )


def test_ordinal_loss_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    levels = np.arange(8) % 4
    weights = rng.random(8)
    point = rng.standard_normal(11)

    def loss(params: np.ndarray):
        return ordinal_loss(params[:8], params[8:], levels, weights)

    numerical_grad = [
        (loss(point + step)[0] - loss(point - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(11)
    ]
    assert np.concatenate(loss(point)[1:]) == pytest.approx(numerical_grad, abs=1e-6)


def test_predicts_ordinal_grades_for_held_out_documents(session):
    def make_graded_text(doc_id: int) -> str:
        rng = Random(doc_id)
        spam_ratio = 0.3 * (3 - doc_id % 4)
        words = generate_text(doc_id, 200).split()
        return " ".join(
            "BUY!!!" if rng.random() < spam_ratio else word for word in words
        )

    docs = documents(
        session, [*((n, make_graded_text(n)) for n in range(400)), *EDGE_CASE_ROWS]
    )
    ratings = [*((n, 1 + n % 4) for n in range(300)), (None, 2), (300, None)]
    model = fit_quality_model(
        docs, documents(session, ratings, "doc_id long, grade long")
    )
    assert (
        model.grades.tolist() == [1, 2, 3, 4] and (np.diff(model.thresholds) > 0).all()
    )

    graded_rows = grade_quality(docs, model, min_grade=3).collect()
    held_out_rows = [row for row in graded_rows if row.doc_id in range(300, 400)]
    assert (
        np.mean([abs(row.expected_grade - 1 - row.doc_id % 4) for row in held_out_rows])
        < 0.1
    )
    assert all(row.kept == (row.doc_id % 4 >= 2) for row in held_out_rows)
    assert len(graded_rows) == 400 + len(EDGE_CASE_ROWS)
    assert not any(row.kept for row in graded_rows if row.doc_id in (9001, 9002, 9003))


def test_filters_unrated_documents_by_predicted_quality(session, tables):
    labels_df = read_table(session, tables, "labels")
    is_held_out = queries.in_fold(0, 3)
    ratings_df = labels_df.where(~is_held_out).withColumnRenamed("quality", "grade")
    graded_df = queries.filter_by_predicted_grade(
        read_table(session, tables, "documents"), ratings_df
    )
    graded_df = graded_df.join(labels_df.where(is_held_out), "doc_id")
    keep_rates = dict(
        graded_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, None, False)), ([(1, 4)], (4.0, 1.0, True))]
)
def test_prediction_is_constant_with_fewer_than_two_grades(session, ratings, expected):
    docs = documents(session, [(1, "some words")])
    model = fit_quality_model(
        docs, documents(session, ratings, "doc_id long, grade long")
    )
    assert_same_rows(grade_quality(docs, model, min_grade=3), [(1, *expected)])


@pytest.mark.parametrize(
    "bound", [SampleLimits(documents=40), SampleLimits(text_bytes=160)]
)
def test_sample_respects_limits_and_preserves_weighted_label_distribution(
    session, bound
):
    docs = session.range(1000).selectExpr(
        "id AS doc_id", "'text' AS text", "int(id < 100) AS toxic"
    )
    sample = sample_labelled(docs, docs, "toxic", bound)
    assert np.bincount(sample.labels).tolist() == [20, 20]
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)
