import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docklens.llm.quality_classifier import (
    classify_quality,
    drop_low_quality,
    fit_discriminant,
)
from docklens.llm.quality_rules import apply_quality_rules, binomial_upper_bound
from tests.llm.corpus import (
    collect_multiset,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
)

LANGUAGE_DOCS_SCHEMA = "doc_id long, text string, lang string"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def generate_low_quality_text(seed: int, n_noisy_words: int = 80) -> str:
    """Generate text with symbol noise appended to the first `n_noisy_words` words."""
    return generate_text(seed, 81).replace(" ", "### ", n_noisy_words)


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, quality int")


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def base_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_scores_match_two_class_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    features = np.r_[
        rng.normal(0, 1, (60, 10)), rng.normal(0.3, 1.2, (140, 10))
    ].cumsum(axis=1)
    rows = list(zip(features.tolist(), [0] * 60 + [1] * 140))
    train_df = spark.createDataFrame(rows, "statistics array<double>, label int")
    model = fit_discriminant(train_df, pooling=0, shrinkage=0)

    def weighted_density(class_features: np.ndarray) -> np.ndarray:
        covariance = np.cov(class_features.T, bias=True)
        centered = features - class_features.mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return (
            (len(class_features) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / math.sqrt(np.linalg.det(covariance))
        )

    neg_density = weighted_density(features[:60])
    pos_density = weighted_density(features[60:])
    scores = [
        score
        for (score,) in train_df.select(model.score(F.col("statistics"))).collect()
    ]
    assert scores == pytest.approx(pos_density / (pos_density + neg_density), abs=1e-3)


def test_classifier_scores_edge_cases_without_held_out_label_leakage(spark):
    examples = [
        (n, generate_text(n, 20 + n % 150) if n % 4 else generate_low_quality_text(n))
        for n in range(100, 400)
    ]
    true_labels = {n: int(n % 4 > 0) for n, _ in examples}
    docs = documents(spark, examples + edge_case_rows())
    predictions = classify_quality(
        docs, make_labels_df(spark, true_labels.items())
    ).collect()
    assert len(predictions) == len(examples + edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    assert all(row.held_out is is_held_out(row.doc_id) for row in predictions)
    assert all(
        row.predicted == true_labels.get(row.doc_id, row.predicted)
        for row in predictions
    )

    noisy_labels = [
        (n, 1 - label if is_held_out(n) else label) for n, label in true_labels.items()
    ]
    noisy_labels += [(None, 0), (4, None), (10, 0), (10, 1), noisy_labels[0]]
    refit_predictions = classify_quality(
        docs, make_labels_df(spark, noisy_labels)
    ).collect()
    assert sorted(row.score for row in refit_predictions) == pytest.approx(
        sorted(row.score for row in predictions)
    )

    filtered_df = drop_low_quality(docs, make_labels_df(spark, true_labels.items()))
    assert filtered_df.columns == docs.columns
    assert collect_multiset(filtered_df, "doc_id") == Counter(
        (row.doc_id,) for row in predictions if row.predicted
    )


def test_single_class_scores_equal_smoothed_prior(spark):
    train_labels = [(n, 1) for n in range(1, 10) if not is_held_out(n)][:2]
    result_df = classify_quality(
        documents(spark, edge_case_rows()), make_labels_df(spark, train_labels)
    )
    assert [row.score for row in result_df.collect()] == pytest.approx(
        [3 / 4] * len(edge_case_rows())
    )


def test_only_base_checks_apply_to_edge_cases_without_labels(spark):
    unique_prefix = " ".join(f"w{n}" for n in range(30))
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        "a\n\na\n \n \na\r\n<b>\na",
        f"{unique_prefix} {'a b c ' * 10}",
    ]
    rows = edge_case_rows() + list(enumerate([*texts, texts[-1] + "a"], start=20))
    docs = documents(spark, [(*row, None) for row in rows], LANGUAGE_DOCS_SCHEMA)
    expected = Counter()
    for doc_id, text in rows:
        counts = base_counts(text)
        failed = counts[0] < 50 or 100 * counts[-1] > 50 * counts[0]
        expected[doc_id, *counts, failed, not failed, None] += 1
    result_df = apply_quality_rules(docs, make_labels_df(spark, []))
    assert (
        collect_multiset(result_df, *BASE_COLUMNS, "base_failed", "kept", "leniency")
        == expected
    )


def test_leniency_is_calibrated_per_stratum_on_high_quality_documents(spark):
    rng, rows, true_labels = random.Random(0), [], {}
    for lang, n_positive, n_negative, max_noisy_words in [
        (None, 900, 1500, 0),
        ("code", 300, 0, 40),
        ("rare", 9, 9, 0),
    ]:
        for label in [1] * n_positive + [0] * n_negative:
            true_labels[len(rows)] = label
            n_noisy_words = (
                rng.randint(0, max_noisy_words) if label else rng.randint(15, 80)
            )
            rows.append(
                (len(rows), generate_low_quality_text(len(rows), n_noisy_words), lang)
            )
    docs = documents(spark, rows, LANGUAGE_DOCS_SCHEMA)
    results = apply_quality_rules(
        docs, make_labels_df(spark, true_labels.items())
    ).collect()
    leniency = {row.stratum: row.leniency for row in results}
    assert leniency[None] < 1 < leniency["code"] and leniency["rare"] is None
    assert all(row.risk_bound <= 0.05 for row in results if row.leniency)
    drop_counts = Counter(
        (row.stratum, true_labels[row.doc_id]) for row in results if not row.kept
    )
    assert (
        drop_counts[None, 0] > 1450
        and drop_counts[None, 1] == drop_counts["rare", 0] == 0
    )
    assert drop_counts["code", 1] <= 0.05 * 300


@pytest.mark.parametrize("events, trials", [(0, 59), (3, 100), (40, 900)])
def test_binomial_tail_at_upper_bound_equals_significance_level(events, trials):
    rate = binomial_upper_bound(events, trials, 0.01)
    tail = [
        math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
        for n in range(events + 1)
    ]
    assert sum(tail) == pytest.approx(0.01)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], LANGUAGE_DOCS_SCHEMA)
    labels_df = make_labels_df(spark, [(1, 1)])
    for operator in (classify_quality, drop_low_quality, apply_quality_rules):
        assert operator(docs, labels_df).collect() == []
