"""Tests for the quality and toxicity classifiers on synthetic text with placeholder insults."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from membermix.llm.arrays import sigmoid
from membermix.llm.compression_quality import fit_compression_model
from membermix.llm.toxicity import fit_toxicity_model, minimize_nnpu_risk
from tests.llm.support import make_documents_df, generate_words, generate_text

INSULTS = ["zork", "grue", "wumpus", "snark", "boojum"]
EDGE_CASE_ROWS = [(None, "no id"), (-1, None), (-2, ""), (-3, "twice"), (-3, "twice")]


def junk(number: int) -> str:
    words = generate_words(number, 40 + number % 200)
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:9] * 20)),
    )
    return variants[number % len(variants)]


def generate_toxic_text(number: int, length: int = 80) -> str:
    first, second = random.Random(number).sample(INSULTS, 2)
    return f"{generate_text(number, length)} {first.title()}! {generate_text(-number, 9)} «{second}»"


def collect_scores(model, docs) -> dict:
    return {row.doc_id: row.score for row in model.score(docs).collect()}


def test_compression_scores_separate_unseen_junk_from_prose(spark):
    texts = [
        (n, generate_text(n, 20 + n % 300) if n % 4 else junk(n)) for n in range(1200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(800)] * 2 + [
        (None, 1),
        (5, None),
        (10**6, 0),
    ]
    docs = make_documents_df(spark, texts + EDGE_CASE_ROWS).withColumns(
        {"score": lit("x"), "label": lit(9)}
    )
    labels_df = spark.createDataFrame(
        [*labels, (-1, 1), (-2, 0)], "doc_id long, label int"
    )
    model = fit_compression_model(docs, labels_df, max_documents=600)

    scores = collect_scores(model, docs)
    holdout = np.array([(scores[n], n % 4 > 0) for n in range(800, 1200)])
    assert ((holdout[:, 0] >= 0.3) == holdout[:, 1]).mean() >= 0.97
    assert holdout[:, 0].mean() == pytest.approx(0.75, abs=0.03)
    assert (
        0 <= scores[-1] == scores[-2] <= 1 and model.score(docs).count() == docs.count()
    )

    long_texts = [
        (1, generate_text("a", 50_000)),
        (2, generate_text("a", 300) + "".join(map(junk, range(300)))),
    ]
    long_text_scores = collect_scores(model, make_documents_df(spark, long_texts))
    assert long_text_scores[1] > 0.9 > 0.1 > long_text_scores[2]


@pytest.mark.parametrize("labels", [[], [(-3, 1)], [(-3, 0), (-2, 1)]])
def test_compression_scores_are_valid_with_few_or_no_labels(spark, labels):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    model = fit_compression_model(
        docs, spark.createDataFrame(labels, "doc_id long, label int")
    )
    scores = set(collect_scores(model, docs).values())
    assert all(0 <= score <= 1 for score in scores) and (labels or scores == {0.5})


@pytest.mark.parametrize(("copied", "prior"), [(1, 200 / 3000), (0, 1200 / 3000)])
def test_detects_toxic_texts_when_a_third_of_corpus_is_duplicates(spark, copied, prior):
    texts = [
        (n, generate_toxic_text(n) if n % 10 == 0 else generate_text(n, 90))
        for n in range(3000)
    ]
    duplicates = [(10_000 + n, texts[copied][1]) for n in range(1000)]
    docs = make_documents_df(
        spark, texts[:2000] + duplicates + EDGE_CASE_ROWS
    ).withColumn("toxic", lit("own"))
    toxic_ids = [(n,) for n, text in texts[:2000] + duplicates if "«" in text]
    positives_df = spark.createDataFrame(
        [*toxic_ids[::3], (0,), (None,)], "doc_id long"
    )
    model = fit_toxicity_model(docs, positives_df, prior, max_unlabelled=2500)

    long_texts = [
        (5000, generate_toxic_text(1, 50_000)),
        (5001, generate_text(1, 50_000)),
    ]
    scores = collect_scores(
        model, make_documents_df(spark, texts[2000:] + long_texts + EDGE_CASE_ROWS)
    )
    assert {n for n, score in scores.items() if score >= 0.3} == {
        *range(2000, 3000, 10),
        5000,
    }
    assert 0 < scores[-1] == scores[-2] < 0.1


def test_nnpu_risk_on_clean_text_stays_non_negative():
    # Each labelled positive has a unique feature, so a model could overfit by memorising them.
    is_toxic = np.arange(220) < 20
    indices = np.arange(20)
    weights, bias = minimize_nnpu_risk(is_toxic, indices, indices, 20, prior=0.3)
    scores = sigmoid(np.append(weights, np.zeros(200)) + bias)
    assert scores[~is_toxic].mean() - 0.3 * scores[is_toxic].mean() == pytest.approx(
        0, abs=0.02
    )


def test_toxicity_scores_are_zero_without_positive_labels(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    model = fit_toxicity_model(docs, docs.filter("false"), prior=0.1)
    assert set(collect_scores(model, docs).values()) == {0}
    with pytest.raises(ValueError):
        fit_toxicity_model(docs, docs, prior=1)
