import random

import numpy as np
import pyarrow as pa
import pytest

from msgflow.llm import quality, queries
from tests.llm.corpora import (
    edge_case_documents,
    table,
    with_conflicting_columns,
    random_words,
)

RATING_SCHEMA = "doc_id long, grade int"


def rated_text(number):
    """Return a synthetic text and its grade: 2, minus one each for all caps and toxic words."""
    rng = random.Random(number)
    words = random_words(rng.randint(10, 300), number)
    is_all_caps = rng.random() < 0.2
    is_toxic = rng.random() < 0.2
    if is_toxic:
        words[::60] = rng.choices(["grumph", "blargh", "snerk"], k=len(words[::60]))
    return (
        " ".join(f"{word.upper()}!!" if is_all_caps else word for word in words),
        2 - is_all_caps - is_toxic,
    )


@pytest.fixture(scope="module")
def rated(spark):
    rows = [(doc_id, *rated_text(doc_id)) for doc_id in range(600)]
    return table(spark, rows, "doc_id long, text string, grade int")


@pytest.fixture(scope="module")
def model(spark, rated):
    invalid_ratings = table(
        spark, [(1, None), (None, 0), (2, 7), (10**9, 0)], RATING_SCHEMA
    )
    return quality.fit_ordinal_model(
        rated, rated.select("doc_id", "grade").union(invalid_ratings)
    )


def test_predicts_grades_of_held_out_texts(model):
    texts, grades = zip(*map(rated_text, range(1000, 1500)))
    tail_probs = model.tails(pa.array([text.encode() for text in texts]))
    assert model.thresholds[0] < model.thresholds[1]
    assert np.mean(np.rint(tail_probs.sum(axis=1)) == grades) > 0.97
    assert np.mean((tail_probs[:, 1] >= 0.5) == np.equal(grades, 2)) > 0.99


def test_detects_toxic_stem_with_unseen_suffixes(spark):
    def make_text(number):
        # Synthetic data: every fourth text contains a toxic stem, each with a different suffix.
        words = random_words(120, number)
        if number % 4 == 0:
            words[::40] = ["grumph" + "".join(random_words(4, -number))] * 3
        return " ".join(words)

    rows = [
        (doc_id, make_text(doc_id), 2 if doc_id % 4 else 1) for doc_id in range(1, 300)
    ]
    train_docs = table(spark, rows, "doc_id long, text string, grade int")
    held_out_ids = np.arange(1000, 1200)

    tail_probs = quality.fit_ordinal_model(train_docs, train_docs).tails(
        pa.array([make_text(doc_id).encode() for doc_id in held_out_ids.tolist()])
    )

    assert np.array_equal(tail_probs[:, 1] < 0.5, held_out_ids % 4 == 0)


def test_skipping_zero_weight_buckets_preserves_scores(model):
    texts = pa.array([(text or "").encode() for _, text in edge_case_documents()])
    rows, buckets, values = quality.extract_features(texts)
    scores = np.bincount(rows, model.weights[buckets] * values, len(texts))
    assert model.tails(texts) == pytest.approx(
        1 / (1 + np.exp(model.thresholds - scores[:, None]))
    )


def test_model_is_independent_of_partitioning_and_duplicate_rows(rated, model):
    duplicated_df = rated.union(rated).repartition(7)
    assert np.array_equal(
        quality.fit_ordinal_model(duplicated_df, duplicated_df).weights, model.weights
    )


@pytest.mark.parametrize("bound", [{"max_rows": 20}, {"max_bytes": 20_000}])
def test_training_sample_is_bounded(rated, monkeypatch, bound):
    monkeypatch.setattr(quality, "_fit", lambda features, grades, *_: len(grades))
    assert 5 < quality.fit_ordinal_model(rated, rated, **bound) <= 30


def test_grades_and_filters_edge_case_documents(spark, model):
    docs = with_conflicting_columns(
        table(spark, edge_case_documents()), "kept", "expected_grade"
    )
    rows = quality.grade_documents(docs, model).collect()
    assert len(rows) == len(edge_case_documents())
    for row in rows:
        assert 0 <= 2 * row.tail_probability <= row.expected_grade <= 2
        assert row.kept == (row.tail_probability >= 0.5)
    filtered_df = quality.drop_low_grades(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        row.kept for row in rows
    )


@pytest.mark.parametrize(
    "ratings", [[], [(1, 2), (2, 2), (5, 2)]], ids=["none", "all good"]
)
def test_keeps_all_documents_without_negative_labels(spark, ratings):
    docs = table(spark, edge_case_documents())
    model = quality.fit_ordinal_model(docs, table(spark, ratings, RATING_SCHEMA))
    assert quality.drop_low_grades(docs, model).count() == len(edge_case_documents())


def test_quality_grades_query_agrees_with_stored_labels(spark, stored_dir):
    labels = queries.read_corpus_table(spark, stored_dir, "labels")
    rows = queries.quality_grades(spark, stored_dir).join(labels, "doc_id").collect()
    assert (
        np.mean([row.kept == (row.quality == 1 and row.toxic == 0) for row in rows])
        > 0.95
    )
