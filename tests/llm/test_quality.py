import numpy as np
import pytest

from tests.llm.corpus import generate_text
from tests.support import collect_rows
from textlens.llm import queries
from textlens.llm.quality import (
    fit_preferences,
    score_quality,
    train_from_labels,
    train_from_pairs,
    calibrate_threshold,
)

LABELS_SCHEMA = "doc_id long, quality int"


def spoiled(seed):
    """Generate synthetic low-quality text."""
    return (
        generate_text(seed, 40).replace(" ", "$$$ ")
        if seed % 2
        else f"{generate_text(seed, 1)} " * 40
    )


@pytest.fixture(scope="module")
def docs(documents):
    return documents(
        [
            (n, spoiled(n) if n % 5 == 0 else generate_text(n, 20 + n))
            for n in range(200)
        ]
    )


@pytest.fixture(scope="module")
def labels():
    return [(n, int(n % 5 > 0)) for n in range(100)]


@pytest.fixture(scope="module")
def ranker(frame, docs, labels):
    return train_from_labels(docs, frame(labels, LABELS_SCHEMA))


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_preferred = rng.random(40_000) < 1 / (1 + np.exp(-differences @ true_weights))
    model = fit_preferences(
        np.where(first_preferred[:, None], differences, -differences)
    )
    assert np.allclose(model.weights, true_weights, atol=0.06)


def test_classifies_unlabelled_documents(docs, ranker):
    predictions = collect_rows(score_quality(docs, ranker), "doc_id", "predicted")
    assert sorted(predictions) == [(n, int(n % 5 > 0)) for n in range(200)]


def test_training_is_unaffected_by_dirty_labels_and_partitioning(
    frame, docs, labels, ranker
):
    dirty_labels = [
        *labels,
        *labels[:9],
        (None, 1),
        (150, None),
        (151, 7),
        (152, 0),
        (152, 1),
        (999, 0),
    ]
    assert (
        train_from_labels(docs.repartition(5), frame(dirty_labels, LABELS_SCHEMA))
        == ranker
    )


def test_trains_on_limited_sample(frame, docs, labels):
    sampled_ranker = train_from_labels(
        docs, frame(labels, LABELS_SCHEMA), max_examples=10
    )
    assert score_quality(docs, sampled_ranker).filter("predicted = 0").count() == 40


def test_single_class_ranker_accepts_all_documents(frame, docs):
    single_class_ranker = train_from_labels(
        docs, frame([(1, 1), (2, 1)], LABELS_SCHEMA)
    )
    assert set(
        collect_rows(score_quality(docs, single_class_ranker), "score", "predicted")
    ) == {(0.5, 1)}


def test_pairwise_ranker_with_quantile_threshold_rejects_low_quality_documents(
    frame, docs
):
    pairs = [
        (None, spoiled(1)),
        *((generate_text(n, 50), spoiled(n)) for n in range(30)),
    ]
    ranker = train_from_pairs(frame(pairs, "better string, worse string"))
    rejected_df = score_quality(docs, calibrate_threshold(ranker, docs, 0.2)).filter(
        "predicted = 0"
    )
    assert sorted(collect_rows(rejected_df, "doc_id")) == [
        (n,) for n in range(0, 200, 5)
    ]


def test_edge_case_rows_get_valid_scores(awkward, ranker):
    predictions = collect_rows(
        score_quality(awkward, ranker), "text", "score", "predicted"
    )
    scores = {text: score for text, score, _ in predictions}
    assert scores[None] == scores[""]
    for text, score, predicted in predictions:
        assert 0 <= score == scores[text] <= 1 and predicted == (score >= 0.5)


def test_held_out_accuracy(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out_df = (
        queries.document_quality(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = [
        predicted == label
        for predicted, label in collect_rows(held_out_df, "predicted", "quality")
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.97
