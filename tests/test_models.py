"""Tests that evaluate the trained models on held-out data."""

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from tests.support import collect_rows, fetch_sql_rows
from textlens.functions.entities import ENTITY_TYPES
from textlens.functions.sentiment import LABELS
from textlens.models.annotator import Annotator
from textlens.models.classifier import TermClassifier
from textlens.models.sentiment import train_sentiment_model
from textlens.queries import learning, sql

PAIRS_SCHEMA = "corpus string, decade int, w1 string, w2 string, npmi double"
TOKENS_SQL = """
SELECT fold, sentence_id, generate_subscripts(tokens, 1) - 1 AS tok_pos,
    unnest(tokens, recursive := true)
FROM labelled_sentences
"""


@pytest.mark.parametrize(("scale", "least_accuracy"), [("sf0.01", 0.7), ("sf0.1", 0.8)])
def test_sentiment_accuracy(spark, data_root, tmp_path, scale, least_accuracy):
    predictions = collect_rows(
        learning.sentiment_model(spark, str(data_root / scale), str(tmp_path))
    )
    is_correct = [
        label == predicted for _, label, predicted, _ in predictions if label in LABELS
    ]
    assert np.mean(is_correct) >= least_accuracy
    assert learning.ACCURACY.read(spark, str(tmp_path)).first()[0] == pytest.approx(
        np.mean(is_correct)
    )
    assert sum(
        n
        for *_, n in collect_rows(learning.CONFUSION_MATRIX.read(spark, str(tmp_path)))
    ) == len(is_correct)


def test_labels_all_held_out_sentences_including_empty_ones(spark, awkward_dir):
    held_out_sql = """
    SELECT sentence_id, sentence FROM labelled_sentences WHERE fold = 'test' AND sentence NOT NULL
    """
    sentences = dict(fetch_sql_rows(awkward_dir, held_out_sql))
    predictions = collect_rows(learning.sentiment_model(spark, awkward_dir))
    assert sorted(row[0] for row in predictions) == sorted(sentences)
    assert all(
        label in LABELS and 0.2 <= prob <= 1 for _, _, label, prob in predictions
    )
    distinct_predictions = {(sentences[row[0]], *row[2:]) for row in predictions}
    assert len(distinct_predictions) == len(set(sentences.values()))


def test_training_requires_labelled_examples(frame):
    with pytest.raises(ValueError, match="no labelled examples"):
        invalid_rows = [("Fine.", "meh"), (None, "Neutral")]
        train_sentiment_model(frame(invalid_rows, "sentence string, sentiment string"))


def test_saved_sentiment_model_can_replace_lexicon(
    spark, frame, data_root, annotator, tmp_path
):
    def polarity(label):
        return np.sign(LABELS.index(label) - 2)

    data_dir = str(data_root / "sf0.1")
    predictions_df = learning.sarcasm_with_sentiment_model(
        spark, data_dir, str(tmp_path)
    )
    model_labels = dict(collect_rows(predictions_df, "task_id", "sentiment"))
    lexicon_labels = dict(
        fetch_sql_rows(data_dir, f"SELECT task_id, sentiment FROM ({sql.sentiments()})")
    )
    assert model_labels.keys() == lexicon_labels.keys()
    agreement = [
        polarity(model_labels[task]) == polarity(label)
        for task, label in lexicon_labels.items()
        if polarity(label)
    ]
    assert np.mean(agreement) >= 0.8

    model_annotator = Annotator(
        PipelineModel.load(f"{tmp_path}/sentiment_model"), annotator.tagger
    )
    review_df = frame([(1, "Not good. Ask Ann.")], "task_id int, review_text string")
    assert collect_rows(model_annotator(review_df), "sentiment", "entities.word") == [
        ("Negative", ["Ann"])
    ]


def test_tagger_generalizes_to_unseen_entities(spark, sample_dir, tmp_path):
    def compute_f1(tokens):
        pairs = [(label, predicted[key]) for key, _, label in tokens]
        true_positives = sum(label == pred != "O" for label, pred in pairs)
        return (
            2
            * true_positives
            / sum((label in ENTITY_TYPES) + (pred != "O") for label, pred in pairs)
        )

    tags = collect_rows(learning.entity_tagger_model(spark, sample_dir, str(tmp_path)))
    predicted = {(sentence_id, position): tag for sentence_id, position, _, tag in tags}
    labelled_tokens = fetch_sql_rows(
        sample_dir, f"FROM ({TOKENS_SQL}) WHERE word NOT NULL AND entity_type NOT NULL"
    )
    train_vocab = {word for fold, _, _, word, _ in labelled_tokens if fold == "train"}
    held_out = [(row[1:3], *row[3:]) for row in labelled_tokens if row[0] == "test"]
    assert compute_f1(held_out) >= 0.9
    assert (
        compute_f1([token for token in held_out if token[1] not in train_vocab]) >= 0.85
    )
    quality_rows = collect_rows(learning.TAGGING_QUALITY.read(spark, str(tmp_path)))
    assert {
        entity_type for entity_type, *metrics in quality_rows if min(metrics) > 0.8
    } == set(ENTITY_TYPES)


def test_saved_tagger_can_replace_gazetteer(
    spark, frame, sample_dir, annotator, tmp_path
):
    tagged_df = learning.entities_with_tagger_model(spark, sample_dir, str(tmp_path))
    model_entities = set(collect_rows(tagged_df.drop("entity_pos")))
    gazetteer_entities = set(
        fetch_sql_rows(
            sample_dir, f"SELECT * EXCLUDE (entity_pos) FROM ({sql.entities()})"
        )
    )
    assert len(model_entities & gazetteer_entities) >= 0.9 * len(gazetteer_entities)
    assert len(gazetteer_entities) < len(model_entities) < 2 * len(gazetteer_entities)

    model_annotator = Annotator(
        annotator.scorer, PipelineModel.load(f"{tmp_path}/tagger_model")
    )
    _, name, entity_type = min(model_entities & gazetteer_entities)
    reviews = [(1, f"Good. It came from {name}."), (2, "It is a box."), (3, None)]
    annotated_df = model_annotator(
        frame(reviews, "task_id int, review_text string")
    ).orderBy("task_id")
    actual = collect_rows(
        annotated_df, "sentiment", "entities.word", "entities.entity_type"
    )
    assert actual == [("Positive", [name], [entity_type]), ("Neutral", [], [])]


def test_tagger_preserves_token_positions_around_null_words(spark, awkward_dir):
    held_out_sql = f"""
    SELECT sentence_id, tok_pos, word FROM ({TOKENS_SQL}) WHERE fold = 'test' AND word NOT NULL
    """
    tags_df = learning.entity_tagger_model(spark, awkward_dir)
    assert sorted(collect_rows(tags_df.drop("predicted"))) == sorted(
        fetch_sql_rows(awkward_dir, held_out_sql)
    )


def test_sarcasm_model_meets_minimum_roc_auc(spark, data_root):
    predictions = collect_rows(
        learning.sarcasm_text_model(spark, str(data_root / "sf0.1"))
    )
    negative_probs = sorted(prob for _, label, prob in predictions if label is False)
    doubled_ranks = [
        bisect_left(negative_probs, p) + bisect_right(negative_probs, p)
        for _, label, p in predictions
        if label
    ]
    assert np.mean(doubled_ranks) / 2 / len(negative_probs) >= 0.7


def test_sarcasm_model_scores_exactly_the_held_out_and_unlabelled_tasks(
    spark, awkward_dir
):
    expected_sql = f"""
    SELECT task_id, if(rating BETWEEN 1 AND 5, is_sarcastic, NULL) AS flag FROM ({sql.sentiments()})
    QUALIFY flag IS NULL
        OR 4 * epoch_us(sent_at)
            > epoch_us(min(sent_at) OVER ()) + 3 * epoch_us(max(sent_at) OVER ())
    """
    predictions = collect_rows(learning.sarcasm_text_model(spark, awkward_dir))
    assert sorted(row[:2] for row in predictions) == sorted(
        fetch_sql_rows(awkward_dir, expected_sql)
    )
    assert all(0 <= prob <= 1 for *_, prob in predictions)


def test_rare_term_in_large_vocabulary_affects_prediction(spark):
    common_df = spark.range(600).selectExpr(
        "transform(sequence(0, 999), n -> string(id % 300 * 1000 + n)) AS words",
        "id < 300 AS flag",
    )
    rare_df = spark.sql("VALUES (array('rare'), true), (array('scarce'), false)").toDF(
        "words", "flag"
    )
    classifier = TermClassifier(
        "SELECT *, words AS terms FROM __THIS__", (False, True), 0.1, 5
    )
    model = classifier.fit(common_df.union(rare_df), col("flag"))
    assert collect_rows(
        classifier.predict(model, rare_df), "predicted"
    ) == collect_rows(rare_df, "flag")
