"""Train a five-class sentiment classifier and learn word polarities from labelled sentences."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    count,
    count_if,
    explode,
    log,
    try_divide,
    when,
)

from textlens.functions.association import round_score
from textlens.functions.sentiment import LABELS, NEGATIONS, is_negative, is_positive
from textlens.functions.text import TOKEN_PATTERN, first_sentence, lower_tokens
from textlens.models.classifier import TermClassifier
from textlens.operators.text import filter_non_blank_reviews

# Words up to two tokens after a negation become separate features, as in "not very good".
_TERMS_SQL = f"""
SELECT * EXCEPT (words), transform(words, (word, at) ->
    if(get(words, at - 1) IN {NEGATIONS} OR get(words, at - 2) IN {NEGATIONS}, '!' || word, word)
) AS terms
FROM (SELECT *, regexp_extract_all(lower(sentence), r'{TOKEN_PATTERN}', 0) AS words FROM __THIS__)
"""
_CLASSIFIER = TermClassifier(_TERMS_SQL, LABELS, penalty=0.5)


def train_sentiment_model(sentences: DataFrame) -> PipelineModel:
    """Fit a model that predicts ``sentiment`` from ``sentence``, skipping rows missing either."""
    return _CLASSIFIER.fit(
        sentences.filter(col("sentence").isNotNull()), col("sentiment")
    )


def predict_sentiment(model: PipelineModel, sentences: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its ``confidence`` for each non-null ``sentence``."""
    predictions = _CLASSIFIER.predict(
        model, sentences.filter(col("sentence").isNotNull())
    )
    return predictions.withColumn("confidence", array_max("chances")).drop("chances")


def label_reviews(reviews: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``sentiment`` predicted from the first sentence of each non-blank review."""
    first_sentences = filter_non_blank_reviews(reviews).withColumn(
        "sentence", first_sentence(col("review_text"))
    )
    predictions = _CLASSIFIER.predict(model, first_sentences)
    return predictions.select(*reviews.columns, col("predicted").alias("sentiment"))


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count ``sentences`` by true and predicted label, skipping rows with no valid true label."""
    labelled = predictions.filter(col("sentiment").isin(*LABELS))
    return labelled.groupBy("sentiment", "predicted").agg(count("*").alias("sentences"))


def accuracy(confusion: DataFrame) -> DataFrame:
    """Return a single row with the overall ``accuracy``, computed from ``confusion_counts``."""
    correct_count = when(
        col("sentiment") == col("predicted"), col("sentences")
    ).otherwise(0)
    return confusion.agg(
        try_divide(F.sum(correct_count), F.sum("sentences")).alias("accuracy")
    )


def learn_polarities(
    sentences: DataFrame, lexicon: DataFrame, min_sentences: int = 3
) -> DataFrame:
    """Compute each word's ``polarity`` and add its lexicon weight, if any.

    Polarity is the smoothed log ratio of the word's frequency in positive and negative sentences.
    """
    positive = is_positive(col("sentiment"))
    negative = is_negative(col("sentiment"))
    class_counts = [
        count_if(positive).alias("in_positive"),
        count_if(negative).alias("in_negative"),
    ]
    polar_sentences = sentences.filter(
        col("sentence").isNotNull() & (positive | negative)
    )
    totals = polar_sentences.agg(*class_counts).first()

    def smoothed_log_prob(count_col: str) -> Column:
        return log((col(count_col) + 1) / (totals[count_col] + 2))

    return (
        polar_sentences.withColumn(
            "word", explode(array_distinct(lower_tokens(col("sentence"))))
        )
        .groupBy("word")
        .agg(*class_counts)
        .filter(col("in_positive") + col("in_negative") >= min_sentences)
        .withColumn(
            "polarity",
            round_score(
                smoothed_log_prob("in_positive") - smoothed_log_prob("in_negative")
            ),
        )
        .join(
            lexicon.select("word", col("weight").alias("listed_weight")), "word", "left"
        )
    )
