"""Text-only sarcasm detection for reviews without a valid rating."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from textlens.functions.sentiment import is_star_rating
from textlens.functions.text import SENTENCE_BOUNDARY_PATTERN, TOKEN_PATTERN
from textlens.functions.times import to_epoch_micros
from textlens.models.classifier import TermClassifier
from textlens.operators.annotation import score_sentiment, with_verdict
from textlens.scratch import materialize

# The first sentence sets the tone, so its words are prefixed with ^ to form separate features.
_TERMS_SQL = f"""
SELECT * EXCEPT (halves), array_union(
    transform(regexp_extract_all(halves[0], r'{TOKEN_PATTERN}', 0), word -> '^' || word),
    regexp_extract_all(coalesce(get(halves, 1), ''), r'{TOKEN_PATTERN}', 0)
) AS terms
FROM (SELECT *, split(lower(review_text), '{SENTENCE_BOUNDARY_PATTERN}', 2) AS halves FROM __THIS__)
"""
_CLASSIFIER = TermClassifier(_TERMS_SQL, (False, True), penalty=5.0)


def split_by_time(
    tasks: DataFrame, lexicon: DataFrame, train_fraction: float = 0.75
) -> tuple[DataFrame, DataFrame]:
    """Label readable tasks using their ratings, and split them into training and holdout sets.

    ``is_sarcastic`` is null unless the rating is from 1 to 5. The training set contains the
    labelled tasks in the first ``train_fraction`` of the overall time range.
    """
    scored_df = score_sentiment(
        tasks.select("task_id", "rating", "sent_at", "review_text"), lexicon
    )
    labels_df = materialize(
        with_verdict(scored_df).select(
            "task_id",
            when(is_star_rating(col("rating")), col("is_sarcastic")).alias(
                "is_sarcastic"
            ),
            to_epoch_micros(col("sent_at")).alias("sent"),
        )
    )
    start, end = (
        timestamp or 0
        for timestamp in labels_df.agg(F.min("sent"), F.max("sent")).first()
    )
    cutoff = start + int((end - start) * train_fraction)
    is_train = col("is_sarcastic").isNotNull() & (col("sent") <= cutoff)
    labelled_df = tasks.select("task_id", "review_text").join(labels_df, "task_id")
    return labelled_df.filter(is_train).drop("sent"), labelled_df.filter(
        ~is_train
    ).drop("sent")


def train_sarcasm_model(reviews: DataFrame) -> PipelineModel:
    """Fit a model that predicts ``is_sarcastic`` from ``review_text``."""
    return _CLASSIFIER.fit(reviews, col("is_sarcastic"))


def predict_sarcasm(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add the ``probability`` that each ``review_text`` is sarcastic."""
    predictions_df = _CLASSIFIER.predict(model, reviews)
    return predictions_df.select(
        *reviews.columns, col("chances")[1].alias("probability")
    )
