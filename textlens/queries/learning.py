"""Queries that train models on labelled sentences or reviews and evaluate on held-out data."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from textlens.functions.text import first_sentence
from textlens.models import sarcasm, sentiment, tagger
from textlens.models.classifier import save_and_reload
from textlens.operators.annotation import with_verdict
from textlens.queries import sql
from textlens.queries.shared import InputTables
from textlens.scratch import materialize, new_output_path
from textlens.sources.stored import ParquetTable

CONFUSION_MATRIX = ParquetTable(
    "confusion", "sentiment string, predicted string, sentences bigint"
)
ACCURACY = ParquetTable("accuracy", "accuracy double")
TAGGING_QUALITY = ParquetTable(
    "tagging_quality", "entity_type string, precision double, recall double"
)


def sentiment_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a five-class sentiment model, and evaluate it on the test set."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "sentiment")
    model = _train_and_save_sentiment_model(inputs, output)
    scored = sentiment.predict_sentiment(model, inputs.labelled("test"))
    predictions = materialize(
        scored.select("sentence_id", "sentiment", "predicted", "confidence")
    )
    confusion_matrix = CONFUSION_MATRIX.store(
        sentiment.confusion_counts(predictions), output
    )
    ACCURACY.write(sentiment.accuracy(confusion_matrix), output)
    return predictions


def sarcasm_with_sentiment_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect sarcasm in all reviews using a trained sentiment model instead of the lexicon."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "sentiment")
    model = _train_and_save_sentiment_model(inputs, output)
    classified = with_verdict(
        sentiment.label_reviews(inputs.texts("review_tasks"), model)
    )
    sentence_col = first_sentence(col("review_text")).alias("first_sentence")
    return classified.select(
        "task_id", "rating", sentence_col, "sentiment", "color", "is_sarcastic"
    )


def entity_tagger_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a tagger that generalizes to unseen names, and evaluate it on the test set."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "tagger")
    model = _train_and_save_tagger(inputs, output)
    predictions = materialize(tagger.predict_tags(model, inputs.labelled("test")))
    TAGGING_QUALITY.write(tagger.tagging_quality(predictions), output)
    return predictions.drop("tag")


def entities_with_tagger_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract named entities from all reviews using a trained tagger instead of the gazetteer."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "tagger")
    tagged = tagger.find_entities(
        inputs.texts("review_tasks"), _train_and_save_tagger(inputs, output)
    )
    entities = tagged.select(
        "task_id", posexplode("entities").alias("entity_pos", "entity")
    )
    return entities.select("task_id", "entity_pos", "entity.word", "entity.entity_type")


def sarcasm_text_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a sarcasm classifier on the text of earlier rated reviews and predict on the rest."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "sarcasm")
    train, holdout = sarcasm.split_by_time(
        inputs.texts("review_tasks"), inputs.lexicon()
    )
    model = save_and_reload(
        sarcasm.train_sarcasm_model(train), f"{output}/sarcasm_model"
    )
    return sarcasm.predict_sarcasm(model, holdout).drop("review_text")


def lexicon_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word polarities from the labelled sentences, to validate and extend the lexicon."""
    inputs = InputTables(spark, data_dir)
    return sentiment.learn_polarities(inputs.labelled("train"), inputs.lexicon())


WORD_POLARITIES_SQL = f"""
WITH opinions AS (
    SELECT sentence_id, sentence, sentiment IN {sql.POSITIVE} AS positive FROM labelled_sentences
    WHERE fold = 'train' AND sentence IS NOT NULL
        AND (sentiment IN {sql.POSITIVE} OR sentiment IN {sql.NEGATIVE})
),
words AS (
    SELECT lower(token) AS word, count(DISTINCT sentence_id) FILTER (positive) AS in_positive,
        count(DISTINCT sentence_id) FILTER (NOT positive) AS in_negative
    FROM (SELECT *, unnest({sql.tokens_expr("sentence")}) AS token FROM opinions) GROUP BY ALL
)
SELECT word, in_positive, in_negative, round(
    ln((in_positive + 1) / (SELECT count(*) + 2 FROM opinions WHERE positive))
    - ln((in_negative + 1) / (SELECT count(*) + 2 FROM opinions WHERE NOT positive)), 9
) AS polarity, weight AS listed_weight
FROM words LEFT JOIN sentiment_lexicon USING (word) WHERE in_positive + in_negative >= 3
"""


def _train_and_save_sentiment_model(inputs: InputTables, output: str) -> PipelineModel:
    model = sentiment.train_sentiment_model(inputs.labelled("train"))
    return save_and_reload(model, f"{output}/sentiment_model")


def _train_and_save_tagger(inputs: InputTables, output: str) -> PipelineModel:
    return save_and_reload(
        tagger.train_tagger(inputs.labelled("train")), f"{output}/tagger_model"
    )
