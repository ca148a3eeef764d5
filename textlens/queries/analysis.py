"""Per-review analysis queries: sentences, tokens, sentiment and entities."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textlens.functions.text import first_sentence
from textlens.operators import annotation
from textlens.operators.text import split_sentences, tokenize
from textlens.plans.backfill import AnalysisStore, expand_lexicon
from textlens.queries import entities, learning, sql
from textlens.queries.shared import InputTables
from textlens.scratch import new_output_path
from textlens.streaming.replay import Feed, replay
from textlens.streaming.reviews import WorkerService


def review_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into its sentences."""
    tasks = InputTables(spark, data_dir).texts("review_tasks")
    return split_sentences(tasks.select("task_id", "review_text"))


REVIEW_SENTENCES_SQL = sql.sentences()


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review's sentences, preserving case and order."""
    return tokenize(review_sentences(spark, data_dir))


REVIEW_TOKENS_SQL = f"SELECT task_id, sent_pos, tok_pos, token FROM ({sql.tokens()})"


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review's sentiment from the lexicon weights of its first sentence's words."""
    inputs = InputTables(spark, data_dir)
    texts = inputs.texts("review_tasks").select("task_id", "review_text")
    first_sentences = texts.withColumn(
        "first_sentence", first_sentence(col("review_text"))
    )
    return annotation.score_sentiment(first_sentences, inputs.lexicon())


REVIEW_SENTIMENT_SQL = f"""
SELECT task_id, sentence AS first_sentence, score, sentiment
FROM ({sql.sentiments()}) JOIN ({sql.sentences()}) USING (task_id) WHERE sent_pos = 0
"""


def review_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the persons, organizations and locations in each review's full text."""
    inputs = InputTables(spark, data_dir)
    return annotation.extract_entity_tokens(
        inputs.texts("review_tasks"), inputs.gazetteer()
    )


REVIEW_ENTITIES_SQL = sql.entities()


def analyze_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each review with its sentiment, color, entity list and sarcasm flag."""
    inputs = InputTables(spark, data_dir)
    review_cols = ("task_id", "file_id", "link", "rating")
    tasks = inputs.texts("review_tasks").select(*review_cols, "review_text")
    analyzed_reviews = annotation.analyze_reviews(
        tasks, inputs.lexicon(), inputs.gazetteer()
    )
    return analyzed_reviews.select(
        *review_cols, "sentiment", "color", "entity_list", "is_sarcastic"
    )


ANALYSED_REVIEWS_SQL = f"""
SELECT task_id, file_id, link, rating, sentiment, color, entity_list, is_sarcastic
FROM ({sql.analysed_reviews()})
"""


def review_reports_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Expand the lexicon and gazetteer, backfill the published analysis, and return the changes."""
    inputs = InputTables(spark, data_dir)
    tasks = inputs.texts("review_tasks")
    store = AnalysisStore(spark, output or new_output_path(spark, "analysis"))
    store.publish(tasks, inputs.lexicon(), inputs.gazetteer())
    lexicon = expand_lexicon(
        inputs.lexicon(), learning.lexicon_from_labels(spark, data_dir)
    )
    new_entities = entities.gazetteer_candidates(spark, data_dir).select(
        "word", "entity_type"
    )
    changes = store.backfill(
        tasks, "grown", lexicon, inputs.gazetteer().union(new_entities)
    )
    compared_cols = ("sentiment", "entity_list", "is_sarcastic")
    diff_cols = (
        f"{prefix}_{col_name}"
        for col_name in compared_cols
        for prefix in ("old", "new")
    )
    return changes.select("task_id", "file_id", *diff_cols)


ANALYSIS_CHANGES_SQL = f"""
WITH weights AS (
    FROM sentiment_lexicon UNION ALL
    SELECT word, sign(polarity) FROM ({learning.WORD_POLARITIES_SQL})
    WHERE listed_weight IS NULL AND abs(polarity) >= 1.5
),
names AS (
    FROM gazetteer UNION ALL SELECT word, entity_type FROM ({entities.GAZETTEER_CANDIDATES_SQL})
)
SELECT task_id, o.file_id, o.sentiment AS old_sentiment, n.sentiment AS new_sentiment,
    o.entity_list AS old_entity_list, n.entity_list AS new_entity_list,
    o.is_sarcastic AS old_is_sarcastic, n.is_sarcastic AS new_is_sarcastic
FROM ({sql.analysed_reviews()}) AS o
JOIN ({sql.analysed_reviews(lexicon="weights", gazetteer="names")}) AS n USING (task_id)
WHERE o.sentiment <> n.sentiment OR o.entity_list <> n.entity_list
"""


def stream_review_worker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the task queue through the worker and return one result per valid task."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "worker-service")
    feed = Feed.of_messages(inputs.table("review_tasks"))
    service_factory = partial(
        WorkerService, spark, feed.inbox, output, inputs.annotator()
    )
    return replay(service_factory, feed).answers()


WORKER_RESULTS_SQL = f"""
SELECT task_id, file_id, link, rating, sentiment, coalesce(
    string_agg(chr(9) || '-' || word || ':' || entity_type, '' ORDER BY entity_pos), ''
) AS entity_tags
FROM ({sql.sentiments()}) LEFT JOIN ({sql.entities()}) USING (task_id) GROUP BY ALL
"""
