"""Queries for the named entities in reviews: persons, organizations and locations."""

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import entities
from textlens.operators.annotation import analyze_reviews
from textlens.operators.answers import explode_result_entities
from textlens.operators.estimates import entity_reach
from textlens.queries import sql
from textlens.queries.shared import InputTables


def result_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the entity tags in the worker results into typed rows."""
    return explode_result_entities(
        InputTables(spark, data_dir).table("review_results"), "file_id"
    )


RESULT_ENTITIES_SQL = f"SELECT * EXCLUDE (link) FROM ({sql.RESULT_ENTITIES})"


def top_entities_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most mentioned entities per file and entity type."""
    return entities.top_entities(result_entities(spark, data_dir))


_MENTIONS_PER_FILE = f"""
SELECT file_id, entity_type, word, count(*) AS mentions FROM ({sql.RESULT_ENTITIES}) GROUP BY ALL
"""
TOP_ENTITIES_SQL = f"""
SELECT file_id, entity_type, place, word, mentions
FROM ({sql.top_n(_MENTIONS_PER_FILE, "file_id, entity_type", "mentions DESC, word", 5)})
"""


def gazetteer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities missing from the gazetteer that the external annotator tagged in 3+ results."""
    inputs = InputTables(spark, data_dir)
    mentions = explode_result_entities(inputs.table("review_results"))
    return entities.gazetteer_candidates(mentions, inputs.gazetteer())


GAZETTEER_CANDIDATES_SQL = f"""
SELECT word, first(entity_type ORDER BY tags DESC, entity_type) AS entity_type,
    count(DISTINCT result_id) AS reviews, count(*) AS mentions, max(tags) / count(*) AS type_share
FROM (SELECT *, count(*) OVER (PARTITION BY word, entity_type) AS tags FROM ({sql.RESULT_ENTITIES}))
WHERE word NOT IN (SELECT word FROM gazetteer) GROUP BY word HAVING reviews >= 3
"""


def approx_entity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviews and files that mention each entity."""
    results = InputTables(spark, data_dir).table("review_results")
    return entity_reach(explode_result_entities(results, "file_id", "link"))


def entity_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the negative, neutral, positive and sarcastic reviews that mention each entity."""
    inputs = InputTables(spark, data_dir)
    tasks = inputs.texts("review_tasks").select("task_id", "rating", "review_text")
    analyzed_reviews = analyze_reviews(tasks, inputs.lexicon(), inputs.gazetteer())
    return entities.entity_sentiment_profile(analyzed_reviews)


ENTITY_SENTIMENT_SQL = f"""
SELECT word, entity_type, count(*) AS mentions, count(DISTINCT task_id) AS reviews,
    count(DISTINCT task_id) FILTER (sentiment IN {sql.NEGATIVE}) AS negative,
    count(DISTINCT task_id) FILTER (sentiment = 'Neutral') AS neutral,
    count(DISTINCT task_id) FILTER (sentiment IN {sql.POSITIVE}) AS positive,
    count(DISTINCT task_id) FILTER (is_sarcastic) AS sarcastic
FROM ({sql.entities()}) JOIN ({sql.sentiments()}) USING (task_id) GROUP BY ALL
"""


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NPMI for entity pairs that co-occur in at least two reviews."""
    inputs = InputTables(spark, data_dir)
    return entities.entity_cooccurrence(
        inputs.texts("review_tasks"), inputs.gazetteer()
    )


ENTITY_COOCCURRENCE_SQL = f"""
WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS reviews
    FROM (SELECT DISTINCT task_id, word FROM ({sql.entities()}))
),
pairs AS (
    SELECT a.word AS word_a, b.word AS word_b, count(*) AS together,
        a.reviews AS reviews_a, b.reviews AS reviews_b
    FROM mentions AS a JOIN mentions AS b USING (task_id)
    WHERE a.word < b.word GROUP BY ALL HAVING together >= 2
)
SELECT * EXCLUDE (n), if(
    together < n, round(ln(together * n / (reviews_a * reviews_b)) / -ln(together / n), 9), NULL
) AS npmi
FROM (SELECT *, (SELECT count(*) FROM review_tasks WHERE {sql.IS_NON_BLANK}) AS n FROM pairs)
"""


def entity_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent entity tokens into full names and count them."""
    inputs = InputTables(spark, data_dir)
    return entities.count_full_names(inputs.texts("review_tasks"), inputs.gazetteer())
