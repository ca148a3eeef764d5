"""Queries that aggregate sarcasm metrics and validate the sarcasm detection rule."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import sarcasm
from textlens.operators.intake import explode_reviews, validate_reviews
from textlens.queries import sql
from textlens.queries.shared import InputTables
from textlens.scratch import new_output_path
from textlens.streaming.answers import HourlyService
from textlens.streaming.replay import Feed, replay


def rating_sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate star ratings and sentiment labels, flagging the sarcastic combinations."""
    return sarcasm.rating_sentiment_matrix(
        InputTables(spark, data_dir).table("review_results")
    )


RATING_SENTIMENT_MATRIX_SQL = f"""
SELECT *, reviews / sum(reviews) OVER (PARTITION BY rating) AS share,
    {sql.is_sarcastic_expr("sentiment")} AS is_sarcastic
FROM (
    SELECT coalesce(a.rating, 0) AS rating, {sql.normalize_label_expr("a.sentiment")} AS sentiment,
        count(*) AS reviews
    FROM ({sql.DISTINCT_RESULTS}) AS a GROUP BY ALL
)
"""


def client_sarcasm_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sarcasm rates per file, per client and overall."""
    inputs = InputTables(spark, data_dir)
    return sarcasm.sarcasm_by_client(
        inputs.table("review_results"), inputs.table("submissions")
    )


CLIENT_SARCASM_SQL = f"""
SELECT if(grouping(file_id) = 0, 'file', if(grouping(client_id) = 0, 'client', 'all'))
        AS rollup_level,
    client_id, file_id, count(*) AS reviews, count(*) FILTER (is_sarcastic) AS sarcastic,
    sarcastic / nullif(reviews, 0) AS sarcasm_rate
FROM ({sql.SUMMARIES})
LEFT JOIN (SELECT DISTINCT file_id, client_id FROM submissions) USING (file_id)
GROUP BY ROLLUP (client_id, file_id)
"""


def product_sarcasm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sarcastic reviews per product and compute the mean rating with and without them."""
    inputs = InputTables(spark, data_dir)
    reviews, _ = validate_reviews(explode_reviews(inputs.texts("review_lines")))
    return sarcasm.sarcasm_by_product(reviews, inputs.lexicon())


PRODUCT_SARCASM_SQL = f"""
SELECT product, count(*) AS reviews, count(*) FILTER (is_sarcastic) AS sarcastic,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating,
    avg(rating) FILTER (rating BETWEEN 1 AND 5 AND NOT is_sarcastic) AS sincere_rating
FROM ({sql.sentiments(sql.VALID_REVIEWS)}) GROUP BY ALL
"""


def stream_sarcasm_hourly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay results as a stream and aggregate volume, sentiment and sarcasm rate by hour."""
    output = output or new_output_path(spark, "hourly-service")
    feed = Feed.of_messages(InputTables(spark, data_dir).table("review_results"))
    return replay(partial(HourlyService, spark, feed.inbox, output), feed).hours()


HOURLY_SARCASM_SQL = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS reviews,
    count(*) FILTER (sentiment IN {sql.NEGATIVE}) AS negative,
    count(*) FILTER (sentiment IN {sql.POSITIVE}) AS positive,
    count(*) FILTER (is_sarcastic) AS sarcastic, sarcastic / reviews AS sarcasm_rate
FROM ({sql.SUMMARIES}) GROUP BY hour_start
"""


def sarcasm_cue_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 bigrams most associated with reviews flagged as sarcastic."""
    inputs = InputTables(spark, data_dir)
    return sarcasm.cue_phrases(inputs.texts("review_tasks"), inputs.lexicon())


CUE_PHRASES_SQL = f"""
WITH verdicts AS ({sql.sentiments()}),
pairs AS (
    SELECT previous AS w1, term AS w2, count(DISTINCT task_id) AS reviews,
        count(DISTINCT task_id) FILTER (is_sarcastic) AS sarcastic
    FROM ({sql.tokens()}) JOIN verdicts USING (task_id) WHERE previous IS NOT NULL GROUP BY ALL
),
cues AS (
    SELECT *, round(ln(sarcastic * n / (reviews * s)) / -ln(sarcastic / n), 9) AS npmi
    FROM (
        SELECT *, (SELECT count(*) FROM verdicts) AS n,
            (SELECT count(*) FROM verdicts WHERE is_sarcastic) AS s
        FROM pairs
    )
    WHERE sarcastic >= 3 AND sarcastic < n
)
SELECT (row_number() OVER (ORDER BY npmi DESC, w1, w2))::INT AS place,
    w1, w2, reviews, sarcastic, npmi
FROM cues QUALIFY place <= 100
"""


def first_sentence_vs_whole_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose sarcasm verdict differs between first-sentence and full-text scoring."""
    inputs = InputTables(spark, data_dir)
    return sarcasm.verdict_changes_by_whole_text(
        inputs.texts("review_tasks"), inputs.lexicon()
    )


WHOLE_TEXT_VERDICT_CHANGES_SQL = f"""
SELECT task_id, rating, sentiment AS first_sentiment, whole_score,
    {sql.sentiment_label_expr("whole_score")} AS whole_sentiment, is_sarcastic AS first_is_sarcastic
FROM ({sql.sentiments()}) WHERE is_sarcastic <> {sql.is_sarcastic_expr("whole_sentiment")}
"""


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lexicon-based sentiment with the external annotator's, before replacing either."""
    inputs = InputTables(spark, data_dir)
    tasks = inputs.texts("review_tasks")
    results = inputs.table("review_results")
    return sarcasm.annotator_agreement(tasks, results, inputs.lexicon())


ANNOTATOR_AGREEMENT_SQL = f"""
SELECT sentiment AS own_sentiment, outside_sentiment, count(*) AS reviews,
    count(*) FILTER (is_sarcastic <> {sql.is_sarcastic_expr("outside_sentiment")}) AS verdict_changes
FROM ({sql.sentiments()}) JOIN (
    SELECT file_id, link, {sql.normalize_label_expr("sentiment")} AS outside_sentiment
    FROM review_results WHERE link <> ''
    QUALIFY row_number() OVER (PARTITION BY file_id, link ORDER BY result_id) = 1
) USING (file_id, link)
GROUP BY ALL
"""
