"""Queries that ingest submitted review files, create tasks and publish reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from textlens.functions.times import to_epoch_micros
from textlens.operators import intake
from textlens.plans.collector import REJECTED_REVIEWS, REVIEWS, run_intake
from textlens.plans.reviews import run_review_job
from textlens.queries import sql
from textlens.queries.shared import InputTables
from textlens.scratch import new_output_path, temporary_path
from textlens.sources.report_files import read_review_summary
from textlens.sources.review_files import write_review_files
from textlens.streaming.chain import ReviewPipeline
from textlens.streaming.replay import Feed, replay
from textlens.streaming.reviews import IntakeService, ReportService


def review_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode the submitted JSON lines into reviews and store the valid ones for the workers."""
    output = output or new_output_path(spark, "intake")
    run_intake(InputTables(spark, data_dir).texts("review_lines"), output)
    return REVIEWS.read(spark, output)


REVIEW_INTAKE_SQL = f"""
SELECT file_id, line_id, review_pos, link, rating, review_text FROM ({sql.VALID_REVIEWS})
"""


def review_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine each invalid line or review with its text and rejection reason."""
    exploded = intake.explode_reviews(
        InputTables(spark, data_dir).texts("review_lines")
    )
    _, rejects = intake.validate_reviews(exploded)
    stored_rejects = REJECTED_REVIEWS.store(
        rejects, output or new_output_path(spark, "rejects")
    )
    return stored_rejects.drop("offending_text")


REVIEW_REJECTS_SQL = f"""
SELECT file_id, line_id, review_pos, reason FROM ({sql.REVIEWS_WITH_REJECT_REASON}) WHERE reason IS NOT NULL
"""


def review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected review count per submitted file, plus a grand total row."""
    exploded = intake.explode_reviews(
        InputTables(spark, data_dir).texts("review_lines")
    )
    return intake.with_total_row(intake.review_counts(exploded))


REVIEW_COUNTS_SQL = f"""
SELECT file_id, count(raw_line) AS line_count, count(task_id) AS expected, count(reason) AS rejects
FROM (
    FROM review_lines
    UNION ALL BY NAME ({sql.VALID_REVIEWS})
    UNION ALL BY NAME ({REVIEW_REJECTS_SQL})
)
GROUP BY ROLLUP (file_id)
"""


def review_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the review job from JSON Lines files to reports and return the written summaries."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "reports")
    staging_dir = temporary_path(spark)
    write_review_files(inputs.table("review_lines"), staging_dir)
    run_review_job(spark, [staging_dir], output, inputs.annotator())
    return read_review_summary(spark, output, id_type="bigint")


REVIEW_REPORTS_SQL = f"""
SELECT file_id, link, color, entity_list, sarcasm FROM ({sql.analysed_reviews(sql.VALID_REVIEWS)})
"""


def stream_review_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the files through the report service and return its ledger of published files."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "report-service")
    feed = Feed.of_review_files(inputs.table("review_lines"))
    service_factory = partial(
        ReportService, spark, feed.inbox, output, inputs.annotator()
    )
    return (
        replay(service_factory, feed)
        .ledger()
        .withColumn("file_id", col("file_id").cast("bigint"))
    )


REPORT_LEDGER_SQL = f"""
SELECT file_id, count(task_id) AS reviews, count(*) FILTER (is_sarcastic) AS sarcastic,
    coalesce(sum(mentions), 0)::BIGINT AS entity_mentions, any_value(rejects) AS rejects
FROM ({REVIEW_COUNTS_SQL}) LEFT JOIN ({sql.analysed_reviews(sql.VALID_REVIEWS)}) USING (file_id)
WHERE file_id IS NOT NULL GROUP BY file_id
"""


def stream_intake_until_terminate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the submissions: dispatch files up to the termination request and reject the rest."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "intake-service")
    feed = Feed.of_messages(inputs.table("submissions"))
    service_factory = partial(
        IntakeService, spark, feed.inbox, output, inputs.texts("review_lines")
    )
    return replay(service_factory, feed).files()


ACCEPTED_FILES_SQL = f"""
WITH queue AS (
    SELECT file_id, client_id, count(*) FILTER (stop_after) OVER (
        ORDER BY sent_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0 AS accepted
    FROM (SELECT DISTINCT * FROM submissions)
)
SELECT file_id, client_id, accepted, count(task_id) FILTER (accepted) AS dispatched
FROM queue LEFT JOIN ({sql.VALID_REVIEWS}) USING (file_id) GROUP BY ALL
"""


def stream_review_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the submissions through the full review pipeline and return its file ledger.

    The pipeline is stopped once the first half is dispatched but not yet processed, then restarted.
    """
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "review-service")
    submissions = inputs.table("submissions")
    feed = Feed.of_messages(submissions, position=to_epoch_micros(col("sent_at")))
    report_path = format_string("reports/%d.html", "file_id").alias("report_path")
    pipeline_factory = partial(
        ReviewPipeline,
        spark,
        feed.inbox,
        output,
        annotator=inputs.annotator(),
        report_paths=submissions.select("file_id", report_path).distinct(),
        review_lines=inputs.texts("review_lines"),
        review_tasks=inputs.table("review_tasks"),
    )
    feed.deliver_next()
    pipeline_factory().intake.drain()
    feed.deliver_next()
    restarted_pipeline = pipeline_factory()
    restarted_pipeline.drain()
    return restarted_pipeline.ledger()


_ALL_TASKS = f"""
SELECT 'line ' || task_id AS task_id, file_id, rating, review_text FROM ({sql.VALID_REVIEWS})
UNION ALL SELECT 'task ' || task_id, file_id, rating, review_text FROM review_tasks
"""
SERVICE_LEDGER_SQL = f"""
WITH counts AS (
    SELECT f.file_id, client_id, accepted, count(t.task_id) AS expected,
        count(a.task_id) AS summary_rows, count(*) FILTER (is_sarcastic) AS sarcastic,
        coalesce(sum(mentions), 0)::BIGINT AS entity_mentions
    FROM ({ACCEPTED_FILES_SQL}) AS f
    LEFT JOIN ({_ALL_TASKS}) AS t ON accepted AND t.file_id = f.file_id
    LEFT JOIN ({sql.analysed_reviews(_ALL_TASKS)}) AS a ON a.task_id = t.task_id
    GROUP BY ALL
)
SELECT file_id, client_id,
    if(accepted, if(summary_rows > 0, 'published', 'empty'), 'refused') AS status,
    expected, expected - summary_rows AS set_aside, summary_rows, sarcastic, entity_mentions,
    if(summary_rows > 0, 'reports/' || file_id || '.html', NULL) AS report_path
FROM counts
"""
