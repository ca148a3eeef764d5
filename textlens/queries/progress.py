"""Queries for file progress, turnaround time, and lost or overdue review tasks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import progress
from textlens.plans.collector import requeue_lost_tasks
from textlens.queries import sql
from textlens.queries.shared import InputTables
from textlens.scratch import new_output_path
from textlens.streaming.answers import OverdueService, ProgressService
from textlens.streaming.replay import Feed, replay


def file_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile results with dispatched tasks to report which files are complete or pending."""
    inputs = InputTables(spark, data_dir)
    expected = progress.expected_counts(inputs.table("review_tasks"))
    return progress.file_progress(expected, inputs.table("review_results"))


FILE_PROGRESS_SQL = """
SELECT file_id, expected, count(DISTINCT result_id) AS processed,
    greatest(expected - processed, 0) AS pending, greatest(processed - expected, 0) AS surplus,
    pending = 0 AS done
FROM (SELECT file_id, count(*) AS expected FROM review_tasks GROUP BY ALL)
LEFT JOIN review_results USING (file_id)
GROUP BY file_id, expected
"""


def stream_file_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay results as a stream, keeping a running count per file and marking completed files."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "progress-service")
    feed = Feed.of_messages(inputs.table("review_results"))
    expected = progress.expected_counts(inputs.table("review_tasks"))
    service_factory = partial(ProgressService, spark, feed.inbox, output, expected)
    return replay(service_factory, feed).progress().drop("surplus")


RUNNING_PROGRESS_SQL = f"SELECT * EXCLUDE (surplus) FROM ({FILE_PROGRESS_SQL})"


def file_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each file's submission to its first result and to completion."""
    tables = map(
        InputTables(spark, data_dir).table,
        ("submissions", "review_tasks", "review_results"),
    )
    return progress.file_turnaround(*tables)


FILE_TURNAROUND_SQL = f"""
SELECT file_id, expected, (moments[1] - submitted) / 1e6 AS first_answer_seconds,
    (moments[expected] - submitted) / 1e6 AS finish_seconds
FROM (SELECT DISTINCT file_id, epoch_us(sent_at) AS submitted FROM submissions)
JOIN (SELECT file_id, count(*) AS expected FROM review_tasks GROUP BY ALL) USING (file_id)
LEFT JOIN (
    SELECT file_id, list(epoch_us(sent_at) ORDER BY sent_at) AS moments
    FROM ({sql.DISTINCT_RESULTS}) GROUP BY ALL
) USING (file_id)
"""


def lost_tasks_requeue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Requeue review tasks that have no result, so that stalled files can complete."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "lost-tasks")
    tasks = inputs.table("review_tasks")
    results = inputs.table("review_results")
    requeued = requeue_lost_tasks(tasks, results, f"{output}/retry")
    return requeued.select("task_id", "file_id", "link", "rating")


LOST_TASKS_SQL = f"""
SELECT task_id, t.file_id, link, rating
FROM review_tasks AS t LEFT JOIN (
    SELECT file_id, coalesce(link, '') AS address, count(*) AS answers
    FROM ({sql.DISTINCT_RESULTS}) GROUP BY ALL
) AS r ON r.file_id = t.file_id AND address = coalesce(link, '')
QUALIFY coalesce(answers, 0)
    < row_number() OVER (PARTITION BY t.file_id, coalesce(link, '') ORDER BY task_id)
"""


def stream_overdue_tasks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the task and result streams, and return the tasks with no result within an hour."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "overdue-service")
    task_feed = Feed.of_messages(inputs.table("review_tasks"))
    result_feed = Feed.of_messages(inputs.table("review_results"))
    service_factory = partial(
        OverdueService, spark, task_feed.inbox, result_feed.inbox, output
    )
    return replay(service_factory, task_feed, result_feed).overdue().drop("sent_at")


OVERDUE_TASKS_SQL = """
SELECT task_id, file_id, link FROM review_tasks AS t
WHERE link <> '' AND NOT EXISTS (
    SELECT 1 FROM review_results AS r
    WHERE r.file_id = t.file_id AND r.link = t.link
        AND r.sent_at BETWEEN t.sent_at - INTERVAL 1 MINUTE AND t.sent_at + INTERVAL 1 HOUR
)
"""
