"""Reconcile the review tasks sent to workers with the results they return."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    when,
)

from textlens.functions.markup import null_to_empty
from textlens.functions.times import to_epoch_micros
from textlens.operators.answers import deduplicate_results
from textlens.operators.joins import measured, get_table_size, skew_join
from textlens.operators.ranking import with_row_number
from textlens.scratch import materialize

# A result is on time from shortly before its task (to allow for clock skew) until the deadline.
CLOCK_TOLERANCE = timedelta(minutes=1)
DEADLINE = timedelta(hours=1)

_REVIEW_JOIN_KEYS = ["file_id", "link"]
_MICROSECOND = timedelta(microseconds=1)


def expected_counts(tasks: DataFrame) -> DataFrame:
    """Count the tasks per file as ``expected``."""
    return tasks.groupBy("file_id").agg(count("*").alias("expected"))


def processed_counts(results: DataFrame) -> DataFrame:
    """Count the deduplicated results per file as ``processed``."""
    deduped_df = deduplicate_results(results, "file_id")
    return deduped_df.groupBy("file_id").agg(count("*").alias("processed"))


def with_progress(counts: DataFrame) -> DataFrame:
    """Add ``pending``, ``surplus`` and ``done``, derived from ``expected`` and ``processed``."""
    remaining = col("expected") - col("processed")
    return counts.withColumns(
        {
            "pending": greatest(remaining, lit(0)),
            "surplus": greatest(-remaining, lit(0)),
            "done": remaining <= 0,
        }
    )


def file_progress(expected_df: DataFrame, results: DataFrame) -> DataFrame:
    """Return the processing progress of each file in ``expected_df``."""
    counts = expected_df.join(processed_counts(results), "file_id", "left")
    return with_progress(counts.fillna(0, ["processed"]))


def file_turnaround(
    submissions: DataFrame, tasks: DataFrame, results: DataFrame
) -> DataFrame:
    """Compute the seconds from each file's submission to its first result and to completion."""
    expected_df = measured(expected_counts(tasks))
    deduped_df = deduplicate_results(results, "file_id", "sent_at")
    deduped_df = with_row_number(
        deduped_df, ["file_id"], ["sent_at", "result_id"], "answer_no"
    )
    first_results = deduped_df.filter("answer_no = 1").select(
        "file_id", col("sent_at").alias("first")
    )
    completions = deduped_df.select(
        "file_id", col("answer_no").alias("expected"), col("sent_at").alias("last")
    ).join(expected_df, ["file_id", "expected"], "semi")

    def seconds_until(timestamp_col: str) -> Column:
        return (
            to_epoch_micros(col(timestamp_col)) - to_epoch_micros(col("sent_at"))
        ) / 1e6

    return (
        submissions.select("file_id", "sent_at")
        .distinct()
        .join(expected_df, "file_id")
        .join(first_results, "file_id", "left")
        .join(completions.drop("expected"), "file_id", "left")
        .select(
            "file_id",
            "expected",
            seconds_until("first").alias("first_answer_seconds"),
            seconds_until("last").alias("finish_seconds"),
        )
    )


def lost_tasks(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """Return the tasks that have no matching result.

    Results have no task id, so they are matched to the lowest task ids for their file and link.
    Tasks are ranked only for links with fewer results than tasks.
    """
    link = null_to_empty(col("link")).alias("link")
    sent_df = tasks.select("task_id", "file_id", link)
    received_df = deduplicate_results(results, *_REVIEW_JOIN_KEYS).select(
        "result_id", "file_id", link
    )
    incomplete_links = (
        sent_df.unionByName(received_df, allowMissingColumns=True)
        .groupBy(*_REVIEW_JOIN_KEYS)
        .agg(count("task_id").alias("sent"), count("result_id").alias("answered"))
        .filter(col("sent") > col("answered"))
    )
    candidates = skew_join(
        sent_df, measured(incomplete_links), _REVIEW_JOIN_KEYS, key_rows="sent"
    )
    unmatched_df = with_row_number(candidates, _REVIEW_JOIN_KEYS, ["task_id"]).filter(
        col("row_no") > col("answered")
    )
    return tasks.join(materialize(unmatched_df.select("task_id")), "task_id", "semi")


def find_overdue_tasks(
    tasks: DataFrame,
    results: DataFrame,
    tolerance: timedelta = CLOCK_TOLERANCE,
    deadline: timedelta = DEADLINE,
) -> DataFrame:
    """Return the tasks with no result for their file and link within their time window.

    Timestamps are bucketed by window length, so each window starts in one bucket and ends in the
    next. It contains a result if and only if the first bucket's latest result or the next bucket's
    earliest falls inside it. Buckets whose tasks are all on time are pruned during aggregation, so
    only the rest are joined. Each task matches at most one row, however often its link was sent.
    """
    window_micros = (tolerance + deadline) // _MICROSECOND

    def floor_to_bucket(timestamp: Column) -> Column:
        return timestamp - pmod(timestamp, lit(window_micros))

    def is_on_time(min_start: Column, max_start: Column) -> Column:
        has_result = (col("latest") >= max_start) | (
            col("next_earliest") <= min_start + window_micros
        )
        return coalesce(has_result, lit(False))

    join_keys = [*_REVIEW_JOIN_KEYS, "slot"]
    result_time = col("answered")
    result_bucket = floor_to_bucket(col("answered"))
    bucketed_results = (
        results.select(
            *_REVIEW_JOIN_KEYS, to_epoch_micros(col("sent_at")).alias("answered")
        )
        .dropna()
        .withColumn(
            "slot", explode(array(result_bucket, result_bucket - window_micros))
        )
    )
    window_start = to_epoch_micros(col("sent_at")) - tolerance // _MICROSECOND
    bucketed_tasks = tasks.withColumn("slot", floor_to_bucket(window_start))
    candidate_buckets = measured(
        bucketed_results.unionByName(
            bucketed_tasks.select(*join_keys, window_start.alias("opens")),
            allowMissingColumns=True,
        )
        .groupBy(*join_keys)
        .agg(
            F.max(when(col("slot") == result_bucket, result_time)).alias("latest"),
            F.min(when(col("slot") != result_bucket, result_time)).alias(
                "next_earliest"
            ),
            F.min("opens").alias("first_opens"),
            F.max("opens").alias("last_opens"),
            count_if(result_time.isNull()).alias("_tasks"),
        )
        .filter(
            (col("_tasks") > 0) & ~is_on_time(col("first_opens"), col("last_opens"))
        )
        .select(
            *join_keys,
            "latest",
            "next_earliest",
            "_tasks",
            lit(True).alias("_doubtful")
        )
    )
    # Tasks with a null join key also produce candidate buckets, so none means nothing is overdue.
    if not get_table_size(candidate_buckets).rows:
        return tasks.limit(0)
    has_join_key = (
        col("file_id").isNotNull() & col("link").isNotNull() & window_start.isNotNull()
    )
    is_bucket_on_time = has_join_key & col("_doubtful").isNull()
    return (
        skew_join(
            bucketed_tasks, candidate_buckets, join_keys, "left", key_rows="_tasks"
        )
        .filter(~is_bucket_on_time & ~is_on_time(window_start, window_start))
        .select(tasks.columns)
    )
