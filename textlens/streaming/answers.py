"""Streaming services that consume worker results.

Results can arrive days late or be redelivered at any time, and each must be counted exactly once.
That rules out watermarks, so these services keep their output in tables that late data can update.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    date_from_unix_date,
    dayofyear,
    explode,
    flatten,
    lit,
    when,
)

from textlens.functions.sentiment import is_negative, is_positive
from textlens.functions.times import hour_start
from textlens.operators.annotation import with_verdict
from textlens.operators.answers import summarize_results
from textlens.operators.joins import measured, filter_by_ids, get_table_size, skew_join
from textlens.operators.pages import render_html_reports
from textlens.operators.progress import (
    CLOCK_TOLERANCE,
    DEADLINE,
    find_overdue_tasks,
    with_progress,
)
from textlens.operators.sarcasm import sarcasm_aggregates, with_sarcasm_rate
from textlens.scratch import materialize
from textlens.sources.queues import (
    BatchLog,
    DailyLog,
    day_of,
    stream_rows,
    stream_table,
)
from textlens.sources.report_files import (
    summary_location,
    write_named_reports,
    write_review_summary,
)
from textlens.sources.tables import SCHEMAS
from textlens.sources.versioned import VersionedTable, file_range
from textlens.streaming.service import StreamingService, change_name


class _CountingService(StreamingService):
    """Base class for services that aggregate deduplicated results into a table of totals."""

    output_mode = "update"
    columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, folder)
        self._inbox = inbox

    def stream(self) -> DataFrame:
        """Deduplicate results, using the batch timestamp to emit each only on first delivery.

        Unlike ``dropDuplicates``, an aggregation collapses bursts of duplicates before the shuffle.
        """
        is_new = F.min("seen_at") == F.max("seen_at")
        return (
            stream_table(self.spark, self._inbox, "review_results")
            .withColumn("seen_at", current_timestamp())
            .groupBy("result_id", "file_id", *self.columns)
            .agg(F.min("sent_at").alias("sent_at"), is_new.alias("is_new"))
            .filter("is_new")
        )


class ProgressService(_CountingService):
    """Tracks each file's result count against ``expected_counts`` (``file_id, expected``).

    The counts are either a static table, loaded on first start, or a stream of dispatched files.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, expected_counts: DataFrame
    ):
        super().__init__(spark, inbox, folder)
        schema = "file_id bigint, expected bigint, processed bigint"
        self._expected = expected_counts
        self._progress = self.table("progress", schema, file_range())
        if not expected_counts.isStreaming and self._progress.is_new():
            self._progress.replace(
                expected_counts.withColumn("processed", lit(0)), "expected counts"
            )

    def stream(self) -> DataFrame:
        return _with_expected_counts(super().stream(), self._expected)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("file_id").agg(
            *_aggregate_columns(F.max, "expected"),
            count("result_id").alias("processed"),
        )
        merge_exprs = [
            *_aggregate_columns(F.max, "expected"),
            *_aggregate_columns(F.sum, "processed"),
        ]
        _upsert_totals(self._progress, counts, "file_id", batch_id, merge_exprs)

    def progress(self) -> DataFrame:
        return with_progress(self._progress.read().filter(col("expected") > 0))


class HourlyService(_CountingService):
    """Aggregates result volume, sentiment and sarcasm by clock hour."""

    columns = ("rating", "sentiment")

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self._hours = self.table(
            "hours",
            "hour_start timestamp, reviews bigint, negative bigint, positive bigint, "
            "sarcastic bigint",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counts = (
            with_verdict(batch)
            .groupBy(hour_start(col("sent_at")).alias("hour_start"))
            .agg(
                count_if(is_negative(col("sentiment"))).alias("negative"),
                count_if(is_positive(col("sentiment"))).alias("positive"),
                *sarcasm_aggregates(),
            )
        )
        merge_exprs = _aggregate_columns(F.sum, *counts.drop("hour_start").columns)
        _upsert_totals(self._hours, counts, "hour_start", batch_id, merge_exprs)

    def hours(self) -> DataFrame:
        return with_sarcasm_rate(self._hours.read())


class PublishingService(StreamingService):
    """Publishes a file's summary once all expected results arrive, and republishes on later ones.

    A running count that includes redeliveries identifies files that may be complete. Only their
    results are read back for an exact count. Tasks marked ``set_aside`` count towards completion
    but are excluded from the summary. ``expected_counts`` is static or streaming, as in
    ``ProgressService``.

    Files listed in ``report_paths`` (``file_id, report_path``) also get an HTML report at that
    path, relative to ``folder``.
    """

    ROW_SCHEMA = (
        "result_id bigint, file_id bigint, link string, color string, entity_list string, "
        "is_sarcastic boolean, sarcasm string, names int, set_aside boolean"
    )
    TALLY_SCHEMA = (
        "file_id bigint, expected bigint, received bigint, first_batch bigint"
    )
    NOTICE_SCHEMA = (
        "file_id bigint, expected bigint, summary_rows bigint, sarcastic bigint, location string, "
        "set_aside bigint, entity_mentions bigint, report_path string"
    )

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        expected_counts: DataFrame,
        report_paths: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self._inbox = inbox
        self._expected = expected_counts
        self._report_paths = report_paths
        self._rows = BatchLog(spark, f"{folder}/answers", self.ROW_SCHEMA)
        self._tally = self.table("tally", self.TALLY_SCHEMA, file_range())
        self._notices = self.table("notices", self.NOTICE_SCHEMA, file_range())
        if not expected_counts.isStreaming and self._tally.is_new():
            self._tally.replace(expected_counts, "expected counts")

    def stream(self) -> DataFrame:
        schema = f"{SCHEMAS['review_results']}, set_aside boolean"
        results = stream_rows(self.spark, self._inbox, schema).fillna(
            False, ["set_aside"]
        )
        return _with_expected_counts(results, self._expected)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_results = summarize_results(
            batch.filter(col("result_id").isNotNull()), "set_aside"
        )
        self._rows.write(batch_results.sortWithinPartitions("file_id"), batch_id)
        candidates, all_are_candidates = self._update_tally(batch, batch_id)
        (first_batch_id,) = candidates.agg(F.min("first_batch")).first()
        if first_batch_id is not None:
            results = self._rows.read(range(first_batch_id, batch_id + 1)).drop("batch")
            # If every file starts and completes in this batch, the stored rows can be used as is.
            if first_batch_id < batch_id or not all_are_candidates:
                results = filter_by_ids(results, candidates, "file_id")
                # Each batch is deduplicated on write, so duplicates only occur across batches.
                results = materialize(
                    results.distinct() if first_batch_id < batch_id else results
                )
            self._publish(results, candidates, batch_id)

    def notices(self) -> DataFrame:
        """Return one completion notice per completed file."""
        return self._notices.read()

    def _update_tally(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, bool]:
        """Update counts; return the batch's possibly complete files and whether all qualify."""
        received = count("result_id")
        batch_counts = measured(
            batch.groupBy("file_id").agg(
                *_aggregate_columns(F.max, "expected"),
                received.alias("received"),
                when(received > 0, lit(batch_id)).alias("first_batch"),
            )
        )
        merge_exprs = [
            *_aggregate_columns(F.max, "expected"),
            *_aggregate_columns(F.sum, "received"),
            *_aggregate_columns(F.min, "first_batch"),
        ]
        updated_parts = self._tally.upsert(
            batch_counts, change_name(batch_id), ["file_id"], merge_exprs
        )
        totals = self._tally.read(updated_parts)
        reached_expected = totals.filter(col("expected").between(1, col("received")))
        candidates = measured(reached_expected.join(batch_counts, "file_id", "semi"))
        return (
            candidates,
            get_table_size(candidates).rows == get_table_size(batch_counts).rows,
        )

    def _publish(
        self, results: DataFrame, candidates: DataFrame, batch_id: int
    ) -> None:
        has_rows = col("summary_rows") > 0
        location = summary_location(self.folder, col("file_id"))
        completed_files = (
            results.groupBy("file_id")
            .agg(
                count_if(~col("set_aside")).alias("summary_rows"),
                count_if("is_sarcastic").alias("sarcastic"),
                count_if("set_aside").alias("set_aside"),
                F.sum("names").alias("entity_mentions"),
            )
            .join(candidates.select("file_id", "expected"), "file_id")
            .filter(col("summary_rows") + col("set_aside") >= col("expected"))
            .withColumn("location", when(has_rows, location))
        )
        report_path = lit(None).cast("string")
        if self._report_paths is not None:
            completed_files = completed_files.join(
                self._report_paths, "file_id", "left"
            )
            report_path = when(has_rows, col("report_path"))
        completed_files = measured(
            completed_files.withColumn("report_path", report_path)
        )

        valid_results = results.filter(~col("set_aside"))
        summary_rows = skew_join(valid_results, completed_files, ["file_id"], "semi")
        write_review_summary(summary_rows, self.folder, ["link", "result_id"])
        if self._report_paths is not None:
            paths = completed_files.select("file_id", "report_path").dropna()
            write_named_reports(
                skew_join(render_html_reports(summary_rows), paths, ["file_id"]),
                self.folder,
            )
        # A file's counts never decrease, so the maximum is the latest value.
        merge_exprs = _aggregate_columns(
            F.max, *completed_files.drop("file_id").columns
        )
        self._notices.upsert(
            completed_files, change_name(batch_id), ["file_id"], merge_exprs
        )


class OverdueService(StreamingService):
    """Matches tasks against results and tracks tasks with no result within the deadline."""

    ANSWER_SCHEMA = "file_id bigint, link string, sent_at timestamp_ntz"

    def __init__(
        self, spark: SparkSession, task_inbox: str, result_inbox: str, folder: str
    ):
        super().__init__(spark, folder)
        self._task_inbox = task_inbox
        self._answer_inbox = result_inbox
        self._answers = DailyLog(spark, f"{folder}/answers", self.ANSWER_SCHEMA)
        schema = f"task_id bigint, {self.ANSWER_SCHEMA}"
        self._open = self.table("overdue", schema, dayofyear("sent_at"))

    def stream(self) -> DataFrame:
        """Union the task and result streams; result rows have a null ``task_id``."""
        common_cols = ["file_id", "link", "sent_at"]
        task_stream = stream_table(self.spark, self._task_inbox, "review_tasks")
        tasks = task_stream.select("task_id", *common_cols)
        results = stream_table(self.spark, self._answer_inbox, "review_results").select(
            common_cols
        )
        return tasks.unionByName(results, allowMissingColumns=True).filter(
            col("link") != ""
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_tasks = batch.filter(col("task_id").isNotNull())
        result_days, task_days = self._log_answers(batch, batch_id)

        # Stored tasks can only match new results; new tasks also match stored ones in their window.
        stored_results = self._answers.read(result_days, before=batch_id)
        results = stored_results.unionByName(
            self._answers.read_batch(task_days, batch_id)
        )
        affected_parts = self._open.parts_of(
            _build_dates_df(self.spark, task_days, "sent_at")
        )
        pending_tasks = self._open.read(affected_parts).unionByName(new_tasks)
        self._open.replace(
            find_overdue_tasks(pending_tasks, results),
            change_name(batch_id),
            affected_parts,
        )

    def overdue(self, now: datetime | None = None) -> DataFrame:
        """Return tasks overdue at ``now`` (UTC); if omitted, assume the streams have ended."""
        pending_tasks = self._open.read()
        return (
            pending_tasks
            if now is None
            else pending_tasks.filter(
                col("sent_at") + DEADLINE < _timestamp_literal(now)
            )
        )

    def _log_answers(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[list[int], list[int]]:
        """Log the batch's results and return the days to read for logged results and open tasks.

        Every action on a batch fully scans both queues, so the days are collected during the write.
        """
        sent_at = col("sent_at")
        is_task = col("task_id").isNotNull()
        result_days = array(
            day_of(sent_at - CLOCK_TOLERANCE), day_of(sent_at + DEADLINE)
        )
        task_days = array(
            *map(day_of, (sent_at - DEADLINE, sent_at, sent_at + CLOCK_TOLERANCE))
        )
        observation = Observation()
        messages = batch.observe(
            observation,
            _collect_distinct_elements(when(is_task, result_days)).alias("answers"),
            _collect_distinct_elements(task_days).alias("tasks"),
        )
        self._answers.write(messages.filter(~is_task).drop("task_id"), batch_id)
        return observation.get["answers"], observation.get["tasks"]


def _with_expected_counts(results: DataFrame, expected_counts: DataFrame) -> DataFrame:
    """Add an ``expected`` column of zeros, then union ``expected_counts`` if it is a stream."""
    results = results.withColumn("expected", lit(0).cast("bigint"))
    if not expected_counts.isStreaming:
        return results
    return results.unionByName(expected_counts, allowMissingColumns=True)


def _upsert_totals(
    table: VersionedTable,
    counts: DataFrame,
    key: str,
    batch_id: int,
    merge_exprs: list[Column],
) -> None:
    # Materialize even a replayed batch: the stream only commits its state if the batch is computed.
    table.upsert(materialize(counts), change_name(batch_id), [key], merge_exprs)


def _aggregate_columns(
    agg_func: Callable[[str], Column], *columns: str
) -> list[Column]:
    return [agg_func(name).alias(name) for name in columns]


def _collect_distinct_elements(array_col: Column) -> Column:
    """Collect the distinct array elements across all rows, including null."""
    return array_distinct(flatten(collect_set(array_col)))


def _build_dates_df(spark: SparkSession, days: list[int], output_col: str) -> DataFrame:
    """Build a DataFrame of dates from epoch days, as returned by ``day_of``."""
    epoch_days = spark.range(1, numPartitions=1).select(
        explode(lit(days).cast("array<int>"))
    )
    return epoch_days.select(date_from_unix_date("col").alias(output_col))


def _timestamp_literal(value: datetime | None) -> Column:
    return lit(value and value.isoformat()).cast("timestamp_ntz")
