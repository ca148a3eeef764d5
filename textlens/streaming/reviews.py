"""Streaming services that ingest review files and analyse reviews."""

import time

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from textlens.functions.entities import entity_tags
from textlens.functions.times import to_epoch_micros
from textlens.models.annotator import Annotator
from textlens.operators.intake import explode_reviews, validate_reviews
from textlens.operators.joins import measured, filter_by_ids, skew_join
from textlens.operators.progress import expected_counts
from textlens.operators.text import filter_blank_reviews
from textlens.plans.collector import EXPECTED_COUNTS, REJECTED_REVIEWS
from textlens.plans.reviews import publish_reports, read_ledger
from textlens.scratch import materialize
from textlens.sources.queues import BatchLog, stream_table
from textlens.sources.review_files import stream_review_files, complete_partial_files
from textlens.sources.tables import SCHEMAS
from textlens.sources.versioned import TieredTable
from textlens.streaming.service import StreamingService, batch_time, change_name


class ReportService(StreamingService):
    """Publishes the summary and HTML report of every review file that lands in ``inbox``."""

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, annotator: Annotator
    ):
        super().__init__(spark, folder)
        self._inbox = inbox
        self._annotator = annotator

    def stream(self) -> DataFrame:
        return stream_review_files(self.spark, self._inbox)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        publish_reports(complete_partial_files(batch), self.folder, self._annotator)

    def ledger(self) -> DataFrame:
        return read_ledger(self.spark, self.folder)


class WorkerService(StreamingService):
    """Annotates each queued task with its sentiment and serialized entity tags.

    Results are written to ``outbox``, which downstream services can use as their inbox. Services
    that wait for every task should read ``handled`` instead, which also includes blank reviews.
    """

    ANSWER_SCHEMA = f"task_id bigint, {SCHEMAS['review_results']}"
    SET_ASIDE_SCHEMA = f"{SCHEMAS['review_tasks']}, result_id bigint, set_aside boolean"

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, annotator: Annotator
    ):
        super().__init__(spark, folder)
        self._inbox = inbox
        self._annotator = annotator
        self.handled = f"{folder}/handled"
        self.outbox = f"{self.handled}/answers"
        self._answers = BatchLog(spark, self.outbox, self.ANSWER_SCHEMA)
        self._set_aside = BatchLog(
            spark, f"{self.handled}/unreadable", self.SET_ASIDE_SCHEMA
        )

    def stream(self) -> DataFrame:
        """Stream the tasks, assigning each its result ID and result timestamp."""
        tasks = stream_table(self.spark, self._inbox, "review_tasks")
        return tasks.withColumns({"result_id": col("task_id"), "sent_at": batch_time()})

    def process(self, batch: DataFrame, batch_id: int) -> None:
        results = self._annotator(batch).withColumn(
            "entity_tags", entity_tags(col("entities"))
        )
        self._answers.write(results, batch_id)
        self._set_aside.write(
            filter_blank_reviews(batch).withColumn("set_aside", lit(True)), batch_id
        )

    def answers(self) -> DataFrame:
        return self._answers.read().drop("batch", "result_id", "sent_at")

    def set_aside(self) -> DataFrame:
        """Return the tasks that were skipped because their text was blank."""
        return self._set_aside.read().drop("batch", "result_id", "set_aside")


class IntakeService(StreamingService):
    """Converts submitted files into tasks, up to and including the first termination request.

    A file's content consists of its ``review_lines`` and any ``review_tasks``, which already hold
    one review per row. Tasks are written to ``outbox`` for a worker to consume. Invalid lines and
    reviews are quarantined.

    The queue is ordered by ``sent_at`` and ``file_id``, not by arrival time. A late termination
    request therefore retracts the files sent after it: their batches are redispatched without
    them, and the remaining tasks are redelivered with their original IDs.
    """

    SUBMISSION_SCHEMA = (
        "file_id bigint, client_id bigint, stop_after boolean, sent_at timestamp_ntz, "
        "taken_at timestamp_ntz, taken_in bigint"
    )
    TASK_SCHEMA = f"{SCHEMAS['review_tasks']}, line_id bigint, review_pos int"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        review_lines: DataFrame,
        review_tasks: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self._inbox = inbox
        self._lines = review_lines
        self._single_reviews = review_tasks
        self.outbox = f"{folder}/tasks"
        self._submissions = TieredTable(
            spark, f"{folder}/submissions", self.SUBMISSION_SCHEMA
        )
        # Termination requests are only logged when they set the cutoff or move it earlier.
        self._requests = BatchLog(spark, f"{folder}/terminate", self.SUBMISSION_SCHEMA)
        self._tasks = BatchLog(spark, self.outbox, self.TASK_SCHEMA)
        self.rejects = BatchLog(spark, f"{folder}/quarantine", REJECTED_REVIEWS.schema)
        self.expected = BatchLog(spark, f"{folder}/expected", EXPECTED_COUNTS.schema)

    def stream(self) -> DataFrame:
        submissions = stream_table(self.spark, self._inbox, "submissions")
        return submissions.withColumn("taken_at", batch_time())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        existing = self._submissions.read().filter(col("taken_in") < batch_id)
        incoming = measured(batch.distinct().withColumn("taken_in", lit(batch_id)))
        new_submissions = measured(
            incoming.join(
                filter_by_ids(existing, incoming, "file_id"), "file_id", "anti"
            )
        )
        cutoff = prev_cutoff = _find_termination_position(
            self._requests.read().filter(col("batch") < batch_id)
        )
        batch_cutoff = _find_termination_position(new_submissions)
        if batch_cutoff and (prev_cutoff is None or batch_cutoff < prev_cutoff):
            cutoff = batch_cutoff
            retracted = existing.filter(
                _is_accepted(prev_cutoff) & ~_is_accepted(cutoff)
            )
            for (affected_batch_id,) in (
                retracted.select("taken_in").distinct().toLocalIterator()
            ):
                files = existing.filter(
                    (col("taken_in") == affected_batch_id) & _is_accepted(cutoff)
                )
                self._dispatch(files, affected_batch_id)
            self._requests.write(new_submissions.filter("stop_after"), batch_id)
        self._dispatch(new_submissions.filter(_is_accepted(cutoff)), batch_id)
        self._submissions.add(new_submissions, change_name(batch_id))

    def _dispatch(self, files: DataFrame, batch_id: int) -> None:
        files = measured(files.select("file_id", col("taken_at").alias("sent_at")))
        lines = filter_by_ids(self._lines, files, "file_id")
        reviews, rejects = validate_reviews(
            materialize(explode_reviews(lines).drop("product"))
        )
        tasks = reviews.withColumn("task_id", xxhash64("line_id", "review_pos"))
        if self._single_reviews is not None:
            single_reviews = filter_by_ids(
                self._single_reviews.drop("sent_at"), files, "file_id"
            )
            tasks = tasks.unionByName(single_reviews, allowMissingColumns=True)
        self.rejects.write(rejects, batch_id)
        self._tasks.write(skew_join(tasks, files, ["file_id"]), batch_id)
        self.expected.write(expected_counts(self._tasks.read([batch_id])), batch_id)

    def has_ended(self) -> bool:
        """Return whether a termination request has been recorded."""
        return _find_termination_position(self._requests.read()) is not None

    def serve(self, poll_seconds: float = 20) -> None:
        """Poll for submissions until a termination request has been processed."""
        self.drain()
        while not self.has_ended():
            time.sleep(poll_seconds)
            self.drain()

    def tasks(self) -> DataFrame:
        return self._tasks.read().drop("batch")

    def files(self) -> DataFrame:
        """Return each submitted file with its ``accepted`` flag and ``dispatched`` task count."""
        accepted = _is_accepted(_find_termination_position(self._requests.read()))
        task_counts = self.expected.read().select(
            "file_id", col("expected").alias("dispatched")
        )
        return (
            self._submissions.read()
            .select("file_id", "client_id", accepted.alias("accepted"))
            .join(task_counts, "file_id", "left")
            .fillna(0, ["dispatched"])
        )


def _queue_position() -> Column:
    return struct(to_epoch_micros(col("sent_at")).alias("sent"), "file_id")


def _find_termination_position(submissions: DataFrame) -> Row | None:
    """Return the queue position of the earliest termination request, or None."""
    return submissions.filter("stop_after").agg(F.min(_queue_position())).first()[0]


def _is_accepted(cutoff: Row | None) -> Column:
    if cutoff is None:
        return lit(True)
    cutoff_col = struct(
        *(lit(cutoff[name]).cast("bigint").alias(name) for name in ("sent", "file_id"))
    )
    return _queue_position() <= cutoff_col
