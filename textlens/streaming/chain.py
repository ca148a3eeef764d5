"""The end-to-end streaming review pipeline, from submissions to published reports."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from textlens.models.annotator import Annotator
from textlens.streaming.answers import (
    HourlyService,
    OverdueService,
    ProgressService,
    PublishingService,
)
from textlens.streaming.reviews import IntakeService, WorkerService


class ReviewPipeline:
    """Runs six services under one ``folder``, each streaming the output of upstream stages.

    ``inbox`` receives the submissions, whose content is in ``review_lines`` and ``review_tasks``.
    ``report_paths`` (``file_id, report_path``) gives each report's path relative to ``folder``.
    Each service has its own checkpoint, so the pipeline can be stopped and recreated at any point.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        *,
        annotator: Annotator,
        report_paths: DataFrame,
        review_lines: DataFrame,
        review_tasks: DataFrame | None = None,
    ):
        self.intake = IntakeService(
            spark, inbox, f"{folder}/intake", review_lines, review_tasks
        )
        self.worker = WorkerService(
            spark, self.intake.outbox, f"{folder}/worker", annotator
        )
        handled_path = self.worker.handled
        expected_counts = self.intake.expected.stream()
        self.progress = ProgressService(
            spark, handled_path, f"{folder}/progress", expected_counts
        )
        self.hourly = HourlyService(spark, self.worker.outbox, f"{folder}/hourly")
        self.overdue = OverdueService(
            spark, self.intake.outbox, handled_path, f"{folder}/overdue"
        )
        self.publisher = PublishingService(
            spark, handled_path, folder, expected_counts, report_paths
        )

    def drain(self) -> None:
        """Process all available submissions through to their reports, then stop."""
        self.intake.drain()
        self.worker.drain()
        downstream_services = (self.progress, self.hourly, self.overdue, self.publisher)
        queries = [service.start() for service in downstream_services]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def serve(self, poll_seconds: float = 20) -> None:
        """Poll for submissions until every file up to a termination request is processed."""
        self.drain()
        while not self.intake.has_ended():
            time.sleep(poll_seconds)
            self.drain()

    def ledger(self) -> DataFrame:
        """Return each submission's counts and ``status``: refused, pending, empty or published."""
        count_cols = ["set_aside", "summary_rows", "sarcastic", "entity_mentions"]
        files = self.intake.files().withColumnRenamed("dispatched", "expected")
        notices = self.publisher.notices().select("file_id", *count_cols, "report_path")
        status = (
            when(~col("accepted"), "refused")
            .when(col("summary_rows") > 0, "published")
            .when(col("set_aside") < col("expected"), "pending")
            .otherwise("empty")
        )
        entries = files.join(notices, "file_id", "left").fillna(0, count_cols)
        return entries.select(
            "file_id",
            "client_id",
            status.alias("status"),
            "expected",
            *count_cols,
            "report_path",
        )
