"""Batch jobs for the work queues: dispatch reviews, store verdicts and retry lost tasks."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from textlens.filesystem import Location
from textlens.functions.sentiment import is_sarcastic
from textlens.operators.intake import explode_reviews, review_counts, validate_reviews
from textlens.operators.progress import lost_tasks
from textlens.scratch import materialize, scratch_scope
from textlens.sources.stored import ParquetTable
from textlens.sources.tables import SCHEMAS
from textlens.sources.versioned import TieredTable

_POSITION_SCHEMA = "file_id bigint, line_id bigint, review_pos int"

REVIEWS = ParquetTable(
    "reviews", f"{_POSITION_SCHEMA}, link string, rating int, review_text string"
)
EXPECTED_COUNTS = ParquetTable("expected", "file_id bigint, expected bigint")
REJECTED_REVIEWS = ParquetTable(
    "rejected_reviews",
    f"{_POSITION_SCHEMA}, reason string, offending_text string",
    ("reason",),
)


@scratch_scope()
def run_intake(lines: DataFrame, output: str) -> None:
    """Parse raw lines once and write ``REVIEWS``, ``REJECTED_REVIEWS`` and ``EXPECTED_COUNTS``."""
    exploded = materialize(explode_reviews(lines).drop("product"))
    valid, rejects = validate_reviews(exploded)
    REVIEWS.write(valid, output)
    REJECTED_REVIEWS.write(rejects, output)
    EXPECTED_COUNTS.write(review_counts(exploded), output)


@scratch_scope()
def requeue_lost_tasks(
    tasks: DataFrame, results: DataFrame, retry_folder: str
) -> DataFrame:
    """Append lost tasks to the workers' retry folder unless already queued; return the full queue."""
    spark = tasks.sparkSession

    def read_retry_queue() -> DataFrame:
        return spark.read.schema(SCHEMAS["review_tasks"]).parquet(retry_folder)

    retry_tasks = lost_tasks(tasks, results)
    if Location(spark, retry_folder).exists():
        retry_tasks = retry_tasks.join(read_retry_queue(), "task_id", "anti")
    retry_tasks.write.mode("append").parquet(retry_folder)
    return read_retry_queue()


class VerdictStore:
    """Store for the latest verdict per review link, regardless of the order results are loaded in."""

    SCHEMA = (
        "link string, result_id bigint, file_id bigint, rating int, sentiment string, "
        "is_sarcastic boolean, sent_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = TieredTable(
            spark, f"{folder}/verdicts", self.SCHEMA, self._latest
        )

    def load(self, results: DataFrame) -> None:
        """Upsert results idempotently, skipping those without a link."""
        sarcasm_flag = is_sarcastic(col("rating"), col("sentiment"))
        verdicts = results.filter(col("link") != "").withColumn(
            "is_sarcastic", sarcasm_flag
        )
        self._table.add(verdicts, f"load {uuid4()}")

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _latest(verdicts: DataFrame) -> DataFrame:
        fields = ["result_id", "file_id", "rating", "sentiment", "is_sarcastic"]
        latest = verdicts.groupBy("link").agg(
            F.max(struct("sent_at", *fields)).alias("latest")
        )
        return latest.select(
            "link", *(f"latest.{name}" for name in (*fields, "sent_at"))
        )
