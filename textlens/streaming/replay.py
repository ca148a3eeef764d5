"""Backfill a service from stored tables in batches, restarting it after each batch."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, width_bucket

from textlens.filesystem import Location
from textlens.scratch import temporary_path
from textlens.sources.ngram_files import write_ngram_text
from textlens.sources.review_files import write_review_files
from textlens.streaming.service import StreamingService

AnyService = TypeVar("AnyService", bound=StreamingService)


class Feed:
    """Stages numbered input batches and moves them into an inbox one at a time."""

    def __init__(self, spark: SparkSession):
        folder = temporary_path(spark)
        self.inbox = f"{folder}/inbox"
        self._waiting = f"{folder}/waiting"
        self._spark = spark
        Location(spark, self.inbox).make_folder()

    @classmethod
    def of_messages(
        cls, table: DataFrame, num_batches: int = 2, position: Column | None = None
    ) -> "Feed":
        """Stage a Parquet table in batches by an integer ``position`` (default: row index)."""
        feed = cls(table.sparkSession)
        position = col("_metadata.row_index") if position is None else position
        messages = table.withColumn("position", position)
        messages = assign_range_buckets(
            messages, "position", num_batches, "arrival"
        ).drop("position")
        messages.write.partitionBy("arrival").parquet(feed._waiting)
        return feed

    @classmethod
    def of_review_files(cls, lines: DataFrame, num_batches: int = 2) -> "Feed":
        """Stage whole review files in batches ordered by ``file_id``."""
        feed = cls(lines.sparkSession)
        bucketed_lines = assign_range_buckets(lines, "file_id", num_batches, "arrival")
        write_review_files(bucketed_lines, feed._waiting, ["arrival"])
        return feed

    @classmethod
    def of_deliveries(cls, lines: DataFrame) -> "Feed":
        """Stage n-gram records as escaped text files, with one batch per delivery."""
        feed = cls(lines.sparkSession)
        write_ngram_text(lines, feed._waiting, ["delivery_no", "corpus"])
        return feed

    def deliver_next(self) -> bool:
        """Move the next staged batch into the inbox; return False if none remain."""
        names = Location(self._spark, self._waiting).children()
        if names:
            name = min(names, key=lambda name: int(name.partition("=")[2]))
            Location(self._spark, f"{self._waiting}/{name}").move_to(
                f"{self.inbox}/{name}"
            )
        return bool(names)


def replay(service_factory: Callable[[], AnyService], *feeds: Feed) -> AnyService:
    """Run a new service instance on each batch of the feeds; return one for reading the results."""
    while any([feed.deliver_next() for feed in feeds]):
        service_factory().drain()
    return service_factory()


def assign_range_buckets(
    df: DataFrame, input_col: str, num_buckets: int, output_col: str
) -> DataFrame:
    """Assign rows to equal-width buckets, 1 to ``num_buckets``, over an integer column's range."""
    min_value, max_value = df.agg(F.min(input_col), F.max(input_col)).first()
    bucket = width_bucket(
        col(input_col), lit(min_value), lit(max_value), lit(num_buckets)
    )
    # width_bucket puts the maximum in an overflow bucket, and returns null when min equals max.
    return df.withColumn(output_col, least(bucket, lit(num_buckets)))
