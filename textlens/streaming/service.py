"""Base class and shared helpers for streaming services."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from textlens.filesystem import listing_in_bulk
from textlens.scratch import scratch_scope
from textlens.sources.versioned import VersionedTable


class StreamingService(ABC):
    """A streaming query whose micro-batches update results stored under ``folder``.

    The checkpoint is stored in the same folder, so a new instance resumes where the previous one
    stopped. Spark may replay the latest batch on restart, so ``process`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``process``."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored results with one micro-batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. ``"1 minute"``), else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(scratch_scope()(self.process))
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> None:
        """Process all available input, then stop."""
        with listing_in_bulk(self.spark):
            self.start().awaitTermination()

    def table(self, name: str, schema: str, *part_by: Column | str) -> VersionedTable:
        """Return a versioned table for this service; each batch may commit to it at most once."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, part_by, remember=1
        )


def batch_time() -> Column:
    """Return the micro-batch's UTC timestamp in a streaming query, stable across replays."""
    return lit("1970-01-01").cast("timestamp_ntz") + (
        unix_micros(current_timestamp()) * lit(timedelta(microseconds=1))
    )


def change_name(batch_id: int) -> str:
    """Return the idempotency key under which a table records a committed batch."""
    return f"batch {batch_id}"
