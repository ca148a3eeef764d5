"""Incremental collocation updates from a stream of raw n-gram records."""

from pyspark.sql import DataFrame, SparkSession

from textlens.operators.counting import count_lines
from textlens.operators.selection import Thresholds
from textlens.plans.incremental import CollocationStore
from textlens.sources.ngram_files import stream_deliveries
from textlens.streaming.service import StreamingService, change_name


class CollocationService(StreamingService):
    """Adds each micro-batch to the running counts and republishes the affected decades.

    Counts are stored in a table rather than in streaming state, because one new record changes
    the score of every pair in its decade, and a decade is never finalized.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        stop_words: DataFrame,
        thresholds: Thresholds,
        escaped: bool = False,
    ):
        super().__init__(spark, folder)
        self.store = CollocationStore(spark, folder, thresholds, remember=1)
        self._inbox = inbox
        self._escaped = escaped
        self._stop_words = stop_words

    def stream(self) -> DataFrame:
        return stream_deliveries(self.spark, self._inbox, self._escaped)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store.refresh(count_lines(batch, self._stop_words), change_name(batch_id))

    def collocations(self) -> DataFrame:
        return self.store.read()
