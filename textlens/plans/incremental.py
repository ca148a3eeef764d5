"""Incrementally update stored bigram counts and collocations as new deliveries arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from textlens.operators.counting import DECADE_KEYS, BIGRAM_KEYS
from textlens.operators.partitioning import scanned_in_shares
from textlens.operators.scoring import score_marginals, with_marginals
from textlens.operators.selection import (
    Thresholds,
    select_collocations,
    materialize_scores,
    with_npmi_shares,
)
from textlens.scratch import scratch_scope
from textlens.sources.versioned import VersionedTable

_PAIR_COUNT_SCHEMA = "corpus string, decade int, w1 string, w2 string, c12 bigint"


class CountStore:
    """Store for cumulative bigram counts, partitioned by corpus and decade."""

    def __init__(self, spark: SparkSession, folder: str, remember: int | None = None):
        schema = f"{_PAIR_COUNT_SCHEMA}, last_delivery int"
        self.table = VersionedTable(
            spark, f"{folder}/running_counts", schema, DECADE_KEYS, remember
        )

    def add(
        self, bigrams: DataFrame, change_id: str, delivery_no: int | None = None
    ) -> set[str]:
        """Add bigram counts unless ``change_id`` was already applied; return affected partitions."""
        updates = bigrams.withColumn("last_delivery", lit(delivery_no).cast("int"))
        merge_aggs = [
            F.sum("c12").alias("c12"),
            F.max("last_delivery").alias("last_delivery"),
        ]
        return self.table.upsert(
            updates, change_id, [*DECADE_KEYS, *BIGRAM_KEYS], merge_aggs
        )

    def add_delivery(self, bigrams: DataFrame, delivery_no: int) -> None:
        """Add a delivery's bigram counts, using ``delivery_no`` as the idempotency key."""
        self.add(bigrams, f"delivery {delivery_no}", delivery_no)

    def read(self) -> DataFrame:
        return self.table.read()


class CollocationStore:
    """Store for cumulative bigram counts and the published collocations derived from them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds,
        remember: int | None = None,
    ):
        schema = f"{_PAIR_COUNT_SCHEMA}, npmi double, score_rank int"
        self.counts = CountStore(spark, folder, remember)
        self.table = VersionedTable(
            spark, f"{folder}/published", schema, DECADE_KEYS, remember
        )
        self._thresholds = thresholds

    @scratch_scope()
    def refresh(self, bigrams: DataFrame, change_id: str) -> None:
        """Add bigram counts and republish only the affected decades.

        Replaying a completed change is a no-op; replaying an interrupted one completes it.
        """
        if self.table.has_applied(change_id):
            return
        partitions = self.counts.add(bigrams, change_id)
        counts = self.counts.table.read(partitions).drop("last_delivery")
        with scanned_in_shares(
            counts, sum(self.counts.table.row_counts(partitions).values())
        ):
            scored = materialize_scores(score_marginals(with_marginals(counts)))
        collocations = select_collocations(with_npmi_shares(scored), self._thresholds)
        self.table.replace(collocations, change_id, partitions)

    def read(self) -> DataFrame:
        return self.table.read()
