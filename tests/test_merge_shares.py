"""Tests that a merge balances existing and new counts across tasks. All data is synthetic."""

from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from tests.support import collect_rows, settings, write_lines
from textlens.operators.scoring import with_marginals
from textlens.operators.selection import Thresholds
from textlens.plans.incremental import CollocationStore
from textlens.settings import ROWS_PER_KEY
from textlens.streaming.collocations import CollocationService


def count_rows_per_task(store):
    paths = (path.removeprefix("file://") for path in store.counts.read().inputFiles())
    return [pq.read_metadata(path).num_rows for path in paths]


def test_refresh_avoids_task_skew(spark, frame, tmp_path):
    rows = [("eng", 1990, f"a{n // 2}", f"b{n}", 2) for n in range(3000)]
    counts_df = frame(
        rows, "corpus string, decade int, w1 string, w2 string, c12 bigint"
    )
    store = CollocationStore(spark, str(tmp_path), Thresholds(0.5, 1.0))
    with settings(spark, {ROWS_PER_KEY.key: "300"}):
        for change_id in ("first", "second"):
            store.refresh(counts_df, change_id)
    rows_per_task = count_rows_per_task(store)
    assert len(rows_per_task) == 20 and max(rows_per_task) < 200
    assert collect_rows(store.counts.read(), "c12") == [(4,)] * 3000


def test_streaming_merge_avoids_task_skew(spark, stop_words, tmp_path):
    lines = [f"a{n // 2} b{n}\t1990\t2" for n in range(3000)]
    write_lines(tmp_path / "in/delivery_no=1/corpus=eng/records.txt", lines)
    service_dirs = f"{tmp_path}/in", f"{tmp_path}/out"
    service = CollocationService(spark, *service_dirs, stop_words, Thresholds(0.5, 1.0))
    with settings(spark, {ROWS_PER_KEY.key: "150"}):
        service.drain()
    rows_per_task = count_rows_per_task(service.store)
    assert (
        len(rows_per_task) == 20
        and max(rows_per_task) < 200
        and sum(rows_per_task) == 3000
    )


def test_stored_counts_are_scored_in_small_partitions(spark, frame, tmp_path):
    num_pairs = 500 * spark.sparkContext.defaultParallelism
    rows = [("eng", 1990, f"a{n // 2}", f"b{n}", 2) for n in range(num_pairs)]
    counts_df = frame(
        rows, "corpus string, decade int, w1 string, w2 string, c12 bigint"
    )
    partition_sizes = []

    def with_marginals_spy(df):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return with_marginals(df)

    with settings(spark, {ROWS_PER_KEY.key: "100"}):
        with mock.patch(
            "textlens.plans.incremental.with_marginals", with_marginals_spy
        ):
            CollocationStore(spark, str(tmp_path), Thresholds(0.5, 1.0)).refresh(
                counts_df, "first"
            )
    assert sum(partition_sizes) == num_pairs and max(partition_sizes) < 300
