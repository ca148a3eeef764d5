"""Partitioning strategies for parsing and writing data."""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    floor,
    from_json,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from textlens.operators.joins import measured, get_table_size, skew_join
from textlens.scratch import scanned_bytes, size_in_bytes
from textlens.settings import ROWS_PER_KEY, SHUFFLE_PARTITIONS

_BYTES_PER_TASK = 64 * 1024 * 1024

# File-open overhead dominates small writes, so use several writer tasks even for small datasets.
_MIN_WRITERS = 8

# Most bigrams in a text are distinct, and each expands to a row many times the size of its words.
# These limits cap the stored text or bigram data per task when counting or sorting them.
_TEXT_BYTES_PER_TASK = 4 * 1024 * 1024
_PAIR_BYTES_PER_TASK = 16 * 1024 * 1024

_TASK_BYTES_CONF_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_MIN_PARTITIONS_CONF_KEY = "spark.sql.files.minPartitionNum"
_AQE_COALESCE_CONF_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def repartition_for_parsing(texts: DataFrame, key: str) -> DataFrame:
    """Repartition texts before parsing if the input is too small to give every core a split.

    Parsing costs far more than the shuffle. Large inputs keep their existing partitioning.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    is_large = size_in_bytes(texts) > parallelism * _BYTES_PER_TASK
    return texts if is_large else texts.repartition(parallelism, key)


@contextmanager
def text_in_shares(texts: DataFrame) -> Iterator[DataFrame]:
    """Repartition texts so that each task's bigrams fit in memory.

    Within the context, the shuffle partition count is raised to match, and partition sizes are
    capped to limit coalescing of shuffles and scans. Finer-grained session settings are preserved.
    """
    spark = texts.sparkSession
    input_bytes = scanned_bytes(texts)
    shuffle_partitions = SHUFFLE_PARTITIONS.of(spark)
    is_size_known = input_bytes < _get_conf_bytes(spark, "spark.sql.defaultSizeInBytes")
    num_partitions = (
        math.ceil(input_bytes / _TEXT_BYTES_PER_TASK)
        if is_size_known
        else shuffle_partitions
    )
    size_limits = {
        key: min(_get_conf_bytes(spark, key), _PAIR_BYTES_PER_TASK)
        for key in _TASK_BYTES_CONF_KEYS
    }
    with _override_conf(
        spark,
        {
            **size_limits,
            SHUFFLE_PARTITIONS.key: max(shuffle_partitions, num_partitions),
        },
    ):
        # Smaller input splits are not enough, because a scan cannot split a row group.
        yield texts.repartition(
            max(spark.sparkContext.defaultParallelism, num_partitions), *texts.columns
        )


def writer_count(stored: DataFrame) -> int:
    """Return the number of writer tasks for a dataset the size of this materialized table."""
    max_writers = SHUFFLE_PARTITIONS.of(stored.sparkSession)
    return max(_MIN_WRITERS, min(max_writers, size_in_bytes(stored) // _BYTES_PER_TASK))


def task_count(stored: DataFrame, rows: int) -> int:
    """Return ``writer_count``, raised if needed to keep ``rows`` within the per-task row limit."""
    return max(
        writer_count(stored), math.ceil(rows / ROWS_PER_KEY.of(stored.sparkSession))
    )


@contextmanager
def scanned_in_shares(stored: DataFrame, rows: int) -> Iterator[None]:
    """Temporarily size scan partitions by the row count ``rows``, not just by compressed size.

    An existing ``minPartitionNum`` session setting takes precedence.
    """
    spark = stored.sparkSession
    is_unset = spark.conf.get(_MIN_PARTITIONS_CONF_KEY, None) is None
    if is_unset:
        parallelism = spark.sparkContext.defaultParallelism
        spark.conf.set(
            _MIN_PARTITIONS_CONF_KEY, max(parallelism, task_count(stored, rows))
        )
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_MIN_PARTITIONS_CONF_KEY)


def repartition_balanced(
    stored: DataFrame,
    group_col: str,
    key: Sequence[str],
    group_counts: Mapping[str, int],
) -> DataFrame:
    """Repartition by an added ``_task`` column, co-locating a group's rows with the same ``key``.

    ``group_col`` must be low-cardinality and non-null; ``group_counts`` maps its values to row
    counts. Groups get consecutive offset ranges that are divided evenly among tasks, whereas
    hashing could put several groups on one task. A group that fits in one task is not split.
    """
    sizes = sorted(group_counts.items())
    total_rows = sum(size for _, size in sizes)
    max_rows = ROWS_PER_KEY.of(stored.sparkSession)
    offsets = accumulate((size for _, size in sizes), initial=0)
    ranges = {
        name: [offset, size if size > max_rows else 1]
        for (name, size), offset in zip(sizes, offsets)
    }
    group_range = from_json(lit(json.dumps(ranges)), "map<string, array<bigint>>")[
        col(group_col)
    ]
    row_offset = group_range[0] + pmod(xxhash64(*key), group_range[1])
    num_partitions = task_count(stored, total_rows)
    partition_id = floor(row_offset * num_partitions / max(total_rows, 1)).cast("int")
    return stored.withColumn("_task", partition_id).repartitionById(
        num_partitions, "_task"
    )


def compact_table(df: DataFrame) -> DataFrame:
    """Materialize a shuffled DataFrame with ``measured``, limiting the file count by input size.

    AQE partition coalescing does this for free. When it is disabled, each small table in an
    iterative job would produce one file per shuffle partition, so repartition to fewer writers.
    """
    spark = df.sparkSession
    if any(
        spark.conf.get(conf_key).lower() == "false"
        for conf_key in _AQE_COALESCE_CONF_KEYS
    ):
        num_writers = max(_MIN_WRITERS, scanned_bytes(df) // _BYTES_PER_TASK)
        if num_writers < SHUFFLE_PARTITIONS.of(spark):
            df = df.repartition(num_writers)
    return measured(df)


def repartition_for_write(
    rows: DataFrame, partition_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Prepare materialized rows for a write partitioned by ``partition_cols``, sorted by ``order``.

    Each output partition is written by one task as one file, unless it exceeds the row limit. In
    that case it is range-partitioned, and reading its files by name preserves the sort order.
    """
    row_counts = rows.groupBy(*partition_cols).agg(count("*").alias("_rows"))
    large_partitions = measured(
        row_counts.filter(col("_rows") > ROWS_PER_KEY.of(rows.sparkSession))
    )
    if get_table_size(large_partitions).rows:
        range_key = when(col("_rows").isNotNull(), struct(*order))
        flagged_df = skew_join(rows, large_partitions, partition_cols, "left")
        repartitioned_df = flagged_df.repartitionByRange(
            writer_count(rows), *partition_cols, range_key
        ).drop("_rows")
    else:
        repartitioned_df = rows.repartition(writer_count(rows), *partition_cols)
    return repartitioned_df.sortWithinPartitions(*partition_cols, *order)


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


@contextmanager
def _override_conf(spark: SparkSession, values: dict[str, int]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
