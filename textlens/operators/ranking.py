"""Rank rows within groups that may be too large for one task. Group keys must be non-null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from textlens.operators.joins import measured, skew_join
from textlens.scratch import materialize

_PRESELECTION_BUCKETS = 1024


def top_n(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based rank in ``output_col``.

    Spark applies the group limit in each task before the shuffle, but only for ``n`` up to
    ``windowGroupLimitThreshold``. Above that, each group is salted and limited per bucket first.
    """

    def limit_per_group(input_df: DataFrame, *group_cols: Column | str) -> DataFrame:
        # A leading hash lets the sort separate groups by prefix instead of comparing full keys.
        partition_keys = [xxhash64(*group_cols), *group_cols] if group_cols else []
        rank = row_number().over(Window.partitionBy(*partition_keys).orderBy(*order))
        return input_df.withColumn(output_col, rank).filter(col(output_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df, *by, pmod(F.hash(*df.columns), lit(_PRESELECTION_BUCKETS))
        )
    return limit_per_group(df, *by)


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    output_col: str = "row_no",
) -> DataFrame:
    """Add a 1-based row number within each group, without shuffling a group to a single task.

    Rows are range-partitioned and numbered within each partition. Only the per-partition counts
    of a group go to one task, to compute each partition's offset. Ties are broken by source
    partition id, so that even large runs of identical rows are split.
    """
    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*by, *order, "_origin")
        .withColumn("_range", spark_partition_id())
        .withColumn("_position", monotonically_increasing_id())
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*by).orderBy("_range")
    ) - col("_rows")
    offsets = (
        sorted_df.groupBy(*by, "_range")
        .agg(count("*").alias("_rows"), F.min("_position").alias("_start"))
        .select(
            *by, "_range", "_rows", (preceding_rows - col("_start") + 1).alias("_shift")
        )
    )
    return skew_join(
        sorted_df, measured(offsets), [*by, "_range"], key_rows="_rows"
    ).select(*df.columns, (col("_position") + col("_shift")).alias(output_col))
