"""Text output partitioned by high-cardinality keys.

Spark's writer stages every partition directory and commits them sequentially on the driver, which
dominates the cost for small partitions. Here each task writes a single file per partition directly.
Partitions that need multiple files or contain unexpected files fall back to Spark's writer.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, col, count, lit, size

from textlens.executors import arrow_reaches
from textlens.filesystem import Location
from textlens.operators.joins import measured, get_table_size, skew_join
from textlens.operators.partitioning import repartition_for_write, task_count
from textlens.settings import ROWS_PER_KEY
from textlens.sources.named_files import (
    partition_path,
    folder_text,
    for_each_partition,
    list_partition_entries,
    map_concurrently,
    whole_file,
)
from textlens.sources.stored import part_replacing_writer

_FILE_NAME = "part-00000.txt"


def write_line_folders(
    rows: DataFrame,
    line: Column,
    key_cols: Sequence[str],
    order: Sequence[str],
    path: str,
) -> None:
    """Write materialized ``rows`` as text, partitioned by ``key_cols`` and sorted by ``order``.

    Only the partitions present in ``rows`` are overwritten.
    """
    spark = rows.sparkSession
    root = Location(spark, path)
    rows = rows.withColumns({name: folder_text(name) for name in key_cols})
    write_directly = lit(False)
    if arrow_reaches(root.qualified()):
        extra_files = array_remove(
            list_partition_entries(rows, path, key_cols), _FILE_NAME
        )
        write_directly = (col("count") <= ROWS_PER_KEY.of(spark)) & (
            size(extra_files) == 0
        )
    parallelism = spark.sparkContext.defaultParallelism
    key_counts = rows.groupBy(*key_cols).count()
    if root.exists():
        # The counts table is so small that Spark would otherwise list all directories in one task.
        key_counts = key_counts.repartition(parallelism)
    key_counts = measured(key_counts.withColumn("is_simple", write_directly))
    num_direct, num_lines = (
        key_counts.filter("is_simple").agg(count("*"), F.sum("count")).first()
    )
    root.make_folder()

    if num_direct < get_table_size(key_counts).rows:
        fallback_keys = measured(key_counts.filter(~col("is_simple")).select(*key_cols))
        sorted_df = repartition_for_write(
            skew_join(rows, fallback_keys, key_cols, "semi"), key_cols, order
        )
        part_replacing_writer(sorted_df.select(*key_cols, line)).partitionBy(
            *key_cols
        ).text(path)
        rows = skew_join(rows, fallback_keys, key_cols, "anti")

    def write_batches(
        fs: FileSystem, base_dir: str, batches: Iterator[pa.RecordBatch]
    ) -> None:
        def write_file(key: list[str], chunks: list[bytes]) -> None:
            with whole_file(
                fs, f"{partition_path(base_dir, key_cols, key)}/{_FILE_NAME}"
            ) as sink:
                sink.writelines(chunks)

        groups = groupby(_iter_folder_chunks(batches), itemgetter(0))
        map_concurrently(
            write_file, ((key, [text for _, text in group]) for key, group in groups)
        )

    if num_direct:
        partitioned_df = rows.repartition(
            max(parallelism, task_count(rows, num_lines)), *key_cols
        )
        content = coalesce(line, lit("")).cast("binary")
        sorted_df = partitioned_df.sortWithinPartitions(*key_cols, *order)
        for_each_partition(
            sorted_df.select(*key_cols, content.alias("line")), path, write_batches
        )


def _iter_folder_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[str], bytes]]:
    """Yield the partition key and text for each group of consecutive same-key rows in a batch."""
    for batch in filter(len, batches):
        *keys, lines = batch.columns
        changes = [
            pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        boundaries = [0, *np.flatnonzero(np.any(changes, axis=0)) + 1, len(batch)]
        lines = lines.to_numpy(zero_copy_only=False)
        for start, end in zip(boundaries, boundaries[1:]):
            yield [key[start].as_py() for key in keys], b"\n".join(
                lines[start:end]
            ) + b"\n"
