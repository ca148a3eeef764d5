"""Tests for writing and reading text output with one directory per key. All data is synthetic."""

from threading import Barrier
from unittest import mock

import pytest
from pyspark.sql.functions import col

from tests.support import read_output_lines, settings
from textlens.settings import ROWS_PER_KEY
from textlens.sources import line_folders
from textlens.sources.line_folders import write_line_folders
from textlens.sources.named_files import map_concurrently


def write(frame, output_dir, rows):
    lines_df = frame(rows, "key string, line string")
    write_line_folders(lines_df, col("line"), ["key"], ["line"], str(output_dir))


def test_tasks_write_one_file_per_partition_directory(spark, frame, tmp_path):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        write(
            frame,
            tmp_path,
            [(key, line) for key in ("a/b", "c", None, "") for line in "zéy"],
        )
        write(frame, tmp_path, [("c", "new"), ("c", None)])
    contents_by_path = {
        str(path.relative_to(tmp_path)): path.read_text()
        for path in tmp_path.glob("*/*")
    }
    assert contents_by_path == {
        "key=a%2Fb/part-00000.txt": "y\nz\né\n",
        "key=c/part-00000.txt": "\nnew\n",
        "key=__HIVE_DEFAULT_PARTITION__/part-00000.txt": "y\ny\nz\nz\né\né\n",
    }


def test_overwrite_leaves_no_stale_lines_when_partition_size_changes(
    spark, frame, tmp_path
):
    with settings(spark, {ROWS_PER_KEY.key: "3"}):
        for lines in ("ab", "cdefgh", "i"):
            write(frame, tmp_path, [("k", line) for line in lines])
            assert read_output_lines(tmp_path) == list(lines)


def test_falls_back_to_spark_writer_when_arrow_cannot_access_filesystem(
    frame, tmp_path
):
    assert not line_folders.arrow_reaches("unknown://host/folder")
    with mock.patch.object(line_folders, "arrow_reaches", return_value=False):
        write(frame, tmp_path, [("k", "b"), ("k", "a")])
    assert read_output_lines(tmp_path / "key=k") == ["a", "b"]


def test_map_concurrently_overlaps_calls_and_propagates_errors():
    barrier = Barrier(4, timeout=10)

    def divide(divisor):
        barrier.wait()
        return 840 // divisor

    assert map_concurrently(divide, zip(range(1, 21))) == [
        840 // n for n in range(1, 21)
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(divide, zip([3, 2, 1, 0]))


def test_directory_listing_uses_default_parallelism(spark, frame, tmp_path):
    with mock.patch.object(
        line_folders, "measured", wraps=line_folders.measured
    ) as measured_spy:
        write(frame, tmp_path, [(str(key), "line") for key in range(100)])
    (sizes_df,) = measured_spy.call_args_list[0].args
    assert sizes_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert read_output_lines(tmp_path) == ["line"] * 100
