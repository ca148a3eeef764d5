"""Direct file I/O on executors, for file names or contents that Spark's writers cannot produce.

The target directory must be on a file system accessible to both Arrow and Spark.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from posixpath import dirname
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit

from textlens.executors import resolve_arrow_path, ship_library
from textlens.filesystem import Location, partition_name

_MAX_CONCURRENT_CALLS = 8


def map_concurrently(func: Callable, call_args: Iterable[Sequence]) -> list:
    """Call ``func(*args)`` for each item with bounded concurrency and return the results in order.

    Small-file I/O is dominated by storage latency. Only in-flight calls keep arguments in memory.
    """
    results, futures = [], deque()
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        for args in call_args:
            if len(futures) == _MAX_CONCURRENT_CALLS:
                results.append(futures.popleft().result())
            futures.append(pool.submit(func, *args))
        return results + [future.result() for future in futures]


def for_each_partition(df: DataFrame, base_dir: str, func: Callable[..., None]) -> None:
    """Call ``func(fs, root, arrow_batches)`` in every task. Task retries repeat the call."""
    ship_library(df.sparkSession)
    qualified_path = Location(df.sparkSession, base_dir).qualified()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(*resolve_arrow_path(qualified_path), batches)
        yield from ()

    df.mapInArrow(process_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()


def for_each_row(df: DataFrame, base_dir: str, func: Callable[..., None]) -> None:
    """Call ``func(fs, root, *row)`` for every row. Task retries repeat the calls."""

    def process_rows(
        files: FileSystem, root: str, batches: Iterator[pa.RecordBatch]
    ) -> None:
        rows = (row for batch in batches for row in zip(*batch.columns))
        map_concurrently(
            func, ((files, root, *(value.as_py() for value in row)) for row in rows)
        )

    for_each_partition(df, base_dir, process_rows)


@contextmanager
def whole_file(files: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it into place, so readers never see a partial file."""
    files.create_dir(dirname(path))
    temp_path = f"{dirname(path)}/_{uuid4().hex}"
    with files.open_output_stream(temp_path) as sink:
        yield sink
    files.move(temp_path, path)


def write_text_file(files: FileSystem, path: str, content: str) -> None:
    """Atomically write a UTF-8 text file using ``whole_file``."""
    with whole_file(files, path) as sink:
        sink.write(content.encode())


def folder_text(column: str) -> Column:
    """Cast a partition column to a string for its directory name, treating null as empty."""
    return coalesce(col(column).cast("string"), lit(""))


def partition_path(root: str, key_cols: Sequence[str], values: Sequence[str]) -> str:
    """Build a partition directory path from the ``folder_text`` value of each column."""
    return "/".join([root, *map(partition_name, key_cols, values)])


def list_partition_entries(
    df: DataFrame, base_dir: str, key_cols: Sequence[str]
) -> Column:
    """Return a column listing the entries of each row's partition directory under ``base_dir``."""
    location = Location(df.sparkSession, base_dir)
    if not location.exists():
        return array().cast("array<string>")
    ship_library(df.sparkSession)
    qualified_path = location.qualified()

    @arrow_udf("array<string>")
    def list_entries(keys: pa.Array) -> pa.Array:
        files, root = resolve_arrow_path(qualified_path)

        def list_directory(*values: str) -> list[str]:
            selector = FileSelector(
                partition_path(root, key_cols, values), allow_not_found=True
            )
            return [entry.base_name for entry in files.get_file_info(selector)]

        return pa.array(
            map_concurrently(list_directory, keys.to_pylist()), pa.list_(pa.string())
        )

    # Mark the UDF nondeterministic so the optimizer cannot run it per row before an aggregation.
    return list_entries.asNondeterministic()(array(*map(folder_text, key_cols)))


class PartitionPlaceholder:
    """A sentinel line that forces Spark to overwrite a partition that has no other rows.

    The line is random, so files containing it belong to this run and are safe to delete.
    """

    def __init__(self):
        self.line = uuid4().hex

    def remove_from(self, files: FileSystem, directory: str) -> None:
        content = f"{self.line}\n".encode()
        listing = {
            info.base_name: info
            for info in files.get_file_info(FileSelector(directory))
        }
        for name, info in listing.items():
            if info.size != len(content):
                continue
            with files.open_input_stream(info.path) as source:
                is_placeholder = source.read() == content
            if is_placeholder:
                for file_name in listing.keys() & {name, f".{name}.crc"}:
                    files.delete_file(listing[file_name].path)
