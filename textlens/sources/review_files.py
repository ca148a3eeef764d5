"""Submitted review files: JSON Lines, one product with its reviews per line.

Every line is tagged with a ``file_id``. Files in a ``file_id=<id>`` directory use that id. Other
ids are derived from the file name and a hash of its path, so same-named files do not collide.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    when,
    xxhash64,
)

from textlens.filesystem import Location, listing_in_bulk
from textlens.sources.line_folders import write_line_folders
from textlens.sources.queues import file_stream_options

_ID = "[A-Za-z0-9_.-]+"
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_review_files(
    spark: SparkSession, paths: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Read ``file_id, raw_line`` rows from the given files and, recursively, directories.

    Pass a mapping from id to path to assign file ids explicitly.
    """
    if not isinstance(paths, Mapping):
        with listing_in_bulk(spark):
            df = spark.read.options(**_TEXT_OPTIONS).text(list(dict.fromkeys(paths)))
        return _with_file_id(df)
    file_dfs = []
    for file_id, path in paths.items():
        if not re.fullmatch(_ID, file_id):
            raise ValueError(f"a file id must match {_ID}, which {file_id!r} does not")
        file_dfs.append(
            read_review_files(spark, [path]).withColumn("file_id", lit(file_id))
        )
    return reduce(DataFrame.union, file_dfs)


def stream_review_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream ``file_id, raw_line`` rows from files moved atomically anywhere under ``input_dir``.

    The ``folder`` column holds the file's ``file_id=<id>`` directory, or null if it has none.
    """
    df = spark.readStream.options(**_TEXT_OPTIONS, **file_stream_options(spark)).text(
        input_dir
    )
    partition_dir = regexp_extract(
        "_metadata.file_path", rf"\A(.*/file_id={_ID})/[^/]+\z", 1
    )
    return _with_file_id(df, nullif(partition_dir, lit("")).alias("folder"))


def complete_partial_files(batch: DataFrame) -> DataFrame:
    """Re-read in full each ``file_id=<id>`` directory in a ``stream_review_files`` micro-batch.

    A micro-batch may contain only some of a submission's part files.
    """
    dir_rows = batch.select("folder").dropna().distinct().collect()
    dirs = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for (path,) in dir_rows]
    standalone = batch.filter(col("folder").isNull()).drop("folder")
    return (
        standalone.union(read_review_files(batch.sparkSession, dirs))
        if dirs
        else standalone
    )


def write_review_files(
    lines: DataFrame, output_dir: str, parent_cols: Sequence[str] = ()
) -> None:
    """Export ``lines`` as one JSON Lines file per ``file_id``, sorted by ``line_id``.

    Files too large for one task are split into part files within their partition directory.
    ``parent_cols`` adds partition levels above ``file_id``. ``output_dir`` must not exist yet.
    """
    if Location(lines.sparkSession, output_dir).exists():
        raise FileExistsError(output_dir)
    # Keep each record intact without changing its JSON meaning: replace line feeds with carriage
    # returns, and add a space before a leading U+FEFF so it is not read as a byte-order mark.
    single_line = replace(col("raw_line"), lit("\n"), lit("\r"))
    line = concat(
        when(col("raw_line").startswith("\ufeff"), " ").otherwise(""), single_line
    )
    write_line_folders(lines, line, [*parent_cols, "file_id"], ["line_id"], output_dir)


def _with_file_id(df: DataFrame, *extra_cols: Column) -> DataFrame:
    path = col("_metadata.file_path")
    explicit_id = regexp_extract(path, rf"/file_id=({_ID})/[^/]+\z", 1)
    safe_name = regexp_replace(col("_metadata.file_name"), r"%[0-9A-F]{2}|[^\w.-]", "_")
    derived_id = concat_ws("-", left(safe_name, lit(100)), lower(F.hex(xxhash64(path))))
    file_id = when(explicit_id != "", explicit_id).otherwise(derived_id)
    return df.select(
        file_id.alias("file_id"), col("value").alias("raw_line"), *extra_cols
    )
