"""Published outputs for each submitted file: its summary, HTML pages and rejected records.

Outputs are partitioned as ``file_id=<id>``. A write overwrites only the partitions present in its
input. ``ids_to_clear`` lists additional files whose partitions should be cleared.
"""

from collections.abc import Sequence
from posixpath import splitext

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    size,
    struct,
    to_json,
)

from textlens.filesystem import Location, listing_in_bulk, partition_folder
from textlens.functions.markup import null_to_empty, summary_line
from textlens.operators.joins import measured, get_table_size
from textlens.operators.pages import SUMMARY_FIELDS
from textlens.operators.partitioning import writer_count
from textlens.sources.line_folders import write_line_folders
from textlens.sources.named_files import (
    PartitionPlaceholder,
    for_each_row,
    list_partition_entries,
    write_text_file,
)
from textlens.sources.stored import part_replacing_writer

_PAGE_NAME = "page-%06d.html"


def summary_location(output_dir: str, file_id: Column) -> Column:
    """Return the path of a file's summary directory."""
    return concat(lit(f"{output_dir}/summaries/file_id="), file_id)


def write_review_summary(
    summaries: DataFrame,
    output_dir: str,
    order: Sequence[str],
    ids_to_clear: DataFrame | None = None,
) -> None:
    """Write materialized ``summaries`` as four-field CSV per file, sorted by ``order``."""
    line = summary_line(*map(col, SUMMARY_FIELDS), for_file=True)
    _write_lines(summaries, line, order, f"{output_dir}/summaries", ids_to_clear)


def read_review_summary(
    spark: SparkSession, output_dir: str, id_type: str = "string"
) -> DataFrame:
    """Read all summaries as ``file_id`` and four fields, skipping lines with missing fields.

    Fields may contain line breaks, so the files are not splittable. Large summaries are stored as
    multiple files instead.
    """
    fields = ", ".join(f"{name} string" for name in SUMMARY_FIELDS)
    with listing_in_bulk(spark):
        df = spark.read.schema(f"{fields}, file_id {id_type}").csv(
            f"{output_dir}/summaries", escape='"', multiLine=True, lineSep="\n"
        )
    valid_df = df.filter(col(SUMMARY_FIELDS[-1]).isNotNull())
    return valid_df.select(
        "file_id", *(null_to_empty(col(f)).alias(f) for f in SUMMARY_FIELDS)
    )


def write_html_reports(
    pages: DataFrame, output_dir: str, ids_to_clear: DataFrame | None = None
) -> None:
    """Write materialized ``render_html_reports`` pages, byte for byte, as ``page-<number>.html``."""
    path = f"{output_dir}/html"

    def write_page(
        fs: FileSystem, root: str, file_id: object, page_no: int, html: str
    ) -> None:
        partition_dir = partition_folder(root, "file_id", file_id)
        write_text_file(fs, f"{partition_dir}/{_PAGE_NAME % page_no}", html)

    # Pages overwrite files of the same name, so only partitions with extra files need clearing.
    page_names = collect_list(format_string(_PAGE_NAME, "page_no")).alias("names")
    extra_files = array_except(
        list_partition_entries(pages, path, ["file_id"]), "names"
    )
    _clear_partitions(
        pages.groupBy("file_id").agg(page_names).filter(size(extra_files) > 0), path
    )
    Location(pages.sparkSession, path).make_folder()
    for_each_row(pages.select("file_id", "page_no", "html"), path, write_page)
    _clear_partitions(ids_to_clear, path)


def write_named_reports(pages: DataFrame, output_dir: str) -> None:
    """Write pages unmodified to their ``report_path``, relative to ``output_dir``.

    The first page uses that exact path. Later pages go in the same directory, named
    ``<stem>.page-<number>.<extension>``.
    """

    def write_page(
        fs: FileSystem, root: str, report_path: str, page_no: int, html: str
    ) -> None:
        if not {"", ".."}.isdisjoint(report_path.split("/")):
            raise ValueError(f"{report_path!r} is no path within the output folder")
        stem, extension = splitext(report_path)
        page_path = (
            report_path if page_no == 1 else f"{stem}.page-{page_no:06d}{extension}"
        )
        write_text_file(fs, f"{root}/{page_path}", html)

    for_each_row(pages.select("report_path", "page_no", "html"), output_dir, write_page)


def write_quarantine(
    rejects: DataFrame, output_dir: str, ids_to_clear: DataFrame | None = None
) -> None:
    """Write each file's rejected records as JSON Lines of ``review_pos, reason, offending_text``."""
    line = to_json(struct("review_pos", "reason", "offending_text"))
    _write_lines(
        rejects,
        line,
        ["line_id", "review_pos"],
        f"{output_dir}/quarantine",
        ids_to_clear,
    )


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rejected records of all files, including the ``file_id`` column."""
    schema = "review_pos int, reason string, offending_text string, file_id string"
    with listing_in_bulk(spark):
        return spark.read.schema(schema).json(f"{output_dir}/quarantine")


def _write_lines(
    df: DataFrame,
    line: Column,
    order: Sequence[str],
    path: str,
    ids_to_clear: DataFrame | None,
) -> None:
    write_line_folders(df, line, ["file_id"], order, path)
    _clear_partitions(ids_to_clear, path)


def _clear_partitions(ids_to_clear: DataFrame | None, path: str) -> None:
    """Remove the output of previous runs from the given ``file_id`` partitions."""
    if ids_to_clear is None or not Location(ids_to_clear.sparkSession, path).exists():
        return
    has_files = size(list_partition_entries(ids_to_clear, path, ["file_id"])) > 0
    stale_ids = measured(ids_to_clear.select("file_id").filter(has_files))
    if not get_table_size(stale_ids).rows:
        return
    placeholder = PartitionPlaceholder()

    def remove_placeholder(fs: FileSystem, root: str, file_id: object) -> None:
        placeholder.remove_from(fs, partition_folder(root, "file_id", file_id))

    partitioned_df = stale_ids.repartition(writer_count(stale_ids), "file_id")
    placeholder_df = partitioned_df.select("file_id", lit(placeholder.line))
    part_replacing_writer(placeholder_df).partitionBy("file_id").text(path)
    for_each_row(partitioned_df, path, remove_placeholder)
