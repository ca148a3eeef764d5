"""Review job that generates a summary and an HTML report for each submitted file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
)
from pyspark.sql.types import StructType

from textlens.filesystem import Location
from textlens.models.annotator import Annotator
from textlens.operators.annotation import with_summary
from textlens.operators.intake import explode_reviews, review_counts, validate_reviews
from textlens.operators.pages import SUMMARY_FIELDS, render_html_reports
from textlens.operators.partitioning import repartition_for_parsing
from textlens.operators.sarcasm import sarcasm_aggregates
from textlens.scratch import materialize, scratch_scope
from textlens.sources.report_files import (
    summary_location,
    write_html_reports,
    write_quarantine,
    write_review_summary,
)
from textlens.sources.review_files import read_review_files
from textlens.sources.stored import empty_table

LEDGER_SCHEMA = (
    "file_id string, reviews bigint, sarcastic bigint, entity_mentions bigint, rejects bigint, "
    "location string, published_at timestamp"
)

_REVIEW_KEYS = ("line_id", "review_pos")


def run_review_job(
    spark: SparkSession,
    inputs: Sequence[str] | Mapping[str, str],
    output: str,
    annotator: Annotator,
) -> None:
    """Publish reports under ``output`` for the given JSON Lines files or folders.

    If ``inputs`` maps names to files, each file's outputs go to ``file_id=<name>`` partitions.
    """
    publish_reports(read_review_files(spark, inputs), output, annotator)


@scratch_scope()
def publish_reports(lines: DataFrame, output: str, annotator: Annotator) -> None:
    """Analyze whole files, given as ``file_id, raw_line`` rows, and write or overwrite their outputs.

    The ledger is written last, so an entry guarantees that the file's outputs are complete. It is
    append-only, so the cost does not grow with the number of previously published files.
    """
    lines_with_id = lines.withColumn("line_id", monotonically_increasing_id())
    exploded = materialize(
        explode_reviews(repartition_for_parsing(lines_with_id, "line_id"))
    )
    valid, rejects = validate_reviews(exploded)
    reviews = valid.select("file_id", *_REVIEW_KEYS, "link", "rating", "review_text")
    summaries = materialize(
        with_summary(annotator(reviews, _REVIEW_KEYS)).select(
            "file_id",
            *_REVIEW_KEYS,
            *SUMMARY_FIELDS,
            "is_sarcastic",
            size("entities").alias("names"),
        )
    )
    entries = materialize(_build_ledger_entries(exploded, summaries, output))
    files_without_rejects = files_without_reviews = None
    if Location(lines.sparkSession, f"{output}/quarantine").exists():
        files_without_rejects = entries.filter(col("rejects") == 0)
        files_without_reviews = entries.filter(col("reviews") == 0)

    write_quarantine(rejects, output, files_without_rejects)
    write_review_summary(
        summaries, output, ["link", *_REVIEW_KEYS], files_without_reviews
    )
    write_html_reports(
        materialize(render_html_reports(summaries)), output, files_without_reviews
    )
    timestamped = entries.withColumn("published_at", current_timestamp())
    timestamped.to(StructType.fromDDL(LEDGER_SCHEMA)).write.mode("append").parquet(
        f"{output}/ledger"
    )


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest ledger entry per published file, with its counts and summary location."""
    if not Location(spark, f"{output}/ledger").exists():
        return empty_table(spark, LEDGER_SCHEMA).drop("published_at")
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{output}/ledger")
    latest_entry = max_by(struct(ledger.drop("published_at").columns), "published_at")
    return ledger.groupBy("file_id").agg(latest_entry.alias("entry")).select("entry.*")


def _build_ledger_entries(
    exploded: DataFrame, summaries: DataFrame, output: str
) -> DataFrame:
    reject_counts = review_counts(exploded).select("file_id", "rejects")
    summary_stats = summaries.groupBy("file_id").agg(
        *sarcasm_aggregates(),
        F.sum("names").alias("entity_mentions"),
        summary_location(output, col("file_id")).alias("location"),
    )
    return reject_counts.join(summary_stats, "file_id", "left").fillna(0)
