"""Queries that turn worker results into summaries, HTML reports and stored verdicts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from textlens.functions.markup import render_review_html, summary_line
from textlens.operators import pages
from textlens.operators.answers import summarize_results
from textlens.operators.pages import SUMMARY_FIELDS
from textlens.operators.progress import expected_counts
from textlens.plans.collector import VerdictStore
from textlens.queries import sql
from textlens.queries.shared import InputTables
from textlens.scratch import materialize, new_output_path
from textlens.sources.report_files import (
    read_review_summary,
    write_html_reports,
    write_review_summary,
)
from textlens.streaming.answers import PublishingService
from textlens.streaming.replay import Feed, replay


def result_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one CSV summary per file, with each result's color, entity list and verdict."""
    summaries = materialize(
        summarize_results(InputTables(spark, data_dir).table("review_results"))
    )
    write_review_summary(
        summaries, output or new_output_path(spark, "summaries"), ["link", "result_id"]
    )
    csv_line = summary_line(*map(col, SUMMARY_FIELDS)).alias("summary_line")
    return summaries.select(
        "result_id", "file_id", "color", "entity_list", "is_sarcastic", csv_line
    )


RESULT_SUMMARIES_SQL = rf"""
SELECT result_id, file_id, color, entity_list, is_sarcastic, array_to_string([
    if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', field)
    FOR field IN [link, color, entity_list, sarcasm]
], ',') AS summary_line
FROM ({sql.SUMMARIES})
"""


def review_html_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each result as an escaped HTML block, colored by sentiment."""
    summaries = summarize_results(InputTables(spark, data_dir).table("review_results"))
    html_block = render_review_html(*map(col, SUMMARY_FIELDS))
    return summaries.select("result_id", "file_id", html_block.alias("html"))


HTML_BLOCKS_SQL = f"""
SELECT result_id, file_id, concat_ws(chr(10),
    '<div style="color: ' || color || ';">', '<h2>Link:</h2>',
    '<a href="' || safe[1] || '">' || safe[1] || '</a>', '<p>NamedEntities: ' || safe[2] || '</p>',
    '<p>Sarcasm: ' || sarcasm || '</p>', '</div>', '<br/>', ''
) AS html
FROM (
    SELECT *, [
        field.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
        FOR field IN [link, entity_list]
    ] AS safe
    FROM ({sql.SUMMARIES})
)
"""


def html_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read back each file's stored summary and write it as HTML, with 500 reviews per page."""
    output = output or new_output_path(spark, "pages")
    result_summaries(spark, data_dir, output)
    reports = materialize(
        pages.render_html_reports(read_review_summary(spark, output, id_type="bigint"))
    )
    write_html_reports(reports, output)
    return reports


HTML_REPORTS_SQL = f"""
SELECT file_id, page_no, count(*)::INT AS reviews, concat_ws(chr(10),
    '<!DOCTYPE html>', '<html>', '<head>', '<title>Text to HTML Conversion</title>', '<style>',
    '.black {{ color: black; }}', '.lightgreen {{ color: lightgreen; }}',
    '.darkgreen {{ color: darkgreen; }}', '.red {{ color: red; }}', '</style>', '</head>', '<body>',
    string_agg(html, '' ORDER BY row_no) || '</body>', '</html>'
) AS html
FROM (
    SELECT *, ((row_no + 499) // 500)::INT AS page_no
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY file_id ORDER BY link, color, entity_list, sarcasm)
                AS row_no
        FROM ({sql.SUMMARIES}) JOIN ({HTML_BLOCKS_SQL}) USING (result_id, file_id)
    )
)
GROUP BY file_id, page_no
"""


def stream_publish_finished_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay results as a stream, publish each file once complete, and return the notifications."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "publishing-service")
    feed = Feed.of_messages(inputs.table("review_results"))
    expected = expected_counts(inputs.table("review_tasks"))
    service = replay(
        partial(PublishingService, spark, feed.inbox, output, expected), feed
    )
    return service.notices().select(
        "file_id", "expected", "summary_rows", "sarcastic", "location"
    )


FINISHED_FILES_SQL = f"""
SELECT file_id, expected, count(*) AS summary_rows, count(*) FILTER (is_sarcastic) AS sarcastic
FROM (SELECT file_id, count(*) AS expected FROM review_tasks GROUP BY ALL)
JOIN ({sql.SUMMARIES}) USING (file_id)
GROUP BY ALL HAVING summary_rows >= expected
"""


def review_verdicts_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert results, in two batches split by ID, into a table of the latest verdict per link."""
    store = VerdictStore(spark, output or new_output_path(spark, "verdicts"))
    results = InputTables(spark, data_dir).table("review_results")
    min_id, max_id = (
        results.agg(F.min("result_id"), F.max("result_id")).fillna(0).first()
    )
    in_first_batch = col("result_id") <= (min_id + max_id) // 2
    store.load(results.filter(in_first_batch))
    store.load(results.filter(~in_first_batch))
    return store.read().drop("sent_at")


LATEST_VERDICTS_SQL = f"""
SELECT link, result_id, file_id, rating, sentiment, {sql.is_sarcastic_expr("sentiment")} AS is_sarcastic
FROM review_results WHERE link <> ''
QUALIFY row_number() OVER (PARTITION BY link ORDER BY sent_at DESC, result_id DESC) = 1
"""
