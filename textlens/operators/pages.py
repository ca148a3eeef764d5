"""Render summary rows as paginated HTML reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, collect_list, count, sort_array, struct

from textlens.functions.markup import render_html_page, render_review_html
from textlens.operators.ranking import with_row_number

# Summary fields, in output and sort order.
SUMMARY_FIELDS = ("link", "color", "entity_list", "sarcasm")

PAGE_SIZE = 500


def render_html_reports(summaries: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Sort and paginate each file's rows, returning ``file_id, page_no, reviews, html``."""
    page_keys = ["file_id", "page_no"]
    selected_df = summaries.select("file_id", *SUMMARY_FIELDS)
    numbered_df = with_row_number(selected_df, ["file_id"], SUMMARY_FIELDS)
    html_block = render_review_html(*map(col, SUMMARY_FIELDS)).alias("block")
    sorted_blocks = sort_array(collect_list(struct("row_no", html_block)))["block"]
    return (
        numbered_df.withColumn("page_no", ceil(col("row_no") / page_size).cast("int"))
        .groupBy(*page_keys)
        .agg(
            count("*").cast("int").alias("reviews"),
            render_html_page(sorted_blocks).alias("html"),
        )
    )
