"""Parse JSON Lines input, one product per line, into individual validated reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    lit,
    posexplode_outer,
    schema_of_variant,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from textlens.functions.text import is_non_blank

# Read fields as variants: a string column would coerce the number 7 to the link "7".
PRODUCT_SCHEMA = "struct<title: variant, reviews: variant>"
REVIEW_SCHEMA = "struct<link: variant, rating: variant, text: variant>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PLAIN_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?"


def explode_reviews(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` and explode its ``reviews``, keeping one row for lines with no reviews.

    Output rows have ``product, review_pos, link, rating, review_text``. For invalid lines or
    reviews, ``reason`` and ``offending_text`` are also set. Other input columns pass through.
    """
    passthrough_cols = lines.drop("raw_line").columns
    line_reject_reason = when(col("parsed").isNull(), "malformed_json").when(
        col("elements").isNull(), "missing_reviews"
    )
    exploded = (
        lines.withColumn("wrapped", _parse_wrapped(col("raw_line")))
        .withColumn("parsed", _extract_single_object(col("wrapped"), col("raw_line")))
        .withColumn("elements", col("parsed.reviews").try_cast("array<variant>"))
        .select(
            *passthrough_cols,
            _json_string(col("parsed.title")).alias("product"),
            line_reject_reason.alias("line_reason"),
            when(line_reject_reason.isNotNull(), col("raw_line")).alias("bad_line"),
            "elements",
        )
        .select("*", posexplode_outer("elements").alias("review_pos", "element"))
    )
    parsed_reviews = exploded.withColumn(
        "fields", col("element").try_cast(REVIEW_SCHEMA)
    ).withColumns(
        {
            "link": _json_string(col("fields.link")),
            "rating": _parse_rating(col("fields.rating").try_cast("string")),
            "review_text": _json_string(col("fields.text")),
        }
    )
    has_missing_field = (
        col("link").isNull() | col("rating").isNull() | col("review_text").isNull()
    )
    reject_reason = (
        when(col("review_pos").isNull(), col("line_reason"))
        .when(has_missing_field, "missing_field")
        .when(~is_non_blank(col("review_text")), "blank_text")
    )
    source_text = coalesce("bad_line", to_json("element"))
    offending_text = when(col("reason").isNotNull(), source_text)
    return parsed_reviews.withColumn("reason", reject_reason).select(
        *passthrough_cols,
        *("product", "review_pos", "link", "rating", "review_text", "reason"),
        offending_text.alias("offending_text"),
    )


def validate_reviews(exploded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``explode_reviews`` into valid reviews and rejected records."""
    valid = exploded.filter(_is_valid()).drop("reason", "offending_text")
    rejects = exploded.filter(col("reason").isNotNull())
    return valid, rejects.drop("product", "link", "rating", "review_text")


def review_counts(exploded: DataFrame) -> DataFrame:
    """Count lines (``line_count``), valid reviews (``expected``) and ``rejects`` per file."""
    return exploded.groupBy("file_id").agg(
        count_if(coalesce("review_pos", lit(0)) == 0).alias("line_count"),
        count_if(_is_valid()).alias("expected"),
        count("reason").alias("rejects"),
    )


def with_total_row(counts: DataFrame) -> DataFrame:
    """Append a grand total row with a null ``file_id`` and the sum of each remaining column."""
    totals = counts.agg(
        *(F.sum(name).alias(name) for name in counts.drop("file_id").columns)
    )
    return counts.unionByName(totals.fillna(0), allowMissingColumns=True)


def _is_valid() -> Column:
    return col("review_pos").isNotNull() & col("reason").isNull()


def _parse_wrapped(line: Column) -> Column:
    """Parse the line inside a JSON array, followed by a sentinel containing the line's hash.

    Without the wrapper, the parser would stop after one value and ignore trailing content. It also
    continues after field-level errors, which are only reported in the ``corrupt`` column.
    """
    sentinel = concat(lit('{"title":'), _end_sentinel(line), lit("}"))
    wrapped = concat(lit('{"values":['), line, lit(","), sentinel, lit("]}"))
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"}
    return from_json(
        wrapped, f"values array<{PRODUCT_SCHEMA}>, corrupt string", options
    )


def _extract_single_object(wrapped: Column, line: Column) -> Column:
    """Return the parsed product if the line is exactly one valid JSON object, otherwise null."""
    sentinel_matches = get(wrapped["values"], 1)["title"].try_cast(
        "string"
    ) == _end_sentinel(line)
    return when(
        sentinel_matches & wrapped["corrupt"].isNull(), get(wrapped["values"], 0)
    )


def _end_sentinel(line: Column) -> Column:
    return xxhash64(line).cast("string")


def _json_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def _parse_rating(raw_rating: Column) -> Column:
    """Parse a JSON number, truncating toward zero. Return null if invalid or on 32-bit overflow."""
    return when(
        raw_rating.rlike(rf"\A{_PLAIN_NUMBER_PATTERN}\z"),
        substring_index(raw_rating, ".", 1).try_cast("int"),
    ).when(
        raw_rating.rlike(rf"\A{_PLAIN_NUMBER_PATTERN}[eE][+-]?[0-9]+\z"),
        raw_rating.try_cast("double").try_cast("int"),
    )
