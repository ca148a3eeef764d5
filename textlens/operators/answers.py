"""Process worker results: one message per analysed review, possibly delivered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, size

from textlens.functions.entities import parse_entity_tags
from textlens.functions.markup import null_to_empty
from textlens.operators.annotation import with_summary


def deduplicate_results(results: DataFrame, *columns: str) -> DataFrame:
    """Return ``result_id`` and ``columns`` once per result. Redeliveries are exact duplicates."""
    return results.select("result_id", *columns).distinct()


def explode_result_entities(results: DataFrame, *columns: str) -> DataFrame:
    """Return one ``entity_pos, word, entity_type`` row per mention in each deduplicated result."""
    entities = posexplode(parse_entity_tags(col("entity_tags"))).alias(
        "entity_pos", "entity"
    )
    return (
        deduplicate_results(
            results.filter(col("entity_tags") != ""), *columns, "entity_tags"
        )
        .select("result_id", entities, *columns)
        .select("result_id", "entity_pos", *columns, "entity.*")
    )


def summarize_results(results: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one summary row per result, with its entity count in ``names``.

    Null links become empty strings.
    """
    required_cols = ("file_id", "link", "rating", "sentiment", "entity_tags")
    deduplicated = deduplicate_results(results, *required_cols, *extra_cols)
    entities = parse_entity_tags(col("entity_tags"))
    derived_cols = {"link": null_to_empty(col("link")), "entities": entities}
    return with_summary(deduplicated.withColumns(derived_cols)).select(
        *(
            "result_id",
            "file_id",
            "link",
            "color",
            "entity_list",
            "is_sarcastic",
            "sarcasm",
        ),
        size("entities").alias("names"),
        *extra_cols,
    )
