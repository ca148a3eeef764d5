"""Filter, format and parse arrays of named entities (``struct<word, entity_type>``, text order)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
)

# The entity types included in reports.
ENTITY_TYPES = ("PERSON", "ORGANIZATION", "LOCATION")


def filter_entity_types(
    entities: Column, types: Sequence[str] = ENTITY_TYPES
) -> Column:
    """Filter entities to the given types, preserving order."""
    return F.filter(entities, lambda entity: entity["entity_type"].isin(*types))


def entity_tags(entities: Column) -> Column:
    """Serialize entities as ``<TAB>-word:TYPE`` tags for a queue message; empty if none."""

    def format_tag(entity: Column) -> Column:
        return concat(lit("\t-"), entity["word"], lit(":"), entity["entity_type"])

    return array_join(transform(entities, format_tag), "")


def parse_entity_tags(tags: Column) -> Column:
    """Parse ``entity_tags``, skipping malformed tags and unknown types. Words may contain ``:``."""

    def parse_tag(tag: Column) -> Column:
        entity_type = substring_index(tag, ":", -1)
        word = tag.substr(lit(2), length(tag) - length(entity_type) - 2)
        return struct(word.alias("word"), entity_type.alias("entity_type"))

    tag_pattern = lit(r"(?:\A|\t)(-[^\t]+:[^\t:]+)(?=\t|\z)")
    matches = regexp_extract_all(coalesce(tags, lit("")), tag_pattern, 1)
    return filter_entity_types(transform(matches, parse_tag))


def entity_list(entities: Column) -> Column:
    """Format the entity words without their types, e.g. ``[John, Paris]``."""
    return concat(lit("["), array_join(entities["word"], ", "), lit("]"))
