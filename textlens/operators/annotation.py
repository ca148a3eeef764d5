"""Lexicon-based sentiment scoring and gazetteer-based entity extraction.

Reviews must have ``review_text`` and be uniquely identified by the ``key`` columns. The lexicon
(``word, weight``) and gazetteer (``word, entity_type``) must have one row per word. Small word
lists use an in-row lookup that needs no shuffle. For larger lists, reviews are materialized with
only their candidate tokens, which are then joined to the list.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    get,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from textlens.functions.entities import ENTITY_TYPES, entity_list
from textlens.functions.sentiment import (
    NEGATIONS,
    is_sarcastic,
    sarcasm_label,
    sentiment_color,
    sentiment_label,
)
from textlens.functions.text import first_sentence, lower_tokens, tokens
from textlens.operators.joins import skew_join
from textlens.operators.text import filter_non_blank_reviews, sentence_windows
from textlens.operators.word_lists import build_bitmap_filter, build_hash_lookup
from textlens.scratch import materialize

TASK_KEY = ("task_id",)


def annotate(
    reviews: DataFrame,
    lexicon: DataFrame | None = None,
    gazetteer: DataFrame | None = None,
    key: Sequence[str] = TASK_KEY,
) -> DataFrame:
    """Replace the text of each non-blank review with annotations, scanning the text once.

    A lexicon adds ``score`` and ``sentiment`` from the first sentence only. A gazetteer adds
    ``entities`` from the full text, preserving order and duplicates. Other columns pass through.
    """
    text = col("review_text")
    lookup_specs = {}
    annotations = {}
    if lexicon is not None:
        weights = lexicon.select("word", col("weight").alias("value"))
        lookup_specs["_opinions"] = _LookupSpec(
            weights, lower_tokens(first_sentence(text))
        )
        score = aggregate("_opinions", lit(0).cast("bigint"), _accumulate_sentiment)
        annotations |= {"score": score, "sentiment": sentiment_label(col("score"))}
    if gazetteer is not None:
        entity_types = lit(list(ENTITY_TYPES))
        type_index = array_position(entity_types, col("entity_type"))
        entity_lookup = gazetteer.select("word", type_index.alias("value"))
        lookup_specs["_names"] = _LookupSpec(
            entity_lookup.filter(col("value") > 0), tokens(text)
        )
        annotations["entities"] = transform(
            "_names",
            lambda hit: struct(
                hit["pos"].alias("pos"),
                hit["word"].alias("word"),
                element_at(entity_types, hit["value"].cast("int")).alias("entity_type"),
            ),
        )
    annotated = _with_lookup_matches(
        filter_non_blank_reviews(reviews), lookup_specs, key
    )
    for name, expr in annotations.items():
        annotated = annotated.withColumn(name, expr)
    return annotated.select(*reviews.drop("review_text").columns, *annotations)


def score_sentiment(
    reviews: DataFrame, lexicon: DataFrame, key: Sequence[str] = TASK_KEY
) -> DataFrame:
    """Run ``annotate`` with sentiment scoring only."""
    return annotate(reviews, lexicon=lexicon, key=key)


def extract_entities(
    reviews: DataFrame, gazetteer: DataFrame, key: Sequence[str] = TASK_KEY
) -> DataFrame:
    """Run ``annotate`` with entity extraction only."""
    return annotate(reviews, gazetteer=gazetteer, key=key)


def with_verdict(reviews: DataFrame) -> DataFrame:
    """Add ``color``, ``is_sarcastic`` and the ``sarcasm`` label based on rating and sentiment."""
    sarcasm_flag = is_sarcastic(col("rating"), col("sentiment"))
    color = sentiment_color(col("sentiment"))
    verdict_cols = {
        "color": color,
        "is_sarcastic": sarcasm_flag,
        "sarcasm": sarcasm_label(sarcasm_flag),
    }
    return reviews.withColumns(verdict_cols)


def with_summary(annotated: DataFrame) -> DataFrame:
    """Add the summary columns: those from ``with_verdict``, plus ``entity_list``."""
    return with_verdict(annotated).withColumn(
        "entity_list", entity_list(col("entities"))
    )


def analyze_reviews(
    reviews: DataFrame,
    lexicon: DataFrame,
    gazetteer: DataFrame,
    key: Sequence[str] = TASK_KEY,
) -> DataFrame:
    """Annotate non-blank reviews and add the summary columns. Requires a ``rating`` column."""
    return with_summary(annotate(reviews, lexicon, gazetteer, key))


def tag_entities(
    words: DataFrame, gazetteer: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each ``word`` to its ``entity_type``, for persons, organizations and locations only."""
    entity_lookup = gazetteer.filter(col("entity_type").isin(*ENTITY_TYPES)).select(
        "word", "entity_type"
    )
    return skew_join(words, entity_lookup, ["word"], how)


def extract_entity_tokens(
    reviews: DataFrame, gazetteer: DataFrame, key: Sequence[str] = TASK_KEY
) -> DataFrame:
    """Return one row per entity mention, with ``key`` and ``entity_pos, word, entity_type``."""
    annotated = extract_entities(reviews.select(*key, "review_text"), gazetteer, key)
    # posexplode_outer stops the optimizer from inferring a filter that would repeat the extraction.
    entities = annotated.select(
        *key, posexplode_outer("entities").alias("entity_pos", "entity")
    )
    mentions = entities.filter(col("entity_pos").isNotNull())
    return mentions.select(*key, "entity_pos", "entity.word", "entity.entity_type")


def extract_opinion_words(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per lexicon match in any sentence, with ``sent_pos`` and signed ``weight``."""
    terms = sentence_windows(reviews).withColumnsRenamed(
        {"w2": "term", "w1": "previous"}
    )
    weights = lexicon.select(col("word").alias("term"), col("weight").cast("bigint"))
    matched = skew_join(terms.drop("w0"), weights, ["term"])
    return matched.withColumn("weight", _negation_sign(col("previous")) * col("weight"))


def _negation_sign(previous: Column) -> Column:
    return when(previous.isin(*NEGATIONS), -1).otherwise(1)


def _accumulate_sentiment(total: Column, hit: Column) -> Column:
    return total + _negation_sign(hit["previous"]) * hit["value"]


class _LookupSpec(NamedTuple):
    """A ``word, value`` lookup table and the review tokens to match against it."""

    words: DataFrame
    tokens: Column

    def hits(self, lookup: Callable[[Column], Column]) -> Column:
        """Return ``pos, word, previous, value`` for each token with a non-null lookup value."""

        def match_tokens(words: Column) -> Column:
            positions = transform(
                words, lambda word, pos: when(lookup(word).isNotNull(), pos)
            )
            return transform(
                array_compact(positions),
                lambda pos: struct(
                    pos.alias("pos"),
                    words[pos].alias("word"),
                    get(words, pos - 1).alias("previous"),
                    lookup(words[pos]).alias("value"),
                ),
            )

        # Bind the tokens to a lambda argument so they are evaluated once rather than on every use.
        return transform(array(self.tokens), match_tokens)[0]

    def candidates(self) -> Column:
        might_contain = build_bitmap_filter(self.words)
        return self.hits(lambda token: when(might_contain(token), 0))


def _with_lookup_matches(
    reviews: DataFrame, lookup_specs: dict[str, _LookupSpec], key: Sequence[str]
) -> DataFrame:
    """Replace ``review_text`` with one array of matches per lookup, in text order."""
    lookups = {
        name: build_hash_lookup(spec.words) for name, spec in lookup_specs.items()
    }
    match_cols = {
        name: spec.hits(lookups[name]) if lookups[name] else spec.candidates()
        for name, spec in lookup_specs.items()
    }
    reviews = reviews.withColumns(match_cols).drop("review_text")
    if all(lookups.values()):
        return reviews
    reviews = materialized = materialize(reviews)
    for name in (name for name, lookup in lookups.items() if not lookup):
        candidates = materialized.select(*key, inline(name)).drop("value")
        hits = sort_array(collect_list(struct("pos", "word", "previous", "value")))
        matched = skew_join(candidates, lookup_specs[name].words.dropna(), ["word"])
        joined = reviews.drop(name).join(
            matched.groupBy(*key).agg(hits.alias(name)), [*key], "left"
        )
        reviews = joined.withColumn(name, coalesce(name, array()))
    return reviews
