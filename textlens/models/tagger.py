"""Named entity tagger that uses word shape and context features instead of a gazetteer."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)

from textlens.functions.entities import ENTITY_TYPES
from textlens.functions.text import SENTENCE_BOUNDARY_PATTERN, tokens
from textlens.models.classifier import TermClassifier
from textlens.operators.annotation import TASK_KEY
from textlens.operators.text import filter_non_blank_reviews

NO_ENTITY = "O"

# Match sentence boundaries, except after an initial or a title such as "Dr.", which signals a name.
_CONTEXT_BOUNDARY_PATTERN = r"(?<!\b\p{Lu}\p{Ll}?\.)" + SENTENCE_BOUNDARY_PATTERN

# Suffix features are combined with letter case so they also identify sentence-initial names.
_TERMS_SQL = """
SELECT * EXCEPT (shape), array(
    'word:' || lower(word),
    shape,
    shape || lower(right(word, 2)),
    shape || lower(right(word, 3)),
    shape || lower(right(word, 4)),
    'ends:' || lower(right(word, 3)),
    'after:' || lower(previous),
    'after:-' || lower(right(previous, 3)),
    'before:' || lower(following),
    'before:-' || lower(right(following, 2))
) AS terms
FROM (
    SELECT *, if(word = lower(word), 'lower:', if(word = upper(word), 'upper:', 'mixed:')) AS shape
    FROM __THIS__
)
"""
_CLASSIFIER = TermClassifier(_TERMS_SQL, (NO_ENTITY, *ENTITY_TYPES), penalty=0.3)


def train_tagger(sentences: DataFrame) -> PipelineModel:
    """Fit a tagger on labelled ``tokens``, skipping tokens with a null word or entity type."""
    return _CLASSIFIER.fit(_extract_labelled_words(sentences), col("tag"))


def predict_tags(model: PipelineModel, sentences: DataFrame) -> DataFrame:
    """Return the ``predicted`` and true ``tag`` (if known) for each non-null word in ``tokens``."""
    predictions = _CLASSIFIER.predict(model, _extract_labelled_words(sentences))
    return predictions.select("sentence_id", "tok_pos", "word", "tag", "predicted")


def find_entities(
    reviews: DataFrame, model: PipelineModel, key: Sequence[str] = TASK_KEY
) -> DataFrame:
    """Return ``key`` and the predicted ``entities`` in text order, omitting reviews with none."""
    exploded_sentences = posexplode(
        split("review_text", _CONTEXT_BOUNDARY_PATTERN)
    ).alias("sent_pos", "sentence")
    sentences = reviews.select(*key, exploded_sentences)
    words = _explode_with_context(sentences, tokens(col("sentence"))).drop("sentence")
    entity = struct(
        "sent_pos", "tok_pos", "word", col("predicted").alias("entity_type")
    )
    return (
        _CLASSIFIER.predict(model, words)
        .filter(col("predicted") != NO_ENTITY)
        .groupBy(*key)
        .agg(sort_array(collect_list(entity)).alias("entities"))
    )


def tag_reviews(
    reviews: DataFrame, model: PipelineModel, key: Sequence[str] = TASK_KEY
) -> DataFrame:
    """Add the ``entities`` predicted from the full text of each non-blank review."""
    tagged = filter_non_blank_reviews(reviews).join(
        find_entities(reviews, model, key), list(key), "left"
    )
    return tagged.withColumn("entities", coalesce("entities", array()))


def tagging_quality(predictions: DataFrame) -> DataFrame:
    """Compute precision and recall per entity type over tokens with a known true tag."""
    is_actual, is_predicted = (
        col(name) == col("entity_type") for name in ("tag", "predicted")
    )
    true_positives = count_if(is_actual & is_predicted)
    return (
        predictions.filter(col("tag").isNotNull())
        .withColumn("entity_type", explode(lit(list(ENTITY_TYPES))))
        .groupBy("entity_type")
        .agg(
            try_divide(true_positives, count_if(is_predicted)).alias("precision"),
            try_divide(true_positives, count_if(is_actual)).alias("recall"),
        )
    )


def _explode_with_context(sentences: DataFrame, words: Column) -> DataFrame:
    """Return one row per non-null ``word``, with its ``tok_pos`` and adjacent tokens."""
    offsets = {"previous": -1, "following": 1}
    return (
        sentences.withColumn("words", words)
        .select("*", posexplode_outer("words").alias("tok_pos", "word"))
        .filter(col("word").isNotNull())
        .withColumns(
            {
                name: get("words", col("tok_pos") + offset)
                for name, offset in offsets.items()
            }
        )
        .fillna("", list(offsets))
        .drop("words")
    )


def _extract_labelled_words(sentences: DataFrame) -> DataFrame:
    entity_type = get("kinds", col("tok_pos"))
    tag = (
        when(entity_type.isin(*ENTITY_TYPES), entity_type)
        .when(entity_type.isNotNull(), NO_ENTITY)
        .alias("tag")
    )
    with_types = sentences.withColumn("kinds", col("tokens.entity_type"))
    words = _explode_with_context(with_types, col("tokens.word"))
    return words.select("sentence_id", "tok_pos", "word", "previous", "following", tag)
