"""Reports on the persons, organizations and locations mentioned in reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    explode,
    inline,
    lag,
    lit,
    posexplode,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from textlens.functions.association import npmi, round_score
from textlens.functions.entities import ENTITY_TYPES
from textlens.functions.sentiment import NEUTRAL, is_negative, is_positive
from textlens.functions.text import LETTER_PATTERN, TOKEN_PATTERN
from textlens.operators.annotation import extract_entity_tokens, tag_entities
from textlens.operators.joins import measured, skew_join
from textlens.operators.ranking import top_n
from textlens.operators.text import filter_non_blank_reviews
from textlens.scratch import materialize

# Generate a review's entity pairs in square tiles of this size to spread the work across tasks.
_TILE_SIZE = 128


def entity_sentiment_profile(analysed: DataFrame) -> DataFrame:
    """Count mentions and reviews per entity, with review counts by sentiment and sarcasm."""
    sentiment = col("sentiment")
    return (
        analysed.select("task_id", "sentiment", "is_sarcastic", inline("entities"))
        .groupBy("task_id", "sentiment", "is_sarcastic", "word", "entity_type")
        .count()
        .groupBy("word", "entity_type")
        .agg(
            F.sum("count").alias("mentions"),
            count("*").alias("reviews"),
            count_if(is_negative(sentiment)).alias("negative"),
            count_if(sentiment == NEUTRAL).alias("neutral"),
            count_if(is_positive(sentiment)).alias("positive"),
            count_if("is_sarcastic").alias("sarcastic"),
        )
    )


def entity_cooccurrence(
    tasks: DataFrame, gazetteer: DataFrame, min_support: int = 2
) -> DataFrame:
    """Return entity pairs that co-occur in at least ``min_support`` reviews, scored by NPMI.

    Entities below the threshold are pruned before generating pairs. Reviews with the same remaining
    entities, such as duplicates, are processed once and weighted by their count.
    """
    mentions = materialize(
        extract_entity_tokens(tasks, gazetteer).select("task_id", "word").distinct()
    )
    frequent_entities = measured(
        mentions.groupBy("word").count().filter(col("count") >= min_support)
    )
    entity_sets = (
        skew_join(mentions, frequent_entities, ["word"], "semi", key_rows="count")
        .groupBy("task_id")
        .agg(sort_array(collect_list("word")).alias("names"))
        .filter(size("names") > 1)
        .groupBy("names")
        .count()
    )
    pairs = materialize(
        _count_name_pairs(entity_sets).filter(col("together") >= min_support)
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            frequent_entities.toDF(f"word_{side}", f"reviews_{side}"),
            [f"word_{side}"],
        )
    counts = map(col, ("together", "reviews_a", "reviews_b"))
    return pairs.withColumn(
        "npmi", round_score(npmi(*counts, lit(filter_non_blank_reviews(tasks).count())))
    )


def count_full_names(tasks: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Count entity spans: consecutive tokens of the same type separated only by single spaces."""
    # Capture a token's trailing space only if the next token immediately follows it.
    raw_tokens = regexp_extract_all(
        "review_text", lit(f"{TOKEN_PATTERN}(?: (?={LETTER_PATTERN}))?"), 0
    )
    words = tasks.select("task_id", posexplode(raw_tokens).alias("pos", "piece"))
    review_window = Window.partitionBy("task_id").orderBy("pos")
    continues_span = (
        (lag("pos").over(review_window) == col("pos") - 1)
        & (lag("entity_type").over(review_window) == col("entity_type"))
        & lag("piece").over(review_window).endswith(" ")
    )
    span_words = sort_array(collect_list(struct("pos", "word")))["word"]
    return (
        tag_entities(words.withColumn("word", rtrim("piece")), gazetteer)
        .withColumn("starts", when(continues_span, 0).otherwise(1))
        .withColumn("mention", F.sum("starts").over(review_window))
        .groupBy("task_id", "mention", "entity_type")
        .agg(
            array_join(span_words, " ").alias("full_name"),
            size(span_words).alias("token_count"),
        )
        .groupBy("full_name", "entity_type", "token_count")
        .agg(count("*").alias("mentions"), count_distinct("task_id").alias("reviews"))
    )


def top_entities(mentions: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most mentioned entities per file and entity type."""
    group_cols = ["file_id", "entity_type"]
    counts = mentions.groupBy(*group_cols, "word").agg(count("*").alias("mentions"))
    ranked = top_n(counts, group_cols, [desc("mentions"), "word"], n)
    return ranked.select(*group_cols, "place", "word", "mentions")


def gazetteer_candidates(
    mentions: DataFrame, gazetteer: DataFrame, min_reviews: int = 3
) -> DataFrame:
    """Find words that are frequently tagged in worker results but missing from the gazetteer.

    Each word is returned with its most common entity type and that type's share of its mentions.
    """
    entity_types = sorted(ENTITY_TYPES)
    type_counts = array(
        *(count_if(col("entity_type") == name) for name in entity_types)
    )
    top_type_index = array_position(type_counts, array_max(type_counts)).cast("int")
    return (
        mentions.groupBy("word")
        .agg(
            element_at(lit(entity_types), top_type_index).alias("entity_type"),
            count_distinct("result_id").alias("reviews"),
            count("*").alias("mentions"),
            (array_max(type_counts) / count("*")).alias("type_share"),
        )
        .filter(col("reviews") >= min_reviews)
        .join(gazetteer, "word", "anti")
    )


def _count_name_pairs(entity_sets: DataFrame) -> DataFrame:
    """Compute weighted co-occurrence counts (``together``) from sorted arrays of entity names."""
    num_entities = size("names")
    tiles = (
        entity_sets.withColumn(
            "row", explode(sequence(lit(1), num_entities, lit(_TILE_SIZE)))
        )
        .withColumn("column", explode(sequence("row", num_entities, lit(_TILE_SIZE))))
        .select(
            F.slice("names", col("row"), _TILE_SIZE).alias("firsts"),
            F.slice("names", col("column"), _TILE_SIZE).alias("seconds"),
            "count",
        )
    )
    num_partitions = int(
        entity_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        tiles.repartition(num_partitions, "firsts", "seconds")
        .withColumn("word_a", explode("firsts"))
        .withColumn("word_b", explode("seconds"))
        .filter(col("word_a") < col("word_b"))
        .groupBy("word_a", "word_b")
        .agg(F.sum("count").alias("together"))
    )
