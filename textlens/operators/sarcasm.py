"""Reports on the distribution and reliability of sarcasm labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    grouping,
    lit,
    min_by,
    split,
    transform,
    try_divide,
    when,
)

from textlens.functions.association import npmi, round_score
from textlens.functions.sentiment import (
    is_sarcastic,
    is_star_rating,
    normalise_label,
    sentiment_label,
)
from textlens.functions.text import lower_pairs, sentences
from textlens.operators.annotation import (
    extract_opinion_words,
    score_sentiment,
    with_verdict,
)
from textlens.operators.answers import deduplicate_results
from textlens.operators.counting import BIGRAM_KEYS
from textlens.operators.partitioning import task_count
from textlens.operators.ranking import top_n
from textlens.operators.text import filter_non_blank_reviews
from textlens.scratch import materialize


def sarcasm_aggregates() -> list[Column]:
    """Return the ``reviews`` and ``sarcastic`` count aggregates for rows with ``is_sarcastic``."""
    return [count("*").alias("reviews"), count_if("is_sarcastic").alias("sarcastic")]


def with_sarcasm_rate(counts: DataFrame) -> DataFrame:
    """Add ``sarcasm_rate``, derived from the ``sarcasm_aggregates`` columns."""
    return counts.withColumn("sarcasm_rate", try_divide("sarcastic", "reviews"))


def rating_sentiment_matrix(results: DataFrame) -> DataFrame:
    """Count results by rating (0 if null) and sentiment, with the ``share`` within each rating."""
    rating = col("rating")
    sentiment = col("sentiment")
    counts = (
        deduplicate_results(results, "rating", "sentiment")
        .fillna(0, ["rating"])
        .groupBy(rating, normalise_label(sentiment).alias("sentiment"))
        .agg(count("*").alias("reviews"))
    )
    share = col("reviews") / F.sum("reviews").over(Window.partitionBy("rating"))
    return counts.withColumns(
        {"share": share, "is_sarcastic": is_sarcastic(rating, sentiment)}
    )


def sarcasm_by_client(results: DataFrame, submissions: DataFrame) -> DataFrame:
    """Compute sarcasm rates per file, per client and overall. Unknown clients form one group."""
    labeled_df = with_verdict(
        deduplicate_results(results, "file_id", "rating", "sentiment")
    )
    file_clients = submissions.groupBy("file_id").agg(
        F.max("client_id").alias("client_id")
    )
    file_counts = labeled_df.groupBy("file_id").agg(*sarcasm_aggregates())
    sum_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("reviews", "sarcastic")
    ]
    rollup_level = when(grouping("file_id") == 0, "file").otherwise("client")
    subtotals = (
        file_counts.join(file_clients, "file_id", "left")
        .groupingSets([["client_id", "file_id"], ["client_id"]], "client_id", "file_id")
        .agg(rollup_level.alias("rollup_level"), *sum_exprs)
        .select("rollup_level", "client_id", "file_id", "reviews", "sarcastic")
    )
    # Unlike a rollup's grand total, a global aggregate returns a row even for empty input.
    grand_total = file_counts.agg(lit("all").alias("rollup_level"), *sum_exprs)
    return with_sarcasm_rate(
        subtotals.unionByName(grand_total, allowMissingColumns=True)
    )


def sarcasm_by_product(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count sarcastic reviews per product, and compute the mean rating with and without them."""
    review_keys = ["line_id", "review_pos"]
    scored_df = score_sentiment(
        reviews.select(*review_keys, "product", "rating", "review_text"),
        lexicon,
        review_keys,
    )
    valid_rating = when(is_star_rating(col("rating")), col("rating"))
    return (
        with_verdict(scored_df)
        .groupBy("product")
        .agg(
            *sarcasm_aggregates(),
            avg(valid_rating).alias("mean_rating"),
            avg(when(~col("is_sarcastic"), valid_rating)).alias("sincere_rating"),
        )
    )


def cue_phrases(
    tasks: DataFrame, lexicon: DataFrame, min_sarcastic: int = 3, limit: int = 100
) -> DataFrame:
    """Return the bigrams whose presence in a review is most associated with sarcasm, by NPMI."""
    labels = materialize(
        with_verdict(
            score_sentiment(tasks.select("task_id", "rating", "review_text"), lexicon)
        ).select("task_id", "is_sarcastic")
    )
    num_reviews, num_sarcastic = labels.agg(*sarcasm_aggregates()).first()
    labeled_texts = (
        filter_non_blank_reviews(tasks)
        .repartition(task_count(tasks, num_reviews), "task_id")
        .groupBy("task_id")
        .agg(collect_list("review_text").alias("texts"))
        .join(labels.distinct(), "task_id")
    )
    # Deduplicate bigrams within each task's row to avoid holding those of many tasks in memory.
    task_sentences = flatten(transform("texts", sentences))
    distinct_pairs = array_distinct(flatten(transform(task_sentences, lower_pairs)))
    words = split("pair", " ")
    counts = (
        labeled_texts.select("is_sarcastic", explode(distinct_pairs).alias("pair"))
        .groupBy("pair")
        .agg(*sarcasm_aggregates())
        .filter((col("sarcastic") >= min_sarcastic) & (col("sarcastic") < num_reviews))
        .withColumns({name: words[i] for i, name in enumerate(BIGRAM_KEYS)})
    )
    score = npmi(col("sarcastic"), col("reviews"), lit(num_sarcastic), lit(num_reviews))
    top_pairs = top_n(
        counts.withColumn("npmi", round_score(score)),
        [],
        [desc("npmi"), *BIGRAM_KEYS],
        limit,
    )
    return top_pairs.select("place", *BIGRAM_KEYS, "reviews", "sarcastic", "npmi")


def verdict_changes_by_whole_text(tasks: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return reviews whose sarcasm label differs between first-sentence and full-text scoring.

    Reviews with no lexicon words are neutral either way, so they can be dropped early.
    """
    rating = col("rating")
    non_neutral_df = tasks.filter(is_star_rating(rating) & (rating != 3))
    first_sentence_score = F.sum(when(col("sent_pos") == 0, col("weight")).otherwise(0))
    return (
        extract_opinion_words(
            non_neutral_df.select("task_id", "rating", "review_text"), lexicon
        )
        .groupBy("task_id", "rating")
        .agg(
            sentiment_label(first_sentence_score).alias("first_sentiment"),
            F.sum("weight").alias("whole_score"),
            sentiment_label(F.sum("weight")).alias("whole_sentiment"),
        )
        .withColumn("first_is_sarcastic", is_sarcastic(rating, col("first_sentiment")))
        .filter(
            col("first_is_sarcastic") != is_sarcastic(rating, col("whole_sentiment"))
        )
    )


def annotator_agreement(
    tasks: DataFrame, results: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Cross-tabulate each task's lexicon label with the first external label for its file and link.

    Both sides are pre-aggregated to a few rows per link, so frequent links do not skew the join.
    """
    join_keys = ["file_id", "link"]
    has_link = col("link") != ""
    lexicon_label = col("own_sentiment")
    external_label = col("outside_sentiment")
    rating = col("rating")
    linked_tasks = tasks.filter(has_link).select(
        "task_id", *join_keys, "rating", "review_text"
    )
    lexicon_labels_df = (
        score_sentiment(linked_tasks, lexicon)
        .groupBy(*join_keys, "rating", col("sentiment").alias("own_sentiment"))
        .count()
    )
    external_labels_df = (
        results.filter(has_link)
        .groupBy(*join_keys)
        .agg(
            normalise_label(min_by("sentiment", "result_id")).alias("outside_sentiment")
        )
    )
    sarcasm_differs = is_sarcastic(rating, lexicon_label) != is_sarcastic(
        rating, external_label
    )
    return (
        lexicon_labels_df.join(external_labels_df, join_keys)
        .groupBy(lexicon_label, external_label)
        .agg(
            F.sum("count").alias("reviews"),
            F.sum(when(sarcasm_differs, col("count")).otherwise(0)).alias(
                "verdict_changes"
            ),
        )
    )
