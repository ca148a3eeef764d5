"""Split text into rows of sentences, tokens and bigrams. Other columns pass through."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, lower, posexplode, posexplode_outer

from textlens.functions.text import is_non_blank, sentences, tokens


def filter_non_blank_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the reviews whose ``review_text`` contains non-whitespace characters."""
    return reviews.filter(is_non_blank(col("review_text")))


def filter_blank_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the reviews whose ``review_text`` is null or blank."""
    return reviews.filter(
        col("review_text").isNull() | ~is_non_blank(col("review_text"))
    )


def split_sentences(reviews: DataFrame) -> DataFrame:
    """Explode ``review_text`` into one ``sent_pos, sentence`` row per sentence."""
    sentence_cols = posexplode(sentences(col("review_text"))).alias(
        "sent_pos", "sentence"
    )
    return (
        filter_non_blank_reviews(reviews).select("*", sentence_cols).drop("review_text")
    )


def tokenize(sentence_rows: DataFrame) -> DataFrame:
    """Explode ``sentence`` into one ``tok_pos, token`` row per token."""
    token_cols = posexplode(tokens(col("sentence"))).alias("tok_pos", "token")
    return sentence_rows.select("*", token_cols).drop("sentence")


def token_windows(df: DataFrame, text_col: str) -> DataFrame:
    """Explode a text column into one row per token ``w2``, with its ``pos`` and two preceding tokens.

    ``w1`` is the previous token and ``w0`` the one before it; they are null at the start of the text.
    """
    words, position = col("_words"), col("pos")
    # With an inner explode, Spark would tokenize a second time to filter out empty arrays early.
    return (
        df.withColumn("_words", tokens(col(text_col)))
        .select("*", posexplode_outer(words).alias("pos", "w2"))
        .filter(position.isNotNull())
        .withColumns({"w1": get(words, position - 1), "w0": get(words, position - 2)})
        .drop(text_col, "_words")
    )


def sentence_windows(reviews: DataFrame) -> DataFrame:
    """Return lowercased ``token_windows`` for each sentence of ``review_text``."""
    windows = token_windows(split_sentences(reviews), "sentence")
    return windows.withColumns(
        {word_col: lower(word_col) for word_col in ("w0", "w1", "w2")}
    )


def adjacent_pairs(windows: DataFrame) -> DataFrame:
    """Convert token windows to ``w1, w2`` bigrams with ``occurrences`` set to 1."""
    return windows.filter(col("pos") > 0).drop("w0").withColumn("occurrences", lit(1))
