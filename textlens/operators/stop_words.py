"""Stop word filtering, applied to bigrams before counting.

A stop list has a ``word`` column. Any other column, such as ``corpus``, is an additional join key
that restricts an entry to matching rows. Matching is exact, so ``the`` does not remove ``The``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from textlens.operators.joins import rename_columns, skew_join


def remove_stop_bigrams(pairs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows where ``w1`` or ``w2`` is a stop word."""
    for word_col in ("w1", "w2"):
        stop_list = rename_columns(stop_words, word=word_col)
        pairs = skew_join(pairs, stop_list, stop_list.columns, "anti")
    return pairs


def flag_stop_words(pairs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add the boolean stop word flags ``w1_listed`` and ``w2_listed``."""
    for word_col in ("w1", "w2"):
        flag_col = f"{word_col}_listed"
        stop_list = stop_words.distinct().withColumnRenamed("word", word_col)
        pairs = skew_join(
            pairs, stop_list.withColumn(flag_col, lit(True)), stop_list.columns, "left"
        )
        pairs = pairs.withColumn(flag_col, col(flag_col).isNotNull())
    return pairs


def stop_word_impact(ngrams: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the rows and occurrences removed by each stop list entry.

    ``sole_cause`` counts the occurrences that removing only this word from the list would restore.
    """
    w1, w2, word, occurrences = map(col, ("w1", "w2", "word", "occurrences"))
    matched_words = array(
        when(col("w1_listed"), w1), when(col("w2_listed") & (w1 != w2), w2)
    )
    is_sole_cause = (col("w1_listed") != col("w2_listed")) | (w1 == w2)
    impact = (
        flag_stop_words(ngrams, stop_words)
        .withColumn("word", explode(matched_words))
        .filter(word.isNotNull())
        .groupBy(*stop_words.columns)
        .agg(
            count("*").alias("rows_hit"),
            F.sum(when(word == w1, occurrences)).alias("as_first"),
            F.sum(when(word == w2, occurrences)).alias("as_second"),
            F.sum(when(is_sole_cause, occurrences)).alias("sole_cause"),
        )
    )
    metric_cols = impact.drop(*stop_words.columns).columns
    return (
        stop_words.distinct()
        .join(impact, stop_words.columns, "left")
        .fillna(0, metric_cols)
    )
