"""Bigram counts, word counts by position, and decade totals.

Counts are grouped by corpus and decade by default. ``by`` accepts any other non-null columns,
such as a language, star rating or year range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    element_at,
    grouping_id,
    lit,
    lower,
    when,
)

from textlens.operators.ngrams import parse_valid_ngrams
from textlens.operators.stop_words import flag_stop_words, remove_stop_bigrams

DECADE_KEYS = ("corpus", "decade")
BIGRAM_KEYS = ("w1", "w2")


def bigram_counts(ngrams: DataFrame, by: Sequence[str] = DECADE_KEYS) -> DataFrame:
    """Sum the ``occurrences`` of each ordered word pair as ``c12``."""
    return ngrams.groupBy(*by, *BIGRAM_KEYS).agg(F.sum("occurrences").alias("c12"))


def count_lines(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute ``bigram_counts`` from raw lines, skipping invalid lines and stop-word bigrams."""
    return bigram_counts(remove_stop_bigrams(parse_valid_ngrams(lines), stop_words))


def first_word_counts(bigrams: DataFrame, by: Sequence[str] = DECADE_KEYS) -> DataFrame:
    """Count occurrences (``c1``) and distinct ``pairs`` for each word in first position."""
    return _sum_bigram_counts(bigrams, [*by, "w1"], "c1")


def second_word_counts(
    bigrams: DataFrame, by: Sequence[str] = DECADE_KEYS
) -> DataFrame:
    """Count occurrences (``c2``) and distinct ``pairs`` for each word in second position."""
    return _sum_bigram_counts(bigrams, [*by, "w2"], "c2")


def decade_totals(bigrams: DataFrame, by: Sequence[str] = DECADE_KEYS) -> DataFrame:
    """Count total occurrences (``n``) and distinct ``pairs`` for each group."""
    return _sum_bigram_counts(bigrams, by, "n")


def marginal_totals(bigrams: DataFrame, by: Sequence[str] = DECADE_KEYS) -> DataFrame:
    """Compute first-word, second-word and decade totals in a single pass.

    Each row has ``total`` and ``pairs``, with its aggregation level in ``count_level``.
    """
    grouping_sets = [[*by, "w1"], [*by, "w2"], list(by)]
    level_names = lit(["first", "second", "decade"])
    return bigrams.groupingSets(grouping_sets, *by, *BIGRAM_KEYS).agg(
        element_at(level_names, grouping_id().cast("int")).alias("count_level"),
        F.sum("c12").alias("total"),
        count("*").alias("pairs"),
    )


def frequency_table(bigrams: DataFrame, by: Sequence[str] = DECADE_KEYS) -> DataFrame:
    """Return the ``total`` for every bigram, first word, second word and decade.

    The bigrams are already unique, so only the three coarser levels are aggregated.
    """
    bigram_totals = bigrams.select(*by, *BIGRAM_KEYS, lit("pair"), "c12")
    return marginal_totals(bigrams, by).drop("pairs").union(bigram_totals)


def merge_case_variants(
    bigrams: DataFrame, by: Sequence[str] = DECADE_KEYS
) -> DataFrame:
    """Sum bigram counts case-insensitively, with the number of case variants in ``spellings``."""
    lowercase_cols = [lower(word).alias(word) for word in BIGRAM_KEYS]
    return bigrams.groupBy(*by, *lowercase_cols).agg(
        F.sum("c12").alias("c12"), count("*").cast("int").alias("spellings")
    )


def decade_overview(ngrams: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Report occurrences removed by stop-word filtering and remaining vocabulary per decade."""
    is_retained = ~col("w1_listed") & ~col("w2_listed")
    # Null out stop-word bigrams so they aggregate into one row per decade before the shuffle.
    bigrams = (
        flag_stop_words(ngrams, stop_words)
        .groupBy(
            *DECADE_KEYS,
            *(when(is_retained, col(word)).alias(word) for word in BIGRAM_KEYS)
        )
        .agg(count("*").alias("records"), F.sum("occurrences").alias("c12"))
    )
    is_removed = col("w1").isNull()
    return bigrams.groupBy(*DECADE_KEYS).agg(
        F.sum("records").alias("records"),
        F.sum(when(is_removed, col("c12")).otherwise(0)).alias("removed"),
        F.sum(when(~is_removed, col("c12")).otherwise(0)).alias("n"),
        count("w1").alias("pairs"),
        count_distinct("w1").alias("first_words"),
        count_distinct("w2").alias("second_words"),
    )


def _sum_bigram_counts(
    bigrams: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    return bigrams.groupBy(*keys).agg(
        F.sum("c12").alias(output_col), count("*").alias("pairs")
    )
