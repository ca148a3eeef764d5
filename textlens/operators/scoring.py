"""Compute association scores from bigram counts.

Each scored pair has ``score``, its normalized pointwise mutual information at full precision, and
``npmi``, rounded to nine decimals. Sums use ``score``; comparisons and ranks use ``npmi``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, try_divide, when

from textlens.functions.association import log_likelihood_ratio, npmi, pmi, round_score
from textlens.operators.counting import DECADE_KEYS, marginal_totals
from textlens.operators.joins import measured, select_subset, skew_join
from textlens.scratch import materialize

COUNT_COLUMNS = ("c12", "c1", "c2", "n")

# Chi-squared critical value at p = 0.001 with one degree of freedom.
CRITICAL_G2 = 10.83


def attach_first_counts(
    bigrams: DataFrame, w1_counts: DataFrame, by: Sequence[str] = DECADE_KEYS
) -> DataFrame:
    """Add ``c1``, the marginal count of each pair's first word."""
    return _attach_word_counts(bigrams, w1_counts, [*by, "w1"], "c1")


def attach_second_counts(
    bigrams: DataFrame, w2_counts: DataFrame, by: Sequence[str] = DECADE_KEYS
) -> DataFrame:
    """Add ``c2``, the marginal count of each pair's second word."""
    return _attach_word_counts(bigrams, w2_counts, [*by, "w2"], "c2")


def attach_decade_totals(
    bigrams: DataFrame, totals: DataFrame, by: Sequence[str] = DECADE_KEYS
) -> DataFrame:
    """Add ``n``, the total count of each pair's group."""
    return skew_join(bigrams, measured(totals), by, key_rows="pairs")


def with_marginals(bigrams: DataFrame, by: Sequence[str] = DECADE_KEYS) -> DataFrame:
    """Add ``c1``, ``c2`` and ``n``. ``bigrams`` is read twice, so it should be materialized."""
    level = col("count_level")
    totals = measured(
        marginal_totals(bigrams, by).filter(
            _is_in_multiple_pairs() | (level == "decade")
        )
    )
    w1_counts = select_subset(totals, level == "first", *by, "w1", "pairs", total="c1")
    w2_counts = select_subset(totals, level == "second", *by, "w2", "pairs", total="c2")
    decade_totals = select_subset(totals, level == "decade", *by, "pairs", total="n")
    joined_df = attach_second_counts(
        attach_first_counts(bigrams, w1_counts, by), w2_counts, by
    )
    return attach_decade_totals(joined_df, decade_totals, by)


def filter_positive_counts(marginals: DataFrame) -> DataFrame:
    """Keep pairs with a positive ``c12``. The other three counts are always at least as large."""
    return marginals.filter(col("c12") > 0)


def drop_undefined_scores(marginals: DataFrame) -> DataFrame:
    """Drop pairs whose count equals the group total, since their NPMI would be 0/0."""
    return marginals.filter(col("c12") < col("n"))


def score_marginals(marginals: DataFrame) -> DataFrame:
    """Add ``pmi``, ``score`` and ``npmi``, dropping pairs for which they are undefined."""
    count_cols = [col(name) for name in COUNT_COLUMNS]
    return (
        drop_undefined_scores(filter_positive_counts(marginals))
        .withColumns({"pmi": round_score(pmi(*count_cols)), "score": npmi(*count_cols)})
        .withColumn("npmi", round_score(col("score")))
    )


def score_pairs(bigrams: DataFrame, by: Sequence[str] = DECADE_KEYS) -> DataFrame:
    """Score bigram counts, materializing them first so the source corpus is scanned only once."""
    return score_marginals(with_marginals(materialize(bigrams), by))


def npmi_sums(scored_df: DataFrame, by: Sequence[str] = DECADE_KEYS) -> DataFrame:
    """Compute each group's ``score_sum`` and its counts of scored, perfect and negative pairs."""
    return scored_df.groupBy(*by).agg(
        F.sum("score").alias("score_sum"),
        count("*").alias("scored_pairs"),
        count_if(col("npmi") == 1).alias("perfect_pairs"),
        count_if(col("npmi") < 0).alias("negative_pairs"),
    )


def attach_npmi_sums(
    scored_df: DataFrame, sums: DataFrame, by: Sequence[str] = DECADE_KEYS
) -> DataFrame:
    """Add the ``score_sum`` of each pair's group."""
    return skew_join(scored_df, measured(sums.select(*by, "score_sum")), by)


def with_relative_npmi(scored_df: DataFrame) -> DataFrame:
    """Replace ``score_sum`` with ``rel_npmi``: score / sum, or 0 if the sum is not positive."""
    score_sum = col("score_sum")
    has_relative_score = (round_score(score_sum) > 0) & (col("npmi") != 0)
    relative_score = when(
        has_relative_score, try_divide(col("score"), score_sum)
    ).otherwise(0.0)
    return scored_df.withColumn("rel_npmi", relative_score).drop("score_sum")


def with_significance(
    scored_df: DataFrame, critical_value: float = CRITICAL_G2
) -> DataFrame:
    """Add the log-likelihood ratio ``g2`` and a ``significant`` flag at ``critical_value``."""
    return scored_df.withColumn(
        "g2", log_likelihood_ratio(*map(col, COUNT_COLUMNS))
    ).withColumn("significant", col("g2") >= critical_value)


def _is_in_multiple_pairs() -> Column:
    """Match words in multiple pairs. Most are in just one, so can use its count without a join."""
    return col("pairs") > 1


def _attach_word_counts(
    bigrams: DataFrame, word_counts: DataFrame, join_keys: Sequence[str], count_col: str
) -> DataFrame:
    multi_pair_words = measured(
        select_subset(word_counts, _is_in_multiple_pairs(), *word_counts.columns)
    )
    joined_df = skew_join(
        bigrams, multi_pair_words, join_keys, "left", key_rows="pairs"
    )
    return joined_df.withColumn(count_col, coalesce(count_col, "c12"))
