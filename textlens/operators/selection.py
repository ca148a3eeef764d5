"""Rank scored bigrams and select collocations."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from numbers import Real

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from textlens.functions.association import round_score
from textlens.operators.counting import DECADE_KEYS, BIGRAM_KEYS, bigram_counts
from textlens.operators.joins import measured, skew_join
from textlens.operators.ranking import top_n
from textlens.operators.scoring import (
    attach_npmi_sums,
    npmi_sums,
    with_relative_npmi,
    score_pairs,
)
from textlens.operators.stop_words import remove_stop_bigrams
from textlens.scratch import materialize

# Number of distinct scores reported per decade. All tied pairs are included.
TOP_SCORES = 99

# Minimum NPMI for a strong collocation.
STRONG_NPMI = 0.5

# Scores have nine decimal places, so a band of width 1/256 has at most four million distinct values.
_BANDS_PER_UNIT = 256


@dataclass(frozen=True)
class Thresholds:
    """A pair passes if ``npmi >= min_npmi`` or ``rel_npmi >= min_rel``."""

    min_npmi: float
    min_rel: float

    def __post_init__(self):
        for name, value in vars(self).items():
            if (
                isinstance(value, bool)
                or not isinstance(value, Real)
                or math.isnan(value)
            ):
                raise ValueError(f"{name} must be a number, not {value!r}")

    def absolute_met(self) -> Column:
        return col("npmi") >= self.min_npmi

    def relative_met(self) -> Column:
        return col("rel_npmi") >= self.min_rel

    def met(self) -> Column:
        return self.absolute_met() | self.relative_met()


def filter_collocations(scored: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Keep the pairs that meet either threshold; both bounds are inclusive."""
    return scored.filter(thresholds.met())


def drop_perfect_pairs(scored: DataFrame) -> DataFrame:
    """Drop pairs whose words only occur together (NPMI of 1): mostly typos and one-off names."""
    return scored.filter(col("npmi") < 1)


def filter_strong_pairs(scored: DataFrame, min_npmi: float = STRONG_NPMI) -> DataFrame:
    """Keep the pairs with ``min_npmi <= npmi < 1``."""
    return scored.filter(is_strong(col("npmi"), min_npmi))


def is_strong(npmi: Column, min_npmi: float = STRONG_NPMI) -> Column:
    """Return whether ``min_npmi <= npmi < 1``, or false if the score is null."""
    return npmi.isNotNull() & (npmi >= min_npmi) & (npmi < 1)


def sort_collocations(collocations: DataFrame) -> DataFrame:
    """Sort in report order: corpus, decade descending, NPMI descending, then bigram."""
    return collocations.orderBy("corpus", desc("decade"), desc("npmi"), *BIGRAM_KEYS)


def materialize_scores(scored: DataFrame) -> DataFrame:
    """Materialize scored pairs for reuse, omitting the columns that ``score`` makes redundant."""
    materialized = materialize(scored.drop("c1", "c2", "n", "pmi", "npmi"))
    return materialized.withColumn("npmi", round_score(col("score")))


def with_npmi_shares(scored: DataFrame, by: Sequence[str] = DECADE_KEYS) -> DataFrame:
    """Add ``rel_npmi``. The input must contain all pairs of each group and is scanned twice."""
    return with_relative_npmi(attach_npmi_sums(scored, npmi_sums(scored, by), by))


def rank_scores(scored: DataFrame, by: Sequence[str] = DECADE_KEYS) -> DataFrame:
    """Add ``score_rank``, the dense rank by descending NPMI within each group.

    Distinct scores are ranked within narrow bands, then offset by the number of distinct scores in
    higher bands. This avoids sending a whole group to one task, and tied rows are never sorted.
    """
    distinct_scores = materialize(
        scored.groupBy(*by, "npmi")
        .agg(count("*").alias("ties"))
        .withColumn("band", floor(col("npmi") * _BANDS_PER_UNIT))
    )
    running_count = F.sum("count").over(Window.partitionBy(*by).orderBy(desc("band")))
    bands = (
        distinct_scores.groupBy(*by, "band")
        .count()
        .withColumn("above", running_count - col("count"))
    )
    rank_in_band = row_number().over(
        Window.partitionBy(*by, "band").orderBy(desc("npmi"))
    )
    ranks = skew_join(
        distinct_scores, measured(bands), [*by, "band"], key_rows="count"
    ).select(*by, "npmi", "ties", (col("above") + rank_in_band).alias("score_rank"))
    return skew_join(scored, measured(ranks), [*by, "npmi"], key_rows="ties")


def top_collocations(
    scored: DataFrame, by: Sequence[str] = DECADE_KEYS, top_scores: int = TOP_SCORES
) -> DataFrame:
    """Keep the pairs with a group's highest distinct scores, ties included; add ``score_rank``."""
    return skew_join(scored, _top_ranks(scored, by, top_scores), [*by, "npmi"])


def select_collocations(
    scored: DataFrame,
    thresholds: Thresholds,
    by: Sequence[str] = DECADE_KEYS,
    top_scores: int = TOP_SCORES,
) -> DataFrame:
    """Return the top-ranked pairs that meet either threshold. Requires ``rel_npmi``.

    Any pair that outranks a passing pair also passes, so it is safe to filter before ranking.
    Pairs with an NPMI of 1 take the first rank before they are dropped.
    """
    passing = filter_collocations(scored, thresholds)
    return drop_perfect_pairs(top_collocations(passing, by, top_scores))


def collocations_from_counts(
    bigrams: DataFrame,
    thresholds: Thresholds,
    by: Sequence[str] = DECADE_KEYS,
    top_scores: int = TOP_SCORES,
) -> DataFrame:
    """Score bigram counts and select each group's collocations."""
    scored = materialize_scores(score_pairs(bigrams, by))
    return select_collocations(with_npmi_shares(scored, by), thresholds, by, top_scores)


def extract_collocations(
    ngrams: DataFrame,
    stop_words: DataFrame,
    thresholds: Thresholds,
    by: Sequence[str] = DECADE_KEYS,
    top_scores: int = TOP_SCORES,
) -> DataFrame:
    """Run the full collocation pipeline per group on ``w1, w2, occurrences`` rows."""
    bigrams = bigram_counts(remove_stop_bigrams(ngrams, stop_words), by)
    return collocations_from_counts(bigrams, thresholds, by, top_scores)


def filter_passing_pairs(scored: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Keep pairs with NPMI below 1 that meet a threshold, regardless of rank; add ``passed_by``."""
    passed_by = (
        when(~thresholds.relative_met(), "absolute")
        .when(~thresholds.absolute_met(), "relative")
        .otherwise("both")
    )
    passing = drop_perfect_pairs(filter_collocations(scored, thresholds))
    return passing.withColumn("passed_by", passed_by)


def top_frequent_pairs(
    scored: DataFrame, min_count: int, places: int, by: Sequence[str] = DECADE_KEYS
) -> DataFrame:
    """Return each group's top pairs with at least ``min_count`` occurrences, ranked in ``place``."""
    candidates = drop_perfect_pairs(scored.filter(col("c12") >= min_count))
    top_pairs = top_n(candidates, by, [desc("npmi"), *BIGRAM_KEYS], places)
    return top_pairs.select(*by, "place", *BIGRAM_KEYS, "c12", "npmi")


def sweep_thresholds(
    scored: DataFrame,
    threshold_grid: Sequence[Thresholds],
    by: Sequence[str] = DECADE_KEYS,
    top_scores: int = TOP_SCORES,
) -> DataFrame:
    """Count the ``passing`` and ``reported`` pairs for each group and threshold setting."""

    def aggregate_counts(thresholds: Thresholds) -> Column:
        is_passing = thresholds.met() & (col("npmi") < 1)
        return struct(
            lit(float(thresholds.min_npmi)).alias("min_npmi"),
            lit(float(thresholds.min_rel)).alias("min_rel"),
            count_if(is_passing).alias("passing"),
            count_if(is_passing & col("score_rank").isNotNull()).alias("reported"),
        )

    return (
        skew_join(scored, _top_ranks(scored, by, top_scores), [*by, "npmi"], "left")
        .groupBy(*by)
        .agg(array(*map(aggregate_counts, threshold_grid)).alias("outcomes"))
        .select(*by, inline("outcomes"))
    )


def _top_ranks(scored: DataFrame, by: Sequence[str], top_scores: int) -> DataFrame:
    """Rank the top distinct scores. Ranking pairs instead would send all tied rows to one task."""
    distinct_scores = scored.select(*by, "npmi").distinct()
    return measured(
        top_n(distinct_scores, by, [desc("npmi")], top_scores, "score_rank")
    )
