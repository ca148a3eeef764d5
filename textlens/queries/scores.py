"""Queries that compute association scores for the bigram archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textlens.functions.association import round_score
from textlens.operators.counting import DECADE_KEYS, BIGRAM_KEYS
from textlens.operators.estimates import score_quantiles
from textlens.operators.scoring import (
    attach_npmi_sums,
    npmi_sums,
    with_relative_npmi,
    with_marginals,
    with_significance,
)
from textlens.operators.selection import (
    rank_scores,
    materialize_scores,
    filter_strong_pairs,
)
from textlens.queries import sql
from textlens.queries.shared import InputTables
from textlens.scratch import materialize, new_output_path
from textlens.sources.collocation_files import MARGINALS, SCORES, SUM_LINES


def bigram_marginals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each bigram count with the marginal counts of its words and the decade total."""
    counts = materialize(InputTables(spark, data_dir).archive_counts())
    return MARGINALS.store(
        with_marginals(counts), output or new_output_path(spark, "marginals")
    )


BIGRAM_MARGINALS_SQL = sql.marginals(sql.ARCHIVE_COUNTS)


def npmi_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw and normalized pointwise mutual information per bigram and decade."""
    scored = InputTables(spark, data_dir).archive_scores()
    return SCORES.store(scored, output or new_output_path(spark, "scores")).drop(
        "score"
    )


NPMI_SCORES_SQL = (
    f"SELECT corpus, decade, w1, w2, c12, pmi, npmi FROM ({sql.ARCHIVE_SCORES})"
)


def npmi_decade_sums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the NPMI sum per decade, which the relative threshold is based on."""
    sums = materialize(npmi_sums(InputTables(spark, data_dir).archive_scores()))
    SUM_LINES.write(sums, output or new_output_path(spark, "sums"))
    sum_npmi = round_score(col("score_sum")).alias("sum_npmi")
    return sums.select(
        *DECADE_KEYS, "scored_pairs", sum_npmi, "perfect_pairs", "negative_pairs"
    )


NPMI_DECADE_SUMS_SQL = f"""
SELECT corpus, decade, count(*) AS scored_pairs, round(fsum(score), 9) AS sum_npmi,
    count(*) FILTER (npmi = 1) AS perfect_pairs, count(*) FILTER (npmi < 0) AS negative_pairs
FROM ({sql.ARCHIVE_SCORES}) GROUP BY ALL
"""


def npmi_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each scored bigram within its decade and add its share of the decade's NPMI sum."""
    scored = materialize_scores(InputTables(spark, data_dir).archive_scores())
    ranked = with_relative_npmi(
        attach_npmi_sums(rank_scores(scored), npmi_sums(scored))
    )
    return ranked.select(*DECADE_KEYS, *BIGRAM_KEYS, "npmi", "rel_npmi", "score_rank")


NPMI_RANKING_SQL = f"""
SELECT corpus, decade, w1, w2, npmi, rel_npmi, score_rank FROM ({sql.ranked(sql.ARCHIVE_COUNTS)})
"""


def collocation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a log-likelihood ratio significance test on each bigram with 0.1 <= NPMI < 1."""
    candidates = filter_strong_pairs(
        InputTables(spark, data_dir).archive_scores(), min_npmi=0.1
    )
    return with_significance(candidates).select(
        *DECADE_KEYS, *BIGRAM_KEYS, "c12", "npmi", "g2", "significant"
    )


COLLOCATION_SIGNIFICANCE_SQL = f"""
SELECT corpus, decade, w1, w2, c12, npmi,
    2 * list_sum([
        cell[1] * ln(cell[1] / (cell[2]::DOUBLE * cell[3] / n))
        FOR cell IN [
            [c12, c1, c2], [c1 - c12, c1, n - c2], [c2 - c12, n - c1, c2],
            [n - c1 - c2 + c12, n - c1, n - c2]
        ] IF cell[1] > 0
    ]) AS g2,
    g2 >= 10.83 AS significant
FROM ({sql.ARCHIVE_SCORES}) WHERE npmi >= 0.1 AND npmi < 1
"""


def approx_npmi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the NPMI quantiles per decade, to choose a threshold without a full sort."""
    return score_quantiles(InputTables(spark, data_dir).archive_scores())
