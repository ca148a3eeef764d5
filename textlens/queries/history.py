"""Queries that track how the archive's collocations change over time."""

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import history
from textlens.operators.counting import count_lines
from textlens.operators.selection import filter_strong_pairs
from textlens.queries import sql
from textlens.queries.shared import InputTables


def collocations_rolling_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten frequent bigrams by NPMI for each rolling ten-year window.

    Rolling windows capture collocations that span decade boundaries.
    """
    return history.rolling_collocations(InputTables(spark, data_dir).archive_pairs())


_WINDOW_KEYS = "corpus, end_year"
_WINDOWED_PAIRS = f"""
WITH pairs AS ({sql.ARCHIVE_PAIRS})
SELECT pairs.*, end_year
FROM pairs JOIN (SELECT DISTINCT corpus, pub_year AS end_year FROM pairs) AS ends
    ON pairs.corpus = ends.corpus AND pub_year BETWEEN end_year - 9 AND end_year
"""
_WINDOW_CANDIDATES = f"""
FROM ({sql.scored(sql.counted(_WINDOWED_PAIRS, _WINDOW_KEYS), _WINDOW_KEYS)}) WHERE c12 >= 20 AND npmi < 1
"""
ROLLING_COLLOCATIONS_SQL = f"""
SELECT corpus, end_year, place, w1, w2, c12, npmi
FROM ({sql.top_n(_WINDOW_CANDIDATES, _WINDOW_KEYS, "npmi DESC, w1, w2", 10)})
"""


def collocation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rising and top 20 falling bigrams by decade-over-decade NPMI change."""
    return history.score_trends(InputTables(spark, data_dir).archive_scores())


_NPMI_DELTAS = f"""
WITH scores AS ({sql.ARCHIVE_SCORES})
SELECT a.*, b.npmi AS previous_npmi, round(a.npmi - b.npmi, 9) AS delta,
    if(delta > 0, 'rising', 'falling') AS direction
FROM scores AS a JOIN scores AS b USING (corpus, w1, w2)
WHERE b.decade = a.decade - 10 AND a.npmi <> b.npmi
"""
COLLOCATION_TRENDS_SQL = f"""
SELECT corpus, decade, direction, place, w1, w2, previous_npmi, npmi, delta
FROM ({sql.top_n(_NPMI_DELTAS, "corpus, decade, direction", "abs(delta) DESC, w1, w2", 20)})
"""


def collocation_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strong bigram's first, peak and last decade, and its longest consecutive run."""
    return history.lifespans(
        filter_strong_pairs(InputTables(spark, data_dir).archive_scores())
    )


COLLOCATION_LIFESPANS_SQL = f"""
WITH steps AS (
    SELECT *, decade - lag(decade) OVER (PARTITION BY corpus, w1, w2 ORDER BY decade) AS gap
    FROM ({sql.STRONG_PAIRS})
),
runs AS (
    SELECT *,
        max(if(gap = 10, NULL, decade)) OVER (PARTITION BY corpus, w1, w2 ORDER BY decade) AS began
    FROM steps
)
SELECT corpus, w1, w2, min(decade) AS first_decade, max(decade) AS last_decade,
    count(*)::INT AS strong_decades, max((decade - began) // 10 + 1) AS longest_run,
    first(decade ORDER BY npmi DESC, decade) AS peak_decade, max(npmi) AS peak_npmi
FROM runs GROUP BY ALL
"""


def collocation_usage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strong bigram's yearly relative frequency as a gap-filled, smoothed series."""
    return history.usage_curves(InputTables(spark, data_dir).archive_pairs())


USAGE_CURVES_SQL = f"""
WITH yearly AS (FROM ({sql.counted(sql.ARCHIVE_PAIRS, "corpus, pub_year")}) WHERE c12 > 0),
totals AS (SELECT corpus, pub_year, sum(c12) AS total FROM yearly GROUP BY ALL),
spans AS (
    SELECT corpus, w1, w2, min(pub_year) AS first_year, max(pub_year) AS last_year
    FROM yearly SEMI JOIN ({sql.STRONG_PAIRS}) USING (corpus, w1, w2) GROUP BY ALL
)
SELECT corpus, w1, w2, pub_year, coalesce(c12, 0) AS occurrences,
    occurrences / total * 1e6 AS per_million,
    avg(per_million) OVER (
        PARTITION BY corpus, w1, w2 ORDER BY pub_year RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING
    ) AS smoothed
FROM spans JOIN totals USING (corpus) LEFT JOIN yearly USING (corpus, w1, w2, pub_year)
QUALIFY pub_year BETWEEN first_year AND last_year
"""


def decade_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Jaccard similarity of decades' strong bigrams, to measure usage turnover."""
    return history.decade_overlap(
        filter_strong_pairs(InputTables(spark, data_dir).archive_scores())
    )


DECADE_SIMILARITY_SQL = f"""
WITH decades AS (
    SELECT corpus, decade, list([w1, w2]) AS pairs FROM ({sql.STRONG_PAIRS}) GROUP BY ALL
)
SELECT corpus, a.decade AS decade_a, b.decade AS decade_b,
    len(a.pairs) AS pairs_a, len(b.pairs) AS pairs_b,
    len(list_intersect(a.pairs, b.pairs)) AS shared,
    shared / (pairs_a + pairs_b - shared) AS jaccard
FROM decades AS a JOIN decades AS b USING (corpus) WHERE a.decade < b.decade
"""


def word_context_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect context shifts by cosine similarity of a word's collocates in consecutive decades."""
    return history.context_shift(InputTables(spark, data_dir).archive_scores())


WORD_CONTEXT_SHIFT_SQL = f"""
WITH entries AS (
    SELECT corpus, w1 AS word, decade, w2, npmi FROM ({sql.ARCHIVE_SCORES}) WHERE npmi > 0
),
aligned AS (
    SELECT corpus, word, decade, a.npmi AS weight, b.npmi AS old_weight
    FROM entries AS a
    FULL JOIN (SELECT * REPLACE (decade + 10 AS decade) FROM entries) AS b
        USING (corpus, word, decade, w2)
)
SELECT corpus, word, decade, count(weight) AS partners, count(old_weight) AS previous_partners,
    count(weight * old_weight) AS shared,
    coalesce(sum(weight * old_weight), 0) / sqrt(sum(weight ** 2) * sum(old_weight ** 2)) AS cosine
FROM aligned GROUP BY ALL HAVING partners > 0 AND previous_partners > 0
"""


def edition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each decade's collocations between the delivered lines and the archive."""
    inputs = InputTables(spark, data_dir)
    delivered_counts = count_lines(inputs.table("ngram_lines"), inputs.stop_words())
    return history.compare_editions(inputs.archive_counts(), delivered_counts)


EDITION_COMPARISON_SQL = f"""
SELECT corpus, decade, count(*) FILTER (a.strong AND d.strong) AS strong_both,
    count(*) FILTER (a.strong AND d.strong IS NOT TRUE) AS archive_only,
    count(*) FILTER (d.strong AND a.strong IS NOT TRUE) AS delivered_only,
    count(a.npmi - d.npmi) AS scored_both, avg(abs(a.npmi - d.npmi)) AS mean_gap
FROM (SELECT *, {sql.IS_STRONG} AS strong FROM ({sql.ARCHIVE_SCORES})) AS a
FULL JOIN (SELECT *, {sql.IS_STRONG} AS strong FROM ({sql.scored(sql.DELIVERED_COUNTS)})) AS d
    USING (corpus, decade, w1, w2)
GROUP BY corpus, decade
"""
