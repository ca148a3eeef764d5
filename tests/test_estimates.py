"""Tests that sketch-based approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import collect_rows, fetch_sql_rows
from textlens.operators.estimates import vocabulary_sizes
from textlens.queries import counts, entities, scores, sql


def test_vocabulary_sizes(spark, data_dir):
    exact_sql = f"""
    SELECT corpus, decade, count(*) // 2, count(DISTINCT (w1, w2)), count(DISTINCT word)
    FROM (SELECT *, unnest([w1, w2]) AS word FROM ({sql.ARCHIVE_PAIRS}))
    GROUP BY corpus, ROLLUP (decade)
    """
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, exact_sql)}
    result_df = counts.approx_vocabulary_sizes(spark, data_dir)
    estimated = {row[:2]: row[2:] for row in collect_rows(result_df)}
    assert estimated.keys() == exact.keys()
    for key, (record_count, *distinct_counts) in exact.items():
        assert estimated[key][0] == record_count
        assert estimated[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_large_vocabulary_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    word_exprs = ["string(id) AS w1", "string(id + 200000) AS w2"]
    ngrams_df = spark.range(400_000).selectExpr(
        "'eng' AS corpus", "1990 AS decade", *word_exprs
    )
    baseline, with_duplicates = (
        collect_rows(vocabulary_sizes(df), "distinct_pairs", "distinct_words")
        for df in (ngrams_df.coalesce(1), ngrams_df.union(ngrams_df).repartition(7))
    )
    assert (
        baseline == with_duplicates == [pytest.approx((400_000, 600_000), rel=0.05)] * 2
    )


def test_score_quantiles(spark, data_dir):
    exact_sql = f"""
    SELECT corpus, decade, list(npmi ORDER BY npmi) FROM ({sql.ARCHIVE_SCORES}) GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in fetch_sql_rows(data_dir, exact_sql)}
    estimated = defaultdict(list)
    quantiles = collect_rows(scores.approx_npmi_quantiles(spark, data_dir))
    for corpus, decade, pct, size, score in sorted(quantiles):
        sorted_scores = exact[corpus, decade]
        lower_rank = bisect_left(sorted_scores, score - 2e-9)
        upper_rank = bisect_right(sorted_scores, score + 2e-9)
        assert size == len(sorted_scores) and lower_rank < upper_rank
        assert (
            lower_rank <= (pct / 100 + 0.005) * size + 1
            and upper_rank >= (pct / 100 - 0.005) * size - 1
        )
        estimated[corpus, decade].append(score)
    assert estimated.keys() == exact.keys()
    assert all(
        len(values) == 6 and values == sorted(values) for values in estimated.values()
    )


def test_entity_reach(spark, data_dir):
    exact_sql = f"""
    SELECT entity_type, word, count(*), count(DISTINCT nullif(link, '')), count(DISTINCT file_id)
    FROM ({sql.RESULT_ENTITIES}) GROUP BY ALL
    """
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, exact_sql)}
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(entities.approx_entity_reach(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for key, (mention_count, *distinct_counts) in exact.items():
        assert estimated[key][0] == mention_count
        assert estimated[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=1)
