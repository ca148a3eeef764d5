"""Tests for the physical plan properties that determine whether a job scales."""

import re
from unittest import mock

from pyspark.sql.functions import col

from textlens.operators import annotation
from textlens.operators.annotation import analyze_reviews
from textlens.queries import analysis, collocations, counts, intake, sarcasm, scores
from textlens.queries.shared import InputTables


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def get_shuffle_keys(plan: str) -> list[str]:
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\), ENSURE_REQUIREMENTS", plan
    )


def test_review_analysis_scans_and_tokenizes_once_without_shuffle(
    spark, sample_dir, capsys
):
    inputs = InputTables(spark, sample_dir)
    analyzed_df = analyze_reviews(
        inputs.table("review_tasks"), inputs.lexicon(), inputs.gazetteer()
    )
    plan = get_query_plan(analyzed_df.drop("sent_at"), capsys)
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert plan.count("regexp_extract_all(review_text") == 1
    assert not re.search(r"Python|Exchange|SortAggregate|sent_at", plan)


def test_small_input_is_repartitioned_and_tokenized_once(spark, sample_dir, capsys):
    plan = get_query_plan(analysis.analyze_reviews(spark, sample_dir), capsys)
    assert plan.count("Exchange") == plan.count("regexp_extract_all(review_text") == 1


def test_tokens_are_prefiltered_for_large_lookup_joins(
    spark, sample_dir, large_data_plans, capsys
):
    inputs = InputTables(spark, sample_dir)
    tasks_df = inputs.table("review_tasks")
    with mock.patch.object(
        annotation, "skew_join", wraps=annotation.skew_join
    ) as join_spy:
        analyzed_df = analyze_reviews(tasks_df, inputs.lexicon(), inputs.gazetteer())
    assert not re.search(
        r"regexp_extract_all|SortAggregate", get_query_plan(analyzed_df, capsys)
    )
    assert join_spy.call_count == 2
    for tokens_df, lookup_df, _ in (call.args for call in join_spy.call_args_list):
        assert tokens_df.count() < 2 * tokens_df.join(lookup_df, "word").count()


def test_each_json_line_is_parsed_once(spark, sample_dir, capsys):
    profile_df = sarcasm.product_sarcasm_profile(spark, sample_dir)
    assert get_query_plan(profile_df, capsys).count("from_json(") == 1
    counts_with_total_df = intake.review_counts(spark, sample_dir)
    counts_with_total_df.collect()
    assert "ReusedExchange" in get_query_plan(counts_with_total_df, capsys)


def test_counts_use_pushdown_partial_aggregation_and_one_shuffle(
    spark, sample_dir, capsys
):
    plan = get_query_plan(InputTables(spark, sample_dir).archive_counts(), capsys)
    assert "PushedFilters: [IsNotNull(w1)" in plan and "page_count" not in plan
    assert "partial_sum" in plan and len(get_shuffle_keys(plan)) == 1


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(collocations.frequent_collocations(spark, sample_dir), capsys)
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)


def test_large_word_tables_are_salted_not_broadcast(
    spark, awkward_dir, large_data_plans, capsys
):
    plan = get_query_plan(scores.collocation_significance(spark, awkward_dir), capsys)
    shuffle_keys = get_shuffle_keys(plan)
    first_word_keys = [key for key in shuffle_keys if key.startswith("w1")]
    assert len(first_word_keys) == 2 and all("_salt" in key for key in first_word_keys)
    assert all("_salt" in key for key in shuffle_keys if key.startswith("decade"))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_decade_filter_prunes_partitions(spark, awkward_dir, capsys):
    nineties_df = counts.ngram_load(spark, awkward_dir).filter(col("decade") == 1990)
    assert re.search(
        r"PartitionFilters: \[.*decade#\d+ = 1990", get_query_plan(nineties_df, capsys)
    )
