"""Tests for skew-aware joins and rankings, which distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    least,
    lit,
    md5,
    repeat,
    struct,
)

from tests.support import assert_same_rows, collect_rows, settings
from textlens.operators.joins import (
    HotKeys,
    is_broadcastable,
    measured,
    filter_by_ids,
    skew_join,
)
from textlens.operators.ranking import with_row_number, top_n
from textlens.operators.selection import rank_scores
from textlens.scratch import materialize, size_in_bytes
from textlens.settings import BROADCAST_BYTES


@pytest.fixture(scope="module")
def skewed(frame):
    rng = random.Random(1)
    keys = (
        ["hot"] * 300
        + [None] * 100
        + ["unlisted"] * 100
        + [f"k{n}" for n in range(200)] * 2
    )
    return frame(
        [(key, rng.randrange(10_000)) for key in keys], "key string, value int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_regular_join(frame, skewed, either_plan, how):
    lookup_df = frame(
        [("hot", 1), ("hot", 2), ("k1", 3), ("idle", 4), (None, 5)], "key string, x int"
    )
    actual_df = skew_join(skewed, lookup_df, ["key"], how)
    expected_df = skewed.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_salting_is_balanced_and_limited_to_hot_keys(skewed, large_data_plans):
    hot_keys = HotKeys.of(skewed, ["key"])
    bucket_counts = collect_rows(
        hot_keys.scatter(skewed).groupBy(hot_keys.join_keys).count()
    )
    assert max(count for *_, count in bucket_counts) < 25
    assert {salt for key, salt, _ in bucket_counts if key and key.startswith("k")} == {
        0
    }


def test_derived_table_is_broadcastable_only_after_size_is_measured(spark):
    with settings(spark, {BROADCAST_BYTES.key: "20000"}):
        large_df = spark.range(100_000)
        small_df = large_df.filter("id < 3")
        assert not is_broadcastable(small_df)
        assert is_broadcastable(measured(small_df))
        assert not is_broadcastable(measured(large_df))


def test_large_table_with_small_compressed_size_is_not_broadcast(spark):
    compressible_df = materialize(
        spark.range(30_000_000).select(lit("same").alias("key"))
    )
    assert size_in_bytes(compressible_df) < BROADCAST_BYTES.default
    assert not is_broadcastable(compressible_df)


def test_broadcast_size_estimate_uses_actual_column_width(spark):
    narrow_columns = {f"c{n}": lit(n) for n in range(30)}
    wide_column = repeat(md5(col("id").cast("string")), 1000)
    df = materialize(
        spark.range(1000).withColumns({**narrow_columns, "wide": wide_column})
    )
    assert is_broadcastable(df.select("id"))
    for column in (col("wide"), array(struct("wide")), create_map("id", "wide")):
        assert not is_broadcastable(df.select(column.alias("value")))


def test_identical_rows_are_distributed_across_salt_buckets(spark, large_data_plans):
    df = spark.range(800, numPartitions=16).select(lit("hot").alias("key"))
    hot_keys = HotKeys.of(df, ["key"])
    assert max(
        collect_rows(hot_keys.scatter(df).groupBy(hot_keys.join_keys).count(), "count")
    ) <= (150,)


def test_number_of_salted_hot_keys_is_not_capped(spark, large_data_plans):
    key_counts_df = spark.range(12_000).withColumn("rows", lit(10))
    assert (
        HotKeys(key_counts_df, ["id"], "rows").replicate(key_counts_df).count()
        == 24_000
    )


def test_filter_by_ids_keeps_matching_rows(spark, frame):
    ids_df = frame([(2,), (5,)], "id bigint")
    assert sorted(collect_rows(filter_by_ids(spark.range(9), ids_df, "id"))) == [
        (2,),
        (5,),
    ]
    assert filter_by_ids(spark.range(9), frame([], "id bigint"), "id").isEmpty()


def test_row_numbers_are_consecutive_across_range_partitions(
    spark, skewed, either_plan
):
    df = skewed.dropna().withColumn("value", least("value", lit(5000)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_rows(with_row_number(df, ["key"], ["value"]))
    values_by_key = {}
    for key, value in sorted(collect_rows(df)):
        values_by_key.setdefault(key, []).append(value)
    expected = [
        (key, value, n)
        for key in values_by_key
        for n, value in enumerate(values_by_key[key], 1)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("places", [3, 1200])
def test_top_n_below_and_above_window_group_limit_threshold(spark, places):
    df = spark.range(3000).withColumn("group", col("id") >= 2998)
    actual = collect_rows(top_n(df, ["group"], ["id"], places), "id", "place")
    assert sorted(actual) == [(n, n + 1) for n in range(places)] + [
        (2998, 1),
        (2999, 2),
    ]


def test_rank_scores_matches_dense_rank(frame, either_plan):
    rng = random.Random(2)
    scores = (
        [1.0] * 100
        + [-1.0, 0.0, 0.5]
        + [round(rng.uniform(-1, 1), 3) for _ in range(600)]
    )
    rows = [(rng.choice("ab"), score) for score in scores]
    expected = [
        (g, s, 1 + len({t for h, t in rows if h == g and t > s})) for g, s in rows
    ]
    assert_same_rows(
        collect_rows(rank_scores(frame(rows, "g string, npmi double"), ["g"])), expected
    )
