"""Tests for counting and scoring bigrams in size-bounded partitions. All texts are synthetic."""

from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    crash_at,
    reference_npmi_scores,
    collect_rows,
    settings,
)
from textlens.operators import partitioning, phrases
from textlens.operators.phrases import collocations_by_language
from textlens.operators.selection import Thresholds, collocations_from_counts
from textlens.operators.text import token_windows
from textlens.scratch import materialize, scanned_bytes
from textlens.sources.tables import SCHEMAS

PERMISSIVE_THRESHOLDS = Thresholds(-1, 0)


def word(number):
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def count_rows_per_partition(df):
    return [
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    ]


def test_partition_count_scales_with_text_size(spark, frame):
    rows = [
        (n, f"{word(n // 2)} {word(n)}" if n % 3 else "a copy", "en")
        for n in range(3000)
    ]
    documents_df = materialize(frame(rows, SCHEMAS["documents"]).coalesce(1))
    min_partitions = spark.sparkContext.defaultParallelism + 30
    bytes_per_task = scanned_bytes(documents_df) // min_partitions
    partition_sizes = []

    def tokenize_spy(texts_df, column):
        partition_sizes.append(count_rows_per_partition(texts_df))
        return token_windows(texts_df, column)

    def score_spy(counts_df, *args):
        partition_sizes.append(count_rows_per_partition(counts_df))
        return collocations_from_counts(counts_df, *args)

    with (
        settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
        mock.patch.object(
            partitioning, "_TEXT_BYTES_PER_TASK", bytes_per_task, create=True
        ),
        mock.patch.multiple(
            phrases, token_windows=tokenize_spy, collocations_from_counts=score_spy
        ),
    ):
        collocations_by_language(documents_df, ["the"], PERMISSIVE_THRESHOLDS)
    assert [sum(sizes) for sizes in partition_sizes] == [3000, 2001]
    assert all(
        len(sizes) >= min_partitions and max(sizes) < 200 for sizes in partition_sizes
    )


@pytest.mark.parametrize("has_size", [True, False])
def test_edge_case_documents_are_counted_correctly(spark, frame, has_size):
    texts = ["red wine, red wine", "red rose of June", None, "", "lone"]
    languages = ["en", "", None]
    rows = 2 * [(1, text, lang) for text in texts for lang in languages]
    documents_df = (frame if has_size else spark.createDataFrame)(
        rows, SCHEMAS["documents"]
    )
    counts = {("red", "wine"): 4, ("wine", "red"): 2, ("red", "rose"): 2}
    scored_pairs = [
        (*pair, counts[pair], npmi)
        for pair, npmi in reference_npmi_scores(counts).items()
        if npmi < 1
    ]
    collocations_df = collocations_by_language(
        documents_df, ["of"], PERMISSIVE_THRESHOLDS
    )
    expected = [(lang, *pair) for lang in languages for pair in scored_pairs]
    assert_same_rows(
        collect_rows(collocations_df, "lang", "w1", "w2", "c12", "npmi"), expected
    )


def test_empty_input_returns_no_collocations(frame):
    assert collocations_by_language(
        frame([], SCHEMAS["documents"]), ["of"], PERMISSIVE_THRESHOLDS
    ).isEmpty()


def test_failed_job_leaves_session_config_unchanged(spark, frame):
    documents_df = frame([(1, "red wine", "en")], SCHEMAS["documents"])
    original_conf = dict(spark.conf.getAll)
    with crash_at(phrases, "collocations_from_counts"):
        collocations_by_language(documents_df, ["of"], PERMISSIVE_THRESHOLDS)
    assert dict(spark.conf.getAll) == original_conf
