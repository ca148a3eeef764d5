from collections import defaultdict
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.awkward import NGRAM_ONLY_WORDS, WORDS
from tests.support import (
    assert_same_rows,
    read_output_lines,
    collect_rows,
    settings,
    write_lines,
)
from textlens.filesystem import partition_folder
from textlens.scratch import materialize, scratch_scope, get_checkpoint_dir
from textlens.sources import versioned
from textlens.sources.collocation_files import COUNT_LINES, SCORE_LINES
from textlens.sources.tables import read_word_list
from textlens.sources.versioned import TieredTable, VersionedTable

COUNTS_SCHEMA = "k string, n bigint"


def get_input_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialized_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_dir = get_input_folder(materialize(spark.range(2)))
        assert materialize(outer_df) is outer_df
        assert inner_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not inner_dir.exists()
    assert outer_df.count() == 3


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_partition_folder_matches_spark_partition_paths(frame, tmp_path):
    values = [
        "",
        "תל",
        "".join(map(chr, range(1, 64))),
        "".join(map(chr, range(64, 128))),
    ]
    df = frame([(value, 1) for value in values], "key string, n int")
    df.write.partitionBy("key").parquet(str(tmp_path / "t"))
    assert all(
        Path(partition_folder(f"{tmp_path}/t", "key", value)).is_dir()
        for value in values
    )


def test_text_table_round_trip_preserves_words_and_score_precision(frame, tmp_path):
    words = [word for word in WORDS + NGRAM_ONLY_WORDS if word] + ["%2520", "\r", "%"]
    rows = [
        ("eng", word, word, 1990, -1 / 3 * 10.0**-i) for i, word in enumerate(words)
    ]
    stored_df = SCORE_LINES.store(frame(rows, SCORE_LINES.schema), str(tmp_path))
    assert sorted(collect_rows(stored_df)) == sorted(rows)


def test_empty_text_table_preserves_schema(frame, tmp_path):
    empty_df = frame([], COUNT_LINES.schema)
    stored_df = COUNT_LINES.store(empty_df, str(tmp_path))
    assert stored_df.isEmpty() and stored_df.dtypes == empty_df.dtypes


def test_overwrite_is_opt_in_and_replaces_all_partitions(spark, frame, tmp_path):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for decade in (1980, 1990):
            counts_df = frame([("eng", decade, "a", "b", 4)], COUNT_LINES.schema)
            COUNT_LINES.write(counts_df, str(tmp_path), replace=True)
    with pytest.raises(AnalysisException, match="already exists"):
        COUNT_LINES.write(counts_df.limit(0), str(tmp_path))
    assert read_output_lines(tmp_path) == ["a\tb\t4"]
    assert read_output_lines(tmp_path / "count_lines/corpus=eng/decade=1990") == [
        "a\tb\t4"
    ]


def test_read_word_list_preserves_text_and_rejects_conflicting_values(spark, tmp_path):
    schema = "word string, weight int"
    valid_path = write_lines(tmp_path / "good.tsv", ['"\t1', "# a \t-2", '"\t1'])
    assert_same_rows(
        collect_rows(read_word_list(spark, valid_path, schema)),
        [('"', 1), ("# a ", -2)],
    )
    with pytest.raises(ValueError, match="different values"):
        read_word_list(
            spark, write_lines(tmp_path / "bad.tsv", ["a\t1", "a\t2"]), schema
        )


def test_versioned_table_deletes_only_obsolete_folders_from_current_run(
    spark, frame, tmp_path
):
    def upsert_count(table, change_id):
        table.upsert(
            frame([("a", 1)], COUNTS_SCHEMA), change_id, ["k"], [F.sum("n").alias("n")]
        )

    with mock.patch.object(versioned, "_own_folders", defaultdict(list)):
        previous_run_table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["k"])
    open_table = partial(VersionedTable, spark, str(tmp_path), COUNTS_SCHEMA, ["k"])
    current_run_table = open_table()
    assert previous_run_table.is_new() and previous_run_table.read().isEmpty()
    upsert_count(previous_run_table, "one")
    [previous_run_dir] = tmp_path.glob("data-*")
    for change_id in ("two", "three"):
        upsert_count(open_table(), change_id)
    snapshot_df = current_run_table.read()
    upsert_count(current_run_table, "four")

    assert (
        collect_rows(current_run_table.read())
        == collect_rows(previous_run_table.read())
        == [("a", 4)]
    )
    assert collect_rows(snapshot_df) == [("a", 3)]
    assert len(list(tmp_path.glob("data-*"))) == 3
    assert set(current_run_table.obsolete_folders()) == {
        str(previous_run_dir),
        str(get_input_folder(snapshot_df).parent),
    }


def test_small_appends_do_not_rewrite_large_tiered_table(spark, frame, tmp_path):
    open_table = partial(TieredTable, spark, str(tmp_path), COUNTS_SCHEMA)
    open_table().add(frame([("old", n) for n in range(1000)], COUNTS_SCHEMA), "history")
    initial_files = set(open_table().read().inputFiles())
    for batch_id in range(20):
        for _ in range(2):
            open_table().add(
                frame([("new", batch_id)], COUNTS_SCHEMA), f"batch {batch_id}"
            )
        current_files = set(open_table().read().inputFiles())
        assert initial_files < current_files and len(current_files - initial_files) <= 4
    assert open_table().read().count() == 1020
    assert len(list(tmp_path.glob("data-*"))) <= 6
    assert max(path.stat().st_size for path in tmp_path.glob("_versions/*.json")) < 500
