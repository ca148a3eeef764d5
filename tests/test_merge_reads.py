"""Tests that a merge sizes its tasks without a table scan to count rows. All data is synthetic."""

import json
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, count_rows_read, write_lines
from textlens.filesystem import Location, partition_name
from textlens.operators.selection import Thresholds
from textlens.sources import versioned
from textlens.sources.versioned import VersionedTable
from textlens.streaming.collocations import CollocationService

COUNTS_SCHEMA = "k string, id int, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    return partial(VersionedTable, spark, str(tmp_path), COUNTS_SCHEMA, ["k"])


@pytest.fixture
def add(table, frame):
    agg_exprs = [F.sum("n").alias("n")]
    return lambda rows, change_id: table().upsert(
        frame(rows, COUNTS_SCHEMA), change_id, ["k", "id"], agg_exprs
    )


def get_row_counts(table):
    return table.row_counts(table.parts())


def test_streaming_merge_sizes_tasks_without_extra_scan(spark, stop_words, tmp_path):
    lines = [f"a{n // 50} b{n % 50}\t1990\t2" for n in range(2000)]
    service_dirs = f"{tmp_path}/in", f"{tmp_path}/out"
    for delivery_no in (1, 2):
        write_lines(
            tmp_path / f"in/delivery_no={delivery_no}/corpus=eng/records.txt", lines
        )
        service = CollocationService(
            spark, *service_dirs, stop_words, Thresholds(0.0, 1.0)
        )
        rows_read = count_rows_read(spark, service.drain)
    # Eight scans: input lines, new counts, existing counts, two for scoring, three for selection.
    assert 8 * len(lines) <= rows_read < 8.5 * len(lines)
    assert collect_rows(service.collocations(), "c12") == [(4,)] * len(lines)


def test_manifest_row_counts_handle_nulls_duplicates_and_empty_input(spark, table, add):
    add([(None, 1, 1), ("", 1, 1), ("a/b", None, 1), ("kept", 1, 1)], "first")
    add([(None, 1, 1), (None, 1, 1), ("a/b", None, 1), ("a/b", 2, None)], "second")
    assert add([], "empty") == set()
    expected_rows = [
        (None, 1, 3),
        ("", 1, 1),
        ("a/b", None, 2),
        ("a/b", 2, None),
        ("kept", 1, 1),
    ]
    assert sorted(collect_rows(table().read()), key=repr) == sorted(
        expected_rows, key=repr
    )
    expected_counts = {"": 2, "a/b": 2, "kept": 1}
    assert get_row_counts(table()) == {
        partition_name("part", k): n for k, n in expected_counts.items()
    }
    assert count_rows_read(spark, lambda: get_row_counts(table())) == 0


def test_replace_updates_partition_row_counts(table, add, frame):
    add([("a", 1, 1), ("b", 1, 1), ("c", 1, 1)], "first")
    table().replace(
        frame([("a", 1, 1), ("a", 2, 1)], COUNTS_SCHEMA), "second", ["part=b"]
    )
    assert table().row_counts(["part=a", "part=b"]) == {"part=a": 2, "part=b": 0}


def test_upsert_supports_manifest_without_row_counts(spark, table, add, tmp_path):
    add([("a", 1, 1), ("b", 1, 1)], "first")
    manifest = json.loads((tmp_path / "_versions/1.json").read_text())
    del manifest["rows"]
    Location(spark, f"{tmp_path}/_versions/2.json").create_json(manifest)
    add([("a", 1, 1), ("a", 2, 1)], "second")
    assert sorted(collect_rows(table().read())) == [
        ("a", 1, 2),
        ("a", 2, 1),
        ("b", 1, 1),
    ]
    assert get_row_counts(table()) == {"part=a": 2, "part=b": 1}


@pytest.mark.parametrize("room", [3, 12])
def test_upsert_covers_all_partitions_regardless_of_tracking_limit(table, add, room):
    rows = [(str(k), row_id, 1) for k in range(12) for row_id in range(k + 1)]
    with mock.patch.object(versioned, "_MAX_TALLIED_PARTS", room):
        for change_id in ("first", "second"):
            assert len(add(rows, change_id)) == 12
    assert collect_rows(table().read(), "n") == [(2,)] * len(rows)
    assert get_row_counts(table()) == {f"part={k}": k + 1 for k in range(12)}
