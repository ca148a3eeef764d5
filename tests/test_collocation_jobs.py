"""Tests for file-based collocation jobs: output, idempotent reruns and crash recovery."""

from dataclasses import replace

import pytest

from tests.awkward import write_table
from tests.examples import RECORDS
from tests.support import (
    assert_same_rows,
    crash_at,
    list_data_files,
    read_output_lines,
    collect_rows,
    write_lines,
)
from textlens.filesystem import Location
from textlens.operators.counting import count_lines
from textlens.operators.selection import Thresholds
from textlens.plans.collocations import run_collocation_job, select_from_saved_scores
from textlens.plans.incremental import CollocationStore, CountStore
from textlens.plans.staged import STAGES, StagedCollocationJob
from textlens.queries import collocations, counts
from textlens.sources.ngram_files import read_corpora, write_corpora
from textlens.sources.stop_lists import built_in_stop_words

STRICT_THRESHOLDS = Thresholds(0.5, 1.0)
EXPECTED_REPORT = ["2000 0.756470797\tred wine", "1990 0.627927496\tnew york"]


@pytest.fixture
def corpus(tmp_path):
    return write_lines(tmp_path / "input" / "records.txt", RECORDS + ["not a record"])


@pytest.mark.parametrize("file_format", ["escaped-text", "sequencefile"])
def test_records_round_trip_through_files(spark, frame, tmp_path, file_format):
    lines = [
        "a much longer line than the next\t1990\t4",
        "תל אביב\t1990\t4",
        "",
        ' "|,\\\r ',
    ]
    lines = ["\ufeffmark first\t1990\t4", "a\nb c\t1990\t4", "%0A %25\t1990\t4", *lines]
    keyed_lines = list(zip((7, 8, 9, 1, 2**40, -1, 0), lines, strict=True))
    rows = [(key, name, line) for name in ("heb", "a/b*") for key, line in keyed_lines]
    df = frame(rows, "record_id bigint, corpus string, raw_line string").coalesce(1)
    inputs = write_corpora(df, str(tmp_path), file_format)
    assert_same_rows(
        collect_rows(read_corpora(spark, inputs, file_format)),
        [row[1:] for row in rows],
    )


def test_plain_text_input_is_not_unescaped(spark, tmp_path):
    path = write_lines(tmp_path / "records.txt", ["%0A %25\t1990\t4"])
    assert collect_rows(read_corpora(spark, {"eng": path}, "text")) == [
        ("eng", "%0A %25\t1990\t4")
    ]


def test_file_and_table_sources_yield_same_pairs(spark, tmp_path):
    pairs = [("\ufeffxa", "b"), ("xa", "b"), ("x\na", "b")]
    rows = [(n, "eng", 1, f"{w1} {w2}\t1990\t4") for n, (w1, w2) in enumerate(pairs)]
    write_table(tmp_path, "ngram_lines", [*rows, (9, "eng", 1, "bad\nc d\tyear\t4")])
    write_table(tmp_path, "stop_words", [])
    collocations.stream_collocations(spark, str(tmp_path), f"{tmp_path}/service")
    result_dfs = [
        counts.ngram_load(spark, str(tmp_path)),
        counts.frequency_count(spark, str(tmp_path)).filter("count_level = 'pair'"),
        CountStore(spark, f"{tmp_path}/service").read(),
    ]
    assert [sorted(collect_rows(df, "w1", "w2")) for df in result_dfs] == [
        sorted(pairs)
    ] * 3


def test_sequence_files_have_long_keys_and_text_values(frame, tmp_path):
    df = frame([(1, "eng", "a b")], "record_id bigint, corpus string, raw_line string")
    write_corpora(df, str(tmp_path), "sequencefile")
    header = list_data_files(tmp_path)[0].read_bytes()[:80]
    assert (
        header.startswith(b"SEQ")
        and b"io.LongWritable" in header
        and b"io.Text" in header
    )


def test_rerun_overwrites_only_its_own_language_partition(
    spark, corpus, stop_words, tmp_path
):
    def run_job(language, thresholds):
        options = {"file_format": "text", "stop_words": stop_words}
        run_collocation_job(
            spark, {language: corpus}, str(tmp_path), thresholds, **options
        )

    for language in ("eng", "heb", "heb"):
        run_job(language, STRICT_THRESHOLDS)
    assert read_output_lines(tmp_path / "collocations/corpus=eng") == EXPECTED_REPORT
    run_job("eng", Thresholds(2, 2))
    assert read_output_lines(tmp_path / "collocations/corpus=eng") == []
    assert read_output_lines(tmp_path / "collocations/corpus=heb") == EXPECTED_REPORT
    assert (tmp_path / "input/records.txt").exists()


def test_selection_can_be_rerun_from_saved_scores(spark, corpus, stop_words, tmp_path):
    options = {"file_format": "text", "stop_words": stop_words, "keep_scores": True}
    run_collocation_job(
        spark, {"eng": corpus}, f"{tmp_path}/first", Thresholds(2, 2), **options
    )
    assert "hong kong 1990\t1.0" in read_output_lines(
        tmp_path / "first/score_lines/corpus=eng"
    )
    sums = dict(
        line.split("\t")
        for line in read_output_lines(tmp_path / "first/sum_lines/corpus=eng")
    )
    expected = {"2000": 1.021027, "1990": 1.783449, "1970": -0.051315}
    assert {
        decade: round(float(total), 6) for decade, total in sums.items()
    } == expected

    select_from_saved_scores(
        spark, str(tmp_path / "first"), str(tmp_path / "second"), STRICT_THRESHOLDS
    )
    assert (
        read_output_lines(tmp_path / "second/collocations/corpus=eng")
        == EXPECTED_REPORT
    )


def test_built_in_stop_lists(spark):
    entries = set(collect_rows(built_in_stop_words(spark, ["eng", "heb"])))
    assert {("eng", "the"), ("heb", "של"), ("heb", ".")} <= entries
    assert ("heb", "the") not in entries
    with pytest.raises(ValueError, match="no built-in stop list"):
        built_in_stop_words(spark, ["xyz"])


def test_staged_job_reruns_only_missing_or_stale_stages(
    spark, corpus, stop_words, tmp_path
):
    job = StagedCollocationJob(
        spark, {"eng": corpus}, str(tmp_path), STRICT_THRESHOLDS, stop_words
    )
    assert job.run(until="attach") == ["count", "attach"]
    with crash_at(Location, "create_json"):
        job.run()
    assert not (tmp_path / "sum_lines").exists()
    write_lines(
        tmp_path / "scores/corpus=eng/decade=1990/part-half-written", ["made-up debris"]
    )

    assert job.run() == ["score", "sum", "select"]
    assert job.run() == []
    assert sorted(collect_rows(job.report(), "line_no", "pair")) == [
        (1, "red wine"),
        (2, "new york"),
    ]
    assert replace(job, thresholds=Thresholds(0.7, 1.0)).run() == ["select"]
    assert read_output_lines(tmp_path / "collocations") == EXPECTED_REPORT[:1]
    assert replace(job, thresholds=Thresholds(2, 2)).run() == ["select"]
    assert job.report().isEmpty()

    job_with_new_stop_words = replace(job, stop_words=stop_words.limit(1))
    assert job_with_new_stop_words.run(until="count") == ["count"]
    assert job_with_new_stop_words.run() == list(STAGES[1:])


def test_delivery_is_counted_exactly_once_after_crash_and_replay(
    spark, records, stop_words, tmp_path
):
    def add_delivery(delivery_no, *lines):
        counts_df = count_lines(records(lines), stop_words)
        CountStore(spark, str(tmp_path)).add_delivery(counts_df, delivery_no)

    def read_stored_counts():
        counts_df = CountStore(spark, str(tmp_path)).read()
        return sorted(collect_rows(counts_df, "w1", "c12", "last_delivery"))

    add_delivery(2, "a b\t1990\t1", "c d\t1920\t0")
    with crash_at(Location, "create_json"):
        add_delivery(1, "a b\t1991\t10")
    assert read_stored_counts() == [("a", 1, 2), ("c", 0, 2)]
    add_delivery(1, "a b\t1991\t10")
    add_delivery(2, "a b\t1990\t1", "c d\t1920\t0")
    assert read_stored_counts() == [("a", 11, 2), ("c", 0, 2)]


def test_refresh_overwrites_only_affected_decades_even_with_empty_result(
    spark, records, stop_words, tmp_path
):
    store = CollocationStore(spark, str(tmp_path), STRICT_THRESHOLDS)
    store.refresh(count_lines(records(RECORDS), stop_words), "first")
    assert sorted(collect_rows(store.read(), "w2")) == [("wine",), ("york",)]
    unaffected_files = [
        path for path in store.read().inputFiles() if "eng-1990" in path
    ]

    # Raise every pair count in the 2000s to 10, making the words statistically independent.
    increments = {"red wine": 2, "fast wine": 10, "The wine": 10}
    increments |= {"red car": 8, "fast car": 4, "The car": 6}
    increments_df = count_lines(
        records([f"{pair}\t2001\t{n}" for pair, n in increments.items()]), stop_words
    )
    with crash_at(store.table, "replace"):
        store.refresh(increments_df, "second")
    for _ in range(2):
        store.refresh(increments_df, "second")
        assert collect_rows(store.read(), "w2") == [("york",)]
        assert store.read().inputFiles() == unaffected_files
        assert store.counts.read().groupBy().sum("c12").first()[0] == 147 + sum(
            increments.values()
        )
