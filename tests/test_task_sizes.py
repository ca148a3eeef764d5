"""Tests for how jobs partition work into tasks as input size grows. All texts are synthetic."""

from unittest import mock

import pytest

from tests.awkward import START, write_table
from tests.examples import CLEAN_FILE
from tests.support import collect_rows, settings, write_lines
from textlens.operators.sarcasm import cue_phrases
from textlens.operators.selection import Thresholds
from textlens.plans.incremental import CollocationStore, CountStore
from textlens.settings import ROWS_PER_KEY
from textlens.sources.report_files import read_review_summary
from textlens.streaming.answers import PublishingService
from textlens.streaming.collocations import CollocationService
from textlens.streaming.reviews import ReportService


@pytest.fixture
def stage_sizes(spark):
    """Return a function that collects the distinct task counts of stages since the test began."""
    tracker = spark.sparkContext.statusTracker()

    def run_marker_job():
        spark.range(1, numPartitions=1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return max(tracker.getJobIdsForGroup())

    def get_task_counts():
        jobs = filter(
            None, map(tracker.getJobInfo, range(first_job_id, run_marker_job()))
        )
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return {stage.numTasks for stage in stages if stage}

    first_job_id = run_marker_job()
    return get_task_counts


def test_report_service_avoids_one_task_per_file(
    spark, annotator, tmp_path, stage_sizes
):
    num_files = 10 * spark.sparkContext.defaultParallelism + 40
    for file_id in range(num_files):
        write_lines(tmp_path / f"in/file_id={file_id}/lines", CLEAN_FILE)
    service = ReportService(spark, f"{tmp_path}/in", f"{tmp_path}/out", annotator)
    with mock.patch(
        "textlens.sources.report_files.part_replacing_writer"
    ) as mock_writer:
        with settings(
            spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "32"}
        ):
            service.drain()
    assert collect_rows(service.ledger(), "reviews") == [(3,)] * num_files
    assert max(stage_sizes()) < num_files and not mock_writer.called


@pytest.fixture
def many_counts(frame):
    rows = [("eng", 1990, f"a{n // 2}", f"b{n}", 2) for n in range(370)]
    return frame(rows, "corpus string, decade int, w1 string, w2 string, c12 bigint")


def test_merge_tasks_scale_with_row_count(spark, many_counts, tmp_path, stage_sizes):
    store = CountStore(spark, str(tmp_path))
    with settings(spark, {ROWS_PER_KEY.key: "20"}):
        for delivery_no in (1, 2):
            store.add_delivery(many_counts, delivery_no)
    assert {19, 37} <= stage_sizes()
    assert collect_rows(store.read(), "c12", "last_delivery") == [(4, 2)] * 370


def test_additional_result_overwrites_summary_in_place(spark, frame, tmp_path):
    expected_counts_df = frame([(1, 1)], "file_id bigint, expected bigint")
    for result_id in (1, 2):
        result_row = (result_id, 1, "a", 5, "Negative", None, START)
        write_table(
            tmp_path / "in", "review_results", [result_row], f"arrival-{result_id}"
        )
        PublishingService(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", expected_counts_df
        ).drain()
        [summary_file] = (tmp_path / "out/summaries/file_id=1").iterdir()
        assert summary_file.read_text() == "a,red,[],Sarcasm is detected\n" * result_id


def test_cue_phrases_avoids_grouping_by_review_and_bigram(frame, capsys):
    reviews = [(1, "Good box, GOOD box! Yes. 7")] * 3 + [
        (5, "Good box"),
        (5, "Yes"),
        (5, None),
    ]
    rows = [(task_id, *review) for task_id, review in enumerate(reviews)]
    tasks_df = frame(rows, "task_id long, rating int, review_text string")
    cues_df = cue_phrases(tasks_df, frame([("good", 3)], "word string, weight int"))
    cues_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert not [
        line
        for line in plan_lines
        if "Aggregate(keys=[task_id" in line and "w1" in line
    ]
    counts = collect_rows(cues_df.sort("place"), "w1", "w2", "reviews", "sarcastic")
    assert counts == [("box", "good", 3, 3), ("good", "box", 4, 3)]


def test_refresh_tasks_scale_with_row_count(spark, many_counts, tmp_path, stage_sizes):
    store = CollocationStore(spark, str(tmp_path), Thresholds(0.5, 1.0))
    with settings(spark, {ROWS_PER_KEY.key: "20"}):
        store.refresh(many_counts, "first")
    assert 19 in stage_sizes() and store.read().count() == 370


def test_micro_batch_tasks_scale_with_row_count(
    spark, stop_words, tmp_path, stage_sizes
):
    lines = [f"a{n // 2} b{n}\t1990\t2" for n in range(370)]
    write_lines(tmp_path / "in/delivery_no=1/corpus=eng/records.txt", lines)
    folders = f"{tmp_path}/in", f"{tmp_path}/out"
    service = CollocationService(spark, *folders, stop_words, Thresholds(0.5, 1.0))
    with settings(spark, {ROWS_PER_KEY.key: "20"}):
        service.drain()
    assert 19 in stage_sizes() and service.collocations().count() == 370


def test_summary_listing_avoids_one_task_per_file(spark, tmp_path, stage_sizes):
    num_files = 10 * spark.sparkContext.defaultParallelism + 40
    for file_id in range(num_files):
        write_lines(tmp_path / f"summaries/file_id={file_id}/part-0", ["a,b,c,d"])
    with settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "32"}
    ):
        assert read_review_summary(spark, str(tmp_path)).count() == num_files
    assert max(stage_sizes()) < num_files
