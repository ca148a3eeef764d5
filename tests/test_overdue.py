"""Tests for detecting tasks with no response by the deadline. All messages are synthetic."""

import random
from datetime import timedelta
from unittest import mock

from tests.awkward import START
from tests.support import collect_rows
from textlens.operators import progress
from textlens.operators.progress import CLOCK_TOLERANCE, DEADLINE, find_overdue_tasks
from textlens.sources.queues import DailyLog

MESSAGE_SCHEMA = "file_id bigint, link string, sent_at timestamp_ntz"


def overdue(frame, tasks, responses):
    tasks_df = frame(
        [(n, *task) for n, task in enumerate(tasks)],
        f"task_id bigint, {MESSAGE_SCHEMA}",
    )
    overdue_df = find_overdue_tasks(tasks_df, frame(responses, MESSAGE_SCHEMA))
    return sorted(task_id for (task_id,) in collect_rows(overdue_df, "task_id"))


def test_on_time_tasks_are_filtered_out_before_join(frame):
    tasks = [(1, f"link {n}", START + timedelta(minutes=n)) for n in range(200)]
    with mock.patch.object(progress, "skew_join", wraps=progress.skew_join) as join_spy:
        assert overdue(frame, tasks, tasks[2:]) == [0, 1]
    assert join_spy.call_args.args[1].count() == 2


def test_overdue_tasks_match_brute_force(frame, either_plan):
    rng = random.Random(4)

    def make_message():
        sent_at = START + timedelta(minutes=rng.randrange(900))
        values = rng.choice([1, 2]), rng.choice("ab"), sent_at
        return tuple(None if rng.random() < 0.1 else value for value in values)

    def is_on_time_match(response, task):
        keys_match = None not in response + task and response[:2] == task[:2]
        return keys_match and -CLOCK_TOLERANCE <= response[2] - task[2] <= DEADLINE

    tasks = [make_message() for _ in range(1500)]
    responses = [make_message() for _ in range(70)]
    expected = [
        n
        for n, task in enumerate(tasks)
        if not any(is_on_time_match(r, task) for r in responses)
    ]
    assert overdue(frame, tasks, responses) == expected


def test_daily_log_read_can_exclude_current_batch(spark, frame, tmp_path):
    log = DailyLog(spark, str(tmp_path), MESSAGE_SCHEMA)
    for batch_id in (0, 1):
        log.write(frame([(batch_id, "a", START)], MESSAGE_SCHEMA), batch_id)
    days = [int(path.name.removeprefix("day=")) for path in tmp_path.glob("day=*")]
    assert collect_rows(log.read(days, before=1)) == [(0, "a", START)]
    assert log.read(days).count() == 2
