"""Assertion helpers and pure-Python text processing references for validating Spark results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pytest
import regex

from textlens.settings import BROADCAST_BYTES, ROWS_PER_KEY
from textlens.sources.tables import SCHEMAS

# Force large-table query plans on small inputs: disable broadcasts and split any key with more
# than a few rows as if it were skewed.
LARGE_DATA_CONF = {
    BROADCAST_BYTES.key: "-1",
    ROWS_PER_KEY.key: "9",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_rows(df, *columns) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [
        tuple(
            v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for v in row.values()
        )
        for row in table.to_pylist()
    ]


def count_rows_read(spark, action) -> int:
    """Run ``action`` and return the number of input records read by Spark tasks."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().nextJobId()
    action()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().nextJobId())
    )
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def assert_same_rows(actual, expected, tolerance=2e-9):
    """Assert that rows are equal as multisets, allowing float rounding within ``tolerance``."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 5) for value in row if isinstance(value, float)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for left, right in zip(actual_row, expected_row, strict=True):
            if isinstance(left, float) and isinstance(right, float):
                assert math.isclose(left, right, abs_tol=tolerance), (
                    actual_row,
                    expected_row,
                )
            else:
                assert left == right, (actual_row, expected_row)


def run_sql(data_dir, statement) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def fetch_sql_rows(data_dir, statement) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def write_lines(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


@contextmanager
def crash_at(owner, name):
    """Patch a function to raise an error and assert that the block propagates it."""
    with mock.patch.object(owner, name, side_effect=OSError("simulated crash")):
        with pytest.raises(Exception, match="simulated crash"):
            yield


def list_data_files(directory) -> list[Path]:
    return sorted(Path(directory).rglob("part-*"))


def read_output_text(directory) -> str:
    """Return the concatenated contents of a directory's part files, sorted by path."""
    return "".join(path.read_bytes().decode() for path in list_data_files(directory))


def read_output_lines(directory) -> list[str]:
    return read_output_text(directory).split("\n")[:-1]


def reference_sentences(text) -> list[str]:
    sentences, start = [], 0
    for i in range(1, len(text or "")):
        if text[i - 1] in ".!?" and text[i] in " \t\r\n":
            sentences.append(text[start:i])
            start = i
    sentences.append((text or "")[start:])
    return [
        sentence.strip(" \t\r\n") for sentence in sentences if sentence.strip(" \t\r\n")
    ]


def reference_tokens(text) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}]+", text)


def reference_sentence_tokens(texts) -> list[list[str]]:
    """Split texts into sentences and return the lowercase tokens of each sentence."""
    sentences = (sentence for text in texts for sentence in reference_sentences(text))
    return [
        [token.lower() for token in reference_tokens(sentence)]
        for sentence in sentences
    ]


def reference_npmi_scores(pair_counts) -> dict:
    """Compute each pair's NPMI from a mapping of pairs to counts."""
    first_counts = Counter()
    second_counts = Counter()
    total = sum(pair_counts.values())
    for (first, second), count in pair_counts.items():
        first_counts[first] += count
        second_counts[second] += count
    return {
        (a, b): round(
            math.log(c * total / (first_counts[a] * second_counts[b]))
            / -math.log(c / total),
            9,
        )
        for (a, b), c in pair_counts.items()
        if 0 < c < total
    }
