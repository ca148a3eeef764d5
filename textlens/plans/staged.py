"""The collocation job as five persisted stages, so long runs can resume after a failure."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from textlens.filesystem import Location
from textlens.operators.counting import count_lines
from textlens.operators.scoring import (
    attach_npmi_sums,
    npmi_sums,
    with_relative_npmi,
    score_marginals,
    with_marginals,
)
from textlens.operators.selection import TOP_SCORES, Thresholds, select_collocations
from textlens.scratch import materialize, scratch_scope
from textlens.sources.collocation_files import (
    COUNTS,
    MARGINALS,
    REPORT,
    SCORES,
    SUM_LINES,
    read_collocations,
    write_collocations,
)
from textlens.sources.ngram_files import read_corpora
from textlens.sources.stored import StoredTable

STAGES = ("count", "attach", "score", "sum", "select")


@dataclass
class StagedCollocationJob:
    """Resumable job in which each stage reads upstream results persisted under ``output``.

    A completed stage writes a marker file to its output directory, recording its settings and the
    upstream stage's run ID. A stage is rerun if its marker is missing or stale: after a mid-stage
    interruption, a settings change or an upstream rerun. Input files are assumed to be immutable.
    """

    spark: SparkSession
    inputs: Mapping[str, str]
    output: str
    thresholds: Thresholds
    stop_words: DataFrame
    file_format: str = "text"
    top_scores: int = TOP_SCORES

    def run(self, until: str = STAGES[-1]) -> list[str]:
        """Run incomplete or stale stages through ``until`` and return the names of those that ran.

        If a stage fails, its exception propagates and no downstream stage runs.
        """
        selection_settings = {**asdict(self.thresholds), "top_scores": self.top_scores}
        stage_specs = {
            "count": (self._count, COUNTS.name, self._input_settings()),
            "attach": (self._attach, MARGINALS.name, {}),
            "score": (self._score, SCORES.name, {}),
            "sum": (self._sum, SUM_LINES.name, {}),
            "select": (self._select, REPORT, selection_settings),
        }
        executed_stages, upstream_run_id = [], None
        for stage in STAGES[: STAGES.index(until) + 1]:
            run_stage, stage_dir, settings = stage_specs[stage]
            fingerprint = {"settings": settings, "previous_run": upstream_run_id}
            marker = Location(self.spark, f"{self.output}/{stage_dir}/_FINISHED")
            if not marker.exists() or marker.read_json()["basis"] != fingerprint:
                with scratch_scope():
                    run_stage()
                marker.create_json({"basis": fingerprint, "run": uuid4().hex})
                executed_stages.append(stage)
            upstream_run_id = marker.read_json()["run"]
        return executed_stages

    def report(self) -> DataFrame:
        """Read the final report, with one row per stored line."""
        return read_collocations(self.spark, self.output)

    def _input_settings(self) -> dict:
        checksum = F.sum(xxhash64(*sorted(self.stop_words.columns)).cast("decimal(38)"))
        return {
            "inputs": dict(self.inputs),
            "file_format": self.file_format,
            "stop_words": str(self.stop_words.agg(checksum).first()[0]),
        }

    def _count(self) -> None:
        lines = read_corpora(self.spark, self.inputs, self.file_format)
        self._write(COUNTS, count_lines(lines, self.stop_words))

    def _attach(self) -> None:
        self._write(MARGINALS, with_marginals(self._read(COUNTS)))

    def _score(self) -> None:
        self._write(SCORES, score_marginals(self._read(MARGINALS)))

    def _sum(self) -> None:
        self._write(SUM_LINES, npmi_sums(self._read(SCORES)))

    def _select(self) -> None:
        relative_scores = with_relative_npmi(
            attach_npmi_sums(self._read(SCORES), self._read(SUM_LINES))
        )
        collocations = select_collocations(
            relative_scores, self.thresholds, top_scores=self.top_scores
        )
        write_collocations(materialize(collocations), self.output)

    def _read(self, table: StoredTable) -> DataFrame:
        return table.read(self.spark, self.output)

    def _write(self, table: StoredTable, df: DataFrame) -> None:
        table.write(df, self.output, replace=True)
