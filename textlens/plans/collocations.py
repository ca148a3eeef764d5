"""Run the collocation job end to end, or rerun only the selection step on saved scores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from textlens.functions.association import round_score
from textlens.operators.counting import DECADE_KEYS, count_lines
from textlens.operators.scoring import attach_npmi_sums, with_relative_npmi, score_pairs
from textlens.operators.selection import (
    TOP_SCORES,
    Thresholds,
    select_collocations,
    materialize_scores,
    with_npmi_shares,
)
from textlens.scratch import materialize
from textlens.sources.collocation_files import (
    SCORE_LINES,
    SUM_LINES,
    write_collocations,
)
from textlens.sources.ngram_files import read_corpora
from textlens.sources.stop_lists import built_in_stop_words

REPORT_COLUMNS = ("corpus", "decade", "w1", "w2", "npmi", "rel_npmi", "score_rank")


def run_collocation_job(
    spark: SparkSession,
    inputs: Mapping[str, str],
    output: str,
    thresholds: Thresholds,
    *,
    file_format: str = "sequencefile",
    stop_words: DataFrame | None = None,
    top_scores: int = TOP_SCORES,
    keep_scores: bool = False,
) -> DataFrame:
    """Write each decade's top collocations under ``output`` and return them.

    ``inputs`` maps each language to the folder with its raw records. A rerun overwrites only the
    reports for those languages. With ``keep_scores``, the scores are also saved so that
    ``select_from_saved_scores`` can apply other thresholds.
    """
    if stop_words is None:
        stop_words = built_in_stop_words(spark, inputs)
    counts = count_lines(read_corpora(spark, inputs, file_format), stop_words)
    scored = materialize_scores(score_pairs(counts))
    if keep_scores:
        save_scores(scored, output)
    selected = select_collocations(
        with_npmi_shares(scored), thresholds, top_scores=top_scores
    )
    collocations = materialize(selected.select(*REPORT_COLUMNS))
    write_collocations(collocations, output, inputs)
    return collocations


def save_scores(scored: DataFrame, folder: str) -> None:
    """Save the pair scores and their per-decade sums as text, at full precision."""
    SCORE_LINES.write(scored, folder, replace=True)
    saved_scores = SCORE_LINES.read(scored.sparkSession, folder)
    sums = saved_scores.groupBy(*DECADE_KEYS).agg(F.sum("score").alias("score_sum"))
    SUM_LINES.write(sums, folder, replace=True)


def select_from_saved_scores(
    spark: SparkSession,
    scores_folder: str,
    output: str,
    thresholds: Thresholds,
    *,
    top_scores: int = TOP_SCORES,
) -> DataFrame:
    """Select and write collocations from the output of ``save_scores``, without recounting."""
    scored = SCORE_LINES.read(spark, scores_folder).withColumn(
        "npmi", round_score(col("score"))
    )
    relative_scores = with_relative_npmi(
        attach_npmi_sums(scored, SUM_LINES.read(spark, scores_folder))
    )
    selected = select_collocations(relative_scores, thresholds, top_scores=top_scores)
    collocations = materialize(selected.select(*REPORT_COLUMNS))
    write_collocations(collocations, output)
    return collocations
