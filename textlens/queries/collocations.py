"""Queries for the top-scoring collocations per decade."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from textlens.operators.counting import (
    DECADE_KEYS,
    BIGRAM_KEYS,
    bigram_counts,
    count_lines,
    merge_case_variants,
)
from textlens.operators.history import list_changes
from textlens.operators.selection import (
    Thresholds,
    filter_passing_pairs,
    top_frequent_pairs,
    collocations_from_counts,
    extract_collocations,
    sweep_thresholds,
)
from textlens.operators.stop_words import remove_stop_bigrams
from textlens.plans.collocations import (
    REPORT_COLUMNS,
    run_collocation_job,
    save_scores,
    select_from_saved_scores,
)
from textlens.plans.incremental import CollocationStore
from textlens.plans.staged import StagedCollocationJob
from textlens.queries import sql
from textlens.queries.shared import PUBLISHED_THRESHOLDS, InputTables
from textlens.scratch import materialize, new_output_path, temporary_path
from textlens.sources.ngram_files import write_corpora
from textlens.streaming.collocations import CollocationService
from textlens.streaming.replay import Feed, replay


def decade_collocations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the collocation job end to end, from raw SequenceFiles to a sorted text report."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "collocations")
    corpus_paths = write_corpora(
        inputs.table("ngram_lines"), temporary_path(spark), "sequencefile"
    )
    return run_collocation_job(
        spark,
        corpus_paths,
        output,
        PUBLISHED_THRESHOLDS,
        stop_words=inputs.stop_words(),
    )


DECADE_COLLOCATIONS_SQL = f"""
SELECT corpus, decade, w1, w2, npmi, rel_npmi, score_rank
FROM ({sql.select_collocations(sql.DELIVERED_COUNTS)})
"""


def collocations_staged_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the staged collocation job, stop after scoring, then resume and return the report."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "stages")
    corpus_paths = write_corpora(
        inputs.table("ngram_lines"), temporary_path(spark), "escaped-text"
    )
    job = StagedCollocationJob(
        spark,
        corpus_paths,
        output,
        PUBLISHED_THRESHOLDS,
        inputs.stop_words(),
        file_format="escaped-text",
    )
    job.run(until="score")
    job.run()
    return job.report()


REPORT_LINES_SQL = f"""
SELECT corpus,
    row_number() OVER (PARTITION BY corpus ORDER BY decade DESC, npmi DESC, w1, w2) AS line_no,
    decade, npmi, w1 || ' ' || w2 AS pair
FROM ({DECADE_COLLOCATIONS_SQL})
"""


def collocations_from_saved_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the archive's scores as text and rerun selection on those files with new thresholds."""
    output = output or new_output_path(spark, "saved-scores")
    save_scores(InputTables(spark, data_dir).archive_scores(), output)
    return select_from_saved_scores(
        spark, output, output, Thresholds(min_npmi=0.8, min_rel=0.005)
    )


RESELECTED_COLLOCATIONS_SQL = f"""
SELECT corpus, decade, w1, w2, npmi, rel_npmi, score_rank
FROM ({sql.select_collocations(sql.ARCHIVE_COUNTS, 0.8, 0.005)})
"""


def collocations_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh collocations with the latest delivery and label each as added, dropped or kept."""
    inputs = InputTables(spark, data_dir)
    store = CollocationStore(
        spark, output or new_output_path(spark, "published"), PUBLISHED_THRESHOLDS
    )
    lines = inputs.table("ngram_lines")
    (latest_delivery_no,) = lines.agg(F.max("delivery_no")).first()
    is_latest = col("delivery_no") == latest_delivery_no
    store.refresh(
        count_lines(lines.filter(~is_latest), inputs.stop_words()), "earlier deliveries"
    )
    previous_snapshot = materialize(store.read())
    store.refresh(
        count_lines(lines.filter(is_latest), inputs.stop_words()),
        f"delivery {latest_delivery_no}",
    )
    return list_changes(previous_snapshot, store.read())


_EARLIER_PAIRS = f"""
FROM ({sql.DELIVERED_PAIRS}) WHERE delivery_no < (SELECT max(delivery_no) FROM ngram_lines)
"""
COLLOCATION_CHANGES_SQL = f"""
SELECT corpus, decade, w1, w2, o.npmi AS old_npmi, n.npmi AS new_npmi,
    if(o.npmi IS NULL, 'added', if(n.npmi IS NULL, 'dropped', 'kept')) AS status
FROM ({sql.select_collocations(sql.counted(_EARLIER_PAIRS))}) AS o
FULL JOIN ({DECADE_COLLOCATIONS_SQL}) AS n USING (corpus, decade, w1, w2)
"""


def stream_collocations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the deliveries as a stream that incrementally updates each decade's collocations."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "collocation-service")
    feed = Feed.of_deliveries(inputs.table("ngram_lines"))
    service_factory = partial(
        CollocationService,
        spark,
        feed.inbox,
        output,
        inputs.stop_words(),
        PUBLISHED_THRESHOLDS,
    )
    return replay(partial(service_factory, escaped=True), feed).collocations()


CURRENT_COLLOCATIONS_SQL = f"""
SELECT corpus, decade, w1, w2, c12, npmi, score_rank FROM ({sql.select_collocations(sql.DELIVERED_COUNTS)})
"""


def archive_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each decade's collocations from the loaded archive, without intermediate files."""
    inputs = InputTables(spark, data_dir)
    return extract_collocations(
        inputs.archive(), inputs.stop_words(), PUBLISHED_THRESHOLDS
    ).select(*REPORT_COLUMNS)


ARCHIVE_COLLOCATIONS_SQL = f"""
SELECT corpus, decade, w1, w2, npmi, rel_npmi, score_rank FROM ({sql.select_collocations(sql.ARCHIVE_COUNTS)})
"""


def collocations_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bigrams that meet the absolute or relative NPMI threshold, regardless of rank."""
    relative_scores = InputTables(spark, data_dir).archive_shares()
    passing_pairs = filter_passing_pairs(
        relative_scores, Thresholds(min_npmi=0.7, min_rel=0.001)
    )
    return passing_pairs.select(
        *DECADE_KEYS, *BIGRAM_KEYS, "c12", "npmi", "rel_npmi", "passed_by"
    )


COLLOCATIONS_UNCAPPED_SQL = f"""
SELECT corpus, decade, w1, w2, c12, npmi, rel_npmi,
    if(rel_npmi < 0.001, 'absolute', if(npmi < 0.7, 'relative', 'both')) AS passed_by
FROM ({sql.ranked(sql.ARCHIVE_COUNTS)}) WHERE npmi < 1 AND (npmi >= 0.7 OR rel_npmi >= 0.001)
"""


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decade's top 100 bigrams by NPMI among those with at least 20 occurrences.

    Without the minimum count, rare bigrams would dominate the ranking.
    """
    return top_frequent_pairs(
        InputTables(spark, data_dir).archive_scores(), min_count=20, places=100
    )


_FREQUENT_PAIRS = f"FROM ({sql.ARCHIVE_SCORES}) WHERE c12 >= 20 AND npmi < 1"
FREQUENT_COLLOCATIONS_SQL = f"""
SELECT corpus, decade, place, w1, w2, c12, npmi
FROM ({sql.top_n(_FREQUENT_PAIRS, sql.DECADE, "npmi DESC, w1, w2", 100)})
"""


def collocations_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archive's collocations after merging case variants."""
    inputs = InputTables(spark, data_dir)
    stop_words = inputs.stop_words().withColumn("word", lower("word"))
    counts = remove_stop_bigrams(
        merge_case_variants(bigram_counts(inputs.archive())), stop_words
    )
    collocations = collocations_from_counts(counts, PUBLISHED_THRESHOLDS)
    return collocations.select(
        *DECADE_KEYS, *BIGRAM_KEYS, "c12", "spellings", "npmi", "score_rank"
    )


_CASE_FOLDED_COUNTS = f"""
SELECT corpus, decade, lower(a.w1) AS w1, lower(a.w2) AS w2, sum(occurrences)::BIGINT AS c12,
    count(DISTINCT (a.w1, a.w2))::INT AS spellings
FROM ({sql.ARCHIVE}) AS a
ANTI JOIN stop_words AS s1 ON s1.corpus = a.corpus AND lower(s1.word) = lower(a.w1)
ANTI JOIN stop_words AS s2 ON s2.corpus = a.corpus AND lower(s2.word) = lower(a.w2)
GROUP BY ALL
"""
COLLOCATIONS_CASE_FOLDED_SQL = f"""
SELECT corpus, decade, w1, w2, c12, spellings, npmi, score_rank
FROM ({sql.select_collocations(_CASE_FOLDED_COUNTS)})
"""


def collocation_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collocations selected by each of twelve threshold combinations."""
    threshold_grid = [
        Thresholds(*values)
        for values in product((0.3, 0.5, 0.7, 0.9), (0.00001, 0.001, 0.1))
    ]
    return sweep_thresholds(
        InputTables(spark, data_dir).archive_shares(), threshold_grid
    )


THRESHOLD_SWEEP_SQL = f"""
SELECT corpus, decade, min_npmi, min_rel,
    count(*) FILTER (passes) AS passing, count(*) FILTER (passes AND score_rank <= 99) AS reported
FROM (
    SELECT *, npmi < 1 AND (npmi >= min_npmi OR rel_npmi >= min_rel) AS passes
    FROM (
        SELECT *, unnest([0.00001, 0.001, 0.1]::DOUBLE[]) AS min_rel
        FROM (
            SELECT *, unnest([0.3, 0.5, 0.7, 0.9]::DOUBLE[]) AS min_npmi
            FROM ({sql.ranked(sql.ARCHIVE_COUNTS)})
        )
    )
)
GROUP BY ALL
"""
