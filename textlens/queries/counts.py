"""Queries for loading and counting bigrams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textlens.operators import counting, estimates, stop_words
from textlens.operators.ngrams import rejected_ngrams, parse_valid_ngrams
from textlens.plans.corpus_import import CorpusImport
from textlens.plans.incremental import CountStore
from textlens.queries import sql
from textlens.queries.shared import InputTables
from textlens.scratch import new_output_path, temporary_path
from textlens.sources.collocation_files import (
    COUNT_LINES,
    FREQUENCIES,
    NGRAMS,
    REJECTED_NGRAMS,
    TOTAL_LINES,
)
from textlens.sources.ngram_files import read_corpora, write_corpora, write_deliveries
from textlens.sources.stored import split_by


def ngram_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the valid raw lines into a typed table partitioned by corpus and decade."""
    lines = InputTables(spark, data_dir).table("ngram_lines")
    return NGRAMS.store(
        parse_valid_ngrams(lines), output or new_output_path(spark, "ngrams")
    )


NGRAM_LOAD_SQL = f"SELECT * EXCLUDE (delivery_no) FROM ({sql.VALID_LINES})"


def ngram_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine each invalid raw line with its rejection reason."""
    lines = InputTables(spark, data_dir).table("ngram_lines")
    return REJECTED_NGRAMS.store(
        rejected_ngrams(lines), output or new_output_path(spark, "rejects")
    )


NGRAM_REJECTS_SQL = f"""
SELECT record_id, corpus, delivery_no, reason, raw_line
FROM ({sql.LINES_WITH_REJECT_REASON}) WHERE reason IS NOT NULL
"""


def compressed_corpus_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw lines as compressed SequenceFiles, import them, and return the load report.

    The import runs twice to exercise idempotency: the second run must load nothing.
    """
    delivery_files = write_deliveries(
        InputTables(spark, data_dir).table("ngram_lines"), temporary_path(spark)
    )
    importer = CorpusImport(spark, output or new_output_path(spark, "import"))
    for _ in range(2):
        importer.load(delivery_files)
    return importer.report()


LOAD_REPORT_SQL = f"""
SELECT corpus, delivery_no, count(*) AS records, sum(strlen(raw_line))::BIGINT AS text_bytes,
    count(w1) AS loaded, records - loaded AS rejected,
    count(DISTINCT (w1, w2)) FILTER (w1 IS NOT NULL) AS pairs,
    coalesce(sum(occurrences), 0)::DECIMAL(38, 0) AS occurrences,
    min(pub_year) AS first_year, max(pub_year) AS last_year
FROM ngram_lines LEFT JOIN ({sql.VALID_LINES}) USING (record_id, corpus, delivery_no)
GROUP BY corpus, delivery_no
"""


def frequency_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate raw n-gram files and store totals by bigram, first word, second word and decade."""
    inputs = InputTables(spark, data_dir)
    output = output or new_output_path(spark, "frequencies")
    corpus_paths = write_corpora(
        inputs.table("ngram_lines"), temporary_path(spark), "escaped-text"
    )
    counts = counting.count_lines(
        read_corpora(spark, corpus_paths, "escaped-text"), inputs.stop_words()
    )
    totals = FREQUENCIES.store(counting.frequency_table(counts), output)
    TOTAL_LINES.write(totals.filter(col("count_level") == "decade"), output)
    return totals


FREQUENCY_COUNT_SQL = f"""
WITH pairs AS ({sql.DELIVERED_COUNTS})
SELECT 'pair' AS count_level, corpus, decade, w1, w2, c12 AS total FROM pairs
UNION ALL SELECT 'first', corpus, decade, w1, NULL, sum(c12)::BIGINT FROM pairs GROUP BY ALL
UNION ALL SELECT 'second', corpus, decade, NULL, w2, sum(c12)::BIGINT FROM pairs GROUP BY ALL
UNION ALL SELECT 'decade', corpus, decade, NULL, NULL, sum(c12)::BIGINT FROM pairs GROUP BY ALL
"""


def bigram_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the archive's bigrams per decade, excluding stop words, and save the counts as text."""
    counts = InputTables(spark, data_dir).archive_counts()
    return COUNT_LINES.store(counts, output or new_output_path(spark, "counts"))


BIGRAM_COUNTS_SQL = sql.ARCHIVE_COUNTS


def bigram_counts_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each delivery of raw lines into the archive's stored counts exactly once.

    The last delivery is submitted twice to simulate a retry after a lost acknowledgment.
    """
    inputs = InputTables(spark, data_dir)
    store = CountStore(spark, output or new_output_path(spark, "merged-counts"))
    store.add(inputs.archive_counts(), "archive")
    deliveries = split_by(inputs.table("ngram_lines").drop("record_id"), "delivery_no")
    delivery_numbers = sorted(deliveries, key=int)
    for delivery_no in delivery_numbers + delivery_numbers[-1:]:
        counts = counting.count_lines(deliveries[delivery_no], inputs.stop_words())
        store.add_delivery(counts, int(delivery_no))
    return store.read()


BIGRAM_COUNTS_MERGE_SQL = f"""
SELECT corpus, decade, w1, w2, sum(occurrences)::BIGINT AS c12, max(delivery_no) AS last_delivery
FROM (({sql.ARCHIVE_PAIRS}) UNION ALL BY NAME ({sql.DELIVERED_PAIRS}))
GROUP BY ALL
"""


def decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-decade archive totals and what remains after validation and stop word removal."""
    inputs = InputTables(spark, data_dir)
    return counting.decade_overview(inputs.archive(), inputs.stop_words())


DECADE_TOTALS_SQL = f"""
SELECT corpus, decade, records, (everything - coalesce(kept, 0))::BIGINT AS removed,
    coalesce(kept, 0)::BIGINT AS n, coalesce(pairs, 0) AS pairs,
    coalesce(firsts, 0) AS first_words, coalesce(seconds, 0) AS second_words
FROM (
    SELECT corpus, decade, count(*) AS records, sum(occurrences) AS everything
    FROM ({sql.ARCHIVE}) GROUP BY ALL
) LEFT JOIN (
    SELECT corpus, decade, sum(c12) AS kept, count(*) AS pairs,
        count(DISTINCT w1) AS firsts, count(DISTINCT w2) AS seconds
    FROM ({sql.ARCHIVE_COUNTS}) GROUP BY ALL
) USING (corpus, decade)
"""


def stop_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the archive each stop word removes, for tuning the stop word lists."""
    inputs = InputTables(spark, data_dir)
    impact = stop_words.stop_word_impact(inputs.archive(), inputs.stop_words())
    return impact.select(
        "corpus", "word", "rows_hit", "as_first", "as_second", "sole_cause"
    )


STOP_WORD_IMPACT_SQL = f"""
WITH listed AS (SELECT DISTINCT corpus, word FROM stop_words)
SELECT s.corpus, s.word, count(w1) AS rows_hit,
    coalesce(sum(occurrences) FILTER (w1 = s.word), 0)::BIGINT AS as_first,
    coalesce(sum(occurrences) FILTER (w2 = s.word), 0)::BIGINT AS as_second,
    coalesce(sum(occurrences) FILTER (other.word IS NULL), 0)::BIGINT AS sole_cause
FROM listed AS s
LEFT JOIN ({sql.ARCHIVE}) AS a ON a.corpus = s.corpus AND s.word IN (w1, w2)
LEFT JOIN listed AS other
    ON other.corpus = s.corpus AND other.word = if(w1 = s.word, w2, w1) AND w1 <> w2
GROUP BY ALL
"""


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word and bigram counts per decade and per corpus, to size a run cheaply."""
    return estimates.vocabulary_sizes(InputTables(spark, data_dir).archive_pairs())


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (at least 0.5% of a decade's occurrences) without counting all bigrams."""
    return estimates.frequent_bigrams(InputTables(spark, data_dir).archive_pairs())


FREQUENT_BIGRAMS_SQL = f"""
SELECT corpus, decade, w1, w2, c12 AS estimate, n
FROM ({sql.marginals(sql.ARCHIVE_COUNTS)}) WHERE n > 0 AND c12::HUGEINT * 200 >= n
"""
