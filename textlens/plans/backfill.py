"""Publish review analyses and backfill them for new word list versions (editions)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum

from textlens.functions.markup import null_to_empty
from textlens.operators.annotation import analyze_reviews
from textlens.operators.joins import measured, skew_join
from textlens.scratch import scratch_scope
from textlens.sources.report_files import write_review_summary
from textlens.sources.stored import ParquetTable
from textlens.sources.tables import SCHEMAS
from textlens.sources.versioned import VersionedTable, file_range

_REVIEW_SCHEMA = "task_id bigint, file_id bigint, link string, rating int"
_ANALYSIS_COLUMN_TYPES = {
    "sentiment": "string",
    "color": "string",
    "entity_list": "string",
    "is_sarcastic": "boolean",
    "sarcasm": "string",
}


def _schema(*prefixes: str) -> str:
    fields = (
        f"{prefix}{name} {dtype}"
        for name, dtype in _ANALYSIS_COLUMN_TYPES.items()
        for prefix in prefixes
    )
    return ", ".join([_REVIEW_SCHEMA, *fields])


_WORD_LIST_TABLES = [
    ParquetTable(name, SCHEMAS[name]) for name in ("sentiment_lexicon", "gazetteer")
]
_CHANGES = ParquetTable("changes", _schema("old_", "new_"))


def expand_lexicon(
    lexicon: DataFrame, polarities: DataFrame, min_polarity: float = 1.5
) -> DataFrame:
    """Add new words from ``learn_polarities`` to the lexicon, with weight 1 or -1.

    Only words with an absolute polarity of at least ``min_polarity`` are added.
    """
    new_words = polarities.filter(
        col("listed_weight").isNull() & (F.abs("polarity") >= min_polarity)
    )
    weight = signum("polarity").cast("int").alias("weight")
    return lexicon.unionByName(new_words.select("word", weight))


class AnalysisStore:
    """Store for analyzed reviews, per-file summaries and versioned word lists (in ``editions/``).

    Every step is either checkpointed or idempotent, so repeating a call resumes an interrupted run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._table = VersionedTable(
            spark, f"{folder}/analysis", _schema(""), [file_range()]
        )

    @scratch_scope()
    def publish(
        self, tasks: DataFrame, lexicon: DataFrame, gazetteer: DataFrame
    ) -> None:
        """Store the initial analysis if none exists, and write every file's summary."""
        if self._table.is_new():
            self._table.replace(
                self._analysis(tasks, "first", lexicon, gazetteer), "first"
            )
        self._write_summaries(self._table.read())

    @scratch_scope()
    def backfill(
        self, tasks: DataFrame, edition: str, lexicon: DataFrame, gazetteer: DataFrame
    ) -> DataFrame:
        """Update and return the reviews whose analysis changes with the word lists of ``edition``.

        Only the summaries of affected files are rewritten.
        """
        folder = self._edition(edition)
        if not _CHANGES.is_complete(self._spark, folder):
            analysis = self._analysis(tasks, edition, lexicon, gazetteer).select(
                "task_id", *_ANALYSIS_COLUMN_TYPES
            )
            old, new = (
                df.withColumnsRenamed(
                    {name: prefix + name for name in _ANALYSIS_COLUMN_TYPES}
                )
                for df, prefix in ((self._table.read(), "old_"), (analysis, "new_"))
            )
            has_changed = (
                "old_sentiment != new_sentiment OR old_entity_list != new_entity_list"
            )
            _CHANGES.write(
                old.join(new, "task_id").filter(has_changed), folder, replace=True
            )
        changes = _CHANGES.read(self._spark, folder)

        partitions = self._table.parts_of(changes)
        unchanged = self._table.read(partitions).join(changes, "task_id", "anti")
        updated = changes.withColumnsRenamed(
            {f"new_{name}": name for name in _ANALYSIS_COLUMN_TYPES}
        )
        self._table.replace(
            unchanged.union(updated.select(unchanged.columns)), edition, partitions
        )
        changed_files = measured(changes.select("file_id").distinct())
        self._write_summaries(
            skew_join(self._table.read(partitions), changed_files, ["file_id"], "semi")
        )
        return changes

    def read(self) -> DataFrame:
        return self._table.read()

    def _edition(self, name: str) -> str:
        return f"{self._folder}/editions/{name}"

    def _analysis(
        self, tasks: DataFrame, edition: str, *word_lists: DataFrame
    ) -> DataFrame:
        folder = self._edition(edition)
        for table, words in zip(_WORD_LIST_TABLES, word_lists, strict=True):
            table.write(words, folder, replace=True)
        reviews = tasks.select("task_id", "file_id", "link", "rating", "review_text")
        return analyze_reviews(
            reviews, *(table.read(self._spark, folder) for table in _WORD_LIST_TABLES)
        )

    def _write_summaries(self, rows: DataFrame) -> None:
        summaries = rows.withColumn("link", null_to_empty(col("link")))
        write_review_summary(summaries, self._folder, ["link", "task_id"])
