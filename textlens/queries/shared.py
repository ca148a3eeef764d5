"""Input tables and base transformations shared by several queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textlens.models.annotator import Annotator
from textlens.operators.counting import bigram_counts
from textlens.operators.ngrams import filter_valid_ngrams
from textlens.operators.partitioning import repartition_for_parsing
from textlens.operators.scoring import score_pairs
from textlens.operators.selection import (
    Thresholds,
    materialize_scores,
    with_npmi_shares,
)
from textlens.operators.stop_words import remove_stop_bigrams
from textlens.sources.tables import read_table

# Thresholds used for the published collocation lists.
PUBLISHED_THRESHOLDS = Thresholds(min_npmi=0.9, min_rel=0.002)


class InputTables:
    """Reader for the input tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def texts(self, name: str) -> DataFrame:
        """Read a table and repartition it for text parsing. Its first column must be the ID."""
        df = self.table(name)
        return repartition_for_parsing(df, df.columns[0])

    def stop_words(self) -> DataFrame:
        return self.table("stop_words")

    def english_stop_words(self) -> DataFrame:
        return self.stop_words().filter(col("corpus") == "eng").select("word")

    def lexicon(self) -> DataFrame:
        return self.table("sentiment_lexicon")

    def gazetteer(self) -> DataFrame:
        return self.table("gazetteer")

    def annotator(self) -> Annotator:
        return Annotator(self.lexicon(), self.gazetteer())

    def labelled(self, fold: str) -> DataFrame:
        return self.table("labelled_sentences").filter(col("fold") == fold)

    def archive(self) -> DataFrame:
        """Return the valid rows of the bigram archive."""
        return filter_valid_ngrams(self.table("bigram_years"))

    def archive_pairs(self) -> DataFrame:
        """Return the valid archive rows, excluding bigrams that contain a stop word."""
        return remove_stop_bigrams(self.archive(), self.stop_words())

    def archive_counts(self) -> DataFrame:
        return bigram_counts(self.archive_pairs())

    def archive_scores(self) -> DataFrame:
        return score_pairs(self.archive_counts())

    def archive_shares(self) -> DataFrame:
        return with_npmi_shares(materialize_scores(self.archive_scores()))
