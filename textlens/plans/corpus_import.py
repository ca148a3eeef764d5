"""Exactly-once ingestion of SequenceFile deliveries, with a load report covering every record."""

from collections.abc import Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    octet_length,
    struct,
)

from textlens.filesystem import Location
from textlens.operators.counting import DECADE_KEYS, BIGRAM_KEYS
from textlens.operators.joins import skew_join
from textlens.operators.ngrams import rejected_ngrams, parse_valid_ngrams
from textlens.scratch import materialize, scratch_scope
from textlens.sources.collocation_files import NGRAMS, REJECTED_NGRAMS
from textlens.sources.ngram_files import read_keyed_sequencefile
from textlens.sources.stored import ParquetTable, empty_table
from textlens.sources.versioned import TieredTable

DELIVERY_KEYS = ("corpus", "delivery_no")

_LOADED = ParquetTable(
    NGRAMS.name, f"{NGRAMS.schema}, delivery_no int", (*DECADE_KEYS, "delivery_no")
)
_REJECTED = ParquetTable(
    REJECTED_NGRAMS.name, REJECTED_NGRAMS.schema, ("reason", *DELIVERY_KEYS)
)
_REPORT_SCHEMA = (
    "corpus string, delivery_no int, records bigint, text_bytes bigint, loaded bigint, "
    "rejected bigint, pairs bigint, occurrences decimal(38, 0), first_year int, last_year int"
)


class CorpusImport:
    """Store for parsed n-grams, quarantined records and the load report, under one folder.

    The report is written last and acts as the commit log. Rows of an uncommitted delivery are
    excluded from reads and overwritten on retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._report = TieredTable(spark, f"{folder}/load_report", _REPORT_SCHEMA)

    @scratch_scope()
    def load(self, deliveries: Mapping[tuple[str, int], str]) -> None:
        """Import folders keyed by corpus and delivery number, skipping those already loaded.

        Files may be block-compressed, record-compressed or uncompressed. An unreadable file fails
        its whole delivery: the other deliveries are loaded, then an ``OSError`` names the file.
        """
        committed = set(map(tuple, self.report().select(*DELIVERY_KEYS).collect()))
        readable, failures = {}, []
        for delivery in sorted(deliveries.keys() - committed):
            try:
                records = materialize(
                    read_keyed_sequencefile(self._spark, deliveries[delivery])
                )
            except (Py4JJavaError, PySparkException) as error:
                failures.append((self._unreadable_file(deliveries[delivery]), error))
            else:
                readable[delivery] = records.withColumns(
                    dict(zip(DELIVERY_KEYS, map(lit, delivery)))
                )
        if readable:
            self._store(reduce(DataFrame.union, readable.values()), list(readable))
        if failures:
            files, errors = zip(*failures)
            raise OSError(f"could not read {', '.join(files)}") from errors[0]

    def report(self) -> DataFrame:
        """Return one row per loaded delivery, with counts that reconcile all of its records."""
        return self._report.read()

    def ngrams(self) -> DataFrame:
        return self._rows(_LOADED, self.report())

    def rejects(self) -> DataFrame:
        return self._rows(_REJECTED, self.report())

    def _rows(self, table: ParquetTable, deliveries: DataFrame) -> DataFrame:
        if not Location(self._spark, table.path(self._folder)).exists():
            return empty_table(self._spark, table.schema)
        df = table.read(self._spark, self._folder)
        return skew_join(df, deliveries.select(*DELIVERY_KEYS), DELIVERY_KEYS, "semi")

    def _store(self, records: DataFrame, deliveries: list[tuple[str, int]]) -> None:
        _LOADED.write_parts(parse_valid_ngrams(records), self._folder)
        _REJECTED.write_parts(rejected_ngrams(records), self._folder)
        delivery_array = array(
            *(struct(*map(lit, delivery)) for delivery in deliveries)
        )
        new_deliveries = (
            self._spark.range(1).select(inline(delivery_array)).toDF(*DELIVERY_KEYS)
        )
        is_new = col("delivery_no").isin([delivery_no for _, delivery_no in deliveries])
        input_stats = records.groupBy(*DELIVERY_KEYS).agg(
            count("*").alias("records"),
            F.sum(octet_length("raw_line")).alias("text_bytes"),
        )
        loaded, rejected = (
            self._rows(table, new_deliveries).filter(is_new).groupBy(*DELIVERY_KEYS)
            for table in (_LOADED, _REJECTED)
        )
        loaded = loaded.agg(
            count("*").alias("loaded"),
            count_distinct(*BIGRAM_KEYS).alias("pairs"),
            F.sum(col("occurrences").cast("decimal(38, 0)")).alias("occurrences"),
            F.min("pub_year").alias("first_year"),
            F.max("pub_year").alias("last_year"),
        )
        report = new_deliveries
        for counts in (input_stats, loaded, rejected.agg(count("*").alias("rejected"))):
            report = report.join(counts, list(DELIVERY_KEYS), "left")
        metric_cols = [
            "records",
            "text_bytes",
            "loaded",
            "rejected",
            "pairs",
            "occurrences",
        ]
        self._report.add(
            report.fillna(0, metric_cols), f"deliveries from {deliveries[0]}"
        )

    def _unreadable_file(self, folder: str) -> str:
        """Find the unreadable file by reading each in turn, since the task error may not name it."""
        for name in Location(self._spark, folder).children():
            try:
                read_keyed_sequencefile(self._spark, f"{folder}/{name}").count()
            except (Py4JJavaError, PySparkException):
                return f"{folder}/{name}"
        return folder
