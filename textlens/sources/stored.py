"""Result tables with a declared schema, stored as Parquet or as ``key<TAB>value`` text.

Each table is stored in ``<output_dir>/<name>``. Writing to an existing table fails unless the job
requests an overwrite, and never affects anything else in the output directory.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, split
from pyspark.sql.types import StringType, StructField, StructType

from textlens.filesystem import Location
from textlens.functions.markup import replace_each
from textlens.scratch import temporary_path

# Percent-encode characters that would be read as a field or line delimiter or a byte-order mark.
_ESCAPES = {
    "%": "%25",
    " ": "%20",
    "\t": "%09",
    "\n": "%0A",
    "\r": "%0D",
    "\ufeff": "%EF%BB%BF",
}
_UNESCAPES = {escape: character for character, escape in reversed(_ESCAPES.items())}


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites all output, regardless of the session's overwrite mode."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def part_replacing_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df`` (dynamic overwrite)."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(null_cols).limit(0)


def split_by(df: DataFrame, partition_col: str) -> dict[str, DataFrame]:
    """Split ``df`` by a low-cardinality column in a single pass.

    Returns materialized DataFrames keyed by the column's string value.
    """
    spark = df.sparkSession
    temp_dir = temporary_path(df.sparkSession)
    df.write.partitionBy(partition_col).parquet(temp_dir)
    schema = df.drop(partition_col).schema
    partitions = Location(spark, temp_dir).partitions()
    return {
        value: spark.read.schema(schema).parquet(path)
        for value, path in partitions.items()
    }


def read_partitioned_lines(
    spark: SparkSession, path: str, partition_ddl: Sequence[str]
) -> DataFrame:
    """Read text as ``value`` and the partition columns, each given as ``"name type"``."""
    schema = ", ".join(["value string", *partition_ddl])
    location = Location(spark, path)
    # Spark discovers partition columns from subdirectories, and an empty table has none.
    if location.exists() and not location.children():
        return empty_table(spark, schema)
    return spark.read.schema(schema).text(path, lineSep="\n")


@dataclass(frozen=True)
class StoredTable(ABC):
    """Base class for result tables with a declared schema.

    ``rebalance`` shuffles a partitioned table into evenly sized files, even if its partitions are
    skewed. It can be disabled for large tables with only a few partitions.
    """

    file_format: ClassVar[str]
    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    rebalance: bool = True

    def path(self, output_dir: str) -> str:
        return f"{output_dir}/{self.name}"

    def write(self, df: DataFrame, output_dir: str, replace: bool = False) -> None:
        """Write the columns of ``df`` that are declared in the table's schema."""
        output_df = self._arranged(df)
        self._save(
            overwrite_writer(output_df) if replace else output_df.write, output_dir
        )

    def write_parts(self, df: DataFrame, output_dir: str) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        self._save(part_replacing_writer(self._arranged(df)), output_dir)

    def is_complete(self, spark: SparkSession, output_dir: str) -> bool:
        return Location(spark, f"{self.path(output_dir)}/_SUCCESS").exists()

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        df = self._load(spark, self.path(output_dir)).select(
            StructType.fromDDL(self.schema).names
        )
        # Partition directory names do not distinguish empty strings from nulls.
        return df.fillna("", list(self.partition_by))

    def store(self, df: DataFrame, output_dir: str) -> DataFrame:
        """Write the table and return a DataFrame that reads it back."""
        self.write(df, output_dir)
        return self.read(df.sparkSession, output_dir)

    def _arranged(self, df: DataFrame) -> DataFrame:
        output_df = df.to(StructType.fromDDL(self.schema))
        if self.partition_by and self.rebalance:
            output_df = output_df.hint("rebalance", *self.partition_by)
        return self._records(output_df)

    def _save(self, writer: DataFrameWriter, output_dir: str) -> None:
        writer.partitionBy(*self.partition_by).save(
            self.path(output_dir), self.file_format
        )

    @abstractmethod
    def _records(self, df: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _load(self, spark: SparkSession, path: str) -> DataFrame: ...


class ParquetTable(StoredTable):
    """A table stored as Parquet, preserving column types for downstream jobs."""

    file_format = "parquet"

    def _records(self, df: DataFrame) -> DataFrame:
        return df

    def _load(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)


@dataclass(frozen=True)
class TextTable(StoredTable):
    """A table stored as lines of key columns, a tab and the last column. Values must not be null.

    Delimiters within values are percent-encoded rather than quoted, so files stay splittable.
    """

    file_format = "text"
    key_separator: str = " "

    def _records(self, df: DataFrame) -> DataFrame:
        *key_cols, value_col = map(_encode, self._line_fields())
        line = concat(concat_ws(self.key_separator, *key_cols), lit("\t"), value_col)
        return df.select(*self.partition_by, line)

    def _load(self, spark: SparkSession, path: str) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        partition_ddl = [
            f"{c} {schema[c].dataType.simpleString()}" for c in self.partition_by
        ]
        tokens = split("value", "[ \t]")
        cols = [
            _decode(tokens[i], field) for i, field in enumerate(self._line_fields())
        ]
        return read_partitioned_lines(spark, path, partition_ddl).select(
            *self.partition_by, *cols
        )

    def _line_fields(self) -> list[StructField]:
        return [
            f
            for f in StructType.fromDDL(self.schema)
            if f.name not in self.partition_by
        ]


def _encode(field: StructField) -> Column:
    text = col(field.name).cast("string")
    return replace_each(text, _ESCAPES) if field.dataType == StringType() else text


def _decode(text: Column, field: StructField) -> Column:
    unescaped = (
        replace_each(text, _UNESCAPES) if field.dataType == StringType() else text
    )
    return unescaped.cast(field.dataType).alias(field.name)
