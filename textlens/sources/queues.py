"""File-based queues: messages arrive as Parquet files and results are written per micro-batch."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_date
from pyspark.sql.types import StructType

from textlens.filesystem import Location, partition_folder
from textlens.settings import BATCH_BYTES
from textlens.sources.stored import empty_table, part_replacing_writer, overwrite_writer
from textlens.sources.tables import SCHEMAS

# Spark silently skips files this much older than the newest, so set it to about 146 million years.
_UNLIMITED_FILE_AGE = f"{1 << 62}ms"


def file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file stream options that disable the file age limit and cap the micro-batch size."""
    return {
        "maxFileAge": _UNLIMITED_FILE_AGE,
        "maxBytesPerTrigger": str(BATCH_BYTES.of(spark)),
    }


def stream_rows(spark: SparkSession, input_dir: str, schema: str) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir``. Missing columns are read as null."""
    reader = spark.readStream.schema(schema).options(**file_stream_options(spark))
    return reader.parquet(input_dir, recursiveFileLookup=True)


def stream_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Stream an input table with its declared schema using ``stream_rows``."""
    return stream_rows(spark, input_dir, SCHEMAS[table_name])


class _PartitionedLog:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.path = path
        self._spark = spark
        self._schema = schema
        Location(spark, path).make_folder()

    def _read(self, schema: str, partition_col: str, values: Iterable) -> DataFrame:
        """Read the partitions for the given values without listing any other directories."""
        paths = (partition_folder(self.path, partition_col, value) for value in values)
        existing_paths = [
            path for path in paths if Location(self._spark, path).exists()
        ]
        if not existing_paths:
            return empty_table(self._spark, schema)
        df = (
            self._spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*existing_paths)
        )
        return df.select(StructType.fromDDL(schema).names)


class BatchLog(_PartitionedLog):
    """An append-only table partitioned by micro-batch, so replaying a batch is idempotent."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = overwrite_writer(df.to(StructType.fromDDL(self._schema)))
        writer.parquet(partition_folder(self.path, "batch", batch_id))

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` column."""
        ids = (
            Location(self._spark, self.path).partitions()
            if batch_ids is None
            else batch_ids
        )
        return self._read(f"{self._schema}, batch bigint", "batch", ids)

    def stream(self) -> DataFrame:
        return stream_rows(self._spark, self.path, self._schema)


class DailyLog(_PartitionedLog):
    """An append-only table partitioned by the day of ``sent_at``, then by micro-batch."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        partition_cols = {"day": day_of(col("sent_at")), "batch": lit(batch_id)}
        output_df = df.to(StructType.fromDDL(self._schema)).withColumns(partition_cols)
        part_replacing_writer(output_df).partitionBy(*partition_cols).parquet(self.path)

    def read(self, days: Iterable[int], before: int | None = None) -> DataFrame:
        """Read the given days, optionally limited to batch ids less than ``before``."""
        df = self._read(f"{self._schema}, batch bigint", "day", days)
        return (df if before is None else df.filter(col("batch") < before)).drop(
            "batch"
        )

    def read_batch(self, days: Iterable[int], batch_id: int) -> DataFrame:
        """Read the rows that one batch wrote for the given days."""
        df = self._read(f"{self._schema}, batch bigint", "day", days)
        return df.filter(col("batch") == batch_id).drop("batch")


def day_of(moment: Column) -> Column:
    """Convert a timestamp to the number of days since the Unix epoch."""
    return unix_date(moment.cast("date"))
