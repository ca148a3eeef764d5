"""Tuning settings read from the Spark session. They affect query plans, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration entry with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum uncompressed size, in bytes, of a table that is broadcast instead of shuffled.
BROADCAST_BYTES = Setting("spark.textlens.broadcastBytes", 16 * 1024 * 1024)

# Maximum rows per key or group in a single task; larger, skewed groups are split across tasks.
ROWS_PER_KEY = Setting("spark.textlens.rowsPerKey", 200_000)

# Maximum bytes of new files a service reads per micro-batch; a larger backlog spans several.
BATCH_BYTES = Setting("spark.textlens.batchBytes", 64 * 1024**3)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
