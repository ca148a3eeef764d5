import pytest
from pyspark.sql.functions import col

from tests.support import collect_rows, settings
from textlens.operators import partitioning
from textlens.operators.partitioning import compact_table

FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "20",
}


@pytest.mark.parametrize(("bytes_per_task", "files"), [(1 << 26, 8), (1, 20)])
def test_file_count_scales_with_input_size(spark, monkeypatch, bytes_per_task, files):
    monkeypatch.setattr(partitioning, "_BYTES_PER_TASK", bytes_per_task)
    with settings(spark, FIXED_PARTITIONS_CONF):
        compacted_df = compact_table(
            spark.range(2000).groupBy((col("id") % 500).alias("key")).count()
        )
    assert len(compacted_df.inputFiles()) == files
    assert sorted(collect_rows(compacted_df)) == [(key, 4) for key in range(500)]
