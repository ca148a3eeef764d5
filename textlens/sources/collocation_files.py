"""Output tables of the collocation jobs: intermediate statistics and the final report."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    substr,
)

from textlens.filesystem import partition_folder
from textlens.functions.markup import null_to_empty
from textlens.functions.ngrams import piece
from textlens.operators.counting import DECADE_KEYS
from textlens.operators.ranking import with_row_number
from textlens.operators.selection import sort_collocations
from textlens.sources.stored import (
    ParquetTable,
    TextTable,
    part_replacing_writer,
    read_partitioned_lines,
    overwrite_writer,
)

_DECADE = "corpus string, decade int"
_PAIR = f"{_DECADE}, w1 string, w2 string"

NGRAMS = ParquetTable(
    "ngrams",
    "record_id bigint, corpus string, w1 string, w2 string, pub_year int, decade int, "
    "occurrences bigint",
    DECADE_KEYS,
)
REJECTED_NGRAMS = ParquetTable(
    "rejected_ngrams",
    "record_id bigint, corpus string, delivery_no int, reason string, raw_line string",
    ("reason",),
)
COUNTS = ParquetTable("counts", f"{_PAIR}, c12 bigint")
FREQUENCIES = ParquetTable(
    "frequencies", f"count_level string, {_PAIR}, total bigint", DECADE_KEYS
)
MARGINALS = ParquetTable(
    "marginals", f"{_PAIR}, c12 bigint, c1 bigint, c2 bigint, n bigint"
)
SCORES = ParquetTable(
    "scores", f"{_PAIR}, c12 bigint, pmi double, npmi double, score double", DECADE_KEYS
)

COUNT_LINES = TextTable(
    "count_lines", f"{_PAIR}, c12 bigint", DECADE_KEYS, key_separator="\t"
)
TOTAL_LINES = TextTable("total_lines", f"{_DECADE}, total bigint", ("corpus",))
SCORE_LINES = TextTable(
    "score_lines",
    "corpus string, w1 string, w2 string, decade int, score double",
    ("corpus",),
    rebalance=False,
)
SUM_LINES = TextTable("sum_lines", f"{_DECADE}, score_sum double", ("corpus",))

REPORT = "collocations"


def write_collocations(
    collocations: DataFrame, output_dir: str, corpora: Collection[str] | None = None
) -> None:
    """Write ``decade npmi<TAB>w1 w2`` lines in report order, partitioned by corpus.

    Within a partition, the sort order continues across files in file name order. Overwrites all
    existing reports or, if ``corpora`` is given, only those partitions, even if they have no new
    rows. Sorting scans the input twice, so it should be materialized first.
    """
    line = concat_ws("\t", concat_ws(" ", "decade", "npmi"), concat_ws(" ", "w1", "w2"))
    lines = sort_collocations(collocations).select("corpus", line)
    report_dir = f"{output_dir}/{REPORT}"
    if corpora is None:
        overwrite_writer(lines).partitionBy("corpus").text(report_dir)
        return
    observation = Observation()
    observed_df = lines.observe(observation, collect_set("corpus").alias("corpora"))
    part_replacing_writer(observed_df).partitionBy("corpus").text(report_dir)
    for corpus in set(corpora) - set(observation.get.get("corpora", ())):
        empty_df = lines.drop("corpus").limit(0)
        overwrite_writer(empty_df).text(partition_folder(report_dir, "corpus", corpus))


def read_collocations(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read reports as ``corpus, line_no, decade, npmi, pair``, numbering lines in file order."""
    lines = read_partitioned_lines(
        spark, f"{output_dir}/{REPORT}", ["corpus string"]
    ).select(
        null_to_empty(col("corpus")).alias("corpus"),
        "value",
        input_file_name().alias("file_name"),
        input_file_block_start().alias("file_block_start"),
        monotonically_increasing_id().alias("position"),
    )
    key = piece(col("value"), "\t", 0)
    sort_cols = ["file_name", "file_block_start", "position"]
    return with_row_number(lines, ["corpus"], sort_cols, "line_no").select(
        "corpus",
        "line_no",
        piece(key, " ", 0).cast("int").alias("decade"),
        piece(key, " ", 1).cast("double").alias("npmi"),
        substr(col("value"), length(key) + 2).alias("pair"),
    )
