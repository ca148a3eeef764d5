"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing the ``documents``, ``labels`` and ``benchmark`` Parquet tables.
Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is that directory, and its output is
materialized before the next stage reads it.

Every stage except the last preserves its input columns, whatever their names, and recomputes
``n_chars`` wherever it removes text. Unmodified texts pass through, even if null or empty, while
documents left with only whitespace after a removal are dropped. Texts are never truncated on read,
IDs may be null or duplicated, and empty input produces empty output.
"""

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from textlens.llm.decontamination import decontaminate
from textlens.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from textlens.llm.packing import pack_documents
from textlens.llm.quality import score_quality, train_from_labels
from textlens.llm.queries import BYTE_TOKENIZER, is_held_out, read_table
from textlens.llm.substring_dedup import remove_repeated_words
from textlens.llm.tokenizer import resolve_tokenizer_path
from textlens.scratch import scratch_scope, temporary_path
from textlens.session import build_session


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Copy all input columns into a ``row`` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _apply_kept_text(result_df: DataFrame, is_modified: Column) -> DataFrame:
    """Unwrap the rows, replacing modified texts with ``kept_text`` and dropping any left blank."""
    row = col("row")
    new_values = {"text": col("kept_text"), "n_chars": length("kept_text")}
    for name in result_df.schema["row"].dataType.names:
        if name in new_values:
            value = when(is_modified, new_values[name]).otherwise(col("row")[name])
            row = row.withField(name, value)
    filtered_df = result_df.filter(~is_modified | col("kept_text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at or above the threshold of a ranker trained on ``labels``."""
    tables = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    ranker = train_from_labels(*(table.filter(~is_held_out()) for table in tables))
    return (
        score_quality(_wrap_rows(docs), ranker)
        .filter(col("predicted") == 1)
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per group of exact or near duplicates, including duplicate rows."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 35-word sequence that still occurs more than once."""
    result_df = remove_repeated_words(_wrap_rows(docs), min_words=35)
    return _apply_kept_text(result_df, size("removed") > 0)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove matching text from the rest."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    result_df = decontaminate(_wrap_rows(docs), benchmark, window=13, max_coverage=0.05)
    return _apply_kept_text(result_df.filter(~col("contaminated")), col("n_hit") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 2048: ``sequence_id``, ``ids``, ``pieces``, ``doc_ids``."""
    sequences = pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=1, capacity=2048
    )
    return sequences.withColumn("doc_ids", col("pieces.doc_id"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", filter_quality),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = temporary_path(spark)
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)
