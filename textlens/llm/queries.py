"""Predefined reports that run the corpus operators on a directory of tables.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
quality) and ``benchmark`` (item_id, text). Text and token ids are reported as digests so that runs
can be compared cheaply. Reports that can be expressed in DuckDB have the equivalent SQL alongside.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    inline,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    substring,
    transform,
    trim,
)

from textlens.llm.decontamination import decontaminate
from textlens.llm.documents import text_bytes
from textlens.llm.language import identify_language, train_language_model
from textlens.llm.near_dedup import SimilarityConfig, find_near_duplicates
from textlens.llm.packing import ID_BYTES, pack_documents
from textlens.llm.quality import score_quality, train_from_labels
from textlens.llm.substring_dedup import remove_repeated_words
from textlens.llm.suffix_dedup import remove_repeated_bytes
from textlens.llm.token_counts import count_tokens
from textlens.llm.token_files import read_token_files, write_token_files
from textlens.llm.tokenizer import resolve_tokenizer_path
from textlens.scratch import new_output_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the third of document ids held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing duplicate substrings of at least 200 bytes."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and report the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    sequences = pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=1, capacity=2048
    )

    def with_checksum(piece: Column) -> Column:
        ids = substring(
            "ids", piece["offset"] * ID_BYTES + 1, piece["length"] * ID_BYTES
        )
        return piece.withField("ids_crc32", crc32(ids))

    pieces = sequences.select("sequence_id", inline(transform("pieces", with_checksum)))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write documents to token files, read them back, and report each document's checksum."""
    output_path = output_path or new_output_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_path, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker fitted on the training split's labels."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    ranker = train_from_labels(docs.filter(~col("held_out")), labels)
    return score_quality(docs, ranker).select(
        "doc_id", "held_out", "score", "predicted"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds 512 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > 512).alias("over_limit"),
    )


REPEATED_WORDS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT *, count(*) OVER ahead = 35 AS is_whole, string_agg(word, ' ') OVER ahead AS run
    FROM words
    WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
starts AS (SELECT *, is_whole AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM starts
),
totals AS (
    SELECT row, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM judged GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM docs LEFT JOIN totals USING (row)
"""


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing duplicate spans of at least 35 words."""
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_words(
        read_table(spark, data_dir, "documents"), min_words=35
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's connected component at 85% or higher three-word shingle similarity."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, SimilarityConfig(threshold=0.85, shingle_words=3)
    ).select(
        "doc_id",
        "n_shingles",
        "component_id",
        col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
),
runs AS (
    SELECT row, is_item, id, width, place, width = least(len(words), 13) AS is_window,
           array_to_string(words[place : place + width - 1], ' ') AS run
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM texts, widths)
),
hits AS (
    SELECT doc.row, item.id::VARCHAR AS item_id,
           unnest(range(doc.place, doc.place + doc.width)) AS hit
    FROM runs AS doc JOIN runs AS item USING (run)
    WHERE NOT doc.is_item AND item.is_item AND item.is_window
),
totals AS (
    SELECT row, count(DISTINCT hit) AS hit_words, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (row) WHERE NOT is_item
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, benchmark, window=13, max_coverage=0.05).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
