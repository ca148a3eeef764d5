"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# Timestamps have no time zone and are interpreted as UTC.
SCHEMAS = {
    "bigram_years": "w1 string, w2 string, corpus string, pub_year int, occurrences bigint",
    "ngram_lines": "record_id bigint, corpus string, delivery_no int, raw_line string",
    "stop_words": "word string, corpus string",
    "documents": "doc_id bigint, text string, lang string",
    "submissions": (
        "file_id bigint, client_id bigint, file_ordinal int, file_url string, "
        "reviews_per_worker int, stop_after boolean, sent_at timestamp_ntz"
    ),
    "review_lines": "line_id bigint, file_id bigint, raw_line string",
    "review_tasks": (
        "task_id bigint, file_id bigint, link string, rating int, review_text string, "
        "sent_at timestamp_ntz"
    ),
    "review_results": (
        "result_id bigint, file_id bigint, link string, rating int, sentiment string, "
        "entity_tags string, sent_at timestamp_ntz"
    ),
    "sentiment_lexicon": "word string, weight int",
    "gazetteer": "word string, entity_type string",
    "labelled_sentences": (
        "sentence_id bigint, fold string, sentence string, sentiment string, "
        "tokens array<struct<word: string, entity_type: string>>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_word_list(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a manually maintained, unquoted TSV file whose first column is ``word``.

    Duplicate rows are dropped. Raises an error if a row does not match the schema or a word has
    conflicting values.
    """
    entries = (
        spark.read.schema(schema)
        .csv(path, sep="\t", quote="", mode="FAILFAST")
        .distinct()
    )
    conflict = entries.groupBy("word").count().filter("count > 1").first()
    if conflict:
        raise ValueError(f"{path} lists {conflict['word']!r} with different values")
    return entries
