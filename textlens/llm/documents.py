"""Build document keys and join per-document results back to the source rows.

Ids may be null or duplicated, so documents use a composite key of the id and a hash of the text.
Rows with the same key are duplicates and always get the same results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

KEY_COLUMN_NAMES = ("key_id", "key_text")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def key_columns() -> dict[str, Column]:
    """Return the two non-null columns of the composite document key, by name."""
    doc_id = col("doc_id").cast("long")
    return dict(
        zip(
            KEY_COLUMN_NAMES, [coalesce(doc_id, lit(0)), xxhash64(doc_id, text_bytes())]
        )
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the binary ``text`` and the key of each document, followed by ``extra_cols``."""
    key_cols = (column.alias(name) for name, column in key_columns().items())
    return docs.select(text_bytes().alias("text"), *key_cols, *extra_cols)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not used in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def attach(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df``, which must have at most one row per key, onto ``docs``.

    A shuffle hash join builds on the narrow results, so the texts are never sorted. Adaptive query
    execution splits partitions that are skewed by heavily duplicated rows.
    """
    temp_names = {name: unique_column_name(docs, name) for name in results_df.columns}
    doc_keys = {
        unique_column_name(docs, f"own_{name}"): column
        for name, column in key_columns().items()
    }
    join_condition = [
        col(doc_key) == col(temp_names[name])
        for doc_key, name in zip(doc_keys, KEY_COLUMN_NAMES)
    ]
    build_df = results_df.withColumnsRenamed(temp_names).hint("shuffle_hash")
    joined_df = docs.withColumns(doc_keys).join(build_df, join_condition, "left")
    result_cols = {
        name: col(alias)
        for name, alias in temp_names.items()
        if name not in KEY_COLUMN_NAMES
    }
    return joined_df.withColumns(result_cols).drop(*doc_keys, *temp_names.values())
