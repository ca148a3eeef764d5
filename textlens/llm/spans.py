"""Utilities for removing byte or word spans from text. Spans are zero-based and half-open."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from textlens.llm.arrays import merged_spans
from textlens.llm.documents import (
    KEY_COLUMN_NAMES,
    attach,
    text_bytes,
    unique_column_name,
)
from textlens.llm.tasks import values_of, with_computed_columns

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: int, end: int>>"
KEYED_SPANS_SCHEMA = "key_id long, key_text long, start int, end int"


def remove_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    """Remove byte ``spans`` from the text. Spans must be sorted and non-overlapping."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def remove_word_spans(
    text: bytes, is_word_byte: np.ndarray, spans: Sequence[Span]
) -> str:
    """Remove word ``spans`` and their trailing separators from the text."""
    if spans:
        in_word = np.r_[False, is_word_byte.take(np.frombuffer(text, np.uint8))]
        word_starts = np.r_[np.flatnonzero(in_word[1:] > in_word[:-1]), len(text)]
        text = remove_spans(text, word_starts[np.array(spans)].tolist())
    return text.decode(errors="replace")


def with_spans_applied(
    docs: DataFrame,
    spans_df: DataFrame,
    func: Callable[[bytes, list[Span]], tuple],
    schema: str,
) -> DataFrame:
    """Add columns computed by ``func`` from each text and its merged spans in ``spans_df``."""
    spans_col = unique_column_name(docs, "spans")
    # Use collect_set so the span count stays bounded by text length even with duplicate rows.
    spans_by_doc = spans_df.groupBy(*KEY_COLUMN_NAMES).agg(
        collect_set(struct("start", "end")).alias(spans_col)
    )

    def compute_columns(texts: pa.Array, span_lists: pa.Array) -> Iterable:
        return zip(
            *map(func, texts.to_pylist(), map(merged_spans, values_of(span_lists)))
        )

    joined = attach(docs, spans_by_doc)
    return with_computed_columns(
        joined, compute_columns, schema, text_bytes(), col(spans_col)
    ).drop(spans_col)
