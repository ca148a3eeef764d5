"""Test every operator and pipeline stage with empty input and with conflicting column names."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import generate_text, rows_match
from tests.support import collect_rows
from textlens.llm.decontamination import decontaminate
from textlens.llm.fingerprints import with_fingerprints
from textlens.llm.language import identify_language, train_language_model
from textlens.llm.near_dedup import find_near_duplicates
from textlens.llm.quality import score_quality, train_from_labels
from textlens.llm.queries import BYTE_TOKENIZER, SCHEMAS, read_table
from textlens.llm.substring_dedup import remove_repeated_words
from textlens.llm.suffix_dedup import remove_repeated_bytes
from textlens.llm.token_counts import count_tokens
from textlens.llm.token_files import read_token_files, write_token_files
from textlens.llm.tokenizer import resolve_tokenizer_path
from textlens.scratch import temporary_path

# Intermediate and output column names, including case variants, plus a name that needs quoting.
CONFLICTING_COLUMNS = (
    "key_id _key_id _own_key_id key_text _result _spans __spans _features features row rows node "
    "start end tag ids pieces quality _place _is_repeated a.b Removed kept kept_text n_words SCORE "
    "strength predicted lang_pred n_tokens n_shingles component_id n_hit contaminated fingerprint"
).split()


def through_token_files(spark, docs, _):
    path = temporary_path(spark)
    write_token_files(docs, path, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=2)
    return read_token_files(spark, path)


def ranked(spark, docs, folder):
    return score_quality(
        docs, train_from_labels(docs, read_table(spark, folder, "labels"))
    )


STEPS = {
    "repeated bytes": lambda _, docs, __: remove_repeated_bytes(docs),
    "language": lambda _, docs, __: identify_language(docs, train_language_model(docs)),
    "token files": through_token_files,
    "fingerprints": lambda _, docs, __: with_fingerprints(docs),
    "ranking": ranked,
    "token counts": lambda _, docs, __: count_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER)
    ),
    "repeated words": lambda _, docs, __: remove_repeated_words(docs),
    "near duplicates": lambda _, docs, __: find_near_duplicates(docs),
    "benchmark": lambda spark, docs, folder: decontaminate(
        docs, read_table(spark, folder, "benchmark")
    ),
    **{f"{name} stage": stage for name, stage in corpus_pipeline.STAGES},
}


@pytest.fixture(params=STEPS)
def step(request, spark, small_dir):
    return lambda docs: STEPS[request.param](spark, docs, small_dir)


def test_empty_input_returns_empty_result(frame, step):
    assert step(frame([], SCHEMAS["documents"])).collect() == []


def test_handles_nulls_and_conflicting_column_names(frame, step):
    duplicate = (3, generate_text(3, 80), "en", None, None)
    rows = [
        (None,) * 5,
        (1, "", None, "s", 0),
        (2, generate_text(2, 50), "fr", "s", 1),
        duplicate,
        duplicate,
    ]
    docs = frame(rows, SCHEMAS["documents"]).coalesce(1)
    baseline_df = step(docs)
    result_df = step(
        docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
    )
    assert rows_match(
        collect_rows(result_df, *baseline_df.columns), collect_rows(baseline_df)
    )
    if "text" in baseline_df.columns:
        passthrough_cols = [
            f"`{name}`"
            for name in CONFLICTING_COLUMNS
            if name.lower() not in baseline_df.columns
        ]
        assert {
            value for row in collect_rows(result_df, *passthrough_cols) for value in row
        } == {"mine"}
        assert len(result_df.columns) == len(baseline_df.columns) + len(
            passthrough_cols
        )
