import random
import re

import duckdb
import pytest

from tests.llm.corpus import lower_ascii, generate_text, mask_to_spans, rows_match
from tests.support import collect_rows
from textlens.llm import queries
from textlens.llm.decontamination import decontaminate

BENCHMARK_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = "doc_id", "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"


def split_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force_contamination(rows, items, width):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for i in range(max(len(words) - width + 1, 1) if words else 0):
            ngram_index.setdefault(words[i : i + width], set()).add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        hit_mask = [False] * len(words)
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for i in range(len(words) - length + 1):
                if words[i : i + length] in ngram_index:
                    hit_mask[i : i + length] = [True] * length
                    matched_ids |= ngram_index[words[i : i + length]]
        item_ids = sorted(map(str, matched_ids - {None}))
        is_contaminated = any(hit_mask) and 20 * sum(hit_mask) >= len(words)
        yield doc_id, len(words), sum(hit_mask), mask_to_spans(
            hit_mask
        ), item_ids, is_contaminated


@pytest.mark.parametrize("index_words", [200_000, 40], ids=["one automaton", "several"])
def test_edge_cases_match_brute_force(frame, awkward, awkward_rows, index_words):
    passage = generate_text("passage", 60)
    items = [
        (10, passage.title().replace(" ", ", ")),
        (9, generate_text("passage", 13)),
        (9, generate_text("passage", 13)),
        (2, "TWO-words"),
        (None, "one"),
        (3, None),
        (4, "?!"),
    ]
    result_df = decontaminate(
        awkward, frame(items, BENCHMARK_SCHEMA), index_words=index_words
    )
    assert rows_match(
        collect_rows(result_df, *RESULT_COLUMNS),
        brute_force_contamination(awkward_rows, items, 13),
    )


def test_nested_and_overlapping_items_match_brute_force(frame, documents):
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(40)))) for n in range(200)]
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(3, 12)))) for n in range(25)]
    result_df = decontaminate(documents(rows), frame(items, BENCHMARK_SCHEMA), window=6)
    assert rows_match(
        collect_rows(result_df, *RESULT_COLUMNS),
        brute_force_contamination(rows, items, 6),
    )


def test_coverage_threshold_is_inclusive_and_matches_are_removed(frame, documents):
    rows = [(1, "Key, " + "x " * 19), (2, "Key, " + "x " * 20)]
    result_df = decontaminate(documents(rows), frame([(1, "key")], BENCHMARK_SCHEMA))
    assert sorted(collect_rows(result_df, "doc_id", "contaminated", "kept_text")) == [
        (1, True, "x " * 19),
        (2, False, "x " * 20),
    ]


def test_empty_benchmark_produces_no_matches(frame, awkward):
    result_df = decontaminate(awkward, frame([], BENCHMARK_SCHEMA))
    assert set(collect_rows(result_df, "n_hit", "contaminated")) == {(0, False)}


def test_report_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert rows_match(
        collect_rows(queries.benchmark_contamination(spark, sample_dir)), expected
    )
