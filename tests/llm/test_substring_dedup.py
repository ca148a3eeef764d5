import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    WORD_PATTERN,
    repeated_window_masks,
    generate_text,
    mask_to_spans,
    rows_match,
)
from tests.support import collect_rows, fetch_sql_rows
from textlens.llm import queries
from textlens.llm.arrays import merged_spans
from textlens.llm.automaton import SuffixAutomaton
from textlens.llm.substring_dedup import remove_repeated_words

text_strategy = st.text("abc", max_size=12)


def assert_equals_brute_force(docs, rows, width, **tuning):
    tokenized_texts = [tuple(re.findall(WORD_PATTERN, text or "")) for _, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            mask_to_spans(mask),
            [w for w, is_repeated in zip(words, mask) if not is_repeated],
        )
        for (doc_id, _), words, mask in zip(
            rows, tokenized_texts, repeated_window_masks(tokenized_texts, width)
        )
    ]
    result_df = remove_repeated_words(docs, width, **tuning)
    actual = collect_rows(result_df, "doc_id", "n_words", "removed", "kept_text")
    assert rows_match(
        [(*row[:3], re.findall(WORD_PATTERN, row[3])) for row in actual], expected
    )


@settings(max_examples=400)
@given(st.lists(text_strategy, max_size=4), text_strategy)
def test_matching_statistics_equal_longest_matching_suffixes(sequences, text):
    def longest_match(end):
        return max(
            n for n in range(end + 1) if text[end - n : end] in "|".join(sequences)
        )

    expected = [
        (end, longest_match(end)) for end in range(len(text) + 1) if longest_match(end)
    ]
    assert [
        match[:2] for match in SuffixAutomaton(sequences).matches(text, 1)
    ] == expected


@settings(max_examples=400)
@given(st.lists(text_strategy, max_size=4), st.integers(1, 4))
def test_automaton_finds_repeated_spans(sequences, width):
    automaton = SuffixAutomaton(sequences)
    assert len(automaton.link) <= 2 * sum(map(len, sequences)) + 1
    for sequence, mask in zip(sequences, repeated_window_masks(sequences, width)):
        spans = merged_spans(automaton.repeated_spans(sequence, width))
        assert spans == [tuple(span.values()) for span in mask_to_spans(mask)]


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_edge_cases_match_brute_force_across_broadcast_sample_sizes(
    awkward, awkward_rows, share
):
    assert_equals_brute_force(awkward, awkward_rows, 35, sample_share=share)


@pytest.mark.parametrize(
    "width, tuning",
    [
        (1, {}),
        (14, {"shard_words": 50}),
        (16, {"sample_share": 0.5, "passages_per_anchor": 30}),
    ],
    ids=["single words", "small shards", "crowded anchors"],
)
def test_two_word_vocabulary_matches_brute_force(
    documents, large_data_plans, width, tuning
):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("aab", k=rng.randrange(120)))) for n in range(60)]
    assert_equals_brute_force(documents(rows), rows, width, **tuning)


def test_removes_shared_passage_and_preserves_remaining_whitespace(documents):
    passage = generate_text("passage", 35)
    rows = [(n, f"a{n}\t b{n}\n{passage}  c{n}\r\n") for n in range(300)]
    actual = collect_rows(remove_repeated_words(documents(rows)), "doc_id", "kept_text")
    assert sorted(actual) == [(n, f"a{n}\t b{n}\nc{n}\r\n") for n in range(300)]


def test_repeated_words_report_matches_sql(spark, sample_dir):
    expected = fetch_sql_rows(sample_dir, queries.REPEATED_WORDS_SQL)
    assert rows_match(collect_rows(queries.repeated_words(spark, sample_dir)), expected)
