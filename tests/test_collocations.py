"""Tests for collocation scoring and selection, using inputs small enough to verify by hand."""

import math
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws

from tests.examples import RECORDS
from tests.support import assert_same_rows, reference_npmi_scores, collect_rows
from textlens.operators.counting import count_lines, frequency_table
from textlens.operators.ngrams import rejected_ngrams, parse_valid_ngrams
from textlens.operators.scoring import score_pairs
from textlens.operators.selection import (
    Thresholds,
    extract_collocations,
    rank_scores,
    sort_collocations,
    sweep_thresholds,
    with_npmi_shares,
)

RECORD_STRATEGY = st.tuples(
    st.sampled_from("abcd"), st.sampled_from("cdef"), st.integers(0, 1000)
)


def test_computes_npmi_relative_npmi_and_rank(records, stop_words, either_plan):
    ranked_df = rank_scores(
        with_npmi_shares(score_pairs(count_lines(records(RECORDS), stop_words)))
    )
    columns = [
        "decade",
        "w1",
        "w2",
        "c12",
        "c1",
        "c2",
        "n",
        "npmi",
        "rel_npmi",
        "score_rank",
    ]
    expected = [
        (2000, "red", "wine", 8, 10, 8, 20, 0.756471, 0.740892, 1),
        (2000, "fast", "car", 6, 6, 12, 20, 0.424283, 0.415546, 2),
        (2000, "The", "car", 4, 4, 12, 20, 0.317394, 0.310857, 3),
        (2000, "red", "car", 2, 10, 12, 20, -0.477121, -0.467296, 4),
        (1990, "hong", "kong", 10, 10, 10, 100, 1.0, 0.560711, 1),
        (1990, "new", "york", 40, 50, 45, 100, 0.627927, 0.352086, 2),
        (1990, "red", "car", 15, 15, 45, 100, 0.420905, 0.236006, 3),
        (1990, "old", "car", 20, 25, 45, 100, 0.357494, 0.200451, 4),
        (1990, "old", "york", 5, 25, 45, 100, -0.270695, -0.151782, 5),
        (1990, "new", "car", 10, 50, 45, 100, -0.352183, -0.197473, 6),
        (1970, "p", "y", 5, 6, 14, 20, 0.125769, 0.0, 1),
        (1970, "q", "x", 5, 14, 6, 20, 0.125769, 0.0, 1),
        (1970, "q", "y", 9, 14, 14, 20, -0.106646, 0.0, 2),
        (1970, "p", "x", 1, 6, 6, 20, -0.196208, 0.0, 3),
    ]
    assert_same_rows(collect_rows(ranked_df, *columns), expected, tolerance=1e-6)


@pytest.mark.parametrize(
    ("min_npmi", "min_rel", "expected"),
    [
        (0.5, 1.0, ["2000 red wine", "1990 new york"]),
        (0.9, 0.4, ["2000 red wine", "2000 fast car"]),
        (
            0.4,
            0.3,
            [
                "2000 red wine",
                "2000 fast car",
                "2000 The car",
                "1990 new york",
                "1990 red car",
            ],
        ),
    ],
)
def test_selects_pairs_meeting_either_threshold(
    records, stop_words, min_npmi, min_rel, expected
):
    ngrams_df = parse_valid_ngrams(records(RECORDS))
    selected_df = extract_collocations(
        ngrams_df, stop_words, Thresholds(min_npmi, min_rel)
    )
    actual = collect_rows(
        sort_collocations(selected_df), concat_ws(" ", "decade", "w1", "w2")
    )
    assert [line for (line,) in actual] == expected


def test_rank_limit_counts_distinct_scores_including_perfect_score(records, stop_words):
    lines = [f"w{count} hub\t1990\t{count}" for count in range(1, 121)]
    lines += ["twin hub\t1990\t120", "hong kong\t1990\t5000"]
    selected_df = extract_collocations(
        parse_valid_ngrams(records(lines)), stop_words, Thresholds(-1, 1)
    )
    ranks = dict(collect_rows(selected_df, "w1", "score_rank"))
    assert ranks == {
        "twin": 2,
        **{f"w{count}": 122 - count for count in range(23, 121)},
    }


def test_perfect_pairs_are_excluded_despite_floating_point_error(records, stop_words):
    ngrams_df = parse_valid_ngrams(records(["a b\t1990\t2", "c d\t1990\t1"]))
    assert extract_collocations(ngrams_df, stop_words, Thresholds(-1, -1)).isEmpty()


def test_scores_are_scale_invariant(records, stop_words):
    counts_df = count_lines(records(RECORDS), stop_words)
    scaled_df = counts_df.withColumn("c12", col("c12") * 3_000_000_007)
    before, after = (
        collect_rows(score_pairs(df), "w1", "w2", "npmi")
        for df in (counts_df, scaled_df)
    )
    assert sorted(before) == sorted(after)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(st.lists(RECORD_STRATEGY, min_size=4, max_size=30), st.integers(1, 5))
def test_score_invariants_hold_for_arbitrary_counts(
    records, stop_words, pair_counts, num_partitions
):
    lines_df = records([f"{w1} {w2}\t1990\t{count}" for w1, w2, count in pair_counts])
    scores_df = with_npmi_shares(
        score_pairs(count_lines(lines_df.repartition(num_partitions), stop_words))
    )
    rows = collect_rows(scores_df, "w1", "w2", "npmi", "rel_npmi")

    totals = Counter()
    for w1, w2, count in pair_counts:
        totals[w1, w2] += count
    expected = reference_npmi_scores(totals)
    assert {row[:2]: row[2] for row in rows} == pytest.approx(expected, abs=2e-9)
    assert all(-1 <= npmi <= 1 for _, _, npmi, _ in rows)
    has_positive_sum = sum(expected.values()) > 1e-7
    assert sum(row[3] for row in rows) == pytest.approx(1 if has_positive_sum else 0)


def test_raising_a_threshold_never_adds_a_pair(records, stop_words):
    cutoffs = [-1, 0, 0.3, 0.42, 0.75, 1]
    scores_df = with_npmi_shares(score_pairs(count_lines(records(RECORDS), stop_words)))
    sweep_df = sweep_thresholds(
        scores_df, [Thresholds(a, b) for a in cutoffs for b in cutoffs], top_scores=3
    )
    results = sweep_df.collect()
    for lenient, strict in permutations(results, 2):
        is_at_least_as_strict = (
            strict.min_npmi >= lenient.min_npmi and strict.min_rel >= lenient.min_rel
        )
        if lenient.decade == strict.decade and is_at_least_as_strict:
            assert strict.reported <= strict.passing <= lenient.passing
            assert strict.reported <= lenient.reported


def test_each_count_level_sums_to_decade_total(records, stop_words):
    frequency_df = frequency_table(count_lines(records(RECORDS), stop_words))
    sums = collect_rows(frequency_df.groupBy("decade", "count_level").sum("total"))
    totals = {1970: 20, 1980: 7, 1990: 100, 2000: 20}
    levels = ["pair", "first", "second", "decade"]
    assert_same_rows(
        sums, [(d, level, n) for d, n in totals.items() for level in levels]
    )


def test_each_line_is_either_parsed_or_rejected_with_a_reason(records):
    valid = {
        "a b c\t1990\t4": ("a", "b", 1990, 4),
        "a b \t0007\t000": ("a", "b", 7, 0),
        f"C# code\t1990\t{2**63 - 1}\t\t": ("C#", "code", 1990, 2**63 - 1),
        "תל אביב\t1990\t4": ("תל", "אביב", 1990, 4),
    }
    # Synthetic records, deliberately malformed.
    rejected = {
        "too_few_fields": ["", "a b\t1990", "a b 1990 4"],
        "bad_pair": [
            "one\t1990\t4",
            "a \t19\t4",
            "a  b\t1990\t4",
            "a\xa0b\t1990\t4",
            "\t\t",
        ],
        "bad_year": ["a b\t199\t4", "a b\t19x0\tx", "a b\t19900\t4", "a b\t١٩٨٤\t4"],
        "bad_count": [
            "a b\t1990\t",
            "a b\t1990\t-4",
            "a b\t1990\t4\n",
            f"a b\t1990\t{2**63}",
        ],
    }
    expected_rejects = [
        (line, reason) for reason, lines in rejected.items() for line in lines
    ]
    lines_df = records([*valid, *(line for line, _ in expected_rejects)])
    parsed = collect_rows(
        parse_valid_ngrams(lines_df), "w1", "w2", "pub_year", "occurrences"
    )
    assert_same_rows(parsed, list(valid.values()))
    assert_same_rows(
        collect_rows(rejected_ngrams(lines_df), "raw_line", "reason"), expected_rejects
    )


@pytest.mark.parametrize("bad", [None, "0.5", math.nan, True])
def test_thresholds_must_be_numbers(bad):
    for args in ((bad, 0.1), (0.1, bad)):
        with pytest.raises(ValueError, match="must be a number"):
            Thresholds(*args)
