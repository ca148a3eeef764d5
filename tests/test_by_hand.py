"""Test queries against hand-computed results on small synthetic tables."""

from math import log

import pytest

from tests.awkward import LEXICON, START, write_table
from tests.support import assert_same_rows, collect_rows
from textlens.queries import history, sarcasm

# With per-decade counts of k, 1, 1 and k for these pairs, "a b" and "c d" have the same NPMI.
PAIRS = [("a", "b"), ("a", "d"), ("c", "b"), ("c", "d")]
YEARS = {1971: 9, 1982: 19, 2003: 9, 2014: 1}


def together(k):
    """Return the NPMI of a pair with count k, marginal counts of k + 1 and a total of 2k + 2."""
    return log(2 * k / (k + 1)) / log((2 * k + 2) / k)


def expected_npmi(k):
    return log(2 / (k + 1)) / log(2 * k + 2)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    reviews = [(5, "Awful. Yeah right.")] * 3 + [
        (5, "Good. Yeah right!"),
        (1, "Bad lid."),
    ] * 2
    labels = ["Very negative", "Positive", "POSITIVE", "Positive", "Negative"]
    rows_by_table = {
        "bigram_years": [
            (*pair, "eng", year, count)
            for year, k in YEARS.items()
            for pair, count in zip([*PAIRS, ("the", "b")], (k, 1, 1, k, 500))
        ],
        "ngram_lines": [
            (n, "eng", 1, f"{a} {b}\t1975\t{count}")
            for n, ((a, b), count) in enumerate(zip(PAIRS, (1, 19, 19, 1)))
        ],
        "stop_words": [("the", "eng")],
        "sentiment_lexicon": LEXICON.items(),
        "review_tasks": [
            (n, 1, f"link{n}", *review, START) for n, review in enumerate(reviews)
        ],
        "review_results": [
            *(
                (n, 1, f"link{n}", 3, label, None, START)
                for n, label in enumerate(labels)
            ),
            (9, 1, "link0", 3, "Neutral", None, START),
        ],
    }
    for name, rows in rows_by_table.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


def test_trends_compare_only_consecutive_decades(spark, tables):
    def build_trend_rows(decade, direction, pairs, previous_npmi, npmi):
        return [
            (
                "eng",
                decade,
                direction,
                rank,
                *pair,
                previous_npmi,
                npmi,
                npmi - previous_npmi,
            )
            for rank, pair in enumerate(pairs, 1)
        ]

    assert_same_rows(
        collect_rows(history.collocation_trends(spark, tables)),
        build_trend_rows(1980, "rising", PAIRS[::3], together(9), together(19))
        + build_trend_rows(
            1980, "falling", PAIRS[1:3], expected_npmi(9), expected_npmi(19)
        )
        + build_trend_rows(2010, "falling", PAIRS[::3], together(9), 0.0)
        + build_trend_rows(2010, "rising", PAIRS[1:3], expected_npmi(9), 0.0),
    )


def test_missing_decade_breaks_lifespan_streak(spark, tables):
    expected = [
        ("eng", *pair, 1970, 2000, 3, 2, 1980, together(19)) for pair in PAIRS[::3]
    ]
    assert_same_rows(
        collect_rows(history.collocation_lifespans(spark, tables)), expected
    )


def test_editions_with_opposite_associations_share_no_strong_pairs(spark, tables):
    mean_npmi_diff = (
        together(9) - expected_npmi(19) + together(19) - expected_npmi(9)
    ) / 2
    assert_same_rows(
        collect_rows(history.edition_comparison(spark, tables)),
        [
            ("eng", 1970, 0, 2, 2, 4, mean_npmi_diff),
            ("eng", 1980, 0, 2, 0, 0, None),
            ("eng", 2000, 0, 2, 0, 0, None),
            ("eng", 2010, 0, 0, 0, 0, None),
        ],
    )


def test_annotator_agreement_uses_first_result_per_task(spark, tables):
    assert sorted(collect_rows(sarcasm.annotator_agreement(spark, tables))) == [
        ("Negative", "Negative", 1, 0),
        ("Positive", "Positive", 1, 0),
        ("Very negative", "Positive", 1, 1),
        ("Very negative", "Very negative", 1, 0),
        ("Very negative", "other", 1, 1),
    ]


def test_cue_phrases_do_not_cross_sentence_boundaries(spark, tables):
    expected = [(1, "yeah", "right", 5, 3, log(7 / 5) / log(7 / 3))]
    assert_same_rows(collect_rows(sarcasm.sarcasm_cue_phrases(spark, tables)), expected)


def test_usage_curve_fills_gaps_only_for_years_in_corpus(spark, tmp_path):
    rows = [("a", "b", 1991, 10), ("a", "b", 1994, 20), ("a", "x", 1990, 1)]
    rows += [
        ("y", "x", year, count) for year, count in ((1991, 990), (1993, 9), (1994, 980))
    ]
    write_table(
        tmp_path, "bigram_years", [(a, b, "eng", year, n) for a, b, year, n in rows]
    )
    write_table(tmp_path, "stop_words", [])
    curve_df = history.collocation_usage_curves(spark, str(tmp_path)).filter("w2 = 'b'")
    assert_same_rows(
        collect_rows(curve_df, "pub_year", "occurrences", "per_million", "smoothed"),
        [
            (1991, 10, 10_000.0, 7_500.0),
            (1993, 0, 0.0, 7_500.0),
            (1994, 20, 20_000.0, 10_000.0),
        ],
    )
