import csv
import html
import io
import math
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, unix_seconds

from tests import support
from tests.support import reference_sentences, reference_tokens, collect_rows
from textlens.functions import (
    association,
    entities,
    markup,
    ngrams,
    sentiment,
    text,
    times,
)

COUNTS_SCHEMA = "c12 bigint, c1 bigint, c2 bigint, n bigint"
COUNT_COLUMNS = ("c12", "c1", "c2", "n")

# Each example is a whole table, so a few of them cover hundreds of values.
property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def table_strategy(*fragments):
    value_strategy = st.lists(st.sampled_from(fragments), max_size=12).map("".join)
    return st.lists(value_strategy, min_size=80, max_size=80)


def test_npmi_matches_definition(frame):
    counts_df = frame([(40, 50, 45, 100), (2, 10, 12, 20)], COUNTS_SCHEMA)
    columns = [col(name) for name in COUNT_COLUMNS]
    actual = collect_rows(
        counts_df, association.pmi(*columns), association.npmi(*columns)
    )
    assert actual[0] == pytest.approx((math.log(4000 / 2250), 0.627927), abs=1e-6)
    assert actual[1] == pytest.approx((math.log(1 / 3), -0.477121), abs=1e-6)


def test_npmi_is_exactly_one_for_perfect_pairs_and_null_where_undefined(frame):
    large = 2**62
    counts_df = frame(
        [(2, 2, 2, 3), (large, large, large, large + 1), (7, 7, 7, 7), (0, 3, 3, 9)],
        COUNTS_SCHEMA,
    )
    scores = collect_rows(counts_df, association.npmi(*map(col, COUNT_COLUMNS)))
    assert scores == [(1.0,), (1.0,), (None,), (None,)]


def test_round_score_normalizes_negative_zero(frame):
    [(rounded,)] = collect_rows(
        frame([(-1e-12,)], "x double"), association.round_score(col("x"))
    )
    assert math.copysign(1, rounded) == 1


def test_log_likelihood_ratio_is_numerically_stable_for_large_totals(frame):
    def compute_exact_llr(c12, c1, c2, n):
        cells = [(c12, c1, c2), (c1 - c12, c1, n - c2), (c2 - c12, n - c1, c2)]
        cells.append((n - c1 - c2 + c12, n - c1, n - c2))
        return float(
            2 * sum(o * (Decimal(o * n) / (a * b)).ln() for o, a, b in cells if o)
        )

    cases = [
        (3, 5, 4, 10**15),
        (5, 5, 9, 20),
        (1, 10**9, 10**9, 4 * 10**9),
        (4, 4, 10, 10),
    ]
    actual = collect_rows(
        frame(cases, COUNTS_SCHEMA),
        association.log_likelihood_ratio(*map(col, COUNT_COLUMNS)),
    )
    assert [value for (value,) in actual] == pytest.approx(
        [compute_exact_llr(*case) for case in cases], rel=1e-9
    )


def test_year_to_decade(frame):
    years_df = frame([(1999,), (2000,), (42,), (None,)], "year int")
    decades = collect_rows(years_df, ngrams.year_to_decade(col("year")))
    assert decades == [(1990,), (2000,), (40,), (None,)]


@property_test_settings
@given(
    table_strategy(
        "a", "Bc", "ΟΣ", "İ", "e\N{COMBINING ACUTE ACCENT}", *"3'.!? \n\r\t\xa0"
    )
)
def test_sentences_and_tokens_match_python_reference(frame, texts):
    texts = [value for value in texts if reference_sentences(value)] + [
        "Dr. X paid 3.5 end.Next\nline"
    ]
    column = col("text")
    actual = collect_rows(
        frame([(value,) for value in texts], "text string"),
        text.sentences(column),
        text.first_sentence(column),
        text.tokens(column),
        text.lower_tokens(column),
    )
    for value, row in zip(texts, actual, strict=True):
        sentences, tokens = reference_sentences(value), reference_tokens(value)
        assert row == (
            sentences,
            sentences[0],
            tokens,
            [token.lower() for token in tokens],
        )


def test_long_first_sentence_is_not_truncated(frame):
    sentence = "word " * 200_000 + " " * 200_000 + "end."
    reviews_df = frame([(f"{sentence} Next.",)], "text string")
    assert collect_rows(reviews_df, text.first_sentence(col("text"))) == [(sentence,)]


def test_sarcasm_truth_table(frame):
    cases = list(
        product([None, 0, 1, 2, 3, 4, 5, 6], [*sentiment.LABELS, "negative", "", None])
    )
    is_sarcastic = sentiment.is_sarcastic(col("rating"), col("label"))
    actual = collect_rows(
        frame(cases, "rating int, label string"), "rating", "label", is_sarcastic
    )
    sarcastic_cases = {
        *product([1, 2], ["Positive", "Very positive"]),
        *product([4, 5], ["Negative", "Very negative"]),
    }
    assert actual == [(*case, case in sarcastic_cases) for case in cases]


def test_sentiment_labels_and_colors(frame):
    scores_df = frame(
        [(score,) for score in (-3, -2, -1, 0, 1, 2, 3, None)], "score int"
    )
    label = sentiment.sentiment_label(col("score"))
    assert collect_rows(scores_df, label, sentiment.sentiment_color(label)) == [
        ("Very negative", "darkred"),
        *[("Negative", "red")] * 2,
        ("Neutral", "black"),
        *[("Positive", "lightgreen")] * 2,
        ("Very positive", "darkgreen"),
        (None, "black"),
    ]


def test_entity_tag_round_trip_keeps_only_valid_tags(frame):
    valid_tags = '\t-John:PERSON\t-a:b,"c":LOCATION\t--:ORGANIZATION'
    # Synthetic tags, deliberately malformed.
    malformed_tags = "\t-Monday:DATE\t-:PERSON\tAnn:PERSON\t-Cut:PERS\t-Bob:PERSON\n"
    parsed = entities.parse_entity_tags(col("tags"))
    tags_df = frame(
        [(valid_tags + malformed_tags,), ("-Ann:PERSON",), ("",), (None,)],
        "tags string",
    )
    assert collect_rows(
        tags_df, entities.entity_tags(parsed), entities.entity_list(parsed)
    ) == [
        (valid_tags, '[John, a:b,"c", -]'),
        ("\t-Ann:PERSON", "[Ann]"),
        ("", "[]"),
        ("", "[]"),
    ]


@property_test_settings
@given(
    table_strategy(
        "a", " ", ",", '"', "\\", "\n", "\r", "&", "&amp;", "<", ">", "{link}", "%s"
    )
)
def test_links_are_escaped_in_csv_and_html(frame, links):
    fields = [col("link"), lit("red"), lit("[A, B]"), lit(sentiment.SARCASTIC)]
    links_df = frame([(link,) for link in links], "link string")
    actual = collect_rows(
        links_df, markup.summary_line(*fields), markup.render_review_html(*fields)
    )
    for link, (csv_line, html_block) in zip(links, actual, strict=True):
        expected = io.StringIO()
        csv.writer(expected).writerow([link, "red", "[A, B]", "Sarcasm is detected"])
        assert csv_line + "\r\n" == expected.getvalue()
        escaped = html.escape(link)
        assert html_block == (
            f'<div style="color: red;">\n<h2>Link:</h2>\n<a href="{escaped}">{escaped}</a>\n'
            "<p>NamedEntities: [A, B]</p>\n<p>Sarcasm: Sarcasm is detected</p>\n</div>\n<br/>\n"
        )


def test_timestamps_are_treated_as_utc_regardless_of_session_time_zone(spark):
    # This local time does not exist in New York because it falls in the daylight saving gap.
    timestamp = expr("timestamp_ntz '2024-03-10 02:30:00.000007'")
    with support.settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        hour_start = unix_seconds(times.hour_start(timestamp))
        actual = collect_rows(
            spark.range(1), times.to_epoch_micros(timestamp), hour_start
        )
    assert actual == [(1_710_037_800_000_007, 1_710_036_000)]
