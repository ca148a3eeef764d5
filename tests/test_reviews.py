"""Tests for the review job's parsing, analysis and output files. All reviews are synthetic."""

import json
import random
from itertools import product

import pytest

from tests.awkward import GAZETTEER, LEXICON, LINKS, START, write_table
from tests.examples import CLEAN_FILE, DIRTY_FILE, make_product_line
from tests.support import (
    assert_same_rows,
    crash_at,
    list_data_files,
    read_output_lines,
    collect_rows,
    write_lines,
)
from textlens.filesystem import Location
from textlens.operators.annotation import analyze_reviews, extract_entities
from textlens.operators.intake import explode_reviews
from textlens.operators.pages import render_html_reports
from textlens.plans import backfill
from textlens.plans import reviews as review_job
from textlens.plans.collector import (
    EXPECTED_COUNTS,
    VerdictStore,
    requeue_lost_tasks,
    run_intake,
)
from textlens.plans.reviews import read_ledger, run_review_job
from textlens.queries import intake
from textlens.scratch import materialize
from textlens.sources.report_files import (
    read_quarantine,
    read_review_summary,
    write_html_reports,
    write_named_reports,
    write_review_summary,
)
from textlens.sources.tables import SCHEMAS

SUMMARY_SCHEMA = (
    "file_id string, link string, color string, entity_list string, sarcasm string"
)


def read_ledger_by_name(spark, output_dir) -> dict:
    return {
        row.file_id.split(".")[0]: row
        for row in read_ledger(spark, str(output_dir)).collect()
    }


def test_each_line_must_be_a_single_valid_json_object(frame):
    # Deliberately corrupted lines.
    malformed = [
        *["", "null", "7", '[{"reviews":[]}]'],
        *["{'reviews':[]}", '{"reviews":[],}', '{"reviews":[NaN]}'],
        *[
            '{"reviews":[]} x',
            '{"reviews":[]},{}',
            '{"reviews":[]},{"title":1}] x',
            '{"a":01}',
        ],
    ]
    missing_reviews = [
        '{"Reviews":[]}',
        '{"reviews":null}',
        '{"reviews":"[1]"}',
        '{"reviews":{}}',
    ]
    expected = {
        **dict.fromkeys(malformed, "malformed_json"),
        **dict.fromkeys(missing_reviews, "missing_reviews"),
        ' {"reviews": []}\r': None,
    }
    exploded_df = explode_reviews(
        frame(zip(expected, expected), "line string, raw_line string")
    )
    assert dict(collect_rows(exploded_df, "line", "reason")) == expected


def test_malformed_json_detection_matches_strict_parser(frame):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_json_object(line):
        try:
            return isinstance(json.loads(line, parse_constant=reject_constant), dict)
        except ValueError:
            return False

    valid_line = (
        r'{"title":"a\n","extra":{"k":[true,-1.5e3,"\u00e9"]},'
        '"reviews":[{"link":"l","rating":4,"text":"t","by":null},7]}'
    )
    rng, lines = random.Random(8), set()
    for _ in range(6000):
        offset = rng.randrange(len(valid_line) + 1)
        noise = rng.choice([*"{}[]\",:\\'0.-+eE/ \t\f\0x", "", "NaN", "/**/"])
        lines.add(valid_line[:offset] + noise + valid_line[offset + rng.randrange(3) :])
    exploded_df = explode_reviews(
        frame(zip(lines, lines), "line string, raw_line string")
    )
    malformed = {
        line
        for (line,) in collect_rows(
            exploded_df.filter("reason = 'malformed_json'"), "line"
        )
    }
    assert malformed == {line for line in lines if not is_json_object(line)}


def test_ratings_are_parsed_as_json_numbers_and_truncated_to_int32(frame):
    ratings = {
        **{
            "4": 4,
            '"4"': 4,
            "2.7": 2,
            '"-2.7"': -2,
            "-0.5": 0,
            "25e-1": 2,
            '"1E2"': 100,
        },
        **{
            "2147483647.9": 2**31 - 1,
            "-2147483648.9": -(2**31),
            "4.99999999999999999999": 4,
        },
        **dict.fromkeys(
            ["2147483648", "1e999", "true", "[4]", '"NaN"', '"4 stars"', '""', '"4d"']
        ),
    }
    lines = [
        (r, f'{{"reviews":[{{"link":"","text":"a","rating":{r}}}]}}') for r in ratings
    ]
    exploded_df = explode_reviews(frame(lines, "given string, raw_line string"))
    assert dict(collect_rows(exploded_df, "given", "rating")) == ratings


def test_sentiment_uses_first_sentence_and_entities_use_full_text(
    frame, annotator, either_plan
):
    expected = {
        "Not good. Superb!": (-1, "[]"),
        "never BAD, no no bad": (1, "[]"),
        "Fit for Bob": (0, "[Bob]"),
        "123. Good in New York on Monday, bob": (0, "[New, York]"),
        "?": (0, "[]"),
        "so " * 30_000 + "awful. " + "And on. " * 10_000 + "Zoë": (-3, "[Zoë]"),
    }
    rows = [
        (task_id, None, text) for task_id, text in enumerate([*expected, None, " \n"])
    ]
    reviews_df = frame(rows, "task_id int, rating int, review_text string")
    analyzed_df = analyze_reviews(reviews_df, annotator.scorer, annotator.tagger)
    assert collect_rows(analyzed_df.orderBy("task_id"), "score", "entity_list") == list(
        expected.values()
    )


def test_extract_entities_preserves_other_columns(frame, annotator):
    rows = [("r1", 7, "Acme, Acme"), ("r2", None, "12")]
    reviews_df = frame(rows, "id string, x int, review_text string")
    entities_df = extract_entities(reviews_df, annotator.tagger, key=["id"]).orderBy(
        "id"
    )
    assert entities_df.columns == ["id", "x", "entities"]
    assert collect_rows(entities_df, "x", "entities.entity_type") == [
        (7, ["ORGANIZATION"] * 2),
        (None, []),
    ]


def test_writes_summary_report_and_quarantine_per_file(spark, annotator, tmp_path):
    files = [
        write_lines(tmp_path / "clean.jsonl", CLEAN_FILE),
        write_lines(tmp_path / "dirty.jsonl", DIRTY_FILE),
    ]
    run_review_job(spark, files, str(tmp_path / "out"), annotator)
    ledger = read_ledger_by_name(spark, tmp_path / "out")

    counts = {name: row[1:5] for name, row in ledger.items()}
    assert counts == {"clean": (3, 2, 5, 0), "dirty": (2, 0, 0, 4)}
    assert len(list_data_files(ledger["clean"].location)) == 1
    assert read_output_lines(ledger["clean"].location) == [
        'https://example.com/1,darkred,"[Bob, Paris]",Sarcasm is detected',
        "https://example.com/2,darkgreen,[Acme],Sarcasm is detected",
        'https://example.com/3,red,"[Ann, Ann]",Sarcasm is not detected',
    ]
    [page] = (tmp_path / f"out/html/file_id={ledger['dirty'].file_id}").iterdir()
    assert page.suffix == ".html"
    assert '<a href="https://example.com/4?a=1,2&amp;b=&lt;3&gt;">' in page.read_text()
    rejects = dict(
        collect_rows(
            read_quarantine(spark, f"{tmp_path}/out"), "reason", "offending_text"
        )
    )
    assert set(rejects) == {
        "missing_field",
        "blank_text",
        "missing_reviews",
        "malformed_json",
    }
    assert (
        rejects["malformed_json"] == DIRTY_FILE[-1]
        and "No rating." in rejects["missing_field"]
    )


def test_rerun_overwrites_all_outputs_for_resubmitted_files_only(
    spark, annotator, tmp_path
):
    def write_input(name, lines):
        return write_lines(tmp_path / "in" / name, lines)

    output_dir = str(tmp_path / "out")
    for name in ("fixed.jsonl", "emptied.jsonl", "elsewhere/fixed.jsonl"):
        write_input(name, DIRTY_FILE)
    run_review_job(spark, [str(tmp_path / "in")], output_dir, annotator)
    rerun_files = [
        write_input("fixed.jsonl", CLEAN_FILE),
        write_input("emptied.jsonl", [make_product_line()]),
    ]
    run_review_job(spark, rerun_files, output_dir, annotator)

    ledger = read_ledger(spark, output_dir).collect()
    assert sorted((row.reviews, row.rejects) for row in ledger) == [
        (0, 0),
        (2, 4),
        (3, 0),
    ]
    summary_counts = dict(
        collect_rows(read_review_summary(spark, output_dir).groupBy("file_id").count())
    )
    reject_counts = dict(
        collect_rows(read_quarantine(spark, output_dir).groupBy("file_id").count())
    )
    for row in ledger:
        assert (row.location is None) == (row.reviews == 0)
        assert summary_counts.get(row.file_id, 0) == row.reviews
        assert reject_counts.get(row.file_id, 0) == row.rejects
        pages = tmp_path.glob(f"out/html/file_id={row.file_id}/*")
        assert sum(page.read_text().count("<div") for page in pages) == row.reviews
        assert bool(list(tmp_path.glob(f"out/*/file_id={row.file_id}/*"))) == (
            row.reviews > 0
        )


def test_leading_byte_order_mark_is_not_stripped(spark, tmp_path):
    bom_link_line = make_product_line(("\ufeffb", 5, "Good."))
    bom_prefixed_line = "\ufeff" + CLEAN_FILE[1]
    write_table(
        tmp_path, "review_lines", [(1, 1, bom_link_line), (2, 2, bom_prefixed_line)]
    )
    write_table(tmp_path, "sentiment_lexicon", LEXICON.items())
    write_table(tmp_path, "gazetteer", GAZETTEER.items())
    for query in (intake.review_intake, intake.review_reports):
        assert collect_rows(query(spark, str(tmp_path)), "file_id", "link") == [
            (1, "\ufeffb")
        ]


def test_ledger_is_not_updated_when_output_write_fails(spark, annotator, tmp_path):
    files = [write_lines(tmp_path / "clean.jsonl", CLEAN_FILE)]
    with crash_at(review_job, "write_html_reports"):
        run_review_job(spark, files, str(tmp_path), annotator)
    assert read_ledger(spark, str(tmp_path)).isEmpty()


def test_summary_round_trip_preserves_links_and_skips_incomplete_rows(
    spark, frame, tmp_path
):
    links = [link or "" for link in LINKS] + [
        '"',
        '\\"',
        '"\n"',
        "\r",
        "a,",
        ' "a" ',
        "\0",
        "null",
    ]
    links += [
        "".join(chars) for n in range(1, 6) for chars in product('a ,"\\\r\n', repeat=n)
    ]
    rows = [("1", link, "red", '[a, "b"]', "Sarcasm is detected") for link in links]
    write_review_summary(frame(rows, SUMMARY_SCHEMA), str(tmp_path), ["link"])
    write_lines(
        tmp_path / "summaries/file_id=2/part-0", ["only,three,fields", "", "a,b,c,d"]
    )
    actual = collect_rows(read_review_summary(spark, str(tmp_path)))
    assert_same_rows(actual, rows + [("2", "a", "b", "c", "d")])


def test_large_summary_is_split_into_ordered_part_files(
    frame, tmp_path, large_data_plans
):
    rows = [("long", f"{n * 37 % 200:03}", "c", "e", "s") for n in range(200)]
    rows += [("short", link, "c", "e", "s") for link in "cab"]
    write_review_summary(frame(rows, SUMMARY_SCHEMA), str(tmp_path), ["link"])
    long_dir, short_dir = (
        tmp_path / f"summaries/file_id={name}" for name in ("long", "short")
    )
    assert len(list_data_files(long_dir)) > 3 and len(list_data_files(short_dir)) == 1
    assert read_output_lines(long_dir) == [f"{n:03},c,e,s" for n in range(200)]


def test_writes_one_file_per_page_and_removes_stale_pages(frame, tmp_path):
    def write_pages(num_reviews):
        links = (f'{n:02} "é", >\n#\r\n' for n in range(num_reviews))
        rows = [("1", link, "red", "[]", "Sarcasm is detected") for link in links]
        pages_df = materialize(
            render_html_reports(frame(rows, SUMMARY_SCHEMA), page_size=2)
        )
        write_html_reports(pages_df, str(tmp_path))
        return collect_rows(pages_df.orderBy("page_no"), "reviews", "html")

    for num_reviews in (41, 3):
        pages = write_pages(num_reviews)
        assert [count for count, _ in pages] == [2] * (num_reviews // 2) + [1]
        contents = [
            path.read_bytes() for path in sorted(tmp_path.glob("html/file_id=1/*"))
        ]
        assert contents == [html.encode() for _, html in pages]


def test_named_reports_suffix_later_pages_and_reject_path_traversal(frame, tmp_path):
    schema = "report_path string, page_no int, html string"
    pages_df = frame([("a/b.html", 1, "one"), ("a/b.html", 2, "two")], schema)
    write_named_reports(pages_df, str(tmp_path))
    contents = {path.name: path.read_text() for path in tmp_path.glob("a/*")}
    assert contents == {"b.html": "one", "b.page-000002.html": "two"}
    with pytest.raises(Exception, match="no path within"):
        write_named_reports(frame([("../c.html", 1, "")], schema), f"{tmp_path}/a")


def test_resumed_backfill_republishes_only_changed_files(
    spark, frame, annotator, tmp_path
):
    rows = [(1, 1, "a", 5, "Dire, says Eve.", START), (2, 2, "b", 5, "Good.", START)]
    tasks_df = frame(rows, SCHEMAS["review_tasks"])
    lexicon_df = annotator.scorer.union(
        frame([("dire", -1)], SCHEMAS["sentiment_lexicon"])
    )
    gazetteer_df = annotator.tagger.union(
        frame([("Eve", "PERSON")], SCHEMAS["gazetteer"])
    )
    store = backfill.AnalysisStore(spark, str(tmp_path))
    store.publish(tasks_df, annotator.scorer, annotator.tagger)
    unchanged_files = list_data_files(tmp_path / "summaries/file_id=2")

    with crash_at(backfill, "write_review_summary"):
        store.backfill(tasks_df, "grown", lexicon_df, gazetteer_df)
    changes_df = store.backfill(tasks_df, "grown", lexicon_df, gazetteer_df)
    assert collect_rows(changes_df, "old_sentiment", "new_sentiment") == [
        ("Neutral", "Negative")
    ]
    assert read_output_lines(tmp_path / "summaries/file_id=1") == [
        "a,red,[Eve],Sarcasm is detected"
    ]
    assert list_data_files(tmp_path / "summaries/file_id=2") == unchanged_files
    expected_df = analyze_reviews(tasks_df, lexicon_df, gazetteer_df).select(
        store.read().columns
    )
    assert_same_rows(collect_rows(store.read()), collect_rows(expected_df))


def test_intake_records_expected_review_count_per_file(spark, frame, tmp_path):
    lines = (
        [(1, line) for line in CLEAN_FILE]
        + [(2, line) for line in DIRTY_FILE]
        + [(3, "")]
    )
    rows = [(line_id, *line) for line_id, line in enumerate(lines)]
    run_intake(frame(rows, SCHEMAS["review_lines"]), str(tmp_path))
    assert dict(collect_rows(EXPECTED_COUNTS.read(spark, str(tmp_path)))) == {
        1: 3,
        2: 2,
        3: 0,
    }


def test_lost_tasks_are_requeued_once_with_review_text(frame, tmp_path):
    tasks = [
        (n, 1, link, 5, f"Text {n}.", START)
        for n, link in enumerate([None, "", "a", "b"])
    ]
    results_df = frame(
        [(1, 1, "", 5, "Neutral", None, START)] * 2, SCHEMAS["review_results"]
    )
    for sent_tasks in (tasks[:3], tasks, tasks):
        sent_df = frame(sent_tasks, SCHEMAS["review_tasks"])
        requeued_df = requeue_lost_tasks(sent_df, results_df, f"{tmp_path}/retry")
        assert sorted(collect_rows(requeued_df)) == sent_tasks[1:]


def test_stale_result_or_failed_load_leaves_verdict_unchanged(spark, frame, tmp_path):
    def load_result(result_id, hour):
        row = (result_id, 1, "link", 5, "Negative", None, START.replace(hour=hour))
        VerdictStore(spark, str(tmp_path)).load(frame([row], SCHEMAS["review_results"]))

    def read_verdicts():
        return collect_rows(
            VerdictStore(spark, str(tmp_path)).read(), "result_id", "is_sarcastic"
        )

    load_result(1, 12)
    load_result(2, 11)
    with crash_at(Location, "create_json"):
        load_result(3, 12)
    assert read_verdicts() == [(1, True)]
    for result_id in (3, 3, 1):
        load_result(result_id, 12)
    assert read_verdicts() == [(3, True)]
