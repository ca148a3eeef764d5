import pyarrow.parquet as pq
import pytest

from tests.examples import CLEAN_FILE, RECORDS
from tests.support import read_output_lines, write_lines
from textlens.cli import available_queries, main


def read_reported_pairs(output_dir) -> list[str]:
    return [
        line.split("\t")[1] for line in read_output_lines(f"{output_dir}/collocations")
    ]


@pytest.mark.parametrize("thresholds", [[], ["0.5"], ["high", "0.1"], ["0.5", "nan"]])
def test_rejects_invalid_thresholds_before_processing(tmp_path, thresholds):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "collocations",
                *thresholds,
                "--input",
                "anywhere",
                "--output",
                f"{tmp_path}/out",
            ]
        )
    assert exc_info.value.code == 2
    assert not (tmp_path / "out").exists()


def test_collocations_and_reselect(spark, tmp_path):
    input_args = [
        "--input",
        write_lines(tmp_path / "records.txt", RECORDS),
        "--format",
        "text",
    ]
    output_args = ["--output", f"{tmp_path}/out"]
    main(
        [
            "collocations",
            "0.5",
            "1",
            *input_args,
            *output_args,
            "--language",
            "eng",
            "--keep-scores",
        ]
    )
    assert read_reported_pairs(tmp_path / "out") == ["red wine", "new york"]
    main(
        [
            "reselect",
            "-1",
            "1",
            "--top-scores",
            "1",
            "--saved",
            f"{tmp_path}/out",
            *output_args,
        ]
    )
    assert read_reported_pairs(tmp_path / "out") == ["red wine", "p y", "q x"]


def test_staged_collocations_with_custom_stop_words(spark, tmp_path):
    input_args = [
        "--input",
        write_lines(tmp_path / "records.txt", RECORDS),
        "--format",
        "text",
    ]
    stop_word_args = [
        "--stop-words",
        write_lines(tmp_path / "stop.txt", ["the", "of", "wine"]),
    ]
    main(
        [
            "collocations",
            "0.5",
            "1",
            *input_args,
            *stop_word_args,
            "--staged",
            "--output",
            str(tmp_path),
        ]
    )
    assert read_reported_pairs(tmp_path) == ["new york"]


@pytest.mark.parametrize("command", ["reviews", "watch-reviews"])
def test_review_commands(spark, tmp_path, command):
    write_lines(tmp_path / "inbox/kettles.jsonl", CLEAN_FILE)
    lexicon_args = ["--lexicon", write_lines(tmp_path / "lexicon.tsv", ["awful\t-3"])]
    gazetteer_args = [
        "--gazetteer",
        write_lines(tmp_path / "names.tsv", ["Bob\tPERSON"]),
    ]
    main(
        [
            command,
            f"{tmp_path}/inbox",
            *lexicon_args,
            *gazetteer_args,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    first, *others = read_output_lines(tmp_path / "out/summaries")
    assert (
        first == "https://example.com/1,darkred,[Bob],Sarcasm is detected"
        and len(others) == 2
    )


def test_review_outputs_can_be_named(spark, tmp_path):
    files = [
        write_lines(tmp_path / f"{n}.jsonl", [line])
        for n, line in enumerate(CLEAN_FILE[:2])
    ]
    lexicon_args = ["--lexicon", write_lines(tmp_path / "lexicon.tsv", [])]
    gazetteer_args = ["--gazetteer", write_lines(tmp_path / "names.tsv", [])]
    command = [
        "reviews",
        *files,
        *lexicon_args,
        *gazetteer_args,
        "--output",
        str(tmp_path),
        "--names",
    ]
    with pytest.raises(SystemExit):
        main([*command, "same", "same"])
    with pytest.raises(ValueError, match="must match"):
        main([*command, "../up", "down"])
    main([*command, "pots", "pans"])
    line_counts = [
        len(read_output_lines(tmp_path / f"summaries/file_id={name}"))
        for name in ("pots", "pans")
    ]
    assert line_counts == [2, 1]


def test_runs_builtin_query_by_name(spark, data_root, tmp_path):
    assert {"decade_collocations", "review_reports"} <= available_queries().keys()
    main(
        [
            "query",
            "ngram_rejects",
            "--data",
            f"{data_root}/sf0.001",
            "--output",
            str(tmp_path),
        ]
    )
    result_table, rejects_table = (
        pq.read_table(tmp_path / name) for name in ("result", "rejected_ngrams")
    )
    assert len(result_table) == len(rejects_table) > 0
