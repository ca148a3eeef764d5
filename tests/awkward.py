"""Small edge-case input tables with skewed keys, duplicates, nulls and adversarial text.

All words, reviews, links and malformed records are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textlens.functions.sentiment import LABELS
from textlens.sources.tables import SCHEMAS

START = datetime(2024, 3, 9, 22)
CORPORA = ["eng", "eng", "eng", "a/b=c%20 e\u0301", ""]
WORDS = [
    *(f"w{letter}" for letter in "abcdefghijklmnopqrstuvwx"),
    *["WA", "the", "of", "C#", '"', ",", "\\", "null", "%20"],
    *["תל", "\u00e9", "e\u0301", "\U0001f643", "\uff5e"],
]
NGRAM_ONLY_WORDS = [
    "a b",
    "tab\tin",
    "line\nfeed",
    "\N{BOM}mark",
    "nul\0a",
    "nul\0b",
    "",
    None,
]
MALFORMED_RECORDS = [
    *[
        "",
        "a b\t1990",
        "a b\t1990\t",
        "a\t1990\t4",
        "a \t1990\t4",
        "a  b\t1990\t4",
        " a\t1990\t4",
    ],
    *[
        "a b\t199\t4",
        "a b\t١٩٨٤\t4",
        "a b\t1990\t+4",
        "a b\t1990\t4 ",
        "a b\t1990\t4\r",
        "\t\t",
    ],
    f"a b\t1990\t{2**63}",
]
EDGE_CASE_RECORDS = [
    *["wa wb wc\t1990\t4", "wa wb\t0042\t7", "wc w\rd\t0043\t1", "wc wb\t0043\t2"],
    "wa wa\t1991\t0",
    f"wb wc\t1992\t{'0' * 30}5",
]
LINKS = [
    *(f"https://example.com/{i}" for i in range(25)),
    *[
        "",
        None,
        " padded ",
        'a,"b"\\',
        '""',
        "<i>&amp;</i>",
        "#top",
        "two\nlines\r\n# }\n",
        "x|y",
    ],
]
SENTENCES = [
    *[
        "Good and zesty.",
        "Not good!",
        "Never bad, never awful?",
        "SUPERB and plucky and spry.",
    ],
    *[
        "Awful and drab.",
        "Ann Lee met Bob in New York.",
        "Ann  Lee of Acme left Kim on Monday.",
    ],
    *[
        "Red hot tea pot lid.",
        "Red hot tea pot.",
        "Ha ha ha ha ha.",
        "Dr. Zoë paid 3.5 |\nfor it",
    ],
    *[
        "...",
        "\xa0",
        "1234!",
        "It doesn't fit Bob Paris.",
        "Drab and zesty, spry and the.",
    ],
]
TAGS = [
    *["\t-Ann:PERSON", "\t-Kim:PERSON", "\t-Kim:LOCATION"],
    *['\t-a:b,"c":ORGANIZATION', "\t-<b>:PERSON"],
    *[
        "\t-Monday:DATE",
        "\t-:PERSON",
        "\t-Cut:PERS",
        "\tBob:PERSON",
        "\t-New\nline:LOCATION",
        "\t",
    ],
]
STOP_WORDS = [
    *[(word, "eng") for word in ("the", "the", "of", "WB")],
    (",", ""),
    ("le", "fre"),
]
RATINGS = [1, 1, 2, 3, 4, 5, 5, None, 0, 10]
LEXICON = {
    "good": 1,
    "superb": 3,
    "bad": -1,
    "awful": -3,
    "never": -1,
    "Fit": 2,
    "lid": 0,
}
GAZETTEER = {
    **dict.fromkeys(["Ann", "Lee", "Bob", "Zoë"], "PERSON"),
    **dict.fromkeys(["New", "York", "Paris", "New York"], "LOCATION"),
    "Acme": "ORGANIZATION",
    "Monday": "DATE",
}


def write_table(folder: Path, name: str, rows, file_name: str | None = None) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), folder / f"{file_name or name}.parquet"
    )


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(7)
    tasks = list(_tasks(rng))
    tables = {
        "bigram_years": _generate_ngram_rows(rng),
        "ngram_lines": _generate_ngram_lines(rng),
        "stop_words": STOP_WORDS,
        "documents": [
            (n, _random_review_text(rng), rng.choice(["en", "", None]))
            for n in range(60)
        ],
        "submissions": _submissions(rng),
        "review_lines": _generate_review_lines(rng),
        "review_tasks": tasks,
        "review_results": _generate_results(rng, tasks),
        "sentiment_lexicon": LEXICON.items(),
        "gazetteer": GAZETTEER.items(),
        "labelled_sentences": _generate_labelled_sentences(rng),
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)


def _skewed_choice(rng, hot_value, values):
    """Return ``hot_value`` with probability 1/3, otherwise a random element of ``values``."""
    return hot_value if rng.random() < 1 / 3 else rng.choice(values)


def _random_word_pair(rng, words):
    i = rng.randrange(len(words))
    return _skewed_choice(rng, "The", [words[i]]), _skewed_choice(
        rng, words[i - 1], words
    )


def _generate_ngram_rows(rng):
    for _ in range(900):
        year = rng.choice(
            [1961, 1978, 1980, 1985, 1990, 1999, 2000, 2003, 999, 10000, None]
        )
        count = rng.choice([1, 1, 2, 3, 8, 21, 55, 400, 0, -1, None])
        yield *_random_word_pair(rng, WORDS + NGRAM_ONLY_WORDS), rng.choice(
            CORPORA
        ), year, count
    yield from [("lone", "pair", "eng", 1600, 7), ("no", "count", "eng", 1610, 0)] * 2
    yield from [
        (*pair.split(), "eng", 1620, 3) for pair in ("the end", "the the", "of the")
    ]
    for first, second, count in [
        ("p", "x", 1),
        ("p", "y", 5),
        ("q", "x", 5),
        ("q", "y", 9),
    ]:
        yield first, second, "eng", 9999, count * 3_000_000_000


def _generate_ngram_lines(rng):
    lines = [
        f"{' '.join(_random_word_pair(rng, WORDS))}\t{rng.choice([1925, 1990, 2001])}\t{rng.randrange(30)}"
        for _ in range(300)
    ]
    for i, line in enumerate(lines + lines[:20] + MALFORMED_RECORDS):
        corpus = rng.choice(CORPORA)
        delivery_no = 2 if "1925" in line else rng.choice([2, 10])
        yield i * 2**28 - 5, corpus, delivery_no, line
    for i, line in enumerate(EDGE_CASE_RECORDS):
        yield i, "eng", 2, line


def _random_review_text(rng):
    if rng.random() < 0.08:
        return rng.choice([None, "", " \t\r\n"])
    sep = rng.choice([" ", "\r\n", " \t "])
    return (
        rng.choice(["", sep])
        + sep.join(rng.choices(SENTENCES, k=rng.randint(1, 4)))
        + sep
    )


def _submissions(rng):
    rows = [
        (
            file_id,
            rng.choice([1, 2, None]),
            0,
            "url",
            10,
            stop,
            START + timedelta(minutes=minute),
        )
        for file_id, minute, stop in [
            *[(1, 0, None), (6, 9, True), (5, 7, False), (4, 5, None), (8, 11, None)],
            *[(1_000_002, 1, None), (2, 5, None), (9, 2, False), (3, 5, True)],
        ]
    ]
    return rows + rows[:2]


def _generate_review_lines(rng):
    def make_review():
        if rng.random() < 0.05:
            wrong_case_review = {"Link": "x", "rating": 1, "text": "y"}
            return rng.choice([7, None, "withdrawn", [1], {}, wrong_case_review])
        edge_ratings = [
            "4",
            "2.7",
            -0.5,
            1e2,
            "five",
            "NaN",
            " 4",
            True,
            [4],
            10**12,
            2**31 - 1,
            2**31,
        ]
        rating = rng.choice(RATINGS * 3 + edge_ratings)
        link = rng.choice(LINKS + [7])
        return {
            "link": link,
            "rating": rating,
            "text": _random_review_text(rng),
            "title": "own",
        }

    def make_product_line():
        title = _skewed_choice(rng, "Kettle", ["Lamp", " Lamp", "", None, 5])
        content = {
            "title": title,
            "reviews": [make_review() for _ in range(rng.randrange(6))],
        }
        return json.dumps(content, ensure_ascii=rng.random() < 0.5)

    lines = [
        (_skewed_choice(rng, 1, [2, 3, 4, 5, -7]), make_product_line())
        for _ in range(70)
    ]
    malformed = [
        "",
        "null",
        "[]",
        "oops",
        '{"reviews":[',
        '{"reviews":{}}',
        "{}",
        '{"reviews":[]} x',
    ]
    multiline = '{"reviews":\n[{"link":"x","rating":5,"text":"Bad."}]}\r'
    lines += (
        lines[:5]
        + [(6, line) for line in malformed]
        + [(9, '{"reviews":[]}'), (2, multiline)]
    )
    return [(i, *line) for i, line in enumerate(lines)]


def _tasks(rng):
    for i in range(260):
        sent_at = START + timedelta(minutes=rng.randrange(600))
        file_id = _skewed_choice(rng, 2, [1, 3, 4, 5, 7, 1_000_002])
        yield i, file_id, _skewed_choice(rng, LINKS[0], LINKS), rng.choice(
            RATINGS
        ), _random_review_text(rng), sent_at


def _generate_results(rng, tasks):
    rows = []
    for _, file_id, link, rating, _, sent_at in tasks + [
        (0, 99, "stray", 1, "", START)
    ]:
        for _ in range(
            0 if file_id == 5 else rng.choice([1, 1, 1, 2 if file_id < 4 else 0])
        ):
            delay = timedelta(
                seconds=rng.choice([-61, -60, 0.25, 90, 3600, 3600.000001, 9000])
            )
            label = rng.choice([*LABELS, *LABELS, None, "negative"])
            tags = "".join(rng.choices(TAGS, k=rng.randrange(4))) or None
            rows.append(
                (len(rows), file_id, link, rating, label, tags, sent_at + delay)
            )
    return rows + rows[:30] + rows[:1] * 120


def _generate_labelled_sentences(rng):
    for i in range(120):
        sentence = rng.choice(SENTENCES + ["", None])
        null_prefix = rng.choice([[], [None]])
        words = None if sentence is None else null_prefix + sentence.strip(".").split()
        tokens = words and [
            {
                "word": word,
                "entity_type": rng.choice([GAZETTEER.get(word, "O")] * 9 + [None]),
            }
            for word in words
        ]
        fold = rng.choice(["train", "train", "test"])
        yield i, fold, sentence, rng.choice([*LABELS[:-1], None, "meh"]), tokens
