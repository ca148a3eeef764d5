"""Synthetic n-gram records and reviews, small enough to compute expected results by hand."""

import json

RECORDS = [
    *[
        "new york\t1991\t30",
        "new york\t1999\t10\t8\t3",
        "new car\t1995\t10",
        "old york\t1990\t5",
    ],
    *["old car\t1993\t20", "red car\t1994\t15", "hong kong\t1997\t10"],
    *["the car\t1992\t100", "car of\t1992\t100"],
    *["red wine\t2001\t8", "red car\t2005\t2", "fast car\t2009\t6", "The car\t2003\t4"],
    "lone pair\t1985\t7",
    *["p x\t1970\t1", "p y\t1971\t5", "q x\t1972\t5", "q y\t1979\t9"],
]


def make_product_line(*reviews) -> str:
    return json.dumps(
        {"reviews": [dict(zip(("link", "rating", "text"), r)) for r in reviews]}
    )


CLEAN_FILE = [
    make_product_line(
        ("https://example.com/2", 1, "Superb work, Acme! It broke on Monday."),
        ("https://example.com/1", 5, "Awful kettle. Bob in Paris says it is superb."),
    ),
    make_product_line(("https://example.com/3", 3, "Not good | see Ann and Ann.")),
    make_product_line(),
]
DIRTY_FILE = [
    make_product_line(("https://example.com/4?a=1,2&b=<3>", "4", "Good value")),
    make_product_line(
        ("https://example.com/5", None, "No rating."), ("", 2.7, "It is a box.")
    ),
    make_product_line(("https://example.com/7", 5, " ")),
    '{"title":"no reviews"}',
    '{"reviews":[',
]
