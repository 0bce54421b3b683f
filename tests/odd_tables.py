"""Synthetic edge-case rows for each input table."""

from __future__ import annotations

import json
import math
from datetime import datetime

from tablewash.plans.fields import CATALOGUE_COLUMNS, RATING_COLUMNS

METADATA_HEADER = ",".join(CATALOGUE_COLUMNS)
RATING_HEADER = "userId,movieId,rating,timestamp"


def page(number: int | None, more: dict | None = None) -> str:
    """Build a film's wiki record as JSON. The link has no IMDb ID if `number` is None or 0."""
    link = (
        f"https://films.example/tt{number:07d}/" if number else "https://films.example/"
    )
    return json.dumps({"Directed by": "Ann Alder", "imdb_link": link, **(more or {})})


def listing(number: int | None, **changes: object) -> dict:
    """Build a catalogue row from valid defaults, overridden by `changes`."""
    ids = {"id": str(number), "imdb_id": f"tt{number:07d}"} if number else {}
    defaults = {
        "adult": "False",
        "budget": "0",
        "revenue": "0",
        "runtime": "0",
        "video": "False",
    }
    return {
        **defaults,
        **ids,
        "title": f"Film {number}",
        "release_date": "2000-05-17",
        **changes,
    }


_WIKI_RECORDS = [
    page(
        1,
        {"title": "Film 1", "url": "u1", "Budget": "$5[1] million", "Length": "1h 42m"},
    ),
    page(1, {"title": "Scraped again", "url": "u2", "Box office": "$1-2 million"}),
    page(
        2,
        {
            "url": "u2",
            "Release date": "July 11, 1997",
            "Box office": ["$10-12", "million"],
        },
    ),
    page(3, {"Release date": "1996", "Budget": "$10–12 million", "Running time": 95}),
    page(
        4,
        {
            "Released": None,
            "Release date": "2001",
            "Length": None,
            "Running time": "9 min",
        },
    ),
    page(
        5,
        {
            "Director": "Old",
            "Directed by": [" Bo ", "Bo", "", 7, None, ["x"], "Ann Alder"],
        },
    ),
    page(
        6,
        {"Starring": [], "Arabic": ["ع", 1], "French": None, "McCune–Reischauer": "m"},
    ),
    page(
        7, {"Language": ["a"], "Country": {"k": "v"}, "Box office": True, "Budget": []}
    ),
    page(
        8,
        {
            "Language": "a",
            "Arabic": "",
            "imdb_id": "own key",
            "Box office": "$1.5 billion",
        },
    ),
    page(9, {"Language": '["a"]', "Budget": "", "budget": 1, "a.b `c`": 1.0, "": None}),
    page(None, {"title": "Café (2000 film) ", "Release date": "0000", "src_pos": 1}),
    page(None, {"title": "Café (2000 film) ", "Release date": "May 2001"}),
    page(
        77,
        {"title": "!!!", "Release date": "2000-02-30", "Writer(s)": 'a "b" \\ \n é 🎬'},
    ),
    page(
        17,
        {
            "\uffff": [[{"b": 1}], {"\U0001f3ac": 1, "\uffff": 2}],
            "Length": "9" * 30 + " m",
        },
    ),
    page(
        18,
        {
            "Starring": ["\x00\x1f\u2028", "\u3000Cy\u0085"],
            "${x}": 10**37,
            "alt_titles": 1,
        },
    ),
    page(10, {"No. of episodes": None}),
    '{"Director": null, "imdb_link": null, "title": 3}',
    '{"Director": "x", "imdb_link": ["tt0000011"]}',
    '{"Director": "x", "imdb_link": "TT0000001 tt123 tt000001234", "title": "a", "title": "b"}',
    '{"Director": "x", "title": "CAFÉ", "Release date": "1999", "n": 1e3, "o": {"a": 1, "a": 2}}',
    '{"directed by": "x", "imdb_link": "tt0000013", "n": 1000, "Ti\\u0074le": "\\u00e9"}',
    '{"Director": "x", "imdb_link": "tt0000014"} trailing text',
    '{"Director": "x", "imdb_link": "tt0000015", "cut": [1, ',
    '[{"Director": "x", "imdb_link": "tt0000016"}]',
    "{}",
    "null",
    "",
]

_METADATA_ROWS = [
    listing(
        1,
        genres="[{'id': 1, 'name': 'Drama'}, {'id': 1, 'name': 'Drama'}, {'name': ''}]",
    ),
    listing(1, budget=" +70 ", runtime="1.5e2", revenue=None, title=""),
    listing(2, release_date="1964-12-31"),
    listing(2, id="20", release_date="1965-01-01", budget="9223372036854775807"),
    listing(3, release_date="0001-01-01", title=None, video="True", genres="[]"),
    listing(4, release_date=None, title=" ", video="true", runtime=".5", revenue="5."),
    listing(5, id="1", budget="10", revenue="-2.5"),
    listing(6, id=None),
    listing(7, budget="30", original_language="qa"),
    listing(8, budget="41", original_language="qa"),
    listing(77, overview='long, "quoted"\r\n\\ ' * 3000),
    listing(None, id="30", title="Café"),
    listing(None, id="31", title="café!", release_date="2002-01-01"),
    listing(40, title="CAFÉ (remake)", release_date="2001-12-31"),
    listing(41, adult="True", budget="junk"),
    listing(42, adult="False "),
    listing(43, adult=None),
    listing(44, adult=""),
    listing(45, budget=None),
    listing(46, budget="1.0", id="9223372036854775808", vote_count=""),
    listing(47, popularity="NaN", runtime="1e999", revenue="1d", vote_average="7\n"),
    listing(48, release_date="2001-02-29"),
    listing(49, release_date="0000-01-01"),
    listing(50, release_date="2001-2-3", budget="\t1"),
    {"adult": "False", "budget": "5", "id": "51", "overview": "A record cut"},
    {
        "adult": " in two.",
        "belongs_to_collection": "1.5",
        "id": "2000-01-01",
        "popularity": "Cut",
    },
    {"adult": "A second half without its first.", "budget": "[]"},
]

_JANUARY = datetime(2021, 1, 31, 23, 59, 59)
_FEBRUARY = datetime(2021, 2, 1)

_METADATA_UPDATES = [
    (_FEBRUARY, listing(1, runtime="103.0", tagline="new")),
    (_JANUARY, listing(1, runtime="103")),
    (_FEBRUARY, listing(1, runtime="103.0", tagline=None, title=None)),
    (_FEBRUARY, listing(2, adult="True")),
    (_FEBRUARY, listing(3, budget="junk")),
    (_JANUARY, listing(60)),
    (datetime(2022, 1, 15), listing(60, release_date=None)),
    (_JANUARY, listing(7, budget="030")),
    (_JANUARY, listing(None)),
    (_JANUARY, listing(45)),
]

_RATINGS = [
    *(
        (user, 1, 0.5 * (1 + user % 10), 1_000_000_000 + 25 * user)
        for user in range(60)
    ),
    *((user, 7, 0.5 * (1 + user % 10), 86_400 * 31 * user) for user in range(60)),
    (1, 1, 1.0, 1_000_000_025),
    (1, 1, 5.0, 1_000_000_025),
    (1, 2, 4.0, None),
    (1, 2, 3.0, -1),
    (2, 20, 3.25, 0),
    (None, 3, 2.0, -62_135_596_800),
    (3, 3, 10.0, -62_135_596_801),
    (3, 30, -1.0, 253_402_300_799),
    (3, 40, math.nan, 253_402_300_800),
    (3, 41, math.inf, 2**63 - 1),
    (5, 41, -0.0, 7),
    (6, 41, 0.0, 7),
    (2**40, 999, None, -(2**63)),
    (4, None, 4.0, 1_600_000_000_000),
    (None, None, None, None),
    (None, None, None, None),
]

_RATING_EVENTS = [
    (_JANUARY, 1, 1, 2.0, 5),
    (_JANUARY, 1, 2, 2.0, -1),
    (_JANUARY, 2, 20, 4.0, 0),
    (_FEBRUARY, 2, 20, 4.0, 0),
    (_FEBRUARY, 70, 500, 3.5, 1_612_051_200),
    (_FEBRUARY, 70, 500, 4.5, 1_612_051_199),
    (_JANUARY, 70, 500, 5.0, None),
    (_FEBRUARY, 71, 1, 3.25, 2**63 - 1),
    (_FEBRUARY, 71, 7, math.nan, -(2**63)),
    (_JANUARY, 72, 7, 0.0, 7),
    (_FEBRUARY, 72, 7, -0.0, 7),
    (_JANUARY, None, None, None, None),
    (_FEBRUARY, None, None, None, None),
]

_WIKI_FILES = {
    "a.json": f'[{page(1, {"title": "First", "🎬": None, "ﬁ": 1})},\n {{}}, {page(2)}]',
    "b.jsonl": f'\n{page(1, {"title": "Second"})}\r\n \n{{"title": 1, "title": "é"}}',
    "none.json": " [ ] ",
    "blank.jsonl": "\n\n",
    "blank.json": "\n",
    "empty.json": "",
    "object.json": page(3),
    "null element.json": f"[{page(4)}, null]",
    "string element.json": '["{}"]',
    "twice.json": "[{}][{}]",
    "cut.jsonl": f"{page(5)}\n{page(6)[:-3]}",
    "two per line.jsonl": "{} {}\n",
}

_METADATA_FILES = {
    "sound.csv": f'{METADATA_HEADER}\r\n\r\nFalse,NA,0,"",1,tt0000001,"NA", x ,"a,""b""\r\n\n\\"\r\n \nTrue',
    "quoted header.csv": "\n"
    + ",".join(f'"{name}"' for name in CATALOGUE_COLUMNS)
    + '\n""\n',
    "header only.csv": METADATA_HEADER,
    "empty.csv": "",
    "blank.csv": "\r\n",
    "short header.csv": "adult,budget\nFalse,1\n",
    "open quote.csv": f'{METADATA_HEADER}\nFalse,"cut',
    "one empty field too many.csv": f"{METADATA_HEADER}\n" + "," * 21,
}

_RATING_FILES = {
    "sound.csv": f"\n{RATING_HEADER}\r\n1,1,4.0,5\r\n\n,,,\n +2 ,1, .5e1 ,-9223372036854775808",
    "header only.csv": f"{RATING_HEADER}\n",
    "empty.csv": "",
    "swapped.csv": "movieId,userId,rating,timestamp\n1,1,1,1\n",
    "late header.csv": f"1,1,1,1\n{RATING_HEADER}\n",
    "header twice.csv": f"{RATING_HEADER}\n{RATING_HEADER}\n",
    "too large.csv": f"{RATING_HEADER}\n9223372036854775808,1,1,1\n",
    "not finite.csv": f"{RATING_HEADER}\n1,1,1e999,1\n",
    "fraction.csv": f"{RATING_HEADER}\n1.0,1,1,1\n",
    "short.csv": f"{RATING_HEADER}\n1,1,1\n",
    "long.csv": f"{RATING_HEADER}\n1,1,1,1,\n",
}


def _files(bodies: dict[str, str]) -> list[dict]:
    return [
        {"file_id": 7 * index - 5, "file_name": name, "body": body}
        for index, (name, body) in enumerate(bodies.items())
    ]


# Source positions are non-contiguous, start below zero and are stored in descending order.
TABLES = {
    "wiki_records": [
        {"src_pos": 3 * i - 4, "rec": rec} for i, rec in enumerate(_WIKI_RECORDS)
    ][::-1],
    "movie_metadata": [
        {"src_pos": 3 * i - 4, **row} for i, row in enumerate(_METADATA_ROWS)
    ][::-1],
    "metadata_updates": [
        {"update_id": i, "received_at": received_at, **row}
        for i, (received_at, row) in enumerate(_METADATA_UPDATES)
    ],
    "ratings": [dict(zip(RATING_COLUMNS, row, strict=True)) for row in _RATINGS],
    "rating_feed": [
        dict(zip(("feed_id", "received_at", *RATING_COLUMNS), (i, *row), strict=True))
        for i, row in enumerate(_RATING_EVENTS)
    ],
    "wiki_files": _files(_WIKI_FILES),
    "metadata_files": _files(_METADATA_FILES),
    "rating_files": _files(_RATING_FILES),
}
