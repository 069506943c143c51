"""A small edge-case dataset. All names, IDs and malformed lines are synthetic test data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
SCHEMAS = {
    "photos": dict(
        photo_id=TEXT,
        owner=TEXT,
        tags=TEXT,
        date_taken=TEXT,
        place_id=TEXT,
        accuracy=INT,
        batch_no=INT,
    ),
    "places": dict(
        place_id=TEXT,
        woe_id=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        place_name=TEXT,
        place_type_id=INT,
        place_url=TEXT,
    ),
    "movies": dict(movie_id=LONG, title=TEXT, genres=TEXT),
    "ratings": dict(
        user_id=LONG, movie_id=LONG, rating=DOUBLE, rated_at=LONG, batch_no=INT
    ),
    "events": dict(event_id=LONG, ts=pa.timestamp("us"), user_id=LONG, event_type=TEXT),
    "photo_lines": dict(folder=TEXT, file_name=TEXT, line=TEXT),
    "place_lines": dict(line=TEXT),
    "movie_lines": dict(line=TEXT),
    "rating_lines": dict(line=TEXT),
}

NAN, INFINITY = float("nan"), float("inf")

PLACES = [
    ("a1", "1", 10.0, 10.0, "Old Town, Aria, Aland", 22, "/Aland/Aria/Old+Town/Market"),
    ("a1", "1", 10.0, 10.0, "Old Town, Aria, Aland", 22, "/Aland/Aria/Old+Town/Market"),
    ("A1", None, 10.3, 10.2, "Aland", 12, "/Aland"),
    ("b1", "2", -17.0, 179.9, "East Cape,  Big Isle ", 7, "/Big+Isle//East+Cape"),
    ("b2", "3", -17.1, -179.9, "West Cape, Big Isle", 7, "/Big+Isle/West/"),
    ("two", "4", 10.6, 10.4, "Border, Aland", 7, "/Aland/Border"),
    (
        "two",
        "4",
        45.0,
        5.0,
        "Border, Côte d'Été",
        7,
        "/C%C3%B4te+d%27%C3%89t%C3%A9/Border",
    ),
    ("pole", "5", 90.0, 0.0, 'Pole, "Ice ', None, '/"Ice \\N /Pole'),
    ("pole2", "5", 89.9, 180.0, "Camp, \U0001f9ca", None, "x/\\N"),
    ("wide", "5", 0.0, 0.0, "Ａ", None, "/ \\t#"),
    ("bare", "6", 999.0, -999.0, "Nowhere, ", 7, "noslash"),
    ("void", None, None, NAN, None, None, None),
    ("gap", "7", NAN, 3.0, "", 8, "//Gap"),
    ("", "8", 1.0, 1.0, "Blank", 8, "/Blank"),
]

EDGE_CASE_DATES = [
    None,
    "",
    "null",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "2019-02-30 10:00:00",
    "2019-03-10",
    "2019-03-10T02:30:00",
    "2019-03-10 02:30:00.5",
    "2019-03-10 02:30:00 ",
    "2019-03-10 24:00:00",
    "2019-03-10 23:59:60",
    "２019-03-10 02:30:00",
    "2019-3-10 2:30:0",
    "2019-03-01 00:00:00",
    "2019-11-03 01:30:00",
    "1969-12-31 23:59:59",
    "1582-10-10 12:00:00",
    "2041-01-01 00:00:00",
]
TAGS = [
    None,
    "",
    "  ",
    "sea sea  sun",
    "Sea",
    "sun\u00a0set hill",
    '"quoted back\\slash',
    "山 hill sea",
    "sun sand dune sky",
]

MOVIES = [
    (1, "Plain (1999)", "Drama|Comedy"),
    (2, "Plain (1999)", " Drama |Drama||drama"),
    (3, 'Good, The "Bad" (1966) ', "Western|Drama"),
    (4, None, "Drama"),
    (5, "No Year", "Drama|(unlisted)"),
    (6, "(2001)", None),
    (7, "Été  (0042)", ""),
    (8, "Wide (２001)", "Drama|Comedy\t"),
    (5_000_000_000, "Long Id (2010)", "Comedy|Drama"),
]


def _generate_photos(rng: random.Random) -> list[tuple]:
    owners = ["busy@Q0"] * 5 + [
        "ann@Q1",
        "Ann@Q1",
        "bo@Q2",
        "cy@Q3",
        "d\\n é@Q4",
        " ",
        "",
        None,
    ]
    place_ids = [place[0] for place in PLACES] + ["a1", "b1", "unknown", None]
    rows = []
    for _ in range(600):
        valid_date = datetime(2019, 2, 25) + timedelta(
            days=rng.choice([0, 1, 2, 3, 13, 40]), hours=rng.randrange(9)
        )
        date = rng.choice(EDGE_CASE_DATES) if rng.random() < 0.2 else str(valid_date)
        values = [
            rng.choice(options)
            for options in (owners, TAGS, [date], place_ids, [None, 0, 16])
        ]
        rows.append((str(rng.randrange(400)), *values, rng.choice([1, 2, 5])))
    undated_row = ("900", "undated@Q5", "sea", "null", "a1", 1, 1)
    single_photo_owner_row = ("901", "lone@Q6", "", "0001-1-1 0:0:0", "b2", 1, 2)
    return [*rows, *rows[:40], undated_row, single_photo_owner_row]


def _generate_ratings(rng: random.Random) -> list[tuple]:
    users = [7] * 6 + [*range(1, 13), 6_000_000_000]
    movie_ids = [movie[0] for movie in MOVIES if movie[0] != 5] + [1, 1, 1, 404]
    values = [0.5, 2.0, 3.5, 4.0, 5.0] * 4 + [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        0.0,
        9.5,
        3.25,
    ]
    typical_timestamps = [
        1_546_300_800 + 900 * step + second
        for step in range(-8, 12)
        for second in (0, 1)
    ]
    timestamps = [
        *typical_timestamps,
        None,
        0,
        -5,
        1,
        1_420_070_400,
        4_102_444_799,
        4_102_444_800,
        1_546_300_800_000,
    ]
    rows = [
        tuple(map(rng.choice, (users, movie_ids, values, timestamps, [1, 2, 5])))
        for _ in range(300)
    ]
    return rows + rows[:20]


def _generate_events(rng: random.Random) -> list[tuple]:
    start = datetime(2024, 3, 10, 1, 59)
    timestamps = [None] + [
        start + timedelta(minutes=7 * step, microseconds=step) for step in range(30)
    ]
    choices = (
        range(50),
        timestamps,
        [1, 1, 1, 2, 3, None],
        ["view", "view", "buy", "", None],
    )
    return [tuple(map(rng.choice, choices)) for _ in range(200)]


def _format_line(values, separator: str) -> str:
    return separator.join("" if value is None else str(value) for value in values)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    photos = _generate_photos(rng)
    ratings = _generate_ratings(rng)
    photo_lines = [_format_line(photo[:6], "\t") for photo in photos] + [
        "",
        "\t\t\t\t\t",
        "1\tshort@Q7\ttag\t2019-03-01 10:00:00\ta1",
        "2\tlong@Q7\ttag\t2019-03-01 10:00:00\ta1\t3\textra",
        "3,commas@Q7,tag,2019-03-01 10:00:00,a1,3",
        '4\twords@Q7\t"\t2019-03-01 10:00:00\tb1\thigh',
        "#5\twords@Q7\t\t2019-03-01 13:36:00\tb1\t +7 ",
        "6\twords@Q7\t\t2019-03-01 13:36:00\tb1\t2147483648",
        "7\t\x00nul@Q7\t\t2019-03-01 13:36:00\tb1\t1",
        "8\tlong@Q7\t\t2019-03-02 10:00:00\tb1" + "\t" * 30_000,
    ]
    place_lines = [_format_line(place, "\t") for place in PLACES] + [
        "",
        "cut\t1",
        "n\t\t 1e2 \t4d\tNum, Aland\t7.0\t/Aland",
    ]
    movie_lines = [_format_line(movie, ",") for movie in MOVIES] + [
        "",
        ",,",
        '9,"Good, The (1966)",Western| Drama ',
        '1,"""Quoted"" Again (2000)",Drama|Drama',
        '2,"Unclosed (2000),Drama',
        '3,"Closed" early,Drama',
        ' 4,Seven 7" \\ (1995),"Drama" \t',
        '"6","",""',
    ]
    rating_lines = [_format_line(rating[:4], ",") for rating in ratings] + [
        "",
        "user,movie,rating,time",
        "1,1,4",
        "1,1,4,5,6",
        " 1 , 1\t,\t4 , 17 ",
        "1,01,4d,yesterday",
        "1,9,1e999,9223372036854775808",
        "1,,+.5e1,-3",
    ]
    folders = ["d01", "d 02", "007", "d+é%=[4]"]
    file_names = ["b.txt", "a b%20.txt", "_c.txt"]
    return {
        "photos": photos,
        "places": PLACES,
        "movies": MOVIES,
        "ratings": ratings,
        "events": _generate_events(rng),
        "photo_lines": [
            (rng.choice(folders), rng.choice(file_names), line) for line in photo_lines
        ],
        "place_lines": [(line,) for line in place_lines],
        "movie_lines": [(line,) for line in movie_lines],
        "rating_lines": [(line,) for line in rating_lines],
    }


def write_dataset(dataset_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to the dataset directory as Parquet. Omitted tables are written with no rows."""
    dataset_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            dataset_dir / f"{name}.parquet",
        )
    return str(dataset_dir)
