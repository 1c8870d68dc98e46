"""Small edge-case versions of the standard tables. All data, including the malformed text, is synthetic."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

BIG_ID = 2**62 + 1
USERS = [-7, 0, *range(1, 28), BIG_ID]
MOVIES = [-3, *range(1, 23), BIG_ID]
MODEL_TABLES = ("movies", "movie_factors", "word_vectors", "topic_centers")

VALID_FLIGHT_LINE = "3,1,AQ1,T1,59,761,XEB,703,ZTE,740,743,3,847,857,10,127,807"

GENRES = [
    "Comedy",
    "Dark Comedy|Drama",
    None,
    "",
    "|",
    "||",
    "Drama||Comedy|",
    "|Drama",
    "Drama|Drama",
    " Comedy",
    "ÉPOPÉE",
    "Épopée|Kids (6+)",
    "100%_real",
    "a.*b",
    "Docudrama",
    "x\ny",
    "🎬🎭",
]
REQUESTED_GENRES = [
    None,
    "",
    "COM",
    "comedy",
    "y|d",
    " comedy",
    "épopée",
    "epopee",
    "(6+",
    "%",
    "_",
    ".*",
    "|",
    "||",
    "Western",
    "dr",
    "x\ny",
    "🎭",
]
WORDS = [
    "",
    "a",
    "A",
    "b",
    "c",
    "d",
    "e",
    "zero",
    "twin",
    "double",
    "é",
    "é",
    "tab\tbed",
    "😀",
    "￮",
]


def make_flight_line(**overrides: str) -> str:
    """Return `VALID_FLIGHT_LINE` with fields overridden by `f<position>` keyword arguments."""
    return ",".join(
        overrides.get(f"f{position}", text)
        for position, text in enumerate(VALID_FLIGHT_LINE.split(","))
    )


def _table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    return pa.table(
        {
            name: pa.array(column, dtype)
            for (name, dtype), column in zip(types.items(), zip(*rows))
        }
    )


def _eighths(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return random multiples of 1/8. Their sums and products are exact, so rounding cannot break ties."""
    return rng.integers(-12, 13, shape) / 8


def _ratings(rng: np.random.Generator) -> pa.Table:
    rows = []
    for index in range(600):
        user = 1 if index % 3 == 0 else USERS[rng.integers(len(USERS))]
        movie = 2 if index % 3 == 1 else MOVIES[rng.integers(len(MOVIES))]
        rows.append(
            (
                user,
                movie,
                rng.integers(1, 11) / 2,
                1_650_000_000 + int(rng.integers(300_000)),
            )
        )
    rows += [
        (2, 1, rating, 18)
        for rating in (None, math.nan, math.inf, -math.inf, 4.0, 4.0, 4.5)
    ]
    rows += [(3, 4, 2.0, ts) for ts in (-1, -19, -86_400, -86_401, 0)]
    rows += [
        (900, 1, 3.0, 16),
        (4, 901, 5.0, 19),
        (902, 903, 4.0, 18),
        (5, 904, None, 10),
        (905, 5, 1.0, 11),
    ]
    return _table(
        rows,
        user_id=pa.int64(),
        movie_id=pa.int64(),
        rating=pa.float64(),
        ts=pa.int64(),
    )


def _movies() -> pa.Table:
    rows = [
        (movie, None if i % 7 == 3 else f"Film {i % 9}", GENRES[i % len(GENRES)])
        for i, movie in enumerate(MOVIES)
    ]
    rows = [row for row in rows if row[0] != 20]
    rows += [(18, "Corrected", "Western Comedy"), (19, None, None), (950, "New", "")]
    indexed_rows = [(line_no, *row) for line_no, row in enumerate(rows)][::-1]
    return _table(
        indexed_rows,
        line_no=pa.int64(),
        movie_id=pa.int64(),
        title=pa.string(),
        genres=pa.string(),
    )


def _requests() -> pa.Table:
    user_ids = [1, 2, 3, BIG_ID, None, 999]
    requests = [(user, genre) for user in user_ids for genre in REQUESTED_GENRES]
    rows = [
        (request_id, *request, datetime(2022, 5, 1, tzinfo=UTC))
        for request_id, request in enumerate(requests)
    ]
    types = {"request_id": pa.int64(), "user_id": pa.int64(), "genre": pa.string()}
    return _table(rows + rows[:5] * 3, **types, requested_at=pa.timestamp("us", "UTC"))


def _factors(rng: np.random.Generator, id_column: str, ids: list[int]) -> pa.Table:
    rows = []
    for rank, missing_ids in ((8, (6, 7)), (12, (7, 8, 9))):
        vectors = dict(zip(ids, _eighths(rng, len(ids), rank)))
        vectors |= {
            3: np.zeros(rank),
            11: vectors[10],
            12: 2 * vectors[10],
            960: vectors[1],
        }
        rows += [
            (id_, f"rank{rank}", vector)
            for id_, vector in vectors.items()
            if id_ not in missing_ids
        ]
    return _table(
        rows,
        **{id_column: pa.int64()},
        model_name=pa.string(),
        features=pa.list_(pa.float32()),
    )


def _dat_lines(ratings: pa.Table) -> pa.Table:
    rating_lines = [
        "{user_id}::{movie_id}::{rating}::{ts}".format(**row)
        for row in ratings.to_pylist()
    ]
    rating_lines += [
        "",
        "user::movie::rating::ts",
        "1::2::3",
        "1::2::3::4::5",
        "1::2::3::4::",
        "1\t2\t3\t4",
        " 1::2::3::4",
        "+01::-02:: 4.5e0 ::0007",
        "1::2::.5::4",
        "1::2::5.::4",
        "1::2::.::4",
        "1::2::1e999::4",
        "1::2::3d::4",
        "9223372036854775807::2::3::4",
        "9223372036854775808::2::3::4",
        "1.0::2::3::4",
        "1::2::3::4\n",
        "١::2::3::4",
        "1:::2::3::4",
        "1::2::::4",
    ]
    movie_lines = [
        "1::First::Drama",
        "001::Second::Comedy",
        "1::broken",
        "2::A::B::C",
        "3::::",
        "x::Title::Drama",
        "",
        "4 ::T::G",
        "-5:: padded :: g ",
        "6:::T::G",
    ]
    file_lines = [("ratings.dat", line) for line in rating_lines] + [
        ("movies.dat", line) for line in movie_lines
    ]
    rows = [
        (line_id, *entry)
        for line_id, entry in enumerate([*file_lines, ("users.dat", "1::2::3::4")], 1)
    ]
    return _table(rows, line_id=pa.int64(), file_name=pa.string(), line=pa.string())


def _headlines(rng: np.random.Generator) -> pa.Table:
    titles = [
        " ".join(rng.choice([*WORDS[1:], "unknown"], rng.integers(1, 7)))
        for _ in range(120)
    ]
    titles += ["a b"] * 60 + [
        "",
        "   ",
        " a",
        "a  b  ",
        "b a",
        "a b",
        "a\t",
        "zero",
        "nothing known",
        "a b " * 700,
    ]
    start = datetime(2022, 11, 28, 23, 30, tzinfo=UTC)
    timestamps = [
        None if i % 17 == 0 else start + timedelta(minutes=30 * i)
        for i in range(len(titles))
    ]
    timestamps[1] = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    rows = list(zip([BIG_ID, *range(-1, len(titles))], titles, timestamps))
    return _table(
        rows,
        title_id=pa.int64(),
        title=pa.string(),
        published_at=pa.timestamp("us", "UTC"),
    )


def _topic_model(rng: np.random.Generator) -> tuple[pa.Table, pa.Table]:
    vectors = dict(zip(WORDS, _eighths(rng, len(WORDS), 100)))
    vectors |= {
        "zero": np.zeros(100),
        "twin": vectors["a"],
        "double": 3 * vectors["a"],
        "😀": vectors["￮"],
    }
    midpoint = (vectors["a"] + vectors["b"]) / 2
    centers = [
        (9, midpoint),
        (4, midpoint),
        (BIG_ID, vectors["c"] / 2),
        (-1, vectors["d"] / 4),
        (7, np.zeros(100)),
    ]
    return (
        _table(list(vectors.items()), word=pa.string(), vector=pa.list_(pa.float32())),
        _table(
            [*centers, (5, np.full(100, 50.0))],
            cluster_id=pa.int64(),
            center=pa.list_(pa.float64()),
        ),
    )


def _flight_lines(rng: np.random.Generator) -> pa.Table:
    lines = []
    for index in range(500):
        dom = int(rng.integers(1, 32))
        departure = int(rng.integers(6, 23)) * 100 + 30
        carrier = rng.choice(
            ["AQ1", "BZ2", "EZ5", "bz2", "BZ2 ", "", '"AQ1"', "O'X\\", "${x}"]
        )
        delay = int(rng.integers(0, 50)) + 30 * (departure > 1700)
        origin = "XEB" if index % 3 == 0 else rng.choice(["QNU", "XLV", "ÉÉÉ", ""])
        fields = {
            "f0": dom,
            "f1": dom % 7 + 1,
            "f2": carrier,
            "f6": origin,
            "f9": departure,
            "f11": delay,
        }
        lines.append(
            make_flight_line(
                **{name: str(value) for name, value in fields.items()},
                f14=str(delay - index % 9),
            )
        )
    lines += [
        "",
        ",",
        "," * 16,
        "dom,dow" + ",x" * 15,
        VALID_FLIGHT_LINE[:-4],
        VALID_FLIGHT_LINE + ",",
        VALID_FLIGHT_LINE + ",x" * 500,
    ]
    lines += [
        make_flight_line(f0=text) for text in ("0", "32", "+03", "3.0", " 3", "", "31")
    ]
    lines += [make_flight_line(f1=text) for text in ("0", "8", "07", "-1")]
    lines += [
        make_flight_line(f4=text)
        for text in (
            "2147483647",
            "2147483648",
            "-2147483648",
            "0000000000005",
            "5 ",
            "1e3",
        )
    ]
    lines += [
        make_flight_line(f9=text)
        for text in (
            "NaN",
            "0905",
            " 1630 ",
            "1630.5",
            "-0",
            "0",
            "1e999",
            "7.4e2",
            "0x10",
        )
    ]
    lines += [
        make_flight_line(f11=text)
        for text in (
            "40",
            "41",
            "4.05e1",
            "NaN",
            "nan",
            " NaN",
            "inf",
            "",
            ".5",
            "1f",
            "\t4",
        )
    ]
    lines += [
        make_flight_line(f14="NaN"),
        make_flight_line(f16="807\n"),
        make_flight_line(f2='"A,B"'),
    ]
    lines += [make_flight_line(f0="25", f8="NEW"), make_flight_line(f16="x") + ",,,"]
    return _table(list(enumerate(lines, BIG_ID)), line_id=pa.int64(), line=pa.string())


def _broken_vectors(width: int) -> list:
    return [
        None,
        [],
        [1.0],
        [1.0] * (width + 1),
        *([1.0] * (width - 1) + [bad] for bad in (None, math.nan, -math.inf)),
    ]


def _regression_rows(rng: np.random.Generator) -> pa.Table:
    x = _eighths(rng, 60, 3)
    rows = list(zip(x.tolist(), 3 + x @ [25, 10, -4] + _eighths(rng, 60) / 32))
    rows += rows[:3] + [(invalid_vector, 1.0) for invalid_vector in _broken_vectors(3)]
    rows += [([0.5, 0.5, 0.5], target) for target in (None, math.nan, math.inf)] + [
        (None, None)
    ]
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    return _table(
        indexed_rows, row_id=pa.int64(), x=pa.list_(pa.float64()), y=pa.float64()
    )


def _matrix_rows(rng: np.random.Generator) -> pa.Table:
    rows = _eighths(rng, 8, 500).tolist()
    indexed_rows = list(enumerate([*rows, rows[0], [0.0] * 500, *_broken_vectors(500)]))
    return _table(indexed_rows, row_id=pa.int64(), x=pa.list_(pa.float64()))


def _odd_tables() -> dict[str, pa.Table]:
    rng = np.random.default_rng(5)
    ratings = _ratings(rng)
    word_vectors, topic_centers = _topic_model(rng)
    return {
        "ratings": ratings,
        "movies": _movies(),
        "rec_requests": _requests(),
        "dat_lines": _dat_lines(ratings),
        "headlines": _headlines(rng),
        "flight_lines": _flight_lines(rng),
        "regression_rows": _regression_rows(rng),
        "matrix_rows": _matrix_rows(rng),
        "user_factors": _factors(rng, "user_id", USERS),
        "movie_factors": _factors(rng, "movie_id", MOVIES),
        "word_vectors": word_vectors,
        "topic_centers": topic_centers,
    }


def write_odd_tables(data_dir: Path) -> str:
    for name, table in _odd_tables().items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write every table with no rows, except the movie catalog, movie factors and topic model."""
    for name, table in _odd_tables().items():
        pq.write_table(
            table if name in MODEL_TABLES else table.slice(0, 0),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
