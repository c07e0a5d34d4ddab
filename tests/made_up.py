"""Small test datasets. All rows, including the corrupt ones, are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

NAN, INFINITY = float("nan"), float("inf")
SECONDS_PER_DAY = 86_400

_TEXT = pa.string()
_LINE_COLUMNS = {"file_name": _TEXT, "line_no": pa.int64(), "line_text": _TEXT}
COLUMNS = {
    "ratings": {
        "user_id": _TEXT,
        "movie_id": _TEXT,
        "rating": pa.float64(),
        "rated_at": pa.timestamp("us", "UTC"),
        "batch_no": pa.int32(),
    },
    "movies": {"movie_id": _TEXT, "title": _TEXT, "genres": pa.list_(_TEXT)},
    "users": {
        "user_id": _TEXT,
        "gender": _TEXT,
        "age": pa.int32(),
        "occupation": _TEXT,
        "zip_code": _TEXT,
    },
    "documents": {"doc_id": pa.int64(), "text": _TEXT},
    "rating_lines": _LINE_COLUMNS,
    "movie_lines": _LINE_COLUMNS,
    "user_lines": _LINE_COLUMNS,
    "text_lines": _LINE_COLUMNS,
}

# The last two IDs sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
EDGE_CASE_IDS = ["", "007", "user42", "tv:93", "a b", "\uff5e", "\U0001f3ac"]


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after midnight UTC on Monday, 2 January 2023."""
    return datetime(2023, 1, 2, tzinfo=UTC) + timedelta(seconds=seconds)


def rating_row(
    user_id, movie_id, rating, seconds: float | None = 0, batch_no: int = 1
) -> tuple:
    """Build a row for the ratings table."""
    user_id, movie_id = (
        None if value is None else str(value) for value in (user_id, movie_id)
    )
    return (
        user_id,
        movie_id,
        rating,
        None if seconds is None else timestamp_at(seconds),
        batch_no,
    )


def arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named table's schema, padding short rows with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(COLUMNS[table_name], row)) for row in rows],
        pa.schema(COLUMNS[table_name]),
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the named table's schema, using :func:`arrow_table`."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def make_df(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a DataFrame from the given columns, inferring the schema from their values."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def write_folder(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table_name in COLUMNS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, ())),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def write_text(path: Path, lines: Iterable[str], line_sep: str = "\n") -> str:
    """Write a text file without a trailing line separator."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(line_sep.join(lines).encode())
    return str(path)


def _to_archive_rows(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    return [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def edge_case_ratings() -> list[tuple]:
    """Generate random ratings skewed toward one user and one movie, plus boundary cases for every rule."""
    rng = random.Random(7)
    users = [*range(1, 60), *EDGE_CASE_IDS, None]
    movies = [*range(1, 45), *EDGE_CASE_IDS, None]
    scores = [step / 2 for step in range(1, 11)] * 4 + [
        4.125,
        3.875,
        0.0,
        -1.0,
        10.0,
        NAN,
        INFINITY,
        -INFINITY,
        None,
    ]
    batches = [-3, 0, 1, 2, 5, 6, 9]
    rows = []
    for _ in range(2_400):
        quarter = rng.randrange(len(batches))
        seconds = (
            quarter * 90 + rng.randrange(90) - rng.choice([0] * 8 + [10, 200])
        ) * SECONDS_PER_DAY + rng.randrange(SECONDS_PER_DAY)
        user, movie = (
            rng.choice([hot_key, rng.choice(ids), rng.choice(ids)])
            for hot_key, ids in ((3, users), (7, movies))
        )
        rows.append(
            rating_row(
                user,
                movie,
                rng.choice(scores),
                rng.choice([seconds] * 30 + [None]),
                batches[quarter],
            )
        )
    rows += [(*row[:4], rng.choice(batches)) for row in rng.sample(rows, 120)]

    rows += [
        rating_row(f"ring{i}", movie, 3.0, movie * SECONDS_PER_DAY)
        for i in range(4)
        for movie in range(10, 22 + i // 2)
    ]
    rows += [
        rating_row(f"link{i}", f"chain{i + offset}", 2.5)
        for i in range(12)
        for offset in (0, 1)
    ]
    rows += [
        rating_row("hermit", "hermit", 2.675),
        rating_row("hermit", "cave", -2.675, None),
        rating_row(1, "old", 1.0, -2e9),
    ]
    rows += [
        rating_row(user, "flood", 5.0, 40 * SECONDS_PER_DAY + user)
        for user in range(1, 25)
    ]
    rows += [rating_row("quick", 30 + i, 1 + i % 3, min(i * 7, 60)) for i in range(10)]
    rows += [
        rating_row("nearly", 30 + i, 1 + i % 3, min(i * 7, 60.000001))
        for i in range(10)
    ]
    rows += [
        rating_row("sitter", 1, 3.0, time, batch)
        for time, batch in ((0, 1), (3600, 1), (1800, 9), (5400.5, 5))
    ]
    return [*rows, rating_row(None, None, NAN, None, 7)]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Generate a full dataset with nulls, duplicates, conflicting records and malformed lines."""
    rng = random.Random(11)
    genres = [
        "Drama",
        "Comedy",
        "Action",
        "Sci-Fi",
        "drama",
        " Drama",
        "",
        None,
        *EDGE_CASE_IDS[-2:],
    ]
    titles = [
        "Alpha (1994)",
        "Beta, The (2005)",
        "New New (2010)",
        "No year",
        "(12345)",
        "Late (1999) ",
        "",
        None,
    ]
    movie_ids = [
        *map(str, range(3, 50)),
        *EDGE_CASE_IDS,
        "7",
        "7",
        "8",
        "9",
        "flood",
        None,
    ]
    movies = [
        (movie, rng.choice(titles), rng.choices(genres, k=rng.randrange(5)))
        for movie in movie_ids
    ]
    movies += [
        *movies[:6],
        ("2", "Tie", None),
        ("2", "Tie", []),
        ("2", "Tie", [None]),
        ("50", None, None),
    ]
    genders = ["M", "M", "F", "F", "m", "f", "X", "Male", "", None]
    ages = [-1, 17, 18, 34, 35, 49, 50, 999, None]
    occupations = ["0", "12", "", None]
    zip_codes = ["00501", "98765-4321", "1234", "A1234", "", None]
    user_ids = [*map(str, range(2, 66)), *EDGE_CASE_IDS, "3", "3", "4", "5", None]
    users = [
        (user, *map(rng.choice, (genders, ages, occupations, zip_codes)))
        for user in user_ids
    ]

    valid_lines = [
        f"{rng.randrange(1, 12)},{rng.randrange(1, 12)},{rng.randrange(1, 11) / 2},17{n:08}"
        for n in range(90)
    ]
    scores = [
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "4.0d",
        "4F",
        "+4.",
        "-.5",
        "4e0",
        ".",
        "0x1p2",
        "2.675",
        "\u0664",
        "",
    ]
    timestamps = ["", " ", "0", "-5", "9999999999", "1700000000000", "today", "17.0"]
    edge_case_lines = [
        "",
        " \t\r",
        ",,,",
        "1,2",
        "1,2,4.0,",
        "1,2,4.0,,9",
        "1;2;4.0;5",
        ",,3.5,1",
        "user42,tv:93,4,1",
    ]
    bad_ages = ["n/a", "25.0", "+25", "-3", "2147483648", "0000000000017", " "]
    return {
        "ratings": edge_case_ratings(),
        "movies": movies,
        "users": [*users, *users[:5]],
        "documents": list(
            enumerate(
                [
                    None,
                    "",
                    " \n",
                    "a b\na\tA\r\na.",
                    "a b\na\tA\r\na.",
                    "x\vy\xa0z\fend",
                ]
            )
        ),
        "rating_lines": _to_archive_rows(
            {
                "plain.txt": [
                    "userId,movieId,rating,timestamp",
                    *valid_lines,
                    " UserID, MovieID",
                ],
                "spaced 100%+=.txt": [
                    line.replace(",", ", ") + "\r" for line in valid_lines[:30]
                ],
                "_odd[1].txt": [
                    *(f"1,\t{n % 3},{score},1" for n, score in enumerate(scores)),
                    *edge_case_lines,
                ],
                "007": [
                    *(f"2,3,3.5,{timestamp}" for timestamp in timestamps),
                    '"1",2,3',
                ],
                "headers.txt": ["userId,movieId", ""],
                "misplaced.txt": ["1, Alpha (1994), Drama", "2, Beta (2005), Comedy"],
            }
        ),
        "movie_lines": _to_archive_rows(
            {
                "movies.txt": [
                    *(
                        f"{movie}, Film {movie % 4} (199{movie}), Drama| |Comedy |Drama\r"
                        for movie in range(2, 9)
                    ),
                    *[
                        "movieId,title,genres",
                        "9,Good, the Bad , and Co,Action",
                        "10,No genres,",
                        "11,One comma",
                        "12",
                    ],
                    *[
                        "3,Film 3 (1993),Western",
                        "4,Zzz",
                        "1,,Drama",
                        ",Nameless,",
                        '13,"Quoted, too",||',
                        "",
                        ",",
                    ],
                ],
                "misplaced.txt": ["20,M,25,1,12345", "21,f,30,2,12345"],
            }
        ),
        "user_lines": _to_archive_rows(
            {
                "users.txt": [
                    *(
                        f"{user}, {'MFmfX'[user % 5]}, {user * 6}, {user}, 0{user}123"
                        for user in range(1, 9)
                    ),
                    *(
                        f"{9 + n},F,{age},,99999,extra"
                        for n, age in enumerate(bad_ages)
                    ),
                    *[
                        "UserID,Gender",
                        "3,m",
                        "4,,40",
                        "5,",
                        "6",
                        "20, ,",
                        "user42,M,50",
                        "",
                        "1,F,6,1,01123",
                    ],
                ]
            }
        ),
        "text_lines": _to_archive_rows(
            {
                "a.txt": ["the cat\tThe  cat.", "", " the\fend \r"],
                "b.txt": [
                    "x\vy\xa0z the",
                    "caf\xe9 cafe\u0301 %s",
                    " ".join(EDGE_CASE_IDS),
                    "long " * 3_000,
                ],
            }
        ),
    }


def mostly_invalid_tables() -> dict[str, list[tuple]]:
    """Return a non-empty dataset with almost no valid rows."""
    blank_lines = _to_archive_rows({"blank.txt": ["", "\t"]})
    return {
        "ratings": [
            rating_row(None, None, None, None),
            rating_row(1, 1, NAN, 0, 2),
            rating_row(1, 1, 2.0, None, 3),
        ],
        "movies": [(None, None, None), ("1", None, None)],
        "users": [(None,), ("1",)],
        "documents": [(1, None)],
        **dict.fromkeys(
            ("rating_lines", "movie_lines", "user_lines", "text_lines"), blank_lines
        ),
    }
