"""Test the text reports and their CLI on synthetic input files with hand-computed expected results."""

from pathlib import Path

import pytest
from reeltally.reports.suite import all_reports_run
from reeltally.scratch import get_shared_root
from tests.made_up import write_text

MOVIES = """movieId,title,genres
10, Alpha (2001), Action|Drama
9, Beta (2002), Drama| |Drama
20, Gamma (2003), Comedy
30, Delta, The (2004), Action
40, Scary Movie: Two (2005), Comedy""".splitlines()

USERS = """userId,gender,age,occupation,zip
1, M, 17, 1, 00001
1, M, 17, 1, 00001
2, f, 18, 1, 00002
3, F, 34, 1, 00003
4, m, 35, 1, 00004
5, M, 49, 1, 00005
6, X, 50, 1, 00006
7, F, n/a, 1, 00007""".splitlines()

RATINGS = """userId,movieId,rating,timestamp
1, 10, 5.0, 1
2, 10, 3.5, 2
3, 10, 4.0, 3
4, 10, 4.5, 4
6, 10, 3.0, 5
1, 9, 4.0, 6
1, 9, 4.0, 6
5, 9, 3.0, 7
7, 9, 4.5, 8
99, 9, 4.5, 9
6, 30, 2.0, 10
2, 77, 1.0, 11
3, 40, 4.125, 12
4, 40, 2.0,

5, 40
5, 40, abc, 13
5, 40, NaN, 14""".splitlines()


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> dict[str, str]:
    input_dir = tmp_path_factory.mktemp("delivery")
    write_text(input_dir / "ratings_1.txt", RATINGS[:7], "\r\n")
    write_text(input_dir / "ratings_2.txt", RATINGS[7:])
    return {
        "ratings": f"{input_dir}/ratings_*.txt",
        "movies": write_text(input_dir / "movies.txt", MOVIES, "\r\n"),
        "users": write_text(input_dir / "users.txt", USERS),
        "text": write_text(
            input_dir / "notes.txt", ["the cat\tThe  cat.", "", " the\fend "]
        ),
    }


def read_output_lines(output_dir: Path) -> list[str]:
    return (
        b"".join(part.read_bytes() for part in sorted(output_dir.glob("part-*")))
        .decode()
        .split("\n")[:-1]
    )


def simulate_interrupted_write(output_dir: Path) -> None:
    write_text(output_dir / "part-00000-stale.txt", ["stale", ""])
    write_text(output_dir / "_temporary" / "0" / "part-00001.txt", ["half"])


def test_missing_input_fails_without_writing_output(spark, delivery, tmp_path):
    with pytest.raises(FileNotFoundError, match="users: .*nobody"):
        all_reports_run(
            spark,
            **delivery | {"users": f"{tmp_path}/nobody*.txt"},
            output=f"{tmp_path}/out",
        )
    assert not list(tmp_path.iterdir())
