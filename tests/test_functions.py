"""Test column expressions against hand-computed values or plain Python equivalents."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, unix_seconds

from reeltally.functions import catalog, dates, demographics, scores, text
from tests.made_up import INFINITY, NAN, timestamp_at, make_df

CASES = {
    text.trim: {
        " \t a b\r\n": "a b",
        "\x00a\x1f": "a",
        "\xa0a\x7f": "\xa0a\x7f",
        " ": "",
        None: None,
    },
    text.split_fields: {
        "a,,b,,": ["a", "", "b"],
        "a, ,": ["a", " "],
        '"a,b"': ['"a', 'b"'],
    },
    text.words: {
        "a\tA\r\n a.\fb": ["a", "A", "a.", "b"],
        "x\vy\xa0z": ["x\vy\xa0z"],
        " ": [],
        None: None,
    },
    text.parse_decimal: {
        **{
            "4": 4.0,
            "+4.": 4.0,
            "-.5": -0.5,
            "4e0": 4.0,
            "4.0d": 4.0,
            "1E-1F": 0.1,
            "1e999": INFINITY,
        },
        **dict.fromkeys(
            ["", ".", "NaN", "Infinity", "0x1p2", "4dd", "4 0", "4e", "\u0664", None]
        ),
    },
    text.parse_integer: {
        "+25": 25,
        "-2147483648": -(2**31),
        "007": 7,
        "2147483648": None,
        "25.0": None,
        "": None,
    },
    catalog.parse_genres: {"A| B c\t||A| ": ["A", "B c", "A"], "": [], "|": []},
    catalog.release_decade: {
        "X (1999)": "1990s",
        "X (1999) ": "unknown",
        "X (1999)\n": "unknown",
        None: "unknown",
    },
    demographics.gender_code: {
        "M": "M",
        "m": "M",
        "f": "F",
        "Male": None,
        "": None,
        None: None,
    },
    demographics.age_band: {
        -1: "0-18",
        17: "0-18",
        18: "18-35",
        34: "18-35",
        35: "35-50",
        50: "50+",
        None: None,
    },
    scores.is_finite: {
        0.0: True,
        -1e308: True,
        NAN: False,
        INFINITY: False,
        -INFINITY: False,
    },
    scores.half_stars: {
        3.875: 3.5,
        4.0: 4.0,
        0.25: 0.0,
        -1.0: -1.0,
        -0.1: -0.5,
        1e300: 1e300,
    },
    dates.utc_date: {
        timestamp_at(0): date(2023, 1, 2),
        timestamp_at(-1e-6): date(2023, 1, 1),
        timestamp_at(-1_672_617_600.5): date(1969, 12, 31),
    },
}


def apply(spark, column_fn, values) -> list:
    return [
        row[0]
        for row in make_df(spark, value=values)
        .select(column_fn(col("value")))
        .collect()
    ]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_returns_expected_values(spark, function):
    assert apply(spark, function, CASES[function]) == list(CASES[function].values())


def test_split_with_limit_keeps_remainder_in_last_field(spark):
    assert apply(spark, lambda line: text.split_fields(line, 2), ["1,a,b", "1"]) == [
        ["1", "a,b"],
        ["1"],
    ]


def test_parse_epoch_seconds_accepts_at_most_ten_digits(spark):
    fields = ["0", "9999999999", "1700000000000", "-5", "17.0", ""]
    parsed = apply(
        spark, lambda field: unix_seconds(text.parse_epoch_seconds(field)), fields
    )
    assert parsed == [0, 9_999_999_999, None, None, None, None]


def test_month_boundaries_use_utc(spark):
    labels = apply(
        spark,
        lambda ts: dates.format_year_month(dates.to_month_index(ts)),
        [timestamp_at(-86_401), timestamp_at(-86_400), None],
    )
    assert labels == ["2022-12", "2023-01", None]


def test_scores_round_half_up_to_two_decimals(spark):
    decimal_scores = [
        Decimal(thousandths).scaleb(-3) for thousandths in range(-6_000, 6_000)
    ]
    expected = [
        float(score.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for score in decimal_scores
    ]
    assert apply(spark, scores.round_score, map(float, decimal_scores)) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_means_are_exact_under_any_partitioning(spark, partitions):
    df = make_df(spark, rating=[4.13, 0.1, 2.68, 3.07] * 500).repartition(partitions)
    assert df.agg(scores.exact_mean(col("rating"))).first()[0] == 2.495


def test_equal_scores_have_zero_variance(spark):
    df = make_df(spark, movie=[1] * 7 + [2], rating=[0.1] * 8).repartition(3)
    assert dict(
        df.groupBy("movie").agg(scores.sample_variance(col("rating"))).collect()
    ) == {1: 0.0, 2: None}


@pytest.mark.parametrize("edges", [(), (35, 18), (18, 18)])
def test_age_band_edges_must_be_strictly_increasing(edges):
    with pytest.raises(ValueError, match="rising order"):
        demographics.age_band_labels(edges)
