from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kerbline.functions.geo import great_circle_m
from kerbline.functions.numbers import percent, rounded_ratio, share_ratio
from kerbline.functions.parsing import is_blank, parse_key, parse_number, parse_time
from kerbline.functions.rules import closure_duration_micros, is_valid_closure
from kerbline.functions.times import HOUR
from kerbline.operators.cleaning import clean, conform_to_raw_schema
from kerbline.schema import COLUMNS, REQUEST_TYPES
from tests.support import parse_datetime, make_requests_df

# The malformed values below are synthetic.
PARSER_CASES = {
    parse_key: {
        **dict.fromkeys(["7", "007", " 7 ", "+7", "7.", "007.00"], 7),
        "-9223372036854775808": -(2**63),
        "9007199254740993.0": 2**53 + 1,
        **dict.fromkeys(
            [
                "9223372036854775808",
                "7.5",
                "7.01",
                ".0",
                "1e3",
                "R-7",
                "NA",
                "",
                "\t7",
                "7\n",
                "٧",
                None,
            ]
        ),
    },
    parse_time: {
        **dict.fromkeys(
            ["2024-01-05T08:30:00.000", " 2024-01-05 08:30:00 "],
            parse_datetime("2024-01-05 08:30"),
        ),
        "2024-03-10T02:30:00.000001": parse_datetime("2024-03-10 02:30:00.000001"),
        "2024-02-29T00:00:00": parse_datetime("2024-02-29"),
        **dict.fromkeys(
            [
                "2023-02-29T00:00:00",
                "2024-01-05T24:00:00",
                "2024-01-05T23:59:60",
                "0000-01-01T00:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-05",
                "2024-01-05T1",
                "2024-01-05T08:30:00Z",
                "2024-01-05T08:30:00.1234567",
                "",
            ]
        ),
    },
    parse_number: {
        **dict.fromkeys(["31.2", " 31.2", "3.12e+01", "+31.20"], 31.2),
        "-.5": -0.5,
        "999.": 999.0,
        **dict.fromkeys(
            [
                "NaN",
                "inf",
                "Infinity",
                "1e999",
                "-1e999",
                "31,2",
                "31.2°",
                "1d",
                "0x1p3",
                ".",
                "",
                None,
            ]
        ),
    },
    is_blank: {
        **dict.fromkeys(
            [None, "", " ", "\t\r\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}"],
            True,
        ),
        **dict.fromkeys(["NA", "NaN", " x ", "\N{ZERO WIDTH SPACE}"], False),
    },
}


@pytest.mark.parametrize("parse", PARSER_CASES, ids=lambda parse: parse.__name__)
def test_parsers(spark, parse):
    raw_df = spark.createDataFrame(
        [(text,) for text in PARSER_CASES[parse]], "raw string"
    )
    assert dict(raw_df.select("raw", parse("raw")).collect()) == PARSER_CASES[parse]


def test_ratios_round_half_away_from_zero_exactly(spark):
    large_denominator = 10**18
    cases = {
        (1, 8): "0.13",
        (-1, 8): "-0.13",
        (201, 200): "1.01",
        (large_denominator // 200 - 1, large_denominator): "0.00",
        (2, 3): "0.67",
    }
    pairs_df = spark.createDataFrame([*cases, (1, 0)], "a bigint, b bigint")
    results = {
        (a, b): ratio
        for a, b, ratio in pairs_df.select("a", "b", rounded_ratio("a", "b")).collect()
    }
    assert results == {
        **{pair: Decimal(text) for pair, text in cases.items()},
        (1, 0): None,
    }


def test_ratios_of_large_counts_do_not_overflow(spark):
    counts_df = spark.createDataFrame(
        [(3 * 10**12, 4 * 10**12, 5 * 10**12, 2 * 10**13)], ["a", "b", "c", "d"]
    )
    assert tuple(
        counts_df.select(percent("a", "b"), share_ratio("a", "b", "c", "d")).first()
    ) == (75, 3)


def test_durations_use_wall_clock_time_across_dst(spark):
    requests_df = make_requests_df(
        spark,
        [
            {
                "created_date": parse_datetime("2024-03-10 02:30"),
                "closed_date": parse_datetime("2024-03-10 03:30"),
            }
        ],
    )
    assert requests_df.select(closure_duration_micros()).first()[0] == HOUR


def test_valid_closures_include_zero_and_exclude_thirty_days(spark):
    closed_dates = [
        "2024-02-29 23:59:59",
        "2024-03-01",
        "2024-03-30 23:59:59.999999",
        "2024-03-31",
    ]
    requests_df = make_requests_df(
        spark,
        [
            {
                "created_date": parse_datetime("2024-03-01"),
                "closed_date": parse_datetime(text),
            }
            for text in closed_dates
        ],
    )
    assert sorted(
        row.unique_key for row in requests_df.filter(is_valid_closure()).collect()
    ) == [2, 3]


def test_great_circle_distance_across_antimeridian(spark):
    distance = (
        spark.range(1)
        .select(great_circle_m("0D", "179.5D", "0D", "-179.5D"))
        .first()[0]
    )
    assert distance == pytest.approx(111_194.93)


def test_conform_to_raw_schema_fills_missing_columns_unless_strict(spark):
    raw_df = spark.createDataFrame(
        [("", 7, "dropped", 1)], "status string, unique_key int, extra string, line int"
    )
    conformed_df = conform_to_raw_schema(raw_df, keep=["line"])
    assert conformed_df.first().asDict() == {
        "line": 1,
        **dict.fromkeys(COLUMNS),
        "unique_key": "7",
        "status": "",
    }
    assert conformed_df.columns == ["line", *COLUMNS]
    with pytest.raises(ValueError, match="created_date"):
        conform_to_raw_schema(raw_df, strict=True)


def test_clean_converts_empty_strings_to_null_unless_keep_empty_text(spark):
    raw_df = conform_to_raw_schema(
        spark.range(1).select(F.lit("").alias("status"), F.lit("NA").alias("agency"))
    )
    assert dict(clean(raw_df).dtypes) == REQUEST_TYPES
    assert tuple(clean(raw_df).select("status", "agency").first()) == (None, "NA")
    assert clean(raw_df, keep_empty_text=True).first().status == ""
