"""Test strict parsing, UTC date arithmetic and numeric tolerance checks. The malformed inputs are synthetic."""

from datetime import date
from math import inf, nan

import pytest
from pyspark.sql.functions import col

from tallygrid.functions.clock import start_of_week, utc_day
from tallygrid.functions.numeric import is_within_tolerance, is_close
from tallygrid.functions.parsing import (
    parse_day,
    parse_double,
    parse_integer,
    parse_timestamp,
)
from tests.rows import utc_timestamp, make_df, jan, collect_tuples

CASES = {
    parse_integer: (
        {
            "007": 7,
            "+5": 5,
            " -5 ": -5,
            "0" * 30 + "1": 1,
            str(2**63 - 1): 2**63 - 1,
            str(-(2**63)): -(2**63),
        },
        ["", " ", "3.0", "1,5", "1_000", "1e3", "\t5", "5\n", "+ 5", "٣", str(2**63)],
    ),
    parse_double: (
        {
            "12.99": 12.99,
            " .5": 0.5,
            "5.": 5.0,
            "-1E+2": -100.0,
            "INF": inf,
            "-Infinity ": -inf,
            "-nan": nan,
        },
        ["", ".", "1d", "1f", "0x10", "12,99", "n/a", "1e", "infinit"],
    ),
    parse_day: (
        {
            "2024-02-29": date(2024, 2, 29),
            "0001-01-01": date(1, 1, 1),
            "1582-10-10": date(1582, 10, 10),
        },
        [
            "2025-02-29",
            "2025-1-1",
            " 2025-01-01",
            "2025-01-01\n",
            "2025-01-01 00:00:00",
            "0000-01-01",
            "2025-01",
        ],
    ),
    parse_timestamp: (
        {
            "2025-03-09 02:30:00": utc_timestamp("2025-03-09 02:30"),
            "2025-01-01T00:00:00.5Z": utc_timestamp("2025-01-01 00:00:00.5"),
            "2025-01-01T00:00:00.12345": utc_timestamp("2025-01-01 00:00:00.12345"),
            "2025-01-01T00:00:00.000001+01:30": utc_timestamp(
                "2024-12-31 22:30:00.000001"
            ),
            "2025-01-01 00:00:00-23:59": utc_timestamp("2025-01-01 23:59"),
        },
        [
            "",
            "2025-01-01",
            "2025-01-01T10:00",
            "2025-01-01T23:59:60",
            "2025-02-30T00:00:00",
            "2025-01-01T00:00:00+01",
        ],
    ),
}


@pytest.mark.parametrize("parse", CASES)
def test_parsers_accept_only_valid_formats(spark, parse):
    valid, invalid = CASES[parse]
    input_df = make_df(spark, [(text,) for text in [*valid, *invalid]], "text STRING")
    for text, value in collect_tuples(input_df.select("text", parse(col("text")))):
        assert str(value) == str(valid.get(text)), text


def test_day_and_week_boundaries_use_utc(spark):
    timestamps_df = make_df(
        spark,
        [
            (utc_timestamp("1969-12-31 23:59:59.999999"),),
            (utc_timestamp("2025-01-06 00:00"),),
        ],
        "stamp TIMESTAMP",
    )
    assert collect_tuples(
        timestamps_df.select(utc_day("stamp"), start_of_week(utc_day("stamp")))
    ) == [
        (date(1969, 12, 31), date(1969, 12, 29)),
        (jan(6), jan(6)),
    ]


def test_tolerance_checks_handle_infinity_nan_and_null(spark):
    cases = [
        (1.0, 1.005, True, True),
        (1000.0, 1001.0, False, True),
        (1.0, 1.5, False, False),
        (inf, inf, True, True),
        (inf, -inf, False, False),
        (inf, 1e308, False, False),
        (nan, nan, True, False),
        (None, None, True, False),
        (None, 0.0, False, False),
    ]
    df = make_df(spark, cases, "a DOUBLE, b DOUBLE, agree BOOLEAN, close BOOLEAN")
    result_df = df.select(
        is_within_tolerance(df.a, df.b, 0.01) == df.agree,
        is_close(df.a, df.b, 0.01) == df.close,
    )
    assert collect_tuples(result_df) == [(True, True)] * len(cases)
