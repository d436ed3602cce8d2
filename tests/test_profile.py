"""Tests for table profiling."""

import math
from datetime import date

import pytest

from tests.helpers import assert_same_rows, create_df, collect_rows
from trialsift.functions.numbers import decimal_number, parse_plain_count
from trialsift.operators import profile


@pytest.fixture
def mixed(spark):
    rows = [
        (None, None, None),
        ("", 0, None),
        (" ", None, date(2020, 1, 1)),
        ("", None, None),
    ]
    return create_df(spark, rows, "a string, b int, c date").toDF(
        "Study Type", "no. `x`", "day"
    )


def test_only_nulls_and_empty_strings_count_as_missing(mixed, either_ansi_mode):
    assert collect_rows(profile.missing_counts(mixed)) == [
        ("Study Type", 3),
        ("no. `x`", 3),
        ("day", 3),
    ]
    assert profile.rows_missing_all(mixed, mixed.columns).count() == 2
    assert sorted(collect_rows(profile.missing_patterns(mixed, mixed.columns[:2]))) == [
        (False, True, 1),
        (True, False, 1),
        (True, True, 2),
    ]


def test_shape_and_schema(mixed):
    assert collect_rows(profile.table_shape(mixed)) == [(4, 3)]
    assert collect_rows(profile.schema_table(mixed))[1] == (2, "no. `x`", "int", True)


def test_parses_numeric_strings(spark, either_ansi_mode):
    numbers = {
        " 45 ": 45.0,
        "1.5E+3": 1500.0,
        "-.5": -0.5,
        "+7.": 7.0,
        "0040": 40.0,
        "1e-400": 0.0,
    }
    invalid = [
        "1,200",
        "3D",
        "1f",
        "NaN",
        "Infinity",
        "1e400",
        "0x1p3",
        "８",
        "\t4",
        "4\n",
        ".",
        "",
    ]
    df = create_df(
        spark, [(text,) for text in [*numbers, *invalid, "9" * 10]], "text string"
    )
    decimals = df.select("text", decimal_number("text").alias("number")).dropna()
    assert dict(decimals.collect()) == {**numbers, "9" * 10: 9999999999.0}
    counts = df.select("text", parse_plain_count("text").alias("people")).dropna()
    assert dict(counts.collect()) == {" 45 ": 45, "0040": 40}


def test_describe_text_orders_by_code_point_and_averages_numeric_values(spark):
    df = create_df(spark, [("9",), ("10",), ("～",), ("😀",), (None,)], "text string")
    assert_same_rows(
        collect_rows(profile.describe_text(df)),
        [("text", 5, 4, 2, 9.5, 0.5**0.5, "10", "😀")],
    )


def test_describe_numeric_includes_nan_and_infinity(spark, either_ansi_mode):
    rows = [(1.0, 1.0, 3, None), (math.nan, math.inf, None, None)]
    df = create_df(spark, rows, "a double, b double, c int, d double")
    assert_same_rows(
        collect_rows(profile.describe_numeric(df)),
        [
            ("a", 2, math.nan, math.nan, 1.0, math.nan),
            ("b", 2, math.inf, math.nan, 1.0, math.inf),
            ("c", 1, 3.0, None, 3.0, 3.0),
            ("d", 0, None, None, None, None),
        ],
    )


def test_describe_numeric_computes_requested_quantiles(spark):
    summary = profile.describe_numeric(spark.range(1, 101), quantiles={"median": 0.5})
    assert summary.first().median == 50.0


def test_infers_narrowest_compatible_type(spark, either_ansi_mode):
    cases = [
        ("int", "-2147483648", " +" + "0" * 30 + "7 "),
        ("bigint", "1", "2147483648"),
        ("double", "1", "9223372036854775808"),
        ("double", "1", "1.0"),
        ("date", "0001-01-01", None),
        ("string", "2020-01-01", "0000-01-01"),
        ("string", "2020-01-01", "2021-02-29"),
        ("string", "2020-01-01", "2020-1-1"),
        ("string", "2020-01-01", "1"),
        ("string", None, None),
    ]
    expected, *rows = zip(*cases)
    schema = ", ".join(f"c{index} string" for index in range(len(cases)))
    types = profile.infer_types(create_df(spark, rows, schema)).collect()
    assert tuple(row.inferred_type for row in types) == expected
