"""Tests for date parsing and duration calculations. The malformed dates are synthetic."""

import itertools
import random
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.helpers import create_df, collect_rows
from trialsift.functions.dates import (
    FIRST_OF_MONTH,
    FULL_DATES_ONLY,
    LENIENT,
    DatePolicy,
    elapsed_months,
)
from trialsift.operators import dates
from trialsift.session import session_settings

NINTH, FIRST = date(2015, 3, 9), date(2015, 3, 1)
EXPECTED_DATES = {
    **dict.fromkeys(
        [
            "2015-03-09",
            "2015 / 03 / 09",
            "09/03/2015",
            " 09 / 03 / 2015 ",
            "9.3.2015",
            "-2015-3-9",
        ]
        + ["2015-03-09T10:11:12", "2015年3月9日", "002015-003-009", "on\n2015-3-9\n1"],
        (NINTH, NINTH),
    ),
    **dict.fromkeys(
        ["2015-03", "2015/3", "2015 03", "in 2015, month 03."], (None, FIRST)
    ),
    **dict.fromkeys(
        [
            "03/2015",
            "2015",
            "1900-01-01",
            "01/02/1900",
            "05/13/2019",
            "2015-02-29",
            "20150309",
        ]
        + [
            "9/3/15",
            "March 9, 2015",
            "2015-3-99999999999",
            "99999-01-02",
            "20150301-03-01",
        ]
        + ["2015-0-1", "2015-13", "２０１５-０３-０９", "abc", " ", "", None],
        (None, None),
    ),
    "1901-1-1": (date(1901, 1, 1),) * 2,
    "29/02/2016": (date(2016, 2, 29),) * 2,
    "9999-12-31": (date(9999, 12, 31),) * 2,
}


def make_malformed_dates():
    rng = random.Random(1)
    tokens = [
        "",
        "0",
        "00",
        "1",
        "02",
        "007",
        "12",
        "13",
        "29",
        "31",
        "32",
        "100",
        "999",
        "1900",
    ]
    tokens += [
        "1901",
        "1999",
        "2000",
        "02016",
        "2030",
        "2031",
        "9999",
        "10000",
        "4294969312",
    ]
    return [
        rng.choice(["", "", " ", "x"])
        + rng.choice(["-", "/", " / ", "."]).join(filter(None, parts))
        for parts in itertools.product(tokens, repeat=3)
    ]


def create_text_df(spark, texts):
    return create_df(spark, [(text,) for text in texts], "text string").repartition(2)


def test_parses_known_date_strings(spark, either_ansi_mode):
    parsed_df = create_text_df(spark, EXPECTED_DATES).select(
        "text", FULL_DATES_ONLY.parse("text"), FIRST_OF_MONTH.parse("text")
    )
    assert {
        text: tuple(parsed) for text, *parsed in parsed_df.collect()
    } == EXPECTED_DATES


@pytest.mark.parametrize(
    "policy",
    [
        FULL_DATES_ONLY,
        FIRST_OF_MONTH,
        DatePolicy("first", min_year=1999, max_year=2030),
    ],
)
def test_malformed_date_parsing_matches_brute_force(spark, either_ansi_mode, policy):
    texts = make_malformed_dates()
    policy_args = (policy.missing_day == "first", policy.min_year, policy.max_year)
    assert dict(
        create_text_df(spark, texts).select("text", policy.parse("text")).collect()
    ) == {text: brute_force.parse_date(text, *policy_args) for text in texts}


def test_lenient_parsing_supports_additional_formats(spark, either_ansi_mode):
    days = [date(2016, 1, 1) + timedelta(days=offset) for offset in range(366)]
    full_formats = [
        "%B %d, %Y",
        "%d %b %Y",
        "%d%b%Y",
        "%b. %dth %Y (planned)",
        "%Y%m%d",
        "%d/%m/%Y",
    ]
    partial_formats = ["%B %Y", "%m/%Y", "%Y-%m", "%Y %b"]
    march_9_variants = [
        "MARCH 9 2015",
        "2015-Mar-09",
        "2015 March 9",
        "2015-Mar-09 10:30",
    ]
    march_9_variants += [
        "20150309T101112",
        "Monday, the 9th of March 2015",
        "9-Mar-2015 10:11:12",
    ]
    expected = {
        **{day.strftime("%m/%d/%Y"): (day, False) for day in days if day.day > 12},
        **{day.strftime(fmt): (day, False) for day in days for fmt in full_formats},
        **{
            day.strftime(fmt): (day.replace(day=1), True)
            for day in days
            for fmt in partial_formats
        },
        **dict.fromkeys(march_9_variants, (NINTH, False)),
        **{
            f"03/29/2015 {suffix}": (date(2015, 3, 29), False)
            for suffix in ("10:00 AM", "(planned)")
        },
        "Sept 9, 2015": (date(2015, 9, 9), False),
    }
    unparseable = [
        "Q3 2015",
        "maybe 2015",
        "February 30, 2015",
        "13/13/2015",
        "20151309",
        "9/3/15",
    ]
    unparseable += ["Mar-Apr 2015", "2015 Mar 10:30", "2015-03-09 (may change)"]
    expected |= dict.fromkeys(
        [*unparseable, "2015", "March", "201503091", "", None], (None, False)
    )

    df = create_text_df(spark, expected).selectExpr("text", "text AS day")
    parsed_df = dates.normalize_dates_assuming_day(df, {"day": "assumed"}, LENIENT)
    assert {text: tuple(parsed) for text, *parsed in parsed_df.collect()} == expected


def test_lenient_parsing_preserves_strictly_parseable_dates(spark):
    parsed_df = create_text_df(spark, make_malformed_dates()).select(
        "text", LENIENT.parse("text")
    )
    for text, parsed in parsed_df.collect():
        assert brute_force.parse_date(text, first_of_month=True) in (parsed, None)


def test_parsed_month_matches_month_name(spark):
    month_numbers = {"Jan": 1, "march": 3, "MAY": 5, "Sept": 9}
    expected_months = {
        separator.join(parts): month
        for name, month in month_numbers.items()
        for size in range(2, 6)
        for parts in itertools.permutations(
            [name, "2015", "07", "12", "20151106"], size
        )
        for separator in ("", " ", "-", ", ")
        if name in parts
    }
    parsed_rows = (
        create_text_df(spark, expected_months)
        .select("text", LENIENT.parse("text"))
        .collect()
    )
    assert {day.month == expected_months[text] for text, day in parsed_rows if day} == {
        True
    }


def test_parse_outcomes_match_brute_force(spark):
    texts = make_malformed_dates() + list(EXPECTED_DATES)
    outcomes_df = create_text_df(spark, texts).select(
        "text", FULL_DATES_ONLY.outcome("text")
    )
    assert dict(outcomes_df.collect()) == {
        text: brute_force.classify_date(text) for text in texts
    }


@settings(max_examples=10, deadline=None, database=None)
@given(
    days=st.lists(st.dates(min_value=date(1901, 1, 1)), min_size=20),
    separator=st.text(
        st.characters(codec="utf-8", exclude_characters="0123456789"), min_size=1
    ),
)
def test_dates_round_trip_with_any_separator(spark, days, separator):
    expected = {
        separator.join(day.isoformat().split("-")[::direction]): day
        for day in days
        for direction in (1, -1)
    }
    parsed_df = create_text_df(spark, expected).select(
        "text", FULL_DATES_ONLY.parse("text")
    )
    assert dict(parsed_df.collect()) == expected


@pytest.mark.parametrize(
    "options", [{"missing_day": "last"}, {"min_year": 99}, {"max_year": 1800}]
)
def test_rejects_invalid_policy_options(options):
    with pytest.raises(ValueError):
        DatePolicy(**options)


def test_normalize_dates_preserves_columns_and_is_idempotent(spark):
    df = create_df(spark, [("9.3.2015", "kept")], "a string, b string").toDF(
        "Start. `Date`", "year"
    )
    normalized_df = dates.normalize_dates(df, ["Start. `Date`"])
    renormalized_df = dates.normalize_dates(normalized_df, ["Start. `Date`"])
    assert renormalized_df.columns == df.columns
    assert collect_rows(renormalized_df) == [(NINTH, "kept")]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_elapsed_months_match_brute_force_in_any_time_zone(spark, zone):
    days = [date(2015, 10, 15) + timedelta(days=offset) for offset in range(0, 140)]
    pairs = list(itertools.product(days[::3] + days[-4:], repeat=2))
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        months = collect_rows(
            create_df(spark, pairs, "a date, b date").select(elapsed_months("a", "b"))
        )
    assert months == [(brute_force.months_between(*pair),) for pair in pairs]


@pytest.mark.parametrize("start, end, expected", [("a", "b", 1.01), ("b", "a", -1.01)])
def test_mean_duration_rounds_half_away_from_zero(spark, start, end, expected):
    base_date = date(2020, 1, 15)
    pairs = [(base_date, date(2020, 2, day)) for day in (2, 11, 19, 28)] * 49
    pairs += [(base_date, date(2020, month, 15)) for month in (2, 2, 2, 3)] + [
        (base_date, None)
    ]
    df = create_df(spark, pairs, "a date, b date").repartition(7)
    assert collect_rows(dates.mean_duration(df, start, end)) == [(expected, 200)]
