"""Column expressions for parsing mixed-format dates and computing date differences."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialsift.functions.columns import ColumnOrName, col

_SHORTEST_FULL_DATE = len("2015-3-9")
_DAY_OR_MONTH = r"0*+(\d{1,2}+)"
_MONTH = r"0*+(1[0-2]|[1-9])"

# English month names, which may be abbreviated to three letters (September also to four).
_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
_SHORT_NAMES = [name[:3] for name in _MONTH_NAMES]
_MONTH_NAME_PATTERN = (
    "(?i:(?<![a-z])(?:"
    + "|".join([*_MONTH_NAMES, "sept", *_SHORT_NAMES])
    + ")(?![a-z]))"
)
_SEPARATOR_PATTERN = r"[^\p{Alnum}]*+"
_ORDINAL = rf"{_DAY_OR_MONTH}(?!\d)(?i:st|nd|rd|th)?+(?i: of)?+"


def _min_year_pattern(min_year: int) -> str:
    """Build a regex that matches four-digit numbers greater than or equal to ``min_year``."""
    digits = str(min_year)
    greater_patterns = [
        digits[:index] + f"[{int(digit) + 1}-9]" + r"\d" * (3 - index)
        for index, digit in enumerate(digits)
        if digit != "9"
    ]
    return "(?:" + "|".join([*greater_patterns, digits]) + ")"


def _parse_with_month_name(
    text: Column, layout: str, replacement: str, fallback: Column
) -> Column:
    """Parse a date containing a month name, or return ``fallback`` if there is no month name.

    In ``replacement``, ``$1`` is the month number. The result is null if the string names two
    months, or if it does not match ``layout``, since its digits might indicate a different month.
    """

    def parse_date(text: Column) -> Column:
        month_names = F.array_join(
            F.regexp_extract_all(text, F.lit(_MONTH_NAME_PATTERN), 0), ","
        )
        abbreviations = F.lower(F.regexp_replace(month_names, r"(?<=\w{3})\w+", ""))
        month = F.find_in_set(abbreviations, F.lit(",".join(_SHORT_NAMES)))
        return _parse_with_layout(
            F.concat_ws(" ", month, text), rf"(\d++)(?:{layout})", replacement
        )

    # A higher-order function keeps this rare case out of codegen, so generated code stays small.
    parsed = F.transform(F.array(text), parse_date)[0]
    return F.when(
        text.rlike("[A-Za-z]") & text.rlike(_MONTH_NAME_PATTERN), parsed
    ).otherwise(fallback)


def _parse_with_layout(text: Column, layout: str, replacement: str) -> Column:
    """Parse a date from a string whose first numbers match ``layout``, or return null.

    ``replacement`` orders the layout's capture groups as year, month, day. Unmatched groups
    expand to nothing, so ``$1$6`` is the year from either of two alternatives, and a string that
    matches neither is left without a year and fails the cast.
    """
    return F.regexp_replace(
        text, rf"(?s)\A\D*+(?:{layout})(?!\d).*|.+", replacement
    ).try_cast("date")


@dataclass(frozen=True)
class DatePolicy:
    """Rules for parsing strings as dates.

    Only runs of ASCII digits are considered. The first three are year, month and day if the
    first is a year, otherwise day, month and year. Month-first is not tried, as it is ambiguous
    with day-first. Anything that is not a valid date from ``min_year`` to ``max_year``
    becomes null; parsing never raises an error.

    With ``missing_day="first"``, a string with only a year and a month defaults to day 1.

    With ``lenient``, month names take precedence over digits: ``March 9, 2015``,
    ``9 Mar 2015``, ``2015-Mar-09`` and, for a missing day, ``March 2015``. Other strings that are
    still unparsed are tried as ``20150309``, ``03/29/2015`` and ``03/2015``.
    """

    missing_day: Literal["drop", "first"] = "drop"
    min_year: int = 1901
    max_year: int = 9999
    lenient: bool = False

    def __post_init__(self) -> None:
        if self.missing_day not in ("drop", "first"):
            raise ValueError(
                f"missing_day must be 'drop' or 'first', not {self.missing_day!r}"
            )
        if not 1000 <= self.min_year <= self.max_year <= 9999:
            raise ValueError(
                "min_year and max_year must be four-digit years, in this order"
            )

    @property
    def _year(self) -> str:
        upper_bound = (
            f"(?!{_min_year_pattern(self.max_year + 1)})"
            if self.max_year < 9999
            else ""
        )
        return upper_bound + _min_year_pattern(self.min_year)

    def parse(self, text: ColumnOrName) -> Column:
        """Parse a string as a date under this policy, or return null."""
        if self.missing_day == "first":
            return F.coalesce(self.full_date(text), self.month_start(text))
        return self.full_date(text)

    def full_date(self, text: ColumnOrName) -> Column:
        """Parse a string with a year, month and day, or return null."""
        text = col(text)
        year = self._year
        part = _DAY_OR_MONTH
        year_first = rf"0*+({year})\D++{part}\D++{part}"
        day_first = rf"{part}\D++{part}\D++0*+({year})"
        reordered = F.concat_ws(
            "-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)
        )
        fallback = _parse_with_layout(
            text, f"{year_first}|{day_first}", "$1$6-$2$5-$3$4"
        )
        # Fast path: the two common layouts cover nearly all the data and skip the regex rewrite.
        date = (
            F.when(text.rlike(rf"\A{year}-\d\d-\d\d\z"), text.try_cast("date"))
            .when(text.rlike(rf"\A\d\d/\d\d/{year}\z"), reordered.try_cast("date"))
            .otherwise(fallback)
        )
        if self.lenient:
            numeric_layouts = rf"{part}\D++{part}\D++({year})|({year})(\d\d)(\d\d)"
            numeric_date = F.coalesce(
                date, _parse_with_layout(text, numeric_layouts, "$3$4-$1$5-$2$6")
            )
            named_layouts = (
                rf"\D*?{_MONTH_NAME_PATTERN}{_SEPARATOR_PATTERN}{_ORDINAL}{_SEPARATOR_PATTERN}({year})"
                rf"|\D++{_ORDINAL}{_SEPARATOR_PATTERN}{_MONTH_NAME_PATTERN}{_SEPARATOR_PATTERN}({year})"
                rf"|\D++({year}){_SEPARATOR_PATTERN}{_MONTH_NAME_PATTERN}{_SEPARATOR_PATTERN}{part}(?!:)"
            )
            date = _parse_with_month_name(
                text, named_layouts, "$3$5$6-$1-$2$4$7", numeric_date
            )
        return F.when(F.octet_length(text) >= _SHORTEST_FULL_DATE, date)

    def month_start(self, text: ColumnOrName) -> Column:
        """Parse a string with only a year and month as the first of that month, or return null."""
        text, year = col(text), self._year
        date = _parse_with_layout(text, rf"0*+({year})\D++{_MONTH}\D*+\z", "$1-$2-1")
        if not self.lenient:
            return date
        # A small number preceded by letters, as in "Q3 2015", is not necessarily a month.
        unprefixed_text = F.when(~text.rlike(r"\A\D*?[A-Za-z]"), text)
        month_first = _parse_with_layout(
            unprefixed_text, rf"{_MONTH}\D++({year})\D*+\z", "$2-$1-1"
        )
        named_layouts = rf"(?:\D*?{_MONTH_NAME_PATTERN}{_SEPARATOR_PATTERN}({year})|\D++({year}){_SEPARATOR_PATTERN}{_MONTH_NAME_PATTERN})\D*+\z"
        return _parse_with_month_name(
            text, named_layouts, "$2$3-$1-1", F.coalesce(date, month_first)
        )

    def outcome(self, text: ColumnOrName) -> Column:
        """Return ``parsed`` if a string parses as a date, otherwise the first failure reason."""
        text = col(text)
        at_least_min_year = rf"0*+(?:\d{{5}}|{_min_year_pattern(self.min_year)})"
        return (
            F.when(self.parse(text).isNotNull(), "parsed")
            .when(text.isNull() | (text == ""), "missing")
            .when(self.month_start(text).isNotNull(), "no_day")
            .when(~text.rlike(r"\A\D*+\d++\D++\d++\D++\d"), "too_few_numbers")
            .when(
                ~text.rlike(rf"\A\D*+(?:\d++\D++\d++\D++)?{at_least_min_year}"),
                "no_year",
            )
            .otherwise("impossible")
        )


FULL_DATES_ONLY = DatePolicy(missing_day="drop")
FIRST_OF_MONTH = DatePolicy(missing_day="first")
LENIENT = DatePolicy(missing_day="first", lenient=True)


def iso_date(text: ColumnOrName) -> Column:
    """Parse a string in strict ``yyyy-MM-dd`` format, or return null."""
    text = col(text)
    well_formed = (F.octet_length(text) == 10) & text.rlike(
        r"\A(?!0000)\d{4}-\d\d-\d\d\z"
    )
    return F.when(well_formed, text.try_cast("date"))


def elapsed_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the months between two dates to eight decimals; negative if ``end`` is earlier.

    Fractional months assume 31 days. The result is a whole number if both dates are month ends.
    """
    return F.months_between(col(end), col(start))
