"""Naive Python reference implementations of the library's rules, used to verify Spark results."""

import calendar
import re
from datetime import date

RECORD_FIELD_COUNT = 12


def parse_date(text, first_of_month=False, min_year=1901, max_year=9999):
    numbers = [int(digits) for digits in re.findall("[0-9]+", text or "")]
    if first_of_month and len(numbers) == 2 and numbers[0] >= min_year:
        numbers.append(1)
    if len(numbers) < 3:
        return None
    year, month, day = numbers[:3] if numbers[0] >= min_year else numbers[2::-1]
    try:
        return date(year, month, day) if min_year <= year <= max_year else None
    except (ValueError, OverflowError):
        return None


def classify_date(text):
    numbers = [int(digits) for digits in re.findall("[0-9]+", text or "")]
    if parse_date(text):
        return "parsed"
    if not text:
        return "missing"
    if parse_date(text, first_of_month=True):
        return "no_day"
    if len(numbers) < 3:
        return "too_few_numbers"
    return "no_year" if max(numbers[0], numbers[2]) <= 1900 else "impossible"


def months_between(start, end):
    both_month_ends = all(
        dt.day == calendar.monthrange(dt.year, dt.month)[1] for dt in (start, end)
    )
    whole_months = 12 * (end.year - start.year) + end.month - start.month
    return round(
        whole_months + (0 if both_month_ends else (end.day - start.day) / 31), 8
    )


def items(text):
    return [item for part in (text or "").split("|") if (item := part.strip(" "))]


def to_record(fields):
    return tuple(
        field or None
        for field in (fields + [""] * RECORD_FIELD_COUNT)[:RECORD_FIELD_COUNT]
    )


def split_line(line, separator=","):
    """Parse a single line and return its fields and whether it has an unclosed quote."""
    fields, start = [], 0
    while True:
        quoted = line.startswith('"', start)
        closing_pos = line.find('"', start + 1) if quoted else start
        if closing_pos < 0:
            return [*fields, line[start + 1 :]], True
        separator_pos = line.find(separator, closing_pos)
        end = len(line) if separator_pos < 0 else separator_pos
        fully_quoted = quoted and end == closing_pos + 1
        fields.append(
            line[start + 1 : closing_pos] if fully_quoted else line[start:end]
        )
        if separator_pos < 0:
            return fields, False
        start = separator_pos + 1


def load_by_line(lines):
    non_blank_lines = [line for line in lines if line.strip(" ")]
    return [to_record(split_line(line)[0]) for line in non_blank_lines[1:]]


def components(edges):
    """Return the graph's connected components as sets of nodes."""
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, {left}) | component_by_node.get(
            right, {right}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}
