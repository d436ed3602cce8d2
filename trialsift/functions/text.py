"""Helpers for searching and comparing strings, and splitting multi-value fields into items."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialsift.functions.columns import ColumnOrName, any_of, col, is_non_empty

LIST_DELIMITER = "|"


def literal_pattern(text: str) -> str:
    """Escape ``text`` so that it matches literally in a Java regular expression."""
    return "".join("\\" + char if char in r"\.[]{}()*+-?^$|" else char for char in text)


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def contains_any(
    text: ColumnOrName, terms: Iterable[str], ignore_case: bool = False
) -> Column:
    """Return true where a string contains any term literally; ``ignore_case`` is ASCII-only."""
    text = col(text)
    if ignore_case:
        unique_terms = dict.fromkeys(
            term.lower() if term.isascii() else term for term in terms
        )
        return any_of(
            text.rlike("(?i)" + literal_pattern(term)) for term in unique_terms
        )
    return any_of(text.contains(term) for term in terms)


def count_occurrences(text: ColumnOrName, substring: str) -> Column:
    """Count the non-overlapping occurrences of ``substring`` in a string."""
    text = col(text)
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring.encode())).cast("int")


def split_list(text: ColumnOrName, delimiter: str = LIST_DELIMITER) -> Column:
    """Split a delimited list without trimming elements or dropping empty ones."""
    return F.split(col(text), literal_pattern(delimiter))


def count_list_elements(text: ColumnOrName, delimiter: str = LIST_DELIMITER) -> Column:
    """Count the elements of a delimited list without splitting it; 0 if it is null or empty."""
    return F.when(is_non_empty(text), count_occurrences(text, delimiter) + 1).otherwise(
        0
    )


def distinct_items(text: ColumnOrName, delimiter: str = LIST_DELIMITER) -> Column:
    """Split a delimited list into distinct, trimmed, non-empty items, preserving order."""
    trimmed = F.transform(split_list(text, delimiter), lambda item: F.trim(item))
    return F.array_distinct(F.array_remove(trimmed, ""))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase a string, collapse runs of spaces and tabs, and trim it."""
    return F.trim(F.regexp_replace(F.lower(col(text)), "[ \t]+", " "))


def normalize_code(text: ColumnOrName) -> Column:
    """Convert to upper snake case: ``Active, not recruiting`` becomes ``ACTIVE_NOT_RECRUITING``."""
    return F.btrim(F.regexp_replace(F.upper(col(text)), "[ \t,_-]+", "_"), F.lit("_"))


def text_shape(text: ColumnOrName) -> Column:
    """Return a format mask: ``9`` for each ASCII digit and ``a`` for each run of ASCII letters."""
    return F.translate(
        F.regexp_replace(col(text), "[A-Za-z]+", "a"), "012345678", "9" * 9
    )
