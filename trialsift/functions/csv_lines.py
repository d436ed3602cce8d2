"""Column expressions for inspecting raw CSV lines without a CSV parser.

Two dialects are supported. In *single-line* mode, a field's opening quote escapes commas up to the
next quote or the end of the line, and doubling a quote does not escape it. In *multiline* mode,
doubled quotes are literal text and a quoted field may span lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialsift.functions.columns import ColumnOrName, col
from trialsift.functions.text import literal_pattern, count_occurrences

# The separators that exports use, in tie-breaking order.
SEPARATORS = {"comma": ",", "pipe": "|", "semicolon": ";", "tab": "\t"}

# Spark fails the whole load if a record has more fields than its configured limit, by default
# 20,480. A limit much higher than this one makes the parser several times slower.
MAX_FIELDS = 100_000

_QUOTED_TEXT = r'"(?:[^"]++|"")*+'


def is_blank_line(line: ColumnOrName) -> Column:
    """Return true if a line is empty or contains only spaces."""
    return F.ltrim(col(line)) == ""


def most_frequent_separator(line: ColumnOrName) -> Column:
    """Return the name of the most frequent separator in a line, or null if none occurs."""
    counts = {
        name: count_occurrences(line, character)
        for name, character in SEPARATORS.items()
    }
    max_count = F.greatest(*counts.values(), F.lit(1))
    return F.coalesce(
        *[F.when(count == max_count, name) for name, count in counts.items()]
    )


def infer_separator(line: ColumnOrName, n_fields: int) -> Column:
    """Infer which separator yields ``n_fields``, falling back to the most frequent, then comma."""
    candidates = [
        F.when(is_well_formed(line, n_fields, character), name)
        for name, character in SEPARATORS.items()
    ]
    return F.coalesce(*candidates, most_frequent_separator(line), F.lit("comma"))


def is_well_formed(line: ColumnOrName, n_fields: int, separator: str = ",") -> Column:
    """Check for exactly ``n_fields`` fields and no unclosed quote (single-line mode)."""
    return col(line).rlike(rf"\A{_fields_pattern(n_fields, separator)}\z")


def drop_extra_fields(
    line: ColumnOrName, n_fields: int, separator: str = ","
) -> Column:
    """Truncate a line to its first ``n_fields`` fields (single-line mode)."""
    return F.regexp_replace(
        col(line), rf"(?s)\A({_fields_pattern(n_fields, separator)}).*", "$1"
    )


def _fields_pattern(n_fields: int, separator: str) -> str:
    sep = literal_pattern(separator)
    field_pattern = f'(?:"[^"]*+"|(?!"))[^{sep}]*+'
    return f"(?:{field_pattern}{sep}){{{n_fields - 1}}}{field_pattern}"


def mask_quoted_fields(line: ColumnOrName) -> Column:
    """Mask quoted text and prepend a comma, leaving one comma per field (single-line mode).

    Quoted text is replaced with ``_``, or with ``"_`` if the quote is never closed.
    """
    prefixed_line = F.concat(F.lit(","), col(line))
    masked_line = F.regexp_replace(prefixed_line, ',"[^"]*+"|,(")[^"]*+', ",$1_")
    return F.when(col(line).contains('"'), masked_line).otherwise(prefixed_line)


def has_open_quote(masked_line: ColumnOrName) -> Column:
    """Return true if the last field in ``mask_quoted_fields`` output has an unclosed quote."""
    return col(masked_line).endswith(',"_')


def field_count(masked_line: ColumnOrName) -> Column:
    """Count the fields in ``mask_quoted_fields`` output, including empty ones."""
    return count_occurrences(masked_line, ",")


def split_fields(line: ColumnOrName, separator: str = ",") -> Column:
    """Split a line into any number of fields, with null for empty ones (single-line mode)."""
    sep = literal_pattern(separator)
    # A field's value starts after its opening quote, unless text follows the closing quote.
    field_pattern = (
        rf'{sep}(?:"(?=[^"]*+"?+(?:{sep}|\z)))?+((?<=")[^"]*+|(?:"[^"]*+")?+[^{sep}]*+)'
    )
    fields = F.regexp_extract_all(
        F.concat(F.lit(separator), col(line)), F.lit(field_pattern), 1
    )
    return F.transform(fields, lambda text: F.when(text != "", text))


def ends_in_quotes(
    line: ColumnOrName, separator: str, starts_in_quotes: bool = False
) -> Column:
    """Return true if a quoted field is still open at the end of the line (multiline mode)."""
    line, sep = col(line), literal_pattern(separator)
    closed_field = f'(?:{_QUOTED_TEXT}"|(?!"))[^{sep}]*+{sep}'
    text = F.concat(F.lit('"'), line) if starts_in_quotes else line
    is_open = text.rlike(rf"\A(?:{closed_field})*+{_QUOTED_TEXT}\z")
    return F.when(line.contains('"'), is_open).otherwise(starts_in_quotes)


def continuation_field_bound(line: ColumnOrName, separator: str) -> Column:
    """Return an upper bound on the fields a continuation line adds to a record (multiline mode).

    The result is null if any record that continues onto the line must end there.
    """
    has_closing_quote = F.replace(col(line), F.lit('""')).contains('"')
    max_added_fields = F.when(
        has_closing_quote, count_occurrences(line, separator)
    ).otherwise(0)
    return F.when(
        ends_in_quotes(line, separator, starts_in_quotes=True), max_added_fields
    )
