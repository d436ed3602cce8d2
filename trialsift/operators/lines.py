"""Validate and parse raw export lines, given as ``file_id``, ``line_no`` and ``line_text``."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialsift.functions.columns import all_of
from trialsift.functions.csv_lines import (
    MAX_FIELDS,
    SEPARATORS,
    split_fields,
    field_count,
    infer_separator,
    has_open_quote,
    is_blank_line,
    is_well_formed,
    mask_quoted_fields,
    most_frequent_separator,
    drop_extra_fields,
)
from trialsift.operators.skew import LookupTable
from trialsift.sources.workspace import materialize

# Reasons a line would load as a malformed record, in the order they are checked.
MALFORMED_KINDS = ("repeated_header", "open_quote", "too_few_fields", "too_many_fields")
LINE_KINDS = ("blank", "header", "sound", *MALFORMED_KINDS)


def first_lines(lines: DataFrame, n: int) -> DataFrame:
    """Return each file's first ``n`` lines, numbered by ``place``. Only candidates are shuffled."""
    row_number = F.row_number().over(Window.partitionBy("file_id").orderBy("line_no"))
    return lines.withColumn("place", row_number).filter(F.col("place") <= n)


def inspect_files(lines: DataFrame, header_markers: Sequence[str]) -> DataFrame:
    """Return each file's first two lines, separator, and whether line one has all the markers."""
    previews = (
        first_lines(lines, 2)
        .groupBy("file_id")
        .agg(
            F.max(F.when(F.col("place") == 1, F.col("line_text"))).alias("first_line"),
            F.max(F.when(F.col("place") == 2, F.col("line_text"))).alias("second_line"),
        )
    )
    return previews.withColumns(
        {
            "separator": most_frequent_separator("first_line"),
            "has_header": _contains_all("first_line", header_markers),
        }
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line as ``file_id``, ``header_no`` and ``header``."""
    numbered_line = F.struct(
        F.col("line_no").alias("header_no"), F.col("line_text").alias("header")
    )
    lines_by_file = lines.filter(~is_blank_line("line_text")).groupBy("file_id")
    return lines_by_file.agg(F.min(numbered_line).alias("first")).select(
        "file_id", "first.*"
    )


def classify_lines(lines: DataFrame, expected_fields: int) -> DataFrame:
    """Add each line's ``kind``, one of ``LINE_KINDS``, and its field count ``n_fields``."""
    header_lookup = LookupTable(materialize(file_headers(lines)), ["file_id"])
    n_fields = field_count(mask_quoted_fields("line_text"))
    kind = (
        F.when(is_blank_line("line_text"), "blank")
        .when(F.col("line_no") == F.col("header_no"), "header")
        .when(F.col("line_text") == F.col("header"), "repeated_header")
        .when(is_well_formed("line_text", expected_fields), "sound")
        .when(has_open_quote(mask_quoted_fields("line_text")), "open_quote")
        .when(n_fields < expected_fields, "too_few_fields")
        .otherwise("too_many_fields")
    )
    joined = header_lookup.join(lines, "left", spread_by=["line_no"])
    return joined.select(*lines.columns, kind.alias("kind"), n_fields.alias("n_fields"))


def count_line_kinds(classified: DataFrame) -> DataFrame:
    """Count each file's lines, in total as ``n_lines`` and per kind as ``n_<kind>``."""
    counts = classified.groupBy("file_id", "kind").agg(F.count("*").alias("n"))
    kind_counts = {
        kind: F.when(F.col("kind") == kind, F.col("n")).otherwise(0)
        for kind in LINE_KINDS
    }
    return counts.groupBy("file_id").agg(
        F.sum("n").alias("n_lines"),
        *[F.sum(n).alias(f"n_{kind}") for kind, n in kind_counts.items()],
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line independently as CSV with ``schema``, keeping ``file_id`` and ``line_no``."""
    return lines.select(
        "file_id", "line_no", F.inline(F.array(parse_line_fields(schema, ",")))
    )


def parse_by_layout(
    lines: DataFrame, schema: StructType, header_markers: Sequence[str]
) -> DataFrame:
    """Parse like ``parse_lines``, inferring each file's separator from its first non-blank line.

    If that line contains all the markers it is a header, and is dropped along with any duplicates.
    """
    layouts = file_headers(lines).select(
        "file_id",
        infer_separator("header", len(schema)).alias("separator"),
        F.when(_contains_all("header", header_markers), F.col("header")).alias(
            "header"
        ),
    )
    non_blank_lines = lines.filter(~is_blank_line("line_text"))
    joined = LookupTable(materialize(layouts), ["file_id"]).join(
        non_blank_lines, "inner", ["line_no"]
    )
    parse_exprs = [
        F.when(F.col("separator") == name, parse_line_fields(schema, separator))
        for name, separator in SEPARATORS.items()
    ]
    records = joined.filter(~F.col("line_text").eqNullSafe(F.col("header")))
    return records.select(
        "file_id", "line_no", F.inline(F.array(F.coalesce(*parse_exprs)))
    )


def parse_by_header(
    lines: DataFrame, headers: DataFrame, fields: Sequence[str], separator: str = ","
) -> DataFrame:
    """Parse each line into ``fields``, mapping columns by name using its file's ``header``.

    Header names are trimmed and lowercased, with spaces replaced by underscores. For duplicate
    names the leftmost is used. Values of all unmapped columns are collected in ``other_fields``.
    """

    def normalize_name(name: Column) -> Column:
        return F.translate(
            F.trim(name), string.ascii_uppercase + " ", string.ascii_lowercase + "_"
        )

    names = F.col("names")
    indices = F.col("places")
    values = F.col("values")
    index_exprs = [
        F.array_position(F.transform(names, normalize_name), name) - 1
        for name in fields
    ]
    layouts = (
        headers.select("file_id", split_fields("header", separator).alias("names"))
        .withColumn("places", F.array(*index_exprs).cast("array<int>"))
        .withColumn(
            "others", F.array_except(F.sequence(F.lit(0), F.size(names) - 1), indices)
        )
    )
    joined = LookupTable(materialize(layouts), ["file_id"]).join(
        lines, "inner", ["line_text"]
    )
    other_fields = F.transform(
        F.filter("others", lambda index: F.get(values, index).isNotNull()),
        lambda index: F.struct(
            names[index].alias("name"), values[index].alias("value")
        ),
    )
    return joined.withColumn("values", split_fields("line_text", separator)).select(
        "file_id",
        *[F.get(values, indices[i]).alias(name) for i, name in enumerate(fields)],
        other_fields.alias("other_fields"),
    )


def _contains_all(column: str, markers: Sequence[str]) -> Column:
    return all_of(F.col(column).contains(marker) for marker in markers)


def parse_line_fields(schema: StructType, separator: str) -> Column:
    """Parse ``line_text`` into a struct, dropping extra fields if it could exceed ``maxColumns``."""
    line = F.col("line_text")
    short_line = F.when(F.octet_length(line) < MAX_FIELDS, line)
    text = short_line.otherwise(drop_extra_fields(line, len(schema), separator))
    return F.from_csv(
        text, schema.toDDL(), {"sep": separator, "maxColumns": str(MAX_FIELDS)}
    )
