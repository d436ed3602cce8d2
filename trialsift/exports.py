"""End-to-end work on a CSV export: inspect, load, explore, store, validate and analyse it."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsift.analysis import Analysis, clean
from trialsift.functions.dates import FULL_DATES_ONLY, DatePolicy
from trialsift.operators import frequency, profile
from trialsift.operators.lines import (
    MALFORMED_KINDS,
    classify_lines,
    count_line_kinds,
    inspect_files,
    parse_by_header,
    parse_by_layout,
    parse_lines,
)
from trialsift.registry import (
    CATEGORY_FIELDS,
    DATE_FIELDS,
    FIELDS,
    HEADER_MARKERS,
    RECORD_SCHEMA,
    REQUIRED_FIELDS,
)
from trialsift.reporting import register_view, report
from trialsift.sources.csv_files import CsvExport
from trialsift.sources.store import SnapshotTable
from trialsift.sources.workspace import materialize


def inspect(lines: DataFrame) -> DataFrame:
    """Return each file's first two raw lines, its separator, and whether it has a header."""
    return inspect_files(lines, HEADER_MARKERS)


def load(export: CsvExport) -> DataFrame:
    """Load the records as strings, warning about files with an unexpected header or separator."""
    headers = register_view(export.headers(), "export_headers")
    unexpected = headers.filter(~F.col("is_expected")).drop("is_expected")
    report(unexpected, "unexpected_headers", logging.WARNING)
    return export.records()


def load_by_header(export: CsvExport) -> DataFrame:
    """Load single-line records from files whose columns or column order differ.

    Fields are mapped using each file's own header; values of unrecognised columns are kept in
    ``other_fields``. Reports missing value counts for all fields in one row, ``missing_by_field``.
    """
    headers = export.headers()
    records = materialize(
        parse_by_header(export.record_lines(), headers, FIELDS, export.separator)
    )
    report(profile.missing_counts_wide(records, FIELDS), "missing_by_field")
    return records


def load_mixed(lines: DataFrame) -> DataFrame:
    """Load records from files with mixed separators, with or without a header."""
    return parse_by_layout(lines, RECORD_SCHEMA, HEADER_MARKERS)


def explore(export: CsvExport) -> DataFrame:
    """Profile each field by position: header name, missing values, range and statistics.

    Registers the records as the view ``export_records`` using the header's column names, and
    reports ``export_schema``, ``export_shape`` and ``export_value_counts``.
    """
    header_names = export.column_names()
    records = export.records().select(*FIELDS)
    column_mapping = dict(zip(FIELDS, _to_column_names(header_names), strict=True))
    renamed_records = register_view(
        records.toDF(*column_mapping.values()), "export_records"
    )
    report(profile.schema_table(renamed_records), "export_schema")
    report(profile.table_shape(renamed_records), "export_shape")
    category_columns = [column_mapping[field] for field in CATEGORY_FIELDS]
    sort_order = ["column_name", F.desc("n"), "value"]
    value_counts = frequency.frequency_tables(renamed_records, category_columns)
    report(value_counts, "export_value_counts", order=sort_order)
    return _with_field_positions(profile.describe_text(records), header_names).select(
        "position",
        "column_name",
        "n_rows",
        (F.col("n_rows") - F.col("n")).alias("n_missing"),
        "min_value",
        "max_value",
        "mean",
        "stddev",
    )


def infer_schema(export: CsvExport) -> DataFrame:
    """Infer a type that fits all values at each field position, and count numbers and dates."""
    inferred_types = profile.infer_types(export.records(), FIELDS)
    return _with_field_positions(inferred_types, export.column_names()).select(
        "position",
        "column_name",
        "inferred_type",
        F.lit(True).alias("nullable"),
        "n_values",
        "n_numbers",
        "n_dates",
    )


def prepare(
    export: CsvExport, output: str, policy: DatePolicy = FULL_DATES_ONLY
) -> DataFrame:
    """Write all records with parsed dates to ``output`` and register it as the view ``trials``."""
    trials = SnapshotTable(export.spark, output).replace(
        clean(export.records(), policy)
    )
    return register_view(trials, "trials")


def validate(lines: DataFrame, output: str) -> DataFrame:
    """Parse valid lines into ``output/records`` and write malformed ones to ``output/quarantine``.

    Returns the quarantined lines with their rejection reasons.
    """
    spark = lines.sparkSession
    classified_lines = classify_lines(lines, len(FIELDS))
    valid_lines = classified_lines.filter(F.col("kind") == "sound")
    malformed_lines = classified_lines.filter(
        F.col("kind").isin(*MALFORMED_KINDS)
    ).select(
        "file_id", "line_no", F.col("kind").alias("reason"), "n_fields", "line_text"
    )
    SnapshotTable(spark, f"{output}/records").replace(
        parse_lines(valid_lines, RECORD_SCHEMA)
    )
    return SnapshotTable(spark, f"{output}/quarantine").replace(malformed_lines)


def reconcile(lines: DataFrame) -> DataFrame:
    """Count each file's lines by kind: blank, header, valid, and each malformed kind."""
    return count_line_kinds(classify_lines(lines, len(FIELDS)))


def analyze(
    spark: SparkSession,
    source: str | CsvExport,
    policy: DatePolicy = FULL_DATES_ONLY,
    analysis_factory: Callable[[DataFrame], Analysis] = Analysis,
) -> DataFrame:
    """Answer the four standard questions, or variants of them, for the export at ``source``.

    Text and dates are parsed once, into a columnar copy that backs the views ``trials`` and
    ``q1_filtered`` to ``q4_filtered``. Reports ``unexpected_headers``, ``missing_values``,
    ``empty_records`` (records that no question can use) and ``empty_record_count``.
    """
    export = CsvExport(spark, source) if isinstance(source, str) else source
    raw_date_columns = {f"{name}_text": F.col(name) for name in DATE_FIELDS}
    cleaned = materialize(clean(load(export).withColumns(raw_date_columns), policy))
    raw_records = cleaned.withColumns(
        {name: F.col(f"{name}_text") for name in DATE_FIELDS}
    )
    report(profile.missing_counts(raw_records, FIELDS), "missing_values")
    analysis = analysis_factory(cleaned.drop(*raw_date_columns))
    report_empty_records(analysis.trials)
    analysis.register_views()
    return analysis.summary()


def report_empty_records(trials: DataFrame) -> DataFrame:
    """Report and return the cleaned records in which all required fields are missing."""
    empty_records = report(
        profile.rows_missing_all(trials, REQUIRED_FIELDS), "empty_records"
    )
    report(empty_records.agg(F.count("*").alias("n_rows")), "empty_record_count")
    return empty_records


def _to_column_names(header_names: Sequence[str | None]) -> list[str]:
    """Convert header names to column names, suffixing missing or duplicate ones by position."""
    lower_names = [(name or "").lower() for name in header_names]
    return [
        (
            name
            if name and lower_names.count(name.lower()) == 1
            else f"{name or 'column'} #{position}"
        )
        for position, name in enumerate(header_names, start=1)
    ]


def _with_field_positions(
    field_stats: DataFrame, header_names: Sequence[str | None]
) -> DataFrame:
    """Add each field's position to a profile and replace its name with the header name."""
    position = F.array_position(F.lit(list(FIELDS)), F.col("column_name")).cast("int")
    header_name = F.element_at(
        F.lit(list(header_names)).cast("array<string>"), position
    )
    return field_stats.withColumns({"position": position, "column_name": header_name})
