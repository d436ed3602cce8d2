"""Ingestion jobs for the raw CSV exports archived in a data folder's ``export_lines`` table.

Jobs that persist data write to ``output``, which defaults to a folder named after the job in the
cluster's shared folder. Each rerun writes a new versioned folder that supersedes the previous one
without deleting it. An interrupted run has no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsift import exports
from trialsift.operators.dates import with_duration
from trialsift.operators.profile import describe_typed
from trialsift.plans.inputs import cleaned_trials, raw_records
from trialsift.registry import DATE_FIELDS
from trialsift.sources.csv_files import CsvExport, read_csv, write_csv
from trialsift.sources.line_archive import restore_export
from trialsift.sources.store import SnapshotTable, VersionedFolder
from trialsift.sources.tables import read_table
from trialsift.sources.workspace import scratch_folder, persistent_folder


def _restore_archived_export(
    spark: SparkSession, data_dir: str, multiline: bool = False
) -> CsvExport:
    return restore_export(
        read_table(spark, data_dir, "export_lines"), multiline=multiline
    )


def trial_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis, from CSV files to the four answers and their contributing records."""
    return exports.analyze(spark, _restore_archived_export(spark, data_dir))


def inspect_export_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's first two raw lines to check its header and delimiter before loading."""
    return exports.inspect(read_table(spark, data_dir, "export_lines"))


def load_trials_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each line as a record of twelve string fields, keeping malformed records."""
    return exports.load(_restore_archived_export(spark, data_dir))


def load_trials_csv_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records in multiline mode, handling doubled quotes and quoted line breaks."""
    return _restore_archived_export(spark, data_dir, multiline=True).records()


def load_trials_csv_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file by its header names, allowing the column set and order to vary."""
    return exports.load_by_header(_restore_archived_export(spark, data_dir))


def load_trials_csv_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file with its own delimiter, skipping the first line only if it is a header."""
    return exports.load_mixed(read_table(spark, data_dir, "export_lines"))


def explore_trials_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export's size and each column's missing values, range and statistics."""
    return exports.explore(_restore_archived_export(spark, data_dir))


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from all values, with counts showing why a column remains a string."""
    return exports.infer_schema(_restore_archived_export(spark, data_dir))


def prepare_trials_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the export as a table with parsed dates, register view ``trials`` and return it."""
    output = output or persistent_folder(spark, "prepare_trials_table")
    return exports.prepare(_restore_archived_export(spark, data_dir), output)


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return malformed lines, and store the valid ones."""
    output = output or persistent_folder(spark, "quarantine_malformed_lines")
    return exports.validate(read_table(spark, data_dir, "export_lines"), output)


def reconcile_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's line counts to identify files worth requesting again."""
    return exports.reconcile(read_table(spark, data_dir, "export_lines"))


def trials_csv_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw records to CSV files with a header and read them back."""
    records = raw_records(spark, data_dir)
    output = output or persistent_folder(spark, "trials_csv_roundtrip")
    path = VersionedFolder(spark, output).next_path()
    write_csv(records, path)
    return read_csv(spark, path, records.schema)


def load_csv_inferred_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a CSV extract with schema inference, then store and profile the typed table.

    The extract contains each record's NCT number, enrollment, dates and duration.
    """
    enrollment = F.col("enrollment")
    months = F.col("duration_months")
    extract = with_duration(cleaned_trials(spark, data_dir), *DATE_FIELDS).select(
        "row_id",
        "nct_number",
        enrollment,
        F.when(enrollment.rlike(r"\A\d{1,9}\z"), enrollment).alias("participants"),
        *DATE_FIELDS,
        F.when(months.isNotNull(), F.format_string("%.8f", months)).alias(
            "duration_months"
        ),
    )
    path = scratch_folder(spark)
    write_csv(extract, path)
    table = SnapshotTable(
        spark, output or persistent_folder(spark, "load_csv_inferred_types")
    )
    return describe_typed(table.replace(read_csv(spark, path)))
