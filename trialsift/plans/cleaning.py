"""Jobs that clean dates and categories, repair records and report remaining data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsift import curation
from trialsift.functions.columns import with_pushdown_barrier
from trialsift.functions.dates import LENIENT
from trialsift.operators import categories, dates, versions
from trialsift.plans.inputs import cleaned_trials, raw_records
from trialsift.registry import CATEGORY_FIELDS, DATE_FIELDS, MIN_ROWS
from trialsift.repair import DAMAGE_KINDS, repair_records
from trialsift.reporting import register_view, report
from trialsift.sources.store import SnapshotTable
from trialsift.sources.tables import has_table, read_table
from trialsift.sources.workspace import persistent_folder

_DAY_ASSUMED_FLAGS = {
    "start_date": "start_day_assumed",
    "completion_date": "completion_day_assumed",
}


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with the two mixed-format date columns parsed as dates."""
    return cleaned_trials(spark, data_dir)


def normalize_dates_first_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's dates, imputing and flagging a missing day as the first of the month."""
    parsed_df = dates.normalize_dates_assuming_day(
        raw_records(spark, data_dir), _DAY_ASSUMED_FLAGS
    )
    return parsed_df.select("row_id", *_DAY_ASSUMED_FLAGS, *_DAY_ASSUMED_FLAGS.values())


def normalize_dates_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates, also accepting month names, compact dates and unambiguous month-first dates."""
    parsed_df = dates.normalize_dates_assuming_day(
        raw_records(spark, data_dir), _DAY_ASSUMED_FLAGS, LENIENT
    )
    return parsed_df.select("row_id", *_DAY_ASSUMED_FLAGS, *_DAY_ASSUMED_FLAGS.values())


def implausible_trial_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with parseable but implausible dates, which distort the mean duration."""
    trials_df = with_pushdown_barrier(cleaned_trials(spark, data_dir), DATE_FIELDS)
    checked_df = trials_df.withColumn("date_problem", curation.date_problem())
    invalid_df = checked_df.filter(F.col("date_problem").isNotNull())
    return invalid_df.select("row_id", "nct_number", *DATE_FIELDS, "date_problem")


def normalize_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's enrollment text into a participant count and its precision."""
    return curation.with_participants(
        raw_records(spark, data_dir).select("row_id", "enrollment")
    )


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats in the date columns and count the parseable values for each."""
    return dates.profile_date_formats(raw_records(spark, data_dir), DATE_FIELDS)


def date_loss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why dates are null after cleaning: missing value, missing day or parse failure."""
    return dates.count_parse_outcomes(raw_records(spark, data_dir), DATE_FIELDS)


def quarantine_rare_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return rows with a category value that occurs in fewer than eight rows.

    These rows are written to ``output/quarantine``, and the rest unchanged to ``output/records``.
    """
    output = output or persistent_folder(spark, "quarantine_rare_categories")
    records_df = raw_records(spark, data_dir)
    flagged_df = categories.flag_rare_values(
        records_df, CATEGORY_FIELDS, MIN_ROWS, "row_id"
    )
    is_valid = F.col("rare_columns") == ""
    SnapshotTable(spark, f"{output}/records").replace(
        flagged_df.filter(is_valid).drop("rare_columns")
    )
    quarantine_df = flagged_df.filter(~is_valid).select(
        "row_id", *CATEGORY_FIELDS, "rare_columns"
    )
    return SnapshotTable(spark, f"{output}/quarantine").replace(quarantine_df)


def invalid_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List category values that are not registry codes, with the possible source field of each."""
    codes_df = read_table(spark, data_dir, "registry_codes")
    return categories.count_invalid_codes(
        raw_records(spark, data_dir), CATEGORY_FIELDS, codes_df
    )


def standardize_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map categories to registry codes, correcting misspellings and clearing unmatched values."""
    records_df = raw_records(spark, data_dir).select("row_id", *CATEGORY_FIELDS)
    codes_df = read_table(spark, data_dir, "registry_codes")
    return categories.standardize_codes(records_df, CATEGORY_FIELDS, codes_df)


def repair_shifted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with shifted columns realigned and split records merged."""
    codes_df = read_table(spark, data_dir, "registry_codes")
    return repair_records(raw_records(spark, data_dir), codes_df)


def repair_records_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``repair_shifted_records``, but merge fragments that are adjacent in the load log."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("registry_codes", "record_sources")
    )
    return repair_records(raw_records(spark, data_dir), *tables)


def damage_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by source file and corruption type to identify files to reload.

    Records missing from the load log are counted under a null ``source_file_id``.
    """
    repairs_df = repair_records_by_source(spark, data_dir).select("row_id", "repair")
    lineage_df = repairs_df.join(
        read_table(spark, data_dir, "record_sources"), "row_id", "left"
    )
    return lineage_df.groupBy("source_file_id").agg(
        F.count("*").alias("n_records"),
        *[
            F.count_if(F.col("repair") == kind).alias(f"n_{kind}")
            for kind in DAMAGE_KINDS
        ],
    )


def repeated_trial_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trial numbers, distinguishing exact duplicates from conflicting versions."""
    return versions.find_duplicate_keys(
        raw_records(spark, data_dir), "nct_number", "row_id"
    )


def deduplicate_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most complete record per well-formed trial number, and all records without one."""
    return curation.one_record_per_trial(raw_records(spark, data_dir))


def curate_trials_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one repaired record per trial, with all recoverable codes, dates and enrollment counts.

    Registers the table as the ``curated_trials`` view, and reports the effect on the four analysis
    questions as ``curation_impact``. Uses the load log in ``record_sources`` if it exists.
    """
    records_df = raw_records(spark, data_dir)
    table = SnapshotTable(
        spark, output or persistent_folder(spark, "curate_trials_table")
    )
    codes_df = read_table(spark, data_dir, "registry_codes")
    has_load_log = has_table(spark, data_dir, "record_sources")
    sources_df = read_table(spark, data_dir, "record_sources") if has_load_log else None
    curated_df = table.replace(curation.curate(records_df, codes_df, sources_df))
    report(
        curation.compare_summaries(records_df, curated_df),
        "curation_impact",
        order=["section", "label"],
    )
    return register_view(curated_df, "curated_trials")
