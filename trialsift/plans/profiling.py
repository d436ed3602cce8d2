"""Jobs that profile the loaded table before analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsift.exports import report_empty_records
from trialsift.operators import frequency, profile, sketches
from trialsift.plans.inputs import cleaned_trials, raw_records
from trialsift.registry import CATEGORY_FIELDS, FIELDS, REQUIRED_FIELDS
from trialsift.sources.tables import read_table, table_path

LINE_ITEM_MEASURES = (
    "l_linenumber",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the stored table."""
    return profile.table_shape(
        spark.read.parquet(table_path(data_dir, "trial_records"))
    )


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column, including statistics for numbers stored as strings."""
    return profile.describe_text(raw_records(spark, data_dir)).select(
        "column_name",
        F.lit("string").alias("data_type"),
        "n",
        "n_numbers",
        "mean",
        "stddev",
        "min_value",
        "max_value",
    )


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and range of the numeric measures in ``lineitem``."""
    return profile.describe_numeric(
        read_table(spark, data_dir, "lineitem"), LINE_ITEM_MEASURES
    )


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and empty strings in every column."""
    return profile.missing_counts(raw_records(spark, data_dir))


def missing_field_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which required fields are missing together, to assess the impact on each question."""
    return profile.missing_patterns(cleaned_trials(spark, data_dir), REQUIRED_FIELDS)


def rows_missing_all_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records missing every required field after date cleaning.

    Reports their count as ``empty_record_count``. They are not removed from the cleaned table.
    """
    return report_empty_records(cleaned_trials(spark, data_dir))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full frequency tables for the three categorical columns, including invalid values."""
    return frequency.frequency_tables(raw_records(spark, data_dir), CATEGORY_FIELDS)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality to distinguish categories from free text."""
    return sketches.approx_distinct(raw_records(spark, data_dir), FIELDS)
