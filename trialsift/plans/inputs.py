"""Readers for a data folder's trial records at each stage of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from trialsift.analysis import clean
from trialsift.operators.dates import filter_dated_rows
from trialsift.registry import DATE_FIELDS
from trialsift.sources.tables import read_table


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, uncleaned records with all fields as strings."""
    return read_table(spark, data_dir, "trial_records")


def cleaned_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with their date columns parsed."""
    return clean(raw_records(spark, data_dir))


def dated_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with both a start and a completion date, adding ``duration_months``."""
    return filter_dated_rows(cleaned_trials(spark, data_dir), *DATE_FIELDS)
