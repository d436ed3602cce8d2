"""Jobs that train on valid records to impute missing or invalid values."""

from pyspark.sql import DataFrame, SparkSession

from trialsift.models import duration, study_type
from trialsift.plans.inputs import cleaned_trials, raw_records
from trialsift.reporting import report
from trialsift.sources.tables import read_table
from trialsift.sources.workspace import materialize


def predict_trial_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of every trial, including those with unusable dates.

    Reports the model and baseline holdout errors as ``duration_model_error``.
    """
    predictions = materialize(
        duration.estimate_durations(cleaned_trials(spark, data_dir))
    )
    report(duration.evaluate_holdout(predictions), "duration_model_error")
    return predictions


def predict_study_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every record's study type, including where it is missing or not a registry code.

    Reports the model and baseline holdout errors as ``study_type_model_error``.
    """
    codes = read_table(spark, data_dir, "registry_codes")
    predictions = materialize(
        study_type.suggest_types(raw_records(spark, data_dir), codes)
    )
    report(study_type.held_out_error(predictions), "study_type_model_error")
    return predictions
