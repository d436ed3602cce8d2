"""Jobs that update a result incrementally instead of recomputing it.

Each job stores its state in ``output``. Rerunning with the same ``output``, even after an
interruption, processes only new data. Without ``output``, the job starts from scratch in the
cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from trialsift.plans.inputs import raw_records
from trialsift.sources.tables import read_table, stream_table
from trialsift.sources.workspace import new_folder
from trialsift.streaming import answers, updates
from trialsift.trial_table import TrialTable


def upsert_trial_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and updated records into the stored trial table and return its contents."""
    table = TrialTable(spark, output or new_folder(spark, "trial_table"))
    table.start(raw_records(spark, data_dir))
    table.merge(read_table(spark, data_dir, "trial_updates"))
    return table.read()


def stream_upsert_trial_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert streaming updates into the stored trial table, skipping files already processed."""
    update_stream = stream_table(spark, data_dir, "trial_updates")
    output = output or new_folder(spark, "trial_table")
    TrialTable(spark, output).start(raw_records(spark, data_dir))
    return updates.stream_trial_upserts(update_stream, output).final()


def stream_clean_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the dates of streaming updates and append each update once to a history table."""
    update_stream = stream_table(spark, data_dir, "trial_updates")
    output = output or new_folder(spark, "update_history")
    return updates.follow_update_history(update_stream, output).final()


def stream_daily_missing_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily counts of late updates and of missing values in each required field."""
    update_stream = stream_table(spark, data_dir, "trial_updates")
    output = output or new_folder(spark, "daily_quality")
    return updates.follow_daily_quality(update_stream, output).final()


def stream_frequent_study_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the frequent study types from the record stream."""
    record_stream = stream_table(spark, data_dir, "trial_records")
    output = output or new_folder(spark, "study_types")
    return answers.follow_study_types(record_stream, output).final()


def stream_top_conditions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the ten most frequent conditions from the record stream."""
    record_stream = stream_table(spark, data_dir, "trial_records")
    output = output or new_folder(spark, "top_conditions")
    return answers.follow_top_conditions(record_stream, output).final()


def stream_mean_duration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the mean trial duration from the record stream."""
    record_stream = stream_table(spark, data_dir, "trial_records")
    output = output or new_folder(spark, "mean_duration")
    return answers.follow_mean_duration(record_stream, output).final()


def stream_completed_diabetes_by_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain yearly counts of completed diabetes trials as streaming updates revise trials."""
    update_stream = stream_table(spark, data_dir, "trial_updates")
    output = output or new_folder(spark, "diabetes_by_year")
    return answers.follow_topic_trials_by_year(update_stream, output).final()
