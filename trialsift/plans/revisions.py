"""Jobs that track changes to trials across registry updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsift.analysis import clean
from trialsift.functions.columns import with_pushdown_barrier, is_non_empty
from trialsift.functions.dates import elapsed_months
from trialsift.operators.ordering import with_next
from trialsift.operators.versions import with_validity
from trialsift.plans.inputs import raw_records
from trialsift.registry import VERSION_ORDER
from trialsift.sources.tables import read_table
from trialsift.sources.workspace import materialize
from trialsift.trial_table import diff_fields, latest_updates

_SECONDS_PER_DAY = 24 * 60 * 60


def _read_keyed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_updates").filter(
        is_non_empty("nct_number")
    )


def trial_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each trial with its validity interval, for point-in-time queries.

    A version is valid from ``updated_at`` (inclusive) to ``valid_to`` (exclusive). Its date
    columns are cleaned.
    """
    versions = clean(_read_keyed_updates(spark, data_dir)).distinct()
    return with_validity(versions, "nct_number", VERSION_ORDER)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each status transition and compute the mean days spent in the previous status.

    Days are measured from the update that first set the status, and only when both updates have a
    timestamp. Updates are deduplicated and ordered by event time, not arrival time. Those without
    a status are ignored. Transitions such as completed back to recruiting suggest bad updates.
    """

    def with_next_status(df: DataFrame) -> DataFrame:
        return with_next(df, "nct_number", VERSION_ORDER, also=["study_status"])

    status_updates = _read_keyed_updates(spark, data_dir).filter(
        is_non_empty("study_status")
    )
    version_cols = [*VERSION_ORDER, "study_status"]
    update_pairs = with_next_status(
        status_updates.select("nct_number", *version_cols).distinct()
    )
    initial = update_pairs.groupBy("nct_number").agg(
        F.min(F.struct(version_cols)).alias("first")
    )
    changes = update_pairs.filter("study_status != next.study_status").select("next.*")
    periods = with_next_status(
        initial.select("nct_number", "first.*").union(changes)
    ).filter("next IS NOT NULL")
    transitions = periods.select(
        F.col("study_status").alias("from_status"),
        F.col("next.study_status").alias("to_status"),
        F.timestamp_diff("SECOND", "updated_at", "next.updated_at").alias("seconds"),
    )
    return transitions.groupBy("from_status", "to_status").agg(
        F.count("*").alias("n_changes"),
        (F.avg("seconds") / _SECONDS_PER_DAY).alias("mean_days_between"),
    )


def completion_date_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trials whose first and latest non-null completion dates differ.

    ``months_moved`` is positive for a delay. ``changes_year`` flags trials whose completion year
    changed, which affects yearly counts.
    """
    cleaned = with_pushdown_barrier(
        clean(_read_keyed_updates(spark, data_dir)), ["completion_date"]
    )
    version = F.struct(*VERSION_ORDER, "completion_date")
    trials = (
        cleaned.filter(F.col("completion_date").isNotNull())
        .groupBy("nct_number")
        .agg(
            F.min(version)["completion_date"].alias("first_completion"),
            F.max(version)["completion_date"].alias("latest_completion"),
        )
    )
    first = F.col("first_completion")
    latest = F.col("latest_completion")
    changed = trials.filter(first != latest).withColumn(
        "months_moved", elapsed_months(first, latest)
    )
    return changed.withColumn("changes_year", F.year(first) != F.year(latest))


def audit_trial_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which fields merging each trial's latest update would change, populate or clear."""
    updates = materialize(latest_updates(read_table(spark, data_dir, "trial_updates")))
    return diff_fields(raw_records(spark, data_dir), updates)
