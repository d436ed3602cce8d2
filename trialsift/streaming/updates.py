"""Streaming jobs for registry updates, which may be redelivered after an arbitrary delay.

No watermark is safe with unbounded delays, and keeping state for every id would grow indefinitely.
Updates are instead deduplicated against the stored table, which also makes batch replay idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialsift.analysis import clean
from trialsift.functions.columns import is_missing
from trialsift.registry import REQUIRED_FIELDS
from trialsift.sources.store import HistoryTable, SnapshotTable
from trialsift.streaming.runner import StreamingResult, start
from trialsift.trial_table import TrialTable

LATE_AFTER_HOURS = 24


def follow_update_history(
    updates: DataFrame, output: str, interval: str | None = None
) -> StreamingResult:
    """Append deduplicated updates, with parsed dates, to the table at ``output/history``."""
    cleaned_df = clean(updates)
    history = HistoryTable(
        updates.sparkSession, f"{output}/history", cleaned_df.schema, "update_id"
    )
    return StreamingResult(
        start(cleaned_df, output, "append", history.append_new, interval), history.read
    )


def stream_trial_upserts(
    updates: DataFrame, output: str, interval: str | None = None
) -> StreamingResult:
    """Upsert each micro-batch into the ``TrialTable`` already initialised at ``output``."""
    table = TrialTable(updates.sparkSession, output)
    return StreamingResult(
        start(updates, output, "append", table.merge, interval), table.read
    )


def follow_daily_quality(
    updates: DataFrame,
    output: str,
    interval: str | None = None,
    late_after_hours: int = LATE_AFTER_HOURS,
) -> StreamingResult:
    """Publish daily counts of late updates and missing required fields to ``output/answer``.

    Late updates count towards their event date. Each snapshot is versioned with the number of
    the last part of ``output/seen`` that it includes, which prevents double counting.
    """
    spark = updates.sparkSession
    flags_df = _compute_quality_flags(clean(updates), late_after_hours)
    schema = flags_df.drop("update_id").schema
    seen_table = HistoryTable(spark, f"{output}/seen", flags_df.schema, "update_id")
    metrics_table = SnapshotTable(spark, f"{output}/answer")

    def publish_metrics(batch_df: DataFrame) -> None:
        seen_table.append_new(batch_df)
        new_flags_df = seen_table.read(after=metrics_table.latest_number()).drop(
            "update_id"
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in schema.names if name != "update_day"
        ]
        daily_df = (
            new_flags_df.unionByName(metrics_table.read(schema))
            .groupBy("update_day")
            .agg(*sum_exprs)
        )
        metrics_table.replace(daily_df, number=seen_table.latest_number())

    query = start(flags_df, output, "append", publish_metrics, interval)
    return StreamingResult(query, lambda: metrics_table.read(schema))


def _compute_quality_flags(updates: DataFrame, late_after_hours: int) -> DataFrame:
    """Return each update's id, date and a 0/1 flag for each daily quality metric."""
    deadline = F.col("updated_at") + F.make_dt_interval(hours=F.lit(late_after_hours))
    flag_conditions = {
        "n_updates": F.lit(True),
        "n_late": F.coalesce(F.col("received_at") > deadline, F.lit(False)),
        **{f"missing_{name}": is_missing(updates, name) for name in REQUIRED_FIELDS},
    }
    return updates.select(
        "update_id",
        F.coalesce("updated_at", "received_at").cast("date").alias("update_day"),
        *[
            condition.cast("bigint").alias(name)
            for name, condition in flag_conditions.items()
        ],
    )
