"""Streaming queries for the four standard questions. Each writes ``output/answer`` every batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialsift.analysis import Analysis, clean
from trialsift.functions.columns import cols, is_non_empty
from trialsift.operators.frequency import most_frequent
from trialsift.registry import DIABETES_TERMS, MIN_ROWS, TOP_K
from trialsift.sources.store import SnapshotTable
from trialsift.sources.tables import empty_table
from trialsift.streaming.changes import compute_count_deltas, version_table
from trialsift.streaming.runner import StreamingResult, start


def follow_study_types(
    records: DataFrame,
    output: str,
    interval: str | None = None,
    min_rows: int = MIN_ROWS,
) -> StreamingResult:
    """Stream study type counts (question 1).

    Rare types are always counted, but only appear in the result once they reach ``min_rows``.
    """
    counts = Analysis(records, min_rows=min_rows).study_types()
    return _stream_top_counts(counts, "study_type", lambda df: df, output, interval)


def follow_top_conditions(
    records: DataFrame, output: str, interval: str | None = None, top_k: int = TOP_K
) -> StreamingResult:
    """Stream the most frequent conditions (question 2).

    Counts are exact because the state tracks every condition, not just the ``top_k``.
    """
    counts = Analysis(records).condition_counts()
    return _stream_top_counts(
        counts,
        "condition",
        lambda df: most_frequent(df, "condition", top_k),
        output,
        interval,
    )


def follow_mean_duration(
    records: DataFrame, output: str, interval: str | None = None
) -> StreamingResult:
    """Stream the mean trial duration (question 3). The state is one exact sum and one count."""
    result_table = SnapshotTable(records.sparkSession, f"{output}/answer")

    def compute_mean(df: DataFrame) -> DataFrame:
        return Analysis(clean(df)).mean_duration()

    def read_current() -> DataFrame:
        if result_table.latest():
            return result_table.read(running_mean.schema)
        return compute_mean(empty_table(records.sparkSession, records.schema))

    running_mean = compute_mean(records)
    return StreamingResult(
        start(running_mean, output, "complete", result_table.replace, interval),
        read_current,
    )


def follow_topic_trials_by_year(
    updates: DataFrame,
    output: str,
    interval: str | None = None,
    topic: str = Analysis.topic,
    terms: Sequence[str] = DIABETES_TERMS,
) -> StreamingResult:
    """Stream a topic's trial counts by year (question 4), using each trial's latest update.

    Updates may arrive arbitrarily late. ``output/versions`` stores a version and a year per trial,
    and each batch appends only its own versions. A change of year emits -1 for the old year and +1
    for the new. Each snapshot is versioned by its last batch number, so replays are skipped.
    """
    result_table = SnapshotTable(updates.sparkSession, f"{output}/answer")
    analysis = Analysis(clean(updates.filter(is_non_empty("nct_number"))), terms=terms)
    # Store timestamps as epoch microseconds, mapping null to the minimum so that it sorts first.
    epoch_micros = F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), "updated_at"
    )
    versions = analysis.trials.select(
        F.col("nct_number").alias("key"),
        F.coalesce(epoch_micros, F.lit(-(2**63))).alias("time"),
        F.col("update_id").alias("serial"),
        analysis.topic_year().alias("value"),
    )
    state_table = version_table(updates.sparkSession, f"{output}/versions")
    schema = (
        StructType().add("completion_year", "integer").add(f"{topic}_trials", "long")
    )

    def publish(batch_df: DataFrame, batch_number: int) -> None:
        if result_table.latest_number() >= batch_number:
            return
        deltas = compute_count_deltas(batch_df, batch_number, state_table).toDF(
            *schema.names
        )
        year, count = cols(schema.names)
        counts = deltas.union(result_table.read(schema)).groupBy(year).agg(F.sum(count))
        result_table.replace(counts.toDF(*schema.names).filter(count > 0), batch_number)

    query = start(versions, output, "append", publish, interval, numbered=True)
    return StreamingResult(query, lambda: result_table.read(schema))


def _stream_top_counts(
    counts: DataFrame,
    key: str,
    select_top: Callable[[DataFrame], DataFrame],
    output: str,
    interval: str | None,
) -> StreamingResult:
    """Publish the top running counts by merging each batch's updates into the previous result.

    Counts never decrease, so every top key is either in the previous result or was just updated.
    """
    result_table = SnapshotTable(counts.sparkSession, f"{output}/answer")

    def publish(updated_counts: DataFrame) -> None:
        candidates = select_top(updated_counts).unionByName(
            result_table.read(counts.schema)
        )
        result_table.replace(
            select_top(
                candidates.groupBy(key).agg(F.max("frequency").alias("frequency"))
            )
        )

    query = start(counts, output, "update", publish, interval)
    return StreamingResult(query, lambda: result_table.read(counts.schema))
