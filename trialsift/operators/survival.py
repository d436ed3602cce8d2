"""Survival analysis for right-censored time-to-event data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialsift.functions.columns import col


def kaplan_meier(
    df: DataFrame, group_col: str, time_col: str, event: Column, min_rows: int
) -> DataFrame:
    """Compute ``n_at_risk``, ``n_events``, ``n_censored`` and ``survival`` per group and time.

    ``survival`` is the estimated probability of surviving past that time. An observation is
    censored unless ``event`` is true. Groups with fewer than ``min_rows`` rows are excluded.
    Observations are pre-aggregated, so the windows process one row per distinct time.
    """
    counts_df = df.groupBy(col(group_col), col(time_col)).agg(
        F.count("*").alias("n"), F.count_if(event).alias("n_events")
    )
    group_window = Window.partitionBy(col(group_col))
    running_window = group_window.orderBy(col(time_col))
    eligible_df = counts_df.withColumn("n_group", F.sum("n").over(group_window)).filter(
        F.col("n_group") >= min_rows
    )
    at_risk_df = eligible_df.withColumn(
        "n_at_risk", F.col("n_group") - F.sum("n").over(running_window) + F.col("n")
    )
    return at_risk_df.select(
        col(group_col),
        col(time_col),
        "n_at_risk",
        "n_events",
        (F.col("n") - F.col("n_events")).alias("n_censored"),
        F.product(1 - F.col("n_events") / F.col("n_at_risk"))
        .over(running_window)
        .alias("survival"),
    )
