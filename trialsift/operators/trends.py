"""Yearly time series. Data is aggregated by year first, so later steps handle under 10,000 rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialsift.functions.columns import col
from trialsift.operators.dates import filter_dated_rows


def count_by_year(df: DataFrame, year_col: str, count_col: str) -> DataFrame:
    """Count rows for each year present in the data, ordered by year."""
    return (
        df.groupBy(col(year_col))
        .agg(F.count("*").alias(count_col))
        .orderBy(col(year_col))
    )


def fill_year_gaps(counts_df: DataFrame, year_col: str) -> DataFrame:
    """Add a zero-filled row for each missing year between the first and last year."""
    span_end = F.coalesce(
        F.lead(col(year_col)).over(Window.orderBy(col(year_col))) - 1, col(year_col)
    )
    spans_df = counts_df.withColumn("_years", F.sequence(col(year_col), span_end))
    is_observed_year = F.col("_year") == col(year_col)
    return spans_df.withColumn("_year", F.explode("_years")).select(
        F.col("_year").alias(year_col),
        *[
            F.when(is_observed_year, col(name)).otherwise(0).alias(name)
            for name in counts_df.columns
            if name != year_col
        ],
    )


def yearly_trend(df: DataFrame, year_col: str, condition: Column) -> DataFrame:
    """Return gap-filled yearly counts of matching rows, from the first to the last matching year.

    Columns: ``year_col``, ``n_matches``, ``n_rows``, ``share``, ``yearly_change`` and ``is_peak``.
    """
    counts_df = df.groupBy(col(year_col)).agg(
        F.count_if(condition).alias("n_matches"), F.count("*").alias("n_rows")
    )
    year_window = Window.orderBy(col(year_col))
    full_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_matches = F.col("n_matches")
    matched_year = F.when(n_matches > 0, col(year_col))
    in_span = col(year_col).between(
        F.min(matched_year).over(full_window), F.max(matched_year).over(full_window)
    )
    series_df = (
        fill_year_gaps(counts_df, year_col)
        .withColumn("_in_span", in_span)
        .filter("_in_span")
    )
    return series_df.drop("_in_span").withColumns(
        {
            "share": F.try_divide(n_matches, F.col("n_rows")),
            "yearly_change": n_matches - F.lag(n_matches).over(year_window),
            "is_peak": n_matches == F.max(n_matches).over(full_window),
        }
    )


def count_active_by_year(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Count the intervals that are active, start and end in each ``calendar_year``.

    Uses a running sum of +1 at each start and -1 after each end, so the cost is independent of
    interval length. Intervals that are missing a date or end before they start are excluded.
    """
    intervals_df = filter_dated_rows(df, start_col, end_col).filter(
        col(start_col) <= col(end_col)
    )
    events_df = intervals_df.select(
        F.posexplode(F.array(F.year(col(start_col)), F.year(col(end_col)))).alias(
            "ends", "calendar_year"
        )
    )
    changes_df = events_df.groupBy("calendar_year").agg(
        F.sum(1 - F.col("ends")).alias("n_started"), F.sum("ends").alias("n_ended")
    )
    running_window = Window.orderBy("calendar_year")
    n_active = F.sum(F.col("n_started") - F.col("n_ended")).over(
        running_window
    ) + F.col("n_ended")
    series_df = fill_year_gaps(changes_df, "calendar_year").select(
        "calendar_year", n_active.alias("n_running"), "n_started", "n_ended"
    )
    return series_df.filter(F.col("n_running") > 0)
