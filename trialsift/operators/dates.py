"""Normalize date columns, compute durations, and profile values that fail to parse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from trialsift.functions.columns import col, with_pushdown_barrier
from trialsift.functions.dates import (
    FIRST_OF_MONTH,
    FULL_DATES_ONLY,
    DatePolicy,
    elapsed_months,
)
from trialsift.functions.numbers import rounded_mean
from trialsift.functions.text import text_shape
from trialsift.operators.frequency import value_counts


def normalize_dates(
    df: DataFrame, columns: Sequence[str], policy: DatePolicy = FULL_DATES_ONLY
) -> DataFrame:
    """Replace ``columns`` with parsed dates, keeping every row. Date columns are unchanged."""
    unparsed = [name for name in columns if df.schema[name].dataType != DateType()]
    return df.withColumns(
        {name: policy.parse(col(name).cast("string")) for name in unparsed}
    )


def normalize_dates_assuming_day(
    df: DataFrame, flag_columns: Mapping[str, str], policy: DatePolicy = FIRST_OF_MONTH
) -> DataFrame:
    """Parse string columns as dates, imputing the first of the month for year-month values.

    ``flag_columns`` maps each column to a new boolean column that marks where the day was imputed.
    """
    for name, flag_column in flag_columns.items():
        df = (
            df.withColumn("_full", policy.full_date(name))
            .withColumn(name, F.coalesce("_full", policy.month_start(name)))
            .withColumn(flag_column, F.col("_full").isNull() & col(name).isNotNull())
        )
    return df.drop("_full")


def with_duration(df: DataFrame, start: str, end: str) -> DataFrame:
    """Add ``duration_months``, which is null unless the row has both dates."""
    return df.withColumn("duration_months", elapsed_months(start, end))


def filter_dated_rows(df: DataFrame, start: str, end: str) -> DataFrame:
    """Keep the rows where both dates are non-null, and add ``duration_months``."""
    dated_df = with_pushdown_barrier(df, [start, end]).filter(
        col(start).isNotNull() & col(end).isNotNull()
    )
    return with_duration(dated_df, start, end)


def mean_duration(df: DataFrame, start: str, end: str, digits: int = 2) -> DataFrame:
    """Aggregate rows with both dates into ``average_duration_months`` and ``contributed_rows``."""
    return filter_dated_rows(df, start, end).agg(
        rounded_mean("duration_months", digits).alias("average_duration_months"),
        F.count("*").alias("contributed_rows"),
    )


def mean_duration_by_policy(
    df: DataFrame, start: str, end: str, digits: int = 2
) -> DataFrame:
    """Compute ``mean_duration`` of two string columns per ``missing_day`` policy, in one pass."""
    full_dates = {
        "_start": FIRST_OF_MONTH.full_date(start),
        "_end": FIRST_OF_MONTH.full_date(end),
    }
    durations = df.withColumns(full_dates).select(
        elapsed_months("_start", "_end").alias("drop"),
        elapsed_months(
            F.coalesce("_start", FIRST_OF_MONTH.month_start(start)),
            F.coalesce("_end", FIRST_OF_MONTH.month_start(end)),
        ).alias("first"),
    )
    means = [
        F.struct(
            F.lit(policy).alias("missing_day"),
            F.count(policy).alias("contributed_rows"),
            rounded_mean(policy, digits).alias("average_duration_months"),
        )
        for policy in durations.columns
    ]
    return durations.agg(F.array(*means).alias("means")).select(F.inline("means"))


def profile_date_formats(
    df: DataFrame, columns: Sequence[str], policy: DatePolicy = FULL_DATES_ONLY
) -> DataFrame:
    """Return the row count, parsed row count and an example for each column and date format.

    Date strings repeat heavily, so they are aggregated first and each is parsed only once.
    """
    counts = value_counts(df, columns).filter(F.col("value").isNotNull())
    parsed_count = F.when(policy.parse("value").isNotNull(), F.col("n")).otherwise(0)
    return counts.groupBy("column_name", text_shape("value").alias("shape")).agg(
        F.sum("n").alias("n"),
        F.sum(parsed_count).alias("n_parsed"),
        F.min("value").alias("example"),
    )


def count_parse_outcomes(
    df: DataFrame, columns: Sequence[str], policy: DatePolicy = FULL_DATES_ONLY
) -> DataFrame:
    """Count rows by column and ``DatePolicy.outcome``."""
    outcome = policy.outcome("value").alias("outcome")
    return (
        value_counts(df, columns)
        .groupBy("column_name", outcome)
        .agg(F.sum("n").alias("n"))
    )
