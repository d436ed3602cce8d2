"""Exact quantiles without sorting the rows or holding a group's values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialsift.functions.columns import all_of, col, cols

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe_distribution(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    interpolate: bool = True,
    band_width: float | None = None,
) -> DataFrame:
    """Compute ``n``, ``mean``, ``stddev``, ``min_value``, quantiles and ``max_value`` per group.

    Quantiles are linearly interpolated between adjacent values, or take the lower value if
    ``interpolate`` is false. Rows with a null value or grouping key are ignored.

    Rows are pre-aggregated to a count per distinct value, and only those counts are ranked. This
    is sufficient for low-cardinality values, such as durations between calendar dates. For high
    cardinality, set ``band_width`` to rank each range of that width in its own window partition.
    """
    non_null_df = df.filter(
        all_of(column.isNotNull() for column in cols([*by, value_col]))
    )
    counts_df = non_null_df.groupBy(
        *cols(by), col(value_col).cast("double").alias("_value")
    ).agg(F.count("*").alias("_n"))
    counts_df = counts_df.withColumn("_sum", F.col("_n") * F.col("_value"))
    ranked_df = (
        _with_banded_cumulative_counts(counts_df, by, band_width)
        if band_width
        else _with_cumulative_counts(counts_df, by, "_value")
    )
    sum_of_squares = F.sum(F.col("_n") * (F.col("_value") - F.col("_mean")) ** 2)
    return ranked_df.groupBy(*cols(by)).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n"),
        F.max("_mean").alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum("_n") - 1)).alias("stddev"),
        F.min("_value").alias("min_value"),
        *[_quantile(p, interpolate).alias(name) for name, p in quantiles.items()],
        F.max("_value").alias("max_value"),
    )


def _with_cumulative_counts(
    counts_df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Add the inclusive cumulative row count, and each group's total count and mean."""
    running_window = (
        Window.partitionBy(*cols(by))
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("_n").over(group_window)
    return counts_df.withColumns(
        {
            "_upto": F.sum("_n").over(running_window),
            "_total": total,
            "_mean": F.sum("_sum").over(group_window) / total,
        }
    )


def _with_banded_cumulative_counts(
    counts_df: DataFrame, by: Sequence[str], band_width: float
) -> DataFrame:
    """Add cumulative counts in two stages: across each group's bands, then within each band."""
    keys = [*by, "_band"]
    banded_df = counts_df.withColumn("_band", F.floor(F.col("_value") / band_width))
    band_totals_df = banded_df.groupBy(*cols(keys)).agg(
        F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum")
    )
    offsets_df = _with_cumulative_counts(band_totals_df, by, "_band").select(
        *cols(keys), (F.col("_upto") - F.col("_n")).alias("_below"), "_total", "_mean"
    )
    running_count = F.sum("_n").over(Window.partitionBy(*cols(keys)).orderBy("_value"))
    return banded_df.join(offsets_df, keys).withColumn(
        "_upto", F.col("_below") + running_count
    )


def _quantile(probability: float, interpolate: bool) -> Column:
    rank = (F.col("_total") - 1) * probability
    lower = F.min(F.when(F.col("_upto") > F.floor(rank), F.col("_value")))
    upper = F.min(F.when(F.col("_upto") > F.ceil(rank), F.col("_value")))
    return (
        lower + (upper - lower) * F.max(rank - F.floor(rank)) if interpolate else lower
    )
