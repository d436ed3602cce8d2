"""Approximate aggregates that use fixed-size sketches to avoid shuffling every distinct value."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialsift.functions.columns import col, cols
from trialsift.sources.tables import with_null_row

# Per-task sketches are first merged into this many buckets, which caps the number of sketches in
# the final merge regardless of input size.
MERGE_BUCKETS = 256

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    """Assign each row a merge bucket, adding a null row so empty input still yields a sketch."""
    return with_null_row(df).withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS)


def approx_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count ``n`` and approximate distinct count per ``column_name``."""
    # Hash first so the sketch accepts any type and counts empty strings, which it otherwise skips.
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(col(name)).alias("n"),
            F.hll_sketch_agg(
                F.when(col(name).isNotNull(), F.xxhash64(col(name))), _HLL_LOG_REGISTERS
            ).alias("sketch"),
        )
        for name in columns
    ]
    buckets_df = (
        _with_merge_bucket(df)
        .groupBy("_lane")
        .agg(F.array(*sketches).alias("sketches"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        buckets_df.select(F.inline("sketches"))
        .groupBy("column_name")
        .agg(F.sum("n").alias("n"), F.least(estimate, F.sum("n")).alias("n_distinct"))
    )


def approx_frequent(df: DataFrame, item_col: str, min_share: float) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column, with ``total_items``.

    ``frequency`` never underestimates, and overestimates by less than ``min_share / 4`` of the
    total. There are no false negatives, and no false positives below ``0.75 * min_share``.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the total.
    n_counters = F.lit(math.ceil(0.75 * 3.5 / (min_share / 4)))
    top_k = F.lit(math.ceil(2 / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate", col(item_col), n_counters
    ).alias("sketch")
    buckets_df = (
        _with_merge_bucket(df)
        .groupBy("_lane")
        .agg(F.count(col(item_col)).alias("n"), sketch)
    )
    # Merging fails in a task that receives no sketch, so move all buckets to a single partition.
    merged_df = buckets_df.repartition(1).agg(
        F.sum("n").alias("total_items"),
        F.call_function("approx_top_k_combine", F.col("sketch"), n_counters).alias(
            "sketch"
        ),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    estimates_df = merged_df.select(
        F.inline(top_items).alias(item_col, "frequency"), "total_items"
    )
    share = F.try_divide("frequency", "total_items")
    return estimates_df.filter(col(item_col).isNotNull() & (share >= min_share))


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str],
    rank_error: float = 0.0025,
) -> DataFrame:
    """Return ``n`` and approximate quantiles per group.

    Each estimate is an observed value within ``rank_error * n`` ranks of the exact quantile.
    """
    estimates = F.percentile_approx(
        col(value_col), list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return df.groupBy(*cols(by)).agg(
        F.count(col(value_col)).alias("n"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )
