"""A deterministic train/test split of labelled rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialsift.functions.columns import col, with_pushdown_barrier, is_non_empty
from trialsift.functions.slots import hash_bucket, lookup_bucket_value
from trialsift.operators.skew import LookupTable
from trialsift.sources.workspace import materialize

# Groups are hashed into this many buckets, and entire buckets are held out.
HASH_SLOTS = 250


def with_holdout(
    df: DataFrame,
    label_column: str,
    group_column: str,
    id_column: str,
    fraction: float = 0.2,
) -> DataFrame:
    """Add a ``held_out`` flag that is true for about ``fraction`` of the labelled rows.

    Rows with the same ``group_column`` value stay in the same split, so duplicates of test records
    cannot leak into training. Rows with a null group are assigned individually. The split does not
    depend on label values.
    """
    is_labelled = col(label_column).isNotNull()
    bucket = hash_bucket(
        [group_column, F.when(col(group_column).isNull(), col(id_column))], HASH_SLOTS
    )
    bucket_sizes = dict(df.filter(is_labelled).groupBy(bucket).count().collect())
    holdout_buckets = _select_holdout_slots(bucket_sizes, fraction)
    is_held_out = lookup_bucket_value(
        bucket,
        [bucket_id in holdout_buckets for bucket_id in range(HASH_SLOTS)],
        "boolean",
    )
    return df.withColumn("held_out", is_held_out & is_labelled)


def _select_holdout_slots(bucket_sizes: Mapping[int, int], fraction: float) -> set[int]:
    """Select the first buckets, or fill greedily if skew puts their size too far from the target.

    Large buckets are tried last, as a test set dominated by one record's duplicates is uninformative.
    """
    row_budget = fraction * sum(bucket_sizes.values())
    tolerance = row_budget / 5
    default_buckets = set(range(int(fraction * HASH_SLOTS)))
    if (
        abs(sum(bucket_sizes.get(bucket, 0) for bucket in default_buckets) - row_budget)
        <= tolerance
    ):
        return default_buckets
    selected_buckets = set()
    for bucket in sorted(
        bucket_sizes, key=lambda bucket: (bucket_sizes[bucket] > tolerance, bucket)
    ):
        if bucket_sizes[bucket] <= row_budget:
            selected_buckets.add(bucket)
            row_budget -= bucket_sizes[bucket]
    return selected_buckets


def with_weight(df: DataFrame, group_column: str, id_column: str) -> DataFrame:
    """Add a sample ``weight`` that halves each time the group size doubles; ungrouped rows get 1.

    A group's total weight is therefore below 2, however many duplicates it has. Powers of two sum
    exactly in floating point, so the totals do not depend on row order.
    """
    group_sizes = (
        df.filter(is_non_empty(group_column))
        .groupBy(col(group_column))
        .count()
        .filter("count > 1")
    )
    weight = F.pow(0.5, F.length(F.bin("count")) - 1).alias("weight")
    weight_lookup = LookupTable(
        materialize(group_sizes.select(col(group_column), weight)), [group_column]
    )
    return weight_lookup.join(df, "left", spread_by=[id_column]).fillna({"weight": 1.0})


def training_rows(df: DataFrame, label_column: str) -> DataFrame:
    """Return the labelled rows that are not held out."""
    return with_pushdown_barrier(df, [label_column, "held_out"]).filter(
        col(label_column).isNotNull() & ~F.col("held_out")
    )
