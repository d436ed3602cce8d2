"""Skew-tolerant joins and group aggregates for data with hot keys."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from trialsift.functions.columns import col, cols
from trialsift.functions.slots import hash_bucket, lookup_bucket_value
from trialsift.sources.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.trialsift.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

GROUP_LIMIT_SETTING = "spark.trialsift.groupLimitRows"
DEFAULT_GROUP_LIMIT = 250_000

# Counting rows per key hash bucket detects hot keys without shuffling the keys themselves.
MAX_KEY_BUCKETS = 2**15
_BUCKETS_PER_PARTITION = 64

_BYTES_PER_FIELD = 16
_BYTES_PER_NESTED_CHARACTER = 4


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys in ``df``.

    A key bucket with more than twice the average row count is salted into groups of that size,
    and its ``lookup_df`` rows are replicated for each salt. On average, this grows ``lookup_df``
    by at most 50%. The salt is a hash of the ``spread_by`` columns, so it is deterministic across
    task retries. Those columns should vary among rows with the same key.
    """
    n_salts = _compute_salt_count(df, keys)
    salted_df = df.withColumn("_slice", F.pmod(F.xxhash64(*cols(spread_by)), n_salts))
    replicated_df = lookup_df.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_slice"], how).drop("_slice")


def _compute_salt_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Count rows per bucket and return a key's salt count, usable on either side of the join."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(_BUCKETS_PER_PARTITION * n_partitions, MAX_KEY_BUCKETS)
    bucket = hash_bucket(
        [col(key).cast(df.schema[key].dataType) for key in keys], n_buckets
    )
    bucket_sizes = Counter(dict(df.groupBy(bucket).count().collect()))
    rows_per_salt = 1 + 2 * bucket_sizes.total() // n_buckets
    salt_counts = [
        1 + bucket_sizes[bucket_id] // rows_per_salt for bucket_id in range(n_buckets)
    ]
    return lookup_bucket_value(bucket, salt_counts, "bigint")


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes = sum(
        F.coalesce(_variable_length_bytes(field), F.lit(0)) for field in df.schema
    )
    return (
        df.agg(F.sum(row_bytes + _BYTES_PER_FIELD * len(df.columns))).first()[0] or 0
    ) <= limit


def _variable_length_bytes(field: StructField) -> Column:
    """Estimate the bytes a value needs beyond its fixed-width slot in the row."""
    value = col(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return F.octet_length(value).cast("bigint")
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return (
            F.octet_length(value.cast("string")).cast("bigint")
            * _BYTES_PER_NESTED_CHARACTER
        )
    return F.lit(0)


class LookupTable:
    """A lookup table with few rows per key, for joining to potentially skewed data.

    The table is scanned once to estimate its size, so it should be materialized or cheap to
    compute. Small tables are broadcast; larger ones use ``salted_join``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = table
        self.keys = list(keys)
        self.is_small = fits_broadcast(table)

    def prepared(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive ``df`` if ``join`` would otherwise compute it twice."""
        return df if self.is_small else materialize(df)

    def join(self, df: DataFrame, how: str, spread_by: Sequence[str]) -> DataFrame:
        """Join ``df`` to the table; the salt columns ``spread_by`` should vary within a key."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how, spread_by)


def fits_single_task(df: DataFrame) -> bool:
    """Count the rows and return whether they fit within the per-task limit."""
    return df.count() <= _group_limit(df)


def count_required_tasks(df: DataFrame) -> int:
    """Count the rows and return the number of tasks needed, or 0 if ``df`` is empty."""
    return math.ceil(df.count() / max(_group_limit(df), 1))


def has_large_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Scan ``df`` and return whether any group may be too large for one task."""
    if fits_single_task(df):
        return False
    bucket_sizes_df = df.groupBy(hash_bucket(keys, MAX_KEY_BUCKETS)).count()
    return (bucket_sizes_df.agg(F.max("count")).first()[0] or 0) > _group_limit(df)


def _group_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Sequence[str],
    sliced: bool,
) -> DataFrame:
    """Add group-level aggregates to each row.

    Set ``sliced`` when ``has_large_group`` is true: groups are then computed with partial
    aggregation and joined back with ``salted_join``. Otherwise, use a window and a single shuffle.
    """
    if not sliced:
        group_window = Window.partitionBy(*cols(keys))
        return df.withColumns(
            {name: expr.over(group_window) for name, expr in aggregates.items()}
        )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct(*cols(keys)).alias("_group")
    totals_df = df.groupBy(*cols(keys)).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    keyed_df = df.select("*", join_key)
    lookup_df = totals_df.select(join_key, *cols(aggregates))
    return salted_join(keyed_df, lookup_df, ["_group"], "inner", spread_by).drop(
        "_group"
    )
