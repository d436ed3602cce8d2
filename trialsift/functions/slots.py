"""Column expressions for hashing into a fixed number of buckets and looking up per-bucket values.

Per-bucket aggregates have a fixed size regardless of cardinality, so they can be collected to
the driver and then passed to every task as a literal.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialsift.functions.columns import ColumnOrName, col, cols


def hash_bucket(columns: Iterable[ColumnOrName], n_buckets: int) -> Column:
    """Hash the columns to a zero-based bucket index. The result is never null."""
    return F.pmod(F.xxhash64(*cols(columns)), F.lit(n_buckets)).cast("int")


def lookup_bucket_value(
    bucket: ColumnOrName, values: Sequence[float], data_type: str = "double"
) -> Column:
    """Look up ``values[bucket]`` in constant time."""
    # One JSON string sends the values to Spark in a single call; it is constant-folded to an array.
    return F.get(
        F.from_json(F.lit(json.dumps(values)), f"array<{data_type}>"), col(bucket)
    )


def sum_bucket_values(buckets: ColumnOrName, values: Sequence[float]) -> Column:
    """Sum ``values[bucket]`` over an array of bucket indices."""
    return F.aggregate(
        col(buckets),
        F.lit(0.0),
        lambda acc, bucket: acc + lookup_bucket_value(bucket, values),
    )
