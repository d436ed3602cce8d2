"""Ordered window operations for groups that may be too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialsift.functions.columns import col, cols
from trialsift.sources.workspace import materialize


def with_range_blocks(
    df: DataFrame, order_by: Sequence[str], n_blocks: int | None = None
) -> DataFrame:
    """Range-partition about evenly on ``order_by`` and add the partition id as ``block``.

    Range boundaries are sampled, so the result is materialized to keep blocks stable across reads.
    """
    partitioned = df.repartitionByRange(
        *([n_blocks] if n_blocks else []), *cols(order_by)
    )
    return materialize(partitioned.withColumn("block", F.spark_partition_id()))


def with_next(
    df: DataFrame, key: str, order_by: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Add struct ``next``: the ``key``, ``order_by`` and ``also`` columns of the key's next row.

    It is null for a key's last row. ``order_by`` must be unique within a key; nulls sort first.
    ``lead`` runs within evenly sized blocks, and each block's last row takes the first row of the
    next block, so a skewed key is distributed across tasks in proportion to its row count.
    """
    partitioned = with_range_blocks(df, [key, *order_by])
    row_struct = F.struct(*cols([key, *order_by, *also]))
    # One row per shuffle partition, so this is small enough for a single task and a broadcast.
    first_rows = partitioned.groupBy("block").agg(F.min(row_struct).alias("_opening"))
    next_first_rows = first_rows.withColumn(
        "_opening", F.lead("_opening").over(Window.orderBy("block"))
    )

    block_window = Window.partitionBy("block", col(key)).orderBy(*cols(order_by))
    next_row = F.coalesce(F.lead(row_struct).over(block_window), F.col("_opening"))
    joined = partitioned.join(F.broadcast(next_first_rows), "block").withColumn(
        "next", next_row
    )
    next_for_key = F.when(F.col("next")[key] == col(key), F.col("next"))
    return joined.select(*cols(df.columns), next_for_key.alias("next"))


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Add ``position``: the count, or total ``weight``, of the preceding rows with the same keys.

    The keys must be non-null and low-cardinality, such as shard numbers. Running sums are computed
    within evenly sized blocks, and only the block totals are accumulated per key, so no single task
    has to process all rows of a key.
    """
    weight = F.lit(1) if weight is None else weight
    partitioned = with_range_blocks(df, [*keys, *order_by])
    block_totals = partitioned.groupBy("block", *cols(keys)).agg(
        F.sum(weight).alias("_before")
    )
    running_total = F.sum("_before").over(
        Window.partitionBy(*cols(keys)).orderBy("block")
    )
    block_offsets = block_totals.withColumn("_before", running_total - F.col("_before"))

    block_window = Window.partitionBy("block", *cols(keys)).orderBy(*cols(order_by))
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    position = F.col("_before") + F.sum(weight).over(running_window) - weight
    joined = partitioned.join(F.broadcast(block_offsets), ["block", *keys])
    return joined.select(*cols(df.columns), position.alias("position"))
