"""Pack chunks into bounded-length sequences using hierarchical best-fit bin packing.

At the first level, each partition packs its own chunks. Nearly full bins are final. Each underfull
bin becomes a single item at the next level, where bins from many partitions are shuffled together
and packed the same way. The number of items held by any one task is bounded.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.sources.workspace import materialize

_PLACEMENTS_SCHEMA = "item bigint, bin bigint, offset bigint, fill bigint"

# Stop merging when a level eliminates under this fraction of bins; the rest are too large to pair.
_MIN_SAVING_FRACTION = 0.01


def pack(
    chunks: DataFrame,
    capacity: int,
    min_fill_ratio: float = 0.99,
    items_per_task: int = 20_000,
) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to each row of ``length`` tokens.

    Every row, including duplicates, is placed exactly once and never split. A null length counts as
    zero, and a length above ``capacity`` raises an error. Ties are broken by row order. Existing
    ``sequence_id`` and ``offset`` columns are overwritten and all others are preserved. Empty input
    returns an empty result.
    """
    # Materialize the generated IDs with the rows so they stay stable across task retries.
    rows = materialize(
        chunks.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("item")
        )
    )
    length = F.coalesce("row.length", F.lit(0)).cast("bigint").alias("length")
    items = rows.select("item", length)
    n_items, levels = items.count(), []
    while True:
        n_tasks = max(math.ceil(n_items / items_per_task), 1)
        levels.append(
            materialize(_pack_partitions(items.repartition(n_tasks), capacity))
        )
        if n_tasks == 1:
            break
        is_underfull = (F.col("item") == F.col("bin")) & (
            F.col("fill") < min_fill_ratio * capacity
        )
        items = (
            levels[-1]
            .filter(is_underfull)
            .select("item", F.col("fill").alias("length"))
        )
        n_before, n_items = n_items, items.count()
        if n_items < 2 or n_items > (1 - _MIN_SAVING_FRACTION) * n_before:
            break

    placements = _resolve_placements(levels).withColumnRenamed("bin", "sequence_id")
    return rows.join(placements, "item").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks by ``sequence_id`` into ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        _concat_binary(F.col("parts.ids")).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _concat_binary(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(b""), lambda acc, part: F.concat(acc, part))


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in and return the bins and offsets.

    A bin is identified by the index of its first item.
    """
    free_sizes, bins_by_free_size = [], {}
    bins, offsets = [], []
    for index, length in enumerate(lengths):
        if length > capacity:
            raise ValueError(f"a piece of {length} tokens does not fit into {capacity}")
        best_index = bisect_left(free_sizes, length)
        if best_index == len(free_sizes):
            free_size, bin_id = capacity, index
        else:
            free_size = free_sizes[best_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_index], bins_by_free_size[free_size]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if free_size - length not in bins_by_free_size:
            insort(free_sizes, free_size - length)
        bins_by_free_size.setdefault(free_size - length, []).append(bin_id)
    return bins, offsets


def _pack_partitions(items: DataFrame, capacity: int) -> DataFrame:
    """Pack each partition using best-fit decreasing.

    Return each ``item`` with its ``bin`` (the ID of the bin's first item), its ``offset`` and the
    bin's total ``fill``.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered_batches := list(batches)):
            return
        sort_keys = [("length", "descending"), ("item", "ascending")]
        table = pa.Table.from_batches(buffered_batches).sort_by(sort_keys)
        item_ids = table["item"].to_numpy()
        lengths = table["length"].to_numpy()
        bins, offsets = best_fit(lengths.tolist(), capacity)
        bin_sizes = np.bincount(bins, lengths).astype(np.int64)
        yield pa.record_batch(
            {
                "item": item_ids,
                "bin": item_ids[bins],
                "offset": offsets,
                "fill": bin_sizes[bins],
            }
        )

    return items.mapInArrow(pack_partition, _PLACEMENTS_SCHEMA)


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve each first-level ``item`` to its final ``bin`` and ``offset`` across merge levels."""
    placements = levels[-1]
    for level in reversed(levels[:-1]):
        parent_bins = placements.selectExpr(
            "item AS bin", "bin AS outer_bin", "offset AS shift"
        )
        placements = level.join(parent_bins, "bin", "left").selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return placements.select("item", "bin", "offset")
