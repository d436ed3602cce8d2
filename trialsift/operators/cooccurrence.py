"""Count co-occurring list items and cluster them into families.

Results are exact for lists of any length, without generating every pair in every row:

* Identical lists are deduplicated and weighted, and items below the minimum support are pruned.
* An item's ``home`` is the longest of the long lists that contain it. Pair generation skips the
  item in that list; pairs found elsewhere are looked up in it instead. A very large list therefore
  has linear rather than quadratic cost, and a second one only pairs its overlap with the first.
* The remaining items of a long list are split into block pairs and distributed across tasks.
* Items are dictionary-encoded as integers for pairing. Only qualifying pairs are decoded.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialsift.functions.columns import col
from trialsift.functions.text import LIST_DELIMITER, distinct_items
from trialsift.operators.components import connected_components
from trialsift.operators.skew import LookupTable, has_large_group, with_group_totals
from trialsift.sources.workspace import materialize

# Maximum items per block; pairs are generated two blocks at a time. Larger lists count as long.
BLOCK_SIZE = 512

# Lists are far smaller than the pairs they generate, so size tasks by item count instead of bytes.
_LISTINGS_PER_TASK = 250_000


def count_item_pairs(
    df: DataFrame,
    column: str,
    id_column: str,
    min_rows: int = 2,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_rows`` rows.

    ``n_both`` counts the rows containing both items; ``n_a`` and ``n_b`` those containing each.
    """
    lists = _ItemLists(df, column, id_column, min_rows, block_size)
    # A list that occurs at least min_rows times cannot be skipped, since all its pairs qualify.
    return lists.named(lists.pairs(may_be_home=F.col("weight") < min_rows))


def cluster_items(
    df: DataFrame,
    column: str,
    id_column: str,
    min_rows: int = 2,
    one_in: int = 20,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each ``item`` a ``family``, named after its most frequent item, and a ``family_size``.

    Two items are linked if they co-occur in at least ``min_rows`` rows and in at least 1/``one_in``
    of the more frequent item's rows. A family is a connected component of the resulting graph.
    """
    lists = _ItemLists(df, column, id_column, min_rows, block_size)
    components = connected_components(lists.links(one_in)).toDF("item", "component")
    aggregations = {
        "commonest": F.min(F.struct(-F.col("n"), "item")),
        "members": F.count("*"),
    }
    is_skewed = has_large_group(components, ["component"])
    with_support = components.join(lists.support, "item")
    families = with_group_totals(
        with_support, ["component"], aggregations, ["item"], is_skewed
    )
    return lists.support.join(families, "item", "left").select(
        "item",
        F.coalesce("commonest.item", "item").alias("family"),
        F.coalesce("members", F.lit(1)).alias("family_size"),
    )


class _ItemLists:
    """Item statistics and pair generation for one delimited list column.

    ``support`` holds the row count ``n`` of each ``item``, and ``long_members`` the exploded items
    of the long lists, if any. ``frequent`` holds the items that meet the minimum support, each with
    a ``code``: a unique integer that preserves the items' sort order.
    """

    def __init__(
        self, df: DataFrame, column: str, id_column: str, min_rows: int, block_size: int
    ) -> None:
        self.rows = df.select(col(id_column).alias("id"), col(column).alias("text"))
        self.min_rows = min_rows
        self.block_size = block_size

        exploded = self.rows.select(
            F.posexplode(distinct_items("text")).alias("place", "item")
        )
        item_stats = materialize(
            exploded.groupBy("item").agg(
                F.count("*").alias("n"), F.max("place").alias("place")
            )
        )
        self.support = item_stats.select("item", "n")
        sorted_items = self.support.filter(F.col("n") >= min_rows).orderBy("item")
        self.frequent = materialize(
            sorted_items.withColumn("code", F.monotonically_increasing_id())
        )
        self.long_members = None
        if not item_stats.filter(F.col("place") >= block_size).isEmpty():
            long_rows = self.rows.filter(F.octet_length("text") > 2 * block_size)
            members = _explode_members(_deduplicate_lists(long_rows))
            self.long_members = materialize(
                members.filter(F.col("list.size") > block_size)
            )

    def pairs(self, may_be_home: Column, carried: Sequence[str] = ()) -> DataFrame:
        """Return frequent code pairs with ``n_both``, except those found only in a ``home`` list.

        The ``carried`` columns of ``frequent`` are passed through for both items.
        """
        items = self.frequent.select("item", "code", *carried)
        if self.long_members is None:
            pairs = self._paired(items, is_paired=F.lit(True))
        else:
            members = self.long_members.filter(may_be_home)
            longest_lists = members.groupBy("item").agg(F.max("list").alias("home"))
            items = materialize(items.join(longest_lists, "item", "left"))
            partial_counts = self._paired(
                items, is_paired=~F.col("list").eqNullSafe(F.col("home"))
            )
            codes = items.filter(F.col("home").isNotNull()).select("item", "code")
            pairs = _add_skipped_pair_counts(
                partial_counts, materialize(members.join(codes, "item").drop("item"))
            )
        return pairs.filter(F.col("n_both") >= self.min_rows)

    def named(self, pairs: DataFrame) -> DataFrame:
        """Decode code pairs to ``item_a`` < ``item_b``, with ``n_both``, ``n_a`` and ``n_b``."""
        return (
            pairs.select("code_a", "code_b", "n_both")
            .join(self.frequent.toDF("item_a", "n_a", "code_a"), "code_a")
            .join(self.frequent.toDF("item_b", "n_b", "code_b"), "code_b")
            .select("item_a", "item_b", "n_both", "n_a", "n_b")
        )

    def links(self, one_in: int) -> DataFrame:
        """Return a set of edges between items that is sufficient to connect every family."""
        max_support = F.greatest("n_a", "n_b")
        # The first filter is implied by the second, but Spark can push it below the aggregation.
        qualifying_pairs = (
            self.pairs(may_be_home=F.lit(True), carried=["n"])
            .filter(F.least("n_a", "n_b") * one_in >= max_support)
            .filter(F.col("n_both") * one_in >= max_support)
        )
        edges = self.named(qualifying_pairs).select("item_a", "item_b")
        if self.long_members is None:
            return edges
        # A repeated list's sufficiently rare items form a clique; a star gives the same components.
        repeated = self.long_members.filter(F.col("weight") >= self.min_rows)
        with_support = LookupTable(self.support, ["item"]).join(
            repeated, "inner", spread_by=["list"]
        )
        clique_members = with_support.filter(F.col("weight") * one_in >= F.col("n"))
        return edges.union(
            clique_members.select(
                F.min("item").over(Window.partitionBy("list")), "item"
            )
        )

    def _paired(self, items: DataFrame, is_paired: Column) -> DataFrame:
        """Count ``n_both`` per pair of ``items``; columns other than ``item`` appear as _a and _b."""
        item_lookup = LookupTable(items, ["item"])
        lists = item_lookup.prepared(_deduplicate_lists(self.rows))
        members = item_lookup.join(
            _explode_members(lists), "inner", spread_by=["list"]
        ).filter(is_paired)
        item_columns = items.drop("item").columns
        columns_a, columns_b = (
            [f"{name}_{side}" for name in item_columns] for side in "ab"
        )
        return (
            _build_block_pairs(
                members, item_columns, self.block_size, self._pairing_tasks()
            )
            .select("weight", "right", F.inline("left").alias(*columns_a))
            .select("weight", *columns_a, F.inline("right").alias(*columns_b))
            .filter(F.col("code_a") < F.col("code_b"))
            .groupBy(*columns_a, *columns_b)
            .agg(F.sum("weight").alias("n_both"))
        )

    def _pairing_tasks(self) -> int:
        n_occurrences = self.frequent.agg(F.sum("n")).first()[0] or 0
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(parallelism, math.ceil(n_occurrences / _LISTINGS_PER_TASK))


def _deduplicate_lists(df: DataFrame) -> DataFrame:
    """Deduplicate multi-item ``text`` values, with the lowest ``id`` and row count as ``weight``."""
    grouped = df.filter(F.col("text").contains(LIST_DELIMITER)).groupBy("text")
    return grouped.agg(F.min("id").alias("id"), F.count("*").alias("weight"))


def _explode_members(lists: DataFrame) -> DataFrame:
    """Explode lists into ``item`` and sorted index ``place``. ``list`` sorts by size, then id."""
    parsed = lists.select(
        "id", "weight", F.sort_array(distinct_items("text")).alias("items")
    )
    keyed = parsed.withColumn("list", F.struct(F.size("items").alias("size"), "id"))
    return keyed.select("list", "weight", F.posexplode("items").alias("place", "item"))


def _build_block_pairs(
    members: DataFrame, item_columns: Sequence[str], block_size: int, n_tasks: int
) -> DataFrame:
    """Return one row per list and block pair, with the blocks' items as ``left`` and ``right``."""
    item_block = F.floor(F.col("place") / block_size).alias("block")
    last_block = F.floor((F.col("list.size") - 1) / block_size)
    all_blocks = F.explode(F.sequence(F.lit(0), last_block)).alias("other_block")
    block = F.col("block")
    other_block = F.col("other_block")
    return (
        members.select("list.id", "weight", item_block, all_blocks, *item_columns)
        .withColumns(
            {"low": F.least(block, other_block), "high": F.greatest(block, other_block)}
        )
        .repartition(n_tasks, "id", "low", "high")
        .groupBy("id", "low", "high", "weight")
        .agg(
            F.collect_list(F.when(block <= other_block, F.struct(*item_columns))).alias(
                "left"
            ),
            F.collect_list(F.when(block >= other_block, F.struct(*item_columns))).alias(
                "right"
            ),
        )
    )


def _add_skipped_pair_counts(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add to ``n_both`` the weight of the list in which the pair was skipped, if any.

    A list with both items is no longer than either item's ``home``, so only the shorter is checked.
    """
    shorter_list = F.least("home_a", "home_b")
    other_code = F.when(shorter_list == F.col("home_a"), F.col("code_b")).otherwise(
        F.col("code_a")
    )
    member_lookup = LookupTable(
        members.select("list", "code", "weight"), ["list", "code"]
    )
    keyed_pairs = member_lookup.prepared(pairs).withColumns(
        {"list": shorter_list, "code": other_code}
    )
    joined = member_lookup.join(keyed_pairs, "left", spread_by=["code_a", "code_b"])
    return joined.withColumn("n_both", F.col("n_both") + F.coalesce("weight", F.lit(0)))
