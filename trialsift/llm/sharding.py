"""Even shards that keep linked documents together, by balanced label propagation.

Linked nodes are dealt out evenly. In each step a node wishes to move to the shard that holds most
of its neighbours. Only the numbers of wishes between every two shards are collected; from them
come quotas that no shard can overflow by, and the nodes with most to gain use these (after Ugander
and Backstrom, "Balanced label propagation for partitioning massive graphs", 2013). Neighbours never
move in the same step, so every move lowers the number of cut edges. Nodes without links fill the
room that is left. Everything is done by built-in functions.
"""

import json
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.llm import corpus
from trialsift.operators.ordering import with_position
from trialsift.operators.skew import LookupTable
from trialsift.sources.workspace import materialize, stored

_ROUTES_TYPE = "array<struct<shard int, target int, quota bigint>>"


def shard_documents(docs: DataFrame, n_shards: int, max_steps: int = 8) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``text_crc32``, its ``shard`` and a gapless ``slot`` there.

    The shards' numbers of rows are at most one apart. Equal texts are linked, so that they can be
    compressed or deduplicated within a shard; a group that is too large for one is split. Slots are
    in a shuffled order, and the same rows give the same result however they are partitioned.

    A null text is empty. Rows without an id and repeated rows each get a slot of their own. Other
    columns are ignored, and no rows give no rows.
    """
    encoded = corpus.text_or_empty().cast("binary")
    described = docs.select(
        "doc_id",
        F.length(encoded).cast("bigint").alias("n_bytes"),
        F.crc32(encoded).alias("text_crc32"),
        corpus.text_digest().alias("digest"),
    )
    ranked = with_position(materialize(described), ["doc_id", "digest"])
    rows = materialize(ranked.withColumnRenamed("position", "node"))

    # A star around its first member stands for all the pairs of a group.
    groups = rows.groupBy("digest").agg(
        F.min("node").alias("hub"), F.count("*").alias("n")
    )
    hubs = LookupTable(materialize(groups.filter("n > 1")), ["digest"])
    edges = hubs.join(rows, "inner", spread_by=["node"]).select("node", "hub")

    shards = balanced_shards(rows.select("node"), edges, n_shards, max_steps)
    slots = _with_random_position(
        rows.join(shards, "node"), ["shard"]
    ).withColumnRenamed("position", "slot")
    return slots.select("doc_id", "n_bytes", "text_crc32", "shard", "slot")


@stored
def balanced_shards(
    nodes: DataFrame, edges: DataFrame, n_shards: int, max_steps: int = 8
) -> DataFrame:
    """The ``shard`` of each distinct ``node``, given a two-column table of links between nodes.

    Direction, repeats and loops of the links do not matter. The result is a stored table.
    """
    edges = edges.toDF("node", "other").filter("node != other")
    arcs = materialize(edges.union(edges.select("other", "node")).distinct())
    dealt = _with_random_position(arcs.select("node").distinct())
    first_shard = (F.col("position") % n_shards).cast("int").alias("shard")
    placed = materialize(
        dealt.select("node", first_shard, F.lit(False).alias("refused"))
    )

    n_nodes, n_linked = nodes.count(), placed.count()
    room = [
        len(range(shard, n_nodes, n_shards)) - len(range(shard, n_linked, n_shards))
        for shard in range(n_shards)
    ]
    was_stuck = False
    for _ in range(max_steps):
        wishes = _propose_moves(placed, arcs)
        demand = wishes.groupBy("shard", "target").count().collect()
        quotas = allocate_move_quotas(
            {(shard, target): n for shard, target, n in demand}, room
        )
        if not quotas and (was_stuck or not demand):
            break
        placed = materialize(_apply_moves(placed, wishes, quotas))
        was_stuck = not quotas

    unlinked = _with_random_position(nodes.join(placed, "node", "left_anti"))
    filled = unlinked.select(
        "node", _bucketize_position(F.col("position"), room).alias("shard")
    )
    return placed.select("node", "shard").union(filled)


def allocate_move_quotas(
    demand: dict[tuple[int, int], int], room: list[int]
) -> Counter:
    """How many nodes may move from shard to shard; ``room`` is updated to what is free then.

    Opposite wishes are exchanges and need no room. The others are granted while there is some.
    """
    quotas = Counter()
    for (shard, target), wanted in sorted(demand.items()):
        exchanged = min(wanted, demand.get((target, shard), 0))
        added = min(wanted - exchanged, room[target])
        room[target] -= added
        room[shard] += added
        quotas[shard, target] = exchanged + added
    return +quotas


@stored
def _propose_moves(placed: DataFrame, arcs: DataFrame) -> DataFrame:
    """A stored table of the nodes that would ``gain`` neighbours in a ``target`` shard.

    Of two neighbours, only the one with more to gain may wish. A node that was just refused sits
    out, so that its neighbours can come to it.
    """
    shards = LookupTable(
        placed.selectExpr("node AS other", "shard AS target"), ["other"]
    )
    votes = (
        shards.join(arcs, "inner", spread_by=["node"]).groupBy("node", "target").count()
    )
    at_home = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    favourite = F.max_by("target", F.struct("count", F.xxhash64("node", "target")))
    hopeful = materialize(
        votes.join(placed.filter("NOT refused"), "node")
        .groupBy("node", "shard")
        .agg(favourite.alias("target"), (F.max("count") - at_home).alias("gain"))
        .filter("gain > 0")
    )

    gains = LookupTable(hopeful.select("node", "gain"), ["node"])
    rivals = gains.join(arcs, "inner", spread_by=["other"]).selectExpr(
        "other AS node", "node AS rival", "gain AS rival_gain"
    )
    contests = gains.join(rivals, "inner", spread_by=["rival"])
    beaten = contests.filter(
        "rival_gain > gain OR (rival_gain = gain AND rival > node)"
    )
    return hopeful.join(beaten.select("node").distinct(), "node", "left_anti")


def _apply_moves(placed: DataFrame, wishes: DataFrame, quotas: Counter) -> DataFrame:
    """The placement after each route's quota has gone to the nodes with most to gain."""
    # There is one row per pair of shards at most.
    routes = [
        {"shard": shard, "target": to, "quota": n} for (shard, to), n in quotas.items()
    ]
    listed = F.from_json(F.lit(json.dumps(routes)), _ROUTES_TYPE)
    allowed = placed.sparkSession.range(1, numPartitions=1).select(F.inline(listed))

    by_gain = wishes.withColumn("loss", -F.col("gain"))
    queued = with_position(by_gain, ["loss", "node"], keys=["shard", "target"])
    answered = queued.join(
        F.broadcast(allowed), ["shard", "target"], "left"
    ).selectExpr("node", "target", "position < coalesce(quota, 0) AS granted")
    return placed.join(answered, "node", "left").selectExpr(
        "node", "if(granted, target, shard) AS shard", "granted IS FALSE AS refused"
    )


def _with_random_position(nodes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add each node's ``position`` in a fixed pseudo-random order."""
    drawn = nodes.withColumn("lot", F.xxhash64("node", *keys or []))
    return with_position(drawn, ["lot", "node"], keys or [])


def _bucketize_position(position: Column, sizes: list[int]) -> Column:
    """Which of consecutive ranges of these sizes holds a position."""
    ends = F.lit(list(accumulate(sizes))).cast("array<bigint>")
    return F.size(F.filter(ends, lambda end: end <= position))
