"""Compute the connected components of a graph stored as an edge list.

Uses the randomised algorithm of Bögeholz, Brand and Todor, "In-database connected component
analysis" (ICDE 2020). Each iteration contracts every node into its lowest-hash neighbour, which
removes a constant fraction of the nodes on average. The number of iterations is therefore
logarithmic in the component size, even if the component is one long chain. Before each iteration,
every partition rewrites its local edges as star graphs, so a node can jump directly to the
lowest-hash node reachable within that partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.operators.skew import LookupTable, count_required_tasks
from trialsift.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the representative node of its ``component``.

    ``edges`` must have two non-null columns. The result is materialized.
    """
    edges = materialize(edges.toDF("node", "other"))
    leader_mappings = []
    while n_tasks := count_required_tasks(edges):
        seed = F.lit(len(leader_mappings))
        star_edges = materialize(_build_star_edges(edges.repartition(n_tasks), seed))
        leader_mappings.append(materialize(_assign_leaders(star_edges, seed)))
        edges = materialize(
            _contract_edges(star_edges, LookupTable(leader_mappings[-1], ["node"]))
        )

    components = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        lookup = LookupTable(components.toDF("leader", "component"), ["leader"])
        component = F.coalesce("component", "leader").alias("component")
        components = materialize(
            lookup.join(leaders, "left", ["node"]).select("node", component)
        )
    return components


def _build_star_edges(edges: DataFrame, seed: Column) -> DataFrame:
    """Link each ``node`` to the lowest-hash node reachable within its partition."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (buffered_batches := list(batches)):
            return
        endpoints, hashes = map(
            pc.list_flatten, pa.Table.from_batches(buffered_batches).columns
        )
        nodes = pc.unique(endpoints.take(pc.sort_indices(hashes)))
        pairs = pc.index_in(endpoints, nodes).to_numpy().reshape(-1, 2)
        parent = np.arange(len(nodes))
        while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
            np.minimum.at(parent, pairs.max(axis=1), pairs.min(axis=1))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            pairs = parent[pairs]
        yield pa.record_batch({"node": nodes, "other": nodes.take(parent)})

    hashed = edges.select(
        F.array("node", "other").alias("ends"),
        F.array(F.xxhash64(seed, "node"), F.xxhash64(seed, "other")).alias("hashes"),
    )
    return hashed.mapInArrow(contract_partition, edges.schema)


def _assign_leaders(star_edges: DataFrame, seed: Column) -> DataFrame:
    """Assign each ``node`` its lowest-hash star centre as ``leader``."""
    candidate = F.struct(F.xxhash64(seed, "other").alias("hash"), "other")
    return star_edges.groupBy("node").agg(F.min(candidate)["other"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: LookupTable) -> DataFrame:
    """Replace both endpoints with their leaders, then drop self-loops and duplicate edges."""
    first_mapped = leaders.join(edges, "inner", spread_by=["other"]).select(
        F.col("other").alias("node"),
        F.col("leader").alias("first"),
        F.col("node").alias("origin"),
    )
    both_mapped = leaders.join(first_mapped, "inner", spread_by=["origin"]).filter(
        "first != leader"
    )
    return both_mapped.select(
        F.least("first", "leader").alias("node"),
        F.greatest("first", "leader").alias("other"),
    ).distinct()
