import zlib
from collections import Counter
from itertools import combinations

from tests.helpers import collect_row_counts, create_df
from tests.llm.samples import create_documents_df, edge_case_rows, random_text
from trialsift.llm import sharding


def assert_balanced_and_contiguous(assignments, n_shards):
    slots = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert sum(map(len, slots)) == len(assignments)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_duplicate_texts_are_colocated_in_balanced_shards(spark):
    rows = [(i, random_text(i % 20 if i < 70 else i, 10)) for i in range(400)]
    rows += [(400, random_text(0, 100_000)), *edge_case_rows("twice")]
    docs_df = create_documents_df(spark, rows)
    sharded_df = sharding.shard_documents(docs_df, 7)
    assignments = sharded_df.collect()
    assert_balanced_and_contiguous(assignments, 7)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(data), zlib.crc32(data)) for doc_id, data in encoded]
    assert Counter(row[:3] for row in assignments) == Counter(expected)
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {data for _, data in encoded}
    )
    assert collect_row_counts(
        sharding.shard_documents(docs_df.repartition(3), 7)
    ) == collect_row_counts(sharded_df)


def test_oversized_group_fills_one_shard_and_overflows(spark, either_join):
    rows = [(i, "same" if i % 3 == 0 else f"text {i}") for i in range(300)]
    assignments = sharding.shard_documents(
        create_documents_df(spark, rows), 6
    ).collect()
    assert_balanced_and_contiguous(assignments, 6)
    assert (
        max(Counter(row.shard for row in assignments if row.doc_id % 3 == 0).values())
        == 50
    )


def test_moves_reduce_edge_cut_when_all_shards_are_full(spark):
    edges = [
        pair
        for start in range(0, 240, 4)
        for pair in combinations(range(start, start + 4), 2)
    ]
    nodes_df = spark.range(240).toDF("node")
    edges_df = create_df(spark, edges, "a bigint, b bigint")
    cut_sizes = []
    for max_steps in (0, 4):
        shard_by_node = dict(
            sharding.balanced_shards(nodes_df, edges_df, 2, max_steps).collect()
        )
        assert Counter(shard_by_node.values()) == {0: 120, 1: 120}
        cut_sizes.append(sum(shard_by_node[a] != shard_by_node[b] for a, b in edges))
    assert cut_sizes[1] < cut_sizes[0] / 3


def test_move_quotas_respect_shard_capacity():
    free_capacity = [0, 2, 0]
    quotas = sharding.allocate_move_quotas(
        {(0, 1): 9, (1, 0): 4, (1, 2): 3, (2, 0): 1}, free_capacity
    )
    assert quotas == {(0, 1): 6, (1, 0): 4, (2, 0): 1}
    assert free_capacity == [1, 0, 1]


def test_fewer_documents_than_shards(spark):
    assert sharding.shard_documents(create_documents_df(spark, []), 4).isEmpty()
    assignments = sharding.shard_documents(
        create_documents_df(spark, [(1, "a"), (2, "a")]), 4
    ).collect()
    assert len(assignments) == 2
    assert_balanced_and_contiguous(assignments, 4)
