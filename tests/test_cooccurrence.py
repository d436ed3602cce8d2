"""Tests for item co-occurrence counts, connected components and item clustering."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.helpers import collect_row_counts, create_df, get_physical_plan, collect_rows
from trialsift.operators import cooccurrence
from trialsift.operators.components import connected_components
from trialsift.operators.cooccurrence import cluster_items, count_item_pairs
from trialsift.operators.skew import GROUP_LIMIT_SETTING
from trialsift.session import session_settings


def create_lists_df(spark, texts):
    return create_df(spark, list(enumerate(texts)), "id bigint, text string")


@pytest.mark.parametrize("block_size", [3, 128])
def test_pairs_match_brute_force_for_long_and_duplicate_lists(
    spark, either_join, block_size
):
    rng = random.Random(6)
    names = [f"item {n}" for n in range(400)] + ["", " ", " item 1 ", "😀", "～"]
    texts = [
        "|".join(rng.choices(names, k=size)) for size in [300, 250, *[1, 2, 3, 5] * 50]
    ]
    texts += ["😀|～|a|a"] * 100 + [None, "", "|"]
    item_sets = [sorted(set(brute_force.items(text))) for text in texts]
    item_counts = Counter(itertools.chain(*item_sets))
    pair_counts = Counter(
        pair for items in item_sets for pair in itertools.combinations(items, 2)
    )

    pairs_df = count_item_pairs(
        create_lists_df(spark, texts), "text", "id", block_size=block_size
    )
    assert collect_row_counts(pairs_df) == Counter(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    )


@pytest.mark.parametrize("min_rows", [1, 2, 3])
def test_overlapping_and_duplicate_long_lists_match_brute_force(spark, min_rows):
    rng = random.Random(min_rows)
    names = [f"item {n}" for n in range(260)]
    texts = [
        "|".join(rng.sample(names, size)) for size in [40, 40, *[12] * 9, *[1, 2] * 90]
    ]
    texts += texts[1:4] + texts[3:4] + ["|".join(reversed(texts[5].split("|")))]
    item_sets = [sorted(brute_force.items(text)) for text in texts]
    item_counts = Counter(itertools.chain(*item_sets))
    pair_counts = Counter(
        pair for items in item_sets for pair in itertools.combinations(items, 2)
    )
    pairs = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_rows
    ]
    edges = [(a, b) for a, b, n, n_a, n_b in pairs if n >= max(n_a, n_b)]
    clusters = brute_force.components([*edges, *zip(item_counts, item_counts)])

    df = create_lists_df(spark, texts)
    assert collect_row_counts(
        count_item_pairs(df, "text", "id", min_rows, block_size=8)
    ) == Counter(pairs)
    assert collect_row_counts(
        cluster_items(df, "text", "id", min_rows, one_in=1, block_size=8)
    ) == Counter(
        (item, min(cluster, key=lambda name: (-item_counts[name], name)), len(cluster))
        for cluster in clusters
        for item in cluster
    )


def test_pairs_shuffle_on_integer_codes_and_partitions_scale_with_item_count(
    spark, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "_LISTINGS_PER_TASK", 2)
    plan = get_physical_plan(
        count_item_pairs(create_lists_df(spark, ["a|b"] * 1000), "text", "id")
    )
    assert re.search(
        r"Exchange hashpartitioning\(code_a#\d+L, code_b#\d+L, \d+\)", plan
    )
    assert "hashpartitioning(item" not in plan
    assert re.search(r"Exchange hashpartitioning\(id#.*, 1000\)", plan)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(1, None), (2, ""), (3, " | |"), (4, "a|a"), (5, "a|b")], []),
        (
            [(1, "b|a"), (1, "b|a"), (None, " a|b|c"), (None, None), (2, "b")],
            [("a", "b", 3, 3, 4)],
        ),
    ],
    ids=["no rows", "no pairs", "repeated and null ids"],
)
def test_count_item_pairs_handles_edge_cases(spark, rows, expected):
    df = create_df(spark, rows, "id bigint, text string")
    assert collect_rows(count_item_pairs(df, "text", "id")) == expected


def test_large_list_avoids_pair_explosion(spark):
    """Generating all 1.8 billion pairs for this list would not finish in a reasonable time."""
    names = [f"item {n:05d}" for n in range(60_000)]
    large_list = "|".join(names)
    texts = [large_list, *names, "item 00007|item 50000|other"]
    pairs_df = count_item_pairs(create_lists_df(spark, texts), "text", "id")
    assert collect_rows(pairs_df) == [("item 00007", "item 50000", 2, 3, 3)]

    clusters_df = cluster_items(
        create_lists_df(spark, [large_list, *texts]), "text", "id"
    )
    assert set(collect_rows(clusters_df.drop("item"))) == {
        ("item 00007", 60_000),
        ("other", 1),
    }


@pytest.mark.parametrize("task_limit, chain", [(0, 30), (200, 1500), (10_000, 1500)])
def test_components_match_brute_force(spark, either_join, task_limit, chain):
    rng = random.Random(7)
    chain_nodes = rng.sample(range(chain), chain)
    edges = [(f"c{a}", f"c{b}") for a, b in itertools.pairwise(chain_nodes)]
    edges += (
        [("hub", f"spoke {n}") for n in range(300)] + [("loop", "loop")] + edges[:9]
    )
    edges += [(f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(70)]

    with session_settings(spark, {GROUP_LIMIT_SETTING: str(task_limit)}):
        rows = collect_rows(
            connected_components(create_df(spark, edges, "a string, b string"))
        )
    nodes_by_component = defaultdict(set)
    for node, component in rows:
        nodes_by_component[component].add(node)
    assert len(rows) == len(dict(rows))
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        edges
    )


@pytest.mark.parametrize("lone_rows, family", [(38, ("big", 3)), (39, ("b", 2))])
def test_edge_requires_five_percent_of_more_frequent_item_rows(
    spark, either_grouping, lone_rows, family
):
    texts = ["big"] * lone_rows + ["big|b", "b|big", "b|c", "c|b|c", "c|once"]
    rows = collect_rows(cluster_items(create_lists_df(spark, texts), "text", "id"))
    cluster_by_item = {item: (name, size) for item, name, size in rows}
    assert cluster_by_item["b"] == cluster_by_item["c"] == family
    assert cluster_by_item["once"] == ("once", 1)
