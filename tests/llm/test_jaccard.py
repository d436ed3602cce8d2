import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_row_counts
from tests.llm import brute_force
from tests.llm.samples import create_documents_df, edge_case_rows, random_text
from trialsift.llm import jaccard, signature_tree, signatures

# Multiples of 1024 map to only four bitmap bits, which forces collisions.
COLLIDING_TOKENS = st.integers(-6, 6).map(lambda number: number * 1024)


def build_signatures(token_sets):
    encoded = [
        signatures.sign(0, i, len(s), np.array(sorted(s)))
        for i, s in enumerate(token_sets)
    ]
    return np.frombuffer(b"".join(encoded), signatures.SIGNATURE)


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@given(st.lists(st.sets(COLLIDING_TOKENS, min_size=1), min_size=1, max_size=40))
@settings(deadline=None)
def test_traversal_never_prunes_similar_pairs(token_sets):
    candidates = set(
        zip(
            *signatures.find_candidate_pairs(
                build_signatures(token_sets), build_signatures(token_sets), True, 60
            )
        )
    )
    for (i, a), (j, b) in combinations(enumerate(token_sets), 2):
        assert (i, j) in candidates or 100 * len(a & b) < 60 * len(a | b)


def test_prunes_nodes_by_bitmap_and_size():
    def build_node(token_sets):
        return signatures.merge(build_signatures(token_sets), len(token_sets))

    query_node = build_node([range(i, i + 100) for i in range(10)])
    assert signatures.may_link(query_node, build_node([range(5, 105)] * 2), 80).all()
    assert not signatures.may_link(
        query_node, build_node([range(i, i + 100) for i in range(50, 60)]), 80
    ).any()
    assert not signatures.may_link(
        query_node, build_node([range(130), range(200)]), 80
    ).any()


@pytest.mark.parametrize("min_percent", [80, 50])
def test_groups_match_brute_force(spark, min_percent):
    texts = [apply_random_edits(random_text(i % 8, 100), i, i % 5) for i in range(60)]
    at_threshold = random_text(50, 104).split()
    below_threshold = random_text(51, 104).split()
    texts += [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    ]
    texts += [
        random_text(52, 100_000),
        apply_random_edits(random_text(52, 100_000), 0, 500).upper(),
    ]
    texts += ["a b", "A\nb", "a b c"]
    rows = [*enumerate(texts), *edge_case_rows(random_text(0, 100))]
    actual = jaccard.near_duplicate_groups(
        create_documents_df(spark, rows), min_percent=min_percent
    )
    assert collect_row_counts(actual) == Counter(
        brute_force.similarity_groups(rows, min_percent=min_percent)
    )


def test_groups_transitive_chains_and_dense_clusters_across_pages(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(signature_tree, "PAGE_ENTRIES", 6)
    words = random_text(1, 600).split()
    texts = [
        " ".join(words[start : start + 100])
        for start in range(0, 480, 8)
        if start != 240
    ]
    texts += [apply_random_edits(random_text(2, 100), i, i % 4) for i in range(80)]
    texts += [f"{random_text(3, 85)} {random_text(100 + i, 13)}" for i in range(30)]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    actual = jaccard.near_duplicate_groups(create_documents_df(spark, rows))
    assert collect_row_counts(actual) == Counter(brute_force.similarity_groups(rows))


def test_similarity_join_returns_all_similar_pairs_of_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(signature_tree, "PAGE_ENTRIES", 8)
    rows = [
        (i, apply_random_edits(random_text(i % 3, 100), i, 1 + i % 2))
        for i in range(60)
    ]
    shingle_sets = [brute_force.build_shingles(text) for _, text in rows]
    pairs = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
    ]
    actual = jaccard.similar_pairs(
        create_documents_df(spark, [*rows, (99, rows[4][1].upper()), (98, None)])
    )
    assert collect_row_counts(actual) == Counter(
        [(4, 99, 1.0), *[pair for pair in pairs if pair[2] >= 0.8]]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(0, 100)
    expected = [
        (2, text),
        (2, random_text(1, 100)),
        (None, random_text(2, 100)),
        (7, None),
        (8, None),
        (9, " "),
    ]
    docs = create_documents_df(
        spark, [*expected, (2, text), (5, apply_random_edits(text, 0, 1)), (None, text)]
    )
    assert collect_row_counts(jaccard.drop_near_duplicates(docs)) == collect_row_counts(
        create_documents_df(spark, expected)
    )


def test_empty_input(spark):
    assert jaccard.near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
