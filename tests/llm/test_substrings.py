import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_row_counts
from tests.llm import brute_force
from tests.llm.samples import create_documents_df, edge_case_rows, random_text
from trialsift.llm.batches import combine
from trialsift.llm.recompression import find_anchor_runs
from trialsift.llm.substrings import remove_repeats

BLOCKS = st.lists(
    st.lists(st.integers(0, 3), min_size=1, max_size=50), min_size=3, max_size=3
)


def get_window_anchors(words, width):
    hashes = combine(np.array(words, np.uint64), np.uint64(1))
    runs = find_anchor_runs(hashes, np.arange(len(words)) + width <= len(words), width)
    return np.repeat(runs.anchor, runs.n_windows).tolist()


@given(
    BLOCKS,
    st.lists(st.integers(0, 2), min_size=1, max_size=30),
    st.sampled_from([1, 2, 9, 35]),
)
@settings(deadline=None, max_examples=300)
def test_equal_windows_get_equal_anchors_in_any_context(blocks, block_order, width):
    words = [word for block_index in block_order for word in blocks[block_index]]
    windows = brute_force.sliding_windows(words, width)
    assert len(set(zip(windows, get_window_anchors(words, width), strict=True))) == len(
        set(windows)
    )


def test_many_windows_share_an_anchor():
    assert len(set(get_window_anchors(range(10_000), 35))) < 10_000 / 8


@pytest.mark.parametrize("width", [35, 6])
def test_remove_repeats_matches_brute_force(spark, either_join, width):
    rng = random.Random(width)
    source_words = random_text(0, 2000).split()
    starts = [rng.randrange(len(source_words)) for _ in range(40)]
    texts = [
        f"{random_text(pos + 1, pos % 9)} {' '.join(source_words[pos : pos + 30 + pos % 50])}"
        for pos in starts
    ]
    texts += [
        f"{i}a {random_text(-n, n)}\n{i}b"
        for n in (width - 1, width, width + 1)
        for i in (1, 2)
    ]
    texts += [
        "y " * width,
        "z " * (width + 1),
        "p q r " * 40 + "end",
        random_text(-99, 40).upper(),
    ]
    texts += [
        f"{random_text(5000, 150_000)} {random_text(5000, 60)}",
        random_text(-99, 40),
    ]
    rows = [*enumerate(texts), *edge_case_rows(random_text(6000, 50))]

    deduplicated_words = brute_force.remove_repeated_windows(
        [text for _, text in rows], width
    )
    word_counts = [len(brute_force.split_words(text)) for _, text in rows]
    expected = [
        (i, n, n - len(w), " ".join(w))
        for (i, _), n, w in zip(rows, word_counts, deduplicated_words)
    ]
    assert collect_row_counts(
        remove_repeats(create_documents_df(spark, rows), width)
    ) == Counter(expected)


def test_remove_repeats_handles_empty_input_and_null_text(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()
    assert remove_repeats(create_documents_df(spark, [(1, None)])).collect() == [
        (1, 0, 0, "")
    ]
