"""Tests for next-row (lead) lookups on skewed data, where one key has a third of the rows."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_row_counts, create_df
from trialsift.operators.ordering import with_range_blocks, with_next
from trialsift.operators.versions import latest_per_key, versions_as_of, with_validity
from trialsift.session import session_settings


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    return [
        (
            row_id,
            "hot" if row_id % 3 == 0 else f"k{rng.randrange(900)}",
            rng.choice([None, 1, 2]),
        )
        for row_id in rng.sample(range(6000), 6000)
    ]


@pytest.fixture
def table(spark, rows):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield create_df(spark, rows, "id bigint, key string, time int").repartition(5)


def test_range_blocks_are_balanced_despite_hot_key(table):
    block_counts_df = (
        with_range_blocks(table, ["key", "time", "id"]).groupBy("block").count()
    )
    sizes = dict(block_counts_df.collect()).values()
    assert max(sizes) < 0.2 * sum(sizes)


def test_next_rows_match_brute_force_across_blocks(table, rows):
    histories = defaultdict(list)
    for row_id, key, time in sorted(rows, key=lambda row: (row[2] or 0, row[0])):
        histories[key].append((key, time, row_id))
    paired_df = with_next(table.select("key", "time", "id"), "key", ["time", "id"])
    assert collect_row_counts(paired_df) == Counter(
        (*row, next_row)
        for history in histories.values()
        for row, next_row in itertools.pairwise([*history, None])
    )


def test_versions_as_of_returns_latest_version_at_cutoff(table):
    history_df = with_validity(table, "key", ["time", "id"])
    for cutoff in (0, 1, 2):
        eligible_df = table.filter(F.col("time").isNull() | (F.col("time") <= cutoff))
        snapshot_df = versions_as_of(history_df, "time", F.lit(cutoff)).select(
            table.columns
        )
        assert collect_row_counts(snapshot_df) == collect_row_counts(
            latest_per_key(eligible_df, "key", ["time", "id"])
        )
