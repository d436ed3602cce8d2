"""Tests for exact quantiles and sketch error bounds."""

import bisect
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import assert_same_rows, create_df, collect_rows
from trialsift.operators import sketches
from trialsift.operators.quantiles import QUARTILES, describe_distribution


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(4)
    sizes = {
        "hot": 30_000,
        **{f"g{size}": size for size in [1, 2, 3, 4, 5, 10, 101, 2000]},
    }
    return {
        key: sorted(round(rng.lognormvariate(3, 1) - 20, 1) for _ in range(size))
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def table(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    return create_df(spark, rows, "key string, value double").repartition(13)


@pytest.mark.parametrize("band_width", [None, 7])
@pytest.mark.parametrize("interpolate, method", [(True, "linear"), (False, "lower")])
def test_distribution_matches_numpy(table, groups, band_width, interpolate, method):
    stats_df = describe_distribution(
        table, "value", QUARTILES, ["key"], interpolate, band_width
    )
    expected = [
        (
            key,
            len(values),
            float(np.mean(values)),
            float(np.std(values, ddof=1)) if len(values) > 1 else None,
            *np.quantile(values, [0, *QUARTILES.values(), 1], method=method).tolist(),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(collect_rows(stats_df), expected)


@pytest.mark.parametrize("band_width", [None, 7])
def test_distribution_of_all_null_column_returns_one_row(table, band_width):
    stats_df = describe_distribution(
        table.filter("value IS NULL"), "value", QUARTILES, band_width=band_width
    )
    assert collect_rows(stats_df) == [(0, *[None] * 7)]


def test_approx_quantiles_are_input_values_within_rank_tolerance(table, groups):
    quantile_rows = sketches.approx_quantiles(
        table, "value", QUARTILES, ["key"]
    ).collect()
    assert {row.key: row.n for row in quantile_rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in quantile_rows:
        assert row.p25 <= row.p50 <= row.p75
        for name, probability in QUARTILES.items():
            min_rank = bisect.bisect_left(groups[row.key], row[name]) + 1
            max_rank = bisect.bisect_right(groups[row.key], row[name])
            tolerance = row.n * 0.0025 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * row.n <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_five_percent(spark):
    rows = [
        (str(n), str(n % 3000), ["", " ", None][n % 3], None) for n in range(90_000)
    ]
    df = create_df(spark, rows, "a string, b string, c string, d string").repartition(
        20
    )
    actual = {
        name: counts for name, *counts in sketches.approx_distinct(df, "abcd").collect()
    }
    assert actual == {
        "a": [90_000, pytest.approx(90_000, rel=0.05)],
        "b": [90_000, pytest.approx(3000, rel=0.05)],
        "c": [60_000, 2],
        "d": [0, 0],
    }
    assert collect_rows(sketches.approx_distinct(df.limit(0), ["a"])) == [("a", 0, 0)]


@pytest.mark.parametrize("partitions", [1, 300])
def test_finds_frequent_items_when_cardinality_exceeds_sketch_size(spark, partitions):
    counts = Counter({f"common {n}": n for n in range(100, 700, 10)}, hot=100_000)
    counts.update(f"rare {n}" for n in range(200_000))
    rows = [(item,) for item in counts.elements()] + [(None,)] * 5000
    random.Random(5).shuffle(rows)
    df = create_df(spark, rows, "item string").repartition(partitions)
    total = counts.total()

    estimates = defaultdict(list)
    for item, estimate, total_items in sketches.approx_frequent(
        df, "item", 0.001
    ).collect():
        estimates[item].append(estimate)
        assert total_items == total
    assert {item for item, n in counts.items() if n >= total / 1000} <= set(estimates)
    for item, (estimate,) in estimates.items():
        assert counts[item] >= 0.00075 * total
        assert 0 <= estimate - counts[item] <= 0.00025 * total
