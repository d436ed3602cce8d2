"""Tests for value and list item counts, topic matching and rare category detection."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_row_counts, create_df, collect_rows
from trialsift.functions.text import contains_any, count_list_elements
from trialsift.operators import categories, frequency, topics


def create_text_df(spark, values):
    return create_df(spark, list(enumerate(values)), "id bigint, text string")


def test_frequent_values_applies_min_count_and_keeps_empty_strings(spark):
    values = ["seven"] * 7 + ["eight"] * 8 + [""] * 9 + [None] * 20
    assert dict(
        frequency.frequent_values(create_text_df(spark, values), "text", 8).collect()
    ) == {
        "eight": 8,
        "": 9,
    }


@pytest.mark.parametrize("delimiter", ["|", ";", ".", "\\", "||", "^$", "é"])
def test_list_splitting_matches_str_split(spark, delimiter):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices([delimiter, *"a \t|,"], k=rng.randrange(7)))
        for _ in range(200)
    ]
    df = create_text_df(spark, [*texts, None])
    expected = [
        (row_id, position, item.strip(" "))
        for row_id, text in enumerate(texts)
        for position, item in enumerate(text.split(delimiter) if text else [], start=1)
    ]
    explode_items = partial(
        frequency.explode_pieces, df, "text", "item", ["id"], delimiter
    )
    assert collect_row_counts(explode_items()) == Counter(expected)
    assert collect_row_counts(explode_items(drop_blank=True)) == Counter(
        row for row in expected if row[-1]
    )
    assert df.agg(F.sum(count_list_elements("text", delimiter))).first()[0] == len(
        expected
    )


def test_most_frequent_breaks_ties_by_item_ascending(spark):
    counts_df = frequency.item_counts(
        create_text_df(spark, ["c|b| |", "z|z|B", "|"]), "text", "item"
    )
    assert collect_rows(frequency.most_frequent(counts_df, "item", 3)) == [
        ("z", 2),
        ("B", 1),
        ("b", 1),
    ]


def test_spellings_map_to_most_frequent_variant(spark, either_grouping):
    counts = [
        ("Low Pain", 3),
        ("LOW \t PAIN", 3),
        ("\tlow pain", 1),
        ("Lów Pain", 9),
        ("\t", 1),
    ]
    mapped_df = frequency.with_preferred_spelling(
        create_df(spark, counts, "s string, frequency long"), "s"
    )
    assert {row[0]: row[2:] for row in collect_rows(mapped_df)} == {
        **dict.fromkeys(["Low Pain", "LOW \t PAIN", "\tlow pain"], ("LOW \t PAIN", 7)),
        "Lów Pain": ("Lów Pain", 9),
        "\t": ("\t", 1),
    }


def test_terms_are_literal_and_only_ascii_case_is_ignored(spark):
    df = create_text_df(
        spark, ["Prediabetes", "DIABETES", "DİABETES", "diabeteſ", "A+", "AA", None]
    )
    case_sensitive_df = df.filter(contains_any("text", ["diabetes", "A+"]))
    case_insensitive_df = df.filter(
        contains_any("text", ["diabetes", "a+"], ignore_case=True)
    )
    assert [row.text for row in case_sensitive_df.collect()] == ["Prediabetes", "A+"]
    assert [row.text for row in case_insensitive_df.collect()] == [
        "Prediabetes",
        "DIABETES",
        "A+",
    ]


@pytest.mark.parametrize("max_inline_terms", [0, 100])
def test_topics_match_brute_force(spark, either_join, max_inline_terms):
    rng = random.Random(3)

    def generate_text(length_bound):
        return "".join(rng.choices("aA%_+(😀 ", k=rng.randrange(length_bound)))

    texts = [None, *[generate_text(12) for _ in range(150)]]
    terms = [
        (rng.choice([None, "", *"stuvwxyz"]), generate_text(5)) for _ in range(60)
    ] + [("s", None)]
    terms_df = create_df(spark, terms + terms[:9], "topic_terms")
    df = create_text_df(spark, texts)
    matches_df = topics.match_topics(df, "text", terms_df, ["id"], max_inline_terms)
    assert sorted(collect_rows(matches_df)) == sorted(
        {
            (row_id, topic)
            for row_id, text in enumerate(texts)
            for topic, term in terms
            if topic and term and term in (text or "")
        }
    )


def test_rare_values_are_counted_per_column_and_exclude_nulls(spark, either_join):
    values = [("x", "y")] * 3 + [("y", "y"), (None, ""), ("z", "x"), ("x", None)]
    rows = [(row_id, *pair) for row_id, pair in enumerate(values)]
    df = create_df(spark, rows, "id bigint, b string, a string")
    expected_flags = ["", "", "", "b", "a", "b,a", ""]
    assert sorted(
        collect_rows(categories.flag_rare_values(df, ["b", "a"], 3, "id"))
    ) == [(*row, flag) for row, flag in zip(rows, expected_flags)]


def test_crosstab_computes_frequencies_before_filtering(spark, either_grouping):
    rows = [("f", "s")] * 3 + [("f", "t"), (None, "t"), ("rare", "t"), ("f", "rare")]
    rows += [("", "s"), ("", None), ("", None), (None, None), (None, "s")]
    df = create_df(spark, rows, "funder string, status string")
    assert sorted(
        collect_rows(categories.frequent_crosstab(df, "funder", "status", 3))
    ) == [
        ("", "s", 1, 1.0),
        ("f", "s", 3, 0.75),
        ("f", "t", 1, 0.25),
    ]
