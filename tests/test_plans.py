"""Verify that the physical plans have the properties the jobs need to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan
from trialsift.analysis import Analysis
from trialsift.curation import recover
from trialsift.operators import skew
from trialsift.plans.catalog import JOBS
from trialsift.plans.inputs import cleaned_trials
from trialsift.session import session_settings
from trialsift.sources.tables import read_table

DATE_COLUMN_NAMES = ["start_date", "completion_date"]
QUESTION_4_COLUMNS = ["study_status", "conditions", "completion_date"]
MAX_COMPILED_METHOD_BYTES = 8000

# These jobs materialize their counts so that the result and the report share a single scan.
STORED_PASSES = {
    "frequent_study_types": Analysis.study_types,
    "top_conditions": Analysis.top_conditions,
    "completed_diabetes_by_year": Analysis.topic_trials_by_year,
}


@pytest.fixture
def plan(spark, data_root):
    def get_job_plan(name, data_dir=f"{data_root}/sf0.001"):
        if name in STORED_PASSES:
            return get_physical_plan(
                STORED_PASSES[name](Analysis(cleaned_trials(spark, data_dir)))
            )
        return get_physical_plan(JOBS[name](spark, data_dir))

    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield get_job_plan


@pytest.fixture
def hot_rows(spark):
    """Yield skewed rows (one third hot key, one third null) with AQE and auto-broadcast off."""
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.col("id"))
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        skew.BROADCAST_LIMIT_SETTING: "1000",
        skew.GROUP_LIMIT_SETTING: "1000",
    }
    with session_settings(spark, settings):
        yield spark.range(30_000).withColumn("key", key)


def recovered_records(spark, data_dir):
    tables = [
        read_table(spark, data_dir, name)
        for name in ("trial_records", "registry_codes")
    ]
    return recover(*tables)


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "name, columns, shuffles",
    [
        ("frequent_study_types", ["study_type"], 1),
        ("top_conditions", ["conditions"], 1),
        ("mean_trial_duration", DATE_COLUMN_NAMES, 1),
        ("completed_diabetes_by_year", QUESTION_4_COLUMNS, 2),
        (
            "contributing_records",
            ["study_status", "conditions", "study_type", *DATE_COLUMN_NAMES],
            2,
        ),
        ("category_value_counts", ["study_status", "funder_type", "study_type"], 2),
        ("split_conditions", ["row_id", "conditions"], 0),
        ("normalize_dates_first_of_month", ["row_id", *DATE_COLUMN_NAMES], 0),
        ("mean_duration_by_date_policy", DATE_COLUMN_NAMES, 1),
        ("duration_quartiles_exact", DATE_COLUMN_NAMES, 2),
        ("diabetes_completion_trend", QUESTION_4_COLUMNS, 2),
        ("topic_completions_by_year", QUESTION_4_COLUMNS, 1),
        (
            "sponsor_portfolio",
            ["study_status", "conditions", "sponsor", *DATE_COLUMN_NAMES],
            2,
        ),
        ("top_collaborators", ["sponsor", "collaborators"], 2),
        ("table_shape", [], 1),
    ],
)
def test_job_uses_single_scan_with_column_pruning(plan, name, columns, shuffles):
    plan_text = plan(name)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert re.findall(r"(\w+):", read_schema) == columns
    assert plan_text.count("Exchange ") == shuffles
    assert not re.search("Python|Join|Cartesian", plan_text)


@pytest.mark.parametrize(
    "name", ["missing_counts", "describe_text_columns", "approx_distinct_values"]
)
def test_profiling_jobs_scan_table_once(plan, name):
    assert plan(name).count("FileScan") == 1


@pytest.mark.parametrize(
    "name, parses", [("trial_durations", 2), ("top_conditions_by_year", 1)]
)
def test_each_date_is_parsed_once(plan, name, parses):
    assert plan(name).count("regexp_replace") == parses


@pytest.mark.parametrize(
    "build",
    [
        JOBS["describe_text_columns"],
        JOBS["normalize_dates_lenient"],
        JOBS["repair_shifted_records"],
        JOBS["topic_completions_by_year"],
        JOBS["topic_term_matches"],
        recovered_records,
    ],
)
def test_codegen_methods_stay_within_jit_size_limit(spark, data_root, capsys, build):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        build(spark, f"{data_root}/sf0.001").explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, sizes)) <= MAX_COMPILED_METHOD_BYTES, sizes


def test_status_and_term_filters_are_pushed_down(plan):
    pushed = re.search(r"PushedFilters: (.*)", plan("completed_diabetes_by_year"))[1]
    assert (
        "EqualTo(study_status,COMPLETED)" in pushed
        and "StringContains(conditions" in pushed
    )


def test_top_k_limit_is_applied_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan("top_conditions")
    for name in ("top_conditions_by_year", "inspect_export_header"):
        assert re.search(r"WindowGroupLimit .* Partial", plan(name))


def test_lookup_table_is_broadcast_only_when_small(spark, hot_rows):
    def join_lookup(size):
        table = spark.range(-1, size).select(
            F.col("id").alias("key"), F.lit("x").alias("value")
        )
        return skew.LookupTable(table, ["key"]).join(hot_rows, "left", spread_by=["id"])

    assert "BroadcastHashJoin" in get_physical_plan(join_lookup(10))
    assert "Broadcast" not in get_physical_plan(join_lookup(3000))
    assert join_lookup(3000).agg(F.count("*"), F.count("value")).first() == (
        30_000,
        11_000,
    )
    assert largest_partition_fraction(join_lookup(3000)) < 0.2


def test_salted_group_totals_match_window_and_avoid_skew(hot_rows):
    assert skew.has_large_group(hot_rows, ["key"]) and not skew.has_large_group(
        hot_rows, ["id"]
    )
    aggregations = {"n": F.count("*"), "first": F.min("id")}
    salted_df = skew.with_group_totals(
        hot_rows, ["key"], aggregations, ["id"], sliced=True
    )
    windowed_df = skew.with_group_totals(
        hot_rows, ["key"], aggregations, ["id"], sliced=False
    )
    assert sorted(salted_df.collect()) == sorted(windowed_df.collect())
    assert largest_partition_fraction(salted_df) < 0.2
