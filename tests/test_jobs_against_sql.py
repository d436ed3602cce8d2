"""Tests that jobs with exact results match their reference SQL in rows, column names and types."""

import pytest

from tests import messy_registry
from tests.helpers import assert_same_rows, open_database, collect_rows
from trialsift.operators.skew import BROADCAST_LIMIT_SETTING, GROUP_LIMIT_SETTING
from trialsift.plans.catalog import JOBS
from trialsift.plans.sql import statement
from trialsift.session import session_settings

SAME_RESULT_AS = {
    "stream_frequent_study_types": "frequent_study_types",
    "stream_top_conditions": "top_conditions",
    "stream_mean_duration": "mean_trial_duration",
    "stream_upsert_trial_updates": "upsert_trial_updates",
}
WITHOUT_SQL = [
    "approx_distinct_values",
    "approx_duration_quartiles_by_sponsor",
    "approx_frequent_conditions",
    "curate_trials_table",
    "damage_by_source_file",
    "duration_summary",
    "load_trials_csv_mixed",
    "normalize_dates_lenient",
    "predict_study_type",
    "predict_trial_duration",
    "repair_records_by_source",
    "repair_shifted_records",
]
ORDERED = [
    "category_value_counts",
    "completed_diabetes_by_year",
    "frequent_study_types",
    "top_conditions",
    "top_conditions_ignore_case",
]
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    'STRUCT("name" VARCHAR, "value" VARCHAR)[]': "array<struct<name:string,value:string>>",
}

# Jobs must not depend on session config. These settings also force the large-table code paths.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.caseSensitive": "true",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    "spark.sql.shuffle.partitions": "11",
    BROADCAST_LIMIT_SETTING: "-1",
    GROUP_LIMIT_SETTING: "3",
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty", "unusual_session"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        yield f"{data_root}/sf0.01"
        return
    dataset_dir = tmp_path_factory.mktemp(request.param)
    write_dataset = (
        messy_registry.write_empty
        if request.param == "empty"
        else messy_registry.write_messy
    )
    write_dataset(dataset_dir)
    with session_settings(
        spark, NON_DEFAULT_SPARK_CONF if request.param == "unusual_session" else {}
    ):
        yield str(dataset_dir)


@pytest.fixture(scope="module")
def database(data_dir):
    with open_database(data_dir) as connection:
        yield connection


@pytest.mark.parametrize("name", [name for name in JOBS if name not in WITHOUT_SQL])
def test_job_matches_reference_sql(spark, data_dir, database, name):
    expected = database.sql(statement(SAME_RESULT_AS.get(name, name)))
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    actual_df = JOBS[name](spark, data_dir)
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    if name in ORDERED:
        assert collect_rows(actual_df) == expected.fetchall()
    else:
        assert_same_rows(collect_rows(actual_df), expected.fetchall())


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_job_without_reference_sql_is_deterministic(spark, data_dir, name):
    first, second = (collect_rows(JOBS[name](spark, data_dir)) for _ in range(2))
    assert_same_rows(first, second)
