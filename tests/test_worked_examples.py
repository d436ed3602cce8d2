"""Test jobs against hand-calculated results on a small synthetic registry."""

from datetime import date, datetime, timedelta

import pytest

from tests.helpers import add_parquet_file, assert_same_rows, with_row_ids, collect_rows
from tests.messy_registry import CODES
from trialsift.plans.catalog import JOBS
from trialsift.registry import FIELDS, HEADER_LINE

COMMON_RECORD = "NCT1;T;;COMPLETED;Diabetes|Pain;Big;Lab|Uni;10;OTHER;INTERVENTIONAL;2018-01-01;01/01/2019"
RECORDS = [
    *[COMMON_RECORD] * 6,
    "NCT2;T;;TERMINATED;Pain;Big;Lab;30;OTHER;INTERVENTIONAL;2018-01-01;2018-07-01",
    "NCT3;T;A;COMPLETED;Pain;Small;Lab;N/A;OTHER;INTERVENTIONAL;2019-01-01;2021-01-01",
    "NCT4;T;;RECRUITING;DIABETES;Small;;;OTHER;INDUSTRY;2020-01;2020-07",
    "NCT5;T;;COMPLETED;DIABETES;Small;;;OTHER;;;2021-05-05",
]
LINES = [
    HEADER_LINE,
    "a" + ",b" * 11,
    " ",
    HEADER_LINE,
    'a,"open',
    "a,b",
    "a,b",
    "a" + ",b" * 12,
]


def record(line):
    return dict(zip(FIELDS, [value or None for value in line.split(";")]))


def update(update_id, day, hours_late, **fields):
    updated_at = datetime(2025, 1, 1) + timedelta(days=day)
    timestamps = {
        "updated_at": updated_at,
        "received_at": updated_at + timedelta(hours=hours_late),
    }
    return {**record(RECORDS[7]), "update_id": update_id, **timestamps, **fields}


UPDATES = [
    update(1, 0, 24, study_status="RECRUITING"),
    *[update(2, 99, 25, study_status="RECRUITING")] * 2,
    update(3, 100, 0, acronym="", start_date="1.1.2019", completion_date="2022-04-01"),
    update(
        4, 0, 99, **{**dict.fromkeys(FIELDS), "nct_number": "NCT9", "sponsor": "New"}
    ),
]

EXPECTED = {
    "sponsor_portfolio": [
        ("Big", 7, 6, 78 / 7, 2, "Pain"),
        ("Small", 3, 2, 24.0, 2, "DIABETES"),
    ],
    "top_collaborators": [("Lab", 8, 2), ("Uni", 6, 1)],
    "top_conditions_by_year": [
        (2019, 1, "Diabetes", 6),
        (2019, 2, "Pain", 6),
        (2021, 1, "DIABETES", 1),
        (2021, 2, "Pain", 1),
    ],
    "running_trials_by_year": [
        (2018, 7, 7, 1),
        (2019, 7, 1, 6),
        (2020, 1, 0, 0),
        (2021, 1, 0, 1),
    ],
    "study_type_summary": [("INTERVENTIONAL", 8, 8, 12.75, 7, 10.0)],
    "duration_by_condition": [("Pain", 8, 12.75, 12.0)],
    "mean_duration_by_date_policy": [("drop", 8, 12.75), ("first", 9, 12.0)],
    "diabetes_completion_trend": [(2019, 6, 6, 1.0, None, True)],
    "completed_diabetes_by_year_ignore_case": [(2019, 6, 0), (2021, 1, 1)],
    "date_format_census": [
        ("start_date", "9999-99-99", 8, 8, "2018-01-01"),
        ("start_date", "9999-99", 1, 0, "2020-01"),
        ("completion_date", "99/99/9999", 6, 6, "01/01/2019"),
        ("completion_date", "9999-99-99", 3, 3, "2018-07-01"),
        ("completion_date", "9999-99", 1, 0, "2020-07"),
    ],
    "invalid_category_values": [
        ("study_type", "INDUSTRY", 1, "funder_type"),
        ("study_status", "TERMINATED", 1, None),
    ],
    "topic_term_matches": [
        ("sugar", "Diabetes", 6),
        ("sugar", "%", 0),
        ("ache", "ai", 8),
    ],
    "time_to_completion_curve": [
        ("INTERVENTIONAL", 6, 8, 0, 1, 1.0),
        ("INTERVENTIONAL", 12, 7, 6, 0, 1 / 7),
        ("INTERVENTIONAL", 24, 1, 1, 0, 0.0),
    ],
    "completion_date_changes": [
        ("NCT3", date(2021, 1, 1), date(2022, 4, 1), 15.0, True)
    ],
    "status_transitions": [("RECRUITING", "COMPLETED", 1, 100.0)],
    "audit_trial_updates": [
        ("NCT3", 7, 3, "acronym", "A", "", "cleared"),
        ("NCT3", 7, 3, "start_date", "2019-01-01", "1.1.2019", "reformatted"),
        ("NCT3", 7, 3, "completion_date", "2021-01-01", "2022-04-01", "changed"),
        ("NCT9", None, 4, "sponsor", None, "New", "added"),
    ],
    "stream_daily_missing_counts": [
        (date(2025, 1, 1), 2, 1, 1, 1, 1, 1, 1),
        (date(2025, 4, 10), 1, 1, 0, 0, 0, 0, 0),
        (date(2025, 4, 11), 1, 0, 0, 0, 0, 0, 0),
    ],
    "reconcile_export_files": [(1, 8, 1, 1, 1, 1, 1, 2, 1)],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    add_parquet_file(folder, "trial_records", with_row_ids(map(record, RECORDS)))
    add_parquet_file(folder, "trial_updates", UPDATES)
    add_parquet_file(
        folder, "export_lines", [(1, number, line) for number, line in enumerate(LINES)]
    )
    add_parquet_file(folder, "registry_codes", CODES)
    add_parquet_file(
        folder, "topic_terms", [("sugar", "Diabetes"), ("sugar", "%"), ("ache", "ai")]
    )
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, data_dir, name):
    assert_same_rows(collect_rows(JOBS[name](spark, data_dir)), EXPECTED[name])
