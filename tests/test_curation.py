"""Tests for the curation pipeline. All records and their data quality issues are synthetic."""

from collections import Counter
from datetime import date

from tests.helpers import (
    add_parquet_file,
    collect_row_counts,
    create_df,
    with_row_ids,
    collect_rows,
)
from tests.messy_registry import CODES
from trialsift import curation
from trialsift.operators.categories import standardize_codes
from trialsift.operators.versions import find_duplicate_keys
from trialsift.plans.cleaning import curate_trials_table
from trialsift.registry import FIELDS
from trialsift.sources.store import SnapshotTable


def record(line):
    return dict(zip(FIELDS, [value or None for value in line.split(";")]))


def test_parses_enrollment_strings(spark, either_ansi_mode):
    exact = {"0": 0, " 45 ": 45, "1,200": 1200, "120.0": 120, "+75": 75, "1.5E+3": 1500}
    estimates = {"about 60": 60, "Approx. 7": 7, "~5": 5, "20-31": 25, "10 to 20": 15}
    unparseable = [
        "N/A",
        "-1",
        "12.5",
        "9999999999",
        "1e400",
        "1,20",
        "８０",
        "INDUSTRY",
        "1-2-3",
    ]
    expected = {
        **{text: (count, "exact") for text, count in exact.items()},
        **{text: (count, "estimate") for text, count in estimates.items()},
        **dict.fromkeys(unparseable, (None, "unreadable")),
        **dict.fromkeys([None, "", " "], (None, "missing")),
    }
    parsed_df = curation.with_participants(
        create_df(spark, zip(expected), "enrollment string")
    )
    assert {
        text: tuple(parsed_values) for text, *parsed_values in parsed_df.collect()
    } == expected


def test_standardizes_code_variants_and_nulls_invalid_values(spark, either_code_list):
    codes = [*CODES, ("study_status", "NOT_YET_RECRUITING"), ("study_status", "n/a")]
    cases = {
        ("COMPLETED", "OTHER"): ("COMPLETED", "OTHER", "", ""),
        ("n/a", "industry"): ("n/a", "INDUSTRY", "funder_type", ""),
        ("Not yet, recruiting\t", " "): (
            "NOT_YET_RECRUITING",
            None,
            "study_status",
            "funder_type",
        ),
        ("OTHER", "COMPLETED"): (None, None, "", "study_status,funder_type"),
        ("", None): (None, None, "", ""),
    }
    df = create_df(spark, cases, "study_status string, funder_type string")
    standardized_df = standardize_codes(
        df, df.columns, create_df(spark, codes * 2, "registry_codes")
    )
    assert collect_row_counts(standardized_df) == Counter(cases.values())


def test_versions_stay_distinct_when_concatenated_values_collide(spark):
    versions = [
        ("a,b", "c"),
        ("a", "b,c"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("", "a"),
    ]
    rows = [(row_id, "key", *values) for row_id, values in enumerate(versions)]
    df = create_df(spark, rows, "id bigint, key string, a string, b string")
    assert collect_rows(find_duplicate_keys(df, "key", "id")) == [("key", 6, 5, 0)]


def test_deduplication_keeps_most_complete_record_and_rows_without_valid_id(
    spark, either_join
):
    lines = ["NCT1;title", "NCT1;title;ACR", "NCT1;;ACR;COMPLETED", "NCT2"]
    lines += [
        f"{invalid_id};{title}"
        for invalid_id in ("", " ", "N/A", 'in Women"')
        for title in "ab"
    ]
    records_df = create_df(
        spark, with_row_ids(map(record, lines)), "trial_records"
    ).repartition(3)
    deduplicated_df = curation.one_record_per_trial(records_df)
    assert sorted(row.row_id for row in deduplicated_df.collect()) == [1, *range(3, 12)]


def test_deduplication_prefers_version_with_valid_dates(spark):
    lines = [
        f"NCT1;T;;COMPLETED;;;;;;;2015-01-01;{year}-01-01" for year in (2115, 2016)
    ]
    records_df = create_df(spark, with_row_ids(map(record, lines)), "trial_records")
    curated_df = curation.curate(records_df, create_df(spark, CODES, "registry_codes"))
    assert collect_rows(curated_df.select("row_id", "completion_date")) == [
        (1, date(2016, 1, 1))
    ]


def test_curated_table_has_one_repaired_record_per_trial(spark, tmp_path):
    lines = [
        "NCT1;Unreadable dates;;COMPLETED;Diabetes;S;;10;OTHER;INTERVENTIONAL;soon;later",
        "NCT1;Spelled;;Completed;Diabetes;S;;1,200;OTHER;INTERVENTIONAL;May 2018;May 1, 2019",
        'N2;"Cut; title";;COMPLETED;Pain;S;;about 9;OTHER;INTERVENTIONAL;20200131',
        "N3;Century off;;COMPLETED;Diabetes;S;;;OTHER;INTERVENTIONAL;2015-01-01;2115-01-01",
        "N4;Backwards;;COMPLETED;Pain;S;;;OTHER;INTERVENTIONAL;2015-01-01;2014-01-01",
    ]
    add_parquet_file(tmp_path, "trial_records", with_row_ids(map(record, lines)))
    add_parquet_file(tmp_path, "registry_codes", CODES)
    curated_df = curate_trials_table(spark, str(tmp_path), str(tmp_path / "out"))

    columns = [
        "row_id",
        "repair",
        "participants",
        "start_date",
        "completion_date",
        "date_problem",
    ]
    assert sorted(collect_rows(curated_df.select(columns))) == [
        (1, "none", 1200, date(2018, 5, 1), date(2019, 5, 1), None),
        (2, "shifted_right", 9, date(2020, 1, 31), None, None),
        (3, "none", None, None, None, "year_out_of_range"),
        (4, "none", None, None, None, "ends_before_start"),
    ]
    assert collect_row_counts(
        SnapshotTable(spark, str(tmp_path / "out")).read()
    ) == collect_row_counts(curated_df)
    impact_df = spark.table("curation_impact").filter(
        "section IN ('duration', 'diabetes_year')"
    )
    assert sorted(collect_rows(impact_df)) == [
        ("diabetes_year", "2019", None, None, 1, None),
        ("diabetes_year", "2115", 1, None, None, None),
        ("duration", "mean", None, 594.0, None, 12.0),
    ]
