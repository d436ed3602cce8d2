"""End-to-end tests from CSV input to analysis results, using the library API and the CLI."""

import logging
import shlex
from collections import Counter

import pytest

from tests.helpers import collect_row_counts, collect_rows
from trialsift import exports
from trialsift.analysis import Analysis, answers_from_views, clean
from trialsift.cli import main
from trialsift.functions.dates import FIRST_OF_MONTH
from trialsift.plans import cleaning, questions
from trialsift.plans.catalog import JOBS
from trialsift.plans.inputs import raw_records
from trialsift.registry import HEADER_LINE
from trialsift.reporting import REPORT_FOLDER_SETTING
from trialsift.session import session_settings
from trialsift.sources.csv_files import CsvExport
from trialsift.sources.store import SnapshotTable

# Synthetic test data.
COMMON_LINE = 'N1,"A, b",,COMPLETED,Prediabetes| Pain|,S,,5,OTHER,INTERVENTIONAL,2019-01-15,15/07/2020'
LINES = [
    HEADER_LINE,
    *[COMMON_LINE] * 8,
    "N2,T,,COMPLETED,DIABETES,S,,5,OTHER,OBSERVATIONAL,2019-01,2022-01",
    "N3,Nothing else,,,,,,,,,2019-01",
]


@pytest.fixture
def export_file(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("\n".join(LINES))
    return str(path)


@pytest.fixture(autouse=True)
def reports_are_logged(caplog):
    with caplog.at_level(logging.INFO, "trialsift"):
        yield


def test_analyze_produces_results_views_and_reports(
    spark, export_file, either_ansi_mode, caplog
):
    assert collect_rows(exports.analyze(spark, export_file)) == [
        ("study_type", "INTERVENTIONAL", 8, None),
        ("condition", "Pain", 8, None),
        ("condition", "Prediabetes", 8, None),
        ("condition", "DIABETES", 1, None),
        ("duration", "mean", None, 18.0),
        ("diabetes_year", "2020", 8, None),
        *[
            ("contributed", f"q{index + 1}", n, None)
            for index, n in enumerate([8, 25, 8, 8])
        ],
    ]
    views = [
        "trials",
        "q1_filtered",
        "q2_filtered",
        "q3_filtered",
        "q4_filtered",
        "empty_records",
    ]
    assert [spark.table(name).count() for name in views] == [10, 1, 25, 8, 8, 1]
    assert "empty_record_count: {'n_rows': 1}" in caplog.text
    assert "missing_values: {'column_name': 'acronym', 'n_missing': 10}" in caplog.text


def test_analysis_is_configurable(spark, export_file):
    trials_df = clean(CsvExport(spark, export_file).records(), FIRST_OF_MONTH)
    analysis = Analysis(trials_df, top_k=1, ignore_case=True)
    assert collect_rows(analysis.top_conditions()) == [("pain", 8)]
    assert collect_rows(analysis.topic_trials_by_year()) == [(2020, 8), (2022, 1)]
    assert analysis.contributions().first().contributed_rows_q4 == 9
    withdrawn = Analysis(trials_df, status="WITHDRAWN")
    assert (
        withdrawn.topic_trials().count() == withdrawn.contributions().first()[-1] == 0
    )


def test_views_support_csv_header_column_names(spark, export_file):
    trials_df = clean(CsvExport(spark, export_file).records())
    Analysis(trials_df, min_rows=1, terms=["Pain"]).register_views(header_names=True)
    study_types_df = spark.sql(
        "SELECT `Study Type` FROM q1_filtered ORDER BY frequency"
    )
    assert collect_rows(study_types_df) == [("OBSERVATIONAL",), ("INTERVENTIONAL",)]
    assert collect_rows(spark.sql("SELECT max(year(`Start Date`)) FROM trials")) == [
        (2019,)
    ]


def test_question_views_reflect_changes_to_trials_view(spark, export_file):
    trials_df = clean(CsvExport(spark, export_file).records(), FIRST_OF_MONTH)
    analysis = Analysis(trials_df, min_rows=1, terms=["it's \\", "DIABETES"])
    analysis.register_views()
    assert collect_rows(answers_from_views(spark)) == collect_rows(analysis.summary())
    trials_df.filter("nct_number = 'N2'").createOrReplaceTempView("trials")
    assert collect_rows(spark.table("q1_filtered")) == [("OBSERVATIONAL", 1)]
    assert [spark.table(f"q{number}_filtered").count() for number in (2, 3, 4)] == [
        1,
        1,
        1,
    ]


def test_full_reports_are_saved_regardless_of_log_level(
    spark, data_root, tmp_path, caplog
):
    caplog.set_level(logging.CRITICAL, "trialsift")
    with session_settings(spark, {REPORT_FOLDER_SETTING: str(tmp_path)}):
        JOBS["explore_trials_export"](spark, f"{data_root}/sf0.1")
    counts_df = SnapshotTable(spark, f"{tmp_path}/export_value_counts").read()
    categories_df = spark.table("export_records").select(
        "Study Type", "Study Status", "Funder Type"
    )
    expected = Counter(
        cell for row in categories_df.collect() for cell in row.asDict().items()
    )
    assert len(expected) > 100
    assert {(name, value): n for name, value, n in counts_df.collect()} == expected


def test_rerunning_prepare_overwrites_table_and_view(spark, export_file, tmp_path):
    output_path = str(tmp_path / "table")
    first, second = (
        collect_row_counts(exports.prepare(CsvExport(spark, export_file), output_path))
        for _ in range(2)
    )
    assert first.total() == 10
    assert (
        first
        == second
        == collect_row_counts(spark.table("trials"))
        == collect_row_counts(SnapshotTable(spark, output_path).read())
    )


def test_results_views_and_reports_reconcile(spark, data_root, caplog):
    data_dir = f"{data_root}/sf0.001"
    totals = questions.contributing_records(spark, data_dir).first()
    type_counts = questions.frequent_study_types(spark, data_dir).collect()
    questions.top_conditions(spark, data_dir)
    mean_duration = questions.mean_trial_duration(spark, data_dir).first()
    yearly_counts = questions.completed_diabetes_by_year(spark, data_dir).collect()

    assert sum(row.frequency for row in type_counts) == totals.contributed_rows_q1
    assert (
        mean_duration.contributed_rows
        == spark.table("q3_filtered").count()
        == totals.contributed_rows_q3
    )
    assert (
        sum(row.diabetes_trials for row in yearly_counts) == totals.contributed_rows_q4
    )
    for question in ("q1", "q2", "q4"):
        expected = {
            f"contributed_rows_{question}": totals[f"contributed_rows_{question}"]
        }
        assert spark.table(f"{question}_contributed").first().asDict() == expected
        assert f"{question}_contributed: {expected}" in caplog.text


def test_quarantine_and_records_tables_cover_all_input_rows(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    quarantined_df = cleaning.quarantine_rare_categories(spark, data_dir, str(tmp_path))
    valid_df = raw_records(spark, data_dir).join(quarantined_df, "row_id", "left_anti")
    assert collect_row_counts(
        SnapshotTable(spark, f"{tmp_path}/quarantine").read()
    ) == collect_row_counts(quarantined_df)
    assert collect_row_counts(
        SnapshotTable(spark, f"{tmp_path}/records").read()
    ) == collect_row_counts(valid_df)


@pytest.mark.parametrize(
    "command, printed",
    [
        ("inspect {csv}", "comma"),
        ("reconcile {csv}", "n_sound"),
        ("validate {csv} {out}", "too_few_fields"),
        ("combine {csv} --reports {out}", "other_fields"),
        ("explore {csv} --quiet", "Completion Date"),
        ("schema {csv} --by-name", " int|"),
        ("prepare {csv} {out} --missing-day first", "2022-01-01"),
        ("analyze {csv} --multiline --missing-day first --save {out}", "20.0"),
        (
            "sql {csv} 'SELECT max(`Completion Date`) FROM q3_filtered' --header-names",
            "2020-07-15",
        ),
        ("sql {csv} 'SELECT * FROM q4_filtered' --term PAIN --ignore-case", "2020"),
        ("analyze {csv} --term Pain --top 1 --quiet", "pain_year"),
        ("run table_shape {data}", "1000"),
        ("run trials_csv_roundtrip {data} --output {out} --show 1", "row_id"),
        ("jobs", f"{list(JOBS)[-1]}: "),
    ],
)
def test_command_line(
    spark, export_file, data_root, tmp_path, capsys, command, printed
):
    paths = {
        "csv": export_file,
        "out": tmp_path / "out",
        "data": f"{data_root}/sf0.001",
    }
    main([arg.format(**paths) for arg in shlex.split(command)])
    assert printed in capsys.readouterr().out


def test_rejects_output_option_for_read_only_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "table_shape", "data", "--output", "out"])
    assert "--save" in capsys.readouterr().err
