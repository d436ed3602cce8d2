"""Tests for loading, validating and writing CSV. All malformed lines are synthetic."""

import logging
import random
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import collect_row_counts, create_df, with_row_ids, collect_rows
from trialsift import exports
from trialsift.registry import FIELDS, HEADER_LINE, HEADER_NAMES
from trialsift.session import session_settings
from trialsift.sources.csv_files import CsvExport, read_csv, write_csv
from trialsift.sources.line_archive import split_if_large, restore_export
from trialsift.sources.store import SnapshotTable

LINE_FIELDS = [
    *[
        "",
        "",
        " ",
        "\t",
        "a",
        " b ",
        "#c",
        "é研😀",
        "null",
        "a\\b",
        "a\\",
        'a"b',
        'a""',
        ' "a,b"',
    ],
    *[
        '""',
        '" "',
        '"a"',
        '"a,b"',
        '" a, "',
        '","',
        '"a\\b"',
        '"a"b',
        '"a,b"c"',
        '"a ""b"", c"',
    ],
    *['"a, ""b"" c"', 'a\\"b', "a;b", "a\u2028b", "a\x85"],
]
VALUE_PARTS = [*'ab ,,""\\\t#é研😀\u2028', "\n", "\n", "\n \n", "null", "N/A"]


def create_export_lines_df(spark, files, first=1, step=1):
    rows = [
        (file_id, first + index * step, line)
        for file_id, lines in files.items()
        for index, line in enumerate(lines)
    ]
    random.Random(0).shuffle(rows)
    return create_df(spark, rows, "export_lines").repartition(3)


def make_malformed_files(seed):
    rng = random.Random(seed)

    def random_line():
        fields = rng.choices(
            LINE_FIELDS, k=rng.choice([1, 1, 2, 5, 11, 12, 12, 12, 13, 15])
        )
        if rng.random() < 0.15:
            fields.append(rng.choice(['"open', '"open, still,', '" ']))
        return HEADER_LINE if rng.random() < 0.02 else ",".join(fields)

    return {
        1: ["", "  ", HEADER_LINE, *[random_line() for _ in range(900)]],
        2: [random_line() for _ in range(200)],
        3: [HEADER_LINE],
        4: ["", " "],
        -5: ["\t", "first,record", " \t"],
    }


def random_value(rng):
    return "".join(rng.choices(VALUE_PARTS, k=rng.choice([0, 1, 1, 2, 3, 6])))


def make_quoted_file(seed, n_records):
    """Return the lines of a correctly quoted CSV file and its expected records."""
    rng = random.Random(seed)

    def format_field(value, is_only_field):
        needs_quotes = value.startswith('"') or "," in value or "\n" in value
        if (
            needs_quotes
            or (is_only_field and not value.strip(" "))
            or rng.random() < 0.2
        ):
            return '"' + value.replace('"', '""') + '"'
        return value

    csv_rows, records = [], []
    for _ in range(n_records + 1):
        csv_rows += rng.choices(["", " ", "   "], k=rng.choice([0, 0, 0, 1, 2]))
        values = [random_value(rng) for _ in range(rng.choice([1, 2, 3, 12, 14]))]
        csv_rows.append(
            ",".join(format_field(value, len(values) == 1) for value in values)
        )
        records.append(brute_force.to_record(values))
    return "\n".join(csv_rows).split("\n"), records[1:]


@pytest.mark.parametrize(
    "lines_per_part, first, step",
    [(10_000, 1, 1), (100, 1, 1), (400, -900, 3), (150, -(2**63), 2**54)],
)
def test_line_by_line_load_matches_brute_force(spark, lines_per_part, first, step):
    files = make_malformed_files(seed=lines_per_part)
    export = restore_export(
        create_export_lines_df(spark, files, first, step), lines_per_part=lines_per_part
    )
    assert collect_row_counts(export.records()) == Counter(
        (file_id, *record)
        for file_id, lines in files.items()
        for record in brute_force.load_by_line(lines)
    )


@pytest.mark.parametrize(
    "scattered, record, regrouped",
    [(False, "a,b", False), (True, "a,b", True), (False, "\ufeffa,b", True)],
)
def test_lines_are_repartitioned_only_when_needed(spark, scattered, record, regrouped):
    files = {**make_malformed_files(seed=4), 6: ["\ufeff" + HEADER_LINE, record]}
    lines_df = create_export_lines_df(spark, files, step=1000)
    partitioned_df = (
        lines_df.repartition(20)
        if scattered
        else lines_df.repartitionByRange(4, *lines_df.columns)
    )
    export = restore_export(partitioned_df)
    assert export.parts_have_headers == regrouped
    assert {
        row.file_id for row in export.headers().filter("is_expected").collect()
    } == {1, 3, 6}
    assert collect_row_counts(export.records()) == Counter(
        (file_id, *record)
        for file_id, lines in files.items()
        for record in brute_force.load_by_line(lines)
    )


@pytest.mark.parametrize(
    "n_records, lines_per_part, first",
    [(600, 10_000, 1), (200, 23, 1), (12, 2, -31), (6, 1, 1)],
)
def test_multiline_load_round_trips_records(
    spark, either_join, n_records, lines_per_part, first
):
    files = {
        file_id: make_quoted_file(n_records + file_id, n_records)
        for file_id in (1, 2, 3)
    }
    lines_df = create_export_lines_df(
        spark, {file_id: ["  ", *lines] for file_id, (lines, _) in files.items()}, first
    )
    export = restore_export(lines_df, multiline=True, lines_per_part=lines_per_part)
    assert collect_row_counts(export.records()) == Counter(
        (file_id, *record)
        for file_id, (_, records) in files.items()
        for record in records
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_only_spaces_count_as_blank(spark, multiline):
    lines = ["\t", "\r", " \x00"]
    export = restore_export(
        create_export_lines_df(spark, {1: [HEADER_LINE, " ", *lines]}),
        multiline=multiline,
    )
    assert collect_row_counts(export.records().select("nct_number")) == Counter(
        zip(lines)
    )


def test_unclosed_quote_does_not_cross_file_boundary(spark):
    files = {1: [HEADER_LINE, 'a,"never closed', "b"], 2: [HEADER_LINE, "c,d"]}
    records_df = restore_export(
        create_export_lines_df(spark, files), multiline=True, lines_per_part=2
    ).records()
    assert sorted(collect_rows(records_df.select("file_id", "nct_number"))) == [
        (1, "a"),
        (2, "c"),
    ]


@pytest.mark.parametrize("multiline", [False, True])
def test_wide_record_does_not_fail_load(spark, multiline):
    lines_df = create_export_lines_df(
        spark, {1: ["h" + ",h" * 30_000, "a" + ",b" * 30_000]}
    )
    export = restore_export(lines_df, multiline=multiline)
    assert collect_rows(export.records()) == [(1, "a", *"b" * 11)]
    assert export.column_names() == ["h"] * 12


@pytest.mark.parametrize(
    "multiline, separator, record",
    [
        (False, ";", "a" + ";b" * 120_000),
        (True, ",", "a" + ",b" * 60_000 + ',"c\nd"' + ",b" * 60_000),
        (True, ";", "a" + (";b" * 40 + ';"c\nd"') * 3000),
    ],
    ids=["one line", "two lines", "many lines"],
)
def test_loads_record_exceeding_default_column_limit(
    spark, tmp_path, multiline, separator, record
):
    lines = [HEADER_LINE, *record.split("\n"), "next"]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    plain_export = CsvExport(spark, str(tmp_path), multiline, separator=separator)
    restored_export = restore_export(
        create_export_lines_df(spark, {1: lines}),
        multiline=multiline,
        separator=separator,
    )
    for export in (plain_export, restored_export):
        records_df = export.records().drop("file_id")
        assert sorted(collect_rows(records_df)) == [
            ("a", *"b" * 11),
            ("next", *[None] * 11),
        ]


def test_plain_file_line_by_line_load_matches_brute_force(spark, tmp_path):
    lines = [
        line
        for line in make_malformed_files(seed=7)[1]
        if line.strip(" \t") or "\t" not in line
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    records_df = CsvExport(spark, str(tmp_path)).records().drop("file_id")
    assert collect_row_counts(records_df) == Counter(brute_force.load_by_line(lines))
    by_header_df = exports.load_by_header(CsvExport(spark, str(tmp_path)))
    assert collect_row_counts(by_header_df.select(*FIELDS)) == collect_row_counts(
        records_df
    )


def test_columns_are_mapped_by_each_file_header(spark, either_join):
    files = {
        1: [
            "",
            ' SPONSOR ,Phase,"NCT Number",,sponsor',
            '"A, b",2,N1,x,y,beyond',
            ",, N2",
        ],
        2: ["study_title,NCT  Number", "T,N3", "study_title,NCT  Number"],
        3: ["\t", "a,b"],
    }
    loaded_df = exports.load_by_header(
        restore_export(create_export_lines_df(spark, files))
    )
    actual_df = loaded_df.select(
        "file_id", "nct_number", "study_title", "sponsor", "other_fields"
    )
    assert collect_rows(actual_df.orderBy(actual_df.columns)) == [
        (1, " N2", None, None, []),
        (1, "N1", None, "A, b", [("Phase", "2"), (None, "x"), ("sponsor", "y")]),
        (2, None, "T", None, [("NCT  Number", "N3")]),
        (2, None, "study_title", None, [("NCT  Number", "NCT  Number")]),
        (3, None, None, None, [("\t", "a")]),
    ]
    assert collect_rows(spark.table("missing_by_field")) == [
        (3, 3, 5, 5, 5, 4, *[5] * 6)
    ]


def test_schema_inference_uses_all_rows_and_is_lossless(spark, tmp_path):
    rows = [("1", "1", "1", "2015-03-09", "1", None)] * 5000
    rows += [(" +2 ", "9999999999", "1e3", "2016-02-29", "NaN", "")]
    write_csv(
        create_df(spark, rows, ", ".join(f"{name} string" for name in "abcdef")),
        f"{tmp_path}/x",
    )
    loaded_df = read_csv(spark, f"{tmp_path}/x")
    assert [
        dtype for _, dtype in loaded_df.dtypes
    ] == "int bigint double date string string".split()
    assert collect_rows(loaded_df.filter("a = 2")) == [
        (2, 9999999999, 1e3, date(2016, 2, 29), "NaN", None)
    ]


def test_sparse_line_numbers_produce_few_balanced_parts(spark, tmp_path):
    lines, records = make_quoted_file(seed=11, n_records=150)
    lines_df = create_df(
        spark, [(1, index**5, line) for index, line in enumerate(lines)], "export_lines"
    )
    export = restore_export(
        lines_df, str(tmp_path / "files"), multiline=True, lines_per_part=200
    )
    assert collect_row_counts(export.records().drop("file_id")) == Counter(records)
    line_counts = [file.read_bytes().count(b"\n") for file in tmp_path.rglob("part-*")]
    assert len(line_counts) <= len(lines) // 200 + 2 and max(line_counts) < 400


@pytest.mark.parametrize("multiline", [False, True])
def test_large_file_is_restored_in_bounded_parts(spark, tmp_path, multiline):
    lines_df = create_export_lines_df(
        spark, {1: [HEADER_LINE, *['a,"two', 'lines",c'] * 500]}, first=0
    )
    restore_export(lines_df, str(tmp_path / "files"), multiline, lines_per_part=100)
    parts = [file.read_text().splitlines() for file in tmp_path.rglob("part-*")]
    assert sum(len(part) - 1 for part in parts) == 1000
    assert all(part[0] == HEADER_LINE and len(part) <= 102 for part in parts)


def test_validation_splits_lines_into_valid_and_quarantined(
    spark, either_join, tmp_path
):
    files = make_malformed_files(seed=3)
    malformed_rows, valid_rows = [], []
    for file_id, lines in files.items():
        non_blank_lines = [
            (line_no, line)
            for line_no, line in enumerate(lines, start=1)
            if line.strip(" ")
        ]
        for line_no, line in non_blank_lines[1:]:
            fields, has_open_quote = brute_force.split_line(line)
            reasons = {
                "repeated_header": line == non_blank_lines[0][1],
                "open_quote": has_open_quote,
                "too_few_fields": len(fields) < 12,
                "too_many_fields": len(fields) > 12,
            }
            if reason := next(
                (name for name, applies in reasons.items() if applies), None
            ):
                malformed_rows.append((file_id, line_no, reason, len(fields), line))
            else:
                valid_rows.append((file_id, line_no, *brute_force.to_record(fields)))

    assert collect_row_counts(
        exports.validate(create_export_lines_df(spark, files), str(tmp_path))
    ) == Counter(malformed_rows)
    assert collect_row_counts(
        SnapshotTable(spark, f"{tmp_path}/quarantine").read()
    ) == Counter(malformed_rows)
    assert collect_row_counts(
        SnapshotTable(spark, f"{tmp_path}/records").read()
    ) == Counter(valid_rows)


def test_separator_and_header_are_detected_per_file(spark, either_join):
    malformed_lines = [
        line for line in make_malformed_files(seed=2)[2] if line != HEADER_LINE
    ]
    long_list_line = ",,,," + "a|" * 30 + ",,,,,,,"
    layouts = {
        1: (
            ",",
            True,
            ["", HEADER_LINE, *malformed_lines, HEADER_LINE, "a" + ",b" * 200_000],
        ),
        2: (",", False, [long_list_line, long_list_line, "\t"]),
        3: (",", False, ["alone"]),
        4: (";", False, ["a;b", "c,d"]),
    }
    for file_id, separator in enumerate(";|\t", start=5):
        lines = [
            line.replace(",", separator) for line in [HEADER_LINE, *malformed_lines]
        ]
        layouts[file_id] = (separator, True, lines)

    loaded_df = exports.load_mixed(
        create_export_lines_df(
            spark, {file_id: layouts[file_id][2] for file_id in layouts}
        )
    )
    assert collect_row_counts(loaded_df) == Counter(
        (
            file_id,
            line_no,
            *brute_force.to_record(brute_force.split_line(line, separator)[0]),
        )
        for file_id, (separator, has_header, lines) in layouts.items()
        for line_no, line in enumerate(lines, start=1)
        if line.strip(" ") and not (has_header and line.startswith("NCT Number"))
    )


def test_plain_file_supports_custom_separator(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER_LINE.replace(",", ";") + '\na,b;"c;\nd"')
    export = CsvExport(spark, str(tmp_path), multiline=True, separator=";")
    assert collect_rows(exports.load(export).select(*FIELDS[:3])) == [
        ("a,b", "c;\nd", None)
    ]
    assert spark.table("unexpected_headers").isEmpty()
    assert export.column_names() == list(HEADER_NAMES.values())


def test_csv_write_read_round_trip(spark, tmp_path):
    rng = random.Random(5)
    records = with_row_ids(
        [
            {name: rng.choice([None, random_value(rng)]) for name in FIELDS}
            for _ in range(3000)
        ]
        + [
            {},
            {
                "nct_number": "\ufeff",
                "study_title": "a\x00b",
                "completion_date": "x" * 50_000,
            },
        ]
        + [{"study_title": '\x00"', "completion_date": '"\x00"'}]
    )
    source_df = create_df(spark, records, "trial_records").repartition(3)
    write_csv(source_df, str(tmp_path / "out"))
    assert collect_row_counts(
        read_csv(spark, str(tmp_path / "out"), source_df.schema)
    ) == Counter(
        (record["row_id"], *[record.get(name) or None for name in FIELDS])
        for record in records
    )
    assert all(
        file.read_text().startswith("row_id,") for file in tmp_path.rglob("*.csv")
    )


def test_inspect_detects_separator_and_header(spark):
    files = {
        1: [HEADER_LINE, "", "x"],
        2: ["a;b|c"],
        3: ["", HEADER_LINE],
        4: ['"\t\t",', "y"],
    }
    assert sorted(
        collect_rows(
            exports.inspect(create_export_lines_df(spark, files, first=7, step=5))
        )
    ) == [
        (1, HEADER_LINE, "", "comma", True),
        (2, "a;b|c", None, "pipe", False),
        (3, "", HEADER_LINE, None, False),
        (4, '"\t\t",', "y", "tab", False),
    ]


def test_load_warns_on_unexpected_headers(spark, caplog):
    files = {1: [" ", HEADER_LINE, "a"], 2: ["x;y", "b"]}
    with caplog.at_level(logging.WARNING, "trialsift"):
        exports.load(
            restore_export(create_export_lines_df(spark, files), lines_per_part=1)
        )
    assert collect_rows(spark.table("unexpected_headers")) == [(2, "x;y", "semicolon")]
    assert "semicolon" in caplog.text


def test_explore_preserves_missing_and_duplicate_header_names(spark):
    files = {1: ["a.b,Same,same", "1,2,3"], 2: ["a.b,Same,same"], 3: [HEADER_LINE, "3"]}
    profile_rows = collect_rows(
        exports.explore(restore_export(create_export_lines_df(spark, files)))
    )
    assert [row[1] for row in profile_rows] == ["a.b", "Same", "same", *[None] * 9]
    assert profile_rows[0] == (1, "a.b", 2, 0, "1", "3", 2.0, pytest.approx(2**0.5))
    assert spark.table("export_records").columns[:4] == [
        "a.b",
        "Same #2",
        "same #3",
        "column #4",
    ]
    assert collect_rows(spark.table("export_shape")) == [(2, 12)]
    assert spark.table("export_schema").count() == 12
    assert [row.n for row in spark.table("export_value_counts").collect()] == [2, 2, 2]


def test_plain_file_lines_are_numbered_across_splits(spark, either_join, tmp_path):
    files = {"a.csv": [HEADER_LINE, *map(str, range(3000))], "b.csv": ["", "x;y", "z"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    export = CsvExport(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = [
            (Path(file).name, line_no, line)
            for file, line_no, line in export.lines().collect()
        ]
        headers = {
            Path(row.file_id).name: row.is_expected
            for row in export.headers().collect()
        }
    assert sorted(actual) == [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert headers == {"a.csv": True, "b.csv": False}


def test_leading_lines_returns_only_start_of_each_plain_file(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "\n".join([HEADER_LINE, *map(str, range(300_000))])
    )
    (tmp_path / "late.csv").write_text(" \n" * 12_000 + "a|b\nc\nd")
    (tmp_path / "latin.csv").write_bytes(b"\xe9;b")
    export = CsvExport(spark, str(tmp_path))
    line_counts = Counter(
        Path(row.file_id).name for row in export.leading_lines().collect()
    )
    assert line_counts == {"long.csv": 2, "late.csv": 12_002, "latin.csv": 1}
    assert {row.separator for row in export.headers().collect()} == {
        "comma",
        "pipe",
        "semicolon",
    }


def test_plain_multiline_file_can_be_split_into_parts(spark, tmp_path):
    lines, records = make_quoted_file(seed=9, n_records=80)
    (tmp_path / "one big.csv").write_text("\n".join(lines).lstrip(" \n"))
    unsplit_export = CsvExport(spark, str(tmp_path), multiline=True)
    split_export = restore_export(
        unsplit_export.lines(), multiline=True, lines_per_part=40
    )
    assert collect_row_counts(unsplit_export.records().drop("file_id")) == Counter(
        records
    )
    assert collect_row_counts(split_export.records()) == collect_row_counts(
        unsplit_export.records()
    )


def test_splits_only_large_multiline_files_and_preserves_dialect(spark, tmp_path):
    csv_rows = [f'"a|""b""\r\nc"|N{i}' for i in range(12_000)]
    (tmp_path / "a.csv").write_bytes(
        "\r\n".join(["Study Title|NCT Number", "", *csv_rows]).encode()
    )
    multiline_export = CsvExport(
        spark, str(tmp_path), multiline=True, by_name=True, separator="|"
    )
    line_export = CsvExport(spark, str(tmp_path))
    assert (
        split_if_large(multiline_export) is multiline_export
        and split_if_large(line_export, largest_file=1000) is line_export
    )

    records_df = replace(multiline_export, largest_file=1000).records()
    assert records_df.select(F.spark_partition_id()).distinct().count() > 1
    assert collect_row_counts(
        records_df.select("nct_number", "study_title")
    ) == Counter((f"N{i}", 'a|"b"\nc') for i in range(12_000))
    assert collect_row_counts(records_df) == collect_row_counts(
        multiline_export.records()
    )


def test_fields_can_be_resolved_by_header_name(spark, tmp_path):
    names = ["Phase", *reversed(HEADER_NAMES.values())]
    (tmp_path / "a.csv").write_text(
        ",".join(names) + "\n" + ",".join(map(str, range(13)))
    )
    export = CsvExport(spark, str(tmp_path), by_name=True)
    record = exports.load(export).first()
    assert (record.Phase, record.completion_date, record.nct_number) == ("0", "1", "12")
    assert spark.table("unexpected_headers").isEmpty()
    assert export.column_names() == list(HEADER_NAMES.values())
    assert export.table(infer_types=True).dtypes == [(name, "int") for name in names]
