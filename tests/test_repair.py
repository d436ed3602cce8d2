"""Tests for repairing column-shifted and split records, using synthetic malformed data."""

from tests.helpers import add_parquet_file, create_df, collect_rows
from tests.messy_registry import CODES
from trialsift.plans.cleaning import damage_by_source_file, repair_shifted_records
from trialsift.plans.inputs import raw_records
from trialsift.repair import repair_records

TRAILING_FIELDS = [
    "ACR",
    "COMPLETED",
    "Asthma",
    "Big",
    None,
    "12",
    "OTHER",
    "INTERVENTIONAL",
    "2001",
    "2002",
]


def make_row(row_id, *values):
    return (row_id, *[*values, *[None] * 12][:12])


def collect_repaired_rows(spark, rows, sources=None):
    records = create_df(spark, rows, "trial_records").repartition(3)
    codes = create_df(spark, CODES * 2, "registry_codes")
    return sorted(collect_rows(repair_records(records, codes, sources)))


def test_repair_restores_recoverable_values(spark, either_code_list):
    malformed = [
        make_row(1, "N1", '"One', ' two"', *TRAILING_FIELDS),
        make_row(2, "N2", '"The ""X""', None, ' three"', *TRAILING_FIELDS),
        make_row(3, "N3", "First line"),
        make_row(4, 'second line"', *TRAILING_FIELDS),
        make_row(5, 'no stub before it"', *TRAILING_FIELDS),
        make_row(6, "N6", '"Only a', ' status"', None, "WITHHELD"),
        make_row(7, "N7", "Unquoted", " comma", *TRAILING_FIELDS),
        make_row(8, "N8", "Stub with a gap after it"),
        make_row(10, 'far away"', *TRAILING_FIELDS),
    ]
    assert collect_repaired_rows(spark, malformed) == [
        (*make_row(1, "N1", "One, two", *TRAILING_FIELDS[:-1]), "shifted_right", None),
        (
            *make_row(2, "N2", 'The "X",, three', *TRAILING_FIELDS[:-2]),
            "shifted_right",
            None,
        ),
        (
            *make_row(3, "N3", "First line\nsecond line", *TRAILING_FIELDS),
            "rejoined",
            4,
        ),
        (
            *make_row(5, None, "no stub before it", *TRAILING_FIELDS),
            "shifted_left",
            None,
        ),
        (*make_row(6, "N6", "Only a, status", None, "WITHHELD"), "shifted_right", None),
        (
            *make_row(7, "N7", "Unquoted, comma", *TRAILING_FIELDS[:-1]),
            "shifted_right",
            None,
        ),
        (*make_row(8, "N8", "Stub with a gap after it"), "unjoined_stub", None),
        (*make_row(10, None, "far away", *TRAILING_FIELDS), "shifted_left", None),
    ]


def test_repairs_title_split_across_any_number_of_columns(spark):
    shifts = range(1, 11)
    malformed = [
        make_row(n, "N", '"a', *["b"] * (n - 1), 'c"', *TRAILING_FIELDS) for n in shifts
    ]
    assert collect_repaired_rows(spark, malformed) == [
        (
            *make_row(n, "N", "a," + "b," * (n - 1) + "c", *TRAILING_FIELDS[: 10 - n]),
            "shifted_right",
            None,
        )
        for n in shifts
    ]


def test_split_records_are_matched_by_source_lineage(spark, tmp_path):
    malformed = [
        make_row(1, "N1", "Last line"),
        make_row(2, 'of N9"', *TRAILING_FIELDS),
        make_row(9, "N9", "Title"),
    ]
    malformed += [make_row(10, 'not logged"', *TRAILING_FIELDS)]
    lineage = [(1, 100, 50), (9, 200, 3), (2, 200, 7), (77, 200, 8)]
    assert collect_repaired_rows(
        spark, malformed, create_df(spark, lineage, "record_sources")
    ) == [
        (*make_row(1, "N1", "Last line"), "unjoined_stub", None),
        (*make_row(9, "N9", "Title\nof N9", *TRAILING_FIELDS), "rejoined", 2),
        (*make_row(10, None, "not logged", *TRAILING_FIELDS), "shifted_left", None),
    ]
    tables = {
        "trial_records": malformed,
        "record_sources": lineage,
        "registry_codes": CODES,
    }
    for name, rows in tables.items():
        add_parquet_file(tmp_path, name, rows)
    assert set(collect_rows(damage_by_source_file(spark, str(tmp_path)))) == {
        (100, 1, 0, 0, 0, 1),
        (200, 1, 0, 0, 1, 0),
        (None, 1, 0, 1, 0, 0),
    }


def test_dirty_but_aligned_rows_are_unchanged(spark, either_ansi_mode):
    dirty = [
        make_row(1, "N1", 'Ends in a "quote"', *TRAILING_FIELDS),
        make_row(2),
        make_row(
            3, "N3", "Code as acronym", "COMPLETED", "Completed", *TRAILING_FIELDS[2:]
        ),
        make_row(4, "N4", "Code as condition", None, None, "UNKNOWN"),
        make_row(
            5, "N5", "Funder as type", None, "", *TRAILING_FIELDS[2:7], "INDUSTRY"
        ),
    ]
    assert collect_repaired_rows(spark, dirty) == [
        (*values, "none", None) for values in dirty
    ]


def test_repair_accounts_for_all_sample_records_and_realigns_columns(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    before = {
        values[0]: values for values in collect_rows(raw_records(spark, data_dir))
    }
    after = repair_shifted_records(spark, data_dir).collect()
    ids = [record.row_id for record in after] + [
        record.second_row_id for record in after
    ]
    assert sorted(filter(None, ids)) == sorted(before)
    assert all(
        record[:13] == before[record.row_id]
        for record in after
        if record.repair == "none"
    )
    assert {record.repair for record in after} >= {"shifted_right", "rejoined"}
    checked_values = [
        (r.acronym, r.conditions, r.sponsor, r.funder_type, r.start_date) for r in after
    ]
    assert not any(
        {"COMPLETED", "INTERVENTIONAL"} & set(values) for values in checked_values
    )
