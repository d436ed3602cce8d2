"""Tests that streaming and merge results are independent of batching, batch order and restarts."""

import os
import random
import time
from collections import Counter
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    add_parquet_file,
    collect_row_counts,
    create_df,
    with_row_ids,
    collect_rows,
)
from tests.messy_registry import random_record, random_updates
from trialsift.plans.incremental import (
    stream_upsert_trial_updates,
    upsert_trial_updates,
)
from trialsift.registry import HEADER_LINE
from trialsift.sources.csv_files import CsvExport
from trialsift.sources.store import HistoryTable, SnapshotTable
from trialsift.sources.tables import stream_table
from trialsift.streaming import answers, updates
from trialsift.streaming.changes import compute_count_deltas, version_table
from trialsift.trial_table import TrialTable

STREAMS = [
    (answers.follow_study_types, "trial_records", SnapshotTable, "replace"),
    (answers.follow_top_conditions, "trial_records", SnapshotTable, "replace"),
    (answers.follow_mean_duration, "trial_records", SnapshotTable, "replace"),
    (answers.follow_topic_trials_by_year, "trial_updates", SnapshotTable, "replace"),
    (updates.follow_update_history, "trial_updates", HistoryTable, "append_new"),
    (updates.follow_daily_quality, "trial_updates", HistoryTable, "append_new"),
    (updates.follow_daily_quality, "trial_updates", SnapshotTable, "replace"),
]
VERSIONS_SCHEMA = "key string, time bigint, serial bigint, value int"


def generate_rows(table_name):
    rng = random.Random(8)
    if table_name == "trial_updates":
        return random_updates(rng, 200)
    return with_row_ids([random_record(rng) for _ in range(300)])


def backdate(path, days=60):
    """Backdate a file's timestamps to simulate copying an old file with its mtime preserved."""
    timestamp = time.time() - days * 24 * 60 * 60
    os.utime(path, (timestamp, timestamp))


def update(update_id, day, number="NCT1", **fields):
    timestamps = {
        "updated_at": day and datetime(2025, 1, day),
        "received_at": datetime(2025, 2, 1),
    }
    return {"update_id": update_id, "nct_number": number, **timestamps, **fields}


@pytest.mark.parametrize("follow, table, store, write", STREAMS)
def test_stream_is_unaffected_by_batching_old_files_and_failure_before_commit(
    spark, tmp_path, monkeypatch, follow, table, store, write
):
    rows = generate_rows(table)

    def run_stream(output_name, files_per_batch):
        stream_df = stream_table(spark, str(tmp_path), table, files_per_batch)
        return follow(stream_df, str(tmp_path / output_name)).final()

    def write_then_fail(*args, original_write=getattr(store, write), **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped before the batch was committed")

    add_parquet_file(tmp_path, table, rows[0::3])
    run_stream("batched", 1)
    add_parquet_file(tmp_path, table, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, write, write_then_fail)
        run_stream("batched", 1)
    backdate(add_parquet_file(tmp_path, table, rows[2::3]))
    add_parquet_file(tmp_path, table, [])

    single_batch_counts = collect_row_counts(run_stream("at_once", None))
    assert (
        single_batch_counts
        and collect_row_counts(run_stream("batched", 1)) == single_batch_counts
    )


def test_running_stream_publishes_study_type_at_frequency_threshold(spark, tmp_path):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    stream_df = stream_table(spark, str(tmp_path), "trial_records")
    result = answers.follow_study_types(
        stream_df, str(tmp_path / "out"), interval="100 milliseconds"
    )
    snapshots = []
    try:
        for count in (7, 1, 2):
            add_parquet_file(
                tmp_path, "trial_records", with_row_ids([{"study_type": "A"}] * count)
            )
            result.query.processAllAvailable()
            snapshots.append(collect_rows(result.current()))
    finally:
        result.query.stop()
    assert snapshots == [[], [("A", 8)], [("A", 10)]]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("multiline", [False, True])
def test_streamed_csv_files_are_counted_exactly_once(spark, tmp_path, multiline):
    (tmp_path / "in").mkdir()
    export = CsvExport(spark, str(tmp_path / "in"), multiline)
    for count in (1, 2):
        (tmp_path / "in" / f"{count}.csv").write_text(f"{HEADER_LINE}\n,,,,Pain")
        backdate(tmp_path / "in" / f"{count}.csv", days=60 * count)
        result = answers.follow_top_conditions(
            export.records(streaming=True), str(tmp_path / "out")
        )
        assert collect_rows(result.final()) == [("Pain", count)]


def test_newer_update_retracts_count_and_stale_update_is_ignored(spark, tmp_path):
    completed_fields = {"study_status": "COMPLETED", "conditions": "Diabetes"}
    steps = [
        (update(5, 2, completion_date="2019-01-01", **completed_fields), [(2019, 1)]),
        (update(3, 3, completion_date="2020-01-01", **completed_fields), [(2020, 1)]),
        (
            update(9, None, completion_date="2018-01-01", **completed_fields),
            [(2020, 1)],
        ),
        (update(4, 3, study_status="TERMINATED"), []),
    ]
    for update_row, expected in steps:
        add_parquet_file(tmp_path, "trial_updates", [update_row])
        stream_df = stream_table(spark, str(tmp_path), "trial_updates")
        result = answers.follow_topic_trials_by_year(stream_df, str(tmp_path / "out"))
        assert collect_rows(result.final()) == expected


def test_trials_with_similar_nct_numbers_are_counted_separately(spark, tmp_path):
    def make_completed(update_id, day, number, year):
        fields = {"study_status": "COMPLETED", "conditions": "Diabetes"}
        return update(update_id, day, number, completion_date=f"{year}-01-01", **fields)

    nct_numbers = ["NCT10", "NCT100", "NCT101", "NCT109", "NCT101\n", "01"]
    first_batch = [
        make_completed(2**62 + index, 5, number, 2019)
        for index, number in enumerate(nct_numbers)
    ]
    second_batch = [
        make_completed(1, 6, "NCT100", 2020),
        make_completed(2, 4, "NCT101", 2021),
        update(3, 6, "NCT109"),
    ]
    for batch, expected in [
        (first_batch, [(2019, 6)]),
        (second_batch, [(2019, 4), (2020, 1)]),
    ]:
        add_parquet_file(tmp_path, "trial_updates", batch)
        stream_df = stream_table(spark, str(tmp_path), "trial_updates")
        result = answers.follow_topic_trials_by_year(stream_df, str(tmp_path / "out"))
        assert sorted(collect_rows(result.final())) == expected


def test_yearly_counts_handle_edge_case_updates_without_pandas_udfs(
    spark, tmp_path, capsys
):
    fields = {
        "study_status": "COMPLETED",
        "conditions": "Diabetes",
        "completion_date": "2019-01-01",
    }
    rows = [
        update(1, 1, None, **fields),
        update(2, 1, "", **fields),
        update(3, None, " ", **fields),
    ]
    rows += [update(4, 1, "twice", **fields)] * 2
    rows += [update(5, None, "emptied", **fields), update(6, None, "emptied")]
    add_parquet_file(tmp_path, "trial_updates", rows)
    stream_df = stream_table(spark, str(tmp_path), "trial_updates")
    result = answers.follow_topic_trials_by_year(stream_df, str(tmp_path / "out"))
    assert collect_rows(result.final()) == [(2019, 2)]

    result.query.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Pandas" not in plan and "Arrow" not in plan


def test_count_deltas_sum_to_latest_value_counts_across_compaction(spark, tmp_path):
    rng = random.Random(9)
    table = version_table(spark, str(tmp_path))
    latest, counts = {}, Counter()
    for batch_id in range(1, 10):
        # Use few distinct times and serials so that versions arrive late or tie with earlier batches.
        keys = rng.sample(range(80), 0 if batch_id == 3 else 40)
        rows = [
            (str(key), *rng.choices(range(3), k=2), rng.choice([None, 1, 2]))
            for key in keys
        ]
        for key, *version, value in rows:
            if key not in latest or version > latest[key][0]:
                latest[key] = version, value
        for value, delta in collect_rows(
            compute_count_deltas(
                create_df(spark, rows, VERSIONS_SCHEMA), batch_id, table
            )
        ):
            counts[value] += delta
        assert counts == Counter(value for _, value in latest.values() if value)


def test_count_deltas_raise_when_earlier_batch_is_missing(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks batch 1"):
        compute_count_deltas(
            create_df(spark, [], VERSIONS_SCHEMA),
            2,
            version_table(spark, str(tmp_path)),
        )


def test_streaming_upsert_matches_batch_upsert_after_restart(
    spark, tmp_path, monkeypatch
):
    update_rows = generate_rows("trial_updates")
    add_parquet_file(tmp_path, "trial_records", generate_rows("trial_records"))
    run_stream = partial(
        stream_upsert_trial_updates, spark, str(tmp_path), str(tmp_path / "out")
    )

    def merge_then_fail(*args, original_merge=TrialTable.merge):
        original_merge(*args)
        raise RuntimeError("stopped before the batch was committed")

    add_parquet_file(tmp_path, "trial_updates", update_rows[0::2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TrialTable, "merge", merge_then_fail)
        run_stream()
    backdate(add_parquet_file(tmp_path, "trial_updates", update_rows[1::2]))
    assert collect_row_counts(run_stream()) == collect_row_counts(
        upsert_trial_updates(spark, str(tmp_path))
    )


def test_merge_is_order_independent_and_idempotent(spark, either_join, tmp_path):
    nct_numbers = ["NCT1", "NCT1", "NCT2", "NCT2", None, ""]
    records_df = create_df(
        spark,
        with_row_ids({"nct_number": number} for number in nct_numbers),
        "trial_records",
    )
    batches = [
        [update(1, 5, sponsor="tied"), update(7, 9, None), update(7, 9, None)],
        [update(2, 5), update(4, None, "NCT3", sponsor="new"), update(8, 9, "")],
        [update(3, 4, sponsor="late and older"), update(7, 9, None)],
    ]
    for name, order in {"forward": [0, 1, 2], "backward": [2, 1, 0, 1]}.items():
        for index in order:
            table = TrialTable(spark, str(tmp_path / name))
            table.start(records_df)
            table.merge(create_df(spark, batches[index], "trial_updates"))
        assert collect_row_counts(
            table.read().select("row_id", "update_id", "nct_number", "sponsor")
        ) == {
            (None, 2, "NCT1", None): 1,
            (None, 4, "NCT3", "new"): 1,
            **{(row_id, None, nct_numbers[row_id], None): 1 for row_id in range(2, 6)},
        }
        assert sorted(row.update_id for row in table.set_aside.read().collect()) == [
            7,
            8,
        ]
