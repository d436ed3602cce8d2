"""Tests for persisted tables and working directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_rows
from trialsift.session import session_settings
from trialsift.sources import store, workspace
from trialsift.sources.store import HistoryTable, LayeredTable, SnapshotTable


def test_failed_or_incomplete_write_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "with space"))
    table.replace(spark.range(5))
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(9).select(F.raise_error("lost").cast("long").alias("id"))
        )
    uncommitted_dir = Path(table.next_path())
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("half a file")
    assert collect_rows(SnapshotTable(spark, table.path).read()) == [(0,)]


def test_retention_deletes_only_old_snapshots_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "KEPT_SNAPSHOTS", 2)
    (tmp_path / "notes.txt").write_text("kept")
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path))
    for _ in range(4):
        table.replace(spark.range(1))
    assert [version.number for version in table.versions()] == [1, 4, 5]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_write_commits_when_success_markers_are_disabled(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with session_settings(spark, {store.SUCCESS_MARKER_SETTING: "false"}):
        table.replace(spark.range(1))
    assert collect_rows(table.read()) == [(0,)]


def test_reading_missing_table_requires_schema(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "absent"))
    assert table.read(spark.range(1).schema).isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_history_table_deduplicates_by_key(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path), spark.range(1).schema, "id")
    for start, end in [(3, 6), (0, 0), (5, 8), (0, 9), (0, 9)]:
        history.append_new(spark.range(start, end).union(spark.range(start, end)))
    assert sorted(collect_rows(history.read())) == [(key,) for key in range(9)]
    assert sorted(collect_rows(history.read(after=3))) == [(0,), (1,), (2,), (8,)]


def test_compaction_limits_layer_count_and_write_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "_VERSIONS_PER_GROUP", 4)
    monkeypatch.setattr(store, "_LAYERS_PER_MERGE", 3)
    schema = spark.range(1).schema
    for start in range(13):
        table = LayeredTable(spark, str(tmp_path), schema, lambda df: df.distinct())
        table.append(spark.range(start, start + 2, numPartitions=1))
    row_counts = [
        spark.read.parquet(version.path).count() for version in table.versions()
    ]
    assert row_counts == [2, 2, 4, 2, 2, 4, 2, 2, 10, 2, 2, 4, 2]
    assert table.read().count() == 10 + 4 + 2
    assert sorted(collect_rows(table.read(condensed=True))) == [
        (key,) for key in range(14)
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = workspace.materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_stored_decorator_cleans_up_intermediate_files(spark):
    input_df = workspace.materialize(spark.range(3))
    intermediate_files = []

    @workspace.stored
    def duplicate_rows(df):
        intermediate_files.append(workspace.materialize(df.union(df)).inputFiles()[0])
        return df.union(df)

    assert duplicate_rows(input_df).count() == 2 * input_df.count() == 6
    assert not Path(urlparse(intermediate_files[0]).path).exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
