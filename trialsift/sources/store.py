"""Versioned tables that stay consistent when a run is interrupted or retried.

Each write goes to a new numbered folder and is committed only once Spark writes its ``_SUCCESS``
marker. Nothing is overwritten, so readers always see a complete result.
"""

import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialsift.functions.columns import any_of
from trialsift.operators.skew import fits_broadcast
from trialsift.sources.tables import empty_table
from trialsift.sources.workspace import hadoop_path, materialize

KEPT_SNAPSHOTS = 20

# Some clusters disable the _SUCCESS marker by default.
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_VERSION_GLOB = "[0-9]" * 8
_VERSIONS_PER_GROUP = 1000
_LAYERS_PER_MERGE = 8
_KEY_RANGES = 32


class Version(NamedTuple):
    """A committed write."""

    number: int
    path: str


class VersionedFolder:
    """A folder of numbered versions, grouped into subfolders of 1,000 to keep listings short."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def newest_first(self) -> Iterator[Version]:
        """Lazily yield committed versions, newest first."""
        for group in self._listed(f"{self.path}/from{_VERSION_GLOB}"):
            yield from self._finished(
                f"{self.path}/{group.getName()}/v{_VERSION_GLOB}-*"
            )

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return sorted(self.newest_first())

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.newest_first(), None)

    def latest_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        latest = self.latest()
        return latest.number if latest else 0

    def next_path(self, number: int | None = None) -> str:
        """Return a unique output path for version ``number``, by default the next version."""
        return (
            f"{self._stem(number or self.latest_number() + 1)}-{uuid.uuid4().hex[:12]}"
        )

    def _stem(self, number: int) -> str:
        return (
            f"{self.path}/from{number - number % _VERSIONS_PER_GROUP:08d}/v{number:08d}"
        )

    def _listed(self, pattern: str) -> Iterator[JavaObject]:
        """List the paths matching a glob pattern, in descending name order."""
        file_system, location = hadoop_path(self.spark, pattern)
        return (
            status.getPath()
            for status in reversed(file_system.globStatus(location) or [])
        )

    def _finished(self, pattern: str) -> Iterator[Version]:
        for folder in self._listed(pattern):
            file_system, marker = hadoop_path(
                self.spark, f"{folder.toString()}/_SUCCESS"
            )
            if file_system.exists(marker):
                yield Version(int(folder.getName()[1:9]), folder.toString())

    def _write(self, df: DataFrame, number: int | None = None) -> str:
        path = self.next_path(number)
        df.write.option(SUCCESS_MARKER_SETTING, True).parquet(path)
        return path

    def _read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema)
        return reader.parquet(*paths) if paths else empty_table(self.spark, schema)

    def _expire(self, written_paths: deque[str]) -> None:
        """Delete all but the last ``KEPT_SNAPSHOTS`` of the given paths written by this instance."""
        while len(written_paths) > KEPT_SNAPSHOTS:
            file_system, oldest = hadoop_path(self.spark, written_paths.popleft())
            file_system.delete(oldest, True)


class SnapshotTable(VersionedFolder):
    """A Parquet table where each write is a full snapshot that supersedes the previous one.

    A long-running job, such as a stream, retains only its last ``KEPT_SNAPSHOTS`` snapshots.
    Snapshots written by other runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._written: deque[str] = deque()

    def replace(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Write ``df`` as a new snapshot and return a DataFrame that reads it back."""
        path = self._write(df, number)
        self._written.append(path)
        self._expire(self._written)
        return self._read([path], df.schema)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest snapshot. Given a schema, a table with no snapshots reads as empty."""
        latest = self.latest()
        if schema:
            return self._read([latest.path] if latest else [], schema)
        if latest is None:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return self.spark.read.parquet(latest.path)


class LayeredTable(VersionedFolder):
    """A Parquet table that compacts small appends in tiers, so reads scan few folders.

    Every 8th append is compacted with the previous seven, every 64th with the previous 63, and so
    on. A row is therefore rewritten once each time the table grows eightfold. ``condense`` is
    applied to every write, to sort its rows or drop superseded ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        condense: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self._condense = condense
        self._own_layers: set[str] = set()
        self._own_absorbed: deque[str] = deque()

    def append(self, df: DataFrame) -> None:
        """Append rows as the next version, compacting earlier layers when due."""
        number = self.latest_number() + 1
        paths_to_compact = self._paths(
            set(_layer_numbers(number - 1)) - set(_layer_numbers(number))
        )
        merged_df = df.unionByName(self._read(paths_to_compact, self.schema))
        self._own_layers.add(self._write(self._condense(merged_df), number))
        self._own_absorbed.extend(
            sorted(self._own_layers.intersection(paths_to_compact))
        )
        self._own_layers.difference_update(paths_to_compact)
        self._expire(self._own_absorbed)

    def read(self, condensed: bool = False) -> DataFrame:
        """Read all layers. With ``condensed``, merge them on read as if fully compacted."""
        paths = self._paths(_layer_numbers(self.latest_number()))
        df = self._read(paths, self.schema)
        return self._condense(df) if condensed and len(paths) > 1 else df

    def _paths(self, numbers: Iterable[int]) -> list[str]:
        return [
            max(self._finished(f"{self._stem(number)}-*")).path for number in numbers
        ]


def _layer_numbers(latest: int) -> Iterator[int]:
    """Yield the version numbers that together cover each append up to ``latest`` exactly once."""
    span = 1
    while latest:
        while latest % (span * _LAYERS_PER_MERGE) == 0:
            span *= _LAYERS_PER_MERGE
        yield latest
        latest -= span


class HistoryTable(VersionedFolder):
    """An append-only Parquet table, deduplicated on a non-null integer key.

    Rows are never rewritten. Appends check for duplicates using only a sorted key index.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self.key = key
        key_schema = StructType([schema[key]])
        self._index = LayeredTable(
            spark, f"{path}/keys", key_schema, lambda df: df.orderBy(key)
        )

    def read(self, after: int = 0) -> DataFrame:
        """Read all rows, or only those appended after version ``after``."""
        return self._read([version.path for version in self._since(after)], self.schema)

    def append_new(self, df: DataFrame) -> None:
        """Append one row for each key not yet in the table, which makes retries idempotent.

        Rows are deduplicated within each partition before the shuffle.
        """
        new_df = df.dropDuplicates([self.key])
        if self.latest():
            # A micro-batch is fully recomputed on every read, so materialize its keys.
            candidates = materialize(df.select(self.key))
            new_df = new_df.join(self._stored_keys(candidates), self.key, "left_anti")
        self._write(new_df)

    def _since(self, number: int) -> list[Version]:
        return sorted(
            takewhile(lambda version: version.number > number, self.newest_first())
        )

    def _stored_keys(self, candidates: DataFrame) -> DataFrame:
        """Return existing keys, including at least all those that match ``candidates``.

        Missing versions are indexed first, so an interrupted run cannot leave the index stale.
        Small batches are broadcast to avoid shuffling the index.
        """
        for version in self._since(self._index.latest_number()):
            self._index.append(self._read([version.path], self._index.schema))
        existing_keys = self._index.read().filter(self._near(candidates))
        if fits_broadcast(candidates):
            return existing_keys.join(F.broadcast(candidates), self.key, "left_semi")
        return existing_keys

    def _near(self, candidates: DataFrame) -> Column:
        """Build a predicate that covers the candidate keys with a few ranges.

        Using several ranges keeps a single old key from widening the scan much.
        """
        key = F.col(self.key)
        min_key, max_key = (
            bound or 0 for bound in candidates.agg(F.min(key), F.max(key)).first()
        )
        bucket = F.floor(key / ((max_key - min_key) // _KEY_RANGES + 1))
        ranges = candidates.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        return any_of(key.between(low, high) for _, low, high in ranges)
