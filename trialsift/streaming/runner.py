"""Start streaming queries that write their results through ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trialsift.session import is_local, session_settings

# State grows with the data, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamingResult:
    """A handle to a streaming query. ``current()`` reads its latest published result."""

    query: StreamingQuery
    current: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.current()


def start(
    stream: DataFrame,
    output: str,
    mode: str,
    publish: Callable[..., object],
    interval: str | None,
    numbered: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``publish`` on each micro-batch.

    ``publish`` must be idempotent, because an interrupted batch is replayed on restart. With
    ``numbered``, it also receives the 1-based batch number, which is stable across replays.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(
            lambda df, batch_id: publish(df, batch_id + 1) if numbered else publish(df)
        )
    )
    # A query copies the session config when it starts, so the caller's can be restored immediately.
    with session_settings(stream.sparkSession, _stream_settings(stream.sparkSession)):
        return writer.start()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_DEFAULTS.items()
    }
    if is_local(spark):
        # Each partition opens a state store, and local mode gains nothing from more than one per core.
        cores = spark.sparkContext.defaultParallelism
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(
            min(int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), cores)
        )
    return settings
