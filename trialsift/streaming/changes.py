"""Convert a stream of versioned records into count deltas based on each key's latest value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialsift.operators.skew import LookupTable
from trialsift.operators.versions import latest_per_key
from trialsift.sources.store import LayeredTable
from trialsift.sources.workspace import materialize, stored

_ORDER_COLUMNS = ["time", "serial"]
_VERSION_SCHEMA = (
    "key string, time bigint, serial bigint, value int, replaced int, batch bigint"
)


def version_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the state table for ``compute_count_deltas``. Each layer has at most one row per key."""
    schema = StructType.fromDDL(_VERSION_SCHEMA)
    return LayeredTable(
        spark, path, schema, lambda df: latest_per_key(df, "key", _ORDER_COLUMNS)
    )


def compute_count_deltas(
    versions: DataFrame, batch_number: int, table: LayeredTable
) -> DataFrame:
    """Return a batch's deltas (``change``) to the number of keys with each latest ``value``.

    ``versions`` has a string ``key``, non-null numeric ordering columns ``time`` and ``serial``,
    and an integer ``value``, which is null for versions that should not be counted.

    Batches are numbered from 1. Each is appended to ``table`` once, along with the values it
    ``replaced``, so replaying a batch returns the same deltas.
    """
    last_batch = table.latest_number()
    if last_batch < batch_number - 1:
        raise ValueError(
            f"{table.path} lacks batch {last_batch + 1}; start again in a new folder"
        )
    if last_batch < batch_number:
        existing_df = (
            _filter_affected_versions(table.read(), versions)
            if last_batch
            else table.read()
        )
        table.append(
            _select_newer_versions(versions, existing_df).withColumn(
                "batch", F.lit(batch_number)
            )
        )
    batch_df = table.read().filter(F.col("batch") == batch_number)
    return batch_df.selectExpr(
        "stack(2, value, 1L, replaced, -1L) AS (value, change)"
    ).dropna()


@stored
def _filter_affected_versions(held: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the existing versions of incoming keys that have a non-null value on either side.

    No other key can affect a count, so the rest of the history is filtered out during the scan.
    """
    counted_df = held.filter("value IS NOT NULL").selectExpr(
        "key", "value", "false AS is_new"
    )
    combined_df = counted_df.union(arrived.selectExpr("key", "value", "true AS is_new"))
    is_affected = (F.bool_or("is_new") & (F.count("value") > 0)).alias("matters")
    keys = materialize(
        combined_df.groupBy("key").agg(is_affected).filter("matters").select("key")
    )
    return LookupTable(keys, ["key"]).join(held, "left_semi", spread_by=["serial"])


def _select_newer_versions(arrived: DataFrame, held: DataFrame) -> DataFrame:
    """Return each key's latest incoming version and the value it ``replaced``.

    Keys whose existing version is at least as recent are dropped.
    """
    version = F.struct(*_ORDER_COLUMNS, "value")
    combined_df = arrived.select("key", version.alias("new")).unionByName(
        held.select("key", version.alias("old")), allowMissingColumns=True
    )
    latest = combined_df.groupBy("key").agg(
        F.max("new").alias("new"), F.max("old").alias("old")
    )
    newer = latest.filter(
        "old IS NULL OR (new.time, new.serial) > (old.time, old.serial)"
    )
    return newer.select("key", "new.*", F.col("old.value").alias("replaced"))
