"""A persisted table of trials, maintained by incremental upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialsift.functions.columns import is_non_empty
from trialsift.functions.dates import FULL_DATES_ONLY
from trialsift.operators.skew import LookupTable
from trialsift.operators.versions import latest_per_key
from trialsift.registry import DATE_FIELDS, FIELDS, VERSION_ORDER
from trialsift.sources.store import HistoryTable, LayeredTable, SnapshotTable
from trialsift.sources.tables import SCHEMAS
from trialsift.sources.workspace import materialize

_FIELD_DIFF_TYPE = "struct<column_name string, old_value string, new_value string>"


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per non-empty ``nct_number``, by ``updated_at`` then ``update_id``."""
    valid_df = updates.filter(is_non_empty("nct_number"))
    return latest_per_key(valid_df, "nct_number", VERSION_ORDER)


def upsert_records(records_df: DataFrame, latest_updates_df: DataFrame) -> DataFrame:
    """Upsert the stored ``latest_updates`` into the records, replacing all rows of matching trials.

    Each updated trial has a single row with an ``update_id``; all other rows keep their ``row_id``.
    """
    updated_keys = LookupTable(latest_updates_df.select("nct_number"), ["nct_number"])
    unchanged_df = updated_keys.join(records_df, "left_anti", spread_by=["row_id"])
    merged_df = unchanged_df.unionByName(latest_updates_df, allowMissingColumns=True)
    return merged_df.select("row_id", "update_id", *FIELDS)


def diff_fields(records_df: DataFrame, latest_updates_df: DataFrame) -> DataFrame:
    """Preview ``upsert_records``, returning a row per field where a record and its update differ.

    ``change`` is ``added`` for a trial with no existing records, ``filled`` or ``cleared`` if one
    value is missing, ``reformatted`` if both parse to the same date, and otherwise ``changed``.
    """
    updates = latest_updates_df.select(
        "nct_number", "update_id", F.struct(*FIELDS[1:]).alias("new")
    )
    matched_df = materialize(
        LookupTable(updates, ["nct_number"]).join(records_df, "inner", ["row_id"])
    )
    unmatched_df = updates.join(
        matched_df.select("nct_number").distinct(), "nct_number", "left_anti"
    )
    diff_structs = [
        F.struct(F.lit(name), name, f"new.{name}").cast(_FIELD_DIFF_TYPE)
        for name in FIELDS[1:]
    ]
    comparison_df = matched_df.unionByName(
        unmatched_df, allowMissingColumns=True
    ).select("nct_number", "row_id", "update_id", F.inline(F.array(*diff_structs)))

    old, new = (F.coalesce(name, F.lit("")) for name in ("old_value", "new_value"))
    is_same_date = FULL_DATES_ONLY.parse(old) == FULL_DATES_ONLY.parse(new)
    change_type = (
        F.when(F.col("row_id").isNull(), "added")
        .when(old == "", "filled")
        .when(new == "", "cleared")
        .when(F.col("column_name").isin(*DATE_FIELDS) & is_same_date, "reformatted")
        .otherwise("changed")
    )
    return comparison_df.filter(old != new).withColumn("change", change_type)


class TrialTable:
    """A merge-on-read table combining a base snapshot with each trial's latest update.

    The base snapshot is written once. Each merge atomically appends the batch's latest updates as
    a layer, so its cost scales with batch size. The result is independent of update order and
    batching, so the same calls can safely be retried after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType.fromDDL(SCHEMAS["trial_updates"])
        self._loaded = SnapshotTable(spark, f"{path}/loaded")
        self._revised = LayeredTable(spark, f"{path}/revised", schema, latest_updates)
        self.set_aside = HistoryTable(spark, f"{path}/set_aside", schema, "update_id")

    def start(self, records_df: DataFrame) -> None:
        """Write the base snapshot, unless the table is already initialised."""
        if not self._loaded.latest():
            self._loaded.replace(records_df)

    def merge(self, updates: DataFrame) -> None:
        """Apply updates, quarantining those without an ``nct_number`` in ``set_aside``."""
        self.set_aside.append_new(updates.filter(~is_non_empty("nct_number")))
        self._revised.append(updates)

    def read(self) -> DataFrame:
        """Return the current table, with the latest updates applied by ``upsert_records``."""
        return upsert_records(self._loaded.read(), self._revised.read(condensed=True))
