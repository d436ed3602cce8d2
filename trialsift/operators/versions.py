"""Duplicate key handling: detect exact duplicates and conflicting versions, and deduplicate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.functions.columns import col, cols, is_non_empty, is_missing
from trialsift.operators.ordering import with_next
from trialsift.operators.skew import LookupTable
from trialsift.sources.workspace import materialize


def find_duplicate_keys(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return ``n_rows``, distinct ``n_versions`` and the lowest ID per non-empty duplicate key.

    Rows are compared by a SHA-256 digest of their other columns, so the payload is never shuffled.
    Hot keys are distributed across tasks by version, and reach the final aggregation as one
    partial count per task.
    """
    values = [
        col(name).cast("string") for name in df.columns if name not in (key, id_col)
    ]
    lengths = [
        F.coalesce(F.octet_length(value), F.lit(-1)).cast("string") for value in values
    ]
    digest = F.unhex(F.sha2(F.concat_ws(",", *lengths, *values), 256))
    versions_df = (
        df.filter(is_non_empty(key))
        .groupBy(col(key), digest.alias("_digest"))
        .agg(F.count("*").alias("_copies"), F.min(col(id_col)).alias("_first"))
    )
    key_stats_df = versions_df.groupBy(col(key)).agg(
        F.sum("_copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("_first").alias(f"first_{id_col}"),
    )
    return key_stats_df.filter(F.col("n_rows") > 1)


def latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to ``order_cols``, with nulls ranked lowest.

    Implemented as an aggregation, so it supports streaming and shuffles one row per key per task.
    """
    other_cols = [name for name in df.columns if name != key and name not in order_cols]
    latest_df = df.groupBy(col(key)).agg(
        F.max(F.struct(*cols([*order_cols, *other_cols]))).alias("_latest")
    )
    return latest_df.select(col(key), "_latest.*").select(cols(df.columns))


def with_validity(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Add the SCD Type 2 columns ``valid_to`` and ``is_current`` to each version of a key.

    The first of ``order_cols`` is the version's valid-from time; null means no lower bound.
    """
    next_version = F.col("next")
    validity = {
        "valid_to": next_version[order_cols[0]],
        "is_current": next_version.isNull(),
    }
    return with_next(df, key, order_cols).withColumns(validity).drop("next")


def versions_as_of(
    history_df: DataFrame, valid_from_col: str, as_of: Column
) -> DataFrame:
    """Return the version of each key valid at ``as_of``, given the output of ``with_validity``."""
    has_started = col(valid_from_col).isNull() | (col(valid_from_col) <= as_of)
    return history_df.filter(
        has_started & (F.col("is_current") | (F.col("valid_to") > as_of))
    )


def most_complete_per_key(
    df: DataFrame, key: str, has_valid_key: Column, columns: Sequence[str], id_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the fewest missing ``columns``.

    Ties are broken by lowest ID, and all rows without a valid key are kept. Only keys, counts and
    IDs are shuffled to select the row to keep for each duplicate key.
    """
    n_missing = sum(is_missing(df, name).cast("int") for name in columns)
    best_id = F.min(F.struct(n_missing, col(id_col).alias("id")))["id"].alias("_winner")
    key_stats_df = (
        df.filter(has_valid_key)
        .groupBy(col(key))
        .agg(best_id, F.count("*").alias("_rows"))
    )
    best_id_lookup = LookupTable(
        materialize(key_stats_df.filter("_rows > 1").drop("_rows")), [key]
    )
    should_keep = F.col("_winner").isNull() | (F.col("_winner") == col(id_col))
    return (
        best_id_lookup.join(df, "left", spread_by=[id_col])
        .filter(should_keep)
        .select(cols(df.columns))
    )
