"""Compute frequency counts of values and list items.

All counts use map-side partial aggregation before the shuffle, so a heavily skewed value costs
no more than a rare one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialsift.functions.columns import col, cols, is_non_empty
from trialsift.functions.text import LIST_DELIMITER, split_list, normalize_text
from trialsift.operators.skew import has_large_group, with_group_totals
from trialsift.sources.workspace import materialize


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``value``, retaining ``keep``."""
    string_df = df.select(
        *cols(keep), *[col(name).cast("string").alias(name) for name in columns]
    )
    return string_df.unpivot(cols(keep), cols(columns), "column_name", "value")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows as ``n`` per ``column_name`` and ``value``, including nulls, in a single pass."""
    return (
        unpivot_columns(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )


def frequency_tables(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` sorted by column name, then by descending count."""
    return value_counts(df, columns).orderBy("column_name", F.desc("n"), "value")


def frequent_values(df: DataFrame, column: str, min_count: int) -> DataFrame:
    """Return the non-null values found in at least ``min_count`` rows, with their ``frequency``."""
    non_null_df = df.filter(col(column).isNotNull())
    counts = non_null_df.groupBy(col(column)).agg(F.count("*").alias("frequency"))
    return counts.filter(F.col("frequency") >= min_count)


def explode_pieces(
    df: DataFrame,
    column: str,
    item: str,
    keep: Sequence[str] = (),
    delimiter: str = LIST_DELIMITER,
    drop_blank: bool = False,
) -> DataFrame:
    """Explode each non-empty list into rows of ``keep``, ``position`` and the trimmed ``item``.

    Duplicate items are retained, as are blank ones unless ``drop_blank`` is set.
    """
    exploded = df.filter(is_non_empty(column)).select(
        *cols(keep), F.posexplode(split_list(column, delimiter)).alias("position", item)
    )
    trimmed = exploded.withColumns(
        {"position": F.col("position") + 1, item: F.trim(col(item))}
    )
    return trimmed.filter(col(item) != "") if drop_blank else trimmed


def item_counts(
    df: DataFrame,
    column: str,
    item: str,
    by: Sequence[str] = (),
    delimiter: str = LIST_DELIMITER,
    ignore_case: bool = False,
) -> DataFrame:
    """Count the ``frequency`` of each non-blank list item, optionally grouped by ``by``."""
    items = explode_pieces(df, column, item, by, delimiter, drop_blank=True)
    if ignore_case:
        items = items.withColumn(item, F.lower(col(item)))
    return items.groupBy(*cols(by), col(item)).agg(F.count("*").alias("frequency"))


def most_frequent(counts: DataFrame, item: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``frequency``, breaking ties by ascending ``item``."""
    return counts.orderBy(F.desc("frequency"), col(item)).limit(k)


def most_frequent_per_group(
    counts: DataFrame, item: str, by: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows by ``frequency`` in each group, with their rank as ``place``.

    Spark applies the limit in every task before the shuffle, so no task sorts a whole group.
    """
    window = Window.partitionBy(*cols(by)).orderBy(F.desc("frequency"), col(item))
    ranked = counts.select(
        *cols(by), F.row_number().over(window).alias("place"), col(item), "frequency"
    )
    return ranked.filter(F.col("place") <= k)


def with_preferred_spelling(counts: DataFrame, item: str) -> DataFrame:
    """Add each item's most frequent case and spacing variant, and the total across variants."""
    keyed = materialize(counts.withColumn("_key", normalize_text(item)))
    aggregations = {
        "commonest": F.min(F.struct(-F.col("frequency"), col(item).alias("spelling"))),
        "total_frequency": F.sum("frequency"),
    }
    variants = with_group_totals(
        keyed, ["_key"], aggregations, [item], has_large_group(keyed, ["_key"])
    )
    preferred = F.col("commonest.spelling").alias("preferred")
    return variants.select(col(item), "frequency", preferred, "total_frequency")
