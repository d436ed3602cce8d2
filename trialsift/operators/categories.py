"""Detect rare and invalid values in categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.functions.columns import col, cols, is_non_empty
from trialsift.operators.codes import CodeList
from trialsift.operators.frequency import unpivot_columns, value_counts
from trialsift.operators.skew import (
    LookupTable,
    fits_broadcast,
    fits_single_task,
    with_group_totals,
)
from trialsift.sources.workspace import materialize

_CELL_COLUMNS = ["column_name", "value"]


def flag_rare_values(
    df: DataFrame, columns: Sequence[str], min_count: int, id_column: str
) -> DataFrame:
    """Add ``rare_columns``: the columns whose value occurs in fewer than ``min_count`` rows.

    The names are comma-separated, and nulls are never flagged. The input is not shuffled if the
    frequent values are small enough to broadcast. Otherwise it is shuffled once, on ``id_column``.
    """
    counts = materialize(value_counts(df, columns).filter(F.col("value").isNotNull()))
    frequent = counts.filter(F.col("n") >= min_count)
    if fits_broadcast(frequent):
        joined, is_rare = df, {}
        for index, name in enumerate(columns):
            match_column = f"_frequent_{index}"
            values = (
                frequent.filter(F.col("column_name") == name)
                .select("value")
                .toDF(match_column)
            )
            join_condition = col(name).cast("string") == col(match_column)
            joined = joined.join(F.broadcast(values), join_condition, "left")
            is_rare[name] = col(name).isNotNull() & col(match_column).isNull()
    else:
        rare_lookup = LookupTable(counts.filter(F.col("n") < min_count), _CELL_COLUMNS)
        rare_cells = rare_lookup.join(
            unpivot_columns(df, columns, keep=[id_column]), "left_semi", [id_column]
        )
        rare_by_id = rare_cells.groupBy(col(id_column)).agg(
            F.collect_list("column_name").alias("_rare")
        )
        joined = df.join(rare_by_id, id_column, "left")
        is_rare = {name: F.array_contains("_rare", name) for name in columns}
    return joined.select(
        *cols(df.columns), _concat_matching_names(is_rare).alias("rare_columns")
    )


def standardize_codes(
    df: DataFrame, columns: Sequence[str], codes: DataFrame
) -> DataFrame:
    """Replace each value with its canonical code, or with null if no code matches.

    Adds ``corrected_columns`` and ``cleared_columns``, which list where a non-empty value changed.
    """
    code_list = CodeList(codes)
    canonical = {name: code_list.meant_by(name, name) for name in columns}
    standardized = df.withColumns({"_given": F.struct(*cols(columns)), **canonical})
    original = {name: F.col("_given")[name] for name in columns}
    corrected = {name: col(name) != original[name] for name in columns}
    cleared = {
        name: col(name).isNull() & is_non_empty(original[name]) for name in columns
    }
    changes = {"corrected_columns": corrected, "cleared_columns": cleared}
    return standardized.withColumns(
        {name: _concat_matching_names(changes[name]) for name in changes}
    ).drop("_given")


def count_invalid_codes(
    df: DataFrame, columns: Sequence[str], codes: DataFrame
) -> DataFrame:
    """Count non-empty values not allowed in their column by ``codes`` (``field_name``, ``code``).

    ``belongs_to`` is the first field in which the value is valid, which suggests shifted columns.
    """
    counts = value_counts(df, columns).filter(is_non_empty("value"))
    checked_field = F.when(F.col("field_name").isin(*columns), F.col("field_name"))
    fields_by_code = codes.groupBy(F.col("code").alias("value")).agg(
        F.min("field_name").alias("belongs_to"),
        F.collect_set(checked_field).alias("valid_in"),
    )
    is_valid = F.coalesce(
        F.array_contains("valid_in", F.col("column_name")), F.lit(False)
    )
    return (
        counts.join(fields_by_code, "value", "left")
        .filter(~is_valid)
        .select(*_CELL_COLUMNS, "n", "belongs_to")
    )


def frequent_crosstab(
    df: DataFrame, group: str, category: str, min_count: int
) -> DataFrame:
    """Cross-tabulate two columns' frequent values, with row count ``n`` and ``share`` of the group.

    A value is frequent if it occurs in at least ``min_count`` rows overall. The input is read once.
    """
    pair_counts = materialize(
        df.groupBy(col(group), col(category)).agg(F.count("*").alias("n"))
    )
    use_salting = not fits_single_task(pair_counts)

    def with_total(counts: DataFrame, key: str) -> DataFrame:
        aggregations = {"_total": F.sum("n")}
        return with_group_totals(
            counts.drop("_total"), [key], aggregations, [group, category], use_salting
        )

    is_frequent = F.col("_total") >= min_count
    flagged = with_total(
        with_total(pair_counts, category).withColumn("_frequent", is_frequent), group
    )
    frequent_pairs = flagged.filter(F.col("_frequent") & is_frequent)
    crosstab = with_total(
        frequent_pairs.filter(col(group).isNotNull() & col(category).isNotNull()), group
    )
    share = (F.col("n") / F.col("_total")).alias("share")
    return crosstab.select(col(group), col(category), "n", share)


def _concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
