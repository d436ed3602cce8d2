"""Table profiling: shape, per-column statistics and missing values.

Each profile scans its input once, regardless of the number of columns.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType

from trialsift.functions.columns import all_of, col, cols, is_missing
from trialsift.functions.dates import iso_date
from trialsift.functions.numbers import decimal_number, whole_number
from trialsift.operators.frequency import unpivot_columns
from trialsift.sources.tables import with_null_row

_INT_RANGE = (-(2**31), 2**31 - 1)


def _get_columns_by_type(df: DataFrame, data_type: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_projections: Callable[[str], Sequence[Column]],
    build_aggregates: Callable[..., Mapping[str, Column]],
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot the result to one row per column.

    ``build_projections`` returns a column's row-level expressions. Each is evaluated once, even
    if several of the aggregates from ``build_aggregates`` use it.
    """
    projections, summaries = [], []
    for index, name in enumerate(columns):
        exprs = {
            f"_{index}_{pos}": expr for pos, expr in enumerate(build_projections(name))
        }
        projections += [expr.alias(alias) for alias, expr in exprs.items()]
        summary = {"column_name": F.lit(name), **build_aggregates(*map(F.col, exprs))}
        summaries.append(
            F.struct(*[expr.alias(alias) for alias, expr in summary.items()])
        )
    wide_df = df.select(projections).agg(F.array(*summaries).alias("summaries"))
    return wide_df.select(F.inline("summaries"))


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def schema_table(df: DataFrame) -> DataFrame:
    """Return each field's ``position``, ``column_name``, ``data_type`` and ``nullable``."""
    fields = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.nullable).alias("nullable"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.sparkSession.tvf.inline(F.array(*fields))


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count nulls and empty strings per ``column_name`` as ``n_missing``."""
    return _aggregate_per_column(
        df,
        columns or df.columns,
        lambda name: [is_missing(df, name)],
        lambda missing: {"n_missing": F.count_if(missing)},
    )


def missing_counts_wide(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``missing_counts`` in wide format: one row, with each count named after its column."""
    return df.agg(
        *[
            F.count_if(is_missing(df, name)).alias(name)
            for name in columns or df.columns
        ]
    )


def rows_missing_all(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows where all of ``columns`` are missing."""
    return df.filter(all_of(is_missing(df, name) for name in columns))


def missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each observed combination of ``no_<column>`` flags."""
    flags = [is_missing(df, name).alias(f"no_{name}") for name in columns]
    return df.groupBy(flags).agg(F.count("*").alias("n"))


def describe_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Summarize each string column: counts, min, max, and mean and stddev of numeric values.

    Strings are compared as UTF-8 bytes, which preserves code point order and is twice as fast.
    """
    return _aggregate_per_column(
        df,
        columns or _get_columns_by_type(df, StringType),
        lambda name: [col(name).cast("binary"), decimal_number(name)],
        lambda text, number: {
            "n_rows": F.count("*"),
            "n": F.count(text),
            "n_numbers": F.count(number),
            "mean": F.avg(number),
            "stddev": F.stddev_samp(number),
            "min_value": F.min(text).cast("string"),
            "max_value": F.max(text).cast("string"),
        },
    )


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    quantiles: Mapping[str, float] | None = None,
) -> DataFrame:
    """Summarize numeric columns: count, mean, stddev, range and optional approximate quantiles."""
    return _aggregate_per_column(
        df,
        columns or _get_columns_by_type(df, NumericType),
        lambda name: [col(name).cast("double")],
        lambda number: {
            "n": F.count(number),
            "mean": F.avg(number),
            "stddev": F.stddev_samp(number),
            "min_value": F.min(number),
            **{
                name: F.percentile_approx(number, p)
                for name, p in (quantiles or {}).items()
            },
            "max_value": F.max(number),
        },
    )


def describe_typed(df: DataFrame) -> DataFrame:
    """Summarize each column: data type, non-null count, numeric range and mean, and date range."""
    numeric_cols = _get_columns_by_type(df, NumericType)
    date_cols = _get_columns_by_type(df, DateType)
    stats_df = _aggregate_per_column(
        df,
        df.columns,
        lambda name: [
            col(name).isNotNull(),
            (col(name) if name in numeric_cols else F.lit(None)).cast("double"),
            (col(name) if name in date_cols else F.lit(None)).cast("date"),
        ],
        lambda is_not_null, number, date: {
            "n_values": F.count_if(is_not_null),
            "min_number": F.min(number),
            "max_number": F.max(number),
            "mean": F.avg(number),
            "min_date": F.min(date),
            "max_date": F.max(date),
        },
    )
    position = F.array_position(F.lit(df.columns), F.col("column_name")).cast("int")
    data_type = F.element_at(F.lit([dtype for _, dtype in df.dtypes]), position).alias(
        "data_type"
    )
    name_col, *stat_cols = stats_df.columns
    return stats_df.select(position.alias("position"), name_col, data_type, *stat_cols)


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the type chosen by ``infer_types``, without losing any values."""
    parsers = {"int": whole_number, "bigint": whole_number, "double": decimal_number}
    parsers |= {"date": iso_date, "string": col}
    types = infer_types(df).select("column_name", "inferred_type").collect()
    return df.withColumns(
        {name: parsers[dtype](name).cast(dtype) for name, dtype in types}
    )


def infer_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Infer the narrowest type that fits each string column, and count its parseable values.

    The columns are unpivoted and checked as a single column. In wide format, the checks for a
    dozen columns generate a method too large for the JVM to compile.
    """
    columns = list(columns or _get_columns_by_type(df, StringType))
    parsed_df = unpivot_columns(
        with_null_row(df.select(cols(columns))), columns
    ).withColumns(
        {
            "number": decimal_number("value"),
            "whole": whole_number("value"),
            "date": iso_date("value"),
        }
    )
    n_values = F.count("value")
    inferred_type = (
        F.when(n_values == 0, "string")
        .when(F.count_if(F.col("whole").between(*_INT_RANGE)) == n_values, "int")
        .when(F.count("whole") == n_values, "bigint")
        .when(F.count("number") == n_values, "double")
        .when(F.count("date") == n_values, "date")
        .otherwise("string")
    )
    types_df = parsed_df.groupBy("column_name").agg(
        inferred_type.alias("inferred_type"),
        n_values.alias("n_values"),
        F.count("number").alias("n_numbers"),
        F.count("date").alias("n_dates"),
    )
    return types_df.orderBy(F.array_position(F.lit(columns), F.col("column_name")))
