"""Column helpers for quoting names, checking for missing values and avoiding recomputation."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ColumnOrName = Column | str


def col(column: ColumnOrName) -> Column:
    """Reference a column by its literal name, even if it contains spaces, dots or backticks."""
    if isinstance(column, str):
        return F.col("`" + column.replace("`", "``") + "`")
    return column


def cols(columns: Iterable[ColumnOrName]) -> list[Column]:
    """Apply ``col`` to each column."""
    return [col(column) for column in columns]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return true where a string is neither null nor empty. Whitespace counts as non-empty."""
    text = col(text)
    return text.isNotNull() & (text != "")


def is_missing(df: DataFrame, name: str) -> Column:
    """Return true where a column of ``df`` is null or, for string columns, empty."""
    if isinstance(df.schema[name].dataType, StringType):
        return ~is_non_empty(name)
    return col(name).isNull()


def with_pushdown_barrier(
    df: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Block predicate pushdown so later filters read these columns instead of recomputing them.

    Spark pushes a filter below a projection by inlining the projected expression, regardless of
    cost. It does not push one through a generator, even a single-row one that changes no data.

    Applied to all columns (the default), this also starts a new codegen method. That keeps a long
    chain of cleaning steps below the JVM's method size limit for JIT compilation.
    """
    names = names or df.columns
    aliases = {name: f"_once_{index}" for index, name in enumerate(names)}
    generated = df.select(
        "*", F.inline(F.array(F.struct(*cols(names)))).alias(*aliases.values())
    )
    return generated.withColumns(
        {name: F.col(alias) for name, alias in aliases.items()}
    ).drop(*aliases.values())
