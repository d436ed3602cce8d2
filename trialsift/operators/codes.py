"""Validate values against the codes that a registry allows in each field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.functions.columns import ColumnOrName, col
from trialsift.functions.text import normalize_code

MAX_INLINE_CODES = 1000


class CodeList:
    """A reference table of allowed codes, with columns ``field_name`` and ``code``.

    A small table is inlined into the query plan as literals, so rows are validated during the scan.
    A larger one is used in a subquery, which Spark executes as a join.
    """

    def __init__(self, codes: DataFrame) -> None:
        self._table = codes.select("field_name", "code")
        self._first_rows = self._table.take(MAX_INLINE_CODES + 1)

    def allows(self, field: str, value: ColumnOrName) -> Column:
        """Return true where ``value`` is a valid code for ``field``, and false otherwise."""
        if len(self._first_rows) <= MAX_INLINE_CODES:
            codes = [code for name, code in self._first_rows if name == field]
        else:
            codes = self._table.filter(F.col("field_name") == field).select("code")
        return F.coalesce(col(value).isin(codes), F.lit(False))

    def meant_by(self, field: str, value: ColumnOrName) -> Column:
        """Return the ``field`` code matching ``value``, ignoring case and spacing, or null."""
        normalized = normalize_code(value)
        exact_match = F.when(self.allows(field, value), col(value))
        return exact_match.when(self.allows(field, normalized), normalized)
