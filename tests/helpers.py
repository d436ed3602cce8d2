"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trialsift.sources.tables import SCHEMAS


def arrow_table(rows, schema):
    """Build an Arrow table from tuples or possibly partial dicts, given a DDL schema or table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema), SCHEMAS.get(schema, schema))


def with_row_ids(records):
    return [{"row_id": row_id, **record} for row_id, record in enumerate(records)]


def add_parquet_file(data_dir, name, rows, schema=None):
    """Atomically add a Parquet file to a table so streaming readers never see a partial file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    target_path = table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    staging_path = table_dir / "_arriving"
    pq.write_table(arrow_table(rows, schema or name), staging_path)
    return staging_path.rename(target_path)


def open_database(data_dir):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in [*SCHEMAS, "lineitem"]:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def collect_row_counts(df):
    return Counter(collect_rows(df))


def get_physical_plan(df):
    """Return the pre-execution physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def _structs_to_dicts(row):
    """Convert a row's arrays of structs to lists of dicts to match DuckDB's output."""
    return [
        [item.asDict() for item in cell] if isinstance(cell, list) else cell
        for cell in row
    ]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, tolerating float differences from summation order."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    actual = map(_structs_to_dicts, actual)
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), (row, expected_row)
