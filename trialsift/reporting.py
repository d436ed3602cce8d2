"""Helpers for registering temporary views and reporting a job's secondary results."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from trialsift.sources.store import SnapshotTable
from trialsift.sources.workspace import persistent_folder

log = logging.getLogger("trialsift")

REPORT_FOLDER_SETTING = "spark.trialsift.reportDir"

# Reports with up to this many rows are also logged in full. Larger reports log no rows.
MAX_LOGGED_ROWS = 20


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view ``name`` from ``df`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def report(
    df: DataFrame,
    name: str,
    level: int = logging.INFO,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Save a report in full, register it as view ``name`` sorted by ``order``, and return the view.

    The report becomes the latest snapshot of ``name`` in the folder set by
    ``REPORT_FOLDER_SETTING``, or under the shared folder by default. Its path and row count are
    logged, at ``level`` if it is non-empty.
    """
    spark = df.sparkSession
    folder = spark.conf.get(REPORT_FOLDER_SETTING, None) or persistent_folder(
        spark, "reports"
    )
    table = SnapshotTable(spark, f"{folder}/{name}")
    snapshot = table.replace(df)
    view = register_view(snapshot.orderBy(*order) if order else snapshot, name)
    if log.isEnabledFor(level):
        n_rows = snapshot.count()
        path = table.latest().path
        log.log(
            level if n_rows else logging.INFO, "%s: %d rows in %s", name, n_rows, path
        )
        for row in view.collect() if 0 < n_rows <= MAX_LOGGED_ROWS else []:
            log.log(level, "%s: %s", name, row.asDict())
    return view
