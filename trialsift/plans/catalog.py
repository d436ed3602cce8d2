"""Catalog of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trialsift.plans import (
    cleaning,
    conditions,
    durations,
    incremental,
    loading,
    organisations,
    predictions,
    profiling,
    questions,
    revisions,
    timelines,
)

_MODULES = (
    loading,
    profiling,
    cleaning,
    questions,
    durations,
    conditions,
    timelines,
    organisations,
    revisions,
    incremental,
    predictions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
