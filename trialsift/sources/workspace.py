"""Working folders on storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from trialsift.session import is_local, session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are no longer needed once a table is written, so let Spark clean them up.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_Arguments = ParamSpec("_Arguments")

# Scratch folders created so far by the innermost active ``@stored`` function.
_owned_folders: ContextVar[list[str]] = ContextVar("own_folders")


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="trialsift-"))
    return context.getCheckpointDir()


def persistent_folder(spark: SparkSession, name: str) -> str:
    """Return a path in the shared folder that is stable across runs."""
    return f"{shared_folder(spark)}/trialsift/{name}"


def new_folder(spark: SparkSession, name: str) -> str:
    """Return a new, unique path in the shared folder."""
    return persistent_folder(spark, f"{name}-{uuid.uuid4().hex}")


def scratch_folder(spark: SparkSession) -> str:
    """Return a new path for intermediate files, which are deleted when the application exits."""
    path = new_folder(spark, "scratch")
    file_system, location = hadoop_path(spark, path)
    file_system.mkdirs(location)
    file_system.deleteOnExit(location)
    _owned_folders.get([]).append(path)
    return f"{path}/files"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    Unlike caching, this survives executor loss. It also gives the planner actual sizes instead of
    estimates that grow with every join in a loop.
    """
    path = scratch_folder(df.sparkSession)
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(build: Callable[_Arguments, DataFrame]) -> Callable[_Arguments, DataFrame]:
    """Decorate a function to ``materialize`` its result and delete its intermediate scratch tables."""

    @wraps(build)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        scratch_paths = []
        token = _owned_folders.set(scratch_paths)
        try:
            df = build(*args, **kwargs)
        finally:
            _owned_folders.reset(token)
        result = materialize(df)
        for path in scratch_paths:
            file_system, location = hadoop_path(result.sparkSession, path)
            file_system.delete(location, True)
            file_system.cancelDeleteOnExit(location)
        return result

    return wrapper
