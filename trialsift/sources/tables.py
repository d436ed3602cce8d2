"""Batch and streaming readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialsift.registry import FIELDS
from trialsift.sources.workspace import hadoop_path

_RECORD_DDL = ", ".join(f"{name} string" for name in FIELDS)

# Explicit schemas avoid a schema inference job and let streams start on an empty folder.
SCHEMAS = {
    "trial_records": f"row_id bigint, {_RECORD_DDL}",
    "trial_updates": (
        f"update_id bigint, updated_at timestamp_ntz, received_at timestamp_ntz, {_RECORD_DDL}"
    ),
    "export_lines": "file_id bigint, line_no bigint, line_text string",
    "registry_codes": "field_name string, code string",
    "topic_terms": "topic string, term string",
    "record_sources": "row_id bigint, source_file_id bigint, line_no bigint",
}

# Micro-batch size per core. Limits how much data is reprocessed after an interruption.
BATCH_BYTES_PER_CORE = 512 * 2**20

# By default, a stream silently skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data folder."""
    file_system, location = hadoop_path(spark, table_path(data_dir, name))
    return file_system.exists(location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files as they arrive, by default in micro-batches sized to the cluster."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def _null_row(spark: SparkSession, schema: StructType) -> DataFrame:
    nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1, numPartitions=1).select(nulls)


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that per-column counts are 0 for an empty table."""
    return df.union(_null_row(df.sparkSession, df.schema))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from unions and joins."""
    return _null_row(spark, schema).limit(0)
