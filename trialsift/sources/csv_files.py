"""Read a registry's CSV export, and write CSV files that round-trip safely."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from trialsift.functions.columns import col
from trialsift.functions.csv_lines import (
    MAX_FIELDS,
    is_blank_line,
    most_frequent_separator,
)
from trialsift.operators.lines import file_headers, parse_line_fields
from trialsift.operators.profile import with_inferred_types
from trialsift.operators.record_bounds import estimate_max_fields
from trialsift.operators.skew import LookupTable
from trialsift.registry import FIELDS, HEADER_NAMES, RECORD_SCHEMA
from trialsift.session import session_settings
from trialsift.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from trialsift.sources.workspace import materialize

Reader = DataFrameReader | DataStreamReader

# By default, the reader treats a NUL character before a quote as an escape.
MULTILINE_OPTIONS = {"multiLine": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

# By default, Spark trims values on write and auto-detects line endings on read.
_LOSSLESS_OPTIONS = {
    **MULTILINE_OPTIONS,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Lines never contain a newline, so these options let the reader skip headers without splitting lines.
_WHOLE_LINE_OPTIONS = {"sep": "\n", "quote": "\n"}

# Multiline files are not splittable, so limit each file to about one storage block.
LINES_PER_FILE = 500_000

# Up to this size, reading a multiline file in a single task is faster than splitting it first.
MAX_UNSPLIT_FILE_BYTES = 2**30

LINE_SCHEMA = StructType([StructField("line_text", StringType())])
_RAW_RECORD_COLUMN = "_raw_record"

_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "256g",
    "spark.sql.files.openCostInBytes": "256g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of UTF-8 CSV files, each with a header, for ``read_csv`` to load."""
    df.write.options(**_LOSSLESS_OPTIONS, maxRecordsPerFile=LINES_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of ``write_csv``. Empty strings become null; other values are preserved.

    Without a schema, column names come from the header and types are inferred from all values.
    """
    df = spark.read.options(**_LOSSLESS_OPTIONS).csv(path, schema)
    return df if schema else with_inferred_types(df)


@dataclass(frozen=True)
class CsvExport:
    """A CSV file, folder or glob pattern of trial records; ``file_id`` is the source file's path.

    By default each line is a record, which lets Spark split large files. ``multiline`` adds support
    for doubled quotes and quoted line breaks. Each file is then read by a single task, so an export
    with a file larger than ``largest_file`` bytes is first copied into smaller parts.

    Fields are mapped by position. Set ``by_name`` if all files share a header with extra or
    reordered columns. Use ``exports.load_by_header`` if headers differ between files.
    """

    spark: SparkSession
    path: str
    multiline: bool = False
    by_name: bool = False
    separator: str = ","
    max_fields: int = MAX_FIELDS
    largest_file: int = MAX_UNSPLIT_FILE_BYTES

    @cached_property
    def _schema(self) -> StructType:
        if not self.by_name:
            return RECORD_SCHEMA
        header_to_field = {header: field for field, header in HEADER_NAMES.items()}
        return self.table().withColumnsRenamed(header_to_field).schema

    @property
    def _expected_header(self) -> str:
        return self.separator.join(
            HEADER_NAMES.get(name, name) for name in self._schema.names
        )

    def _reader(self, streaming: bool = False) -> Reader:
        dialect = MULTILINE_OPTIONS if self.multiline else {}
        source = self.spark.readStream if streaming else self.spark.read
        reader = source.format("csv").options(
            header=True, mode="PERMISSIVE", **UNLIMITED_FILE_AGE_OPTIONS
        )
        return reader.options(sep=self.separator, maxColumns=self.max_fields, **dialect)

    def _load(self, reader: Reader, schema: StructType) -> DataFrame:
        df = reader.schema(schema).option("recursiveFileLookup", True).load(self.path)
        return df.withColumn("file_id", F.col("_metadata.file_path"))

    def _split_lines(self) -> DataFrame:
        """Read all lines with the byte offset of their input ``split`` and their ``order`` in it."""
        return self._load(self.spark.read.format("text"), LINE_SCHEMA).select(
            "file_id",
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("order"),
            "line_text",
        )

    def largest_file_bytes(self) -> int:
        """Return the size of the largest file, using only file metadata."""
        files = self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        return files.agg(F.max("length")).first()[0] or 0

    def leading_lines(self) -> DataFrame:
        """Read each file through its second non-blank line; ``line_no`` is only a sort key.

        Each task stops reading at that line, so the cost does not grow with file size.
        """

        def take_leading_lines(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            remaining = 2
            for batch in batches:
                texts = batch["line_text"].to_pylist()
                non_blank_indices = [
                    index for index, text in enumerate(texts) if text.strip(" ")
                ]
                if len(non_blank_indices) >= remaining:
                    yield batch.slice(0, non_blank_indices[remaining - 1] + 1)
                    return
                remaining -= len(non_blank_indices)
                yield batch

        lines = self._split_lines().withColumn(
            "line_text", F.make_valid_utf8("line_text")
        )
        leading_df = lines.mapInArrow(take_leading_lines, lines.schema).filter(
            F.col("split") == 0
        )
        with session_settings(self.spark, _ONE_TASK_PER_FILE):
            materialized_df = materialize(leading_df.repartition("file_id"))
        return materialized_df.select(
            "file_id", F.col("order").alias("line_no"), "line_text"
        )

    def lines(self) -> DataFrame:
        """Read all lines as plain text, with a 1-based ``line_no`` within each file."""
        lines = materialize(self._split_lines())
        split_stats = lines.groupBy("file_id", "split").agg(
            F.count("*").alias("n"), F.max("order").alias("last")
        )
        running_count = F.sum("n").over(Window.partitionBy("file_id").orderBy("split"))
        offsets = split_stats.select(
            "file_id", "split", (running_count - F.col("last")).alias("shift")
        )
        joined_df = LookupTable(materialize(offsets), ["file_id", "split"]).join(
            lines, "inner", ["order"]
        )
        line_no = (F.col("order") + F.col("shift")).alias("line_no")
        return joined_df.select("file_id", line_no, "line_text")

    def headers(self) -> DataFrame:
        """Return each file's ``header``, detected ``separator`` and ``is_expected`` flag."""
        return file_headers(self.leading_lines()).select(
            "file_id",
            "header",
            most_frequent_separator("header").alias("separator"),
            (F.col("header") == self._expected_header).alias("is_expected"),
        )

    def column_names(self) -> list[str | None]:
        """Return the twelve fields' names in the most common header, or ``None`` where missing."""
        ranked = (
            self.headers().groupBy("header").count().orderBy(F.desc("count"), "header")
        )
        lines = ranked.select(F.col("header").alias("line_text"))
        top_header = lines.select(
            parse_line_fields(self._schema, self.separator)
        ).first()
        return [top_header[0][field] if top_header else None for field in FIELDS]

    def record_lines(self, streaming: bool = False) -> DataFrame:
        """Return ``file_id`` and ``line_text`` for all lines except headers and blank lines."""
        # Spark logs a warning for each file if the column name does not match the header.
        schema = StructType([StructField(self._expected_header, StringType())])
        reader = self._reader(streaming).options(**_WHOLE_LINE_OPTIONS, multiLine=False)
        return self._load(reader, schema).select(
            "file_id", col(schema.names[0]).alias("line_text")
        )

    def records(self, streaming: bool = False) -> DataFrame:
        """Return ``file_id`` and the fields as strings; ``streaming`` reads files as they arrive.

        Malformed records are kept: missing fields are null and extra fields are dropped. Only
        multiline streams need a large enough ``max_fields``, as their files cannot be pre-scanned.
        """
        if not self.multiline:
            fields = F.inline(F.array(parse_line_fields(self._schema, self.separator)))
            return self.record_lines(streaming).select("file_id", fields)
        return self._parsed(streaming) if streaming else self._measured._parsed()

    @cached_property
    def _measured(self) -> "CsvExport":
        """This multiline export, with large files split and ``max_fields`` covering every record."""
        # Avoid a circular import: RestoredExport subclasses this class.
        from trialsift.sources.line_archive import split_if_large

        if (split_export := split_if_large(self, self.largest_file)) is not self:
            return split_export
        splits = self._split_lines().selectExpr(
            "struct(file_id, split) AS file_id", "order AS line_no", "line_text"
        )
        return replace(
            self,
            max_fields=max(
                estimate_max_fields(splits, self.separator), self.max_fields
            ),
        )

    def _parsed(self, streaming: bool = False) -> DataFrame:
        """Parse records with Spark's CSV reader, which fails if a record exceeds ``max_fields``."""
        # Spark logs a warning for each file if the column names do not match the header.
        header_to_field = {
            HEADER_NAMES.get(name, name): name for name in self._schema.names
        }
        schema = StructType(
            [StructField(header, StringType()) for header in header_to_field]
        )
        columns = [
            "file_id",
            *[col(header).alias(name) for header, name in header_to_field.items()],
        ]
        if not self.multiline:
            return self._load(self._reader(streaming), schema).select(columns)
        # In multiline mode Spark parses a line of spaces as a record. Only the raw text
        # distinguishes it from a real record whose first field is all spaces.
        reader = self._reader(streaming).options(
            columnNameOfCorruptRecord=_RAW_RECORD_COLUMN
        )
        raw = F.col(_RAW_RECORD_COLUMN)
        first_field = col(schema.names[0])
        is_record = raw.isNull() | raw.rlike(r"[^ \r\n]") | ~is_blank_line(first_field)
        df = self._load(reader, schema.add(_RAW_RECORD_COLUMN, StringType()))
        return df.filter(is_record).select(columns)

    def table(self, infer_types: bool = False) -> DataFrame:
        """Read all columns in the header, as strings or with types inferred from all values."""
        raw_df = self._reader().load(self.path, recursiveFileLookup=True)
        return with_inferred_types(raw_df) if infer_types else raw_df
