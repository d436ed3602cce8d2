"""Restore CSV files from an archive table with one row per line.

File sizes can be heavily skewed, so each file is restored in parts that are written and read in
parallel::

    file_id=7/part=-1/   header only, so it can be validated without scanning records
    file_id=7/part=0/    records
    file_id=7/part=1/    more records

If each line is a record and the archive is clustered by file, each task writes its own partition
without a shuffle. Otherwise the lines are repartitioned into parts of consecutive lines, each a
standalone CSV file that starts with the source file's header.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialsift.functions.csv_lines import (
    MAX_FIELDS,
    ends_in_quotes,
    continuation_field_bound,
    is_blank_line,
)
from trialsift.functions.text import count_list_elements
from trialsift.operators.ordering import with_range_blocks
from trialsift.operators.record_bounds import (
    align_blocks_to_records,
    estimate_max_fields,
)
from trialsift.sources.csv_files import (
    MAX_UNSPLIT_FILE_BYTES,
    LINE_SCHEMA,
    LINES_PER_FILE,
    CsvExport,
)
from trialsift.sources.tables import empty_table
from trialsift.sources.workspace import hadoop_path, materialize, scratch_folder

_HEADER_PART = -1
_MIN_LINES_PER_PART = 10_000

# Below this size, a line's byte length is an adequate bound on its field count.
_SHORT_LINE_THRESHOLD = 10_000

# Above this mean gap between line numbers, split by rank, as fixed ranges would be nearly empty.
_MAX_MEAN_GAP = 4

# Writing without a shuffle requires broadcasting one line number per file.
_MAX_FILES = 1_000_000


@dataclass(frozen=True, kw_only=True)
class RestoredExport(CsvExport):
    """An export written by ``restore_export``; ``file_id`` is the file's ID in the archive."""

    folder_columns: StructType
    parts_have_headers: bool

    def _load_parts(self, reader: DataFrameReader, schema: StructType) -> DataFrame:
        schema = StructType([*schema, *self.folder_columns])
        file_system, partition_glob = hadoop_path(self.spark, f"{self.path}/file_id=*")
        if not file_system.globStatus(partition_glob):
            return empty_table(self.spark, schema)
        return reader.schema(schema).option("lineSep", "\n").load(self.path)

    def _load(self, reader: DataFrameReader, schema: StructType) -> DataFrame:
        parts = self._load_parts(
            reader.option("header", self.parts_have_headers), schema
        )
        return parts.filter(F.col("part") != _HEADER_PART)

    def records(self, streaming: bool = False) -> DataFrame:
        """Read records without a pre-scan, as part sizes and the maximum field count are known."""
        return self._parsed(streaming)

    def leading_lines(self) -> DataFrame:
        """Return each file's header line."""
        lines = self._load_parts(self.spark.read.format("text"), LINE_SCHEMA)
        headers = lines.filter(F.col("part") == _HEADER_PART)
        return headers.select("file_id", F.lit(1).alias("line_no"), "line_text")


class _ArchiveStats(NamedTuple):
    """Archive size statistics. ``stretches`` counts distinct (file, Spark partition) pairs.

    ``most_fields`` is an upper bound on fields per record, and is loose for multiline records.
    """

    files: int
    lines: int
    stretches: int
    spanned_numbers: float
    files_with_inner_bom: int
    most_fields: int


def restore_export(
    lines: DataFrame,
    path: str | None = None,
    multiline: bool = False,
    lines_per_part: int | None = None,
    separator: str = ",",
) -> RestoredExport:
    """Write lines as CSV files to a new folder, by default a scratch folder deleted on exit.

    With ``multiline``, no part ends inside a quoted field. ``lines_per_part`` forces a repartition
    into parts of that size, regardless of the input layout. By default, repartitioned parts are
    about one storage block, or smaller if that gives each core several parts.
    """
    spark = lines.sparkSession
    path = path or scratch_folder(spark)
    header_positions, stats = _compute_archive_stats(lines, multiline, separator)
    may_overflow = multiline and stats.most_fields > MAX_FIELDS
    max_fields = (
        estimate_max_fields(lines, separator) if may_overflow else stats.most_fields
    )
    cores = spark.sparkContext.defaultParallelism
    part_size = lines_per_part or min(
        max(stats.lines // (4 * cores), _MIN_LINES_PER_PART), LINES_PER_FILE
    )
    needs_repartition = (
        multiline
        or lines_per_part is not None
        or not _can_skip_repartition(stats, part_size)
    )
    if needs_repartition:
        parts = _repartition_into_parts(lines, stats, part_size, multiline, separator)
    else:
        parts = _assign_parts_in_place(lines, header_positions)
    if not multiline:
        parts = _pad_control_only_lines(parts, separator)
    sorted_df = parts.sortWithinPartitions("file_id", "part", "line_no").drop("line_no")
    sorted_df.write.partitionBy("file_id", "part").text(path)
    return RestoredExport(
        spark,
        path,
        multiline,
        separator=separator,
        max_fields=max(max_fields, MAX_FIELDS),
        folder_columns=parts.select("file_id", "part").schema,
        parts_have_headers=needs_repartition,
    )


def split_if_large(
    export: CsvExport, largest_file: int = MAX_UNSPLIT_FILE_BYTES
) -> CsvExport:
    """Return the export, copied into parts if it has a large file that Spark cannot split."""
    if not export.multiline or export.largest_file_bytes() <= largest_file:
        return export
    split_export = restore_export(
        export.lines(), multiline=True, separator=export.separator
    )
    return replace(split_export, by_name=export.by_name)


def _compute_archive_stats(
    lines: DataFrame, multiline: bool, separator: str
) -> tuple[DataFrame, _ArchiveStats]:
    """Compute each file's ``header_no`` and the archive-wide statistics in a single pass."""
    line_bytes = F.octet_length("line_text")
    field_bound = F.when(line_bytes < _SHORT_LINE_THRESHOLD, line_bytes + 1).otherwise(
        count_list_elements("line_text", separator)
    )
    continuation_bound = (
        continuation_field_bound("line_text", separator) if multiline else F.lit(0)
    )
    has_bom = F.col("line_text").startswith("\ufeff")
    partition_stats = lines.groupBy("file_id", F.spark_partition_id()).agg(
        F.min(F.when(~is_blank_line("line_text"), F.col("line_no"))).alias("header_no"),
        F.count("*").alias("lines"),
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
        F.max(F.when(has_bom, F.col("line_no"))).alias("last_bom"),
        F.max(field_bound * (2 if multiline else 1)).alias("at_ends"),
        F.coalesce(F.sum(continuation_bound), F.lit(0)).alias("passing"),
    )
    file_stats = materialize(
        partition_stats.groupBy("file_id").agg(
            F.min("header_no").alias("header_no"),
            F.sum("lines").alias("lines"),
            F.count("*").alias("stretches"),
            (F.max("last").cast("double") - F.min("first") + 1).alias("span"),
            (F.max("last_bom") > F.min("header_no")).cast("int").alias("inner_bom"),
            (F.max("at_ends") + F.sum("passing")).alias("fields"),
        )
    )
    sums = map(F.sum, ["lines", "stretches", "span", "inner_bom"])
    totals = file_stats.agg(F.count("*"), *sums, F.max("fields")).first()
    return file_stats.select("file_id", "header_no"), _ArchiveStats(
        *[total or 0 for total in totals]
    )


def _can_skip_repartition(stats: _ArchiveStats, part_size: int) -> bool:
    """Return whether each (file, Spark partition) pair can be written as its own file.

    This must not produce far more files than repartitioning would. Also, no record may start with
    a byte order mark: any record could end up first in a file, where the reader would strip it.
    """
    within_file_limit = stats.stretches <= 4 * (stats.files + stats.lines // part_size)
    return (
        within_file_limit
        and stats.files <= _MAX_FILES
        and not stats.files_with_inner_bom
    )


def _pad_control_only_lines(parts: DataFrame, separator: str) -> DataFrame:
    """Append a separator to lines of only control characters (e.g. tabs) so Spark won't skip them."""
    line = F.col("line_text")
    is_control_only = (line < "!") & line.rlike(r"\A *+[\x00-\x20]++\z")
    needs_padding = is_control_only & (F.col("part") != _HEADER_PART)
    padded_line = F.when(needs_padding, F.concat(line, F.lit(separator))).otherwise(
        line
    )
    return parts.withColumn("line_text", padded_line)


def _assign_parts_in_place(lines: DataFrame, header_positions: DataFrame) -> DataFrame:
    """Assign headers to the header part and all other lines to part 0, without a shuffle."""
    part = (
        F.when(F.col("line_no") == F.col("header_no"), _HEADER_PART)
        .otherwise(0)
        .alias("part")
    )
    return lines.join(F.broadcast(header_positions), "file_id").select(
        "file_id", part, "line_no", "line_text"
    )


def _repartition_into_parts(
    lines: DataFrame,
    stats: _ArchiveStats,
    part_size: int,
    multiline: bool,
    separator: str,
) -> DataFrame:
    """Repartition into parts of about ``part_size`` consecutive lines plus a header.

    Each part is contained in a single Spark partition.
    """
    n_blocks = 1 + stats.lines // part_size
    if stats.spanned_numbers <= _MAX_MEAN_GAP * stats.lines:
        blocks = lines.withColumn("block", F.expr(f"line_no div {part_size:d}"))
    else:
        blocks = with_range_blocks(lines, ["file_id", "line_no"], n_blocks)
    if multiline:
        blocks = align_blocks_to_records(blocks, separator)
    parts = blocks.select(
        "file_id", F.abs("block").alias("part"), "line_no", "line_text"
    )
    headers = _replicate_headers(parts, multiline, separator)

    # Distribute each file's parts round-robin; hash partitioning would spread them unevenly.
    n_partitions = max(n_blocks, lines.sparkSession.sparkContext.defaultParallelism)
    partition_id = F.pmod(
        F.hash("file_id") + F.col("part") % n_partitions, F.lit(n_partitions)
    ).cast("int")
    return parts.unionByName(headers).repartitionById(n_partitions, partition_id)


def _replicate_headers(parts: DataFrame, multiline: bool, separator: str) -> DataFrame:
    """Return a header row for the header part and for each part that lacks one.

    ``line_no`` is null so that these rows sort first.
    """
    first_lines = (
        parts.filter(~is_blank_line("line_text"))
        .groupBy("file_id", "part")
        .agg(F.min(F.struct("line_no", "line_text")).alias("opening"))
        .withColumn("header", F.min("opening").over(Window.partitionBy("file_id")))
    )
    text = F.col("header.line_text")
    if multiline:
        text = F.concat(
            text, F.when(ends_in_quotes(text, separator), '"').otherwise("")
        )
    has_header = F.col("opening") == F.col("header")
    return first_lines.select(
        "file_id",
        F.when(has_header, _HEADER_PART).otherwise(F.col("part")).alias("part"),
        F.lit(None).cast("bigint").alias("line_no"),
        text.alias("line_text"),
    )
