"""Split CSV files on record boundaries when quoted fields may span multiple lines.

Whether a line starts a record depends on all preceding lines, but a sequential scan would put an
entire file in one task. Instead, each block of lines is reduced to a transition of the "inside
quotes" state, and only those transitions are composed in order. Input rows have ``file_id``,
``line_no``, ``line_text`` and a ``block`` number that increases with ``line_no``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialsift.functions.csv_lines import (
    ends_in_quotes,
    continuation_field_bound,
    is_blank_line,
)
from trialsift.functions.text import count_list_elements
from trialsift.operators.skew import LookupTable
from trialsift.sources.workspace import materialize

_LINES_PER_RANGE = 1024


def align_blocks_to_records(lines_df: DataFrame, separator: str) -> DataFrame:
    """Reassign continuation lines to the block where their record starts.

    Blank lines before the header are not part of any record and are dropped.
    """
    moves_df = materialize(
        _plan_block_moves(_compute_quote_transitions(lines_df, separator))
    )
    joined_df = LookupTable(moves_df, ["file_id", "block"]).join(
        lines_df, "left", spread_by=["line_no"]
    )
    is_moved = F.col("line_no") <= F.col("move_until")
    block = F.when(is_moved, F.col("move_to")).otherwise(F.col("block"))
    return joined_df.withColumn("block", block).filter(F.col("block").isNotNull())


def estimate_max_fields(lines_df: DataFrame, separator: str) -> int:
    """Return an upper bound on the field count of any record, including multiline records.

    Lines are aggregated in short ranges. A record partially overlaps at most two ranges, and any
    range between those must contain no line that could terminate it.
    """
    ranges_df = (
        lines_df.withColumn("passing", continuation_field_bound("line_text", separator))
        .groupBy("file_id", F.expr(f"line_no div {_LINES_PER_RANGE}"))
        .agg(
            F.max(count_list_elements("line_text", separator)).alias("widest_line"),
            F.coalesce(F.sum("passing"), F.lit(0)).alias("passing"),
            (F.count("passing") == F.count("*")).alias("is_open"),
        )
    )
    open_range_fields = F.sum(F.when(F.col("is_open"), F.col("passing")).otherwise(0))
    return (
        ranges_df.agg(
            2 * F.max(F.col("widest_line") + F.col("passing")) + open_range_fields
        ).first()[0]
        or 0
    )


def _compute_quote_transitions(lines_df: DataFrame, separator: str) -> DataFrame:
    """Compute each block's quote state transition without sorting its lines.

    A line preserves the state, toggles it, or resets it to a fixed value. The same holds for a
    block: it resets the state to "outside" if any line resets it (``settles``), then toggles it
    0 or 1 times (``flips``).
    """
    line_no, from_outside, from_inside = map(
        F.col, ["line_no", "from_outside", "from_inside"]
    )
    reset_line_no = F.when(from_outside == from_inside, line_no)
    blocks_df = (
        lines_df.withColumn("from_outside", ends_in_quotes("line_text", separator))
        .withColumn(
            "from_inside", ends_in_quotes("line_text", separator, starts_in_quotes=True)
        )
        .groupBy("file_id", "block")
        .agg(
            F.min(line_no).alias("first_line"),
            F.max(line_no).alias("last_line"),
            F.min(F.when(~is_blank_line("line_text"), line_no)).alias("first_filled"),
            F.min(F.when(~from_inside, line_no)).alias("first_closing"),
            F.max(reset_line_no).alias("last_settling"),
            F.max_by(from_outside.cast("int"), reset_line_no).alias("settled_state"),
            F.collect_list(F.when(from_outside & ~from_inside, line_no)).alias(
                "flipping"
            ),
        )
    )
    has_reset = F.col("last_settling").isNotNull()
    toggles_after_reset = F.filter(
        "flipping", lambda n: ~has_reset | (n > F.col("last_settling"))
    )
    toggle_parity = (
        F.coalesce("settled_state", F.lit(0)) + F.size(toggles_after_reset)
    ) % 2
    return blocks_df.withColumns({"settles": has_reset, "flips": toggle_parity})


def _plan_block_moves(transitions_df: DataFrame) -> DataFrame:
    """Compose the transitions and return blocks with lines to move or drop up to ``move_until``."""
    file_window = Window.partitionBy("file_id").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    def last_preceding_value(condition: Column, value_col: str) -> Column:
        return F.last(F.when(condition, F.col(value_col)), ignorenulls=True).over(
            preceding_window
        )

    toggle_counts_df = transitions_df.withColumn(
        "flips_before", F.sum("flips").over(file_window) - F.col("flips")
    )
    toggles_before_reset = F.coalesce(
        last_preceding_value(F.col("settles"), "flips_before"), F.lit(0)
    )
    blocks_df = toggle_counts_df.withColumn(
        "starts_inside", (F.col("flips_before") - toggles_before_reset) % 2 == 1
    )

    starts_in_quotes = F.col("starts_inside")
    has_record_boundary = ~starts_in_quotes | F.col("first_closing").isNotNull()
    is_header_block = F.max("first_filled").over(preceding_window).isNull()
    move_until = F.when(
        starts_in_quotes, F.coalesce("first_closing", "last_line")
    ).when(
        is_header_block & (F.col("first_filled") > F.col("first_line")),
        F.col("first_filled") - 1,
    )
    moves_df = blocks_df.select(
        "file_id",
        "block",
        move_until.alias("move_until"),
        F.when(
            starts_in_quotes, last_preceding_value(has_record_boundary, "block")
        ).alias("move_to"),
    )
    return moves_df.filter(F.col("move_until").isNotNull())
