"""Repair trial records corrupted by incorrect CSV parsing.

A quoted title can be split in two ways. A split at a comma spreads the title over the next
columns and shifts all later fields right. A split at a line break produces a stub row with only
the NCT number and title, and a continuation row whose fields are shifted one column left.

The shift is inferred from the columns in which registry codes appear. Values shifted past the
last column are unrecoverable and become null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialsift.functions.columns import all_of, with_pushdown_barrier, is_non_empty
from trialsift.operators.codes import CodeList
from trialsift.operators.ordering import with_next
from trialsift.registry import CATEGORY_FIELDS, FIELDS

DAMAGE_KINDS = ("shifted_right", "shifted_left", "rejoined", "unjoined_stub")

# A single misplaced code is just a bad value, so two signals are required to infer a shift.
MIN_SHIFT_SCORE = 2

_TITLE_INDEX = FIELDS.index("study_title")
_FIELDS_AFTER_TITLE = FIELDS[_TITLE_INDEX + 1 :]

# All possible column offsets for the fields after the title; 0 means the row is aligned.
CANDIDATE_SHIFTS = range(-1, len(_FIELDS_AFTER_TITLE) + 1)


def repair_records(
    records: DataFrame, codes: DataFrame, lineage: DataFrame | None = None
) -> DataFrame:
    """Return all records, repairing the malformed ones.

    ``repair`` is ``shifted_right``, ``shifted_left``, ``rejoined``, ``unjoined_stub`` (a stub with
    no matching continuation row) or ``none``. A rejoined record keeps the stub's ``row_id`` and
    stores the continuation row's ID in ``second_row_id``.

    A stub and a continuation row are merged if they were consecutive in a source file. ``lineage``
    maps each ``row_id`` to its ``source_file_id`` and ``line_no``. Without it, consecutive IDs are
    assumed to be consecutive rows.

    Rows with a valid status are passed through, so only the few remaining rows are shuffled.
    """
    code_list = CodeList(codes)
    records = records.select("row_id", *FIELDS)
    has_valid_status = code_list.allows("study_status", "study_status")
    candidates = _with_best_shift(records.filter(~has_valid_status), code_list)
    valid_records = records.filter(has_valid_status).withColumn("repair", F.lit("none"))
    repaired = _merge_split_records(
        _with_previous_id(_realign_fields(candidates), lineage)
    )
    return valid_records.unionByName(repaired, allowMissingColumns=True)


def _with_previous_id(df: DataFrame, lineage: DataFrame | None) -> DataFrame:
    """Add ``previous_id``, the ID of the preceding source row, where known."""
    if lineage is None:
        return df.withColumn("previous_id", F.try_subtract("row_id", F.lit(1)))
    row_pairs = with_next(lineage, "source_file_id", ["line_no"], also=["row_id"])
    previous_ids = row_pairs.selectExpr(
        "next.row_id AS row_id", "row_id AS previous_id"
    )
    return df.join(previous_ids, "row_id", "left")


def _with_best_shift(df: DataFrame, code_list: CodeList) -> DataFrame:
    """Add the field array ``values`` and the top-scoring ``shift`` (nearest zero on ties)."""
    # For each categorical field, flag the candidate columns that contain one of its valid codes.
    code_flags = {
        f"is_{field}": F.array(
            *[
                code_list.allows(field, name)
                for name in FIELDS[index + CANDIDATE_SHIFTS[0] :]
            ]
        )
        for index, field in enumerate(FIELDS)
        if field in CATEGORY_FIELDS
    }
    scored_shifts = F.transform(
        F.lit(list(CANDIDATE_SHIFTS)),
        lambda offset: F.array(_score_shift(offset), -F.abs(offset), offset),
    )
    shift = F.greatest(F.array_max(scored_shifts), F.lit([MIN_SHIFT_SCORE - 1, 0, 0]))[
        2
    ]
    flagged = with_pushdown_barrier(
        df.withColumns({"values": F.array(*FIELDS), **code_flags}), list(code_flags)
    )
    return flagged.withColumn("shift", shift)


def _score_shift(shift: Column) -> Column:
    """Score a candidate shift by counting the signals that support it.

    Each categorical field with a valid code at the shifted position is one signal, as is a closing
    quote on the last title fragment. If all categorical fields were shifted out of the row, an
    unclosed quote on the first fragment counts as a signal instead.
    """
    all_categories_lost = FIELDS.index("study_status") + shift >= len(FIELDS)
    signals = [
        *[
            F.get(f"is_{field}", shift - CANDIDATE_SHIFTS[0])
            for field in CATEGORY_FIELDS
        ],
        (shift != 0) & F.get("values", _TITLE_INDEX + shift).endswith('"'),
        all_categories_lost & F.col("study_title").rlike(r'\A"(?:[^"]++|"")*+\z'),
    ]
    score = sum(F.when(signal, 1).otherwise(0) for signal in signals)
    # A left-shifted row must have an empty last column.
    return F.when((shift < 0) & is_non_empty(FIELDS[-1]), 0).otherwise(score)


def _realign_fields(df: DataFrame) -> DataFrame:
    """Realign each row's fields by its ``shift`` and reassemble the title fragments."""
    shift, values = F.col("shift"), F.col("values")
    title = F.when(shift < 0, F.col("nct_number")).otherwise(
        F.array_join(F.slice(values, _TITLE_INDEX + 1, shift + 1), ",", "")
    )
    unquoted = F.replace(
        F.regexp_replace(title, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return df.select(
        "row_id",
        "shift",
        F.when(shift >= 0, F.col("nct_number")).alias("nct_number"),
        F.when(shift == 0, F.col("study_title"))
        .otherwise(unquoted)
        .alias("study_title"),
        *[
            F.get(values, FIELDS.index(name) + shift).alias(name)
            for name in _FIELDS_AFTER_TITLE
        ],
    )


def _merge_split_records(df: DataFrame) -> DataFrame:
    """Merge each realigned continuation row with the preceding stub and label the repair type."""
    is_continuation = F.col("shift") < 0
    is_stub = (
        (F.col("shift") == 0)
        & (is_non_empty("nct_number") | is_non_empty("study_title"))
        & all_of(~is_non_empty(name) for name in _FIELDS_AFTER_TITLE)
    )
    pair_window = Window.partitionBy(
        F.coalesce(F.when(is_continuation, F.col("previous_id")), "row_id")
    )
    stub = F.when(is_stub, F.struct("row_id", "nct_number", "study_title"))
    paired = df.withColumn(
        "stub",
        F.when(F.max(is_continuation).over(pair_window), F.max(stub).over(pair_window)),
    )
    is_paired = F.col("stub").isNotNull()
    full_title = F.concat_ws("\n", "stub.study_title", "study_title")
    repair_type = (
        F.when(is_paired, "rejoined")
        .when(is_continuation, "shifted_left")
        .when(F.col("shift") > 0, "shifted_right")
        .when(is_stub, "unjoined_stub")
        .otherwise("none")
    )
    return paired.filter(~is_paired | is_continuation).select(
        F.coalesce("stub.row_id", "row_id").alias("row_id"),
        F.coalesce("stub.nct_number", "nct_number").alias("nct_number"),
        F.when(is_paired, full_title)
        .otherwise(F.col("study_title"))
        .alias("study_title"),
        *_FIELDS_AFTER_TITLE,
        repair_type.alias("repair"),
        F.when(is_paired, F.col("row_id")).alias("second_row_id"),
    )
