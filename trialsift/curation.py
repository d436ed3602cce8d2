"""The full cleaning pipeline, for analyses that need more than the raw records.

The standard questions count every row and parse only full dates. A curated table is instead
deduplicated to one record per trial, with every recoverable value restored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.analysis import Analysis, clean
from trialsift.functions.columns import any_of, with_pushdown_barrier, is_non_empty
from trialsift.functions.dates import LENIENT, elapsed_months
from trialsift.functions.numbers import parse_estimated_count, parse_exact_count
from trialsift.operators.categories import standardize_codes
from trialsift.operators.versions import most_complete_per_key
from trialsift.registry import (
    CATEGORY_FIELDS,
    DATE_FIELDS,
    FIELDS,
    LONGEST_TRIAL_MONTHS,
    PLAUSIBLE_YEARS,
    TRIAL_NUMBER_PATTERN,
)
from trialsift.repair import repair_records
from trialsift.sources.workspace import materialize


def date_problem() -> Column:
    """Return the first date validation error for a cleaned record, or null if there is none."""
    year_out_of_range = any_of(
        ~F.year(name).between(*PLAUSIBLE_YEARS) for name in DATE_FIELDS
    )
    return (
        F.when(year_out_of_range, "year_out_of_range")
        .when(F.col("completion_date") < F.col("start_date"), "ends_before_start")
        .when(elapsed_months(*DATE_FIELDS) > LONGEST_TRIAL_MONTHS, "too_long")
    )


def with_participants(records: DataFrame) -> DataFrame:
    """Parse ``enrollment`` into a ``participants`` count and an ``enrollment_reading`` status.

    The parse status is ``exact``, ``estimate``, ``missing`` or ``unreadable``.
    """
    exact_count = F.col("_exact")
    participants = F.col("participants")
    parse_status = (
        F.when(exact_count.isNotNull(), "exact")
        .when(participants.isNotNull(), "estimate")
        .when(is_non_empty(F.trim("enrollment")), "unreadable")
        .otherwise("missing")
    )
    return (
        records.withColumn("_exact", parse_exact_count("enrollment"))
        .withColumn(
            "participants", F.coalesce(exact_count, parse_estimated_count("enrollment"))
        )
        .withColumn("enrollment_reading", parse_status)
        .drop("_exact")
    )


def one_record_per_trial(records: DataFrame) -> DataFrame:
    """Deduplicate by ``nct_number``, keeping the most complete record for each trial.

    Records without a valid NCT number are all retained.
    """
    has_valid_key = F.col("nct_number").rlike(TRIAL_NUMBER_PATTERN)
    return most_complete_per_key(records, "nct_number", has_valid_key, FIELDS, "row_id")


def recover(
    records: DataFrame, codes: DataFrame, sources: DataFrame | None = None
) -> DataFrame:
    """Repair malformed records with ``repair_records``, then standardize codes and parse dates.

    If ``date_problem`` is set, both dates are set to null because either could be wrong.
    """
    # Whole-stage codegen would otherwise fuse these steps into a method too large to JIT-compile.
    repaired_df = with_pushdown_barrier(repair_records(records, codes, sources))
    standardized_df = with_pushdown_barrier(
        standardize_codes(repaired_df, CATEGORY_FIELDS, codes)
    )
    validated_df = with_pushdown_barrier(clean(standardized_df, LENIENT)).withColumn(
        "date_problem", date_problem()
    )
    is_valid = F.col("date_problem").isNull()
    return validated_df.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in DATE_FIELDS}
    )


def curate(
    records: DataFrame, codes: DataFrame, sources: DataFrame | None = None
) -> DataFrame:
    """Run ``recover``, keep the most complete record per trial and add its participant count."""
    return with_participants(
        one_record_per_trial(materialize(recover(records, codes, sources)))
    )


def compare_summaries(records: DataFrame, curated: DataFrame) -> DataFrame:
    """Join the ``Analysis.summary`` results for the raw and curated records side by side."""
    join_keys = ["section", "label"]
    raw_summary = (
        Analysis(clean(records)).summary().toDF(*join_keys, "n_loaded", "months_loaded")
    )
    curated_summary = (
        Analysis(curated).summary().toDF(*join_keys, "n_curated", "months_curated")
    )
    return raw_summary.join(curated_summary, join_keys, "full").orderBy(join_keys)
