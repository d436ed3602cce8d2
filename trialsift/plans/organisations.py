"""Jobs that analyze trial sponsors, collaborators and funders.

To limit skew from large organisations, rows are first aggregated by a composite key that includes
the condition or sponsor. This spreads each organisation across tasks, and the final aggregation
receives only one partial row per organisation from each task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsift.functions.columns import is_non_empty
from trialsift.functions.text import split_list
from trialsift.operators import categories, frequency
from trialsift.operators.dates import with_duration
from trialsift.plans.inputs import cleaned_trials, raw_records
from trialsift.registry import COMPLETED, DATE_FIELDS, MIN_ROWS, TOP_K


def sponsor_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trial, completion and condition counts, mean duration and top condition by sponsor."""
    trials = with_duration(cleaned_trials(spark, data_dir), *DATE_FIELDS)
    exploded = trials.filter(is_non_empty("sponsor")).select(
        "sponsor",
        "study_status",
        "duration_months",
        F.posexplode(split_list(F.coalesce("conditions", F.lit("")))).alias(
            "place", "piece"
        ),
    )
    # Take trial-level metrics from each trial's first exploded row to avoid an extra scan and join.
    is_first = F.col("place") == 0
    per_condition = exploded.groupBy("sponsor", F.trim("piece").alias("condition")).agg(
        F.count("*").alias("frequency"),
        F.count_if(is_first).alias("trials"),
        F.count_if(is_first & (F.col("study_status") == COMPLETED)).alias("completed"),
        F.count(F.when(is_first, F.col("duration_months"))).alias("dated"),
        F.sum(F.when(is_first, F.col("duration_months"))).alias("months"),
    )
    has_condition = F.col("condition") != ""
    top_condition = F.min(
        F.when(has_condition, F.struct(-F.col("frequency"), "condition"))
    )
    return per_condition.groupBy("sponsor").agg(
        F.sum("trials").alias("n_trials"),
        F.sum("completed").alias("n_completed"),
        F.try_divide(F.sum("months"), F.sum("dated")).alias("mean_months"),
        F.count_if(has_condition).alias("n_conditions"),
        top_condition["condition"].alias("top_condition"),
    )


def top_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent collaborators with their distinct sponsor counts."""
    records = raw_records(spark, data_dir)
    per_sponsor = frequency.item_counts(
        records, "collaborators", "collaborator", by=["sponsor"]
    )
    totals = per_sponsor.groupBy("collaborator").agg(
        F.sum("frequency").alias("frequency"),
        F.count_if(is_non_empty("sponsor")).alias("n_sponsors"),
    )
    return frequency.most_frequent(totals, "collaborator", TOP_K)


def status_by_funder_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate trials by funder type and study status, excluding rare values."""
    records = raw_records(spark, data_dir)
    return categories.frequent_crosstab(
        records, "funder_type", "study_status", MIN_ROWS
    )
