"""Trial duration jobs: overall, by study type, by condition and by sponsor."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsift.functions.columns import is_non_empty
from trialsift.functions.dates import elapsed_months
from trialsift.functions.numbers import parse_plain_count
from trialsift.functions.text import distinct_items
from trialsift.operators.dates import mean_duration_by_policy, with_duration
from trialsift.operators.quantiles import QUARTILES, describe_distribution
from trialsift.operators.sketches import approx_quantiles
from trialsift.operators.survival import kaplan_meier
from trialsift.plans.inputs import cleaned_trials, dated_trials, raw_records
from trialsift.registry import COMPLETED, DATE_FIELDS, MIN_ROWS

# Roughly sqrt(max enrollment), which keeps both the band count and the values per band small.
ENROLLMENT_BAND_WIDTH = 2**15

# The registry export date. Completion dates after it are planned, not actual.
OBSERVED_UNTIL = date(2025, 1, 1)


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trial duration: count, mean, spread, range and non-interpolated quartiles."""
    trials = dated_trials(spark, data_dir)
    summary = describe_distribution(
        trials, "duration_months", QUARTILES, interpolate=False
    )
    return summary.withColumnsRenamed(
        {"min_value": "min_months", "max_value": "max_months"}
    )


def duration_quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, interpolated duration quartiles for results that must be reproducible."""
    summary = describe_distribution(
        dated_trials(spark, data_dir), "duration_months", QUARTILES
    )
    return summary.select("n", *QUARTILES)


def approx_duration_quartiles_by_sponsor(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute approximate duration quartiles using one compact sketch per sponsor."""
    sponsored_trials = dated_trials(spark, data_dir).filter(is_non_empty("sponsor"))
    return approx_quantiles(
        sponsored_trials, "duration_months", QUARTILES, by=["sponsor"]
    )


def duration_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median duration for each condition with at least eight trials."""
    exploded = dated_trials(spark, data_dir).select(
        "duration_months", F.explode(distinct_items("conditions")).alias("condition")
    )
    summary = describe_distribution(
        exploded, "duration_months", {"median_months": 0.5}, by=["condition"]
    )
    return summary.filter(F.col("n") >= MIN_ROWS).select(
        "condition",
        F.col("n").alias("n_trials"),
        F.col("mean").alias("mean_months"),
        "median_months",
    )


def study_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trial count, mean duration and median enrollment per frequent study type."""
    trials = with_duration(cleaned_trials(spark, data_dir), *DATE_FIELDS)
    trials = trials.filter(F.col("study_type").isNotNull())
    duration_stats = trials.groupBy("study_type").agg(
        F.count("*").alias("frequency"),
        F.count("duration_months").alias("n_dated"),
        F.avg("duration_months").alias("mean_months"),
    )
    enrollment_stats = describe_distribution(
        trials.withColumn("enrollment", parse_plain_count("enrollment")),
        "enrollment",
        {"median_enrollment": 0.5},
        by=["study_type"],
        band_width=ENROLLMENT_BAND_WIDTH,
    )
    frequent_types = duration_stats.filter(F.col("frequency") >= MIN_ROWS)
    return frequent_types.join(enrollment_stats, "study_type", "left").select(
        *frequent_types.columns,
        F.coalesce("n", F.lit(0)).alias("n_sized"),
        "median_enrollment"
    )


def mean_duration_by_date_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean duration with year-month dates dropped versus set to the first of the month."""
    return mean_duration_by_policy(raw_records(spark, data_dir), *DATE_FIELDS)


def time_to_completion_curve(
    spark: SparkSession, data_dir: str, observed_until: date = OBSERVED_UNTIL
) -> DataFrame:
    """Estimate the share of trials not yet completed, per frequent study type and month.

    Uses the Kaplan-Meier estimator. Trials that were discontinued or still running on
    ``observed_until`` are right-censored: at risk while observed, but never counted as completed.
    """
    start = F.col("start_date")
    end = F.col("completion_date")
    cutoff = F.lit(observed_until)
    observation_end = F.least(end, cutoff)
    trials = dated_trials(spark, data_dir).filter(F.col("study_type").isNotNull())
    month = F.ceil(elapsed_months(start, observation_end)).cast("int")
    observed = trials.filter(start <= observation_end).withColumn("month", month)
    is_completed = (F.col("study_status") == COMPLETED) & (end <= cutoff)
    curve = kaplan_meier(observed, "study_type", "month", is_completed, MIN_ROWS)
    return curve.withColumnsRenamed(
        {"n_events": "n_completed", "survival": "share_unfinished"}
    )
