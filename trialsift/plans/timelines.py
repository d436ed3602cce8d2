"""Jobs that compute yearly trends in the registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsift.analysis import completed_trials
from trialsift.functions.text import contains_any
from trialsift.operators import frequency, topics, trends
from trialsift.plans.inputs import cleaned_trials
from trialsift.registry import DATE_FIELDS, DIABETES_TERMS, TOP_K
from trialsift.sources.tables import read_table


def top_conditions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent conditions among the trials completed in each year."""
    completed = completed_trials(cleaned_trials(spark, data_dir))
    counts = frequency.item_counts(
        completed, "conditions", "condition", by=["completion_year"]
    )
    return frequency.most_frequent_per_group(
        counts, "condition", ["completion_year"], TOP_K
    )


def topic_completions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed trials per year (question 4) for every ``topic_terms`` topic in one pass."""
    matches = topics.match_topics(
        completed_trials(cleaned_trials(spark, data_dir)),
        "conditions",
        read_table(spark, data_dir, "topic_terms"),
        keep=["row_id", "completion_year"],
    )
    return matches.groupBy("topic", "completion_year").agg(
        F.count("*").alias("n_trials")
    )


def diabetes_completion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled yearly series of completed diabetes trials with share, change and peak."""
    completed = completed_trials(cleaned_trials(spark, data_dir))
    is_diabetes_trial = contains_any("conditions", DIABETES_TERMS)
    trend = trends.yearly_trend(completed, "completion_year", is_diabetes_trial)
    return trend.withColumnsRenamed(
        {"n_matches": "diabetes_trials", "n_rows": "completed_trials"}
    )


def running_trials_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trials that started, ended and were active in each calendar year."""
    return trends.count_active_by_year(cleaned_trials(spark, data_dir), *DATE_FIELDS)
