"""Jobs for the four standard analysis questions, their detail rows and their variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsift.analysis import Analysis, answers_from_views, clean
from trialsift.functions.text import contains_any
from trialsift.operators import frequency
from trialsift.plans.inputs import cleaned_trials, dated_trials, raw_records
from trialsift.registry import DIABETES_TERMS
from trialsift.reporting import register_view, report
from trialsift.sources.tables import read_table
from trialsift.sources.workspace import materialize
from trialsift.trial_table import latest_updates, upsert_records


def _report_total(counts: DataFrame, column: str, question: str) -> None:
    total = F.coalesce(F.sum(column), F.lit(0)).alias(f"contributed_rows_{question}")
    report(counts.agg(total), f"{question}_contributed")


def frequent_study_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: return the study types with at least eight records, most frequent first.

    Registers them as view ``q1_filtered`` and reports their total frequency as ``q1_contributed``.
    """
    type_counts = materialize(Analysis(raw_records(spark, data_dir)).study_types())
    register_view(type_counts, "q1_filtered")
    report(
        type_counts.agg(F.sum("frequency").alias("contributed_rows_q1")),
        "q1_contributed",
    )
    return type_counts.orderBy(F.desc("frequency"), "study_type")


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2: return the ten most frequent conditions.

    Registers the exploded conditions as view ``q2_filtered`` and reports their count, including
    blanks, as ``q2_contributed``.
    """
    analysis = Analysis(raw_records(spark, data_dir))
    conditions = register_view(analysis.listed_conditions(), "q2_filtered")
    counts = materialize(
        conditions.groupBy("condition").agg(F.count("*").alias("frequency"))
    )
    _report_total(counts, "frequency", "q2")
    return frequency.most_frequent(
        counts.filter("condition != ''"), "condition", analysis.top_k
    )


def mean_trial_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3: compute the mean trial duration in months over records with both dates.

    Registers those records and their durations as view ``q3_filtered``.
    """
    analysis = Analysis(cleaned_trials(spark, data_dir))
    register_view(analysis.dated_trials(), "q3_filtered")
    return analysis.mean_duration()


def completed_diabetes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 4: count completed diabetes trials by completion year.

    Reads from view ``trials``, registers each matching trial's year as view ``q4_filtered`` and
    reports its row count as ``q4_contributed``.
    """
    analysis = Analysis(cleaned_trials(spark, data_dir)).through_view()
    register_view(analysis.topic_trials().select("completion_year"), "q4_filtered")
    yearly_counts = materialize(analysis.topic_trials_by_year())
    _report_total(yearly_counts, "diabetes_trials", "q4")
    return yearly_counts.orderBy("completion_year")


def contributing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records contributing to each of the four answers, alongside the total row count.

    Registers the views ``trials`` and ``q1_filtered`` through ``q4_filtered`` for SQL queries.
    """
    analysis = Analysis(cleaned_trials(spark, data_dir))
    analysis.register_views()
    return analysis.contributions()


def refresh_question_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all four answers before and after the updates, using SQL views defined only once.

    Only the ``trials`` view is replaced between the two stages. It remains registered along with
    ``q1_filtered`` through ``q4_filtered``, and all reflect the updated records.
    """
    records = raw_records(spark, data_dir)
    Analysis(clean(records)).register_views()
    before = answers_from_views(spark).select(F.lit("before").alias("stage"), "*")
    updates = materialize(latest_updates(read_table(spark, data_dir, "trial_updates")))
    register_view(clean(upsert_records(records, updates)), "trials")
    return before.union(
        answers_from_views(spark).select(F.lit("after").alias("stage"), "*")
    )


def split_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode conditions into one row each, with the record's ``row_id`` and list position."""
    records = raw_records(spark, data_dir)
    return frequency.explode_pieces(records, "conditions", "condition", keep=["row_id"])


def trial_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record that has both dates, with its duration in months."""
    return dated_trials(spark, data_dir)


def completed_diabetes_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records contributing to question 4, with their completion year."""
    matches = Analysis(cleaned_trials(spark, data_dir)).topic_trials()
    return matches.select("row_id", "nct_number", "completion_year")


def top_conditions_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer question 2 with conditions grouped case-insensitively."""
    return Analysis(raw_records(spark, data_dir), ignore_case=True).top_conditions()


def completed_diabetes_by_year_ignore_case(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Answer question 4 ignoring case, and count the trials a case-sensitive match misses."""
    matches = Analysis(cleaned_trials(spark, data_dir), ignore_case=True).topic_trials()
    return matches.groupBy("completion_year").agg(
        F.count("*").alias("diabetes_trials"),
        F.count_if(~contains_any("conditions", DIABETES_TERMS)).alias("missed_trials"),
    )
