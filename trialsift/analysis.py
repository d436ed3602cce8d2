"""Answer the four standard registry questions for any table or stream of trial records.

1. Which study types are frequent?
2. Which conditions are listed most often?
3. How long does a trial take on average?
4. How many diabetes trials were completed in each year?

Incomplete records are not dropped up front: each query filters on the columns it needs and
reports how many records contributed to its result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsift.functions.columns import with_pushdown_barrier
from trialsift.functions.dates import FULL_DATES_ONLY, DatePolicy, elapsed_months
from trialsift.functions.numbers import to_fixed_point, fixed_point_mean, rounded_mean
from trialsift.functions.text import (
    LIST_DELIMITER,
    contains_any,
    literal_pattern,
    count_list_elements,
    sql_string_literal,
)
from trialsift.operators import dates, frequency, trends
from trialsift.registry import (
    COMPLETED,
    DATE_FIELDS,
    DIABETES_TERMS,
    FIELDS,
    HEADER_NAMES,
    MIN_ROWS,
    TOP_K,
)
from trialsift.reporting import register_view
from trialsift.sources.workspace import materialize

QUESTIONS = ("q1", "q2", "q3", "q4")
TOPIC = "diabetes"


def clean(records: DataFrame, policy: DatePolicy = FULL_DATES_ONLY) -> DataFrame:
    """Parse the start and completion date columns according to ``policy``."""
    return dates.normalize_dates(records, DATE_FIELDS, policy)


def completed_trials(trials: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Return cleaned records with ``status`` and a completion date, adding ``completion_year``."""
    completed_df = with_pushdown_barrier(
        trials.filter(F.col("study_status") == status), ["completion_date"]
    )
    dated_df = completed_df.filter(F.col("completion_date").isNotNull())
    return dated_df.withColumn("completion_year", F.year("completion_date"))


@dataclass(frozen=True)
class Analysis:
    """Queries for the standard questions over cleaned records. The per-question methods are lazy.

    Question 4 counts trials with the given ``status`` whose conditions contain any of the
    ``terms``, and names its output after ``topic``. With ``ignore_case``, conditions are compared
    case-insensitively in questions 2 and 4.
    """

    trials: DataFrame
    min_rows: int = MIN_ROWS
    top_k: int = TOP_K
    topic: str = TOPIC
    terms: Sequence[str] = DIABETES_TERMS
    status: str = COMPLETED
    ignore_case: bool = False

    def through_view(self) -> Self:
        """Register the records as the ``trials`` view and return an analysis that reads from it."""
        return replace(self, trials=register_view(self.trials, "trials"))

    def study_types(self) -> DataFrame:
        """Question 1: count records per study type, keeping types with at least ``min_rows``."""
        return frequency.frequent_values(self.trials, "study_type", self.min_rows)

    def listed_conditions(self) -> DataFrame:
        """Explode condition lists into one row per element, including blanks (question 2 input)."""
        return frequency.explode_pieces(self.trials, "conditions", "condition").select(
            "condition"
        )

    def condition_counts(self) -> DataFrame:
        """Count the occurrences of each condition."""
        return frequency.item_counts(
            self.trials, "conditions", "condition", ignore_case=self.ignore_case
        )

    def top_conditions(self) -> DataFrame:
        """Question 2: return the ``top_k`` conditions, most frequent first."""
        return frequency.most_frequent(self.condition_counts(), "condition", self.top_k)

    def dated_trials(self) -> DataFrame:
        """Return the records that have both dates, with their duration (question 3 input)."""
        return dates.filter_dated_rows(self.trials, *DATE_FIELDS)

    def mean_duration(self) -> DataFrame:
        """Question 3: return the mean duration in months and the contributing record count."""
        return dates.mean_duration(self.trials, *DATE_FIELDS)

    def mentions_topic(self) -> Column:
        """Return a predicate that is true when ``conditions`` contains any of the terms."""
        return contains_any("conditions", self.terms, self.ignore_case)

    def topic_year(self) -> Column:
        """Return the completion year if the record matches the status and topic, otherwise null."""
        is_match = (F.col("study_status") == self.status) & self.mentions_topic()
        return F.when(is_match, F.year("completion_date"))

    def topic_trials(self) -> DataFrame:
        """Return the matching records with their ``completion_year`` (question 4 input)."""
        return completed_trials(self.trials.filter(self.mentions_topic()), self.status)

    def topic_trials_by_year(self) -> DataFrame:
        """Question 4: count matching trials per completion year, as ``<topic>_trials``."""
        return trends.count_by_year(
            self.topic_trials(), "completion_year", f"{self.topic}_trials"
        )

    def tallies(self, *keys: Column) -> DataFrame:
        """Pre-aggregate by study type and ``keys`` for every answer except question 2's ranking."""
        trials = with_pushdown_barrier(self.trials, DATE_FIELDS)
        months = elapsed_months(*DATE_FIELDS)
        return trials.groupBy("study_type", *keys).agg(
            F.count("*").alias("n"),
            F.sum(count_list_elements("conditions")).alias("q2"),
            F.count(months).alias("q3"),
            F.count(self.topic_year()).alias("q4"),
            F.sum(to_fixed_point(months)).alias("units"),
        )

    def contributions(self) -> DataFrame:
        """Return one row of total and per-question record counts, computed in a single scan."""
        counts = [F.col(name).alias(f"contributed_rows_{name}") for name in QUESTIONS]
        return self._totals(self.tallies()).select("n_rows", *counts)

    def _totals(self, aggregates_df: DataFrame) -> DataFrame:
        """Roll up to one row: ``n_rows``, per-question record counts and the mean ``months``."""
        sums = [F.sum(name).alias(name) for name in ("n", *QUESTIONS[1:], "units")]
        per_type_df = aggregates_df.groupBy("study_type").agg(*sums)
        is_frequent = F.col("study_type").isNotNull() & (F.col("n") >= self.min_rows)
        return per_type_df.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
            F.sum(F.when(is_frequent, F.col("n"))).alias("q1"),
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in QUESTIONS[1:]],
            fixed_point_mean(F.sum("units"), F.sum("q3"), digits=2).alias("months"),
        )

    def summary(self) -> DataFrame:
        """Return all answers and contributing record counts in the ``union_answers`` format.

        Scans the input twice. The first scan runs eagerly to materialize ``tallies``.
        """
        aggregates_df = materialize(self.tallies(self.topic_year().alias("year")))
        type_counts, year_counts = (
            aggregates_df.dropna(subset=[key]).groupBy(key).agg(F.sum("n").alias("n"))
            for key in ("study_type", "year")
        )
        frequent_types = type_counts.filter(F.col("n") >= self.min_rows)
        totals = self._totals(aggregates_df)
        return union_answers(
            frequent_types, self.top_conditions(), year_counts, totals, self.topic
        )

    def register_views(self, header_names: bool = False) -> None:
        """Create or replace the temp views ``trials`` and ``q1_filtered`` to ``q4_filtered``.

        The question views reference ``trials`` by name, so they pick up any replacement of it.
        With ``header_names``, the views use the CSV header's column names, to support SQL
        written against the raw export.
        """
        renames = HEADER_NAMES if header_names else {}
        register_view(self.trials.withColumnsRenamed(renames), "trials")
        statements = self._view_statements(
            {name: f"`{renames.get(name, name)}`" for name in FIELDS}
        )
        for question, statement in zip(QUESTIONS, statements, strict=True):
            ddl = f"CREATE OR REPLACE TEMP VIEW {question}_filtered AS {statement}"
            self.trials.sparkSession.sql(ddl)

    def _view_statements(self, identifiers: Mapping[str, str]) -> list[str]:
        study_type, status, conditions = (
            identifiers[n] for n in ("study_type", "study_status", "conditions")
        )
        start, end = (identifiers[name] for name in DATE_FIELDS)
        predicates = [
            (
                f"{conditions} RLIKE {sql_string_literal('(?i)' + literal_pattern(term))}"
                if self.ignore_case
                else f"contains({conditions}, {sql_string_literal(term)})"
            )
            for term in self.terms
        ]
        split_expr = f"split({conditions}, {sql_string_literal(literal_pattern(LIST_DELIMITER))})"
        return [
            f"""SELECT {study_type}, count(*) AS frequency FROM trials WHERE {study_type} IS NOT NULL
            GROUP BY {study_type} HAVING count(*) >= {self.min_rows:d}""",
            f"""SELECT trim(piece) AS condition
            FROM (SELECT explode({split_expr}) AS piece FROM trials WHERE {conditions} != '')""",
            f"""SELECT *, months_between({end}, {start}) AS duration_months FROM trials
            WHERE {start} IS NOT NULL AND {end} IS NOT NULL""",
            f"""SELECT year({end}) AS completion_year FROM trials
            WHERE {status} = {sql_string_literal(self.status)} AND ({" OR ".join([*predicates, "false"])})
                AND {end} IS NOT NULL""",
        ]


def answers_from_views(
    spark: SparkSession, top_k: int = TOP_K, topic: str = TOPIC
) -> DataFrame:
    """Compute the ``Analysis.summary`` rows from the four currently registered question views."""
    type_counts, conditions_df, dated_df, topic_df = (
        spark.table(f"{name}_filtered") for name in QUESTIONS
    )
    non_empty_df = conditions_df.filter("condition != ''")
    condition_counts = non_empty_df.groupBy("condition").agg(
        F.count("*").alias("frequency")
    )
    metric_dfs = [
        type_counts.agg(F.sum("frequency").alias("q1")),
        conditions_df.agg(F.count("*").alias("q2")),
        dated_df.agg(
            F.count("*").alias("q3"), rounded_mean("duration_months", 2).alias("months")
        ),
        topic_df.agg(F.count("*").alias("q4")),
    ]
    totals = _union_by_name(metric_dfs).agg(
        *[F.max(name).alias(name) for name in (*QUESTIONS, "months")]
    )
    top_conditions = frequency.most_frequent(condition_counts, "condition", top_k)
    return union_answers(
        type_counts,
        top_conditions,
        topic_df.groupBy("completion_year").count(),
        totals,
        topic,
    )


def union_answers(
    types: DataFrame,
    conditions: DataFrame,
    years: DataFrame,
    totals: DataFrame,
    topic: str,
) -> DataFrame:
    """Union three count tables and a totals row as ``section``, ``label``, ``n`` and ``months``.

    Rows are sorted by question, with rankings in descending order of count.
    """
    counts_by_section = {
        "study_type": types,
        "condition": conditions,
        f"{topic}_year": years,
    }
    label = F.col("label").cast("string")
    section_dfs = [
        df.toDF("label", "n").withColumns({"section": F.lit(name), "label": label})
        for name, df in counts_by_section.items()
    ]
    contribution_args = ", ".join(
        f"'contributed', '{name}', {name}, NULL" for name in QUESTIONS
    )
    unpivoted_totals = totals.selectExpr(
        f"stack(5, 'duration', 'mean', NULL, months, {contribution_args}) AS (section, label, n, months)"
    )
    section_order = F.lit(
        ["study_type", "condition", "duration", f"{topic}_year", "contributed"]
    )
    rank = F.when(F.col("section").isin("study_type", "condition"), -F.col("n"))
    section_index = F.array_position(section_order, F.col("section"))
    return _union_by_name([unpivoted_totals, *section_dfs]).orderBy(
        section_index, rank, "label"
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
