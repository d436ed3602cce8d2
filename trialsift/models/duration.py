"""Estimate trial duration from study type, funder type, conditions and enrollment.

These factors act multiplicatively, so the model is additive in log duration. The log transform also
limits the influence of outliers from mistyped years, and makes the estimate a typical duration
rather than a mean. Effects are fitted from sums aggregated per hashed factor value in a single pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.functions.columns import cols
from trialsift.functions.numbers import parse_plain_count
from trialsift.functions.slots import (
    hash_bucket,
    sum_bucket_values,
    lookup_bucket_value,
)
from trialsift.functions.text import split_list
from trialsift.models.holdout import training_rows, with_holdout, with_weight
from trialsift.operators.dates import with_duration
from trialsift.operators.quantiles import describe_distribution
from trialsift.registry import DATE_FIELDS, LONGEST_TRIAL_MONTHS

LABEL = "duration_months"

# Number of buckets per factor. ``_kind`` is the feature cross of study type and funder type.
HASH_SLOTS = {"_kind": 1024, "_size": 32, "_condition": 8192}

# Kind and size are correlated, so they are fitted jointly. Conditions are fitted separately,
# which limits the aggregate to 1024 * 32 + 8192 rows.
FACTOR_SETS = (["_kind", "_size"], ["_condition"])

# A pseudo-count of average-duration trials per bucket, which shrinks the effects of rare values.
_RIDGE_PENALTY = 4
_BACKFIT_ITERATIONS = 50


def _clip_duration(months: Column) -> Column:
    return F.least(F.greatest(months, F.lit(0.0)), F.lit(LONGEST_TRIAL_MONTHS))


def _condition_slot(name: Column) -> Column:
    return hash_bucket([F.trim(name)], HASH_SLOTS["_condition"])


def _with_factors(trials: DataFrame) -> DataFrame:
    """Add the ``_kind`` and ``_size`` buckets and a non-empty ``_conditions`` array of names."""
    log2_enrollment = F.log2(parse_plain_count("enrollment") + 1).cast("int")
    return trials.withColumns(
        {
            "_kind": hash_bucket(["study_type", "funder_type"], HASH_SLOTS["_kind"]),
            "_size": F.coalesce(log2_enrollment, F.lit(HASH_SLOTS["_size"] - 1)),
            "_conditions": split_list(F.lower(F.coalesce("conditions", F.lit("")))),
        }
    )


def _fit_effects(
    sums: pd.DataFrame, factors: Sequence[str], mean: float
) -> dict[str, list[float]]:
    """Fit ridge regression by backfitting: fit each factor in turn to the others' residuals."""
    trial_counts = sums["trials"].to_numpy()
    residuals = sums["total"].to_numpy() - mean * trial_counts
    effects = {name: np.zeros(HASH_SLOTS[name]) for name in factors}
    for name in list(factors) * _BACKFIT_ITERATIONS:
        buckets = sums[name].to_numpy(int)
        residuals += trial_counts * effects[name][buckets]
        weights = np.bincount(buckets, trial_counts, HASH_SLOTS[name]) + _RIDGE_PENALTY
        effects[name] = np.bincount(buckets, residuals, HASH_SLOTS[name]) / weights
        residuals -= trial_counts * effects[name][buckets]
    return {name: values.round(4).tolist() for name, values in effects.items()}


@dataclass(frozen=True)
class DurationModel:
    """An additive model of ``log(1 + months)``: a global mean plus bucket effects for each factor."""

    mean: float
    effects: dict[str, list[float]]

    @classmethod
    def fit(cls, training: DataFrame) -> Self:
        """Fit to ``duration_months``, splitting each record's ``weight`` across its conditions."""
        condition_weight = F.col("weight") / F.size("_conditions")
        trial_conditions = _with_factors(training).select(
            "_kind",
            "_size",
            condition_weight.alias("trials"),
            (condition_weight * F.log1p(_clip_duration(F.col(LABEL)))).alias("total"),
            F.explode("_conditions").alias("name"),
        )
        sums = (
            trial_conditions.withColumn("_condition", _condition_slot(F.col("name")))
            .groupingSets(FACTOR_SETS, *HASH_SLOTS)
            .agg(F.sum("trials").alias("trials"), F.sum("total").alias("total"))
            .toPandas()
        )
        mean = (
            round(float(sums["total"].sum() / sums["trials"].sum()), 8)
            if len(sums)
            else 0.0
        )
        effects = {}
        for factors in FACTOR_SETS:
            effects |= _fit_effects(sums.dropna(subset=factors), factors, mean)
        return cls(mean, effects)

    def predict(self, trials: DataFrame) -> DataFrame:
        """Add ``predicted_months``, which is finite even for null or unseen inputs."""
        condition_buckets = F.transform("_conditions", _condition_slot)
        log_duration = (
            self.mean
            + lookup_bucket_value("_kind", self.effects["_kind"])
            + lookup_bucket_value("_size", self.effects["_size"])
            + sum_bucket_values(condition_buckets, self.effects["_condition"])
            / F.size("_conditions")
        )
        months = _clip_duration(F.expm1(log_duration)).alias("predicted_months")
        return _with_factors(trials).select(*cols(trials.columns), months)


def estimate_durations(trials: DataFrame) -> DataFrame:
    """Return the actual duration, ``held_out`` flag and prediction for each cleaned record."""
    dataset = with_holdout(
        with_duration(trials, *DATE_FIELDS), LABEL, "nct_number", "row_id"
    )
    training = with_weight(training_rows(dataset, LABEL), "nct_number", "row_id")
    predictions = DurationModel.fit(training).predict(dataset)
    return predictions.select("row_id", LABEL, "held_out", "predicted_months")


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a training-median baseline."""
    median = describe_distribution(
        training_rows(predictions, LABEL), LABEL, {"median": 0.5}
    ).select("median")
    holdout = predictions.where("held_out").withColumn("median", median.scalar())
    return holdout.agg(
        F.count("*").alias("n_held_out"),
        F.avg(F.abs(F.col(LABEL) - F.col("predicted_months"))).alias("model_error"),
        F.avg(F.abs(F.col(LABEL) - F.col("median"))).alias("baseline_error"),
    )
