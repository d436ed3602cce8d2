"""Predict the study type from title tokens and the funder type.

The model is naive Bayes over hashed tokens. It needs only a count per class and hash bucket, so it
trains in one pass, shuffles no raw tokens, and is independent of how the rows are partitioned.
"""

from collections import defaultdict
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.functions.columns import cols, with_pushdown_barrier
from trialsift.functions.slots import hash_bucket, lookup_bucket_value
from trialsift.models.holdout import training_rows, with_holdout, with_weight
from trialsift.operators.codes import CodeList

LABEL = "known_type"

WORD_SLOTS = 4096

# Pseudo-count that smooths each bucket towards the class priors, limiting the effect of rare tokens.
SMOOTHING_WORDS = 20


def _extract_words() -> Column:
    title_tokens = F.split(F.lower(F.coalesce("study_title", F.lit(""))), " ")
    # Title tokens never contain a space, so they cannot collide with the funder token.
    return F.concat(
        title_tokens, F.array(F.concat_ws("", F.lit("funder "), "funder_type"))
    )


@dataclass(frozen=True)
class StudyTypeModel:
    """Naive Bayes model with a log prior and per-bucket log-likelihood ratios per study type."""

    priors: dict[str, float]
    evidence: dict[str, list[float]]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit on records with a ``weight`` column. Collects one sum per label and hash bucket."""
        tokens = train_df.select(
            LABEL, "weight", F.explode(_extract_words()).alias("word")
        )
        bucket_weights = tokens.groupBy(LABEL, hash_bucket(["word"], WORD_SLOTS)).sum(
            "weight"
        )
        counts = defaultdict(lambda: np.zeros(WORD_SLOTS))
        for label, bucket, weight in bucket_weights.collect():
            counts[label][bucket] = weight

        total_counts = sum(counts.values())
        priors, evidence = {}, {}
        for label, class_counts in sorted(counts.items()):
            prior = class_counts.sum() / total_counts.sum()
            posterior = (class_counts + SMOOTHING_WORDS * prior) / (
                total_counts + SMOOTHING_WORDS
            )
            priors[label] = float(np.log(prior))
            evidence[label] = np.log(posterior / prior).round(4).tolist()
        return cls(priors, evidence)

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``predicted_type``: the most likely class, or null if the model has no classes."""
        if not self.priors:
            return records.withColumn("predicted_type", F.lit(None).cast("string"))
        buckets = F.transform(
            _extract_words(), lambda token: hash_bucket([token], WORD_SLOTS)
        )
        evidence = [value for label in self.priors for value in self.evidence[label]]

        def score_class(class_index: Column) -> Column:
            return F.aggregate(
                "_slots",
                lookup_bucket_value(class_index, list(self.priors.values())),
                lambda acc, bucket: acc
                + lookup_bucket_value(class_index * WORD_SLOTS + bucket, evidence),
            )

        class_indices = F.sequence(F.lit(0), F.lit(len(self.priors) - 1))
        best = F.array_max(
            F.transform(class_indices, lambda i: F.struct(score_class(i), i.alias("k")))
        )
        prediction = lookup_bucket_value(best["k"], list(self.priors), "string").alias(
            "predicted_type"
        )
        hashed = with_pushdown_barrier(
            records.withColumn("_slots", buckets), ["_slots"]
        )
        return hashed.select(*cols(records.columns), prediction)


def suggest_types(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each record's type (if valid in ``codes``), ``held_out`` flag and predicted type."""
    is_valid_type = CodeList(codes).allows("study_type", "study_type")
    labeled = records.withColumn(LABEL, F.when(is_valid_type, F.col("study_type")))
    split_df = with_holdout(labeled, LABEL, "nct_number", "row_id")
    train_df = with_weight(training_rows(split_df, LABEL), "nct_number", "row_id")
    predictions = StudyTypeModel.fit(train_df).predict(split_df)
    return predictions.select("row_id", LABEL, "held_out", "predicted_type")


def held_out_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout error rates of the model and a majority-class baseline."""
    majority_class = training_rows(predictions, LABEL).agg(
        F.mode(LABEL, deterministic=True)
    )
    holdout_df = predictions.filter("held_out").withColumn(
        "commonest", majority_class.scalar()
    )
    return holdout_df.agg(
        F.count("*").alias("n_held_out"),
        F.avg((F.col(LABEL) != F.col("predicted_type")).cast("int")).alias(
            "model_error"
        ),
        F.avg((F.col(LABEL) != F.col("commonest")).cast("int")).alias("baseline_error"),
    )
