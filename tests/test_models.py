"""Tests for the train/holdout split and model accuracy on the holdout set."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, with_row_ids
from tests.messy_registry import CODES
from trialsift.analysis import clean
from trialsift.models import duration, study_type
from trialsift.models.holdout import with_holdout, with_weight
from trialsift.plans.inputs import cleaned_trials, raw_records
from trialsift.plans.predictions import predict_study_type, predict_trial_duration


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def collect_by_row_id(df, column):
    return dict(df.select("row_id", column).collect())


@pytest.mark.parametrize("hot_key", [None, *"abcdefg"])
def test_holdout_is_about_20_percent_despite_key_skew(spark, hot_key):
    rows = [
        (n, hot_key if n % 3 == 0 else f"k{n // 2}", n % 10 or None)
        for n in range(3000)
    ]
    df = create_df(spark, rows, "id bigint, key string, label int")
    split_rows = with_holdout(df, "label", "key", "id").collect()
    labeled_rows = [row for row in split_rows if row.label]
    splits_by_group = defaultdict(set)
    for row in labeled_rows:
        splits_by_group[row.key or row.id].add(row.held_out)
    assert 0.15 <= sum(row.held_out for row in labeled_rows) / len(labeled_rows) <= 0.25
    assert all(len(splits) == 1 for splits in splits_by_group.values())
    assert all(row.held_out is False for row in split_rows if not row.label)


def test_large_group_is_excluded_from_holdout(spark):
    df = spark.range(3000).withColumns({"key": F.col("id"), "label": F.lit(1)})
    holdout_key = with_holdout(df, "label", "key", "id").filter("held_out").first().key
    skewed_key = F.when(F.col("id") % 8 == 0, holdout_key).otherwise(F.col("key"))
    holdout_df = with_holdout(
        df.withColumn("key", skewed_key), "label", "key", "id"
    ).filter("held_out")
    assert 450 <= holdout_df.count() <= 750
    assert holdout_df.filter(F.col("key") == holdout_key).isEmpty()


def test_hot_key_does_not_affect_other_weights(spark, either_join):
    keys = (
        ["hot"] * 1024
        + ["pair", "pair", None, None, "", ""]
        + [f"k{n}" for n in range(2000)]
    )
    df = create_df(spark, enumerate(keys), "id bigint, key string")
    weights = dict(with_weight(df, "key", "id").select("key", "weight").collect())
    assert weights == dict.fromkeys(keys, 1) | {"hot": 1 / 1024, "pair": 0.5}


def test_study_type_model_supports_many_classes(spark):
    labels = [f"TYPE_{index}" for index in range(100)]
    records = with_row_ids(
        {"study_type": t, "study_title": f"{t} on{t}"} for t in labels * 20
    )
    codes_df = create_df(
        spark, [("study_type", name) for name in labels], "registry_codes"
    )
    predictions_df = study_type.suggest_types(
        create_df(spark, records, "trial_records"), codes_df
    )
    assert predictions_df.filter("predicted_type = known_type").count() == 2000


def test_duration_model_beats_median_baseline_without_label_leakage(spark, data_dir):
    predictions_df = predict_trial_duration(spark, data_dir)
    metrics = spark.table("duration_model_error").first()
    assert (
        metrics.n_held_out >= 500
        and metrics.model_error <= 0.8 * metrics.baseline_error
    )

    is_holdout = F.col("row_id").isin(
        [row.row_id for row in predictions_df.filter("held_out").collect()]
    )
    shifted_date = F.date_add("completion_date", is_holdout.cast("int") * 900)
    perturbed_df = (
        cleaned_trials(spark, data_dir)
        .withColumn("completion_date", shifted_date)
        .repartition(5)
    )
    rerun_df = duration.estimate_durations(perturbed_df)
    assert collect_by_row_id(rerun_df, "held_out") == collect_by_row_id(
        predictions_df, "held_out"
    )
    assert collect_by_row_id(rerun_df, "predicted_months") == pytest.approx(
        collect_by_row_id(predictions_df, "predicted_months")
    )


def test_study_type_model_beats_baseline_and_ignores_case_and_holdout_labels(
    spark, data_dir
):
    predictions_df = predict_study_type(spark, data_dir)
    metrics = spark.table("study_type_model_error").first()
    assert (
        metrics.n_held_out >= 500
        and metrics.model_error <= 0.4 * metrics.baseline_error
    )

    is_holdout = F.col("row_id").isin(
        [row.row_id for row in predictions_df.filter("held_out").collect()]
    )
    perturbed_df = raw_records(spark, data_dir).withColumns(
        {
            "study_type": F.when(is_holdout, "EXPANDED_ACCESS").otherwise(
                F.col("study_type")
            ),
            "study_title": F.translate("study_title", "aeiostACE", "AEIOSTace"),
        }
    )
    rerun_df = study_type.suggest_types(
        perturbed_df.repartition(5), create_df(spark, CODES, "registry_codes")
    )
    assert collect_by_row_id(rerun_df, "predicted_type") == collect_by_row_id(
        predictions_df, "predicted_type"
    )


def test_models_are_robust_to_duplicate_records(spark, data_dir):
    records_df = raw_records(spark, data_dir)
    rare_type_df = records_df.filter(
        "study_type = 'EXPANDED_ACCESS' AND nct_number LIKE 'NCT%'"
    )
    dates = {"start_date": "2000-01-01", "completion_date": "2040-01-01"}
    outlier = {**rare_type_df.orderBy("row_id").first().asDict(), **dates}
    duplicates = [
        {**outlier, "row_id": -index} for index in range(records_df.count() // 2)
    ]
    skewed_df = records_df.union(create_df(spark, duplicates, "trial_records"))

    metrics = duration.evaluate_holdout(
        duration.estimate_durations(clean(skewed_df))
    ).first()
    assert metrics.model_error <= 0.8 * metrics.baseline_error
    predictions_df = study_type.suggest_types(
        skewed_df, create_df(spark, CODES, "registry_codes")
    )
    metrics = study_type.held_out_error(predictions_df).first()
    assert metrics.model_error <= 0.4 * metrics.baseline_error


@pytest.mark.parametrize(
    "copies, months, kind", [(0, 0.0, None), (1, 12.0, "OBSERVATIONAL")]
)
def test_models_handle_empty_or_single_row_training_set(
    spark, either_code_list, copies, months, kind
):
    labeled_row = {
        "study_type": "OBSERVATIONAL",
        "start_date": "1.1.2020",
        "completion_date": "1.1.2021",
    }
    unlabeled_rows = [
        {},
        {"study_type": "unseen", "conditions": "|", "enrollment": "N/A"},
    ]
    records_df = create_df(
        spark, with_row_ids([labeled_row] * copies + unlabeled_rows), "trial_records"
    )
    predicted_months = collect_by_row_id(
        duration.estimate_durations(clean(records_df)), "predicted_months"
    )
    predictions_df = study_type.suggest_types(
        records_df, create_df(spark, CODES * 2, "registry_codes")
    )
    assert list(predicted_months.values()) == pytest.approx([months] * (copies + 2))
    assert [row.predicted_type for row in predictions_df.collect()] == [kind] * (
        copies + 2
    )
