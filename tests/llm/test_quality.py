from collections import Counter

import numpy as np
import pytest

from tests.helpers import collect_row_counts, create_df
from tests.llm import brute_force
from tests.llm.samples import (
    FULL_DOCS_SCHEMA,
    create_documents_df,
    edge_case_rows,
    random_text,
)
from trialsift.llm import mcd
from trialsift.llm.quality import evaluate_quality
from trialsift.llm.text_statistics import compute_text_statistics


def test_statistics_match_brute_force(spark):
    passage = random_text(1, 9)
    texts = ["a " * 8, "a " * 9, f"{passage} x {passage}", "l\n\n \nl\nl \r\n \n#<|>"]
    texts.append(random_text(2, 200_000))
    rows = [*enumerate(texts), *edge_case_rows("b c " * 30)]
    actual = compute_text_statistics(
        create_documents_df(spark, rows), keep=["doc_id"]
    ).drop("n_lines", "n_capitals")
    assert collect_row_counts(actual) == Counter(
        (i, *brute_force.text_statistics(text)) for i, text in rows
    )


def test_chi_square_quantiles_match_reference_values():
    assert mcd.chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)
    assert mcd.chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_mcd_estimates_are_robust_to_outlier_masking(spark, either_join):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    inliers = rng.multivariate_normal([1, -2], covariance, 4000)
    outliers = rng.normal([4, -5], 0.1, (400, 2))
    rows = [(i, "a", point.tolist()) for i, point in enumerate([*inliers, *outliers])]
    rows += [(i, "b", [7.0, 7.0]) for i in range(5000, 5050)]
    points = create_df(spark, rows, "id bigint, group string, point array<double>")

    estimates = mcd.fit_estimates(points, noise=[0.01, 0.01])
    fitted = estimates.filter("group = 'a'").first()
    cholesky = np.array([[*fitted.factor[0], 0], fitted.factor[1]])
    assert fitted.centre == pytest.approx([1, -2], abs=0.15)
    assert cholesky @ cholesky.T == pytest.approx(covariance, rel=0.3)

    scored_points = mcd.with_distance(points, estimates, 2)
    distances = dict(scored_points.select("id", "squared_distance").collect())
    offset = inliers[0] - fitted.centre
    assert distances[0] == pytest.approx(
        offset @ np.linalg.inv(cholesky @ cholesky.T) @ offset
    )
    assert min(distances[i] for i in range(4000, 4400)) > 50
    assert distances[5000] == pytest.approx(0, abs=1e-6)


def test_detects_outliers_per_source(spark):
    def build_table_text(seed):
        return random_text(seed, 100).replace(" ", " | ")

    rows = [(i, random_text(i, 60 + 5 * i), "aa", "essays") for i in range(60)]
    rows += [(i, build_table_text(i), "aa", "tables") for i in range(100, 140)]
    rows += [(i, random_text(i, 150), None, f"blog {i}") for i in range(200, 240)]
    outliers = [
        (300, build_table_text(0), "aa", "essays"),
        (301, random_text(0, 200), "aa", "tables"),
    ]
    outliers += [
        (302, random_text(0, 150).upper(), None, None),
        (303, "spam ham " * 50, "aa", "essays"),
    ]
    rare_lang_rows = [(400, build_table_text(1), "zz", "essays")] * 2
    edge_cases = [(i, text, "aa", None) for i, text in edge_case_rows("too short")]

    verdicts = evaluate_quality(
        create_documents_df(
            spark, rows + outliers + rare_lang_rows + edge_cases, FULL_DOCS_SCHEMA
        )
    ).collect()
    assert sorted(row.doc_id for row in verdicts if row.kept) == [
        row[0] for row in rows + rare_lang_rows
    ]
    assert len(verdicts) == len(rows + outliers + rare_lang_rows + edge_cases)
    assert {row.doc_id for row in verdicts if row.base_failed} == {
        303,
        *[row[0] for row in edge_cases],
    }
    assert all(row.distance is not None for row in verdicts if not row.base_failed)


def test_small_group_falls_back_to_language_then_corpus_estimate(spark):
    def build_table_text(seed):
        return random_text(seed, 100).replace(" ", " | ")

    spam_text = random_text(0, 100).upper().replace(" ", " $$ ")
    rows = [(i, random_text(i, 60 + i), "aa", "essays") for i in range(300)]
    rows += [(i, build_table_text(i), "bb", "tables") for i in range(300, 335)]
    rows += [
        (400, build_table_text(400), "bb", "tiny"),
        (401, random_text(401, 150), "zz", "tiny"),
    ]
    outliers = [
        (500, spam_text, "bb", "tiny"),
        (501, spam_text, "bb", "tiny"),
        (502, spam_text, "zz", "tiny"),
    ]
    outliers += [(503, random_text(503, 150), "bb", "other")]

    verdicts = evaluate_quality(
        create_documents_df(spark, rows + outliers, FULL_DOCS_SCHEMA)
    )
    expected = Counter((doc_id, doc_id < 500, True) for doc_id, *_ in rows + outliers)
    assert (
        collect_row_counts(
            verdicts.selectExpr("doc_id", "kept", "distance IS NOT NULL")
        )
        == expected
    )


def test_keeps_documents_when_corpus_is_too_small_to_fit_estimates(spark):
    rows = [(i, random_text(i, 100), "aa", "essays") for i in range(2)]
    verdicts = evaluate_quality(create_documents_df(spark, rows, FULL_DOCS_SCHEMA))
    assert collect_row_counts(verdicts.select("kept", "distance")) == Counter(
        {(True, None): 2}
    )


def test_duplicated_spam_does_not_bias_estimates(spark):
    essays = [(i, random_text(i, 60 + 5 * i), "aa", "essays") for i in range(60)]
    spam_text = random_text(0, 100).upper().replace(" ", " $$ ")
    spam_rows = [(i, spam_text, "aa", "essays") for i in range(1000, 1500)]
    verdicts = evaluate_quality(
        create_documents_df(spark, essays + spam_rows, FULL_DOCS_SCHEMA)
    )
    expected = Counter((doc_id, doc_id < 1000) for doc_id, *_ in essays + spam_rows)
    assert collect_row_counts(verdicts.select("doc_id", "kept")) == expected


def test_empty_input(spark):
    assert evaluate_quality(create_documents_df(spark, [], FULL_DOCS_SCHEMA)).isEmpty()
