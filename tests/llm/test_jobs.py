"""Integration tests for the corpus jobs and pipeline on sample data."""

import duckdb
import pytest

import corpus_pipeline
from tests.helpers import (
    add_parquet_file,
    assert_same_rows,
    collect_row_counts,
    collect_rows,
)
from tests.llm.samples import FULL_DOCS_SCHEMA, create_documents_df, random_text
from trialsift.llm import jobs, statements
from trialsift.sources.tables import read_table
from trialsift.sources.workspace import materialize

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

STATEMENTS = {
    jobs.archived_pages: statements.ARCHIVED_PAGES,
    jobs.benchmark_overlap: statements.BENCHMARK_OVERLAP,
    jobs.near_duplicate_components: statements.NEAR_DUPLICATE_COMPONENTS,
    jobs.repeated_passages: statements.REPEATED_PASSAGES,
}


def matching_fraction(df, condition):
    return df.selectExpr(f"avg(int({condition}))").first()[0]


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, data_root, job):
    data_dir = f"{data_root}/sf0.001"
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(STATEMENTS[job])
        actual = job(spark, data_dir)
        assert actual.columns == expected.columns
        assert_same_rows(collect_rows(actual), expected.fetchall())


def test_language_accuracy_on_held_out_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predictions = jobs.predicted_languages(spark, data_dir).filter("held_out")
    labelled = predictions.join(read_table(spark, data_dir, "documents"), "doc_id")
    assert matching_fraction(labelled, "lang_pred = lang") > 0.98


def test_toxicity_recall_and_specificity_on_held_out_data(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    predictions = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    labelled = materialize(
        predictions.join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    assert matching_fraction(labelled.filter("toxic = 1"), "predicted = 1") > 0.9
    assert matching_fraction(labelled.filter("toxic = 0"), "predicted = 0") > 0.98


def test_quality_verdicts_match_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    verdicts = jobs.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labelled = verdicts.join(read_table(spark, data_dir, "labels"), "doc_id")
    assert matching_fraction(labelled.filter("quality = 1"), "kept") > 0.98
    assert matching_fraction(labelled.filter("quality = 0"), "kept") < 0.1


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    question = random_text(99, 15)
    add_parquet_file(
        tmp_path, "benchmark", [(1, question)], "item_id bigint, text string"
    )
    texts = {i: random_text(i, 100) for i in range(8)}
    # The email address is synthetic test data.
    texts |= {
        10: None,
        11: "123",
        12: texts[0] + " more",
        13: question,
        14: "the a@example.org",
    }
    rows = [
        (i, text, "aa", None, len(text or ""))
        for i, text in [*texts.items(), (1, texts[1])]
    ]
    docs = create_documents_df(spark, rows, FULL_DOCS_SCHEMA)

    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    ids_per_stage = []
    for _, stage in cleaning_stages:
        stage_output = materialize(stage(spark, docs, str(tmp_path)))
        assert stage_output.dtypes == docs.dtypes
        tracked_docs = stage_output.filter("doc_id = 1 OR doc_id > 9")
        ids_per_stage.append(sorted(row.doc_id for row in tracked_docs.collect()))
        docs = stage_output
    assert ids_per_stage == [[1, 1, 12, 13, 14], [1, 13, 14], [1, 14], [1, 14]]
    expected = {i: texts[i] for i in range(8)} | {14: "the [EMAIL]"}
    assert set(collect_row_counts(docs.select("doc_id", "text", "n_chars"))) == {
        (i, text, len(text)) for i, text in expected.items()
    }
    assert {row.doc_id for row in pack(spark, docs, str(tmp_path)).collect()} == set(
        expected
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    add_parquet_file(tmp_path, "documents", [], FULL_DOCS_SCHEMA)
    add_parquet_file(tmp_path, "benchmark", [], "item_id bigint, text string")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
