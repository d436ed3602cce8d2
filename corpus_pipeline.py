"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is
materialized before the next stage starts, so losing an executor only reruns that executor's tasks.
All stages except the last preserve the input schema, including extra columns. Nulls, empty and
very long texts, and duplicate rows are handled as documented by each operator. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from trialsift.llm import decontamination, jaccard, jobs, language, pii
from trialsift.sources.tables import read_table
from trialsift.sources.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out texts that are null, have no letters, or clearly match no labelled language."""
    jobs.use_small_batches(spark)
    return language.filter_by_language_score(docs, jobs.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    jobs.use_small_batches(spark)
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return decontamination.remove_documents(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def sanitize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, and update ``n_chars`` if present."""
    return pii.sanitize(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a position in a 4096-token sequence."""
    jobs.use_small_batches(spark)
    return jobs.build_packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", sanitize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
