"""Jobs that analyze medical conditions: spellings, frequencies, co-occurrence and clusters."""

from pyspark.sql import DataFrame, SparkSession

from trialsift.operators import cooccurrence, frequency, sketches, topics
from trialsift.plans.inputs import raw_records
from trialsift.sources.tables import read_table

# Minimum fraction of all condition occurrences for a condition to count as frequent.
COMMON_SHARE = 0.001


def condition_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each condition spelling to its most frequent variant, ignoring case and spacing."""
    counts_df = frequency.item_counts(
        raw_records(spark, data_dir), "conditions", "spelling"
    )
    return frequency.with_preferred_spelling(counts_df, "spelling")


def approx_frequent_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent conditions and their approximate counts, without counting the rare ones."""
    records_df = raw_records(spark, data_dir)
    conditions_df = frequency.explode_pieces(
        records_df, "conditions", "condition", drop_blank=True
    )
    return sketches.approx_frequent(conditions_df, "condition", COMMON_SHARE)


def topic_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records matching each search term, to identify mistyped or overly broad terms."""
    terms_df = read_table(spark, data_dir, "topic_terms")
    return topics.count_term_matches(
        raw_records(spark, data_dir), "conditions", terms_df, "row_id"
    )


def condition_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return condition pairs that co-occur in at least two records, with each condition's count."""
    pairs_df = cooccurrence.count_item_pairs(
        raw_records(spark, data_dir), "conditions", "row_id"
    )
    return pairs_df.withColumnsRenamed(
        {"item_a": "condition_a", "item_b": "condition_b"}
    )


def condition_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster conditions into families based on repeated co-occurrence in trials."""
    clusters_df = cooccurrence.cluster_items(
        raw_records(spark, data_dir), "conditions", "row_id"
    )
    return clusters_df.withColumnRenamed("item", "condition")
