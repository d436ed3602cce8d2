"""Column expressions and joins shared by all document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.operators.skew import LookupTable, fits_broadcast
from trialsift.sources.workspace import materialize

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Results are joined to rows on id and text hash, so a null or duplicate id cannot mix up two texts.
ROW_KEY = ["key_id", "key_text"]
ROW_KEY_SCHEMA = "key_id bigint, key_text bigint"
_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_digest() -> Column:
    """Return the SHA-256 of the text, which identifies a group of exact duplicates."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping matches of a pattern, left to right, as an array."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if used in a loop over an array."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def row_key() -> list[Column]:
    """Build the ``ROW_KEY`` columns, which sort in ``doc_id`` order with nulls last."""
    key_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID))
    return [key_id.alias("key_id"), F.xxhash64(text_or_empty()).alias("key_text")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the row key and a non-null ``text``."""
    return docs.select(
        F.col("doc_id").cast("bigint"), *row_key(), text_or_empty().alias("text")
    )


def wrap_in_struct(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return docs.select(F.struct("*").alias("row"), *extra_columns)


def join_on_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join materialized results, one per row key, to documents without sorting the documents.

    Uses a broadcast join if the results' measured size is small, and a shuffle hash join otherwise.
    """
    strategy = "broadcast" if fits_broadcast(results) else "shuffle_hash"
    return docs.join(results.hint(strategy), ROW_KEY, how)


def anti_join_on_row_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose row key is in the materialized ``excluded``, keeping all columns."""
    remaining = join_on_row_key(
        wrap_in_struct(docs, *row_key()), excluded.select(ROW_KEY), "left_anti"
    )
    return remaining.select("row.*")


def with_duplicate_weight(texts: DataFrame) -> DataFrame:
    """Add the text's ``digest`` and a ``weight`` that sums to 1 per group of exact duplicates."""
    texts = texts.withColumn("digest", text_digest())
    duplicate_counts = materialize(texts.groupBy("digest").count().filter("count > 1"))
    with_counts = LookupTable(duplicate_counts, ["digest"]).join(
        texts, "left", spread_by=["doc_id"]
    )
    return with_counts.withColumn("weight", 1 / F.coalesce("count", F.lit(1))).drop(
        "count"
    )
