"""Assign topics to rows by matching search terms against their text."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.functions.columns import col, cols, is_non_empty
from trialsift.functions.text import contains_any
from trialsift.operators.skew import LookupTable
from trialsift.sources.workspace import materialize

# Up to this many terms are inlined in the query plan and checked against every row.
MAX_INLINE_TERMS = 64
_GRAM_LENGTH = 4


def match_topics(
    df: DataFrame,
    text_col: str,
    terms: DataFrame,
    keep: Sequence[str],
    max_inline_terms: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """Return the ``keep`` columns, which must uniquely identify a row, once per matching ``topic``.

    ``terms`` has ``topic`` and ``term`` columns; rows missing either are ignored. Matching is
    literal and case-sensitive. Short term lists are evaluated inline during the scan. Longer
    lists use an n-gram join, so each text is checked only against terms it shares an n-gram with.
    """
    terms = _filter_valid_terms(terms)
    term_rows = terms.take(max_inline_terms + 1)
    if len(term_rows) > max_inline_terms:
        return _match_by_join(df, text_col, terms, keep)
    terms_by_topic = defaultdict(set)
    for topic, term in term_rows:
        terms_by_topic[topic].add(term)
    matches = [
        F.when(contains_any(text_col, sorted(terms_by_topic[topic])), topic)
        for topic in terms_by_topic
    ]
    topics = F.explode(F.array(*matches).cast("array<string>")).alias("topic")
    return df.select(*cols(keep), topics).filter(F.col("topic").isNotNull())


def count_term_matches(
    df: DataFrame, text_col: str, terms: DataFrame, id_col: str
) -> DataFrame:
    """Count matching rows per ``topic`` and ``term`` as ``n_rows``, including zero counts."""
    terms = _filter_valid_terms(terms).distinct()
    terms_as_topics_df = terms.withColumn("topic", F.col("term"))
    matches_df = match_topics(df, text_col, terms_as_topics_df, keep=[id_col])
    counts_df = matches_df.groupBy(F.col("topic").alias("term")).agg(
        F.count("*").alias("n_rows")
    )
    return (
        terms.join(counts_df, "term", "left")
        .select("topic", "term", "n_rows")
        .fillna(0)
    )


def _filter_valid_terms(terms: DataFrame) -> DataFrame:
    return terms.filter(is_non_empty("topic") & is_non_empty("term")).select(
        "topic", "term"
    )


def _explode_ngrams(text_col: str, lengths: Iterable[int]) -> Column:
    """Explode a string into its distinct character n-grams of the given lengths."""
    ngrams = [
        F.regexp_extract_all(col(text_col), F.lit(f"(?s)(?=(.{{{n}}}))"), 1)
        for n in lengths
    ]
    return F.explode(F.array_distinct(F.concat(*ngrams))).alias("_gram")


def _match_by_join(
    df: DataFrame, text_col: str, terms: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Index each term by its rarest n-gram among all terms, then probe with each text's n-grams."""
    ngrams_df = terms.select("topic", "term", _explode_ngrams("term", [_GRAM_LENGTH]))
    rarest_ngram = F.min(F.struct("count", "_gram"))["_gram"].alias("_gram")
    long_terms_df = (
        ngrams_df.join(ngrams_df.groupBy("_gram").count(), "_gram")
        .groupBy("topic", "term")
        .agg(rarest_ngram)
    )
    short_terms_df = terms.filter(F.length("term") < _GRAM_LENGTH).select(
        "topic", "term", "term"
    )
    index_df = materialize(long_terms_df.union(short_terms_df))

    lengths = index_df.agg(F.collect_set(F.length("_gram"))).first()[0]
    probe_df = df.select(
        *cols(keep), col(text_col).alias("_text"), _explode_ngrams(text_col, lengths)
    )
    candidates_df = LookupTable(index_df, ["_gram"]).join(
        probe_df, "inner", spread_by=keep
    )
    return (
        candidates_df.filter(F.contains("_text", "term"))
        .select(*cols(keep), "topic")
        .distinct()
    )
