"""Estimate the disclosure risk of terms from their co-occurrence with protected entities.

The information content of entity c is IC(c) = -log p(c). Observing term t reveals
PMI(c, t) = log p(c | t) / p(c) of it. The disclosure score is PMI / IC: 1 if the term never occurs
without the entity, and 0 if the two are independent (Sánchez and Batet, "C-sanitized: a privacy
model for document redaction and sanitization", 2016). Probabilities are computed over distinct texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.llm.corpus import extract_matches, text_digest, with_duplicate_weight
from trialsift.operators.skew import LookupTable, salted_join
from trialsift.sources.workspace import materialize, stored

# A term is a case-insensitive sequence of letters and digits.
TERM = r"[\p{L}\p{N}\p{M}]+"


@stored
def revealing_terms(
    docs: DataFrame,
    texts: DataFrame,
    mentions: DataFrame,
    min_disclosure: float,
    min_texts: int,
) -> DataFrame:
    """Return the maximum ``disclosure`` for each ``digest`` and ``term`` that meets the thresholds.

    ``docs`` is the full corpus. ``mentions`` maps each ``digest`` to its protected ``entity``
    values, and ``texts`` has one ``text`` row for each of those digests. A term must co-occur with
    an entity in at least ``min_texts`` texts; otherwise any rare word would appear to disclose an
    entity after a single co-occurrence.

    Terms that are too rare or too common to meet the thresholds, and entities that are too rare,
    are filtered out before terms are joined to entities. The result is materialized.
    """
    subjects = materialize(_group_subjects(mentions.distinct(), min_texts))
    max_mentions = subjects.agg(F.max("n_subject")).first()[0] or 1
    n_texts = docs.select(text_digest()).distinct().count() or 1

    def disclosure_score(n_cooccurrences: Column, n_subject: Column) -> Column:
        pmi = F.log(n_cooccurrences / F.col("n_term") * n_texts / n_subject)
        return F.round(F.try_divide(pmi, F.log(n_texts / n_subject)), 9)

    def can_meet_threshold(n_subject: Column) -> Column:
        max_frequency = F.pow(n_subject, min_disclosure) * n_texts ** (
            1 - min_disclosure
        )
        return F.col("n_term") <= F.ceil(max_frequency)

    by_term = _explode_terms(with_duplicate_weight(docs), "weight").groupBy("term")
    term_counts = by_term.agg(F.round(F.sum("weight")).cast("bigint").alias("n_term"))
    eligible_terms = term_counts.filter(
        (F.col("n_term") >= min_texts) & can_meet_threshold(F.lit(max_mentions))
    )
    context_terms = _explode_terms(
        materialize(texts.join(subjects, "digest", "left_semi")), "digest"
    )
    candidates = salted_join(
        context_terms, eligible_terms, ["term"], "inner", spread_by=["digest"]
    )
    pairs = materialize(
        candidates.join(subjects, "digest").filter(
            can_meet_threshold(F.col("n_subject"))
        )
    )

    cooccurrences = pairs.groupBy("subject", "n_subject", "term", "n_term").count()
    scored = cooccurrences.filter(F.col("count") >= min_texts).select(
        "subject",
        "term",
        disclosure_score(F.col("count"), F.col("n_subject")).alias("disclosure"),
    )
    risky_pairs = materialize(scored.filter(F.col("disclosure") >= min_disclosure))
    matches = LookupTable(risky_pairs, ["subject", "term"]).join(
        pairs, "inner", spread_by=["digest"]
    )
    return matches.groupBy("digest", "term").agg(
        F.max("disclosure").alias("disclosure")
    )


def _explode_terms(texts: DataFrame, passthrough_col: str) -> DataFrame:
    terms = F.array_distinct(extract_matches(F.lower("text"), TERM))
    return texts.select(passthrough_col, F.explode(terms).alias("term"))


def _group_subjects(mentions: DataFrame, min_texts: int) -> DataFrame:
    """Return the ``subject`` values for each ``digest``, with their text counts in ``n_subject``.

    Entities that occur in exactly the same texts are disclosed by the same terms, so they are
    grouped into one subject. A directory of thousands of addresses then costs no more than one.
    """
    subject_hash = F.bit_xor(F.xxhash64("digest")).alias("subject")
    entities = mentions.groupBy("entity").agg(
        subject_hash, F.count("*").alias("n_subject")
    )
    frequent_entities = LookupTable(
        materialize(entities.filter(F.col("n_subject") >= min_texts)), ["entity"]
    )
    return (
        frequent_entities.join(mentions, "inner", spread_by=["digest"])
        .drop("entity")
        .distinct()
    )
