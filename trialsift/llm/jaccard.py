"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

Similar pairs are found by dual-tree traversal of a ``signature_tree``. Its bitmaps saturate when
unrelated sets are merged, so the input is pruned and ordered to keep related sets together:

1. Identical sets are deduplicated to one representative.
2. Shingles unique to one set cannot overlap and are dropped, as are sets with too many of them to
   meet the threshold. Sampling a third of the shingles is enough to detect most such sets.
3. Prefix filtering: similar sets must share one of their rarest shingles. Sets connected this way
   form a zone, and the traversal prunes node pairs from different zones.

None of these steps causes false negatives. A first traversal over adjacent pages connects most of a
large near-duplicate group, so the full traversal can prune pairs within it without generating them.
Shingles are compared by 64-bit hashes.

All functions lowercase ASCII letters only. A text shorter than the shingle width yields one
shingle; a null, empty or blank text yields none and matches nothing. Other columns do not affect
matching, and empty input produces empty output.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.llm import batches, corpus
from trialsift.llm.corpus import ROW_KEY
from trialsift.llm.signature_tree import find_links, fits_adjacent_pages
from trialsift.operators.components import connected_components
from trialsift.operators.skew import LookupTable, salted_join
from trialsift.sources.workspace import materialize, stored

SHINGLE_WORDS = 5
MIN_PERCENT = 80

_SET_SCHEMA = "size bigint, digest binary, tokens array<bigint>"

# The prefilter samples this multiple of the fraction of shingles in which similar sets may differ.
_PREFILTER_MARGIN = 1.6


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    Two rows are connected if their shingle sets have a similarity of at least ``min_percent``.
    Duplicate rows are preserved, and null ids sort last.
    """
    groups = _with_group_representative(docs, shingle_words, min_percent)
    return groups.selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each of ``near_duplicate_groups``, with all columns."""
    groups = _with_group_representative(docs, shingle_words, min_percent).filter(
        "size > 0"
    )
    is_first = F.expr("key_id = first.key_id AND key_text = first.key_text").alias(
        "is_first"
    )
    key_counts = groups.groupBy(*ROW_KEY, is_first).count()
    duplicate_keys = materialize(key_counts.filter("NOT is_first OR count > 1"))
    unique_docs = corpus.anti_join_on_row_key(docs, duplicate_keys)

    representative_keys = duplicate_keys.filter("is_first")
    if representative_keys.isEmpty():
        return unique_docs
    exact_duplicates = corpus.join_on_row_key(
        corpus.wrap_in_struct(docs, *corpus.row_key()), representative_keys, "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(ROW_KEY).select("row.*"))


def similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return similar pairs as ``doc_id``, a later ``other_id`` and their exact ``similarity``.

    Rows with identical sets are paired only with the first of them, which represents them all in
    pairs between different sets. Every such pair is returned, so prefer ``near_duplicate_groups``
    for corpora with large near-duplicate groups.
    """
    rows, distinct_sets, zoned_sets = _prepare_corpus(docs, shingle_words, min_percent)
    edges = find_links(zoned_sets, min_percent, spanning=False)
    for side, other_side in [("left", "right"), ("right", "left")]:
        node_metadata = distinct_sets.select(
            "node", F.struct(*ROW_KEY, "doc_id", "size")
        ).toDF(side, side[0])
        edges = LookupTable(node_metadata, [side]).join(
            edges, "inner", spread_by=[other_side]
        )
    near_pairs = edges.selectExpr(
        "least(l, r).doc_id AS doc_id",
        "greatest(l, r).doc_id AS other_id",
        "overlap / (l.size + r.size - overlap) AS similarity",
    )
    representatives = distinct_sets.select("digest", _row_identifier().alias("first"))
    exact_pairs = salted_join(
        rows, representatives, ["digest"], "inner", ["node"]
    ).filter("node != first.node")
    return near_pairs.union(exact_pairs.select("first.doc_id", "doc_id", F.lit(1.0)))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``width``-word shingles."""
    words = batches.split_words(pc.ascii_lower(texts))
    # Zero padding separates consecutive texts and completes the shingle of a short text.
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners] = batches.hash_words(
        words
    )
    shingles = padded
    for offset in range(1, width):
        shingles = batches.combine(shingles[:-1], padded[offset:])

    start = 0
    for n_words in words.counts.tolist():
        sorted_hashes = np.sort(
            shingles[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        yield sorted_hashes[batches.is_run_start(sorted_hashes)]
        start += n_words + width


def _with_shingle_sets(texts: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, ``digest`` and sampled ``tokens``.

    The sample contains the hashes in the lowest ``share`` of the hash range.
    """
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def compute_shingles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.text_chunks(record_batches):
            sets = list(shingle_sets(chunk["text"], width))
            samples = [
                tokens[: tokens.searchsorted(max_hash, "right")] for tokens in sets
            ]
            set_cols = {
                "size": [len(tokens) for tokens in sets],
                "digest": [xxhash.xxh3_128_digest(tokens) for tokens in sets],
                "tokens": pa.array(
                    [tokens.view(np.int64) for tokens in samples], pa.list_(pa.int64())
                ),
            }
            passthrough_cols = {
                name: chunk[name] for name in chunk.column_names if name != "text"
            }
            yield pa.record_batch(passthrough_cols | set_cols)

    passthrough_schema = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(compute_shingles, f"{passthrough_schema}, {_SET_SCHEMA}")


class _Corpus(NamedTuple):
    """Materialized shingle set tables, each with a ``node`` id and the set's ``size``."""

    rows: DataFrame  # id, row key and set ``digest`` for every input row
    classes: (
        DataFrame  # the same columns for the first row of each distinct, non-empty set
    )
    zoned: DataFrame  # shared ``tokens`` and ``zone`` for each candidate set


def _row_identifier() -> Column:
    """Return a struct that uniquely identifies a row and sorts by its id."""
    return F.struct(*ROW_KEY, "doc_id", "node")


def _prepare_corpus(docs: DataFrame, width: int, min_percent: int) -> _Corpus:
    texts = corpus.select_keyed_texts(docs)
    sampled_sets = _with_shingle_sets(
        texts, width, share=_PREFILTER_MARGIN * (1 - min_percent / 100)
    )
    # Materialize the generated ids so that task retries cannot reassign them.
    rows = materialize(sampled_sets.withColumn("node", F.monotonically_increasing_id()))
    by_set = rows.filter("size > 0").groupBy("digest", "size")
    representatives = by_set.agg(F.min(_row_identifier()).alias("first"))
    distinct_sets = materialize(representatives.select("digest", "size", "first.*"))

    candidates = materialize(_prefilter_candidates(rows, distinct_sets, min_percent))
    candidate_texts = corpus.join_on_row_key(texts, candidates, "inner").select(
        "node", "text"
    )
    zoned_sets = _with_zones(
        _with_shingle_sets(candidate_texts.dropDuplicates(["node"]), width), min_percent
    )
    return _Corpus(
        rows.drop("tokens"),
        distinct_sets,
        zoned_sets.withColumn("group", F.col("node")),
    )


@stored
def _with_group_representative(
    docs: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return each row's ``doc_id``, row key, set ``size`` and group representative (``first``)."""
    rows, distinct_sets, zoned_sets = _prepare_corpus(docs, width, min_percent)
    components = _similar_components(zoned_sets, min_percent)
    row_id = _row_identifier()
    members = materialize(distinct_sets.join(components, "node"))
    representatives = materialize(
        members.groupBy("component").agg(F.min(row_id).alias("first"))
    )
    matched = LookupTable(representatives, ["component"]).join(
        members, "inner", ["node"]
    )
    singletons = distinct_sets.join(components, "node", "left_anti").withColumn(
        "first", row_id
    )
    digest_lookup = matched.select("digest", "first").union(
        singletons.select("digest", "first")
    )
    joined = salted_join(rows, digest_lookup, ["digest"], "left", spread_by=["node"])
    return joined.withColumn("first", F.coalesce("first", row_id))


def _prefilter_candidates(
    rows: DataFrame, distinct_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the row key and ``node`` of distinct sets not ruled out by their sampled tokens."""
    distinct_rows = LookupTable(distinct_sets.select("node"), ["node"]).join(
        rows, "left_semi", ["node"]
    )
    tokens = distinct_rows.select("node", F.explode("tokens").alias("token"))
    token_counts = tokens.groupBy("token").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    unshared_counts = (
        token_counts.filter("n = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_private"))
    )
    set_stats = distinct_sets.join(unshared_counts, "node", "left")
    max_overlap = F.col("size") - F.coalesce("n_private", F.lit(0))
    return set_stats.filter(100 * max_overlap >= min_percent * F.col("size")).select(
        *ROW_KEY, "node"
    )


@stored
def _with_zones(sets: DataFrame, min_percent: int) -> DataFrame:
    filtered_sets = _filter_shared_tokens(sets, min_percent)
    return filtered_sets.join(_assign_zones(filtered_sets, min_percent), "node")


@stored
def _filter_shared_tokens(sets: DataFrame, min_percent: int) -> DataFrame:
    """Keep only shared ``tokens``, rarest first, and drop sets with too few of them to match."""
    tokens = materialize(sets).select(
        "node", "size", F.explode("tokens").alias("token")
    )
    frequencies = tokens.groupBy("token").count().filter("count > 1")
    shared_tokens = salted_join(
        tokens, frequencies, ["token"], "inner", spread_by=["node"]
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    filtered_sets = shared_tokens.groupBy("node", "size").agg(
        sorted_tokens.alias("tokens")
    )
    return filtered_sets.filter(
        100 * F.size("tokens").cast("bigint") >= min_percent * F.col("size")
    )


def _assign_zones(sets: DataFrame, min_percent: int) -> DataFrame:
    """Assign a ``zone`` to each candidate ``node`` using prefix filtering.

    An overlap of k tokens cannot fit within a set's last k - 1, so the rarest token shared by two
    similar sets must be in the prefix of both.
    """
    min_overlap = F.expr(f"({min_percent} * size + 99) DIV 100").cast("int")
    prefix = F.slice("tokens", 1, F.size("tokens") - min_overlap + 1)
    postings = sets.select("node", F.explode(prefix).alias("token"))
    hubs = postings.groupBy("token").agg(
        F.min("node").alias("hub"), F.count("*").alias("n")
    )
    hub_edges = salted_join(
        postings, hubs.filter("n > 1"), ["token"], "inner", spread_by=["node"]
    )
    edges = hub_edges.filter("node != hub").select("node", "hub").distinct()
    return connected_components(edges).toDF("node", "zone")


def _similar_components(zoned_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that is similar to another."""
    adjacent_edges = find_links(zoned_sets, min_percent, adjacent_only=True)
    components = connected_components(adjacent_edges.drop("overlap"))

    group_id = F.coalesce("component", "node")
    grouped = zoned_sets.join(components, "node", "left").withColumn("group", group_id)
    zone_status = grouped.groupBy("zone").agg(
        (F.min("group") != F.max("group")).alias("divided")
    )
    unresolved_zones = zone_status.join(fits_adjacent_pages(zoned_sets), "zone").filter(
        "divided AND NOT compact"
    )
    unresolved_zones = materialize(unresolved_zones.select("zone"))
    if unresolved_zones.isEmpty():
        return components
    remaining_sets = materialize(
        LookupTable(unresolved_zones, ["zone"]).join(grouped, "left_semi", ["node"])
    )
    remaining_edges = find_links(remaining_sets, min_percent)
    return connected_components(components.union(remaining_edges.drop("overlap")))
