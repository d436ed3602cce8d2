"""Similarity self-join of token sets using dual-tree traversal of a signature tree.

The tree is split into pages with a bounded number of entries, and each level is stored as a table.
Leaf pages hold sets; internal pages hold the merged signatures of their child pages. The traversal
maintains a table of candidate page pairs that may still contain a link. A task traverses both
subtrees of a pair to produce the next level's candidate pairs or, at the leaves, the set pairs to
verify exactly. No task needs more than two pages at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.llm import signatures
from trialsift.operators.ordering import with_position
from trialsift.sources.workspace import materialize, stored

PAGE_ENTRIES = 128

# Minimum weight of a set in tokens, so a leaf page is bounded in both set count and token count.
_TOKENS_PER_ENTRY = 512
_PAIRS_SCHEMA = "left bigint, right bigint, overlap bigint"


@stored
def find_links(
    sets: DataFrame,
    min_percent: int,
    spanning: bool = True,
    adjacent_only: bool = False,
) -> DataFrame:
    """Return a materialized table of similar ``left`` and ``right`` nodes and their ``overlap``.

    Each row of ``sets`` has a ``node``, its set ``size``, the ``tokens`` it shares with other sets,
    and the ``zone`` and ``group`` labels described in ``signatures``. With ``spanning``, pairs
    already known to be connected are skipped, leaving just enough links to connect all similar
    sets. With ``adjacent_only``, each page is compared only with itself and the next page, which is
    fast but may miss links.
    """
    levels = _build_tree(sets)
    pairs = sets.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS left", "id AS right"
    )
    for pages in reversed(levels[1:]):
        pairs = materialize(_descend(pairs, pages, min_percent, spanning))
        if adjacent_only:
            pairs = pairs.filter("right - left <= 1")
    return _descend(pairs, levels[0], min_percent, spanning)


def fits_adjacent_pages(sets: DataFrame) -> DataFrame:
    """Flag each ``zone`` as ``compact`` if it is small enough to fit within adjacent pages."""
    is_compact = F.sum(_entry_weight()) <= PAGE_ENTRIES * _TOKENS_PER_ENTRY
    return sets.groupBy("zone").agg(is_compact.alias("compact"))


def _entry_weight() -> Column:
    """Return a set's weight in a leaf page, capped at one full page so no page is left empty."""
    weight = F.greatest(F.size("tokens"), F.lit(_TOKENS_PER_ENTRY))
    return F.least(weight, F.lit(PAGE_ENTRIES * _TOKENS_PER_ENTRY))


def _build_tree(sets: DataFrame) -> list[DataFrame]:
    """Build one table of ``page`` and ``entries`` per tree level, from the leaves to the root."""

    @F.arrow_udf("binary")
    def compute_signatures(
        zone: pa.Array, group: pa.Array, size: pa.Array, tokens: pa.Array
    ) -> pa.Array:
        token_sets = (token_set.values.to_numpy() for token_set in tokens)
        labels = (column.to_numpy() for column in (zone, group, size))
        return pa.array(list(map(signatures.sign, *labels, token_sets)), pa.binary())

    @F.arrow_udf("binary")
    def merge_signatures(pages: pa.Array) -> pa.Array:
        merged = (
            signatures.merge(_decode_signatures(page.values), len(page))
            for page in pages
        )
        return pa.array([signature.tobytes() for signature in merged], pa.binary())

    # Similar sets tend to share a minimum token, so sorting by it keeps node bitmaps sparse.
    min_token = F.array_min("tokens").alias("token")
    keyed = sets.select(
        "zone", "group", min_token, "size", "node", _entry_weight().alias("room")
    )
    positioned = with_position(keyed, keyed.columns[:-1], weight=F.col("room"))
    page = F.expr(f"position DIV {PAGE_ENTRIES * _TOKENS_PER_ENTRY}").alias("page")
    leaves = sets.join(positioned.select("node", page), "node").select(
        "page",
        "node",
        compute_signatures("zone", "group", "size", "tokens").alias("signature"),
        "tokens",
    )
    levels = [_build_pages(leaves)]
    while levels[-1].count() > 1:
        parents = levels[-1].select(
            F.expr(f"page DIV {PAGE_ENTRIES}").alias("page"),
            F.col("page").alias("node"),
            merge_signatures("entries.signature").alias("signature"),
        )
        levels.append(_build_pages(parents))
    return levels


def _build_pages(entries: DataFrame) -> DataFrame:
    entry = F.struct(*entries.drop("page").columns)
    pages = entries.groupBy("page").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return materialize(pages)


def _descend(
    pairs: DataFrame, pages: DataFrame, min_percent: int, spanning: bool
) -> DataFrame:
    """Expand page pairs into candidate entry pairs, keeping only verified pairs at the leaves."""

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            is_same_page, left, right = row[0].as_py(), row[1].values, row[2].values
            page_signatures = [
                _decode_signatures(page.field("signature")) for page in (left, right)
            ]
            i, j = signatures.find_candidate_pairs(
                *page_signatures, is_same_page, min_percent
            )
            overlaps = np.zeros(len(i), np.int64)
            if "tokens" in left.type.names:
                overlaps = _verify_candidates(left, right, i, j, min_percent, spanning)
                i, j, overlaps = (column[overlaps > 0] for column in (i, j, overlaps))
            endpoints = [left.field("node").take(i), right.field("node").take(j)]
            yield pa.record_batch(
                [*endpoints, pa.array(overlaps)], ["left", "right", "overlap"]
            )

    left_pages, right_pages = (
        pages.toDF(side, f"{side}_page") for side in ("left", "right")
    )
    joined = pairs.join(left_pages, "left").join(right_pages, "right")
    return joined.selectExpr("left = right", "left_page", "right_page").mapInArrow(
        traverse, _PAIRS_SCHEMA
    )


def _decode_signatures(encoded: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(encoded.to_pylist()), signatures.SIGNATURE)


def _verify_candidates(
    left: pa.StructArray,
    right: pa.StructArray,
    i: np.ndarray,
    j: np.ndarray,
    min_percent: int,
    spanning: bool,
) -> np.ndarray:
    """Return each pair's overlap, or 0 if it is below the Jaccard threshold or within one group."""
    left_sigs = _decode_signatures(left.field("signature"))
    right_sigs = _decode_signatures(right.field("signature"))
    left_groups = left_sigs["first_group"].copy()
    right_groups = right_sigs["first_group"].copy()
    total_sizes = left_sigs["min_size"][i] + right_sigs["min_size"][j]
    left_sets = left.field("tokens")
    right_sets = right.field("tokens")
    overlaps = np.zeros(len(i), np.int64)
    for pair_idx, (left_idx, right_idx) in enumerate(
        zip(i.tolist(), j.tolist(), strict=True)
    ):
        left_group = left_groups[left_idx]
        right_group = right_groups[right_idx]
        if left_group == right_group:
            continue
        tokens = (
            left_sets[left_idx].values.to_numpy(),
            right_sets[right_idx].values.to_numpy(),
        )
        overlap = len(np.intersect1d(*tokens, assume_unique=True))
        if 100 * overlap < min_percent * (total_sizes[pair_idx] - overlap):
            continue
        overlaps[pair_idx] = overlap
        if spanning:
            left_groups[left_groups == right_group] = left_group
            right_groups[right_groups == right_group] = left_group
    return overlaps
