"""Weight rows so that each group of exact and near duplicates counts as roughly one text.

Uses MinHash LSH: each text gets several band hashes, each combining MinHash values of its five-word
shingles. Texts that share most shingles very likely share a bucket, so group sizes are estimated
from bucket sizes without generating pairs.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialsift.llm import corpus
from trialsift.llm.batches import (
    chunk_ranges,
    combine,
    split_letter_words,
    is_run_start,
    hash_words,
)
from trialsift.operators.skew import LookupTable
from trialsift.sources.workspace import materialize, stored

_SHINGLE_WORDS = 5

# Two texts share a bucket with probability 98% at 80% Jaccard similarity, and 1% at 20%.
_N_BANDS = 8
_MINHASHES_PER_BAND = 4


def with_near_duplicate_weight(texts: DataFrame) -> DataFrame:
    """Add the text's ``digest`` and a ``weight`` of 1 / the size of its largest LSH bucket.

    All rows are preserved. Texts with no letters, including nulls, form a single group.
    """
    texts = texts.withColumn("digest", corpus.text_digest())
    with_counts = LookupTable(_max_bucket_sizes(texts), ["digest"]).join(
        texts, "left", spread_by=["doc_id"]
    )
    return with_counts.withColumn("weight", 1 / F.coalesce("count", F.lit(1))).drop(
        "count"
    )


@stored
def _max_bucket_sizes(texts: DataFrame) -> DataFrame:
    """Return the largest bucket's row ``count`` for each ``digest`` in a shared bucket."""

    @F.arrow_udf("array<bigint>")
    def hash_bands(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_band_hashes(column[chunk]) for chunk in chunk_ranges(column)]
        )

    signatures = materialize(
        texts.select("doc_id", "digest", hash_bands("text").alias("marks"))
    )
    band_hashes = signatures.select(
        "doc_id", "digest", F.explode("marks").alias("mark")
    )
    shared_buckets = materialize(
        band_hashes.groupBy("mark").count().filter("count > 1")
    )
    with_counts = LookupTable(shared_buckets, ["mark"]).join(
        band_hashes, "inner", spread_by=["doc_id", "digest"]
    )
    return with_counts.groupBy("digest").agg(F.max("count").alias("count"))


def _compute_band_hashes(texts: pa.Array) -> pa.ListArray:
    """Return each text's LSH band hashes.

    Trailing shingles are truncated, so even a single-word text has a shingle.
    """
    words = split_letter_words(texts)
    shingles = hashes = hash_words(words)
    for shift in range(1, _SHINGLE_WORDS):
        shifted = np.zeros_like(hashes)
        shifted[:-shift] = hashes[shift:] * (
            words.owners[shift:] == words.owners[:-shift]
        )
        shingles = combine(shingles, shifted)

    seeds = np.arange(1, _N_BANDS * _MINHASHES_PER_BAND + 1, dtype=np.uint64)
    starts = np.flatnonzero(is_run_start(words.owners))
    has_words = words.counts > 0
    minhashes = np.repeat(seeds[:, None], len(texts), axis=1)
    for minhash_row, multiplier in zip(
        minhashes, combine(seeds, seeds) | 1, strict=True
    ):
        minhash_row[has_words] = np.minimum.reduceat(shingles * multiplier, starts)
    band_hashes = reduce(combine, minhashes.reshape(_MINHASHES_PER_BAND, _N_BANDS, -1))
    offsets = _N_BANDS * np.arange(len(texts) + 1, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, band_hashes.T.ravel().view(np.int64))
