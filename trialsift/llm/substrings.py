"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

1. ``recompression`` assigns an anchor to each word window. Consecutive windows with the same anchor
   form a span, and only one row per span is shuffled. A span whose anchor occurs once is unique.
2. If all spans that share an anchor have identical content, all their windows are duplicates.
3. Spans of the remaining shared anchors are ambiguous and are compared window by window.

Spans are compared only within an anchor, so 64-bit hashes suffice. Windows are compared across the
whole corpus and use 128-bit hashes to avoid collisions. All counts use map-side aggregation and the
anchor join is salted, so a passage can occur in any number of documents without causing skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialsift.llm import corpus
from trialsift.llm.batches import (
    Words,
    positions_within_groups,
    split_words,
    text_chunks,
    hash_words,
)
from trialsift.llm.corpus import ROW_KEY, ROW_KEY_SCHEMA
from trialsift.llm.recompression import find_anchor_runs
from trialsift.operators.skew import salted_join
from trialsift.sources.workspace import materialize, stored

WINDOW_WORDS = 35

_ANCHOR_RUNS_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, first int, n_windows int, anchor bigint, content bigint"
)
_WINDOWS_SCHEMA = f"{ROW_KEY_SCHEMA}, first int, content binary"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text string"

_CHUNK_BYTES = 2**19

# Most documents have candidate spans, so never broadcast them. A hash join avoids sorting the texts.
_SHUFFLE_HASH_HINT = "shuffle_hash"


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for each row.

    A word is removed if any window of ``window_words`` words containing it also occurs elsewhere in
    the input, in the same document or another. All occurrences are removed, including the first.
    Words are compared without normalization, and the remaining words are joined by single spaces.

    Null text is treated as empty, and texts shorter than a window keep all their words. Repeated
    rows count as duplicates. Other columns are ignored, and empty input produces empty output.
    """
    texts = corpus.select_keyed_texts(docs)
    texts_with_spans = texts.join(
        _verify_candidate_spans(texts, window_words).hint(_SHUFFLE_HASH_HINT),
        ROW_KEY,
        "left",
    )
    return texts_with_spans.mapInArrow(
        partial(_remove_duplicate_spans, width=window_words), _RESULT_SCHEMA
    )


@stored
def _find_candidate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Collect shared-anchor spans (``suspect``) and the ambiguous subset (``doubtful``) by row key."""
    spans = materialize(
        texts.mapInArrow(
            partial(_extract_anchor_spans, width=width), _ANCHOR_RUNS_SCHEMA
        )
    )
    anchor_stats = spans.groupBy("anchor").agg(
        F.count("*").alias("n"),
        (F.min("content") != F.max("content")).alias("in_doubt"),
    )
    shared_anchors = materialize(anchor_stats.filter("n > 1").drop("n"))
    candidates = salted_join(
        spans, shared_anchors, ["anchor"], "inner", [*ROW_KEY, "first"]
    )
    span = F.struct("first", "n_windows")
    return candidates.groupBy(ROW_KEY).agg(
        F.collect_set(span).alias("suspect"),
        F.collect_set(F.when(F.col("in_doubt"), span)).alias("doubtful"),
    )


@stored
def _verify_candidate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return candidate spans (``suspect``) and their unique windows (``cleared``) by row key."""
    candidates = _find_candidate_spans(texts, width)
    ambiguous_spans = candidates.filter(F.size("doubtful") > 0).drop("suspect")
    windows = texts.join(ambiguous_spans.hint(_SHUFFLE_HASH_HINT), ROW_KEY).mapInArrow(
        partial(_extract_ambiguous_windows, width=width), _WINDOWS_SCHEMA
    )
    # min() carries a unique window's location through the aggregation, which avoids a join back.
    location_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "first")]
    unique_windows = (
        windows.groupBy("content")
        .agg(F.count("*").alias("n"), *location_aggs)
        .filter("n = 1")
    )
    unique_starts = unique_windows.groupBy(ROW_KEY).agg(
        F.collect_list("first").alias("cleared")
    )
    return candidates.drop("doubtful").join(unique_starts, ROW_KEY, "left")


def _extract_anchor_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        words = split_words(chunk["text"])
        positions = positions_within_groups(words.counts)
        is_window_start = positions + width <= words.counts[words.owners]
        if not is_window_start.any():
            continue
        hashes = hash_words(words)
        spans = find_anchor_runs(hashes, is_window_start, width)
        hash_slices = _iter_hash_slices(
            hashes, spans.first, spans.n_windows + width - 1
        )
        yield _with_row_key(
            chunk,
            words.owners[spans.first],
            first=positions[spans.first].astype(np.int32),
            n_windows=spans.n_windows.astype(np.int32),
            anchor=spans.anchor.view(np.int64),
            content=np.fromiter(
                map(xxhash.xxh3_64_intdigest, hash_slices), np.uint64
            ).view(np.int64),
        )


def _extract_ambiguous_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"])
        starts = _window_starts(chunk["doubtful"], words)
        hash_slices = _iter_hash_slices(hash_words(words), starts, width)
        yield _with_row_key(
            chunk,
            words.owners[starts],
            first=positions_within_groups(words.counts)[starts].astype(np.int32),
            content=pa.array(map(xxhash.xxh3_128_digest, hash_slices), pa.binary()),
        )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"])
        is_duplicate_start = np.zeros(len(words.codes), bool)
        is_duplicate_start[_window_starts(chunk["suspect"], words)] = True
        unique_starts = chunk["cleared"]
        is_duplicate_start[
            _text_word_offsets(unique_starts, words)
            + unique_starts.flatten().to_numpy()
        ] = False
        positions = np.arange(len(is_duplicate_start))
        keep_mask = positions >= np.maximum.accumulate(
            np.where(is_duplicate_start, positions + width, 0)
        )

        n_kept = np.bincount(words.owners[keep_mask], minlength=len(chunk))
        offsets = np.append(0, np.cumsum(n_kept)).astype(np.int32)
        word_lists = pa.ListArray.from_arrays(
            offsets, words.distinct.take(words.codes[keep_mask])
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - n_kept,
                "text": pc.binary_join(word_lists, pa.scalar(" ", words.distinct.type)),
            }
        )


def _with_row_key(
    chunk: pa.RecordBatch, row_indices: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: chunk[name].take(row_indices) for name in ROW_KEY} | columns
    )


def _text_word_offsets(lists: pa.ListArray, words: Words) -> np.ndarray:
    """Given one list per text, return the word offset of each element's text within the chunk."""
    return (np.cumsum(words.counts) - words.counts)[
        pc.list_parent_indices(lists).to_numpy()
    ]


def _window_starts(spans: pa.ListArray, words: Words) -> np.ndarray:
    """Expand each text's spans into window start positions, as word offsets within the chunk."""
    first, n_windows = (field.to_numpy() for field in spans.flatten().flatten())
    return np.repeat(
        _text_word_offsets(spans, words) + first, n_windows
    ) + positions_within_groups(n_windows)


def _iter_hash_slices(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> Iterator[memoryview]:
    view = memoryview(hashes)
    ranges = zip(starts.tolist(), (starts + lengths).tolist())
    return (view[start:end] for start, end in ranges)
