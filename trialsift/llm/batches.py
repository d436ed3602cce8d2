"""Helpers for tokenizing Arrow batches of texts inside a task, a few megabytes at a time."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task processes this much text at once, plus one document; its arrays are about 30x that size.
CHUNK_BYTES = 2 * 2**20

_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

# Maps an array of words to a boolean mask of the ones to keep.
WordPredicate = Callable[[pa.Array], pa.BooleanArray]


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order."""

    distinct: pa.Array
    codes: np.ndarray  # each word's index in ``distinct``
    owners: np.ndarray  # index of each word's source text
    counts: np.ndarray  # word count of each text


def chunk_ranges(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    for start, stop in pairwise([*np.flatnonzero(is_run_start(chunk_ids)), len(texts)]):
        yield slice(start, stop)
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the size of their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_ranges(batch["text"], chunk_bytes):
            yield batch[row_slice]


def split_words(texts: pa.Array, predicate: WordPredicate | None = None) -> Words:
    """Split texts into words on ASCII whitespace. A null text has no words.

    Words that fail ``predicate`` are dropped, but are still included in ``counts``.
    """
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    non_empty = pc.not_equal(tokens, "")
    words = tokens.filter(non_empty)
    text_indices = pc.list_parent_indices(token_lists).filter(non_empty)
    counts = np.bincount(text_indices.to_numpy(), minlength=len(texts))
    if predicate:
        mask = predicate(words)
        words = words.filter(mask)
        text_indices = text_indices.filter(mask)
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy(), counts
    )


def split_letter_words(
    texts: pa.Array, predicate: WordPredicate | None = None
) -> Words:
    """Split texts into lowercase words on ASCII whitespace, digits and punctuation."""
    lower = pc.utf8_lower(texts.fill_null(""))
    _, offsets, data = lower.buffers()
    cleaned_data = pa.py_buffer(
        data.to_pybytes().translate(_ASCII_NON_LETTERS_TO_SPACE)
    )
    cleaned_texts = pa.Array.from_buffers(
        lower.type, len(lower), [None, offsets, cleaned_data]
    )
    return split_words(cleaned_texts, predicate)


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit hash of every word that is stable across tasks."""
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[words.codes]


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of 64-bit values."""
    # The increment and the multipliers of the SplitMix64 generator.
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def positions_within_groups(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, given the lengths of consecutive groups."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
