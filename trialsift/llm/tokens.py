"""Tokenize documents and split the token ids into pieces that each fit one training sequence."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from trialsift.llm.batches import positions_within_groups, split_words, text_chunks

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ID_LIST_TYPE = pa.list_(pa.uint32())

_CHUNK_BYTES = 4 * 2**20
_REMEMBERED_WORDS = 750_000
_WORDS_PER_CALL = 256
_WHITESPACE_PROBE = "  Two words,\tthen\r\n\n3  more. "


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and token ``ids`` for each document piece.

    Each text is encoded with the tokenizers library, without adding special tokens, and terminated
    with ``eos_token_id``. Only documents over ``max_tokens`` are split, into full pieces and a
    remainder. Ids are little-endian 32-bit integers. Null or empty text yields only the EOS token,
    duplicate rows are each tokenized, and other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    use_word_cache = _is_whitespace_invariant(tokenizer)
    if use_word_cache:
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
    # Workers reuse broadcast values across tasks, so the word cache persists between tasks too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, cache = broadcast_state.value
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            texts = chunk["text"]
            ids, lengths = (
                _encode_with_word_cache(texts, encoder, cache)
                if use_word_cache
                else _encode_texts(texts, encoder)
            )
            ids_with_eos = np.insert(ids, np.cumsum(lengths), eos_token_id).astype(
                TOKEN_ID_DTYPE, copy=False
            )
            yield _split_into_pieces(
                chunk["doc_id"], ids_with_eos, lengths + 1, max_tokens
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize, _PIECE_SCHEMA
    )


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32
    )


def _is_whitespace_invariant(tokenizer: Tokenizer) -> bool:
    """Check whether per-word and full-text encoding match, so token ids can be cached by word."""
    per_word_ids = np.concatenate(
        [_encode(tokenizer, word) for word in _WHITESPACE_PROBE.split()]
    )
    return np.array_equal(per_word_ids, _encode(tokenizer, _WHITESPACE_PROBE))


def _encode_texts(
    texts: pa.Array, tokenizer: Tokenizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the token count of each text."""
    encoded = [_encode(tokenizer, text or "") for text in texts.to_pylist()]
    return np.concatenate(encoded), np.array([len(ids) for ids in encoded])


def _encode_with_word_cache(
    texts: pa.Array, tokenizer: Tokenizer, cache: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_encode_texts``, but encode only the words missing from the LRU cache."""
    words = split_words(texts)
    cached_words = cache.get("words", words.distinct[:0])
    cached_ids = cache.get("ids", pa.array([], _ID_LIST_TYPE))
    distinct_indices = (
        pc.index_in(cached_words, words.distinct).fill_null(-1).to_numpy()
    )
    is_hit = distinct_indices >= 0

    source_indices = np.full(len(words.distinct), -1)
    source_indices[distinct_indices[is_hit]] = np.flatnonzero(is_hit)
    miss_indices = np.flatnonzero(source_indices < 0)
    source_indices[miss_indices] = len(cached_words) + np.arange(len(miss_indices))
    new_ids = _encode_words(words.distinct.take(miss_indices), tokenizer)
    distinct_ids = pa.concat_arrays([cached_ids, new_ids]).take(source_indices)

    retained_indices = np.flatnonzero(~is_hit)[
        : max(_REMEMBERED_WORDS - len(source_indices), 0)
    ]
    cache.update(
        words=pa.concat_arrays([words.distinct, cached_words.take(retained_indices)]),
        ids=pa.concat_arrays([distinct_ids, cached_ids.take(retained_indices)]),
    )
    per_word_ids = distinct_ids.take(words.codes)
    lengths = np.bincount(
        words.owners, per_word_ids.value_lengths().to_numpy(), len(texts)
    )
    return per_word_ids.flatten().to_numpy(), lengths.astype(np.int64)


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    """Return the token ids of each word, encoding in batches with a newline token as delimiter."""
    batches = [
        words[start : start + _WORDS_PER_CALL]
        for start in range(0, len(words), _WORDS_PER_CALL)
    ]
    batch_texts = ["\n".join([*batch.to_pylist(), ""]) for batch in batches]
    ids = np.concatenate([_encode(tokenizer, text) for text in batch_texts or [""]])
    is_delimiter = ids == tokenizer.token_to_id("\n")
    end_offsets = np.flatnonzero(is_delimiter) - np.arange(len(words))
    return pa.ListArray.from_arrays(
        np.append(0, end_offsets).astype(np.int32), ids[~is_delimiter]
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(lengths)), n_pieces)
    piece_indices = positions_within_groups(n_pieces)
    piece_lengths = np.minimum(
        lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    offsets = np.append(0, np.cumsum(piece_lengths) * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )
