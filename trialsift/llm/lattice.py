"""Subword segmentation lattices and the forward-backward algorithm over them."""

import base64
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from trialsift.llm.batches import is_run_start, positions_within_groups

# Words are split into parts of this size to bound the sequential steps. No piece spans two parts.
_PART_BYTES = 256


class Vocabulary:
    """A trie of byte-string pieces with vectorized traversal. Must include all 256 single bytes."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        if any(bytes([byte]) not in piece_ids for byte in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.size = len(pieces)
        self.piece_at = np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self._steps = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Read a tiktoken rank file, which has a base64 piece and its rank on each line."""
        lines = Path(path).read_bytes().splitlines()
        return cls(
            [piece for line in lines if (piece := base64.b64decode(line.split()[0]))]
        )

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the next byte, or the root (0) if there is none."""
        return self._steps.get_indexer(nodes * 256 + next_bytes) + 1


class Lattice:
    """A lattice over space-prefixed words, with a node per byte boundary and an edge per piece.

    Probabilities are in log space, with one row per piece and one column per model.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        prefixed_words = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        lengths = pc.binary_length(prefixed_words).to_numpy()
        data = np.frombuffer(prefixed_words.buffers()[2], np.uint8, lengths.sum())
        offsets = (positions_within_groups(lengths) % _PART_BYTES).astype(np.uint16)
        is_part_start = offsets == 0
        is_part_end = np.roll(is_part_start, -1)
        nodes = np.arange(len(data)) + np.cumsum(is_part_start) - 1
        part_ids = nodes - np.arange(len(data))

        starts, sizes, piece_ids = map(
            np.concatenate, zip(*_find_pieces(data, is_part_end, vocabulary))
        )
        # Edges in a layer have the same offset and size, so no two of them share a node.
        layer_ids = offsets[starts] * _PART_BYTES + (sizes - 1)
        order = np.argsort(layer_ids, kind="stable")
        layer_bounds = [*np.flatnonzero(is_run_start(layer_ids[order])), len(order)]
        self._layers = [slice(*bounds) for bounds in pairwise(layer_bounds)]
        self._tails = nodes[starts][order]
        self._heads = (nodes[starts] + sizes)[order]
        self._pieces = piece_ids[order]
        self._parts = part_ids[starts][order]
        self._firsts = nodes[is_part_start]
        self._lasts = nodes[is_part_end] + 1
        self._word_of_part = np.repeat(np.arange(len(words)), lengths)[is_part_start]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the marginal log-likelihood per word and model using the forward algorithm."""
        part_scores = self._forward(log_probabilities)[self._lasts]
        return np.add.reduceat(
            part_scores, np.flatnonzero(is_run_start(self._word_of_part))
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under one model, given word frequencies in ``weights``."""
        forward = self._forward(log_probabilities)
        backward = self._sweep(
            log_probabilities, self._lasts, self._heads, self._tails, self._layers[::-1]
        )
        edge_scores = (
            forward[self._tails]
            + log_probabilities[self._pieces]
            + backward[self._heads]
        )
        posteriors = np.exp(edge_scores - forward[self._lasts][self._parts])
        edge_counts = posteriors * weights[self._word_of_part][self._parts]
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        return self._sweep(
            log_probabilities, self._firsts, self._tails, self._heads, self._layers
        )

    def _sweep(
        self,
        log_probabilities: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        layers: list[slice],
    ) -> np.ndarray:
        """Return each node's log-sum-exp over all paths from its start node."""
        log_sums = np.full((self._lasts[-1] + 1, *log_probabilities.shape[1:]), -np.inf)
        log_sums[start_nodes] = 0
        for layer in layers:
            incoming_scores = (
                log_sums[sources[layer]] + log_probabilities[self._pieces[layer]]
            )
            log_sums[targets[layer]] = np.logaddexp(
                log_sums[targets[layer]], incoming_scores
            )
        return log_sums


def _find_pieces(
    data: np.ndarray, is_part_end: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the start offsets, sizes and ids of the pieces in ``data``, one size at a time."""
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    for size in count(1):
        nodes = vocabulary.follow(nodes, data[starts + size - 1])
        piece_ids = vocabulary.piece_at[nodes]
        is_match = piece_ids >= 0
        yield starts[is_match], np.full(is_match.sum(), size, np.uint16), piece_ids[
            is_match
        ]
        can_extend = (nodes > 0) & ~is_part_end[starts + size - 1]
        if not can_extend.any():
            return
        starts = starts[can_extend]
        nodes = nodes[can_extend]
