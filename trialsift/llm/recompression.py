"""Select anchors for sliding word windows using recompression.

Recompression (Jeż, "Recompression: a simple and powerful technique for word equations", 2016)
compresses a text in alternating passes. Run compression replaces each run of a symbol with a new
symbol. Pair compression partitions the symbols into left and right sets and replaces each adjacent
left-right pair. Here a new symbol's name is a hash of what it replaces, and its side is derived
from a hash of that name, so all tasks agree on names without sharing a dictionary.

Identical passages therefore compress identically except near their boundaries. Each symbol tracks
its context (the words that determined it) and is interior to any window containing that context. A
window's anchor is one of its high-level interior symbols, selected only from the window's content.
Identical windows thus always have the same anchor, and about ten adjacent windows share each one.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from trialsift.llm.batches import combine, is_run_start

# A symbol covering this fraction of a window's words rarely matches by chance.
_INFORMATIVE_FRACTION = 0.2
_INDEX_BITS = 32


class Symbols(NamedTuple):
    """Parallel arrays of symbol names, the word ranges they cover and their context ranges."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the symbols at the given indices."""
        return Symbols(*(field[indices] for field in self))


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share the same anchor occurrence."""

    anchor: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray


def find_anchor_runs(
    words: np.ndarray, is_window: np.ndarray, width: int
) -> AnchorRuns:
    """Group windows of ``width`` hashed words into runs; ``is_window`` marks window starts."""
    length_cap = max(int(_INFORMATIVE_FRACTION * width), min(width, 4))
    symbols = Symbols(
        *map(np.concatenate, zip(*_interior_symbols(words, width), strict=True))
    )
    # Among sufficiently long symbols, prefer the one interior to the most windows. Break ties by
    # taking the last one created, which is consistent across identical windows.
    slack = width - (symbols.context_end - symbols.context_start)
    scores = (
        np.minimum(symbols.end - symbols.start, length_cap).astype(np.int64) * width
        + slack
    )
    ranks = scores << _INDEX_BITS | np.arange(len(scores))
    first_windows = np.maximum(symbols.context_start - slack, 0)
    best_ranks = _max_over_covering_ranges(
        ranks, first_windows, symbols.context_start, len(words)
    )

    anchor_indices = np.where(is_window, best_ranks % 2**_INDEX_BITS, -1)
    starts = np.flatnonzero(is_run_start(anchor_indices))
    lengths = np.diff(starts, append=len(words))
    valid = is_window[starts]
    return AnchorRuns(
        symbols.name[anchor_indices[starts[valid]]], starts[valid], lengths[valid]
    )


def _interior_symbols(words: np.ndarray, width: int) -> Iterator[Symbols]:
    """Yield the words as symbols, then each pass's new symbols whose context fits in a window."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    yield symbols
    for pass_index in range(width):
        salt = np.uint64(pass_index)
        symbols, is_new = (
            _compress_pairs(symbols, salt)
            if pass_index % 2
            else _compress_runs(symbols, salt, words)
        )
        in_bounds = (symbols.context_start >= 0) & (symbols.context_end <= len(words))
        fits_window = in_bounds & (symbols.context_end - symbols.context_start <= width)
        if not fits_window.any():
            return
        yield symbols.take(np.flatnonzero(fits_window & is_new))


def _compress_runs(
    symbols: Symbols, salt: np.uint64, words: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Collapse each run into one symbol and return the result with a mask of new symbols."""
    first_idx = np.flatnonzero(is_run_start(symbols.name))
    runs, last_idx = _merge_symbols(symbols, first_idx)
    is_new = last_idx > first_idx
    n_repeats = (last_idx - first_idx)[is_new].astype(np.uint64)
    runs.name[is_new] = combine(runs.name[is_new], combine(n_repeats, salt))

    # The adjacent word usually determines a run boundary. Otherwise, use the adjacent symbol.
    np.minimum(runs.context_start, runs.start - 1, out=runs.context_start)
    np.maximum(runs.context_end, runs.end + 1, out=runs.context_end)
    _extend_context(
        runs, words[runs.start - 1] == words[runs.end - 1], symbols, first_idx - 1
    )
    _extend_context(
        runs,
        words.take(runs.end, mode="clip") == words[runs.start],
        symbols,
        last_idx + 1,
    )
    return runs, is_new


def _compress_pairs(symbols: Symbols, salt: np.uint64) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair and return the result with a mask of new symbols."""
    is_left = combine(symbols.name, salt) >= 2**63
    first_idx = np.flatnonzero(np.append(True, ~is_left[:-1] | is_left[1:]))
    merged, last_idx = _merge_symbols(symbols, first_idx)
    is_new = last_idx > first_idx
    merged.name[is_new] = combine(merged.name[is_new], symbols.name[last_idx[is_new]])

    # An unpaired symbol depends on the one neighbour it could have been paired with.
    _extend_context(merged, ~is_new, symbols, first_idx + 2 * is_left[first_idx] - 1)
    return merged, is_new


def _merge_symbols(
    symbols: Symbols, first_idx: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Return one merged symbol per group starting at ``first_idx``, and each group's last index."""
    last_idx = np.append(first_idx[1:], len(symbols.name)) - 1
    merged = Symbols(
        symbols.name[first_idx],
        symbols.start[first_idx],
        symbols.end[last_idx],
        np.minimum.reduceat(symbols.context_start, first_idx),
        np.maximum.reduceat(symbols.context_end, first_idx),
    )
    return merged, last_idx


def _extend_context(
    merged: Symbols, mask: np.ndarray, source: Symbols, neighbours: np.ndarray
) -> None:
    """Extend the selected contexts in place to cover a neighbour's, which may be out of bounds."""
    indices = np.flatnonzero(mask)
    source_idx = neighbours[indices]
    starts = np.where(
        source_idx < 0, -1, source.context_start.take(source_idx, mode="clip")
    )
    ends = source.context_end.take(source_idx, mode="clip") + (
        source_idx == len(source.name)
    )
    merged.context_start[indices] = np.minimum(merged.context_start[indices], starts)
    merged.context_end[indices] = np.maximum(merged.context_end[indices], ends)


def _max_over_covering_ranges(
    values: np.ndarray, first_idx: np.ndarray, last_idx: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the maximum value among the inclusive ranges covering it.

    Uses a reverse sparse table: each range is covered by two blocks of power-of-two length, and
    each block propagates its value down to its two halves.
    """
    levels = np.frexp(last_idx - first_idx + 1)[1] - 1
    maxima = np.zeros(size, np.int64)
    for level in range(levels.max(), -1, -1):
        block_size = 2**level
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        indices = np.flatnonzero(levels == level)
        np.maximum.at(maxima, first_idx[indices], values[indices])
        np.maximum.at(maxima, last_idx[indices] - block_size + 1, values[indices])
    return maxima
