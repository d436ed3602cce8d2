"""Bitmap signatures that bound token set overlap, and dual-tree traversal over them.

A signature summarizes a single set or, once merged, all sets under a tree node. It stores a bitmap
with a bit per token, the range of set sizes, and the ranges of two labels: sets in different
``zone``s are known to be dissimilar, and sets in the same ``group`` are known to be connected.
"""

import numpy as np

FAN_OUT = 4
DEPTH = 4

_BITMAP_WORDS = 64

# Maps each signature field to the function that aggregates it over a node's children.
_MERGE_FUNCTIONS = {
    "first_zone": np.minimum,
    "last_zone": np.maximum,
    "first_group": np.minimum,
    "last_group": np.maximum,
    "min_size": np.minimum,
    "max_shared": np.maximum,
    "max_hidden": np.maximum,
    "bitmap": np.bitwise_or,
}
SIGNATURE = np.dtype(
    [
        (name, "<u8", _BITMAP_WORDS) if name == "bitmap" else (name, "<i8")
        for name in _MERGE_FUNCTIONS
    ]
)


def sign(zone: int, group: int, size: int, tokens: np.ndarray) -> bytes:
    """Build the signature for a set of ``size`` tokens, where only ``tokens`` occur elsewhere."""
    bits = np.zeros(64 * _BITMAP_WORDS, bool)
    bits[tokens % len(bits)] = True
    n_collisions = len(tokens) - np.count_nonzero(bits)
    fields = (
        zone,
        zone,
        group,
        group,
        size,
        len(tokens),
        n_collisions,
        np.packbits(bits).view("<u8"),
    )
    return np.array(fields, SIGNATURE).tobytes()


def merge(children: np.ndarray, fan_out: int) -> np.ndarray:
    """Merge every ``fan_out`` consecutive child signatures into one parent signature."""
    starts = np.arange(0, len(children), fan_out)
    parents = np.empty(len(starts), SIGNATURE)
    for field, merge_func in _MERGE_FUNCTIONS.items():
        parents[field] = merge_func.reduceat(children[field], starts)
    return parents


def may_link(left: np.ndarray, right: np.ndarray, min_percent: int) -> np.ndarray:
    """Return a mask that is false for node pairs whose subtrees cannot produce a new link.

    The overlap of two sets is at most the number of common bits plus the smaller collision count,
    where a collision is a token whose bit was already set by another token in the same set.
    """
    common_bits = np.bitwise_count(left["bitmap"] & right["bitmap"]).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(
        common_bits + np.minimum(left["max_hidden"], right["max_hidden"]),
        np.minimum(left["max_shared"], right["max_shared"]),
    )
    smaller, larger = np.sort([left["min_size"], right["min_size"]], axis=0)
    min_union = larger + np.maximum(smaller - max_overlap, 0)
    disjoint_zones = (left["last_zone"] < right["first_zone"]) | (
        right["last_zone"] < left["first_zone"]
    )
    same_group = (left["last_group"] == right["first_group"]) & (
        left["first_group"] == right["last_group"]
    )
    return (
        (100 * max_overlap >= min_percent * min_union) & ~disjoint_zones & ~same_group
    )


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, is_self_join: bool, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run a dual-tree traversal over two signature arrays and return the unpruned index pairs.

    Each array holds at most ``FAN_OUT ** DEPTH`` signatures. For a self-join, each pair is returned
    in one order only.
    """
    levels = [(left, right)]
    for _ in range(DEPTH):
        levels.append(tuple(merge(nodes, FAN_OUT) for nodes in levels[-1]))

    i = j = np.zeros(1, np.int64)
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for left_nodes, right_nodes in reversed(levels):
        i = (FAN_OUT * i[:, None] + left_offsets).ravel()
        j = (FAN_OUT * j[:, None] + right_offsets).ravel()
        is_valid = (
            (i < len(left_nodes))
            & (j < len(right_nodes))
            & ((i <= j) | (not is_self_join))
        )
        i, j = i[is_valid], j[is_valid]
        is_candidate = may_link(left_nodes[i], right_nodes[j], min_percent)
        i, j = i[is_candidate], j[is_candidate]
    return i, j
