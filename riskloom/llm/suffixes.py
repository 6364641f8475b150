"""Sorting the suffixes of a small text with a difference cover.

The positions whose remainder lies in the cover are sorted first and get ranks. Any two suffixes
meet such positions at a common offset below the period, so once their first ``PERIOD`` bytes tie,
one comparison of ranks orders them, however long they agree.
"""

from __future__ import annotations

import numpy as np

PERIOD = 32
COVER = np.array([1, 2, 3, 4, 8, 12, 20])   # every difference modulo 32 occurs between two of these
DEPTH = 4 * PERIOD                            # bytes that the ranks of the cover tell apart

_place = np.full(PERIOD, -1)
_place[COVER] = np.arange(len(COVER))
_covered = _place >= 0
# For remainders i and j, the least offset that takes both into the cover.
OFFSETS = np.array([[next(d for d in range(PERIOD) if _covered[(i + d) % PERIOD] and _covered[(j + d) % PERIOD])
                     for j in range(PERIOD)] for i in range(PERIOD)])


def words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts like them."""
    packed = np.zeros(len(text) - 7, np.uint64)
    for k in range(8):
        packed = (packed << np.uint64(8)) | text[k:len(text) - 7 + k]
    return packed


def _dense(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of rows compared by ``keys``, the most significant first."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def cover_ranks(packed: np.ndarray) -> np.ndarray:
    """Ranks of all cover positions, in order of position, by their next ``DEPTH`` bytes."""
    periods = (len(packed) - PERIOD) // PERIOD
    at = (np.arange(periods)[:, None] * PERIOD + COVER).ravel()
    ranks = _dense(*(packed[at + k] for k in range(0, PERIOD, 8)))
    depth, step = PERIOD, len(COVER)
    while depth < DEPTH:
        following = np.full(len(ranks), -1)
        following[:-step] = ranks[step:]
        ranks = _dense(ranks, following)
        depth, step = 2 * depth, 2 * step
    return ranks


def sort_suffixes(packed: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Order ``starts`` by the text from there on, to a depth of ``DEPTH`` bytes at least.

    ``packed`` are the ``words`` of a text padded with 2 * DEPTH bytes.
    """
    keys = [packed[starts + k] for k in range(0, PERIOD, 8)]
    order = np.lexsort(keys[::-1])
    same = np.ones(len(order), bool)
    same[:1] = False
    for key in keys:
        same[1:] &= key[order][1:] == key[order][:-1]
    group = np.cumsum(~same)
    ranks = None
    slots = np.flatnonzero(np.bincount(group, minlength=len(order) + 1)[group] > 1)
    while len(slots):
        ranks = cover_ranks(packed) if ranks is None else ranks
        tied, of = starts[order[slots]], group[slots]
        first = np.flatnonzero(np.diff(of, prepend=-1))
        sizes = np.diff(np.append(first, len(of)))
        pivot = np.repeat(tied[first + sizes // 2], sizes)
        offset = OFFSETS[tied % PERIOD, pivot % PERIOD]
        rank = lambda p: ranks[p // PERIOD * len(COVER) + _place[p % PERIOD]]
        side = np.sign(rank(tied + offset) - rank(pivot + offset))
        moved = np.lexsort((side, of))
        order[slots] = order[slots][moved]
        side = side[moved]
        split = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(side, prepend=-2) != 0))
        parts = np.diff(np.append(split, len(of)))
        group[slots] = np.repeat(slots[split] + len(starts) + 1, parts)
        slots = slots[(side != 0) & (np.repeat(parts, parts) > 1)]
    return order


def same_start(packed: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the text agrees for ``length`` bytes (eight at least) from each a and b."""
    equal = packed[a + length - 8] == packed[b + length - 8]
    for k in range(0, length - 8, 8):
        equal &= packed[a + k] == packed[b + k]
    return equal
