"""Word shingles of UTF-8 texts as 64-bit hashes, computed on whole batches of bytes.

Words are runs of bytes other than white space (space, tab to carriage return); A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
_BASE, _INVERSE = U(0x9E3779B97F4A7C15), U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)   # a random value for each byte
CASELESS = BYTES.copy()
CASELESS[65:91] = BYTES[97:123]
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, ``length`` of each at least."""
    size = max(1 << 20, 1 << int(length).bit_length())
    if size not in _powers:
        _powers.clear()
        made = []
        for base in (_BASE, _INVERSE):
            row = np.full(size, base, U)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        _powers[size] = tuple(made)
    return _powers[size]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def prefix_sums(data: np.ndarray, values: np.ndarray = BYTES) -> np.ndarray:
    """Running polynomial hash of ``data``, from which the hash of any range follows."""
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(values[data] * powers(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal ranges have equal hashes wherever they lie."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text."""
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    stops = solid.copy()
    stops[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text that lies in ``data``.

    A text with fewer words than a shingle has its whole word sequence as its one shingle; a text
    without words has none.
    """
    starts, ends, first = word_spans(data, offsets)
    hashes = span_hashes(prefix_sums(data, CASELESS), starts, ends) if len(starts) else np.zeros(0, U)
    factors = np.array([pow(0xD6E8FEB86659FD93, i + 1, 1 << 64) for i in range(words)], U)
    whole = max(0, len(hashes) - words + 1)
    grams = np.zeros(whole, U)
    for i, factor in enumerate(factors):
        grams += hashes[i:i + whole] * factor
    grams = mix(grams)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= words:
            sets.append(np.unique(grams[a:b - words + 1]))
        elif b > a:
            short = (hashes[a:b] * factors[:b - a]).sum(dtype=U, keepdims=True)
            sets.append(mix(short + U(int(b - a))))
        else:
            sets.append(np.zeros(0, U))
    return sets


def sketch(values: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch: ``size`` coordinates (a power of two), all filled.

    In each round every value is thrown into a hashed bin, and a bin keeps the least hash of the
    first round that reached it. After ``size`` rounds each further round serves one bin alone, so
    no bin stays empty. Two sets agree in a coordinate with a probability of their Jaccard
    similarity, as concentrated as with independent hash functions.
    """
    empty = U(0xFFFFFFFFFFFFFFFF)
    best = np.full(size, empty, U)
    for i in range(2 * size):
        hashed = mix(values + U((i + 1) * 0x632BE59BD9B4E019 % (1 << 64)))
        bins = (hashed & U(size - 1)).astype(np.int64) if i < size else np.full(len(values), i - size)
        np.minimum.at(best, bins, (U(i) << U(55)) | (hashed >> U(9)))
        if (best != empty).all():
            break
    return best


def bands(coordinates: np.ndarray, rows: int) -> np.ndarray:
    """One hash for every ``rows`` coordinates, with the band's number mixed in."""
    groups = coordinates.reshape(-1, rows)
    total = np.arange(len(groups)).astype(U)
    for column in groups.T:
        total = mix(total * U(0xD6E8FEB86659FD93) + column)
    return total
