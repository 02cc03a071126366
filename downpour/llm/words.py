"""Hashes of the words of one text, and of runs of words, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Equal words, and equal runs of words, have equal 64-bit hashes; unequal ones
share a hash with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

import functools

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
# Bytes, or words, hashed at once; longer texts go in blocks, so that memory stays small.
_BLOCK = 1 << 20


@functools.lru_cache(maxsize=4)
def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64, for i below count."""
    both = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(count, factor, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def _ladder(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers for at least count places, from a few tables that are kept."""
    return _powers(base, max(4096, 1 << (count - 1).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _sums(values: np.ndarray, base: int) -> np.ndarray:
    totals = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _ladder(base, max(1, len(values)))[0][: len(values)], out=totals[1:])
    return totals


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order."""
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK, "right")))
        origin = starts[first]
        totals = _sums(data[origin : ends[last - 1]].astype(np.uint64) + np.uint64(1), _BYTE_BASE)
        at = starts[first:last] - origin
        inverse = _ladder(_BYTE_BASE, len(totals))[1]
        hashes[first:last] = (totals[ends[first:last] - origin] - totals[at]) * inverse[at]
        first = last
    return mix(hashes)


def runs(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """The hash of ``lengths`` words from each of ``starts``."""
    totals = _sums(words, _WORD_BASE)
    inverse = _ladder(_WORD_BASE, len(totals))[1]
    sums = (totals[starts + lengths] - totals[starts]) * inverse[starts]
    return mix(sums + np.asarray(lengths).astype(np.uint64) * np.uint64(_BYTE_BASE))


def ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words; none where there are fewer words."""
    return runs(words, np.arange(max(0, len(words) - size + 1)), size)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of a text, A-Z taken as a-z.

    A text with fewer words counts as one run; one without words has an empty set.
    """
    words = word_hashes((text or "").encode("utf-8", "surrogatepass").translate(_LOWER))
    return np.unique(ngrams(words, min(size, len(words)))) if len(words) else words


_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
