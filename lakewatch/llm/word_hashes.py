"""Words of many texts at once, as 64-bit hashes, by array operations over the bytes of an Arrow column.

All separators are ASCII characters, so texts are never decoded: a byte of a longer UTF-8
character can't be one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time; a longer text is worked on alone.
CHUNK = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_WEIGHTS = np.random.default_rng(20260105).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers: dict[np.uint64, np.ndarray] = {}


class Words(NamedTuple):
    """Words in order of their place: the row each is in, its first byte and its hash; ``data`` has all bytes."""

    rows: int
    owner: np.ndarray
    start: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def _power(base: np.uint64, n: int) -> np.ndarray:
    """The powers of ``base`` from 0 to ``n`` - 1, modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, CHUNK + 1), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= CHUNK + 1:
            _powers[base] = known
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a column of texts: number of the first row, bytes, and the bounds of each row in them; NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK, "right")) - 1)
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def found_words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray, fold: bool = True) -> Words:
    """The runs of bytes that ``inside`` marks, never across rows; ``fold`` lower-cases A-Z for the hash."""
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    start = np.flatnonzero(begins)
    owner = np.searchsorted(bounds, start, "right") - 1
    if not len(start):
        return Words(len(bounds) - 1, owner, start, np.zeros(0, np.uint64), data, bounds)
    weights = _WEIGHTS.copy()
    if fold:
        weights[65:91] = weights[97:123]
    terms = weights[data] * _power(_BASE, len(data))
    terms[~inside] = 0
    return Words(len(bounds) - 1, owner, start, mixed(np.add.reduceat(terms, start) * _power(_INVERSE, len(data))[start]), data, bounds)


def not_bytes(characters: str) -> np.ndarray:
    """A table that marks all bytes but the given ASCII characters."""
    table = np.ones(256, bool)
    table[[ord(c) for c in characters]] = False
    return table


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring words, by their first word."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        total = total * _STEP + words[k:len(words) - size + 1 + k]
    return mixed(total)


def distinct_runs(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its runs of ``size`` words; fewer words, but not none, are one run."""
    cuts = np.searchsorted(words.owner, np.arange(words.rows + 1))
    every = runs(words.hash, size)
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        own = every[a:b - size + 1] if b - a >= size else runs(words.hash[a:b], b - a)[:b > a]
        if len(own) > 1:
            own = np.sort(own)
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        yield own


def ended(inside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The ends of the runs that ``found_words`` finds."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    return np.flatnonzero(inside & (np.append(~inside[1:], True)[:len(inside)] | edge[1:])) + 1


def texts_at(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """Pieces of UTF-8 bytes as an Arrow column."""
    ends = np.concatenate(([0], np.cumsum(size)))
    at = np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[at])])
