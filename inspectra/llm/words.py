"""Hash the words and word shingles of whole Arrow columns with numpy.

A word is a run of bytes other than space and tab to carriage return, with A-Z
lower-cased. Its 64-bit hash is a polynomial over random byte codes, taken from
running sums, so no Python code runs per word or per character.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    codes[65:91] = codes[97:123]
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    return codes, space


BYTE_CODES, IS_SPACE = _byte_tables()


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts and ends; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more entry closes the last)."""
    hashes, starts, at = [], [], 0
    edges = np.unique(bounds)
    while at < len(data):
        end, size = at, PIECE_BYTES
        while True:
            end = min(at + size, len(data))
            space = IS_SPACE[data[at:end]]
            if end == len(data):
                break
            last = np.flatnonzero(space[-4096:])
            last = last + len(space) - len(space[-4096:]) if len(last) else np.flatnonzero(space)
            if len(last):
                end = at + int(last[-1]) + 1
                space = space[:end - at]
                break
            size *= 2
        inside = ~space
        first = inside.copy()
        first[1:] &= space[:-1]
        cuts = edges[np.searchsorted(edges, at, "right"):np.searchsorted(edges, end, "left")] - at
        first[cuts] = inside[cuts]
        begin = np.flatnonzero(first)
        if len(begin):
            stop = np.empty_like(begin)
            closing = np.flatnonzero(np.append(space, True) & np.insert(inside, 0, False))
            stop[:] = closing[np.searchsorted(closing, begin, "right")] if len(closing) else end - at
            stop[:-1] = np.minimum(stop[:-1], begin[1:])
            up, down = _powers(1 << max(18, (end - at).bit_length()))
            codes = BYTE_CODES[data[at:end]] * up[:end - at]
            codes[space] = 0
            total = np.zeros(end - at + 1, np.uint64)
            np.cumsum(codes, out=total[1:])
            hashes.append(mix((total[stop] - total[begin]) * down[begin] + (stop - begin).astype(np.uint64)))
            starts.append(begin + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle, one without none."""
    words, first = hash_words(*text_bytes(column))
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled += words[k:k + len(rolled)] * weights[k]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            ordered = np.sort(rolled[a:b - size + 1])
            sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        elif b > a:
            sets.append(mix((words[a:b] * weights[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(words[:0])
    return sets
