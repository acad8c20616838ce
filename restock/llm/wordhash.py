"""64-bit hashes of words and of runs of words, computed for whole Arrow batches at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  The hashes depend on the bytes alone, so every executor gets the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

U64 = np.uint64
#: Text is hashed in stretches of about this many bytes, cut between words, to stay in cache.
STRETCH = 1 << 18

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


_STEP = U64(0x9E3779B97F4A7C15)
#: Keeps the first n of the eight bytes of a little-endian load.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=U64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> U64(31))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(29)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(32)
    return x


def _stretches(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about STRETCH bytes that end at a space or at the end of the data."""
    begin = 0
    while begin < len(data):
        end = min(begin + STRETCH, len(data))
        while end < len(data) and not _IS_SPACE[data[end]]:
            rest = np.flatnonzero(_IS_SPACE[data[end : end + STRETCH]])
            end = end + int(rest[0]) if len(rest) else min(end + STRETCH, len(data))
        yield begin, end
        begin = end


def _hash_stretch(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in one stretch."""
    padded = np.full(len(data) + 9, 0x20, dtype=np.uint8)
    padded[1 : len(data) + 1] = data
    space = _IS_SPACE[padded]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts = edges[::2]
    lengths = edges[1::2] - starts
    # The eight bytes from any position on, without copying: one step takes them for every word.
    loads = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, offset=1, strides=(1,))
    hashes = lengths.astype(U64)
    at, left, which = starts, lengths, slice(None)
    while len(at):
        step = hashes[which] * _STEP
        step ^= step >> U64(29)
        hashes[which] = step + (loads[at] & _KEEP[np.minimum(left, 8)])
        longer = np.flatnonzero(left > 8)
        at, left = at[longer] + 8, left[longer] - 8
        which = longer if isinstance(which, slice) else which[longer]
    return starts, mix(hashes)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words before each text.

    The second array has one entry more than there are texts, so text i owns the slice
    ``bounds[i]:bounds[i + 1]``.
    """
    data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    found = [(begin, *_hash_stretch(data[begin:end])) for begin, end in _stretches(data)]
    starts = np.concatenate([begin + s for begin, s, _ in found]) if found else np.zeros(0, dtype=np.int64)
    hashes = np.concatenate([h for _, _, h in found]) if found else np.zeros(0, dtype=U64)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
    return hashes, np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=U64)
    total = words[:count].copy()
    for k in range(1, length):
        total *= _STEP
        total += words[k : k + count]
    return mix(total)
