"""Hashes of words and of runs of words, computed for many texts at once.

A word is a run of characters between ASCII white space, in lower case. The hashes
have 64 bits; equal words and equal runs have equal hashes in every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words of one shingle.
SHINGLE = 5
#: Bytes of text hashed at once, few enough for a processor's cache; a longer text is hashed alone.
SLICE = 400_000

_PLACES = np.random.default_rng(20).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_WHITE = np.isin(np.arange(256), list(b" \t\n\r\f\v"))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of ``texts``: index of the first text, word hashes of all, and where each text's words start (with the end)."""
    lower = pc.utf8_lower(texts.fill_null("").cast(pa.large_string()))
    offsets = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset : lower.offset + len(lower) + 1]
    data = np.frombuffer(lower.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(lower):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
        yield first, *_words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    solid = ~_WHITE[data]
    new = solid.copy()
    new[1:] &= ~solid[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    new[inner] = solid[inner]
    starts = np.flatnonzero(new)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    terms = (data[starts[0] :] + np.uint64(1)) * _PLACES[place & 255] * solid[starts[0] :]
    return mix(np.add.reduceat(terms, starts - starts[0])), np.searchsorted(starts, offsets)


def shingled(words: np.ndarray, starts: np.ndarray, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words inside a text, and where each text's start. A shorter text has one run, of all its words."""
    counts = np.diff(starts)
    runs = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    out = np.append(0, np.cumsum(runs))
    at = np.arange(out[-1]) + np.repeat(starts[:-1] - out[:-1], runs)
    padded = np.append(words, np.zeros(length, np.uint64))
    total = np.zeros(len(at), np.uint64)
    room = np.repeat(starts[1:], runs) - at
    for k in range(length):
        total += padded[at + k] * _PLACES[k] * (room > k)
    return mix(total), out
