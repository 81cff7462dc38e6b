"""Hashes of the words and word shingles of a text, computed on whole arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
#: Texts are hashed in pieces of about this many bytes, cut between words.
PIECE_BYTES = 1 << 20


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all 64 bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _piece_hashes(codes: np.ndarray) -> np.ndarray:
    word = np.concatenate([[False], ~_SPACE[codes], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(12, int(len(codes)).bit_length())
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * _powers(_BASE, size)[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word (run of bytes other than ASCII white space), in order."""
    codes = np.frombuffer(text, np.uint8)
    pieces, start = [], 0
    while len(codes) - start > 2 * PIECE_BYTES:
        end = start + PIECE_BYTES
        while end < len(codes) and not _SPACE[codes[end]]:
            end += 1
        pieces.append(_piece_hashes(codes[start:end]))
        start = end
    pieces.append(_piece_hashes(codes[start:]))
    return np.concatenate(pieces) if len(pieces) > 1 else pieces[0]


def shingle_hashes(text: bytes, width: int = 5) -> np.ndarray:
    """The set of hashes of all runs of ``width`` words, ascending.

    A shorter text is one shingle of all its words; a text without words has none.
    """
    words = word_hashes(text)
    if len(words) == 0:
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = words[:count].copy()
    for shift in range(1, width):
        total = total * _STEP + words[shift : shift + count]
    return np.unique(mix(total))
