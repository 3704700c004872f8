"""Vectorised hashing of the words of a UTF-8 text.

Words are maximal runs of bytes other than space and 0x09-0x0D, with A-Z
folded to lower case.  A word's hash is a polynomial over random byte codes
modulo 2^64; prefix sums give the hashes of all words of a text at once.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np

PIECE = 1 << 19  # bytes hashed at once; bounds memory for very long texts
_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_WORD = re.compile(rb"[^\x20\x09-\x0d]+")
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def power_table(base: int) -> np.ndarray:
    """Powers of ``base`` modulo 2^64, enough for two pieces of text."""
    if base not in _powers:
        steps = np.full(2 * PIECE + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_piece(piece: bytes) -> np.ndarray:
    data = np.frombuffer(piece, np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * power_table(BASE)[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * power_table(INVERSE)[starts])


def word_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    text = text or b""
    if len(text) <= PIECE:
        return _hash_piece(text)
    parts, start = [], 0
    while start < len(text):
        gap = _SPACE.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        piece = text[start:end]
        if len(piece) <= 2 * PIECE:
            parts.append(_hash_piece(piece))
        else:  # holds a word of more than PIECE bytes: such words get a digest instead
            parts += [_hash_piece(w) if len(w) <= PIECE else
                      np.frombuffer(hashlib.blake2b(w.lower(), digest_size=8).digest(), np.uint64)
                      for w in _WORD.findall(piece)]
        start = end
    return np.concatenate(parts)


def shingle_set(text: bytes | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles; a shorter text is one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(BASE) + words[k:len(words) - size + 1 + k])
    return np.unique(total)
