"""Vectorised hashes of words and word windows for use inside Spark tasks.

A word is a maximal run of bytes other than the ASCII white space characters
(space and 0x09 to 0x0D).  Hashes are 64-bit polynomials modulo 2**64 over
random codes, finished with a bit mixer, so equal words have equal hashes in
every task.
"""

from __future__ import annotations

import re

import numpy as np

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
NEXT_SPACE = re.compile(rb"[\x20\x09-\x0D]")
# Long texts are hashed in pieces of about this many bytes.
PIECE = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 14)
            self.up, self.down = (self._table(b, size) for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _table(base: int, size: int) -> np.ndarray:
        table = np.full(size, base, np.uint64)
        table[0] = 1
        return np.cumprod(table, dtype=np.uint64)


CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
IN_WORD, IN_WINDOW = Powers(0xD1342543DE82EF95), Powers(0xAF251AF3B0F025B5)


def _piece_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(SPACES[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = IN_WORD.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of ``text``, in order."""
    if len(text) <= PIECE:
        return _piece_hashes(text)
    parts, at = [], 0
    while at < len(text):
        cut = NEXT_SPACE.search(text, at + PIECE)
        end = cut.start() if cut else len(text)
        parts.append(_piece_hashes(text[at:end]))
        at = end
    return np.concatenate(parts)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive words; empty for fewer words."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    up, down = IN_WINDOW.upto(len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up, out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[:len(words) - width + 1])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    low = values
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def byte_grams(text: bytes) -> np.ndarray:
    """Every run of four bytes as a number, with one space added at either end.

    Texts are lower-cased (A-Z only) first; a short text is padded with spaces.
    """
    data = np.frombuffer((b" " + text.lower() + b" ").ljust(4), np.uint8).astype(np.uint32)
    pairs = (data[:-1] << np.uint32(8)) | data[1:]
    return (pairs[:-2] << np.uint32(16)) | pairs[2:]
