"""Seeded hash for reproducible samples and splits.

``h(s)`` is the first 13 hex digits of the MD5 of the UTF-8 text ``s`` read as an integer
(52 bits, so it fits a signed long). Spark and other SQL engines can both compute it, so a
sample drawn here can be checked row for row elsewhere. Rows are ordered by
``(h(seed || ':' || key), key)``: ties on the hash fall back to the key.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 2**52

# MD5's constants (RFC 1321): the start, and for each step an added number, a rotation and the word that it reads.
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_ADDED = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]
_TURNS = [t for turns in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for t in turns * 4]
_WORDS = [(a * i + b) % 16 for (a, b), start in zip(((1, 0), (5, 1), (3, 5), (7, 0)), range(0, 64, 16)) for i in range(start, start + 16)]


def md5_prefix_hash(text: Column) -> Column:
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")


def seeded_hash(*parts: Column | str | int, sep: str = ":") -> Column:
    """``h(p1 || ':' || p2 || ...)``; plain strings and ints are literals, columns are cast to text."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return md5_prefix_hash(F.concat_ws(sep, *[c.cast("string") for c in cols]))



def paired_hashes(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """``h(head || tail)`` for every head (rows of the result) and tail (its columns), as 64-bit integers.

    Both are tables of bytes with a text in each row, so all heads have one length and all tails another. The steps of MD5
    run on all pairs at once instead of text by text."""
    length = heads.shape[1] + tails.shape[1]
    size = 64 * ((length + 8) // 64 + 1)
    left, right = np.zeros((len(heads), size), np.uint8), np.zeros((len(tails), size), np.uint8)
    left[:, : heads.shape[1]] = heads
    right[:, heads.shape[1] : length] = tails
    right[:, length] = 0x80
    right[:, -8:] = np.frombuffer((8 * length).to_bytes(8, "little"), np.uint8)
    left, right = left.view("<u4"), right.view("<u4")
    state = [np.full((len(heads), len(tails)), x, np.uint32) for x in _START]
    f = np.empty_like(state[0])
    for block in range(0, size // 4, 16):
        # Most words are the same for all pairs; these are numbers instead of tables.
        words = [int(x[0] | y[0]) if (x == x[0]).all() and (y == y[0]).all() else x[:, None] | y[None, :]
                 for x, y in zip(left.T[block : block + 16], right.T[block : block + 16])]
        a, b, c, d = (x.copy() for x in state)
        for step, (added, turn, word) in enumerate(zip(_ADDED, _TURNS, (words[i] for i in _WORDS))):
            if step < 16:
                np.bitwise_xor(c, d, out=f)
                f &= b
                f ^= d
            elif step < 32:
                np.bitwise_xor(b, c, out=f)
                f &= d
                f ^= c
            elif step < 48:
                np.bitwise_xor(b, c, out=f)
                f ^= d
            else:
                np.invert(d, out=f)
                f |= b
                f ^= c
            f += a
            if isinstance(word, int):
                added = (added + word) % 2**32
            else:
                f += word
            f += np.uint32(added)
            np.right_shift(f, np.uint32(32 - turn), out=a)
            np.left_shift(f, np.uint32(turn), out=f)
            a |= f
            a += b
            a, b, c, d = d, a, b, c
        for x, y in zip(state, (a, b, c, d)):
            x += y
    high, low = (x.byteswap().astype(np.int64) for x in state[:2])
    return high << 20 | low >> 12
