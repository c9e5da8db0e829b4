"""Words of many texts at once, as NumPy arrays of hashes.

Several operators compare texts by their words. Looping over words in Python is slow, so this
module finds and hashes all words of a batch of texts with a fixed number of array operations
per batch. Texts are handled as UTF-8 bytes; all separators are ASCII, so a word never splits a
character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes, which bounds the temporary arrays.
BLOCK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)


def _byte_classes(separators: list[int]) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    inside[separators] = False
    return inside


#: Words are runs of anything but ASCII white space.
SPACED = _byte_classes([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _byte_classes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Words(NamedTuple):
    """``hashes`` of the words of texts ``first`` .. ``first + len(starts) - 2``; the words of
    the i-th of these texts are ``hashes[starts[i]:starts[i + 1]]``."""

    first: int
    starts: np.ndarray
    hashes: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base^2 ... modulo 2^64: n values."""
    table = np.full(n, base, dtype=np.uint64)
    table[:1] = 1
    return np.cumprod(table, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of an Arrow string array and the offsets of its texts in them (null: empty)."""
    texts = pa.array(texts.to_pylist(), pa.large_string()) if texts.null_count else texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``most`` bytes each; a longer text is a range of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, side="right")) - 1)
        yield i, j
        i = j


def hashed_words(texts: pa.Array, inside: np.ndarray) -> Iterator[Words]:
    """Hash the words of every text, block by block. ``inside`` says which bytes belong to words
    (:data:`SPACED` or :data:`ALPHANUMERIC`); A-Z count as a-z. Null and blank texts have none."""
    data, offsets = text_bytes(texts)
    ranges = list(blocks(offsets))
    # Local to this call: what module globals hold would outlive the task in a reused Python worker.
    longest = max((int(offsets[j] - offsets[i]) for i, j in ranges), default=0) + 1
    powers, inverses = _power_table(_BASE, longest), _power_table(_INVERSE, longest)
    for i, j in ranges:
        own = offsets[i : j + 1] - offsets[i]
        yield Words(i, *_hash_block(_LOWER[data[offsets[i] : offsets[j]]], own, inside, powers, inverses))


def _hash_block(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, powers: np.ndarray, inverses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = inside[data]
    begins = word[1:-1] & ~word[:-2]
    ends = word[1:-1] & ~word[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = word[1:-1][edges]
    ends[edges - 1] = word[1:-1][edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # Difference of prefix sums of byte * base^position, moved back to position 0.
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    hashes = (sums[last] - sums[first]) * inverses[first]
    return np.searchsorted(first, offsets), mixed(hashes + (last - first).astype(np.uint64))


def word_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` consecutive words within a text, and their ``starts``
    by text (as in :class:`Words`). Texts with fewer words have none."""
    h, counts = words.hashes, np.diff(words.starts)
    if len(h) < length:
        return np.zeros(0, np.uint64), np.zeros(len(counts) + 1, np.int64)
    runs = h[: len(h) - length + 1].copy()
    for k in range(1, length):
        runs = runs * _STEP + h[k : len(h) - length + 1 + k]
    kept = np.maximum(counts - length + 1, 0)
    starts = np.concatenate([[0], np.cumsum(kept)])
    if length > 1:
        # Position of each kept run: its text's first word plus its rank in the text.
        runs = runs[np.arange(starts[-1]) + np.repeat(words.starts[:-1] - starts[:-1], kept)]
    return mixed(runs), starts
