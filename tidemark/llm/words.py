"""Vectorised word hashing over Arrow string columns.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return); A-Z count
as a-z.  Texts are read straight from Arrow's buffers in blocks of bounded
size, so no Python object is made per word or per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# The arrays made for a block take some 50 times its size, in every worker.
BLOCK_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

# 0 white space, 1 ASCII letters and digits, 2 ASCII punctuation without the
# apostrophe, 8 all other bytes.
_KIND = np.full(256, 8, dtype=np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[b for b in range(0x21, 0x7F) if b != 0x27]] = 2
_KIND[[b for b in range(0x30, 0x7B) if chr(b).isalnum()]] = 1


@dataclass
class Block:
    """Some consecutive texts: their bytes, and one entry per word.

    ``offsets`` bounds each text's bytes and ``bounds`` its words.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def beginnings(self, letters: int) -> np.ndarray:
        """The hash of each word's first ``letters`` characters, or of the whole word if it is shorter."""
        characters = np.append(np.flatnonzero((self.data & 0xC0) != 0x80), len(self.data))
        after = np.searchsorted(characters, self.starts) + letters
        ends = characters[np.minimum(after, len(characters) - 1)]
        return _hash_words(self.data, self.starts, np.minimum(self.ends, ends))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _byte_values() -> np.ndarray:
    """A fixed random value for each byte, the same for upper and lower case."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    values[65:91] = values[97:123]
    return values


@cache
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word from prefix sums, in stretches of bounded length."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        length = int(ends[j - 1] - base)
        size = max(BLOCK_BYTES, 1 << (length - 1).bit_length())
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum(
            _byte_values()[data[base : base + length]] * _powers(_MULTIPLIER, size)[:length],
            out=sums[1:],
        )
        at = starts[i:j] - base
        hashes[i:j] = (sums[ends[i:j] - base] - sums[at]) * _powers(_INVERSE, size)[at]
        i = j
    return mix(hashes + (ends - starts).astype(np.uint64))


def blocks(column: pa.Array, marks_apart: bool = False) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null text is an empty one.

    With ``marks_apart``, words also end where ASCII letters or digits meet
    ASCII punctuation (the apostrophe excepted).
    """
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        kind = np.int32
    n = len(column)
    if n == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=kind)[column.offset : column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    whole = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(n, max(last, first + 1))
        data = whole[offsets[first] : offsets[last]]
        local = offsets[first : last + 1] - offsets[first]
        kind_of = _KIND[data]
        word = kind_of > 0
        cut = np.zeros(len(data) + 1, dtype=bool)  # a word can't go on over a cut
        cut[local] = True
        cut[1:-1] |= word[1:] != word[:-1]
        if marks_apart:
            cut[1:-1] |= kind_of[1:] + kind_of[:-1] == 3
        starts = np.flatnonzero(word & cut[:-1])
        ends = np.flatnonzero(word & cut[1:]) + 1
        yield Block(
            first, data, local, starts, ends, _hash_words(data, starts, ends),
            np.searchsorted(starts, local),
        )
        first = last


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flag every occurrence of a key after its first one."""
    flags = np.zeros(len(keys), dtype=bool)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    flags[order[1:]] = ordered[1:] == ordered[:-1]
    return flags
