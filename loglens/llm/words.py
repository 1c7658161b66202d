"""Vectorised word splitting and hashing of text columns inside Spark tasks.

Operators that look at every word of every text read their rows as Arrow
batches.  ``pieces`` cuts a batch into pieces of bounded size, ``TextBlock``
splits all texts of a piece into words with a few numpy passes, and each word
gets a 64-bit hash that is the same in every process.  Texts are handled as
UTF-8 bytes; a null text is an empty text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20

# Words between ASCII white space: [^\x20\x09-\x0D]+
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
# Digits, small letters and everything outside ASCII: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
# Lines between line feeds.
LINES = np.ones(256, bool)
LINES[0x0A] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every output bit depends on every input bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def give_back_memory() -> None:
    """Return freed memory to the system, which the C library otherwise keeps for later.

    Spark's Python processes wait for other tasks, and what each of them keeps adds up.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in order, cut so that ``column`` holds at most ``limit`` bytes
    per piece; a longer text forms a piece of its own.  What the rows needed is
    given back after the last one."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start, total = 0, 0
        for i, n in enumerate(sizes.tolist()):
            if total + n > limit and i > start:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if len(sizes) > start:
            yield batch.slice(start)
        del batch
    give_back_memory()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its texts in them."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if size else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def long_words(data: np.ndarray) -> np.ndarray:
    """For every position the eight bytes from there as one number; past the end, zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_segments(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each segment, read eight bytes at a time."""
    eight = long_words(data)
    out = mix(lengths.astype(_U) + _ODD)
    todo, at, left = np.arange(len(starts)), starts, lengths
    while len(todo):
        cut = (8 * (8 - np.clip(left, 1, 8))).astype(_U)
        out[todo] = mix(out[todo] * _ODD ^ ((eight[at] << cut) >> cut) * (left > 0))
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return out


class TextBlock:
    """The words of a text column.

    ``hashes``, ``starts`` and ``lengths`` describe the words in order,
    ``bounds[i]:bounds[i + 1]`` are those of text i and ``text`` is the text
    that each word is in.
    """

    def __init__(self, column: pa.Array, word_bytes: np.ndarray, lower: bool = False):
        self.data, self.offsets = text_bytes(column)
        if lower:
            self.data = LOWER[self.data]
        inside = word_bytes[self.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(first)
        self.lengths = np.flatnonzero(last) + 1 - self.starts
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.hashes = hash_segments(self.data, self.starts, self.lengths)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of n words and the text it is in; runs never cross
        texts, and a text of fewer words, but not none, is one run."""
        return shingles(self.hashes, self.bounds, n)


def shingles(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - bounds[text]
    out = np.zeros(len(hashes), _U)
    padded = np.concatenate([hashes, np.zeros(n, _U)])
    for i in range(n):
        inside = place + i < counts[text]
        out = mix(out * _ODD + np.where(inside, padded[i : i + len(hashes)], _U(i + 1)))
    keep = (place + n <= counts[text]) | (place == 0)
    return out[keep], text[keep]


def sorted_sets(hashes: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text in ascending order, and the bounds of each text's part."""
    order = np.argsort(hashes)
    order = order[np.argsort(text[order], kind="stable")]
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(texts + 1))
