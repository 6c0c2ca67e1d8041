"""Hash the words of an Arrow string column in bulk, without a Python string per word.

The text operators see hundreds of words per document, so creating and hashing
Python strings would dominate their run time. Here the UTF-8 bytes of a whole
Arrow column are split and hashed with numpy: a word's hash is the polynomial of
its bytes modulo 2**64, read off running sums, then mixed. Equal words have equal
hashes; different ones differ but for a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: tab, line feed, vertical tab, form feed, carriage return, space.
SEPARATORS = (9, 10, 11, 12, 13, 32)
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_SEGMENT = 1 << 20

#: Class of each byte. A token is a run of one class above 0.
WORD_CLASSES = np.ones(256, np.uint8)
WORD_CLASSES[list(SEPARATORS)] = 0
#: The same, with ASCII punctuation as tokens of its own.
TOKEN_CLASSES = WORD_CLASSES.copy()
TOKEN_CLASSES[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2

SAME = np.arange(256, dtype=np.uint8)
#: A-Z to a-z; other bytes stay.
LOWER = SAME.copy()
LOWER[65:91] += 32


class Words(NamedTuple):
    """Word hashes of several texts; those of text i are ``hashes[offsets[i]:offsets[i + 1]]``.

    ``starts`` and ``ends`` are the words' places in ``data``, the bytes of all texts.
    ``heads`` has one row of hashes for each length asked for: of the words' first bytes.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    heads: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(bits: int, inverse: bool) -> np.ndarray:
    base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and each text's bounds in them; null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(column: pa.Array, classes: np.ndarray = WORD_CLASSES, fold: np.ndarray = SAME,
               heads: tuple[int, ...] = ()) -> Words:
    """Split each text into runs of one byte class and hash them after mapping bytes by ``fold``.

    ``heads`` are numbers of bytes; words are also hashed up to each of them.
    """
    data, bounds = column_bytes(column)
    kind = classes[data]
    first = np.ones(len(data) + 1, bool)
    if len(data):
        np.not_equal(kind[1:], kind[:-1], out=first[1:-1])
        first[bounds] = True
    edges = np.flatnonzero(first)
    starts, ends = edges[:-1], edges[1:]
    inside = kind[starts] > 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[inside], ends[inside]
    hashes = np.empty(len(starts), np.uint64)
    begun = np.empty((len(heads), len(starts)), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _SEGMENT, side="right")))
        n = int(ends[to - 1] - low)
        bits = max(20, n.bit_length())
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((fold[data[low:low + n]].astype(np.uint64) + np.uint64(1)) * _powers(bits, False)[:n], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        unit = _powers(bits, True)[s]
        hashes[at:to] = mix((sums[e] - sums[s]) * unit)
        for row, length in zip(begun, heads):
            row[at:to] = mix((sums[np.minimum(e, s + length)] - sums[s]) * unit)
        at = to
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data, begun)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; fewer words make one run, no words none."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    factor = 1
    for i in range(size):
        total += words[i:len(words) - size + 1 + i] * np.uint64(factor)
        factor = factor * 0xD6E8FEB86659FD93 & _MASK
    return mix(total + np.uint64(size))


def blocks(batch: pa.RecordBatch, text: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a block holds at most ``most_bytes`` of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).cumsum()
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to
