"""Hashes of words and word shingles for whole batches of texts, computed with numpy.

Words are runs of bytes other than ASCII white space, after lower-casing. Hashes depend on
nothing but the words, so they agree between batches, tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SHINGLE_WORDS = 5
SLICE_BYTES, SLICE_ROWS = 2 << 20, 1024
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit integer."""
    x = x + _U(0x9E3779B97F4A7C15)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTES = mix(np.arange(256, dtype=_U))
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_BASE = 0x9E3779B97F4A7C55
_FACTORS = mix(np.arange(1000, 1000 + SHINGLE_WORDS, dtype=_U)) | _U(1)


class _Powers:
    """Powers of the base and of its inverse modulo 2^64, grown as texts need them."""

    up = down = np.ones(1, _U)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << int(n - 1).bit_length()
            grown = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                p = np.full(size, base, _U)
                p[0] = 1
                grown.append(np.multiply.accumulate(p))
            cls.up, cls.down = grown
        return cls.up, cls.down


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most SLICE_ROWS rows and `most` bytes of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + SLICE_ROWS, int(np.searchsorted(ends, before + most, "right"))))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # workers wait for their next task; what they hold is lost to others


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts (null: none), and the offset at which each text starts, plus the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word, plus the end."""
    data, offsets = byte_view(pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())))
    if not len(data):
        return np.zeros(0, _U), np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    first = np.empty(len(data), bool)
    first[0], first[1:] = True, space[:-1]
    last = np.empty(len(data), bool)
    last[-1], last[:-1] = True, space[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges], last[edges - 1] = True, True
    starts, ends = np.flatnonzero(first & ~space), np.flatnonzero(last & ~space) + 1
    up, down = _Powers.upto(len(data))
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles, with repeats and in order, and the index of its text for each.

    A text of fewer than `size` words has one shingle of all its words, one without words none.
    """
    words, bounds = word_hashes(texts)
    n = len(words)
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(bounds[1:], counts) - np.arange(n)  # words from here to the end of the text
    padded = np.concatenate([words, np.zeros(size, _U)])
    total = np.zeros(n, _U)
    for i in range(size):
        total += np.where(left > i, padded[i : i + n], _U(0)) * _FACTORS[i % SHINGLE_WORDS]
    whole = (left >= size) | (left == counts[owner])
    return mix(total[whole]), owner[whole]


def counted(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes per text (48 bits), their text, and how often each occurs there, by text and hash."""
    keys = np.sort((owner.astype(_U) << _U(48)) | (hashes >> _U(16)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(np.concatenate([first, [len(keys)]]))
    keys = keys[first]
    return keys & _U((1 << 48) - 1), (keys >> _U(48)).astype(np.int64), times


def with_fields(df: DataFrame, added: dict[str, str]) -> T.StructType:
    """The schema of `df` followed by new columns, given as names and types."""
    return T.StructType([*df.schema.fields, *(T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in added.items())])


def expand(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the ranges, one range after another, and the number of the range of each."""
    lengths = (ends - starts).astype(np.int64)
    source = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(len(source)) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths), source


class ByteRanges:
    """Hashes of stretches of a byte array; they depend on nothing but the bytes."""

    def __init__(self, data: np.ndarray):
        up, self._down = _Powers.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, _U)
        np.cumsum(_BYTES[data] * up[: len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


class Spaced:
    """All words of a batch of texts side by side, each followed by one byte: a space, or a line feed where its piece ends.

    `table` gives the byte that stands for each input byte: a line feed where a piece ends, a
    space between words, and any other within a word. Word i is data[starts[i]:ends[i]]; the
    words of text j are those from bounds[j] to bounds[j + 1] - 1. `origins` has the place
    of each word in the bytes of the texts.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray):
        data, offsets = byte_view(texts)
        data = table[data]
        inside = (data != 32) & (data != 10)
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        first[edges] = inside[edges]
        kept = np.flatnonzero(inside)
        self.origins = np.flatnonzero(first)
        self.bounds = np.searchsorted(self.origins, offsets)
        n = len(self.origins)
        before = np.searchsorted(kept, self.origins)  # bytes of words before each word
        self.lengths = np.diff(np.append(before, len(kept)))
        self.starts = before + np.arange(n)
        self.ends = self.starts + self.lengths
        breaks = np.append(np.flatnonzero(data == 10), len(data))
        following = np.append(self.origins[1:], len(data))
        final = breaks[np.searchsorted(breaks, self.origins)] < following
        last = self.bounds[1:][np.diff(self.bounds) > 0] - 1
        final[last] = True
        self.data = np.empty(len(kept) + n, np.uint8)
        self.data[np.arange(len(kept)) + np.repeat(np.arange(n), self.lengths)] = data[kept]
        self.data[self.ends] = np.where(final, 10, 32)
        self.final = final
