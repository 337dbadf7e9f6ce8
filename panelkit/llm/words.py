"""Words of whole texts as NumPy arrays: spans in the UTF-8 bytes, hashes, and hashes of word windows.

Both word definitions used by the text operators only depend on ASCII characters, and every byte of a
non-ASCII character is 0x80 or above, so words can be found on UTF-8 bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text worked on at a time; a longer document is a piece of its own.
PIECE_BYTES = 1 << 21
#: Bytes hashed at a time, which bounds the temporary arrays of a very long document.
HASH_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Letters, digits and everything beyond ASCII (words of lower-cased text).
ALNUM = ((_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
         | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)))
#: Everything but blank, tab, line feed, vertical tab, form feed and carriage return.
NON_BLANK = ~np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(20240101)
BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_POSITION_CODES = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=2)
def BASE_POWERS(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers, dtype=np.uint64))
    return both[0], both[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """Words of a run of documents: byte spans, owning document and position, over one byte buffer."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, letters: np.ndarray, lower: bool):
        self.offsets = offsets - offsets[0]
        self.data = LOWER[data] if lower else data
        inside = np.zeros(len(data) + 1, bool)
        np.take(letters, data, out=inside[:-1])
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        at = self.offsets[:-1][self.offsets[:-1] < len(data)]
        first[at] = inside[at]  # a word never spans two documents
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        #: Index of the first word of each document, and of the end.
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Document index of every word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        out, a = np.empty(len(self), np.uint64), 0
        while a < len(self):
            base = self.starts[a]
            b = max(a + 1, int(np.searchsorted(self.ends, base + HASH_BYTES, "right")))
            end = int(self.ends[b - 1] - base)
            powers, inverses = BASE_POWERS(max(HASH_BYTES, end + 1))
            sums = np.zeros(end + 1, np.uint64)
            np.cumsum(BYTE_CODES[self.data[base:base + end]] * powers[:end], out=sums[1:])
            starts, ends = self.starts[a:b] - base, self.ends[a:b] - base
            out[a:b] = mix((sums[ends] - sums[starts]) * inverses[starts])
            a = b
        return out

    def text(self, document: int) -> bytes:
        return self.data[self.offsets[document]:self.offsets[document + 1]].tobytes()


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive entries of ``words`` (empty if there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h += words[k:k + n] * _POSITION_CODES[k]
    return mix(h)


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their texts' bytes and offsets; a null text counts as empty.

    A slice holds about ``PIECE_BYTES`` of text, so memory does not depend on the batch size.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string()).fill_null("")
        if not len(column):
            continue
        offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(column):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
            yield batch.slice(row, end - row), data[offsets[row]:offsets[end]], offsets[row:end + 1]
            row = end


def annotate(documents: DataFrame, keep: list[str], work: Callable[[np.ndarray, np.ndarray], list[pa.Array]],
             fields: str) -> DataFrame:
    """Add ``fields``, computed from whole texts by ``work(bytes, offsets)``, to every document.

    The ``keep`` columns come back in the struct ``document``, so their names can't clash with the new ones.
    """
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), F.col("text").cast("string").alias("text"))
    schema = T.StructType([packed.schema["document"], *T.StructType.fromDDL(fields).fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), *work(data, offsets - offsets[0])], names)

    return packed.mapInArrow(run, schema)
