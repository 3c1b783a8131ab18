"""Whole columns of text as byte arrays: words, hashes of byte ranges, bounded slices.

Tasks receive text as Arrow columns. The helpers here work on the column's raw
UTF-8 buffer with numpy, so no Python object is made per row or per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Bytes handled at once inside a task; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 15
# Rows of text that an executor and its Python worker exchange at once in ``small_batches``.
BATCH_ROWS = 1_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64 bits (the finaliser of splitmix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[low:high + 1] = np.arange(low, high + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


# Each byte as it stands in a lower-cased word; 0 for bytes that separate words.
WORD_BYTES = _word_bytes()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; nulls are empty."""
    if pa.types.is_dictionary(column.type):
        column = column.dictionary_decode()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes and SLICE_ROWS rows each, or of one longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        stop = min(stop, row + SLICE_ROWS)
        yield row, stop
        row = stop


def sliced(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Record batches cut to about ``limit`` bytes of their text column, which bounds a task's memory."""
    for batch in batches:
        for row, stop in slices(text_bytes(batch.column("text"))[1], limit):
            yield batch.slice(row, stop - row)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside exchange at most BATCH_ROWS rows at once with Python.

    Executor and worker both hold a whole batch, so this bounds the memory of
    both. A smaller number that the session has already stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    earlier = spark.conf.get(key)
    if not 0 < int(earlier) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(key, earlier)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _BASE_INVERSE):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers, dtype=np.uint64))
    return both[0], both[1]


class RangeHash:
    """Hashes of any byte ranges of one array, after one pass over it."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, int(len(data)).bit_length())
        forward, self._back = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * forward[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._back[start])

    def rolling(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from each position on."""
        sums = self._sums
        return mix((sums[width:] - sums[:-width]) * self._back[:len(sums) - width])


class Words(NamedTuple):
    """Words of consecutive rows: byte ranges, hashes, and each row's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    hashes: RangeHash

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, row by row."""
    lowered = WORD_BYTES[data]
    inside = lowered != 0
    joined = inside[1:] & inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    joined[edges - 1] = False
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~joined
    ends[:-1] &= ~joined
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = RangeHash(lowered)
    return Words(start, end, hashes(start, end), np.searchsorted(start, offsets), hashes)


def word_slices(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """The words of a text column in bounded slices of rows: first row, end row, words."""
    data, offsets = text_bytes(column)
    for row, stop in slices(offsets):
        part = data[offsets[row]:offsets[stop]]
        yield row, stop, words(part, offsets[row:stop + 1] - offsets[row])


def list_array(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from flat values and the number of values in each row."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def with_text_columns(frame: DataFrame, new: str, compute: Callable[[pa.Array], list[pa.Array]],
                      text: str = "text", keep_text: bool = True) -> DataFrame:
    """Append the columns that ``compute`` derives from a text column, batch by batch.

    ``new`` is the DDL of the added columns; columns of ``frame`` with those
    names are replaced. ``keep_text=False`` leaves the text out of the result.
    """
    added = T.StructType.fromDDL(new)
    frame = frame.drop(*added.names)
    fields = [f for f in frame.schema.fields if keep_text or f.name != text]
    names = [f.name for f in fields] + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [batch.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays([*kept, *compute(batch.column(text))], names=names)

    return frame.mapInArrow(run, T.StructType(fields + added.fields))
