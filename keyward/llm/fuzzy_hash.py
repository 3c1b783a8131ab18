"""Fuzzy fingerprints: hashes of chunks whose borders depend on the content.

A hash of the last seven bytes rolls over a text. Where it falls into a fixed class,
a chunk ends; so an edit changes the chunks around it, and those further on keep their
borders. Each chunk is written as one character. The class is the rarer the longer the
text, which gives every text some dozens of chunks.

A fingerprint reads ``size:chunks:chunks``: the binary logarithm of the chunk size, and
the chunks for that size and for twice that size. So texts of somewhat different length
still have chunks of one size, and those are compared by edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.llm.text import RangeHash, slices, text_bytes

ROLLED = 7
# A text of this many bytes still has chunks of one byte on average.
CHUNKS = 48
# Unrelated fingerprints share single characters by chance, but hardly a run of this length.
COMMON_RUN = 4
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _chunks(hashes: RangeHash, depth: np.ndarray, offsets: np.ndarray, level: np.ndarray) -> list[str]:
    """The chunk letters of each row at its level."""
    size = np.diff(offsets)
    row = np.repeat(np.arange(len(size)), size)
    cut = np.flatnonzero(depth >= level[row])
    # In a monotonous stretch every place may end a chunk; it gets no more than one.
    owner = row[cut]
    cut = cut[(np.diff(cut, prepend=0) >= (1 << level[owner]) // 4) | (np.diff(owner, prepend=-1) > 0)]
    ends = np.union1d(cut + 1, offsets[1:][size > 0])
    begins = np.append(0, ends[:-1])[:len(ends)]
    letters = LETTERS[(hashes(begins, ends) >> np.uint64(58)).astype(np.int64)].tobytes().decode()
    first = np.searchsorted(ends, offsets, "right")
    return [letters[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def fingerprints(column: pa.Array) -> pa.Array:
    """The fingerprint of each text; a null counts as empty."""
    data, all_offsets = text_bytes(column)
    found = []
    for begin, end in slices(all_offsets):
        offsets = all_offsets[begin:end + 1] - all_offsets[begin]
        part = data[all_offsets[begin]:all_offsets[end]]
        size = np.diff(offsets)
        level = np.maximum(np.log2(np.maximum(size, 1) / CHUNKS), 0).astype(np.int64)
        place = np.arange(len(part))
        start = np.repeat(offsets[:-1], size)
        hashes = RangeHash(part)
        rolled = hashes(np.maximum(place + 1 - ROLLED, start), place + 1)
        # The number of zeros at the end of each hash; half as many places have one more.
        depth = np.log2(((rolled & (~rolled + np.uint64(1))) | (rolled == 0).astype(np.uint64)).astype(np.float64)).astype(np.int8)
        found += [f"{n}:{a}:{b}" for n, a, b in zip(level.tolist(), _chunks(hashes, depth, offsets, level),
                                                    _chunks(hashes, depth, offsets, level + 1))]
    return pa.array(found, pa.string())


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; 0 if their chunk sizes don't meet."""
    a, b = F.split(left, ":"), F.split(right, ":")
    gap = a[0].cast("int") - b[0].cast("int")

    def alike(x: Column, y: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(x) - COMMON_RUN + 1, F.lit(1))),
                           lambda at: F.substring(x, at, COMMON_RUN))
        related = F.exists(runs, lambda run: F.contains(y, run))
        return F.when(related, 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y))).otherwise(0.0)

    return (F.when(left == right, 1.0)
            .when((F.length(a[1]) == 0) | (F.length(b[1]) == 0), 0.0)
            .when(gap == 0, F.greatest(alike(a[1], b[1]), alike(a[2], b[2])))
            .when(gap == 1, alike(a[1], b[2])).when(gap == -1, alike(a[2], b[1])).otherwise(0.0))


def _dealt(borders: np.ndarray, least: int):
    """Give each document its range of ids, and copy the first of each range behind the range before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("key").to_numpy()
            number = np.searchsorted(borders, key, "right").astype(np.int32)
            first = np.flatnonzero(np.isin(key, np.append(borders, least)))
            for rows, place, copy in ((np.arange(len(key)), number, False),
                                      (first, np.where(key[first] == least, len(borders), number[first] - 1), True)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place.astype(np.int32)), pa.array(np.full(len(rows), copy)),
                     *batch.take(pa.array(rows)).columns], names=["range", "copy", *batch.schema.names])

    return run


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each document with the one behind it in its sorted range, and edit its text."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        held = table.slice(table.num_rows - 1)
        if table.num_rows > 1:
            yield from _edited(table.combine_chunks().to_batches()[0])


def _edited(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    _, offsets = text_bytes(batch.column("text"))
    number, copy = batch.column("range").to_numpy(), batch.column("copy").to_numpy(zero_copy_only=False)
    paired = (number[1:] == number[:-1]) & ~copy[:-1]
    for row, stop in slices(offsets[:-1]):
        part = batch.slice(row, stop - row + 1)
        texts = [text or "" for text in part.column("text").to_pylist()]
        edited = pa.array([own[:len(own) - len(own) // 2] + following[:len(own) // 2]
                           for own, following in zip(texts, texts[1:])], pa.string())
        prints = fingerprints(part.column("text"))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id")[:-1], pa.array([len(text) for text in texts[:-1]], pa.int64()), edited,
             prints[:-1], fingerprints(edited), prints[1:]],
            names=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "next_fingerprint"],
        ).filter(pa.array(paired[row:stop]))


def compared_with_next(docs: DataFrame, ranges: int = 1000) -> DataFrame:
    """Fingerprint every document, the next one by id, and an edited text made of both.

    Columns: doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    next_fingerprint, near_edited and near_next, the last two being likenesses to the
    document's own fingerprint. In the edited text the last half of a document (rounded
    down) is replaced by as many characters from the start of the next one, or all it
    has. The last document is followed by the first. Null texts are empty; null ids come
    first, and rows with one id are ordered by a hash of their text.

    The documents are dealt out in ranges of ids that begin with an id from the table,
    so the first document of a range can be copied behind the range before, and every
    document has its neighbour at hand in one task.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2 ** 63)).alias("key"),
                        F.xxhash64("text").alias("tie"), "doc_id", "text")
    borders, least = texts.agg(F.percentile_approx("key", [n / ranges for n in range(ranges)], 10 * ranges),
                               F.min("key")).first()
    if least is None:
        borders, least = [], 0
    dealt = texts.mapInArrow(_dealt(np.unique(np.array([b for b in borders if b > least], np.int64)), least),
                             f"range int, copy boolean, {', '.join(f'{n} {t}' for n, t in texts.dtypes)}")
    ordered = dealt.repartition("range").sortWithinPartitions("range", "copy", "key", "tie")
    names = "edited string, fingerprint string, edited_fingerprint string, next_fingerprint string"
    found = ordered.mapInArrow(_with_next, f"doc_id {dict(docs.dtypes)['doc_id']}, n_chars bigint, {names}")
    own = F.col("fingerprint")
    return (found.withColumn("near_edited", likeness(own, F.col("edited_fingerprint")))
            .withColumn("near_next", likeness(own, F.col("next_fingerprint"))))
