"""Remove sentences that stand in a run of sentences seen earlier in the corpus.

Every run of three consecutive sentences of a document is hashed, like a window that
slides over it by one sentence. So is every run of one or two sentences that is long
enough, and a document of fewer than three sentences as a whole. The hashes of all documents are joined; every run but
the first with its hash is a repeat, and the sentences it covers go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions.storage import stored
from keyward.llm.text import RangeHash, mix, slices, text_bytes

RUN = 3
# One or two sentences form a run of their own from this many bytes on, about 20 words.
LONG_BYTES = 100
# Marks that end a sentence without white space behind them, and what may close a quotation after them.
_FULL_STOPS = [int.from_bytes(mark.encode(), "big") for mark in "。！？｡।॥።။។"]
_CLOSERS = [int.from_bytes(mark.encode(), "big") for mark in "」』）》”’"]
_ODD = np.uint64(0xD1342543DE82EF95)


def _full_stops(data: np.ndarray) -> np.ndarray:
    """The places behind full stops that need no white space, and behind a quotation mark that follows one."""
    lead = np.flatnonzero(data[:-2] >= 0xE0)
    char = data[lead].astype(np.int64) << 16 | data[lead + 1].astype(np.int64) << 8 | data[lead + 2]
    ends = lead[np.isin(char, _FULL_STOPS)]
    ends = np.union1d(ends, np.intersect1d(lead[np.isin(char, _CLOSERS)], ends + 3))
    return np.setdiff1d(ends + 3, ends)


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sentences begin and end.

    A sentence ends behind ``.``, ``!``, ``?`` or their Arabic forms before white space,
    behind the full stops of scripts that put no space there, and at a line break. The white space around it belongs to none.
    """
    space = np.isin(data, np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8))
    mark = np.isin(data, np.frombuffer(b".!?", np.uint8))
    mark[1:] |= (data[:-1] == 0xD8) & (data[1:] == 0x9F) | (data[:-1] == 0xDB) & (data[1:] == 0x94)
    stop = data == 10
    stop[1:] |= mark[:-1] & space[1:]
    cut = np.union1d(np.append(np.flatnonzero(stop), _full_stops(data)), offsets)
    written = np.flatnonzero(~space)
    low, high = np.searchsorted(written, cut[:-1]), np.searchsorted(written, cut[1:])
    filled = high > low
    return written[low[filled]], written[high[filled] - 1] + 1


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every run of sentences, with its document and span.

    A span is four times the number of its first sentence, plus how many it has.
    """
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        doc, mark = batch.column("doc").to_numpy(), batch.column("mark").to_numpy()
        for row, stop in slices(offsets):
            part, inner = data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
            begin, end = sentences(part, inner)
            single = RangeHash(part)(begin, end)
            owner = np.searchsorted(inner, begin, "right") - 1
            number = np.arange(len(begin)) - np.searchsorted(owner, owner)
            count = np.bincount(owner, minlength=stop - row)
            joined = np.zeros(len(begin), np.uint64)
            for size in range(1, RUN + 1):
                whole = np.flatnonzero(number + size <= count[owner])
                joined[whole] = mix(joined[whole] * _ODD + single[whole + size - 1])
                if size < RUN:
                    long = end[whole + size - 1] - begin[whole] >= LONG_BYTES
                    whole = whole[long | (count[owner[whole]] == size)]
                at = owner[whole] + row
                yield pa.RecordBatch.from_arrays(
                    [pa.array(joined[whole].view(np.int64)), pa.array(doc[at]), pa.array(mark[at]),
                     pa.array((number[whole] * 4 + size).astype(np.int32))], names=["run", "doc", "mark", "span"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the sentences of its repeated runs, and without the white space behind them."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        texts, counts, gone_counts = [], [], []
        for row, stop in slices(offsets):
            part, inner = data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
            begin, _ = sentences(part, inner)
            first = np.searchsorted(begin, inner)
            lists = batch.column("runs").slice(row, stop - row)
            owner = np.repeat(np.arange(stop - row), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            span = lists.flatten().to_numpy(zero_copy_only=False)
            at, size = first[owner] + span // 4, span % 4
            gone = np.zeros(len(begin), bool)
            for step in range(RUN):
                gone[at[size > step] + step] = True
            # A sentence reaches up to the next one, or to the end of its text.
            reach = np.append(begin, len(part))[1:]
            row_end = inner[np.searchsorted(inner, begin, "right")]
            cover = np.zeros(len(part) + 1, np.int32)
            np.add.at(cover, begin[gone], 1)
            np.add.at(cover, np.minimum(reach, row_end)[gone], -1)
            kept = np.cumsum(cover[:-1]) == 0
            ends = np.append(0, np.cumsum(kept))[inner]
            texts.append(pa.Array.from_buffers(pa.string(), stop - row, [None, pa.py_buffer(ends.astype(np.int32)),
                                                                        pa.py_buffer(part[kept])]))
            counts.append(np.diff(first))
            gone_counts.append(np.diff(np.append(0, np.cumsum(gone))[first]))
        if texts:
            yield pa.RecordBatch.from_arrays(
                [batch.column("original"), pa.concat_arrays(texts), pa.array(np.concatenate(counts)),
                 pa.array(np.concatenate(gone_counts))], names=["original", "text", "n_sentences", "n_removed"])


def without_repeated_sentences(docs: DataFrame) -> DataFrame:
    """Every document without the sentences of runs that stand earlier in the corpus.

    Columns: original (a struct of the other columns of ``docs``), text, n_sentences
    and n_removed. Earlier means in a document with a smaller id (a null id comes
    first), or further ahead in the same one. A text of fewer than three sentences is
    one run; a null text becomes an empty one. Rows that share id
    and text count as one document.
    """
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2 ** 63)).alias("doc")
    texts = docs.select(key, F.xxhash64("text").alias("mark"), "text",
                        F.struct(*(F.col(name) for name in docs.columns if name != "text")).alias("original"))
    runs = stored(texts.select("doc", "mark", "text").mapInArrow(_runs, "run bigint, doc bigint, mark bigint, span int"),
                  "runs")
    place = F.struct("doc", "mark", "span")
    earliest = (runs.groupBy("run").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
                .where("earliest != latest").select("run", "earliest"))
    again = (runs.join(earliest.hint("merge"), "run").where(place != F.col("earliest"))
             .groupBy("doc", "mark").agg(F.collect_set("span").alias("runs")))
    original = texts.schema["original"].dataType.simpleString()
    return (texts.join(again.hint("merge"), ["doc", "mark"], "left").select("original", "text", "runs")
            .mapInArrow(_cut, f"original {original}, text string, n_sentences bigint, n_removed bigint"))
