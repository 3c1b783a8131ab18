"""Remove every passage of 100 bytes or more that already stands earlier in the corpus.

The 100 bytes from each place on form a window. The corpus is dealt out by content:
a window belongs to its anchor, the 32 bytes in it with the least hash, so equal
windows meet wherever they stand. Neighbouring windows with one anchor form a zone.

Zones that repeat as a whole need no closer look: all but the first are repeats. Where
an anchor has several different zones, their texts are laid end to end and sorted by
suffix, and a Burrows-Wheeler transform gives the common prefixes of neighbours. They
are found breadth first by increasing length: two suffixes that begin alike share one
byte more than the suffixes that follow them. The expansion stops at 100; neighbours
that are not told apart by then hold the same window.

An anchor with very many zones is dealt out in blocks. What is first in its block is
then compared across blocks by a digest of the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions.storage import stored
from keyward.llm.text import RangeHash, sliced, text_bytes

WINDOW = 100
ANCHOR = 32
# Zones of one anchor that are sorted together, at most.
BLOCK_ZONES = 1024
# Bytes sorted at once inside a task; the arrays for so many stay in a processor's cache.
SORT_BYTES = 1 << 18

_PLACES = WINDOW - ANCHOR + 1
_LOW = np.uint64(0xFFFFFFFF)
# A byte that no UTF-8 text holds.
_END = np.uint8(0xFF)


def _anchors(hashes: RangeHash, size: int) -> np.ndarray:
    """The anchor of the window at each place: the leftmost least hash among its places."""
    rolled = hashes.rolling(ANCHOR)[:size]
    blocks = -(-len(rolled) // _PLACES)
    value = np.full(blocks * _PLACES, np.iinfo(np.uint64).max)
    value[:len(rolled)] = (rolled & ~_LOW) | np.arange(len(rolled), dtype=np.uint64)
    value = value.reshape(blocks, _PLACES)
    ahead = np.minimum.accumulate(value, 1).ravel()
    behind = np.minimum.accumulate(value[:, ::-1], 1)[:, ::-1].ravel()
    windows = size - WINDOW + 1
    return (np.minimum(behind[:windows], ahead[_PLACES - 1:_PLACES - 1 + windows]) & _LOW).astype(np.int64)


def _zones(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The zones of consecutive texts: row, place, number of windows, anchor hash and content hash."""
    if len(data) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = RangeHash(data)
    anchor = _anchors(hashes, len(data))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = np.arange(len(anchor)) + WINDOW <= offsets[row + 1]
    fresh = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
    first = np.flatnonzero(fresh & inside)
    last = np.flatnonzero(inside & np.append(fresh[1:] | ~inside[1:], True))
    at = anchor[first]
    return (row[first], first - offsets[row[first]], last - first + 1,
            hashes(at, at + ANCHOR).view(np.int64), hashes(first, last + WINDOW).view(np.int64))


def _later(group: np.ndarray, *occurrence: np.ndarray) -> np.ndarray:
    """Which rows of sorted groups differ from the first row of their group."""
    fresh = np.append(True, group[1:] != group[:-1])[:len(group)]
    first = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    return np.logical_or.reduce([part != part[first] for part in occurrence])


def _all_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Zones of a task's texts; those that a slice of texts holds earlier are marked as known repeats."""
    for batch in sliced(batches):
        doc, mark = (batch.column(c).to_numpy() for c in ("doc", "mark"))
        row, place, windows, anchor, content = _zones(*text_bytes(batch.column("text")))
        order = np.lexsort((place, mark[row], doc[row], content))
        known = np.zeros(len(order), bool)
        known[order] = _later(content[order], doc[row[order]], mark[row[order]], place[order])
        anchor = np.where(known, content ^ (place + doc[row]), anchor)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (anchor, content, doc[row], mark[row], place.astype(np.int32),
                                   np.where(known, -windows, windows).astype(np.int32))],
            names=["anchor", "content", "doc", "mark", "place", "windows"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted zones into repeats (null anchor) and zones whose anchor has others, too."""
    held, before = None, None

    def told(doc, mark, place, windows, anchor, repeat):
        return pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(mark), pa.array(place), pa.array(place + np.abs(windows) + WINDOW - 1),
             pa.array(anchor, mask=repeat)], names=["doc", "mark", "place", "stop", "anchor"])

    for batch in batches:
        cols = [batch.column(c).to_numpy() for c in ("anchor", "content", "doc", "mark", "place", "windows")]
        if held is not None:
            cols = [np.append(h, c) for h, c in zip(held, cols)]
        anchor, content, doc, mark, place, windows = cols
        if not len(anchor):
            continue
        known = windows < 0
        usual = np.flatnonzero(~known)
        fresh = np.append(True, (anchor[usual[1:]] != anchor[usual[:-1]])
                          | (content[usual[1:]] != content[usual[:-1]]))[:len(usual)]
        first = usual[fresh]
        source = first[np.cumsum(fresh) - 1] if len(usual) else usual
        same = (doc[source] == doc[usual]) & (mark[source] == mark[usual]) & (place[source] == place[usual])
        repeat = np.sort(np.concatenate([np.flatnonzero(known), usual[~same]]))
        yield told(*(x[repeat] for x in (doc, mark, place, windows, anchor)), np.ones(len(repeat), bool))
        if not len(first):
            held = None
            continue
        met = anchor[first[1:]] == anchor[first[:-1]]
        shared = np.append(before is None or before == anchor[first[0]], met) | np.append(met, False)
        shared = first[:-1][shared[:-1]]
        yield told(*(x[shared] for x in (doc, mark, place, windows, anchor)), np.zeros(len(shared), bool))
        held = [x[first[-1]] for x in cols]
        before = anchor[first[-2]] if len(first) > 1 else before
    if held is not None:
        yield told(*(np.array([held[i]]) for i in (2, 3, 4, 5, 0)), np.zeros(1, bool))


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Suffixes sorted by at least their first WINDOW bytes."""
    size = len(data)
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    key = np.zeros(size, np.uint64)
    for step in range(8):
        key = (key << np.uint64(8)) | padded[step:step + size]
    length = 8
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(size, np.uint64)
        rank[order] = np.cumsum(np.append(1, ordered[1:] != ordered[:-1])).astype(np.uint64)
        if length >= WINDOW:
            return order
        key = rank << np.uint64(32)
        key[:-length] |= rank[length:]
        length *= 2


def same_windows(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places sorted by suffix, and whether each begins with the same WINDOW bytes as the one before.

    The last place is an end mark behind the data.
    """
    data = np.append(data, _END)
    order = suffix_order(data)
    transform = data[order - 1]
    following = np.argsort(transform, kind="stable").astype(np.int32)
    first = transform[following]
    told = np.append(True, first[1:] != first[:-1])
    open_ = np.flatnonzero(~told)
    low, high = following[open_ - 1], following[open_]
    for _ in range(WINDOW - 1):
        shorter = np.cumsum(told, dtype=np.int32)
        new = shorter[high] != shorter[low]
        if not new.any():
            break
        told[open_[new]] = True
        open_, low, high = open_[~new], low[~new], high[~new]
    return order, ~told


def _compare(batch: pa.Table) -> pa.RecordBatch:
    """Repeated windows among whole groups of zones, and the digests of the others if their anchor is split."""
    data, offsets = text_bytes(batch.column("zone").combine_chunks())
    doc, mark, place, split = (batch.column(c).to_numpy() for c in ("doc", "mark", "place", "split"))
    zone = np.repeat(np.arange(len(doc)), np.diff(offsets))
    at = place[zone] + np.arange(len(data)) - offsets[zone]
    whole = np.append(np.arange(len(data)) + WINDOW <= offsets[zone + 1], False)
    order, same = same_windows(data)
    group = np.cumsum(~same)[whole[order]]
    order = order[whole[order]]
    by_age = np.lexsort((at[order], mark[zone[order]], doc[zone[order]], group))
    order, group = order[by_age], group[by_age]
    later = _later(group, doc[zone[order]], mark[zone[order]], at[order])
    hit = np.zeros(len(data), bool)
    hit[order[later]] = True
    linked = hit[1:] & hit[:-1] & (zone[1:] == zone[:-1])
    begin = np.flatnonzero(hit & ~np.append(False, linked))
    end = np.flatnonzero(hit & ~np.append(linked, False))
    lone = np.sort(order[~later & split[zone[order]]])
    digest = RangeHash(data)(lone, lone + WINDOW).view(np.int64) if len(lone) else np.zeros(0, np.int64)
    rows = np.append(begin, lone)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[zone[rows]]), pa.array(mark[zone[rows]]), pa.array(at[rows].astype(np.int32)),
         pa.array((np.append(at[end], at[lone]) + WINDOW).astype(np.int32)),
         pa.array(np.append(np.zeros(len(begin), np.int64), digest), mask=np.arange(len(rows)) < len(begin))],
        names=["doc", "mark", "place", "stop", "digest"])


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the zones of sorted groups, as many whole groups at once as fit in SORT_BYTES."""
    waiting = None
    step = SORT_BYTES // (2 * WINDOW)
    for part in (batch.slice(row, step) for batch in batches for row in range(0, batch.num_rows, step)):
        table = pa.Table.from_batches([part])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        if waiting.column("zone").nbytes >= SORT_BYTES:
            group = waiting.column("shard").to_numpy()
            cut = int(np.searchsorted(group, group[-1]))
            if cut:
                yield _compare(waiting.slice(0, cut))
                waiting = waiting.slice(cut)
    if waiting is not None and waiting.num_rows:
        yield _compare(waiting)


def _cut_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the zones listed beside each text."""
    for batch in sliced(batches):
        data, offsets = text_bytes(batch.column("text"))
        lists = batch.column("zones")
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        zones = lists.flatten()
        place, stop, shard, split = (zones.field(i).to_numpy(zero_copy_only=False) for i in range(4))
        size = (stop - place).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(size)])
        taken = data[np.arange(ends[-1]) + np.repeat(offsets[row] + place - ends[:-1], size)]
        zone = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)),
                                                              pa.py_buffer(taken)])
        doc, mark = (batch.column(c).to_numpy()[row] for c in ("doc", "mark"))
        yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(doc), pa.array(mark), pa.array(place),
                                          pa.array(split), zone],
                                         names=["shard", "doc", "mark", "place", "split", "zone"])


def _keyed(docs: DataFrame) -> DataFrame:
    """Add doc and mark, which name a document: its id (a null comes before all others) and a hash of its text."""
    return (docs.withColumn("doc", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2 ** 63)))
            .withColumn("mark", F.xxhash64("text")))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte ranges that repeat earlier text: doc, mark, and spans, an array of (place, stop).

    Earlier means in a document with a smaller id, or further ahead in the same
    one. Ranges may overlap. Texts shorter than a window have none.
    """
    texts = _keyed(docs.select("doc_id", "text")).select("doc", "mark", "text")
    zones = texts.mapInArrow(_all_zones, "anchor bigint, content bigint, doc bigint, mark bigint, place int, windows int")
    ordered = zones.repartitionByRange("anchor", "content").sortWithinPartitions(
        "anchor", "content", "doc", "mark", "place")
    settled = stored(ordered.mapInArrow(_settle, "doc bigint, mark bigint, place int, stop int, anchor bigint"), "zones")
    shared = settled.where("anchor IS NOT NULL")
    blocks = (shared.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
              .select("anchor", F.ceil(F.col("n") / BLOCK_ZONES).alias("blocks")))
    block = F.pmod(F.xxhash64("doc", "place"), F.col("blocks"))
    asked = (shared.join(blocks.hint("merge"), "anchor")
             .select("doc", "mark", F.struct("place", "stop", F.xxhash64("anchor", block).alias("shard"),
                                             (F.col("blocks") > 1).alias("split")).alias("zone"))
             .groupBy("doc", "mark").agg(F.collect_list("zone").alias("zones")))
    cut = texts.join(asked.hint("merge"), ["doc", "mark"]).mapInArrow(
        _cut_zones, "shard bigint, doc bigint, mark bigint, place int, split boolean, zone binary")
    compared = stored(cut.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _compare_groups, "doc bigint, mark bigint, place int, stop int, digest bigint"), "windows")
    lone = compared.where("digest IS NOT NULL").select("digest", F.struct("doc", "mark", "place").alias("window"))
    earliest = lone.groupBy("digest").agg(F.min("window").alias("earliest"))
    across = lone.join(earliest.hint("merge"), "digest").where("window != earliest").select("window.*")
    spans = (settled.where("anchor IS NULL").select("doc", "mark", "place", "stop")
             .union(compared.where("digest IS NULL").select("doc", "mark", "place", "stop"))
             .union(across.select("doc", "mark", "place", (F.col("place") + WINDOW).alias("stop"))))
    return spans.groupBy("doc", "mark").agg(F.collect_list(F.struct("place", "stop")).alias("spans"))


def _removed(data: np.ndarray, offsets: np.ndarray, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes covered by each row's spans, and the number of maximal runs of them in each row."""
    row = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    both = spans.flatten()
    place, stop = (both.field(i).to_numpy(zero_copy_only=False).astype(np.int64) + offsets[row] for i in (0, 1))
    cover = np.bincount(place, minlength=len(data) + 1) - np.bincount(stop, minlength=len(data) + 1)
    gone = np.cumsum(cover[:-1]) > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = gone[edges]
    return gone, np.diff(np.append(0, np.cumsum(begins))[offsets])


def _keep(whole_characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            text = batch.column("text")
            data, offsets = text_bytes(text)
            gone, runs = _removed(data, offsets, batch.column("spans"))
            if whole_characters and len(data):
                begins = np.flatnonzero((data & 0xC0) != 0x80)
                gone = np.repeat(np.logical_and.reduceat(gone, begins), np.diff(np.append(begins, len(data))))
            removed = np.append(0, np.cumsum(gone))[offsets]
            kept = pa.Array.from_buffers(pa.large_binary(), len(text), [None, pa.py_buffer(offsets - removed),
                                                                        pa.py_buffer(data[~gone])])
            rest = [batch.column(i) for i in range(batch.num_columns - 2)]
            yield pa.RecordBatch.from_arrays(
                [*rest, kept.cast(pa.binary()), pa.array(np.diff(offsets)), pa.array(np.diff(removed)),
                 pa.array(runs.astype(np.int64))],
                names=[*batch.schema.names[:-2], "kept", "n_bytes", "n_removed", "n_spans"])

    return run


def kept_bytes(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """What is left of every text without its repeated passages.

    Columns: original (a struct of the other columns of ``docs``), kept (binary),
    n_bytes, n_removed and n_spans, the number of separate runs removed. With
    ``whole_characters``, a character goes only if all its bytes do. A null text
    counts as empty. Rows that share id and text count as one document, so they
    don't remove each other.
    """
    spans = repeated_spans(docs)
    others = [F.col(name) for name in docs.columns if name != "text"]
    texts = _keyed(docs.select("doc_id", F.struct(*others).alias("original"), "text"))
    joined = texts.join(spans.hint("merge"), ["doc", "mark"], "left").select("original", "text", "spans")
    original = texts.schema["original"].dataType.simpleString()
    return joined.mapInArrow(_keep(whole_characters), f"original {original}, kept binary, n_bytes bigint, "
                                                      "n_removed bigint, n_spans bigint")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents without passages that stand earlier in the corpus; every row stays.

    A null text becomes an empty one. ``n_chars``, if there is such a column, is brought up to date.
    """
    kept = kept_bytes(docs, whole_characters=True).withColumn("text", F.decode("kept", "UTF-8"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return kept.select(*(new.get(name, F.col("original").getField(name)).alias(name) for name in docs.columns))
