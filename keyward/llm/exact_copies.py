"""Exact copies of texts, found with compressed radix tries.

Texts meet by length and content hash. Each task inserts the full byte strings
it receives into a Patricia trie, so bytes and not hashes decide what is equal.
The node at which a text ends keeps the identifier that owns the text and the
number of rows that hold it.

A task first merges the texts it reads, so each text crosses the network once
per task however many copies it has. A trie that outgrows its bound gives up
its largest subtree: the texts below it, and those that arrive later, are
written out and meet again in a further pass over more and smaller partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions.storage import stored

# Bytes of edge labels that one trie holds before a subtree is given up.
TRIE_BYTES = 128 << 20
# Each further pass deals the texts of given-up subtrees to this many times as many partitions.
PASS_GROWTH = 8
BATCH_BYTES = 4 << 20

_FIELDS = "text binary, owner bigint, n_rows bigint, settled boolean"
Entry = tuple[bytes, int | None, int]


class _Node:
    __slots__ = ("label", "children", "owner", "n_rows")

    def __init__(self, label: bytes, owner: int | None = None, n_rows: int = 0):
        self.label, self.owner, self.n_rows = label, owner, n_rows
        self.children: dict[int, _Node | None] = {}


class Trie:
    """Byte strings with the identifier that owns each and its number of rows.

    ``choose`` picks the owner of two identifiers, such as ``min``; a null
    identifier owns a string only if no other one holds it.
    """

    def __init__(self, choose: Callable[[int, int], int] = min):
        self.choose, self.root, self.size = choose, _Node(b""), 0

    def insert(self, text: bytes, owner: int | None, n_rows: int = 1) -> bool:
        """Add rows of a string; false if it belongs to a subtree that was given up."""
        node, at = self.root, 0
        while at < len(text):
            first = text[at]
            child = node.children.get(first)
            if child is None:
                if first in node.children:
                    return False
                node.children[first] = _Node(text[at:], owner, n_rows)
                self.size += len(text) - at
                return True
            if not text.startswith(child.label, at):
                child = node.children[first] = _split(child, text, at)
            node, at = child, at + len(child.label)
        if node.owner is None or owner is None:
            node.owner = owner if node.owner is None else node.owner
        else:
            node.owner = self.choose(node.owner, owner)
        node.n_rows += n_rows
        return True

    def give_up_subtree(self) -> Iterator[Entry]:
        """Remove the largest subtree below the first fork and return its strings; none if nothing forks."""
        node, prefix = self.root, b""
        while len(node.children) == 1 and not node.n_rows and (only := next(iter(node.children.values()))):
            node, prefix = only, prefix + only.label
        sizes = {first: sum(len(part.label) for part, _ in _below(child, b""))
                 for first, child in node.children.items() if child}
        if len(node.children) + bool(node.n_rows) < 2 or not sizes:
            return
        largest = max(sizes, key=sizes.get)
        child, node.children[largest] = node.children[largest], None
        self.size -= sizes[largest]
        yield from _entries(child, prefix)

    def entries(self) -> Iterator[Entry]:
        """Every string with its owner and number of rows."""
        return _entries(self.root, b"")


def _split(child: _Node, text: bytes, at: int) -> _Node:
    """Cut an edge where it parts from ``text`` and return the node at the cut."""
    label = child.label
    same, most = 1, min(len(label), len(text) - at)
    while same < most:
        middle = (same + most + 1) // 2
        if label[same:middle] == text[at + same:at + middle]:
            same = middle
        else:
            most = middle - 1
    fork = _Node(label[:same])
    child.label = label[same:]
    fork.children[child.label[0]] = child
    return fork


def _below(node: _Node, prefix: bytes) -> Iterator[tuple[_Node, bytes]]:
    """The nodes from ``node`` down, each with the string that leads to its edge."""
    waiting = [(node, prefix)]
    while waiting:
        node, prefix = waiting.pop()
        yield node, prefix
        if node.children:
            prefix += node.label
            waiting.extend((child, prefix) for child in node.children.values() if child)


def _entries(node: _Node, prefix: bytes) -> Iterator[Entry]:
    return ((before + part.label, part.owner, part.n_rows) for part, before in _below(node, prefix) if part.n_rows)


def _batches(entries: Iterator[Entry], settled: bool) -> Iterator[pa.RecordBatch]:
    """Record batches of about BATCH_BYTES."""
    rows, size = [], 0
    for entry in entries:
        rows.append(entry)
        size += len(entry[0]) + 32
        if size > BATCH_BYTES:
            yield _batch(rows, settled)
            rows, size = [], 0
    if rows:
        yield _batch(rows, settled)


def _batch(rows: list[Entry], settled: bool) -> pa.RecordBatch:
    text, owner, n_rows = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(text, pa.binary()), pa.array(owner, pa.int64()), pa.array(n_rows, pa.int64()),
         pa.array([settled] * len(rows))], names=["text", "owner", "n_rows", "settled"])


def merge_texts(frame: DataFrame, choose: Callable[[int, int], int] = min, limit: int = TRIE_BYTES) -> DataFrame:
    """Merge equal texts within each partition: columns text, owner, n_rows, settled.

    ``frame`` has the columns text (binary), owner and n_rows. A text of a
    subtree that was given up isn't settled and may come in several rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(choose)
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("text", "owner", "n_rows")))
            yield from _batches((row for row in rows if not trie.insert(*row)), False)
            while trie.size > limit:
                given_up = list(trie.give_up_subtree())
                if not given_up:
                    break
                yield from _batches(iter(given_up), False)
        yield from _batches(trie.entries(), True)

    return frame.select("text", "owner", "n_rows").mapInArrow(run, _FIELDS)


def copied_texts(texts: DataFrame, choose: Callable[[int, int], int] = min, limit: int = TRIE_BYTES) -> DataFrame:
    """Every text that several rows hold: text_sha256, owner, n_rows.

    ``texts`` has the columns text (binary) and owner.
    """
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = merge_texts(texts.withColumn("n_rows", F.lit(1).cast("bigint")), choose, limit)
    by = [F.octet_length("text"), F.xxhash64("text")]
    dealt, found = met.repartition(*by), None
    while True:
        merged = merge_texts(dealt, choose, limit).where("n_rows > 1 OR NOT settled")
        merged = stored(merged.select(F.sha2("text", 256).alias("text_sha256"), "owner", "n_rows",
                                      F.when(~F.col("settled"), F.col("text")).alias("text"), "settled"), "tries")
        copies = merged.where("settled").select("text_sha256", "owner", "n_rows")
        found = copies if found is None else found.union(copies)
        rest = merged.where("NOT settled")
        if rest.isEmpty():
            return found
        partitions *= PASS_GROWTH
        dealt = rest.repartition(partitions, *by)


def exact_copies(docs: DataFrame, keep: str = "smallest", limit: int = TRIE_BYTES) -> DataFrame:
    """Which row of equal texts stays: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep`` says whether the smallest or the largest id stays. Every row comes
    back, and ``group_size`` counts the rows of its text. A null text is an empty
    one. A null id stays only if all ids of its text are null. Rows that repeat
    an id and a text are one document, so they stay or go together. Other
    columns of ``docs`` play no part.
    """
    choose = {"smallest": min, "largest": max}[keep]
    texts = docs.select(F.col("doc_id").cast("bigint").alias("owner"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    groups = copied_texts(texts, choose, limit).withColumnRenamed("owner", "first")
    rows = texts.select(F.col("owner").alias("doc_id"), F.sha2("text", 256).alias("text_sha256"))
    keep_id = F.when(F.col("n_rows").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    return (rows.join(groups, "text_sha256", "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("n_rows", F.lit(1)).cast("bigint").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
