"""Benchmark passages in training documents, found with an FM-index per shard.

Every shard of documents becomes one sequence of word codes, with an FM-index
over it: the Burrows-Wheeler transform in a wavelet tree, which answers how often
a word stands in a prefix of the transform, and every few suffix positions. All
benchmark phrases are searched at once, from their last word to their first; a
phrase narrows a range of suffixes by two ranks for each word. Occurrences are
located by stepping back to the next sampled position, and merged into spans.

A phrase is a run of 13 words of a benchmark item, or a whole shorter item. Words
that no item holds can't be part of an occurrence, so only runs of benchmark words
that are long enough for the shortest phrase are indexed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.llm.text import slices, text_bytes, with_text_columns, words

PHRASE_WORDS = 13
SHARD_BYTES = 4 << 20
# Benchmark text searched in one pass; a larger benchmark takes several passes.
PASS_BYTES = 32 << 20
_SAMPLED = 8
# Codes of an indexed sequence: breaks between its runs, then words.
_BREAK, _FIRST_WORD = 1, 2


class FmIndex:
    """Counts and locates phrases in a sequence of codes from 1 to 2**bits - 1; 0 marks its end."""

    def __init__(self, codes: np.ndarray, bits: int):
        text = np.append(codes, 0).astype(np.int64)
        order = self._suffix_order(text)
        transform = text[order - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << bits))])
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (transform >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(text) - before[-1]))
            transform = np.concatenate([transform[ones == 0], transform[ones == 1]])
        kept = order % _SAMPLED == 0
        self.kept = np.concatenate([[0], np.cumsum(kept)])
        self.positions = order[kept]

    @staticmethod
    def _suffix_order(text: np.ndarray) -> np.ndarray:
        """Sort all suffixes by doubling the compared length; the end counts as the least word."""
        size, step, rank = len(text), 1, text + 1
        while True:
            following = np.zeros(size, np.int64)
            following[:-step] = rank[step:]
            key = rank * (max(size, int(text.max())) + 2) + following
            order = np.argsort(key, kind="stable")
            changes = np.append(0, key[order[1:]] != key[order[:-1]])
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(changes) + 1
            step *= 2
            if rank.max() == size or step >= size:
                return order

    def _rank(self, code: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each code stands before each row of the transform."""
        start = np.zeros_like(end)
        for bit, before, zeros in self.levels:
            one = (code >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start

    def _symbol(self, row: np.ndarray) -> np.ndarray:
        code = np.zeros_like(row)
        for _, before, zeros in self.levels:
            one = before[row + 1] - before[row]
            row = np.where(one == 1, zeros + before[row], row - before[row])
            code = code * 2 + one
        return code

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffix rows that start with each phrase; phrases are right-aligned."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.starts[-1])
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            code = phrases[live, -back]
            low[live] = self.starts[code] + self._rank(code, low[live])
            high[live] = self.starts[code] + self._rank(code, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each suffix row."""
        found, steps = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        live = np.arange(len(rows))
        rows = rows.copy()
        while len(live):
            at = rows[live]
            known = self.kept[at + 1] > self.kept[at]
            found[live[known]] = self.positions[self.kept[at[known]]] + steps[live[known]]
            live, at = live[~known], at[~known]
            code = self._symbol(at)
            rows[live] = self.starts[code] + self._rank(code, at)
            steps[live] += 1
        return found


class Phrases:
    """The phrases of benchmark items, as word codes."""

    def __init__(self, item_ids: list, texts: pa.Array):
        found = words(*text_bytes(texts))
        self.item_ids = ["" if i is None else str(i) for i in item_ids]
        self.vocabulary = np.unique(found.hash)
        self.bits = int(len(self.vocabulary) + 1).bit_length()
        codes = np.searchsorted(self.vocabulary, found.hash) + _FIRST_WORD
        lengths = np.diff(found.first)
        width = np.minimum(lengths, PHRASE_WORDS)
        counts = np.where(lengths > 0, lengths - width + 1, 0)
        item = np.repeat(np.arange(len(lengths)), counts)
        end = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts) + (found.first[:-1] + width)[item]
        at = end[:, None] - np.arange(PHRASE_WORDS, 0, -1)
        inside = np.arange(PHRASE_WORDS, 0, -1) <= width[item][:, None]
        all_codes = np.where(inside, codes[np.maximum(at, 0)] if len(codes) else 0, 0).reshape(-1, PHRASE_WORDS)
        self.codes, phrase = np.unique(all_codes, axis=0, return_inverse=True)
        self.lengths = (self.codes > 0).sum(1)
        pairs = np.unique(np.stack([phrase.reshape(-1), item], 1), axis=0)
        self.items, self.first_item = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.codes) + 1))

    def occurrences(self, hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence in the words of a shard, as (first word, phrase)."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(hashes) or not len(self.codes):
            return none
        code = np.searchsorted(self.vocabulary, hashes)
        code[code == len(self.vocabulary)] = 0
        known = self.vocabulary[code] == hashes
        begins = known.copy()
        begins[1:] &= ~(known[:-1] & (row[1:] == row[:-1]))
        run = np.cumsum(begins) - 1
        sizes = np.bincount(run[known], minlength=1)
        indexed = np.flatnonzero(known & (sizes[np.maximum(run, 0)] >= self.lengths.min()))
        if not len(indexed):
            return none
        shift = np.cumsum(np.append(0, run[indexed[1:]] != run[indexed[:-1]]))
        sequence = np.full(len(indexed) + shift[-1], _BREAK)
        sequence[np.arange(len(indexed)) + shift] = code[indexed] + _FIRST_WORD
        word_at = np.zeros(len(sequence), np.int64)
        word_at[np.arange(len(indexed)) + shift] = indexed
        index = FmIndex(sequence, self.bits)
        low, high = index.search(self.codes, self.lengths)
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrase]
        return word_at[index.locate(rows)], phrase

    def hits(self, column: pa.Array) -> list[pa.Array]:
        """For each text: its number of words, the merged word ranges hit, and the items found."""
        data, offsets = text_bytes(column)
        results = []
        for row, stop in slices(offsets, SHARD_BYTES):
            part = words(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
            owner = part.row
            at, phrase = self.occurrences(part.hash, owner)
            cover = np.zeros(len(owner) + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + self.lengths[phrase], -1)
            hit = np.cumsum(cover[:-1]) > 0
            same = hit[1:] & hit[:-1] & (owner[1:] == owner[:-1])
            begin = np.flatnonzero(hit & ~np.append(False, same)[:len(hit)])
            end = np.flatnonzero(hit & ~np.append(same, False)[:len(hit)]) + 1
            spans = [[] for _ in range(stop - row)]
            for doc, a, b in zip(owner[begin].tolist(), begin.tolist(), end.tolist()):
                spans[doc].append({"start": a - int(part.first[doc]), "end": b - int(part.first[doc])})
            items = [set() for _ in range(stop - row)]
            for doc, k in np.unique(np.stack([owner[at], phrase], 1), axis=0).tolist():
                items[doc].update(self.item_ids[i] for i in self.items[self.first_item[k]:self.first_item[k + 1]])
            results += zip(np.diff(part.first).tolist(), spans, map(sorted, items))
        count, spans, items = zip(*results) if results else ((), (), ())
        return [pa.array(count, pa.int64()), pa.array(spans, _SPANS), pa.array(items, pa.list_(pa.string()))]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_HITS = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>"


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add n_words, spans and items: what each text shares with the benchmark.

    ``benchmark`` has the columns item_id and text. ``spans`` are the word ranges
    covered by an occurrence of a phrase (several passes may leave overlapping
    ones), ``items`` the ids, as text, of the items with a phrase in the document.
    Null and empty texts have no words; an item without words has no phrase. A
    null item id is written as an empty string.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    for number in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        got = part.select("item_id", "text").toArrow()
        phrases = Phrases(got.column("item_id").to_pylist(), got.column("text").combine_chunks())
        if number:
            docs = docs.withColumnsRenamed({"spans": "earlier_spans", "items": "earlier_items"})
        docs = with_text_columns(docs, _HITS, phrases.hits, keep_text=keep_text or number < passes - 1)
        if number:
            docs = (docs.withColumn("spans", F.concat("earlier_spans", "spans"))
                    .withColumn("items", F.array_sort(F.array_union("earlier_items", "items")))
                    .drop("earlier_spans", "earlier_items"))
    return docs


def words_hit(spans: str = "spans"):
    """The number of different words in a column of word ranges."""
    ordered = F.array_sort(F.col(spans))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    return F.aggregate(ordered, start, lambda done, x: F.struct(
        (done.n + F.greatest(F.lit(0), x.end - F.greatest(x.start, done.end))).alias("n"),
        F.greatest(done.end, x.end).alias("end")), lambda done: done.n)


def contaminated(n_words, n_hit):
    """A document is contaminated if benchmark passages cover at least a twentieth of its words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that aren't contaminated, with their columns."""
    key = {name: f"kept_{i}" for i, name in enumerate(docs.columns) if name != "text"}
    found = benchmark_hits(docs.withColumnsRenamed(key), benchmark)
    clean = found.where(~contaminated(F.col("n_words"), words_hit()))
    return clean.select(*(F.col(key.get(name, name)).alias(name) for name in docs.columns))
