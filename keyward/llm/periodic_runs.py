"""Periodic runs of words: stretches that repeat with a period, found with suffix trees.

A run is a stretch of words in which words one period apart are equal, which is
at least two periods long and can't be extended. Every run holds a Lyndon word
of the length of its period that is the longest one from its first word on,
under the order of the alphabet or under the reverse order. So the longest
Lyndon words of all positions are the only candidates, and each is extended to
both sides by longest common extensions. These come from suffix trees of the
text and of its reversal, built with Ukkonen's algorithm: the depth of the
lowest common ancestor of two leaves, read from an Euler tour in constant time.

In a run, the stretch that a period later comes again is at least half as long
as the run. Each word of a run is therefore in a short phrase that occurs twice,
and trees are built only for stretches of such words.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from functools import partial
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyward.llm.text import mix, slices, text_bytes, with_text_columns

LEAST_WORDS = 12
# Words that share a tree; a longer repetitive stretch of one text has a tree of its own.
TREE_WORDS = 1 << 15

_ODD = np.uint64(0xD1342543DE82EF95)


class SuffixTree:
    """The suffix tree of a list of positive integers, built with Ukkonen's algorithm."""

    def __init__(self, symbols: list[int]):
        self.text = [*symbols, 0]
        self.width = max(self.text) + 1
        # Per node: the text range on the edge that leads to it (open at leaves), and the suffix that ends in it.
        self.start, self.end, self.suffix = array("i", [0]), array("i", [0]), array("i", [-1])
        edges = self._build()
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        self.child = np.fromiter(edges.values(), np.int64, len(edges))
        self.parent, self.symbol = keys // self.width, keys % self.width

    def _node(self, start: int, end: int, suffix: int) -> int:
        self.start.append(start)
        self.end.append(end)
        self.suffix.append(suffix)
        return len(self.start) - 1

    def _build(self) -> dict[int, int]:
        """Add the text symbol by symbol; an edge is filed under its parent and first symbol."""
        text, width, start, end, new = self.text, self.width, self.start, self.end, self._node
        edges: dict[int, int] = {}
        links: dict[int, int] = {}
        node = edge = length = pending = leaves = 0
        for i, symbol in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = i
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = new(i, -1, leaves)
                    target = node
                else:
                    low, high = start[child], end[child]
                    size = (i + 1 if high < 0 else high) - low
                    if length >= size:
                        node, edge, length = child, edge + size, length - size
                        continue
                    if text[low + length] == symbol:
                        if unlinked:
                            links[unlinked] = node
                        length += 1
                        break
                    target = edges[key] = new(low, low + length, -1)
                    edges[target * width + symbol] = new(i, -1, leaves)
                    start[child] = low + length
                    edges[target * width + text[low + length]] = child
                if unlinked:
                    links[unlinked] = target
                unlinked = target if child is not None else 0
                leaves += 1
                pending -= 1
                if node == 0 and length:
                    length -= 1
                    edge = i - pending + 1
                else:
                    node = links.get(node, 0)
        return edges

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """String depths along an Euler tour, and where the tour first meets the leaf of each suffix.

        The end of the text comes before all symbols; ``descending`` reverses the order of the others.
        """
        symbol = np.where(self.symbol > 0, self.width - self.symbol, 0) if descending else self.symbol
        # The last child on the stack is visited first.
        order = np.lexsort((-symbol, self.parent))
        bounds = np.searchsorted(self.parent[order], np.arange(len(self.start) + 1)).tolist()
        children = self.child[order].tolist()
        end = np.array(self.end)
        length = np.where(end < 0, len(self.text), end) - np.array(self.start)
        length = length.tolist()
        depth, depths, waiting = array("i", bytes(4 * len(length))), array("i"), [0]
        first, suffix = array("i", bytes(4 * len(self.text))), self.suffix
        while waiting:
            node = waiting.pop()
            if node < 0:
                depths.append(depth[~node])
                continue
            low, high = bounds[node], bounds[node + 1]
            if low == high:
                first[suffix[node]] = len(depths)
            here = depth[node]
            depths.append(here)
            for child in children[low:high]:
                depth[child] = here + length[child]
                waiting.append(~node)
                waiting.append(child)
        return np.array(depths), np.array(first)


def common_extensions(tour: tuple[np.ndarray, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes from ``a`` and from ``b`` on share: the least depth between their leaves.

    The minima of ranges of doubling length answer each query with two lookups,
    and only those of one length are held at a time.
    """
    level, first = tour
    low, high = np.minimum(first[a], first[b]), np.maximum(first[a], first[b]) + 1
    power = np.frexp((high - low).astype(np.float64))[1] - 1
    found = np.zeros(len(low), np.int64)
    for k in range(int(power.max(initial=0)) + 1):
        asked = np.flatnonzero(power == k)
        found[asked] = np.minimum(level[low[asked]], level[high[asked] - (1 << k)])
        level = np.minimum(level[:-(1 << k)], level[1 << k:])
    return found


def _next_smaller(rank: list[int]) -> np.ndarray:
    """The next suffix of lower rank; the longest Lyndon word from a position on ends before it."""
    following = list(range(1, len(rank) + 1))
    for i in range(len(rank) - 2, -1, -1):
        j, own = i + 1, rank[i]
        while rank[j] > own:
            j = following[j]
        following[i] = j
    return np.array(following[:-1], np.int64)


def runs_of_symbols(symbols: list[int], least: int) -> np.ndarray:
    """The runs of at least ``least`` positive integers: lines of start, length and smallest period."""
    n, tree = len(symbols), SuffixTree(symbols)
    tour = tree.tour()
    ends = [_next_smaller(first.tolist()) for first in (tour[1], tree.tour(descending=True)[1])]
    del tree
    i, j = np.tile(np.arange(n), 2), np.concatenate(ends)
    after = common_extensions(tour, i, j)
    before = common_extensions(SuffixTree(symbols[::-1]).tour(), n - i, n - j)
    found = np.stack([i - before, j + after - i + before, j - i], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(least, 2 * found[:, 2])], axis=0)


def _repetitive(codes: np.ndarray, row: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Words that can be part of a run, and the number of the stretch that each is in.

    Half a run of the least length comes twice in it. Stretches shrink to the
    words of phrases of that length that come twice in the same stretch.
    """
    width = (least + 1) // 2
    at, part = np.arange(len(codes)), row
    while len(at) >= width:
        last = len(at) - width + 1
        phrase = part[:last].astype(np.uint64)
        for k in range(width):
            phrase = phrase * _ODD + codes[at[k:last + k]].astype(np.uint64)
        begins = np.flatnonzero(part[:last] == part[width - 1:])
        phrase = mix(phrase[begins])
        order = np.argsort(phrase)
        same = phrase[order[1:]] == phrase[order[:-1]]
        twice = np.zeros(len(begins), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        edge = np.zeros(len(at) + 1, np.int32)
        edge[begins[twice]] += 1
        edge[begins[twice] + width] -= 1
        inside = np.cumsum(edge[:-1]) > 0
        if inside.all():
            break
        fresh = inside.copy()
        fresh[1:] &= ~inside[:-1] | (part[1:] != part[:-1])
        at, part = at[inside], np.cumsum(fresh)[inside]
    long = np.bincount(part, minlength=1)[part] >= least
    return at[long], part[long]


def runs_of_words(codes: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Runs in rows of words given as numbers: lines of row, start, length and period, in this order.

    ``first`` has the place of each row's first word, and the end. Stretches
    share a tree, apart from each other by symbols that occur once.
    """
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at, part = _repetitive(codes, row, least)
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    found = [np.zeros((0, 4), np.int64)]
    begin = 0
    while begin < len(edges) - 1:
        end = max(begin + 1, int(np.searchsorted(edges, edges[begin] + TREE_WORDS, "right")) - 1)
        low, high = edges[begin], edges[end]
        known, symbols = np.unique(codes[at[low:high]], return_inverse=True)
        cuts = edges[begin + 1:end] - low
        symbols = np.insert(symbols + 1, cuts, len(known) + 1 + np.arange(len(cuts)))
        place = np.insert(at[low:high], cuts, -1)
        runs = runs_of_symbols(symbols.tolist(), least)
        start = place[runs[:, 0]]
        found.append(np.column_stack([row[start], start - first[row[start]], runs[:, 1:]]))
        begin = end
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _compute(least: int, column: pa.Array) -> list[pa.Array]:
    data, offsets = text_bytes(column)
    runs, counts, sizes, collapsed = [np.zeros((0, 4), np.int64)], [], [], []
    for row, stop in slices(offsets):
        numbers = defaultdict(count().__next__)
        texts = [data[offsets[i]:offsets[i + 1]].tobytes().split() for i in range(row, stop)]
        first = np.cumsum([0, *map(len, texts)])
        codes = np.fromiter((numbers[word] for words in texts for word in words), np.int64, first[-1])
        found = runs_of_words(codes, first, least)
        # A run keeps its first period.
        edge = np.zeros(len(codes) + 1, np.int64)
        begins = first[found[:, 0]] + found[:, 1]
        np.add.at(edge, begins + found[:, 3], 1)
        np.add.at(edge, begins + found[:, 2], -1)
        kept = np.cumsum(edge)[:-1] == 0
        collapsed += [b" ".join(compress(words, kept[first[i]:first[i + 1]].tolist())).decode() for i, words in enumerate(texts)]
        runs.append(found)
        counts.append(np.bincount(found[:, 0], minlength=stop - row))
        sizes += map(len, texts)
    runs = np.concatenate(runs)
    spans = pa.StructArray.from_arrays([pa.array(runs[:, k], pa.int64()) for k in (1, 2, 3)], names=["start", "length", "period"])
    ends = np.concatenate([np.zeros(1, np.int32), np.cumsum(np.concatenate(counts or [[]]), dtype=np.int32)])
    return [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans), pa.array(collapsed, pa.string())]


def with_runs(docs: DataFrame, least: int = LEAST_WORDS, keep_text: bool = True) -> DataFrame:
    """Append ``n_words``, the periodic ``runs`` of each text, and the text ``collapsed`` to one period of each.

    Words are separated by ASCII white space. A run has a ``start`` (a word
    number from 0), a ``length`` of at least ``least`` words and two periods,
    and its smallest ``period``; runs are sorted by start and period. The
    collapsed text drops every word that a run holds after its first period, and
    joins the others by one space. A null text has no words; its collapsed text
    is empty. Columns of ``docs`` with the names of the new ones are replaced.
    """
    new = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return with_text_columns(docs, new, partial(_compute, least), keep_text=keep_text)
