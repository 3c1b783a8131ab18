"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

Between two places of a text, every piece that matches there is an edge of a
lattice. A forward pass filters it: for each place, the summed probability of all
ways to reach it. A backward pass samples it: from the end, one edge after another
is drawn in proportion to the ways that lead through it. The draws depend only on
the row's key, the place and a seed, so a row is cut alike in every run.

No piece goes on past the start of a word, so words are lattices of their own, and
equal words of a shard share one forward pass. Characters that the vocabulary lacks
are written as bytes, as is the character that stands for a space in pieces; so
decoding gives back every text exactly.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from keyward.llm.text import RangeHash, list_array, mix, sliced, slices, text_bytes

# Bytes of text encoded at once; a task takes some 120 times as much memory for it.
SHARD_BYTES = 1 << 18
SPACE = "▁"


def default_model_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes, the id of the piece for byte 0, and the log weight of each piece."""

    pieces: list[bytes]
    first_byte: int
    weight: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(p) for p in self.pieces])

    @cached_property
    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all pieces, and where each piece begins."""
        return np.frombuffer(b"".join(self.pieces), np.uint8), np.cumsum(self.sizes) - self.sizes

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Children of each inner node by byte, the inner number of each node, and its piece or -1."""
        data, start = self.flat
        word = np.flatnonzero((self.sizes > 0) & ~self._is_byte)
        node, inner, children = np.zeros(len(word), np.int64), [1], {}
        piece, nodes, depth = [np.array([-1])], 1, 0
        while len(word):
            key, child = np.unique(node * 256 + data[start[word] + depth], return_inverse=True)
            children[depth] = key, np.arange(nodes, nodes + len(key))
            node = child + nodes
            ends = self.sizes[word] == depth + 1
            found = np.full(len(key), -1)
            found[child[ends]] = word[ends]
            piece.append(found)
            nodes, depth = nodes + len(key), depth + 1
            word, node = word[~ends], node[~ends]
        parents = np.unique(np.concatenate([key // 256 for key, _ in children.values()] or [np.zeros(1, np.int64)]))
        inner = np.zeros(nodes, np.int32)
        inner[parents] = np.arange(1, len(parents) + 1)
        table = np.zeros((len(parents) + 1) * 256, np.int32)
        for key, child in children.values():
            table[inner[key // 256] * 256 + key % 256] = child
        return table, inner, np.concatenate(piece)

    @property
    def _is_byte(self) -> np.ndarray:
        ids = np.arange(len(self.pieces))
        return (ids >= self.first_byte) & (ids < self.first_byte + 256)


def load_vocabulary(path: str, sharpness: float = 1.0) -> Vocabulary:
    """Read a SentencePiece model with byte pieces.

    Its pieces stand in the order in which they were merged, most frequent first;
    the piece at place n gets a weight of 1/n, raised to ``sharpness``.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = []
    for i in range(model.get_piece_size()):
        silent = model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
        pieces.append(b"" if silent else model.id_to_piece(i).replace(SPACE, " ").encode())
    first = model.piece_to_id("<0x00>")
    pieces[first:first + 256] = [bytes([b]) for b in range(256)]
    return Vocabulary(pieces, first, -sharpness * np.log(np.arange(len(pieces)) + 1.0))


def _edges(vocabulary: Vocabulary, data: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces in words laid end to end, as (start, stop, piece); ``end`` is each byte's word end."""
    table, inner, piece = vocabulary.trie
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    owner = np.cumsum((data & 0xC0) != 0x80) - 1
    width = np.diff(np.append(starts, len(data)))
    whole = np.zeros(len(starts), bool)
    found, at, node, depth = [], starts, np.zeros(len(starts), np.int64), 0
    while len(at):
        node = table[inner[node].astype(np.int64) * 256 + data[at + depth]]
        depth += 1
        hit = piece[node] >= 0
        found.append((at[hit], at[hit] + depth, piece[node[hit]]))
        char = owner[at[hit]]
        whole[char[width[char] == depth]] = True
        on = (inner[node] > 0) & (node > 0) & (at + depth < end[at])
        at, node = at[on], node[on]
    lone = np.flatnonzero(~whole[owner])
    found.append((lone, lone + 1, vocabulary.first_byte + data[lone].astype(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*found))


def _filtered(vocabulary: Vocabulary, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """The forward pass over words laid end to end.

    Returns the edges ordered by their stop (start, piece and the chance that the
    stop is reached by this or an earlier edge), and each stop's first edge.
    """
    size = np.diff(first)
    word_start = np.repeat(first[:-1], size)
    start, stop, piece = _edges(vocabulary, data, np.repeat(first[1:], size))
    depth = stop - word_start[stop - 1]
    order = np.lexsort((stop, depth))
    start, stop, piece, depth = start[order], stop[order], piece[order], depth[order]
    reach = np.zeros(len(data) + 1)
    chance = np.empty(len(start))
    inside = start > word_start[start]
    levels = np.searchsorted(depth, np.arange(1, depth.max(initial=0) + 2))
    for low, high in zip(levels[:-1], levels[1:]):
        if low == high:
            continue
        value = np.where(inside[low:high], reach[start[low:high]], 0) + vocabulary.weight[piece[low:high]]
        fresh = np.flatnonzero(np.append(True, stop[low + 1:high] != stop[low:high - 1]))
        counts = np.diff(np.append(fresh, high - low))
        top = np.maximum.reduceat(value, fresh)
        part = np.exp(value - np.repeat(top, counts))
        total = np.add.reduceat(part, fresh)
        reach[stop[low + fresh]] = top + np.log(total)
        running = np.cumsum(part)
        chance[low:high] = (running - np.repeat(running[fresh] - part[fresh], counts)) / np.repeat(total, counts)
        chance[low + np.append(fresh[1:], high - low) - 1] = 1
    first_edge = np.zeros(len(data) + 1, np.int64)
    fresh = np.flatnonzero(np.append(True, stop[1:] != stop[:-1])) if len(stop) else np.zeros(0, np.int64)
    first_edge[stop[fresh]] = fresh
    return start, piece, chance, first_edge


def _sample(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray, key: np.ndarray, seed: int) -> np.ndarray:
    """For each byte, the piece that begins there plus one, or 0."""
    space = data == 0x20
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    at = np.flatnonzero(begins)
    stop = np.append(at[1:], len(data))
    _, example, word = np.unique(RangeHash(data)(at, stop), return_index=True, return_inverse=True)
    size = (stop - at)[example]
    first = np.concatenate([[0], np.cumsum(size)])
    own = np.arange(first[-1]) + np.repeat(at[example] - first[:-1], size)
    start, piece, chance, first_edge = _filtered(vocabulary, data[own], first)
    row = np.searchsorted(offsets, at, "right") - 1
    base = mix(key.astype(np.uint64) + np.uint64(seed) * np.uint64(0xD1342543DE82EF95))[row]
    shift, place = at - first[word], first[word + 1]
    inner = shift - offsets[row]
    result = np.zeros(len(data), np.int32)
    live = np.arange(len(at))
    while len(live):
        draw = mix(base[live] + (place[live] + inner[live]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        draw = (draw >> np.uint64(11)).astype(np.float64) / 2 ** 53
        edge = first_edge[place[live]]
        later = np.flatnonzero(draw >= chance[edge])
        while len(later):
            edge[later] += 1
            later = later[draw[later] >= chance[edge[later]]]
        place[live] = start[edge]
        result[place[live] + shift[live]] = piece[edge] + 1
        live = live[place[live] > first[word[live]]]
    return result


def encode(vocabulary: Vocabulary, texts: pa.Array, key: np.ndarray, seed: int = 0) -> pa.Array:
    """Piece ids of each text; a space is put before it, as the vocabulary expects."""
    nothing, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    spaced = pc.binary_join_element_wise(nothing, texts.cast(pa.large_string()), space)
    data, offsets = text_bytes(pc.fill_null(spaced, ""))
    ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for row, stop in slices(offsets, SHARD_BYTES):
        inner = offsets[row:stop + 1] - offsets[row]
        if inner[-1]:
            found = _sample(vocabulary, data[offsets[row]:offsets[stop]], inner, key[row:stop], seed)
            taken = np.flatnonzero(found)
            ids.append(found[taken] - 1)
            counts.append(np.diff(np.searchsorted(taken, inner)))
        else:
            counts.append(np.zeros(stop - row, np.int64))
    return list_array(np.concatenate(ids), np.concatenate(counts), pa.int32())


def decode(vocabulary: Vocabulary, tokens: pa.Array) -> pa.Array:
    """The text of each list of piece ids, without its first space; an empty or null list gives null."""
    flat, start = vocabulary.flat
    ids = tokens.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    size = vocabulary.sizes[ids]
    last = np.concatenate([[0], np.cumsum(size)])
    data = flat[np.arange(last[-1]) + np.repeat(start[ids] - last[:-1], size)]
    counts = tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.concatenate([[0], np.cumsum(counts)])
    kept = np.ones(len(data), bool)
    kept[last[rows[:-1][counts > 0]]] = False
    offsets = np.concatenate([[0], np.cumsum(np.diff(last[rows]) - (counts > 0))])
    text = pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)),
                                                                  pa.py_buffer(data[kept])])
    return pc.if_else(pa.array(counts > 0), text, pa.scalar(None, pa.large_string()))


def with_pieces(docs: DataFrame, vocabulary: Vocabulary, seed: int = 0, keep_text: bool = True,
                key: str = "doc_id", tokens: str = "tokens") -> DataFrame:
    """Add the sampled piece ids of each text, and ``lossless``: whether they decode to it.

    A null text gets null tokens and decodes to null; an empty one is a single
    space piece. Rows with the same key and text get the same pieces; a null key
    counts as 0. Columns of ``docs`` with the added names are replaced.
    """
    added = [T.StructField(tokens, T.ArrayType(T.IntegerType())), T.StructField("lossless", T.BooleanType())]
    docs = docs.drop(*(f.name for f in added))
    fields = [f for f in docs.schema.fields if keep_text or f.name != "text"]
    schema = T.StructType(fields + added)

    def run(batches):
        for batch in sliced(batches, SHARD_BYTES):
            text = batch.column("text").cast(pa.large_string())
            ids = encode(vocabulary, text, pc.fill_null(batch.column(key), 0).to_numpy(zero_copy_only=False), seed)
            ids = pc.if_else(text.is_valid(), ids, pa.scalar(None, ids.type))
            back = decode(vocabulary, ids)
            same = pc.fill_null(pc.equal(text, back), False)
            same = pc.or_(same, pc.and_(text.is_null(), back.is_null()))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in fields), ids, same], names=schema.names)

    return docs.mapInArrow(run, schema)
