"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are traits of the line and of its
two neighbours: length, punctuation, capitals, digits, repeated words. A chain of
weights between neighbouring labels makes runs of equal labels likely. The forward
and backward passes give each line's chance to be good, given all lines of its text;
the mean of these chances, weighted by line length, is the quality of the document.

Both passes are running products of 2 x 2 matrices. They are built by doubling, so
texts of any number of lines take a few steps together.

Only documents are labelled, so in training all lines of a text have its label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyward.llm.text import RangeHash, list_array, slices, text_bytes, with_text_columns

# Labelled documents in the training sample, at most.
SAMPLE_DOCS = 6_000
SHARES = np.array([0.005, 0.02, 0.05, 0.1, 0.2, 0.35, 0.6])
# Borders between the eight classes of each trait, in the order of _traits.
BORDERS = [np.array([8, 16, 32, 64, 128, 256, 1024]), SHARES, SHARES, SHARES, SHARES, SHARES,
           np.array([3, 4, 5, 6, 8, 12, 24])]
TRAITS = len(BORDERS)
_BITS = 3 * TRAITS


def _flags() -> np.ndarray:
    """For each byte: is it a space, a sign, a capital, a digit, the start of a character."""
    byte = np.arange(256)
    space = np.isin(byte, [9, 10, 11, 12, 13, 32])
    digit = (byte >= 0x30) & (byte <= 0x39)
    capital = (byte >= 0x41) & (byte <= 0x5A)
    letter = capital | ((byte >= 0x61) & (byte <= 0x7A)) | (byte >= 0x80)
    return np.stack([space, ~(space | digit | letter), capital, digit, (byte & 0xC0) != 0x80])


_FLAGS = _flags()


def _traits(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line with text, its row and a code: the classes of its traits, then its length."""
    cut = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    begin, end = cut[:-1], cut[1:]
    space, *kinds, char = (np.append(0, np.cumsum(flag[data])) for flag in _FLAGS)
    written = (end - begin) > (space[end] - space[begin])
    begin, end = begin[written], end[written]
    length = char[end] - char[begin]
    shares = [(kind[end] - kind[begin]) / length for kind in kinds]
    blank = _FLAGS[0][data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8)))
    start, stop = edge[::2], edge[1::2]
    line = np.searchsorted(begin, start, "right") - 1
    token = RangeHash(data)(start, np.minimum(stop, end[line]) if len(line) else stop)
    words = np.maximum(np.bincount(line, minlength=len(begin)), 1)
    repeated = np.flatnonzero((token[1:] == token[:-1]) & (line[1:] == line[:-1])) + 1
    order = np.lexsort((token, line))
    same = (token[order[1:]] == token[order[:-1]]) & (line[order[1:]] == line[order[:-1]])
    again = line[order[1:][same]]
    values = [length, *shares, np.bincount(line[repeated], minlength=len(begin)) / words,
              np.bincount(again, minlength=len(begin)) / words, length / words]
    code = length.astype(np.int64) << _BITS
    for place, (value, borders) in enumerate(zip(values, BORDERS)):
        code |= np.searchsorted(borders, value, "right").astype(np.int64) << (3 * place)
    return np.searchsorted(offsets, begin, "right") - 1, code


def line_codes(column: pa.Array) -> list[pa.Array]:
    """The line codes of each text."""
    data, offsets = text_bytes(column)
    codes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row, stop in slices(offsets):
        owner, code = _traits(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        codes.append(code)
        counts.append(np.bincount(owner, minlength=stop - row))
    return [list_array(np.concatenate(codes), np.concatenate(counts), pa.int64())]


def _active(row: np.ndarray, code: np.ndarray) -> np.ndarray:
    """The weights that speak for each line: its own traits and those of the lines around it."""
    own = (code[:, None] >> (3 * np.arange(TRAITS))) & 7
    own += np.arange(TRAITS) * 9
    none = np.arange(TRAITS) * 9 + 8
    joined = np.append(row[1:] == row[:-1], False)[:len(row), None]
    following = np.where(joined, np.roll(own, -1, 0), none)
    before = np.where(np.roll(joined, 1, 0), np.roll(own, 1, 0), none)
    return np.concatenate([own, before + 9 * TRAITS, following + 18 * TRAITS], 1)


WEIGHTS = 27 * TRAITS


def _products(matrix: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Running products of each line's matrix with all before it in its text, up to a factor."""
    result, step = matrix.copy(), 1
    while (far := np.flatnonzero(place >= step)).size:
        joined = result[far - step] @ result[far]
        result[far] = joined / joined.max((1, 2), keepdims=True)
        step *= 2
    return result


@dataclass(frozen=True)
class LineField:
    """Weights for a line to be good, log weights between labels, and the score of a text without lines."""

    weight: np.ndarray
    link: np.ndarray
    empty: float

    def passes(self, row: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Evidence, forward and backward messages of each line, each for bad and good."""
        good = np.clip(self.weight[active].sum(1), -30, 30)
        evidence = np.exp(np.stack([-good, good], 1) / 2)
        first = np.searchsorted(row, row)
        place = np.arange(len(row)) - first
        left = np.searchsorted(row, row, "right") - 1 - np.arange(len(row))
        matrix = np.exp(self.link) * evidence[:, None, :]
        start = matrix.copy()
        start[place == 0] = evidence[place == 0][:, None, :] * np.ones((1, 2, 1))
        forward = _products(start, place).sum(1)
        # The matrices behind a line, multiplied from the last one back, are products in the mirrored text.
        mirrored = _products(matrix[::-1].transpose(0, 2, 1), left[::-1])[::-1]
        backward = np.ones((len(row), 2))
        on = np.flatnonzero(left > 0)
        backward[on] = mirrored[on + 1].sum(1)
        return evidence, forward, backward

    def good(self, row: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The chance of each line to be good."""
        _, forward, backward = self.passes(row, _active(row, code))
        both = forward * backward
        return both[:, 1] / both.sum(1)

    def score(self, column: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(column)
        scores = np.full(len(column), self.empty)
        for begin, stop in slices(offsets):
            row, code = _traits(data[offsets[begin]:offsets[stop]], offsets[begin:stop + 1] - offsets[begin])
            length = code >> _BITS
            total = np.bincount(row, length, stop - begin)
            mean = np.bincount(row, length * self.good(row, code), stop - begin) / np.maximum(total, 1)
            scores[begin:stop] = np.where(total > 0, mean, self.empty)
        return [pa.array(np.clip(scores, 0, 1))]


def fit(sample: DataFrame, steps: int = 150) -> LineField:
    """Learn from a bounded sample with columns text and label (1 for good, 0 for bad).

    Spark derives the line codes; they, not the texts, reach the driver. An empty
    sample gives a model that scores everything 0.5.
    """
    got = with_text_columns(sample, "lines array<bigint>", line_codes, keep_text=False).toArrow()
    label = got.column("label").to_numpy().astype(int)
    lines = got.column("lines").combine_chunks()
    row = np.repeat(np.arange(len(label)), lines.value_lengths().to_numpy(zero_copy_only=False))
    field = LineField(np.zeros(WEIGHTS), np.zeros((2, 2)), float(label.mean()) if len(label) else 0.5)
    if not len(row):
        return field
    active = _active(row, lines.flatten().to_numpy())
    truth = label[row]
    linked = np.flatnonzero(row[1:] == row[:-1])
    seen_links = np.zeros((2, 2))
    np.add.at(seen_links, (truth[linked], truth[linked + 1]), 1)
    # Adam on the mean log-likelihood of the labels, with a small ridge penalty.
    value = np.zeros(WEIGHTS + 4)
    slope, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        field = LineField(value[:-4], value[-4:].reshape(2, 2), field.empty)
        evidence, forward, backward = field.passes(row, active)
        both = forward * backward
        error = truth - both[:, 1] / both.sum(1)
        pair = (forward[linked][:, :, None] * np.exp(field.link) * (evidence * backward)[linked + 1][:, None, :])
        links = (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        gradient = np.append(np.bincount(active.ravel(), np.repeat(error, active.shape[1]), WEIGHTS),
                             (seen_links - links).ravel()) / len(row) - 1e-4 * value
        slope, square = 0.9 * slope + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        value = value + 0.1 * (slope / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineField(value[:-4], value[-4:].reshape(2, 2), field.empty)


def quality_scores(docs: DataFrame, field: LineField, keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1), the quality of each text.

    A text without lines, empty or null, gets the share of good documents in the training sample.
    """
    return with_text_columns(docs, "score double", field.score, keep_text=keep_text)
