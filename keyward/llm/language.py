"""Language identification by prediction by partial matching.

Every language has a tree of contexts: how often each byte followed the last four,
three, two, one or no bytes in its texts. A byte is coded in the longest known context
in which it was seen. Where it wasn't, an escape is coded, with a probability that
grows with the number of different bytes seen there, and the next shorter context is
tried. The language whose frozen tree codes a text in the fewest bits is its language.

The code lengths of all byte runs in the trees are computed once and kept in a table,
with one column for each language. Scoring looks up each place of a text: the longest
run that the table holds, and the escapes of the longer contexts before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyward.llm.samples import fold
from keyward.llm.text import slices, text_bytes, with_text_columns

ORDER = 4
# Documents of each language in the training sample, at most.
SAMPLE_DOCS = 1000
# Some texts are labelled with a wrong language. A run of bytes counts in a language only if
# it stands in so many of its documents, and if it is at least this fraction as frequent
# there as in the language that uses it most.
LEAST_DOCS = 4
LEAST_SHARE = 0.05


def _lowered(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 0x41) & (data <= 0x5A), data + 0x20, data).astype(np.uint8)


def _runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each place, its byte and the four before it in one number; places before a text are spaces."""
    wide = data.astype(np.int64)
    run = wide.copy()
    start = np.repeat(offsets[:-1], np.diff(offsets))
    place = np.arange(len(data)) - start
    for back in range(1, ORDER + 1):
        before = np.where(place >= back, np.roll(wide, back), 0x20)
        run |= before << (8 * back)
    return run


def _count(batches):
    """How often each run of ORDER + 1 bytes stands in each text."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        run = _runs(_lowered(data), offsets)
        order = np.lexsort((run, row))
        row, run = row[order], run[order]
        first = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (row[1:] != row[:-1]))[:len(run)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("language").take(pa.array(row[first])), pa.array(run[first]),
             pa.array(np.diff(np.append(first, len(run))))], names=["language", "run", "n"])


@dataclass(frozen=True)
class ContextTrees:
    """Code lengths under frozen statistics.

    ``runs`` holds, for each context length, the sorted runs (context and byte);
    ``bits`` their code length in each language, with all escapes; ``contexts`` and
    ``escapes`` the same for leaving a context. ``unseen`` codes a byte seen nowhere.
    """

    languages: list[str]
    runs: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]
    unseen: float = 8.0

    def place_bits(self, run: np.ndarray) -> np.ndarray:
        """The code length of each place in each language."""
        result = np.zeros((len(run), len(self.languages)), np.float32)
        left = np.arange(len(run))
        for order in range(ORDER, -1, -1):
            key = run[left] & ((1 << (8 * (order + 1))) - 1)
            at = _find(self.runs[order], key)
            known = at >= 0
            result[left[known]] += self.bits[order][at[known]]
            left, key = left[~known], key[~known]
            context = _find(self.contexts[order], key >> 8)
            inside = context >= 0
            result[left[inside]] += self.escapes[order][context[inside]]
        result[left] += self.unseen
        return result


def _find(table: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The place of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(key), -1)
    at = np.minimum(np.searchsorted(table, key), len(table) - 1)
    return np.where(table[at] == key, at, -1)


def context_trees(languages: list[str], language: np.ndarray, run: np.ndarray, count: np.ndarray) -> ContextTrees:
    """Freeze the statistics of counted runs of ORDER + 1 bytes."""
    trees = ContextTrees(languages, [], [], [], [])
    below = None
    size = np.maximum(np.bincount(language, count, len(languages)), 1)
    for order in range(ORDER + 1) if languages else ():
        key = run & ((1 << (8 * (order + 1))) - 1)
        runs, at = np.unique(key, return_inverse=True)
        seen = np.zeros((len(runs), len(languages)))
        np.add.at(seen, (at, language), count)
        rate = seen / size
        seen[rate < LEAST_SHARE * rate.max(1, keepdims=True)] = 0
        contexts, owner = np.unique(runs >> 8, return_inverse=True)
        total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
        np.add.at(total, owner, seen)
        np.add.at(kinds, owner, seen > 0)
        # A context that a language has never seen is left without cost.
        escape = np.where(total > 0, np.log2((total + kinds) / np.maximum(kinds, 1)), 0)
        if below is None:
            shorter = np.full(seen.shape, trees.unseen)
        else:
            # Every run's end is in the shorter table, which holds at least as many of it.
            shorter = below[0][_find(below[1], runs & ((1 << (8 * order)) - 1))]
        own = np.log2((total + kinds)[owner] / np.maximum(seen, 1))
        bits = np.where(seen > 0, own, escape[owner] + shorter)
        below = bits, runs
        for part, value in ((trees.runs, runs), (trees.bits, bits.astype(np.float32)), (trees.contexts, contexts),
                            (trees.escapes, escape.astype(np.float32))):
            part.append(value)
    return trees


def fit(docs: DataFrame, folds: int = 4, held_out: int = 2) -> ContextTrees:
    """Learn from the texts and languages (columns doc_id, text, lang) outside the held-out fold.

    At most SAMPLE_DOCS documents of each language count, those with the least hashes
    of their ids. Spark counts their byte runs; the counts reach the driver.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where("lang IS NOT NULL AND doc_id IS NOT NULL").where(fold(F.col("doc_id"), folds) != held_out)
              .select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= SAMPLE_DOCS).select("doc_id", "lang"))
    languages = sorted(r.lang for r in chosen.select("lang").distinct().collect())
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1 if languages else F.lit(0)
    sample = docs.select("doc_id", "text").join(
        F.broadcast(chosen.select("doc_id", number.cast("bigint").alias("language"))), "doc_id")
    counted = (sample.select("language", "text").mapInArrow(_count, "language bigint, run bigint, n bigint")
               .groupBy("language", "run").agg(F.sum("n").alias("n"), F.count("*").alias("docs"))
               .where(F.col("docs") >= LEAST_DOCS).toArrow())
    return context_trees(languages, *(counted.column(name).to_numpy() for name in ("language", "run", "n")))


def _predict(trees: ContextTrees):
    def run(column: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(column)
        best, score = np.full(len(column), -1), np.zeros(len(column))
        for row, stop in slices(offsets) if trees.languages else ():
            part, inner = _lowered(data[offsets[row]:offsets[stop]]), offsets[row:stop + 1] - offsets[row]
            bits = np.concatenate([np.zeros((1, len(trees.languages))),
                                   np.cumsum(trees.place_bits(_runs(part, inner)), 0, dtype=np.float64)])
            total = np.diff(bits[inner], axis=0)
            chance = np.exp2(np.maximum(total.min(1, keepdims=True) - total, -1000))
            best[row:stop], score[row:stop] = total.argmin(1), 1 / chance.sum(1)
        letters = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
        known = letters & (best >= 0)
        names = np.array([*trees.languages, "und"], object)[np.where(known, best, -1)]
        return [pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))]

    return run


def with_language(docs: DataFrame, trees: ContextTrees, keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the chance of that language if all are equally likely.

    A null text or one without a letter is ``und``, with a score of 0.
    """
    return with_text_columns(docs, "lang_pred string, score double", _predict(trees), keep_text=keep_text)
