import hashlib
import random

from keyward.llm import jobs, periodic_runs


def expected(words, least):
    """Try every period at every place; a stretch with two periods keeps the smallest."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(least, 2 * period):
                found.setdefault((at, end - at + period), period)
            at = max(at + 1, end)
    return sorted((start, length, period) for (start, length), period in found.items()
                  if not any(period % other == 0 and other < period and s <= start and start + length <= s + n
                             for (s, n), other in found.items()))


def texts():
    rng = random.Random(8)
    rows = [None, "", "  ", "one", "a " * 11, "a " * 12, "a b " * 12, "Aa aA " * 9, "x\ty\nz " * 4 + "x", "a b " * 3000]
    for _ in range(300):
        words = rng.choices("abcde"[:rng.randrange(1, 6)], k=rng.randrange(80))
        begin, period = rng.randrange(len(words) + 1), rng.randrange(1, 20)
        rows.append(rng.choice(" \n").join(words[:begin] + [words[begin:][i % period % len(words[begin:])]
                                                            for i in range(len(words) - begin)]))
    return rows


def test_runs_equal_a_search_over_all_periods(spark):
    rows = texts()
    docs = spark.createDataFrame([(n, text, "kept") for n, text in enumerate(rows)], "doc_id bigint, text string, runs string")
    found = {row.doc_id: row for row in periodic_runs.with_runs(docs.repartition(3)).collect()}
    digests = {row.doc_id: row for row in jobs.run_digests(docs).collect()}
    assert len(found) == len(digests) == len(rows)
    for n, text in enumerate(rows):
        words = (text or "").encode().split()
        runs = expected(words, 12)
        assert (found[n].n_words, [tuple(run) for run in found[n].runs]) == (len(words), runs), text
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in gone)
        assert found[n].collapsed.encode() == kept
        longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert tuple(digests[n]) == (n, len(runs), *longest, 1000 * longest[1] // longest[2] if runs else None,
                                     hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_stretches_fill_several_trees(monkeypatch):
    monkeypatch.setattr(periodic_runs, "TREE_WORDS", 40)
    _, runs, _ = periodic_runs._compute(6, periodic_runs.pa.array(["a b c " * 30, None, "a b " * 5 + "c " * 7] * 4))
    assert runs.to_pylist() == [[{"start": 0, "length": 90, "period": 3}], [],
                                [{"start": 0, "length": 10, "period": 2}, {"start": 10, "length": 7, "period": 1}]] * 4


def test_no_documents(spark):
    assert periodic_runs.with_runs(spark.createDataFrame([], "doc_id bigint, text string")).isEmpty()
