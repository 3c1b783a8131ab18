import random

from keyward.llm import repeats


def expected(docs):
    """Remove repeats by looking up every window in a dictionary."""
    seen, result = {}, []
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            first = seen.setdefault(data[at:at + 100], (doc_id, text, at))
            if first != (doc_id, text, at):
                gone.update(range(at, at + 100))
        runs = sum(1 for i in gone if i - 1 not in gone)
        result.append((doc_id, len(data), len(gone), runs, bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(result, key=repr)


def corpus():
    rng = random.Random(5)
    def prose(size):
        return "".join(rng.choice("abcdé \n") for _ in range(size))

    passages = [prose(size) for size in (85, 99, 100, 101, 130, 400)]
    docs = [(None, None), (0, ""), (1, "x" * 500), (2, "ab" * 300), (3, "short"), (4, "short"), (5, "long row " * 30),
            (5, "long row " * 30)]
    for n in range(80):
        parts = [part for _ in range(rng.randrange(1, 4)) for part in (prose(rng.randrange(150)), rng.choice(passages))]
        docs.append((10 + n, "".join(parts)))
    whole = docs[-1][1]
    docs += [(200 + n, whole[:n * 9] + "#" + whole[n * 9:]) for n in range(20)]
    rng.shuffle(docs)
    return docs


def rows(kept):
    return sorted(((r.original.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in kept.collect()), key=repr)


def test_equals_a_search_for_every_window(spark, monkeypatch):
    docs = corpus()
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    want = expected(docs)
    assert rows(repeats.kept_bytes(frame)) == want
    monkeypatch.setattr(repeats, "BLOCK_ZONES", 2)
    assert rows(repeats.kept_bytes(frame)) == want


def test_texts_stay_whole_characters(spark):
    passage = "é" * 10 + "".join(chr(0x100 + n) for n in range(90))
    docs = spark.createDataFrame([(1, passage, "a", 7), (2, "ä" + passage + "!", "b", 7), (3, None, None, None)],
                                 "doc_id bigint, text string, mark string, n_chars bigint")
    kept = repeats.without_repeats(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, passage, "a", 100), (2, "ä!", "b", 2), (3, "", None, 0)]
    assert repeats.without_repeats(docs.limit(0)).count() == 0
