import random

from keyward.llm import sentence_spans


def sentences(text):
    """Begin and end of each sentence, found character by character."""
    found, begin, last = [], None, 0
    for at, char in enumerate(text):
        if char not in " \t\n\r":
            begin, last = at if begin is None else begin, at
        elif begin is not None and (char == "\n" or text[at - 1] in ".!?"):
            found.append((begin, last + 1))
            begin = None
    return found + ([(begin, last + 1)] if begin is not None else [])


def expected(docs):
    seen, result = {}, []
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        text = text or ""
        spans, gone = sentences(text), set()
        for size in (1, 2, 3):
            for at in range(len(spans) - size + 1):
                run = tuple(text[a:b] for a, b in spans[at:at + size])
                long = len(text[spans[at][0]:spans[at + size - 1][1]].encode()) >= 100
                if size < 3 and not long and len(spans) != size:
                    continue
                if seen.setdefault(run, (doc_id, text, at)) != (doc_id, text, at):
                    gone.update(range(at, at + size))
        begins = [a for a, _ in spans] + [len(text)]
        cut = {i for n in gone for i in range(begins[n], begins[n + 1])}
        result.append((doc_id, "".join(c for i, c in enumerate(text) if i not in cut), len(spans), len(gone)))
    return sorted(result, key=repr)


def test_equals_a_search_run_by_run(spark):
    rng = random.Random(8)
    pool = ["One é.", "Two two!", "Is it three?", "4.5 four", "Five.Six.", "seven...", "Eight 8", "A long one " * 9 + "ends.", "Half as long " * 4 + "ends."]
    docs = [(None, None), (0, ""), (1, "One é."), (2, " \n "), (3, "A. A. A. A. A. A."), (4, "Same. Row. Twice."),
            (4, "Same. Row. Twice.")]
    docs += [(10 + n, "".join(rng.choice(pool) + rng.choice([" ", "\n", " \n\n ", "  "])
                              for _ in range(rng.randrange(14)))) for n in range(90)]
    rng.shuffle(docs)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, mark string").repartition(4)
    kept = sentence_spans.without_repeated_sentences(frame)
    rows = [(r.original.doc_id, r.text, r.n_sentences, r.n_removed) for r in kept.collect()]
    assert sorted(rows, key=repr) == expected(docs)
    assert sentence_spans.without_repeated_sentences(frame.limit(0)).count() == 0


def test_removes_long_sentences_short_copies_and_other_scripts(spark):
    long = "word " * 24 + "end."
    docs = [(1, f"First. {long} Other."), (2, f"Second. {long} More."), (3, "Short copy."), (4, "Short copy."),
            (5, "一。二！「三。」四？"), (6, "五。一。二！「三。」六？")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    kept = {r.original.doc_id: r.text for r in sentence_spans.without_repeated_sentences(frame).collect()}
    assert kept == {**dict(docs), 2: "Second. More.", 4: "", 6: "五。六？"}
