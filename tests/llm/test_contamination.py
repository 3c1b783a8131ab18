import random
import re

from keyward.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own = words_of(text)
    hit, found = set(), set()
    for item_id, item in items:
        theirs = words_of(item)
        width = min(13, len(theirs))
        phrases = {tuple(theirs[i:i + width]) for i in range(len(theirs) - width + 1)} if width else set()
        for at in range(len(own) - width + 1):
            if tuple(own[at:at + width]) in phrases:
                hit.update(range(at, at + width))
                found.add("" if item_id is None else str(item_id))
    return len(own), len(hit), sorted(found)


def corpus():
    rng = random.Random(3)
    vocabulary = ["Alpha", "beta", "É", "x1", "delta", "ß"]
    items = [(n, " ".join(rng.choices(vocabulary, k=rng.choice([1 + 8 * (n % 3), 13, 20, 30])))) for n in range(12)]
    items = [i for i in items if len(i[1].split()) > 4] + [(50, None), (51, "..."), (None, "beta beta x1 x1 É"), (9, "delta ß ß delta beta")]
    docs = [(0, None), (1, ""), (2, "beta"), (2, "beta"), (None, "BETA, beta x1-x1 É!")]
    for n in range(60):
        parts = [" ".join(rng.choices(vocabulary + ["other"], k=rng.randrange(40)))]
        if n % 2:
            parts.insert(rng.randrange(2), rng.choice(items)[1] or "")
            parts.append("tail")
        docs.append((10 + n, ", ".join(parts)))
    return docs, items


def rows(found):
    return sorted(((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in
                   found.withColumn("n_hit", contamination.words_hit()).collect()), key=repr)


def test_hits_equal_a_search_word_by_word(spark, monkeypatch):
    docs, items = corpus()
    want = sorted(((i is None, i or 0, *expected(t, items)) for i, t in docs), key=repr)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert rows(contamination.benchmark_hits(frame, benchmark)) == want
    monkeypatch.setattr(contamination, "PASS_BYTES", 150)
    assert rows(contamination.benchmark_hits(frame, benchmark, keep_text=False)) == want


def test_contaminated_documents_go_and_columns_stay(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage, "a"), (2, "clean text", "b"), (3, None, None),
                                  (4, passage + " other" * 600, "d")], "doc_id bigint, text string, spans string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    kept = contamination.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.spans) for r in kept.collect()) == [(2, "b"), (3, None), (4, "d")]
    assert contamination.without_contaminated(docs, benchmark.limit(0)).count() == 4
    assert contamination.without_contaminated(docs.limit(0), benchmark).count() == 0
