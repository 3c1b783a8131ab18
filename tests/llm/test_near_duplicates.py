import itertools
import random
from collections import Counter

from keyward.functions.storage import stored
from keyward.llm import components, near_duplicates


def shingles(text):
    words = (text or "").lower().split()
    width = min(5, len(words))
    return Counter(tuple(words[i:i + width]) for i in range(len(words) - width + 1)) if words else Counter()


def classes(docs):
    """Compare every pair of texts, and follow the links."""
    root = {doc_id: doc_id for doc_id, _ in docs}

    def top(doc_id):
        while root[doc_id] != doc_id:
            doc_id = root[doc_id]
        return doc_id

    sets = {doc_id: shingles(text) for doc_id, text in docs}
    texts = dict(docs)
    for a in sets:
        for b in sets:
            shared, total = sum((sets[a] & sets[b]).values()), sum((sets[a] | sets[b]).values())
            alike = total and shared / total >= 0.8 or texts[a] is not None and texts[a] == texts[b]
            if a < b and alike and top(a) != top(b):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {doc_id: top(doc_id) for doc_id in root}


def corpus():
    rng = random.Random(11)
    docs = [(0, None), (1, ""), (2, ""), (3, None), (4, "one"), (5, "One"), (6, "two words")]
    for group in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([40, 120, 400]))]
        for _ in range(rng.randrange(1, 9)):
            words = list(words)
            words[rng.randrange(len(words))] = "edited"
            docs.append((10 + len(docs), " ".join(words)))
    rng.shuffle(docs)
    return docs


def test_classes_equal_a_comparison_of_all_pairs(spark):
    docs = corpus()
    frame = spark.createDataFrame([(*doc, "x") for doc in docs], "doc_id bigint, text string, class_id string")
    found = near_duplicates.near_duplicate_classes(frame.repartition(4))
    assert {r.doc_id: r.class_id for r in found.collect()} == classes(docs)
    kept = near_duplicates.without_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == set(classes(docs).values())
    assert near_duplicates.near_duplicate_classes(frame.limit(0)).count() == 0


def test_finds_pairs_in_a_large_family_of_less_similar_texts(spark):
    # Made-up texts: all share most of one page, and the last ones are also edited alike in pairs.
    rng = random.Random(5)
    page = [f"w{n}" for n in range(1000)]

    def edited(places):
        return " ".join(f"edit{rng.random()}" if n in places else word for n, word in enumerate(page))

    docs = [(n, edited(set(rng.sample(range(0, 1000, 5), 15)))) for n in range(60)]
    for n in range(60, 80, 2):
        places = rng.sample(range(0, 1000, 5), 25)
        first = edited(places[:15]).split()
        second = [page[at] if at in places[5:15] else word for at, word in enumerate(first)]
        for at in places[15:]:
            second[at] = f"edit{rng.random()}"
        docs += [(n, " ".join(first)), (n + 1, " ".join(second))]
    expected = {n: n - n % 2 if n >= 60 else n for n, _ in docs}
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_classes(frame.repartition(4)).collect()
    assert {r.doc_id: r.class_id for r in found} == expected


def test_id_that_stands_on_two_texts_is_in_both_classes(spark):
    one, two = (" ".join(f"{name}{n}" for n in range(80)) for name in "ab")
    docs = [(1, one), (1, two), (2, two + " more"), (3, one), (4, "else"), (1, two), (0, two + " again")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_classes(frame).select("doc_id", "class_id").collect()
    assert sorted(map(tuple, found)) == [(0, 0), (1, 0), (1, 0), (1, 1), (2, 0), (3, 1), (4, 4)]
    kept = near_duplicates.without_near_duplicates(frame)
    assert sorted(map(tuple, kept.collect())) == sorted([(1, one), (0, two + " again"), (4, "else")])


def test_large_family_loses_few_pairs(spark, monkeypatch):
    """Recall where buckets are large: texts just under the threshold, with pairs just over it."""
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 8)
    rng = random.Random(2)
    page = [f"w{n}" for n in range(1000)]

    def edited(words, count):
        words = list(words)
        for place in rng.sample(range(0, 1000, 5), count):
            words[place] = f"edit{rng.random()}"
        return words

    docs = []
    for n in range(0, 120, 2):
        first = edited(page, 14)
        docs += [(n, " ".join(first)), (n + 1, " ".join(edited(first, 14)))]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    wanted = classes(docs)
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(frame.repartition(4)).collect()}
    linked = [n for n in found if n % 2 and wanted[n] == wanted[n - 1]]
    assert sum(found[n] == found[n - 1] for n in linked) >= 0.9 * len(linked) > 40


def test_large_family_loses_no_class(spark, monkeypatch):
    """Made-up texts about as alike as the threshold: classes are right within one block and over many."""
    rng = random.Random(3)
    page = [f"w{n}" for n in range(150)]
    docs = []
    for n in range(200):
        words = list(page)
        for place in rng.sample(range(150), rng.choice([2, 3, 3, 4, 5])):
            words[place] = f"edit{rng.randrange(10 ** 9)}"
        docs.append((n, " ".join(words)))
    wanted = classes(docs)
    assert 20 < len(set(wanted.values())) < 180
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4)
    for block in (near_duplicates.BLOCK_BYTES, 20_000):
        monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block)
        assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(frame).collect()} == wanted
    kept = near_duplicates.without_near_duplicates(frame).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(wanted.values()))


def test_large_family_loses_no_pair(spark):
    """Made-up texts: pages with seven edits each. A pair is 0.82 alike, and texts of different pairs are 0.78 at most."""
    docs = []
    for a, b, c in itertools.product(range(13), range(13), range(12)):
        words = [f"w{at}" for at in range(500)]
        for x in range(7):
            # Different polynomials of degree two meet twice at most, so two texts have at most two edited places in common.
            place = 13 * x + (a + b * x + c * x * (x - 1)) % 13
            words[5 + 5 * place] = f"edit{a}x{b}x{c // 2 if x < 2 else c}y{x}"
        docs.append((len(docs), " ".join(words)))
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4)
    kept = near_duplicates.without_near_duplicates(frame).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, len(docs), 2))


def test_pairs_at_the_threshold_are_linked(spark):
    """Made-up texts: 32 of the 40 runs of five words that a pair holds are common to both."""
    docs = []
    for n in range(0, 12000, 2):
        words = [f"{n}w{at}" for at in range(36)]
        docs += [(n + side, " ".join(words + [f"{n}end{side}at{at}" for at in range(4)])) for side in (0, 1)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4)
    found = near_duplicates.near_duplicate_classes(frame).collect()
    assert [r.doc_id for r in found if r.class_id != r.doc_id - r.doc_id % 2] == []


def test_small_corpus_is_written_in_few_files(spark, monkeypatch):
    files = {}

    def counted(frame, name, *most):
        table = stored(frame, name, *most)
        files[name] = max(files.get(name, 0), len(table.inputFiles()))
        return table

    for module in (components, near_duplicates):
        monkeypatch.setattr(module, "stored", counted)
    changed = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    earlier = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        docs = corpus()
        found = near_duplicates.near_duplicate_classes(spark.createDataFrame(docs, "doc_id bigint, text string"))
        assert {r.doc_id: r.class_id for r in found.collect()} == classes(docs)
    finally:
        for key, value in earlier.items():
            spark.conf.set(key, value)
    assert {name: files[name] for name in ("members", "pairs", "candidates", "links", "classes")} == {
        "members": 1, "pairs": 1, "candidates": 1, "links": 1, "classes": 1}
