import random

import pyarrow as pa
from pyspark.sql import functions as F

from keyward.llm import fuzzy_hash


def test_neighbours_and_edited_texts(spark):
    rng = random.Random(2)
    def prose(size):
        return "".join(rng.choice("abcdefgé ñ\n") for _ in range(size))

    docs = [(3 * n, prose(rng.choice([1, 2, 30, 700, 5000]))) for n in range(120)] + [(1, None), (4, ""), (7, "z" * 9000)]
    ordered = sorted(docs)
    want = {}
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        want[doc_id] = len(text), text[:len(text) - half] + following[:half]
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4)
    for ranges in (1, 7):
        rows = fuzzy_hash.compared_with_next(frame, ranges).collect()
        assert {r.doc_id: (r.n_chars, r.edited) for r in rows} == want and len(rows) == len(want)
        long = [r for r in rows if r.n_chars >= 700 and r.doc_id != 7]
        assert min(r.near_edited for r in long) > 0.2 and max(r.near_next for r in long) < 0.2
        assert all(0 <= r.near_edited <= 1 and len(r.fingerprint) < 900 for r in rows)


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, range int"
    rows = fuzzy_hash.compared_with_next(spark.createDataFrame([(None, "null id", 1), (5, "b", 1), (5, "b", 1)], schema))
    assert sorted(r.edited for r in rows.collect()) == ["b", "b", "nullb"]
    assert fuzzy_hash.compared_with_next(spark.createDataFrame([], schema)).count() == 0
    only = fuzzy_hash.compared_with_next(spark.createDataFrame([(5, "abcd", 1)], schema)).first()
    assert (only.edited, only.near_next) == ("abab", 1.0)


def test_likeness_of_small_edits(spark):
    rng = random.Random(4)
    text = "".join(rng.choice("abcdefgh ") for _ in range(6000))
    prints = fuzzy_hash.fingerprints(pa.array([text, text[:3000] + "inserted" + text[3000:], text[:2900] * 2, None]))
    near = [spark.range(1).select(fuzzy_hash.likeness(F.lit(prints[0].as_py()), F.lit(p))).first()[0]
            for p in prints.to_pylist()]
    assert near[0] == 1 and 0.9 < near[1] < 1 and 0.3 < near[2] < 0.8 and near[3] == 0
