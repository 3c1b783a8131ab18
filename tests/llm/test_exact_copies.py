import hashlib
import random
from collections import defaultdict

import pytest

from keyward.llm import exact_copies, jobs
from tests.compare import assert_same_rows


def odd_rows():
    rng = random.Random(3)
    texts = [None, "", " ", "a", "ab", "abc", "abd", "é", "é", "x" * 5000, "x" * 5000 + "y", "x" * 4999]
    texts += ["".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(60)]
    rows = [(n if rng.random() < 0.95 else None, rng.choice(texts)) for n in range(900)]
    rows += [(5000, "only nulls")] * 3 + [(None, "without ids")] * 2 + [(7000 + n, "hot") for n in range(500)]
    rng.shuffle(rows)
    return rows


def expected(rows, choose):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    result = []
    for text, ids in groups.items():
        owner = choose((i for i in ids if i is not None), default=None)
        result += [(i, owner, len(ids), i == owner, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(result, key=repr)


@pytest.mark.parametrize("keep, choose, limit", [("smallest", min, 1 << 20), ("largest", max, 1 << 20), ("largest", max, 60)])
def test_copies_equal_groups_of_texts(spark, keep, choose, limit):
    rows = odd_rows()
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id bigint, text string, owner string, kept int")
    found = exact_copies.exact_copies(docs.repartition(5), keep, limit)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows, choose)


def test_no_documents(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], "doc_id bigint, text string")).isEmpty()


def test_trie_gives_up_whole_subtrees():
    trie = exact_copies.Trie()
    texts = [b"car", b"cart", b"care", b"cab", b"dog", b"do", b"cart"]
    assert all(trie.insert(text, n) for n, text in enumerate(texts))
    assert sorted(trie.entries()) == [(b"cab", 3, 1), (b"car", 0, 1), (b"care", 2, 1), (b"cart", 1, 2), (b"do", 5, 1), (b"dog", 4, 1)]
    given_up = sorted(trie.give_up_subtree())
    assert given_up == [(b"cab", 3, 1), (b"car", 0, 1), (b"care", 2, 1), (b"cart", 1, 2)]
    assert not trie.insert(b"cup", 9) and trie.insert(b"dot", 9)
    assert sum(len(text) for text in (b"do", b"g", b"t")) == trie.size


def test_documents_match_sql(spark, sf001):
    assert assert_same_rows(jobs.copies_of_documents(spark, sf001), sf001, exact_copies.EXACT_COPIES_SQL)
