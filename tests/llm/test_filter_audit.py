from itertools import permutations

from keyward.llm import filter_audit, jobs
from tests.compare import assert_same_rows


def expected(docs, labels):
    """Apply every order of filters to the documents, one after the other."""
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    failed = {}
    for doc_id, text, _ in docs:
        text = text or ""
        words = text.split()
        failed[doc_id] = {name for name, fails in (
            ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
            ("C", 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text)), ("D", any(c in "#$%&*|" for c in text)),
            ("E", text in first and first[text] != doc_id)) if fails}
    rows = []
    for part in {source or "" for _, _, source in docs}:
        ids = [doc_id for doc_id, _, source in docs if (source or "") == part]
        removed_by, found = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                fails = {i for i in ids if name in failed[i]}
                here = left & fails
                redundant = fails - left
                left -= here
                removed_by[name] += len(here)
                found.append((part, "".join(order), step, len(left), len(here), len(redundant),
                              sum(failed[i] == {name} for i in ids), sum(labels.get(i, (0, 0))[0] == 1 for i in here),
                              sum(labels.get(i, (0, 0))[1] == 1 for i in here)))
        rows += [(*row, removed_by[row[1][row[2] - 1]]) for row in found]
    return sorted(rows)


def test_counts_equal_filters_applied_in_turn(spark):
    prose = " ".join(f"w{n}" for n in range(60))
    docs = [(1, prose, "a"), (2, prose, "b"), (3, prose, "b"), (4, None, "a"), (5, "", None), (6, prose + " #", ""), (None, prose, "a"),
            (7, prose + " #", "a"), (8, "WORD " * 60, "b"), (9, prose.upper(), "b"), (10, " \t\n", "a"), (11, "same " * 5000, "a"),
            (12, "a b $", "b"), (13, "a b $", "b")]
    labels = {1: (1, 0), 2: (1, 0), 3: (None, 1), 4: (0, 1), 8: (1, 1), 13: (1, None), 99: (1, 1)}
    frame = spark.createDataFrame([(*row, 7) for row in docs], "doc_id bigint, text string, source string, good int")
    marks = spark.createDataFrame([(i, *pair) for i, pair in labels.items()] + [(None, 1, 1), (8, 0, None)],
                                  "doc_id bigint, quality int, toxic int")
    found = sorted(map(tuple, filter_audit.filter_interactions(frame, marks).collect()))
    assert found == expected(docs, labels)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.filter_interactions(docs, labels).isEmpty()


def test_documents_match_sql(spark, sf001):
    assert assert_same_rows(jobs.audit_filters(spark, sf001), sf001, filter_audit.FILTER_INTERACTIONS_SQL)
