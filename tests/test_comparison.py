"""Snapshot comparison and session lineage against plain Python, on small made-up rows."""

import random

import pytest

from keyward.operators.comparison import table_changes
from keyward.operators.lineage import session_lineage, trace_origins


def test_changes_of_a_table(spark):
    before = [(1, "a", None), (2, "b", 1), (2, "b", 1), (3, "c", 1), (4, None, None), (5, "x", 1), (7, "p", 1), (7, "q", 1)]
    after = [(1, "a", None), (2, "b", 1), (3, "C", None), (4, "", None), (6, "y", 1), (6, "y", 1), (7, "q", 1), (7, "r", 1)]
    old, new = (spark.createDataFrame(x, "id BIGINT, name STRING, level INT").repartition(3) for x in (before, after))
    want = {("3", "changed", ("level", "name")), ("4", "changed", ("name",)), ("5", "removed", None), ("6", "added", None),
            ("7", "changed", ("name",))}

    def found(one, other):
        return sorted((r.row_key, r.change, r.changed_columns and tuple(r.changed_columns))
                      for r in table_changes(one, other, ["id"]).collect())

    assert found(old, new) == sorted(want)
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert found(new, old) == sorted((k, swap[c], x) for k, c, x in want)
    assert found(old, old) == [] and len(found(old, new.limit(0))) == 6
    plan = table_changes(old, new, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(id") == 1 and plan.count("hashpartitioning(") == 1


def test_lineage_equals_a_walk(spark):
    rng = random.Random(5)
    parents, kinds = {}, {}
    for n in range(1, 400):
        kinds[n] = "login" if n % 40 == 1 else "refresh"
        parents[n] = None if kinds[n] == "login" or n % 97 == 0 else n - 1 if n > 200 and n % 40 != 2 else rng.randrange(1, n)
    rows = [(n, n % 7, kinds[n], parents[n]) for n in parents]
    got = session_lineage(spark.createDataFrame(rows, "event_id BIGINT, user_id BIGINT, kind STRING, parent_event_id BIGINT"))
    want = {}
    for n in (n for n in parents if kinds[n] == "refresh"):
        at, hops = n, 0
        while parents[at] is not None:
            at, hops = parents[at], hops + 1
        reused = parents[n] is not None and sum(parents[m] == parents[n] for m in parents if kinds[m] == "refresh") > 1
        want[n] = (n % 7, parents[n], at, kinds[at] == "login", hops, reused)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
    assert max(x[4] for x in want.values()) > 35


def test_chains_without_an_end_are_refused(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (3, None)], "node BIGINT, parent BIGINT")
    with pytest.raises(ValueError):
        trace_origins(links)
    assert trace_origins(links.limit(0)).count() == 0
