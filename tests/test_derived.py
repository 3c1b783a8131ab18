"""Reports built on the request replay, checked against the row-by-row Python decisions."""

import collections
import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from keyward.plans import decisions as jobs
from keyward.plans import reports
from keyward.plans.changes import session_retention
from keyward.streaming.ingest import request_log_ingest
from tests import bruteforce


@pytest.fixture(scope="module")
def replayed(sf001):
    decided = bruteforce.authorize(sf001)
    first = {}
    for r in bruteforce.rows(sf001, "access_requests"):
        first.setdefault(r["request_id"], r)
    return decided, first


def test_gated_read_serves_whole_kind_to_allowed_reads(spark, sf001, replayed):
    decided, req = replayed
    records = bruteforce.rows(sf001, "protected_records")
    want = set()
    for rid, (status, _, _) in decided.items():
        r = req[rid]
        if status == 200 and r["gate"] == "permission" and r["action"] == "read" and r["resource"] in (
                "documents", "projects", "reports"):
            for rec in records:
                if rec["kind"] == r["resource"]:
                    want.add((rid, rec["id"]))
    rows = jobs.gated_read(spark, sf001).collect()
    assert {(r.request_id, r.record_id) for r in rows} == want
    assert all((r.status is None) == (r.kind != "projects") or r.status is None for r in rows)
    stamp = rows[0].created_at
    assert len(stamp) in (19, 26) and stamp[10] == "T"


def test_decision_summary_and_top_denied(spark, sf001, replayed):
    decided, req = replayed
    groups = collections.defaultdict(lambda: [0, set()])
    for rid, (status, reason, uid) in decided.items():
        r = req[rid]
        g = groups[(r["ts"].date(), r["gate"], r["resource"], r["action"], status, reason)]
        g[0] += 1
        if uid is not None:
            g[1].add(uid)
    want = {k: (v[0], len(v[1])) for k, v in groups.items()}
    got = {(r.day, r.gate, r.resource, r.action, r.status, r.reason): (r.requests, r.accounts)
           for r in jobs.access_decision_summary(spark, sf001).collect()}
    assert got == want

    per = collections.defaultdict(lambda: [0, 0, set()])
    for rid, (status, _, uid) in decided.items():
        if uid is None:
            continue
        if status == 403:
            per[uid][0] += 1
            per[uid][2].add((req[rid]["resource"], req[rid]["action"]))
        elif status == 200:
            per[uid][1] += 1
    ranked = sorted(((v[0], u, v[1], len(v[2])) for u, v in per.items() if v[0] > 0), key=lambda x: (-x[0], x[1]))
    want_top = [(i + 1, u, d, a, t) for i, (d, u, a, t) in enumerate(ranked[:20])]
    got_top = sorted((r.rank, r.user_id, r.denied, r.allowed, r.distinct_targets)
                     for r in jobs.top_denied_accounts(spark, sf001).collect())
    assert got_top == want_top


def test_approx_callers_within_bound_and_unused_permissions(spark, sf001, replayed):
    decided, req = replayed
    exact = collections.defaultdict(lambda: [0, set()])
    for rid, (status, _, uid) in decided.items():
        if status == 200:
            r = req[rid]
            e = exact[(r["ts"].date(), r["resource"], r["action"])]
            e[0] += 1
            e[1].add(uid)
    got = {(r.day, r.resource, r.action): (r.requests, r.accounts_estimate)
           for r in jobs.approx_daily_callers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, (n, users) in exact.items():
        assert got[k][0] == n and abs(got[k][1] - len(users)) <= 0.05 * len(users)

    used = {(uid, req[rid]["resource"], req[rid]["action"])
            for rid, (status, _, uid) in decided.items() if status == 200 and req[rid]["gate"] == "permission"}
    active = {u["id"] for u in bruteforce.rows(sf001, "users") if u["is_active"] is True}
    want = {t for t in bruteforce.effective(sf001) if t[0] in active and t not in used}
    got_unused = {(r.user_id, r.resource, r.action) for r in jobs.unused_permissions(spark, sf001).collect()}
    assert got_unused == want


def test_session_quantiles_within_rank_bound(spark, sf001):
    counts = collections.Counter(s["user_id"] for s in bruteforce.rows(sf001, "sessions"))
    n = sorted(counts.get(u["id"], 0) for u in bruteforce.rows(sf001, "users"))
    (row,) = reports.approx_session_quantiles(spark, sf001).collect()
    assert row.accounts == len(n) and row.max_sessions == n[-1]
    for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        target = q * len(n)
        ranks = [i for i, v in enumerate(n, start=1) if v == est]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(n) + 1


def test_request_ingest_drops_raw_headers(spark, sf001):
    rows = request_log_ingest(spark, sf001).collect()
    first = {}
    for r in bruteforce.rows(sf001, "access_requests"):
        first.setdefault(r["request_id"], r)
    assert len(rows) == len(first)
    for r in rows:
        src = first[r.request_id]
        h = src["authorization"]
        assert r.scheme == (None if h is None else h.split(" ")[0])
        want = hashlib.sha256(h.split(" ")[1].encode()).hexdigest() if h and h.startswith("Bearer ") else None
        assert r.token_digest == want
        assert r.late == (src["logged_at"] - src["ts"] > dt.timedelta(minutes=10))


def test_retention_counts(spark, sf001):
    as_of = dt.datetime(2025, 7, 1)
    (row,) = session_retention(spark, sf001, as_of, 3, 7).collect()
    sessions = bruteforce.rows(sf001, "sessions")
    expired = [s for s in sessions if s["expires_at"] < as_of - dt.timedelta(days=3)]
    stale = [s for s in sessions if s not in expired and s["is_valid"] is False and s["created_at"] is not None
             and s["created_at"] < as_of - dt.timedelta(days=7)]
    assert (row.removed_expired, row.removed_invalid, row.kept) == (
        len(expired), len(stale), len(sessions) - len(expired) - len(stale))


def test_salted_gated_read_equals_broadcast_join(spark, sf001):
    from keyward.functions import joins
    from keyward.operators.decisions import authorize_requests, gated_read
    from keyward.sources.tables import load_snapshot, read_table

    decided = authorize_requests(load_snapshot(spark, sf001), read_table(spark, sf001, "access_requests"))
    records = read_table(spark, sf001, "protected_records")
    plain = gated_read(decided, records).collect()
    salted = joins.salted_join(decided.filter("status = 200").select("request_id", F.col("resource").alias("kind")),
                               records, "kind", 8)
    assert {(r.request_id, r.record_id) for r in plain} == {
        (r.request_id, r.id) for r in salted.filter(F.col("kind").isin("documents", "projects", "reports"))
        .join(decided.filter("gate = 'permission' AND action = 'read'").select("request_id"), "request_id")
        .collect()}


def test_unused_role_permissions(spark, sf001, replayed):
    decided, req = replayed
    used = {(uid, req[rid]["resource"], req[rid]["action"])
            for rid, (status, _, uid) in decided.items() if status == 200 and req[rid]["gate"] == "permission"}
    roles = {r["id"]: r["name"] for r in bruteforce.rows(sf001, "roles")}
    perms = {p["id"]: (p["resource"], p["action"]) for p in bruteforce.rows(sf001, "permissions")}
    members = collections.defaultdict(set)
    for m in bruteforce.rows(sf001, "user_roles"):
        members[m["role_id"]].add(m["user_id"])
    want = set()
    for link in bruteforce.rows(sf001, "role_permissions"):
        rid, pid = link["role_id"], link["permission_id"]
        if rid in roles and pid in perms and not any((u, *perms[pid]) in used for u in members[rid]):
            want.add((rid, pid, len(members[rid])))
    got = {(r.role_id, r.permission_id, r.holders) for r in jobs.unused_role_permissions(spark, sf001).collect()}
    assert got == want
