import datetime as dt
import hashlib

import pytest

from keyward.plans import reports
from tests import bruteforce


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_subject_session_mismatch_matches_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r.request_id: (r.token_user_id, r.session_user_id) for r in
           reports.subject_session_mismatch(spark, base).collect()}
    by_hash = {}
    for s in bruteforce.rows(base, "sessions"):
        best = by_hash.get(s["token_hash"])
        if best is None or (s["expires_at"], s["id"]) > (best["expires_at"], best["id"]):
            by_hash[s["token_hash"]] = s
    want = {}
    for r in bruteforce.rows(base, "access_requests"):
        h = r["authorization"]
        if h is None or not h.startswith("Bearer ") or r["request_id"] in want:
            continue
        token = h.split(" ")[1]
        verdict, uid = bruteforce.audit(token, r["ts"])
        s = by_hash.get(hashlib.sha256(token.encode()).hexdigest())
        if verdict == "ok" and s is not None and s["user_id"] != uid:
            want[r["request_id"]] = (uid, s["user_id"])
    assert got == want


def test_peak_concurrent_sessions_matches_sweep(spark, sf001):
    got = {r.user_id: (r.peak_sessions, r.first_peak_at) for r in reports.peak_concurrent_sessions(spark, sf001).collect()}
    per_user = {}
    for s in bruteforce.rows(sf001, "sessions"):
        if s["created_at"] is None or s["is_valid"] is False:
            continue
        per_user.setdefault(s["user_id"], []).append((s["created_at"], s["expires_at"]))
    want = {}
    for uid, spans in per_user.items():
        points = sorted({a for a, _ in spans})
        best, when = 0, None
        for t in points:
            n = sum(1 for a, b in spans if a <= t < b)
            if n > best:
                best, when = n, t
        want[uid] = (best, when)
    assert got == want
    assert max(v[0] for v in want.values()) >= 2


def test_peak_counts_half_open_intervals(spark):
    t0 = dt.datetime(2025, 6, 1, 12, 0)
    # Made-up sessions: the second starts exactly when the first ends, the third overlaps both.
    rows = [(1, 7, "a", t0 + dt.timedelta(minutes=30), t0, True),
            (2, 7, "b", t0 + dt.timedelta(minutes=60), t0 + dt.timedelta(minutes=30), True),
            (3, 7, "c", t0 + dt.timedelta(minutes=45), t0 + dt.timedelta(minutes=10), None),
            (4, 7, "d", t0 + dt.timedelta(minutes=50), t0 + dt.timedelta(minutes=5), False)]
    sessions = spark.createDataFrame(rows, "id BIGINT, user_id BIGINT, token_hash STRING, expires_at TIMESTAMP_NTZ, "
                                           "created_at TIMESTAMP_NTZ, is_valid BOOLEAN")
    users = spark.createDataFrame([(8,)], "id BIGINT")
    from keyward.operators.audits import peak_concurrent_sessions
    (row,) = peak_concurrent_sessions(sessions, users).collect()
    assert (row.user_id, row.known_account, row.peak_sessions, row.first_peak_at) == (
        7, False, 2, t0 + dt.timedelta(minutes=10))
