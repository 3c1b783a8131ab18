import pytest

from keyward.operators import decisions
from keyward.plans import decisions as jobs
from keyward.sources.tables import load_snapshot, read_table
from tests import bruteforce


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_replay_matches_row_by_row_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    snap = load_snapshot(spark, base)
    got = {r.request_id: (r.status, r.reason, r.user_id)
           for r in decisions.authorize_requests(snap, read_table(spark, base, "access_requests")).collect()}
    want = bruteforce.authorize(base)
    assert got == want
    assert {v[1] for v in want.values()} >= {"ok", "forbidden", "invalid_token", "session_invalid"}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_token_audit_matches_python_hmac(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r.request_id: (r.verdict, r.user_id) for r in jobs.audit_tokens(spark, base).collect()}
    want = {}
    for r in bruteforce.rows(base, "access_requests"):
        h = r["authorization"]
        if h is not None and h.startswith("Bearer ") and r["request_id"] not in want:
            want[r["request_id"]] = bruteforce.audit(h.split(" ")[1], r["ts"])
    assert got == want


def test_check_permissions_ignores_sessions_and_state(spark, sf001):
    got = {r.request_id: r.allowed for r in jobs.check_permissions(spark, sf001).collect()}
    held = bruteforce.effective(sf001)
    want = {}
    for r in bruteforce.rows(sf001, "access_requests"):
        h = r["authorization"]
        if h is not None and h.startswith("Bearer ") and r["request_id"] not in want:
            verdict, uid = bruteforce.audit(h.split(" ")[1], r["ts"])
            if verdict == "ok":
                want[r["request_id"]] = (uid, r["resource"], r["action"]) in held
    assert got == want
