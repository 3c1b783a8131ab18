"""Refreshes, login checks and account purges against plain Python."""

import tempfile

import pytest

from keyward.plans import changes, decisions, validation
from keyward.sources.tables import read_table
from tests import bruteforce


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_refreshes_match_row_by_row_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    users, want = {u["id"]: u for u in bruteforce.rows(base, "users")}, {}
    for e in bruteforce.rows(base, "auth_events"):
        if e["kind"] == "refresh":
            verdict, uid = bruteforce.audit(e["token"], e["ts"], "refresh")
            if verdict != "ok":
                want[e["event_id"]] = (401, "invalid_token", None)
            elif uid not in users:
                want[e["event_id"]] = (401, "user_not_found", uid)
            elif users[uid]["is_active"] is not True:
                want[e["event_id"]] = (401, "user_inactive", uid)
            else:
                want[e["event_id"]] = (200, "ok", uid)
    got = decisions.classify_refreshes(spark, base).collect()
    assert len(got) == len(want)
    assert {r.event_id: (r.status, r.reason) for r in got} == {k: v[:2] for k, v in want.items()}
    assert {r.event_id: r.user_id for r in got if r.status == 200} == {k: v[2] for k, v in want.items() if v[0] == 200}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_login_checks_match_python_rules(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = {}
    for e in bruteforce.rows(base, "auth_events"):
        if e["kind"] == "login":
            want[e["event_id"]] = (["email"] * (not bruteforce.email_ok(e["email"]))
                                   + ["password"] * (e["password_ok"] is None))
    got = validation.validate_logins(spark, base).collect()
    assert {r.event_id: list(r.error_fields) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_purges_remove_every_row_of_an_account(spark, request, folder):
    base, out = request.getfixturevalue(folder), tempfile.mkdtemp(prefix="keyward-purge-") + "/snap"
    gone = {c["user_id"] for c in bruteforce.rows(base, "account_commands") if c["kind"] == "purge"} - {None}
    counts = {r.table_name: (r.removed, r.kept) for r in changes.purge_accounts(spark, base, out).collect()}
    for name in ("users", "sessions", "user_roles", "user_permissions"):
        owners = [r["id" if name == "users" else "user_id"] for r in bruteforce.rows(base, name)]
        removed = sum(owner in gone for owner in owners)
        assert counts[name] == (removed, len(owners) - removed)
        assert read_table(spark, out, name).count() == len(owners) - removed
