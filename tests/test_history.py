"""Grants as spans of time, against a replay command by command."""

import pytest

from keyward.plans import access, changes, decisions
from tests import bruteforce
from tests.compare import assert_same_rows


def passes(request, perms, roles, links, members, grants):
    user = request["user_id"]
    held = [role for role in roles if (user, role) in members]
    if request["gate"] == "admin":
        return any(roles[role].lower() == "admin" for role in held)
    wanted = [p for p, pair in perms.items() if pair == (request["resource"], request["action"])]
    return request["gate"] == "permission" and any((user, p) in grants or any((role, p) in links for role in held) for p in wanted)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_requests_see_the_commands_up_to_their_own_time(spark, request, folder):
    base = request.getfixturevalue(folder)
    start = bruteforce.authorize(base)
    first = {}
    for row in bruteforce.rows(base, "access_requests"):
        first.setdefault(row["request_id"], row)
    waiting = sorted(first.values(), key=lambda row: row["ts"], reverse=True)
    expected = {}

    def judge(command, users, *state):
        while waiting and (command is None or waiting[-1]["ts"] < command["ts"]):
            row = waiting.pop()
            status, reason, user = start[row["request_id"]]
            if reason in ("ok", "forbidden"):
                now = (200, "ok") if passes({**row, "user_id": user}, *state) else (403, "forbidden")
            else:
                now = (status, reason)
            expected[row["request_id"]] = (*now, user, now[0] != status)

    bruteforce.admin_log(base, order=lambda c: (c["ts"], c["seq"]), watch=judge)
    found = {r.request_id: (r.status, r.reason, r.user_id, r.differs)
             for r in decisions.historical_access_decisions(spark, base).collect()}
    assert found == expected
    assert any(row[3] for row in found.values())


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_issuers_are_judged_by_their_standing_before_each_command(spark, request, folder):
    base = request.getfixturevalue(folder)
    actor = {row["seq"]: row["actor_id"] for row in bruteforce.rows(base, "admin_command_actors")}
    emails = {}
    for user in sorted(bruteforce.rows(base, "users"), key=lambda u: -u["id"]):
        emails[user["email"]] = user["id"]
    expected = {}

    def judge(command, users, perms, roles, links, members, grants):
        if command is not None:
            issuer = actor.get(command["seq"])
            is_admin = issuer in users and any(name.lower() == "admin" and (issuer, role) in members for role, name in roles.items())
            target = command["user_id"] if command["user_id"] is not None else emails.get(command["email"])
            expected[command["seq"]] = (issuer, users.get(issuer, {}).get("email"), is_admin, target)

    outcomes = bruteforce.admin_log(base, watch=judge)[0]
    found = changes.privilege_changes_by_admin(spark, base).collect()
    assert len(found) == len(expected)
    assert {r.seq: (r.actor_id, r.actor_email, r.actor_is_admin, r.target_user_id) for r in found} == expected
    assert {r.seq: r.status for r in found} == {seq: out[0] for seq, out in outcomes.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_role_deletion_impact_equals_deleting_each_role(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert assert_same_rows(access.role_deletion_impact(spark, base), base, access.ROLE_DELETION_IMPACT_SQL)
    assert assert_same_rows(access.effective_permissions_of_accounts(spark, base), base, access.EFFECTIVE_PERMISSIONS_OF_ACCOUNTS_SQL)
