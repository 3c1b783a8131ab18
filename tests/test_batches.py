import pytest

from keyward.operators import accounts, admin
from keyward.sources.tables import load_snapshot, read_table
from tests import bruteforce


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_membership_batch_matches_sequential_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    outcomes, user_roles = admin.membership_batch(load_snapshot(spark, base), read_table(spark, base, "admin_commands"))
    want_out, want_held = bruteforce.membership(base)
    assert {r.seq: (r.status, r.reason, r.user_id, r.role_id) for r in outcomes.collect()} == want_out
    assert {(r.user_id, r.role_id): r.assigned_at for r in user_roles.collect()} == want_held


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_direct_grant_batch_matches_sequential_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    outcomes, grants = admin.direct_grant_batch(load_snapshot(spark, base), read_table(spark, base, "admin_commands"))
    want_out, want_held = bruteforce.grants(base)
    assert {r.seq: (r.status, r.reason, r.user_id, r.permission_id) for r in outcomes.collect()} == want_out
    assert {(r.user_id, r.permission_id): r.granted_at for r in grants.collect()} == want_held


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_lifecycle_batch_matches_sequential_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    outcomes, after = accounts.account_lifecycle_batch(load_snapshot(spark, base),
                                                       read_table(spark, base, "account_commands"))
    want_out, want_users, want_sessions = bruteforce.lifecycle(base)
    assert {r.seq: (r.status, r.reason, r.sessions_invalidated) for r in outcomes.collect()} == want_out
    got_users = {r.id: (r.is_active, r.updated_at) for r in after.users.collect()}
    assert got_users == {k: (u["is_active"], u["updated_at"]) for k, u in want_users.items()}
    got_sessions = {r.id: r.is_valid for r in after.sessions.collect()}
    assert got_sessions == {k: s["is_valid"] for k, s in want_sessions.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_registration_batch_matches_sequential_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    outcomes, new_users, memberships = accounts.registration_batch(load_snapshot(spark, base),
                                                                   read_table(spark, base, "account_commands"))
    got = {r.seq: (r.status, r.reason) for r in outcomes.collect()}
    assert got == bruteforce.registrations(base)
    created = new_users.collect()
    assert len(created) == sum(1 for v in got.values() if v[0] == 201)
    existing = {u["id"] for u in bruteforce.rows(base, "users")}
    assert all(u.id > max(existing) for u in created) and len({u.id for u in created}) == len(created)
    assert memberships.count() == len(created)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_profile_update_batch_matches_sequential_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    outcomes, users = accounts.profile_update_batch(load_snapshot(spark, base),
                                                    read_table(spark, base, "account_commands"))
    want_out, want_users = bruteforce.profile_updates(base)
    assert {r.seq: (r.status, r.reason) for r in outcomes.collect()} == want_out
    fields = ("first_name", "last_name", "middle_name", "email", "updated_at")
    got = {r.id: tuple(r[f] for f in fields) for r in users.collect()}
    assert got == {k: tuple(u[f] for f in fields) for k, u in want_users.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_permission_catalog_batch_matches_sequential_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    outcomes, _ = admin.permission_catalog_batch(load_snapshot(spark, base), read_table(spark, base, "admin_commands"))
    assert {r.seq: (r.status, r.reason) for r in outcomes.collect()} == bruteforce.permission_catalog(base)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_role_definition_batch_matches_sequential_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    outcomes, _ = admin.role_definition_batch(load_snapshot(spark, base), read_table(spark, base, "admin_commands"))
    assert {r.seq: (r.status, r.reason) for r in outcomes.collect()} == bruteforce.role_definitions(base)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_registration_validation_matches_python_rules(spark, request, folder):
    from keyward.operators.validation import validate_registrations

    base = request.getfixturevalue(folder)
    got = {r.seq: (r.valid, tuple(r.error_fields), r.first_name, r.email)
           for r in validate_registrations(read_table(spark, base, "account_commands")).collect()}
    want = {}
    for c in bruteforce.rows(base, "account_commands"):
        if c["kind"] != "register":
            continue
        errors = []
        for f in ("first_name", "last_name"):
            if not bruteforce.name_ok(c[f]):
                errors.append(f)
        if c["middle_name"] is not None and not bruteforce.name_ok(c["middle_name"]):
            errors.append("middle_name")
        if not bruteforce.email_ok(c["email"]):
            errors.append("email")
        if not bruteforce.password_ok(c["password"]):
            errors.append("password")
        elif c["password_confirm"] != c["password"]:
            errors.append("password_confirm")
        errors.sort()
        first = None if "first_name" in errors or c["first_name"] is None else c["first_name"].strip()
        email = None if "email" in errors else bruteforce.norm_email(c["email"])
        want[c["seq"]] = (not errors, tuple(errors), first, email)
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_mixed_admin_log_matches_sequential_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    outcomes, after = admin.admin_command_batch(load_snapshot(spark, base), read_table(spark, base, "admin_commands"))
    want_out, members, grants, links = bruteforce.admin_log(base)
    assert {r.seq: (r.status, r.reason) for r in outcomes.collect()} == want_out
    top_role = max(r["id"] for r in bruteforce.rows(base, "roles"))
    top_perm = max(p["id"] for p in bruteforce.rows(base, "permissions"))

    def original(pairs, top):
        return {k: v for k, v in pairs.items() if 0 < k[1] <= top}

    got_members = {(r.user_id, r.role_id): r.assigned_at for r in after.user_roles.collect()}
    assert original(got_members, top_role) == original(members, top_role)
    assert len(got_members) == len(members)
    got_grants = {(r.user_id, r.permission_id): r.granted_at for r in after.user_permissions.collect()}
    assert original(got_grants, top_perm) == original(grants, top_perm)
    assert len(got_grants) == len(grants)
    got_links = {(r.role_id, r.permission_id) for r in after.role_permissions.collect()}
    assert {x for x in got_links if 0 < x[0] <= top_role} == {x for x in links if 0 < x[0] <= top_role}
    assert len(got_links) == len(links)
