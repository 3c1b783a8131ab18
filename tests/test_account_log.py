"""The mixed account command log equals a replay of one command after the other."""

import datetime as dt
import tempfile

import pytest

from keyward.plans import changes
from keyward.sources.schemas import ALL_TABLES, SNAPSHOT_TABLES
from keyward.sources.tables import read_table
from tests import bruteforce

FIELDS = ("first_name", "last_name", "middle_name", "email", "password_hash", "is_active", "updated_at")


def assert_equals_replay(spark, base):
    out = tempfile.mkdtemp(prefix="keyward-accounts-") + "/snap"
    outcomes = changes.account_command_batch(spark, base, out).collect()
    want, users, fresh, sessions, purged = bruteforce.account_log(base)
    assert len(outcomes) == len(want)
    assert {r.seq: (r.status, r.reason, r.sessions_invalidated) for r in outcomes} == want
    written = {r.id: r for r in read_table(spark, out, "users").collect()}
    new = {k: r for k, r in written.items() if k not in users}
    assert {k: tuple(written[k][f] for f in FIELDS) for k in users} == {
        k: tuple(u[f] for f in FIELDS) for k, u in users.items()}
    assert {r.email: r.created_at for r in new.values()} == fresh and len(new) == len(fresh)
    assert {r.id: r.is_valid for r in read_table(spark, out, "sessions").collect()} == sessions
    default = [r["id"] for r in bruteforce.rows(base, "roles") if r["name"] == "user"][:1]
    for name, extra in (("user_roles", len(new) * len(default)), ("user_permissions", 0)):
        kept = [r for r in bruteforce.rows(base, name) if r["user_id"] not in purged]
        assert read_table(spark, out, name).count() == len(kept) + extra
    rejected = spark.read.parquet(f"{out}/quarantine.parquet")
    assert not {"password", "password_confirm"} & set(rejected.columns)
    assert {r.seq for r in rejected.collect()} == {k for k, v in want.items() if v[0] == 422}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_mixed_log_equals_sequential_replay(spark, request, folder):
    assert_equals_replay(spark, request.getfixturevalue(folder))


def test_emails_pass_between_sign_ups_updates_and_purges(spark, data_root):
    """Commands made up for this test: addresses are freed, refused and taken again across kinds."""
    base = tempfile.mkdtemp(prefix="keyward-emails-")
    for name in SNAPSHOT_TABLES:
        read_table(spark, f"{data_root}/sf0.001", name).write.parquet(f"{base}/{name}.parquet")
    one, two, three = sorted((u["id"], u["email"]) for u in bruteforce.rows(base, "users"))[2:5]
    script = [("register", None, "new@example.org"), ("update_profile", one[0], "new@example.org"),
              ("update_profile", one[0], "other@example.org"), ("register", None, bruteforce.norm_email(one[1])),
              ("deactivate", two[0], None), ("register", None, bruteforce.norm_email(two[1])), ("purge", two[0], None),
              ("update_profile", three[0], bruteforce.norm_email(two[1])), ("update_profile", two[0], "late@example.org"),
              ("register", None, "late@example.org"), ("purge", one[0], None), ("register", None, "other@example.org"),
              ("purge", one[0], None), ("delete_account", three[0], None), ("update_profile", three[0], None)]
    columns = read_table(spark, f"{data_root}/sf0.001", "account_commands").columns
    made = [dict.fromkeys(columns) | {
        "seq": n, "ts": dt.datetime(2025, 6, 1, 0, n), "kind": kind, "user_id": user, "email": email,
        "first_name": "Ada", "last_name": "Made-up", "password": "invented1", "password_confirm": "invented1"}
        for n, (kind, user, email) in enumerate(script, 1)]
    spark.createDataFrame([tuple(row[c] for c in columns) for row in made], ALL_TABLES["account_commands"]).write.parquet(
        f"{base}/account_commands.parquet")
    assert_equals_replay(spark, base)
    assert [bruteforce.account_log(base)[0][n][0] for n in (2, 3, 4, 6, 8, 9, 10, 12, 13)] == [
        409, 200, 201, 409, 200, 404, 201, 201, 404]
