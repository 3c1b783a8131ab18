"""Jobs that apply command batches and write the changed tables.

Each job reads the snapshot and its commands from ``base_dir``, applies the
batch, writes every changed table and the per-command outcomes to a fresh
folder (``out_dir``, by default a new folder under the shared checkpoint
root), writes the folder's manifest last, and returns the outcomes read back
from that folder. Inputs are never overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.operators import accounts, admin, history, sessions
from keyward.operators.access import effective_permissions
from keyward.session import fresh_dir
from keyward.sources.snapshots import write_manifest, write_table
from keyward.sources.tables import load_snapshot, read_table

AS_OF_DEFAULT = dt.datetime(2025, 7, 1)


def publish(spark: SparkSession, out_dir: str, result: DataFrame, tables: dict[str, DataFrame],
            result_name: str = "outcomes") -> DataFrame:
    """Write changed tables and the result, then the manifest; return the result read back."""
    counts = {}
    for name, df in tables.items():
        counts[name] = write_table(df, out_dir, name).count()
    written = write_table(result, out_dir, result_name)
    counts[result_name] = written.count()
    write_manifest(spark, out_dir, counts)
    return written


def quarantined(checked: DataFrame, commands: DataFrame) -> DataFrame:
    """Rejected commands with their failed fields and the values as sent, without passwords."""
    sent = commands.drop("password", "password_confirm")
    return checked.filter(~F.col("valid")).select("seq", "error_fields").join(sent, "seq")


def _inputs(spark, base_dir, log):
    return load_snapshot(spark, base_dir), read_table(spark, base_dir, log)


def membership_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assign and revoke roles in bulk; writes user_roles."""
    snap, cmds = _inputs(spark, base_dir, "admin_commands")
    outcomes, user_roles = admin.membership_batch(snap, cmds)
    return publish(spark, out_dir or fresh_dir(spark, "membership"), outcomes, {"user_roles": user_roles})


def direct_grant_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Grant and revoke direct permissions in bulk; writes user_permissions."""
    snap, cmds = _inputs(spark, base_dir, "admin_commands")
    outcomes, grants = admin.direct_grant_batch(snap, cmds)
    return publish(spark, out_dir or fresh_dir(spark, "grants"), outcomes, {"user_permissions": grants})


def permission_catalog_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create and delete permissions, cascading to role and direct grants."""
    snap, cmds = _inputs(spark, base_dir, "admin_commands")
    outcomes, after = admin.permission_catalog_batch(snap, cmds)
    changed = {k: after.tables()[k] for k in ("permissions", "role_permissions", "user_permissions")}
    return publish(spark, out_dir or fresh_dir(spark, "catalog"), outcomes, changed)


def role_definition_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create, rename and delete roles and edit their permission sets."""
    snap, cmds = _inputs(spark, base_dir, "admin_commands")
    outcomes, after = admin.role_definition_batch(snap, cmds)
    changed = {k: after.tables()[k] for k in ("roles", "role_permissions", "user_roles")}
    return publish(spark, out_dir or fresh_dir(spark, "roles"), outcomes, changed)


def admin_command_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the whole administrative log in seq order; writes the five changed tables."""
    snap, cmds = _inputs(spark, base_dir, "admin_commands")
    outcomes, after = admin.admin_command_batch(snap, cmds)
    tables = {k: v for k, v in after.tables().items() if k not in ("sessions", "users")}
    return publish(spark, out_dir or fresh_dir(spark, "admin"), outcomes, tables)


def privilege_changes_by_admin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every administrative command with its issuer, the issuer's admin standing at that point, its target and status."""
    snap, cmds = _inputs(spark, base_dir, "admin_commands")
    outcomes, _ = admin.admin_command_batch(snap, cmds)
    return history.privilege_changes(snap, cmds, read_table(spark, base_dir, "admin_command_actors"), outcomes)


def access_change_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effective permissions gained or lost when the membership and grant batches are applied."""
    snap, cmds = _inputs(spark, base_dir, "admin_commands")
    _, user_roles = admin.membership_batch(snap, cmds)
    _, grants = admin.direct_grant_batch(snap, cmds)
    before = effective_permissions(snap).withColumn("before", F.lit(True))
    after = effective_permissions(snap.with_tables(user_roles=user_roles, user_permissions=grants)).withColumn(
        "after", F.lit(True))
    keys = ["user_id", "permission_id", "resource", "action"]
    both = before.join(after, keys, "full_outer")
    return (both.filter(F.col("before").isNull() | F.col("after").isNull())
            .select(*keys, F.when(F.col("after").isNotNull(), F.lit("gained")).otherwise(F.lit("lost")).alias("change")))


def baseline_reconcile(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ensure the baseline catalog, reset the admin and user roles, ensure the administrator account."""
    from keyward.operators.baseline import reconcile_baseline

    snap = load_snapshot(spark, base_dir)
    grants, after = reconcile_baseline(snap)
    changed = {k: after.tables()[k] for k in ("permissions", "roles", "role_permissions", "users", "user_roles")}
    return publish(spark, out_dir or fresh_dir(spark, "baseline"), grants, changed, "baseline_grants")


def registration_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate sign-ups, create accounts and give them the default role."""
    from keyward.operators.validation import validate_registrations

    snap, cmds = _inputs(spark, base_dir, "account_commands")
    outcomes, new_users, memberships = accounts.registration_batch(snap, cmds)
    tables = {"users": snap.users.unionByName(new_users),
              "user_roles": snap.user_roles.unionByName(memberships),
              "quarantine": quarantined(validate_registrations(cmds), cmds)}
    return publish(spark, out_dir or fresh_dir(spark, "registrations"), outcomes, tables)


def profile_update_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and apply profile updates."""
    from keyward.operators.validation import validate_profile_updates

    snap, cmds = _inputs(spark, base_dir, "account_commands")
    outcomes, users = accounts.profile_update_batch(snap, cmds)
    return publish(spark, out_dir or fresh_dir(spark, "profiles"), outcomes,
                   {"users": users, "quarantine": quarantined(validate_profile_updates(cmds), cmds)})


def account_lifecycle_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply deactivations, deletions, reactivations and purges."""
    snap, cmds = _inputs(spark, base_dir, "account_commands")
    outcomes, after = accounts.account_lifecycle_batch(snap, cmds)
    changed = {k: after.tables()[k] for k in ("users", "sessions", "user_roles", "user_permissions")}
    return publish(spark, out_dir or fresh_dir(spark, "lifecycle"), outcomes, changed)


def account_command_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the whole account command log in seq order; writes the four changed tables and rejected commands."""
    from keyward.operators.validation import validate_profile_updates, validate_registrations

    snap, cmds = _inputs(spark, base_dir, "account_commands")
    outcomes, after = accounts.account_command_batch(snap, cmds)
    tables = {k: after.tables()[k] for k in ("users", "sessions", "user_roles", "user_permissions")}
    rejected = quarantined(validate_registrations(cmds).select("seq", "valid", "error_fields").unionByName(
        validate_profile_updates(cmds).select("seq", "valid", "error_fields")), cmds)
    return publish(spark, out_dir or fresh_dir(spark, "accounts"), outcomes, tables | {"quarantine": rejected})


def purge_accounts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hard-delete the accounts named by purge commands with everything that refers to them."""
    snap, cmds = _inputs(spark, base_dir, "account_commands")
    counts, after = accounts.purge_accounts(snap, cmds.filter(F.col("kind") == F.lit("purge")))
    changed = {k: after.tables()[k] for k in ("users", "sessions", "user_roles", "user_permissions")}
    return publish(spark, out_dir or fresh_dir(spark, "purge"), counts, changed, "purge_counts")


def login_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify login attempts and append a session for each accepted one."""
    snap, events = _inputs(spark, base_dir, "auth_events")
    outcomes, opened = sessions.login_batch(snap.users, snap.sessions, events)
    return publish(spark, out_dir or fresh_dir(spark, "logins"), outcomes,
                   {"sessions": snap.sessions.unionByName(opened)})


def logout_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invalidate the sessions of presented logout tokens."""
    snap, events = _inputs(spark, base_dir, "auth_events")
    outcomes, updated = sessions.logout_batch(snap.sessions, events)
    return publish(spark, out_dir or fresh_dir(spark, "logouts"), outcomes, {"sessions": updated})


def invalidate_user_sessions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """End every session of each deleted account."""
    snap, events = _inputs(spark, base_dir, "auth_events")
    deleted = events.filter(F.col("kind") == F.lit("account_deleted")).select("user_id")
    counts, updated = sessions.invalidate_user_sessions(snap.sessions, deleted)
    return publish(spark, out_dir or fresh_dir(spark, "invalidations"), counts, {"sessions": updated},
                   "sessions_changed")


def session_retention(spark: SparkSession, base_dir: str, as_of=AS_OF_DEFAULT, expired_days: int = 0,
                      invalid_days: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Remove expired (and optionally old invalidated) sessions; writes the kept ones as a new table."""
    counts, kept = sessions.session_retention(read_table(spark, base_dir, "sessions"), as_of, expired_days,
                                              invalid_days)
    return publish(spark, out_dir or fresh_dir(spark, "retention"), counts, {"sessions": kept}, "retention_counts")


def snapshot_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the seven tables unchanged to a new snapshot folder; report rows read and written per table."""
    snap = load_snapshot(spark, base_dir)
    target = out_dir or fresh_dir(spark, "snapshot")
    rows = []
    counts = {}
    for name, df in snap.tables().items():
        read = df.count()
        written = write_table(df, target, name).count()
        counts[name] = written
        rows.append((name, read, written))
    write_manifest(spark, target, counts)
    return spark.createDataFrame(rows, "table_name STRING, rows_read BIGINT, rows_written BIGINT")


# DuckDB SQL stating the outcomes of login_batch and logout_batch.
LOGIN_BATCH_SQL = """
WITH l AS (SELECT DISTINCT event_id, ts, email, password_ok, token FROM auth_events WHERE kind = 'login'),
c AS (SELECT l.*, u.id AS user_id,
             CASE WHEN u.id IS NULL THEN 'invalid_credentials'
                  WHEN u.is_active IS NOT TRUE THEN 'account_inactive'
                  WHEN l.password_ok IS NOT TRUE THEN 'invalid_credentials' ELSE 'ok' END AS reason,
             sha256(l.token) AS h
      FROM l LEFT JOIN users u ON u.email = l.email),
r AS (SELECT c.*, row_number() OVER (PARTITION BY h ORDER BY ts, event_id) AS n FROM c WHERE reason = 'ok')
SELECT event_id, CASE WHEN reason = 'ok' THEN 200 ELSE 401 END, reason, user_id FROM c WHERE reason <> 'ok'
UNION ALL
SELECT event_id,
       CASE WHEN h IS NULL OR n > 1 OR h IN (SELECT token_hash FROM sessions) THEN 409 ELSE 200 END,
       CASE WHEN h IS NULL OR n > 1 OR h IN (SELECT token_hash FROM sessions) THEN 'duplicate_token' ELSE 'ok' END,
       user_id
FROM r
"""

LOGOUT_BATCH_SQL = """
WITH o AS (SELECT DISTINCT event_id, sha256(token) AS h FROM auth_events WHERE kind = 'logout')
SELECT o.event_id,
       CASE WHEN s.id IS NULL THEN 401 ELSE 200 END,
       CASE WHEN s.id IS NULL THEN 'session_not_found' ELSE 'ok' END,
       s.id
FROM o LEFT JOIN (SELECT token_hash, min(id) AS id FROM sessions GROUP BY token_hash) s ON s.token_hash = o.h
"""
