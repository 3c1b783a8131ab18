"""Security and data-quality audits over the snapshot and the logs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.functions.timefmt import minutes_between, ntz
from keyward.functions.tokens import bearer_token, token_digest
from keyward.sources.tables import Snapshot

AS_OF_DEFAULT = dt.datetime(2025, 7, 1)


def _live(as_of) -> Column:
    return (F.col("is_valid") == F.lit(True)) & (F.col("expires_at") > ntz(as_of))


def dormant_accounts(snap: Snapshot, as_of=AS_OF_DEFAULT, days: int = 30) -> DataFrame:
    """Active accounts whose last login is missing or older than ``days`` before ``as_of``."""
    per_user = snap.sessions.groupBy("user_id").agg(
        F.max(F.when(F.col("created_at") <= ntz(as_of), F.col("created_at"))).alias("last_login"),
        F.count(F.lit(1)).alias("sessions_total"))
    cutoff = ntz(as_of) - F.make_dt_interval(F.lit(days))
    return (snap.users.filter(F.col("is_active") == F.lit(True))
            .select(F.col("id").alias("user_id"), "email", "created_at")
            .join(per_user, "user_id", "left")
            .filter(F.col("last_login").isNull() | (F.col("last_login") < cutoff))
            .select("user_id", "email", "created_at", "last_login",
                    F.coalesce("sessions_total", F.lit(0)).cast("bigint").alias("sessions_total")))


def live_sessions_of_disabled_accounts(snap: Snapshot, as_of=AS_OF_DEFAULT) -> DataFrame:
    """Sessions live at ``as_of`` whose account is missing or not active."""
    users = snap.users.select(F.col("id").alias("user_id"), "is_active", F.lit(True).alias("known"))
    problem = (F.when(F.col("known").isNull(), F.lit("missing_account"))
               .when(~F.coalesce("is_active", F.lit(False)), F.lit("inactive_account")))
    return (snap.sessions.filter(_live(as_of)).join(users, "user_id", "left")
            .select(F.col("id").alias("session_id"), "user_id", "created_at", "expires_at", problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


def email_case_collisions(snap: Snapshot) -> DataFrame:
    """Groups of accounts whose stored emails differ but are equal after Unicode lower-casing."""
    return (snap.users.filter(F.col("email").isNotNull())
            .groupBy(F.lower("email").alias("email_folded"))
            .agg(F.count(F.lit(1)).alias("accounts"), F.count_distinct("email").alias("variants"),
                 F.sort_array(F.collect_list("id")).alias("user_ids"),
                 F.count_if(F.col("is_active") == F.lit(True)).alias("active_accounts"))
            .filter(F.col("variants") >= 2)
            .select("email_folded", F.col("accounts").cast("bigint"), "user_ids",
                    F.col("active_accounts").cast("bigint")))


def daily_session_activity(snap: Snapshot, as_of=AS_OF_DEFAULT) -> DataFrame:
    """Per login day: sessions opened, distinct accounts, and how those sessions stand at ``as_of``."""
    return (snap.sessions.filter(F.col("created_at").isNotNull())
            .groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("opened"),
                 F.count_distinct("user_id").alias("accounts"),
                 F.count_if(F.col("is_valid") == F.lit(False)).alias("invalidated"),
                 F.count_if(_live(as_of)).alias("live"),
                 F.count_if(F.col("is_valid").isNull()).alias("unknown_state"),
                 F.avg(minutes_between(F.col("created_at"), F.col("expires_at"))).alias("mean_lifetime_minutes"))
            .select("day", *[F.col(c).cast("bigint") for c in ("opened", "accounts", "invalidated", "live",
                                                                "unknown_state")],
                    "mean_lifetime_minutes"))


def session_count_quantiles(snap: Snapshot, accuracy: int = 10_000) -> DataFrame:
    """Sessions per account (0 when none): exact count and maximum, approximate p50, p90, p99.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, so no task ever holds all per-account counts.
    """
    per_user = snap.sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    counts = (snap.users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left")
              .select(F.coalesce("n", F.lit(0)).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return counts.agg(F.count(F.lit(1)).alias("accounts"), q.alias("q"), F.max("n").alias("max_sessions")).select(
        F.col("accounts").cast("bigint"), F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"),
        F.coalesce("max_sessions", F.lit(0)).cast("bigint").alias("max_sessions"))


def revoked_token_usage(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Logged-out sessions whose token still appears in requests: uses, first and last use.

    Requests are de-duplicated on request_id before the join, so each use is
    counted once and the aggregation needs no distinct count.
    """
    used = (requests.filter(F.col("authorization").startswith("Bearer "))
            .select("request_id", "ts", token_digest(bearer_token(F.col("authorization"))).alias("token_hash"))
            .distinct())
    revoked = sessions.filter(F.col("is_valid") == F.lit(False)).select(
        F.col("id").alias("session_id"), "user_id", "token_hash", "expires_at")
    return (used.join(revoked, "token_hash")
            .groupBy("session_id", "user_id")
            .agg(F.count(F.lit(1)).alias("uses"), F.min("ts").alias("first_use"),
                 F.max("ts").alias("last_use"),
                 F.count_if(F.col("ts") < F.col("expires_at")).alias("uses_before_expiry"))
            .select("session_id", "user_id", F.col("uses").cast("bigint"), "first_use", "last_use",
                    F.col("uses_before_expiry").cast("bigint")))


# Declared rules of the seven tables.
PRIMARY_KEYS = {
    "users": ["id"], "roles": ["id"], "permissions": ["id"], "sessions": ["id"],
    "user_roles": ["user_id", "role_id"], "role_permissions": ["role_id", "permission_id"],
    "user_permissions": ["user_id", "permission_id"],
}
UNIQUE_KEYS = {
    "users": [["email"]], "roles": [["name"]], "permissions": [["resource", "action"]],
    "sessions": [["token_hash"]],
}
NOT_NULL = {
    "users": ["id", "first_name", "last_name", "email", "password_hash"],
    "roles": ["id", "name"],
    "permissions": ["id", "resource", "action"],
    "sessions": ["id", "user_id", "token_hash", "expires_at"],
    "user_roles": ["user_id", "role_id"],
    "role_permissions": ["role_id", "permission_id"],
    "user_permissions": ["user_id", "permission_id"],
}
MAX_LENGTHS = {
    "users": {"first_name": 100, "middle_name": 100, "last_name": 100, "email": 255, "password_hash": 255},
    "roles": {"name": 100},
    "permissions": {"resource": 100, "action": 50},
    "sessions": {"token_hash": 255},
}
FOREIGN_KEYS = {
    "sessions": [("user_id", "users")],
    "user_roles": [("user_id", "users"), ("role_id", "roles")],
    "user_permissions": [("user_id", "users"), ("permission_id", "permissions")],
    "role_permissions": [("role_id", "roles"), ("permission_id", "permissions")],
}


def _key_text(cols: list[str]) -> Column:
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def constraint_violations(snap: Snapshot) -> DataFrame:
    """Every distinct (table_name, rule, row_key) breaking a declared key, not-null, length or foreign-key rule."""
    tables = snap.tables()
    parts: list[DataFrame] = []

    def emit(table: str, rule: str, df: DataFrame, key: Column) -> None:
        parts.append(df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                               key.alias("row_key")))

    for table, pk in PRIMARY_KEYS.items():
        dupes = (tables[table].filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in pk]))
                 .groupBy(*pk).count().filter(F.col("count") > 1))
        emit(table, "pk", dupes, _key_text(pk))
    for table, keys in UNIQUE_KEYS.items():
        for cols in keys:
            dupes = (tables[table].filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
                     .groupBy(*cols).count().filter(F.col("count") > 1))
            emit(table, "unique:" + ",".join(cols), dupes, _key_text(cols))
    # Not-null and length rules of a table are checked in one pass over it.
    for table in PRIMARY_KEYS:
        checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL.get(table, [])]
        checks += [F.when(F.length(c) > limit, F.lit(f"length:{c}"))
                   for c, limit in MAX_LENGTHS.get(table, {}).items()]
        if checks:
            broken = (tables[table].select(_key_text(PRIMARY_KEYS[table]).alias("row_key"),
                                           F.explode(F.array_compact(F.array(*checks))).alias("rule")))
            parts.append(broken.select(F.lit(table).alias("table_name"), "rule", "row_key"))
    for table, refs in FOREIGN_KEYS.items():
        for col, parent in refs:
            parent_ids = tables[parent].select(F.col("id").alias(col))
            orphans = tables[table].filter(F.col(col).isNotNull()).join(parent_ids, col, "left_anti")
            emit(table, f"fk:{col}", orphans, _key_text(PRIMARY_KEYS[table]))
    return reduce(DataFrame.unionByName, parts).distinct()


def subject_session_mismatch(sessions: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Requests whose validly signed token is stored for a session of a different account.

    Authentication trusts the token's subject and never compares it with the
    stored session's account; this lists every request where the two differ,
    whatever the session's state. One row per distinct request: request_id,
    ts, token_user_id, session_id, session_user_id.
    """
    from keyward.operators.decisions import audited_requests

    stored = (sessions.groupBy("token_hash")
              .agg(F.max_by(F.struct("id", "user_id"), F.struct("expires_at", "id")).alias("s"))
              .select(F.col("token_hash").alias("token_digest"), F.col("s.id").alias("session_id"),
                      F.col("s.user_id").alias("session_user_id")))
    ok = (audited_requests(requests.filter(F.col("authorization").startswith("Bearer ")), key)
          .filter(F.col("verdict") == F.lit("ok"))
          .select("request_id", "ts", F.col("user_id").alias("token_user_id"), "token_digest"))
    return (ok.join(stored, "token_digest")
            .filter(~F.col("session_user_id").eqNullSafe(F.col("token_user_id")))
            .select("request_id", "ts", "token_user_id", "session_id", "session_user_id"))


def peak_concurrent_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Each account's largest number of simultaneously open sessions, and when it was first reached.

    A session counts as open on [created_at, expires_at) unless it was
    logged out (is_valid false), whose end time is not recorded; rows
    without created_at are skipped. A sweep line over +1/-1 events, summed
    per account with a range-partitioned running total, so a heavy account
    never lands in one task. Accounts missing from users are included (their
    sessions still exist). Columns: user_id, known_account, peak_sessions,
    first_peak_at.
    """
    from keyward.operators.ordering import running_total

    open_ = sessions.filter(F.col("created_at").isNotNull() & F.col("expires_at").isNotNull()
                            & ~F.coalesce(F.col("is_valid") == F.lit(False), F.lit(False)))
    # Ends sort before starts at the same instant, since intervals are half-open.
    events = (open_.select("user_id", F.col("created_at").alias("at"), F.lit(1).alias("delta"),
                           F.lit(1).alias("kind"), "id")
              .unionByName(open_.select("user_id", F.col("expires_at").alias("at"), F.lit(-1).alias("delta"),
                                        F.lit(0).alias("kind"), "id")))
    summed = running_total(events, ["user_id"], ["at", "kind", "id"], "delta", "open_now")
    peaks = summed.groupBy("user_id").agg(
        F.max("open_now").alias("peak_sessions"),
        F.min_by("at", F.struct(-F.col("open_now"), F.col("at"))).alias("first_peak_at"))
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("known_account"))
    return (peaks.join(known, "user_id", "left")
            .select("user_id", F.coalesce("known_account", F.lit(False)).alias("known_account"),
                    F.col("peak_sessions").cast("bigint"), "first_peak_at"))
