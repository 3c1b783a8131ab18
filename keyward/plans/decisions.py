"""Jobs that replay the request and authentication logs against the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.operators import access, decisions, history
from keyward.operators.decisions import SIGNING_KEY_DEFAULT
from keyward.session import fresh_dir
from keyward.sources.tables import load_snapshot, read_table


def _replay(spark: SparkSession, base_dir: str, key: str) -> DataFrame:
    snap = load_snapshot(spark, base_dir)
    requests = read_table(spark, base_dir, "access_requests")
    earliest = requests.agg(F.min("ts")).first()[0]
    return decisions.authorize_requests(snap, requests, key, sessions_from=earliest)


def write_decisions(decided: DataFrame, out_dir: str) -> DataFrame:
    """Write a decision table partitioned by request date and read it back.

    The written table cuts the replay's lineage: reports built on it re-read
    Parquet instead of recomputing joins, and a lost executor only reruns the
    tasks of the step it was working on.
    """
    dated = decided.withColumn("day", F.to_date("ts"))
    dated.write.mode("overwrite").partitionBy("day").parquet(out_dir)
    return decided.sparkSession.read.schema(dated.schema).parquet(out_dir)


def authorize_request_log(spark: SparkSession, base_dir: str, key: str = SIGNING_KEY_DEFAULT,
                          out_dir: str | None = None) -> DataFrame:
    """Replay the whole request log: status 200, 401 or 403 and the first failing reason per request.

    The decision table is written under ``out_dir`` (a fresh folder under the
    shared checkpoint root by default) and returned from there.
    """
    written = write_decisions(_replay(spark, base_dir, key), out_dir or fresh_dir(spark, "decisions"))
    return written.select("request_id", "status", "reason", "user_id")


def historical_access_decisions(spark: SparkSession, base_dir: str, key: str = SIGNING_KEY_DEFAULT,
                                out_dir: str | None = None) -> DataFrame:
    """Decide every request on the grants in force at its own time, and tell where today's grants would mislead."""
    current = write_decisions(_replay(spark, base_dir, key), fresh_dir(spark, "decisions"))
    decided = history.historical_decisions(current, load_snapshot(spark, base_dir),
                                           read_table(spark, base_dir, "admin_commands"))
    written = write_decisions(decided, out_dir or fresh_dir(spark, "historical-decisions"))
    return written.select("request_id", "status", "reason", "user_id", "differs")


def audit_tokens(spark: SparkSession, base_dir: str, key: str = SIGNING_KEY_DEFAULT) -> DataFrame:
    """One token verdict per request carrying a bearer header."""
    return decisions.token_audit(read_table(spark, base_dir, "access_requests"), key)


def check_permissions(spark: SparkSession, base_dir: str, key: str = SIGNING_KEY_DEFAULT) -> DataFrame:
    """Whether each well-formed token's subject holds the requested permission."""
    return decisions.check_permissions(load_snapshot(spark, base_dir),
                                       read_table(spark, base_dir, "access_requests"), key)


def resolve_token_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each bearer token's live session and active account."""
    return decisions.resolve_token_sessions(load_snapshot(spark, base_dir),
                                            read_table(spark, base_dir, "access_requests"))


def classify_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every login attempt."""
    return decisions.classify_logins(read_table(spark, base_dir, "users"),
                                     read_table(spark, base_dir, "auth_events")).select("event_id", "reason", "user_id")


def classify_refreshes(spark: SparkSession, base_dir: str, key: str = SIGNING_KEY_DEFAULT) -> DataFrame:
    """Outcome of every refresh-token event."""
    return decisions.classify_refreshes(read_table(spark, base_dir, "users"),
                                        read_table(spark, base_dir, "auth_events"), key)


def gated_read(spark: SparkSession, base_dir: str, key: str = SIGNING_KEY_DEFAULT) -> DataFrame:
    """Protected records served to each allowed read request."""
    return decisions.gated_read(_replay(spark, base_dir, key), read_table(spark, base_dir, "protected_records"))


def access_decision_summary(spark: SparkSession, base_dir: str, key: str = SIGNING_KEY_DEFAULT) -> DataFrame:
    """Requests and distinct accounts per day, gate, target, status and reason."""
    return (_replay(spark, base_dir, key)
            .groupBy(F.to_date("ts").alias("day"), "gate", "resource", "action", "status", "reason")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("accounts"))
            .select("day", "gate", "resource", "action", "status", "reason",
                    F.col("requests").cast("bigint"), F.col("accounts").cast("bigint")))


def top_denied_accounts(spark: SparkSession, base_dir: str, k: int = 20, key: str = SIGNING_KEY_DEFAULT) -> DataFrame:
    """The k accounts with the most forbidden requests, ranked 1..k."""
    from pyspark.sql import Window

    per_user = (_replay(spark, base_dir, key).filter(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count_if(F.col("status") == 403).alias("denied"),
                     F.count_if(F.col("status") == 200).alias("allowed"),
                     F.count_distinct(F.when(F.col("status") == 403, F.struct("resource", "action")))
                     .alias("distinct_targets"))
                .filter(F.col("denied") > 0))
    top = per_user.orderBy(F.col("denied").desc(), "user_id").limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("denied").desc(), "user_id")))
    return ranked.select(F.col("rank").cast("int"), "user_id", F.col("denied").cast("bigint"),
                         F.col("allowed").cast("bigint"), F.col("distinct_targets").cast("bigint"))


def unused_permissions(spark: SparkSession, base_dir: str, key: str = SIGNING_KEY_DEFAULT) -> DataFrame:
    """Effective permissions of active accounts never exercised by an allowed request."""
    snap = load_snapshot(spark, base_dir)
    used = (decisions.authorize_requests(snap, read_table(spark, base_dir, "access_requests"), key)
            .filter((F.col("status") == 200) & (F.col("gate") == F.lit("permission")))
            .select("user_id", "resource", "action").distinct())
    active = snap.users.filter(F.col("is_active") == F.lit(True)).select(F.col("id").alias("user_id"))
    return (access.permission_sources(snap)
            .join(active, "user_id", "left_semi")
            .join(used, ["user_id", "resource", "action"], "left_anti")
            .select("user_id", "permission_id", "resource", "action", "source"))


def approx_daily_callers(spark: SparkSession, base_dir: str, key: str = SIGNING_KEY_DEFAULT,
                         rsd: float = 0.01) -> DataFrame:
    """Allowed requests per day and target, with a HyperLogLog estimate of distinct accounts.

    The estimate merges fixed-size sketches, so hot targets cost no more
    memory than rare ones.
    """
    return (_replay(spark, base_dir, key).filter(F.col("status") == 200)
            .groupBy(F.to_date("ts").alias("day"), "resource", "action")
            .agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("accounts_estimate")))


def daily_login_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login attempts per day and outcome, with distinct accounts and emails."""
    classified = decisions.classify_logins(read_table(spark, base_dir, "users"),
                                           read_table(spark, base_dir, "auth_events"))
    return (classified.groupBy(F.to_date("ts").alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct("user_id").alias("accounts"),
                 F.count_distinct("email").alias("emails"))
            .select("day", "reason", *[F.col(c).cast("bigint") for c in ("attempts", "accounts", "emails")]))


# DuckDB SQL stating what classify_logins returns.
CLASSIFY_LOGINS_SQL = """
WITH l AS (SELECT DISTINCT event_id, email, password_ok FROM auth_events WHERE kind = 'login')
SELECT l.event_id,
       CASE WHEN u.id IS NULL THEN 'invalid_credentials'
            WHEN u.is_active IS NOT TRUE THEN 'account_inactive'
            WHEN l.password_ok IS NOT TRUE THEN 'invalid_credentials' ELSE 'ok' END,
       u.id
FROM l LEFT JOIN users u ON u.email = l.email
"""

DAILY_LOGIN_OUTCOMES_SQL = """
WITH l AS (SELECT DISTINCT event_id, ts, email, password_ok FROM auth_events WHERE kind = 'login'),
c AS (SELECT l.*, u.id AS user_id,
             CASE WHEN u.id IS NULL THEN 'invalid_credentials'
                  WHEN u.is_active IS NOT TRUE THEN 'account_inactive'
                  WHEN l.password_ok IS NOT TRUE THEN 'invalid_credentials' ELSE 'ok' END AS reason
      FROM l LEFT JOIN users u ON u.email = l.email)
SELECT CAST(ts AS DATE), reason, count(DISTINCT event_id), count(DISTINCT user_id), count(DISTINCT email)
FROM c GROUP BY ALL
"""

RESOLVE_TOKEN_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT request_id, ts, sha256(split_part("authorization", ' ', 2)) AS h
           FROM access_requests WHERE starts_with("authorization", 'Bearer ')),
m AS (SELECT r.request_id, s.id, s.user_id FROM r JOIN sessions s
      ON s.token_hash = r.h AND s.is_valid = true AND s.expires_at > r.ts)
SELECT r.request_id, m.id, m.user_id,
       CASE WHEN EXISTS (SELECT 1 FROM users u WHERE u.id = m.user_id AND u.is_active = true) THEN m.user_id END
FROM r LEFT JOIN m USING (request_id)
"""


def unused_role_permissions(spark: SparkSession, base_dir: str, key: str = SIGNING_KEY_DEFAULT) -> DataFrame:
    """Role-level least-privilege review: permissions a role grants that none of its holders ever used.

    A role's permission is used when some account holding the role had a
    request allowed (200) through the permission gate for exactly that
    resource and action. Roles nobody holds list all their permissions, with
    holders 0. Used pairs are first reduced to distinct (account, resource,
    action), then spread to roles through memberships keyed by account, so
    the dominant default role never concentrates a shuffle.
    """
    from keyward.functions.joins import bounded_broadcast

    snap = load_snapshot(spark, base_dir)
    used = (_replay(spark, base_dir, key)
            .filter((F.col("status") == 200) & (F.col("gate") == F.lit("permission")))
            .select("user_id", "resource", "action").distinct())
    perms = bounded_broadcast(snap.permissions.select(F.col("id").alias("permission_id"), "resource", "action"))
    roles = bounded_broadcast(snap.roles.select(F.col("id").alias("role_id"), F.col("name").alias("role_name")))
    exercised = (used.join(snap.user_roles.select("user_id", "role_id"), "user_id")
                 .select("role_id", "resource", "action").distinct())
    holders = snap.user_roles.groupBy("role_id").agg(F.count(F.lit(1)).alias("holders"))
    links = snap.role_permissions.select("role_id", "permission_id").distinct().join(perms, "permission_id")
    return (links.join(exercised, ["role_id", "resource", "action"], "left_anti")
            .join(roles, "role_id").join(holders, "role_id", "left")
            .select("role_id", "role_name", "permission_id", "resource", "action",
                    F.coalesce("holders", F.lit(0)).cast("bigint").alias("holders")))
