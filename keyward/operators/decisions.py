"""Authentication and authorisation decisions over whole request and event logs.

A request log is replayed against the current grant and session tables: each
request's bearer token is audited, its session looked up by digest, its
account checked, and the route's gate applied. The first failing check gives
the outcome, as the online service would have answered.

Plan shape for a request log (N requests, U accounts, S sessions):
  1. per-row header parsing and token audit (narrow, code-generated);
  2. one shuffle on request_id to keep each repeated delivery once, carrying
     only derived columns, never the raw header;
  3. one shuffle on the token digest against live sessions reduced to one
     row per digest, and one on the subject against per-account access
     profiles (U rows). Rows whose token already failed carry keys that
     cannot match but hash evenly, so the log is audited once and no NULL
     key piles up in one partition.
Sessions and profiles are written to the shared folder before they are joined.
Adaptive execution splits a hot account or token (a service account may send a
third of the log) only where both inputs of a join come straight from a shuffle,
and it broadcasts a side only when its written size is known to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.functions.dedup import first_delivery
from keyward.functions.joins import spread
from keyward.functions.storage import stored
from keyward.functions.timefmt import ntz
from keyward.functions.tokens import bearer_token, header_failure, token_digest, with_token_audit
from keyward.operators.access import access_profiles
from keyward.sources.tables import Snapshot

SIGNING_KEY_DEFAULT = "throwaway-signing-key-0001"


def live_session_digests(sessions: DataFrame) -> DataFrame:
    """One row per token digest of a valid session: token_hash, session_id, session_user_id, live_until.

    When several valid rows share a digest the one expiring last is kept: a
    session is live at t exactly when that one is.
    """
    best = F.max_by(F.struct("id", "user_id"), F.struct("expires_at", -F.col("id")))
    return (sessions.filter(F.col("is_valid") == F.lit(True))
            .groupBy("token_hash")
            .agg(best.alias("s"), F.max("expires_at").alias("live_until"))
            .select("token_hash", F.col("s.id").alias("session_id"),
                    F.col("s.user_id").alias("session_user_id"), "live_until"))


def audited_requests(requests: DataFrame, key: str) -> DataFrame:
    """Distinct requests with their header outcome and token audit; raw headers are dropped.

    Columns: request_id, ts, client_ip, gate, resource, action, header_failure,
    verdict, sub, token_type, user_id, issued_at, expires_at, token_digest.
    """
    header = F.col("authorization")
    parsed = spread(requests).select(
        "request_id", "ts", "logged_at", "client_ip", "gate", "resource", "action",
        header_failure(header).alias("header_failure"), bearer_token(header).alias("token"))
    audited = with_token_audit(parsed, "token", "ts", key).withColumn(
        "token_digest", token_digest(F.col("token"))).drop("token")
    return first_delivery(audited, "request_id", "logged_at").drop("logged_at")


def _gate_passes(gate: Column) -> Column:
    wanted = F.struct(F.col("resource").alias("resource"), F.col("action").alias("action"))
    return (F.when(gate == F.lit("permission"), F.array_contains("granted", wanted))
            .when(gate == F.lit("admin"), F.col("is_admin"))
            .otherwise(F.lit(False)))


DECIDED_FIELDS = ("request_id", "ts", "client_ip", "gate", "resource", "action")


def checked_requests(requests: DataFrame, key: str = SIGNING_KEY_DEFAULT) -> DataFrame:
    """Distinct requests with the outcome of their token check and the keys to look up session and account.

    Rows whose token already failed get lookup keys that cannot match yet still
    hash evenly, so they pass through later joins without piling up in one
    partition the way NULL keys would. No raw header or token is left.
    """
    audited = audited_requests(requests, key)
    token_ok = F.coalesce(F.col("header_failure").isNull() & (F.col("verdict") == F.lit("ok")), F.lit(False))
    return audited.select(
        *DECIDED_FIELDS, "header_failure", "user_id", token_ok.alias("token_ok"),
        F.when(token_ok, F.col("token_digest")).otherwise(
            F.concat(F.lit("#"), F.col("request_id").cast("string"))).alias("digest_key"),
        F.when(token_ok, F.col("user_id")).otherwise(F.col("request_id")).alias("account_key"))


def authorize_requests(snap: Snapshot, requests: DataFrame, key: str = SIGNING_KEY_DEFAULT,
                       sessions_from=None, narrow: bool = False) -> DataFrame:
    """Decide every distinct request: status 200/401/403 with the first failing reason.

    Output columns: request_id, ts, client_ip, gate, resource, action, status,
    reason, user_id (the token's subject once the token passed, else NULL).
    """
    return authorize_checked(snap, checked_requests(requests, key), sessions_from, narrow)


def authorize_checked(snap: Snapshot, checked: DataFrame, sessions_from=None, narrow: bool = False) -> DataFrame:
    """Decide requests whose tokens are checked; see ``authorize_requests``.

    ``sessions_from`` (the earliest request time, if known) drops sessions
    that expired before it; the filter reaches the Parquet scan, and prunes
    whole partitions of an expiry-partitioned sessions table. ``narrow``
    builds access profiles only for the subjects of these requests, which
    pays off for small batches such as stream micro-batches.
    """
    sessions = snap.sessions
    if sessions_from is not None:
        sessions = sessions.filter(F.col("expires_at") > ntz(sessions_from))
    live = stored(live_session_digests(sessions).select(F.col("token_hash").alias("digest_key"), "live_until"), "live")
    # A failed row may meet the profile whose id equals its request id; that
    # profile is never read, since the token failure decides the outcome first,
    # and ids are unique, so no row is multiplied.
    profiles = access_profiles(snap, checked.filter(F.col("token_ok")) if narrow else None).select(
        F.col("user_id").alias("account_key"), "is_active", "is_admin", "granted", F.lit(True).alias("known"))
    profiles = stored(profiles, "profiles")
    joined = checked.join(live, "digest_key", "left").join(profiles, "account_key", "left")
    reason = (F.when(F.col("header_failure").isNotNull(), F.col("header_failure"))
              .when(~F.col("token_ok"), F.lit("invalid_token"))
              .when(~F.coalesce(F.col("live_until") > F.col("ts"), F.lit(False)), F.lit("session_invalid"))
              .when(F.col("known").isNull(), F.lit("user_not_found"))
              .when(~F.coalesce(F.col("is_active"), F.lit(False)), F.lit("user_inactive"))
              .when(~F.coalesce(_gate_passes(F.col("gate")), F.lit(False)), F.lit("forbidden"))
              .otherwise(F.lit("ok")))
    return joined.withColumn("reason", reason).select(
        *DECIDED_FIELDS,
        F.when(F.col("reason") == "ok", F.lit(200))
        .when(F.col("reason") == "forbidden", F.lit(403)).otherwise(F.lit(401)).alias("status"),
        "reason", F.when(F.col("token_ok"), F.col("user_id")).alias("user_id"))


def token_audit(requests: DataFrame, key: str = SIGNING_KEY_DEFAULT) -> DataFrame:
    """One verdict per distinct request carrying a 'Bearer ' header; the token itself is never output."""
    audited = audited_requests(requests.filter(F.col("authorization").startswith("Bearer ")), key)
    return audited.select("request_id", "verdict", "sub", "token_type", "user_id", "issued_at", "expires_at")


def check_permissions(snap: Snapshot, requests: DataFrame, key: str = SIGNING_KEY_DEFAULT) -> DataFrame:
    """For requests with a valid token: does the subject hold (resource, action)? Sessions and state are ignored."""
    from keyward.operators.access import effective_permissions

    audited = audited_requests(requests.filter(F.col("authorization").startswith("Bearer ")), key)
    held = stored(effective_permissions(snap).select("user_id", "resource", "action").distinct()
                  .withColumn("allowed", F.lit(True)), "held")
    return (audited.filter(F.col("verdict") == F.lit("ok"))
            .select("request_id", "user_id", "resource", "action")
            .join(held, ["user_id", "resource", "action"], "left")
            .select("request_id", "user_id", "resource", "action",
                    F.coalesce("allowed", F.lit(False)).alias("allowed")))


def resolve_token_sessions(snap: Snapshot, requests: DataFrame) -> DataFrame:
    """Each bearer token's live session and that session's active account, without a signature check."""
    reqs = (requests.filter(F.col("authorization").startswith("Bearer "))
            .select("request_id", "ts", token_digest(bearer_token(F.col("authorization"))).alias("token_hash"))
            .distinct())
    live = stored(live_session_digests(snap.sessions), "live")
    active = snap.users.filter(F.col("is_active") == F.lit(True)).select(
        F.col("id").alias("session_user_id"), F.lit(True).alias("active"))
    joined = reqs.join(live, "token_hash", "left")
    is_live = F.coalesce(F.col("live_until") > F.col("ts"), F.lit(False))
    resolved = joined.select(
        "request_id",
        F.when(is_live, F.col("session_id")).alias("session_id"),
        F.when(is_live, F.col("session_user_id")).alias("session_user_id"))
    return (resolved.join(active, "session_user_id", "left")
            .select("request_id", "session_id", "session_user_id",
                    F.when(F.col("active"), F.col("session_user_id")).alias("account_id")))


def classify_logins(users: DataFrame, events: DataFrame) -> DataFrame:
    """Classify distinct login attempts: invalid_credentials, account_inactive or ok.

    The account is matched by exact email; an inactive account is reported
    before the password outcome is looked at. Output: event_id, ts, email,
    reason, user_id.
    """
    logins = (events.filter(F.col("kind") == F.lit("login"))
              .select("event_id", "ts", "email", "password_ok", "token").distinct())
    accounts = users.select(F.col("email"), F.col("id").alias("user_id"), "is_active")
    # Rows without an email cannot match; keep them out of the join so NULL keys do not gather.
    with_email = logins.filter(F.col("email").isNotNull()).join(accounts, "email", "left")
    without = (logins.filter(F.col("email").isNull())
               .withColumn("user_id", F.lit(None).cast("bigint"))
               .withColumn("is_active", F.lit(None).cast("boolean")))
    both = with_email.unionByName(without)
    reason = (F.when(F.col("user_id").isNull(), F.lit("invalid_credentials"))
              .when(~F.coalesce(F.col("is_active"), F.lit(False)), F.lit("account_inactive"))
              .when(~F.coalesce(F.col("password_ok"), F.lit(False)), F.lit("invalid_credentials"))
              .otherwise(F.lit("ok")))
    return both.select("event_id", "ts", "email", "token", reason.alias("reason"), "user_id")


def classify_refreshes(users: DataFrame, events: DataFrame, key: str = SIGNING_KEY_DEFAULT) -> DataFrame:
    """Decide refresh events: a signed, unexpired refresh token of an existing active account."""
    refreshes = first_delivery(with_token_audit(
        spread(events.filter(F.col("kind") == F.lit("refresh")).select("event_id", "ts", "logged_at", "token")),
        "token", "ts", key, "refresh"), "event_id", "logged_at").select("event_id", "verdict", "user_id")
    ok = refreshes.filter(F.col("verdict") == "ok")
    bad = refreshes.filter(F.col("verdict") != "ok").select(
        "event_id", F.lit(401).alias("status"), F.lit("invalid_token").alias("reason"),
        F.lit(None).cast("bigint").alias("user_id"))
    accounts = users.select(F.col("id").alias("user_id"), "is_active", F.lit(True).alias("known"))
    reason = (F.when(F.col("known").isNull(), F.lit("user_not_found"))
              .when(~F.coalesce(F.col("is_active"), F.lit(False)), F.lit("user_inactive"))
              .otherwise(F.lit("ok")))
    decided = ok.join(accounts, "user_id", "left").withColumn("reason", reason).select(
        "event_id", F.when(F.col("reason") == "ok", F.lit(200)).otherwise(F.lit(401)).alias("status"),
        "reason", "user_id")
    return decided.unionByName(bad)


def gated_read(decisions: DataFrame, records: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Every protected record of the requested kind for each allowed read request.

    The join key has only three values, so a plain shuffle join would put all
    requests of one kind in one task. The protected datasets are broadcast
    when their size allows; beyond that the join is salted over
    ``salt_buckets`` partitions per kind.
    """
    from keyward.functions.joins import RECORDS_BROADCAST_MAX_ROWS, fits_broadcast, salted_join
    from keyward.functions.timefmt import iso8601

    allowed = decisions.filter(
        (F.col("status") == 200) & (F.col("gate") == F.lit("permission")) & (F.col("action") == F.lit("read"))
        & F.col("resource").isin("documents", "projects", "reports")
    ).select("request_id", F.col("resource").alias("kind"))
    if fits_broadcast(records, RECORDS_BROADCAST_MAX_ROWS):
        joined = allowed.join(F.broadcast(records), "kind")
    else:
        joined = salted_join(allowed, records, "kind", salt_buckets)
    return joined.select(
        "request_id", F.col("id").alias("record_id"), "kind", "title", "body", "owner",
        F.when(F.col("kind") == F.lit("projects"), F.col("status")).alias("status"),
        iso8601(F.col("created_at")).alias("created_at"))
