"""Reports over the access-control snapshot: listings, counts and top-k.

Orderings follow the source database's conventions: ascending puts NULLs last,
descending puts them first, and ties are broken by id. Aggregations always
run before joins to the account table, so large tables are reduced to one row
per key before any wide join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions.joins import bounded_broadcast
from keyward.functions.timefmt import minutes_between, ntz
from keyward.operators.access import effective_permissions
from keyward.sources.tables import Snapshot

AS_OF_DEFAULT = dt.datetime(2025, 7, 1)


def _live(as_of) -> F.Column:
    return (F.col("is_valid") == F.lit(True)) & (F.col("expires_at") > ntz(as_of))


def user_profiles(snap: Snapshot) -> DataFrame:
    """Public profile of every account; never the password hash."""
    return snap.users.select("id", "first_name", "middle_name", "last_name", "email", "is_active", "created_at")


def valid_sessions(snap: Snapshot) -> DataFrame:
    """Sessions flagged valid, expired or not."""
    return snap.sessions.filter(F.col("is_valid") == F.lit(True)).select(
        "id", "user_id", "token_hash", "expires_at", "created_at", "is_valid")


def search_users_by_email(snap: Snapshot, term: str = "example") -> DataFrame:
    """Accounts whose email contains ``term``, ignoring case; ordered by email."""
    return (snap.users.filter(F.lower("email").contains(term.lower()))
            .select("id", "email", "first_name", "last_name", "is_active", "created_at")
            .orderBy(F.col("email").asc_nulls_last(), "id"))


def search_users_by_name(snap: Snapshot, term: str = "john") -> DataFrame:
    """Accounts whose first or last name contains ``term``, ignoring case; ordered by last, first name."""
    t = term.lower()
    return (snap.users.filter(F.lower("first_name").contains(t) | F.lower("last_name").contains(t))
            .select("id", "first_name", "last_name", "email", "is_active")
            .orderBy(F.col("last_name").asc_nulls_last(), F.col("first_name").asc_nulls_last(), "id"))


def inactive_users(snap: Snapshot) -> DataFrame:
    """Deactivated accounts, most recently updated first."""
    return (snap.users.filter(F.col("is_active") == F.lit(False))
            .select("id", "email", "first_name", "last_name", "created_at", "updated_at")
            .orderBy(F.col("updated_at").desc_nulls_first(), "id"))


def users_with_roles(snap: Snapshot) -> DataFrame:
    """Each account with each membership; accounts without one appear once with NULL role columns."""
    roles = bounded_broadcast(snap.roles.select(F.col("id").alias("role_id"), F.col("name").alias("role_name")))
    memberships = snap.user_roles.select("user_id", "role_id", "assigned_at").join(roles, "role_id", "left")
    users = snap.users.select(F.col("id").alias("user_id"), "email", "first_name", "last_name", "is_active")
    return (users.join(memberships, "user_id", "left")
            .select("user_id", "email", "first_name", "last_name", "is_active", "role_id", "role_name", "assigned_at")
            .orderBy(F.col("email").asc_nulls_last(), "user_id", "role_id"))


def role_permission_listing(snap: Snapshot) -> DataFrame:
    """Each role with every permission link; roles without links appear once with NULLs."""
    perms = snap.permissions.select(F.col("id").alias("permission_id"), "resource", "action",
                                    F.col("description").alias("permission_description"))
    links = snap.role_permissions.join(perms, "permission_id", "left")
    roles = snap.roles.select(F.col("id").alias("role_id"), F.col("name").alias("role_name"),
                              F.col("description").alias("role_description"))
    return (roles.join(links, "role_id", "left")
            .select("role_id", "role_name", "role_description", "permission_id", "resource", "action",
                    "permission_description")
            .orderBy(F.col("role_name").asc_nulls_last(), F.col("resource").asc_nulls_last(),
                     F.col("action").asc_nulls_last(), "role_id", "permission_id"))


def direct_grants(snap: Snapshot) -> DataFrame:
    """Direct grants whose account and permission both exist."""
    perms = bounded_broadcast(snap.permissions.select(F.col("id").alias("permission_id"), "resource", "action"))
    users = snap.users.select(F.col("id").alias("user_id"), "email")
    return (snap.user_permissions.join(perms, "permission_id").join(users, "user_id")
            .select("user_id", "email", "permission_id", "resource", "action", "granted_at")
            .orderBy(F.col("email").asc_nulls_last(), "resource", "action", "user_id"))


def roles_of_users(snap: Snapshot, user_ids: DataFrame) -> DataFrame:
    """Roles held by each listed account id; ids without roles give nothing."""
    roles = bounded_broadcast(snap.roles.select(F.col("id").alias("role_id"), F.col("name").alias("role_name"),
                                                F.col("description").alias("role_description")))
    ids = user_ids.select("user_id").distinct()
    return (snap.user_roles.select("user_id", "role_id").distinct()
            .join(ids, "user_id", "left_semi").join(roles, "role_id")
            .select("user_id", "role_id", "role_name", "role_description"))


def users_in_role(snap: Snapshot, role_name: str = "admin") -> DataFrame:
    """Accounts holding the role with exactly this name; ordered by email."""
    role = bounded_broadcast(snap.roles.filter(F.col("name") == F.lit(role_name)).select(F.col("id").alias("role_id")))
    holders = snap.user_roles.join(role, "role_id", "left_semi").select("user_id")
    users = snap.users.select(F.col("id").alias("user_id"), "email", "first_name", "last_name")
    return users.join(holders, "user_id", "left_semi").orderBy(F.col("email").asc_nulls_last(), "user_id")


def users_without_roles(snap: Snapshot) -> DataFrame:
    """Active accounts with no membership at all (a membership of a missing role still counts)."""
    return (snap.users.filter(F.col("is_active") == F.lit(True))
            .join(snap.user_roles.select(F.col("user_id").alias("id")), "id", "left_anti")
            .select(F.col("id").alias("user_id"), "email", "first_name", "last_name", "created_at")
            .orderBy(F.col("created_at").desc_nulls_first(), "user_id"))


def active_sessions(snap: Snapshot, as_of=AS_OF_DEFAULT) -> DataFrame:
    """Live sessions at ``as_of`` with their account and the minutes left; newest login first."""
    users = snap.users.select(F.col("id").alias("user_id"), "email", "first_name", "last_name")
    return (snap.sessions.filter(_live(as_of)).join(users, "user_id")
            .select(F.col("id").alias("session_id"), "email", "first_name", "last_name",
                    F.col("created_at").alias("login_time"), "expires_at",
                    minutes_between(ntz(as_of), F.col("expires_at")).alias("minutes_until_expiry"))
            .orderBy(F.col("login_time").desc_nulls_first(), "session_id"))


def recently_expired_sessions(snap: Snapshot, as_of=AS_OF_DEFAULT, hours: int = 24) -> DataFrame:
    """Sessions with as_of - hours <= expires_at < as_of, valid or not; latest expiry first."""
    start = ntz(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))
    users = snap.users.select(F.col("id").alias("user_id"), "email")
    return (snap.sessions.filter((F.col("expires_at") >= start) & (F.col("expires_at") < ntz(as_of)))
            .join(users, "user_id")
            .select(F.col("id").alias("session_id"), "email", "created_at", "expires_at")
            .orderBy(F.col("expires_at").desc_nulls_first(), "session_id"))


def active_user_role_lists(snap: Snapshot) -> DataFrame:
    """Active accounts with full name and their sorted, comma-separated role names (NULL if none)."""
    roles = bounded_broadcast(snap.roles.select(F.col("id").alias("role_id"), F.col("name").alias("role_name")))
    names = (snap.user_roles.select("user_id", "role_id").join(roles, "role_id")
             .groupBy("user_id")
             .agg(F.array_join(F.sort_array(F.collect_list("role_name")), ", ").alias("roles")))
    users = snap.users.filter(F.col("is_active") == F.lit(True)).select(
        F.col("id").alias("user_id"), "email", F.concat("first_name", F.lit(" "), "last_name").alias("full_name"))
    return users.join(names, "user_id", "left").orderBy(F.col("email").asc_nulls_last(), "user_id")


def permission_count_by_role(snap: Snapshot) -> DataFrame:
    """Links per role, zero for roles with none; most first."""
    counts = snap.role_permissions.groupBy("role_id").agg(F.count(F.lit(1)).alias("permissions_count"))
    return (snap.roles.select(F.col("id").alias("role_id"), F.col("name").alias("role_name"))
            .join(counts, "role_id", "left")
            .select("role_id", "role_name", F.coalesce("permissions_count", F.lit(0)).cast("bigint")
                    .alias("permissions_count"))
            .orderBy(F.col("permissions_count").desc(), "role_id"))


def actions_by_resource(snap: Snapshot) -> DataFrame:
    """Each distinct resource with its actions sorted and joined by ', '."""
    return (snap.permissions.groupBy("resource")
            .agg(F.array_join(F.sort_array(F.collect_list("action")), ", ").alias("actions"))
            .orderBy(F.col("resource").asc_nulls_last()))


def session_counts_by_user(snap: Snapshot, as_of=AS_OF_DEFAULT) -> DataFrame:
    """Each account's session total and live sessions at ``as_of`` (zero, not one, when it has none)."""
    counts = snap.sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_sessions"), F.count_if(_live(as_of)).alias("active_sessions"))
    return (snap.users.select(F.col("id").alias("user_id"), "email").join(counts, "user_id", "left")
            .select("user_id", "email",
                    F.coalesce("total_sessions", F.lit(0)).cast("bigint").alias("total_sessions"),
                    F.coalesce("active_sessions", F.lit(0)).cast("bigint").alias("active_sessions"))
            .orderBy(F.col("total_sessions").desc(), "user_id"))


def system_stats(snap: Snapshot, as_of=AS_OF_DEFAULT) -> DataFrame:
    """One row of headline counts, computed in a single aggregation over the four tables."""
    zero = F.lit(0)
    rows = (snap.users.select(F.lit(1).alias("u"), F.coalesce("is_active", F.lit(False)).cast("int").alias("a"),
                              zero.alias("r"), zero.alias("p"), zero.alias("s"))
            .unionByName(snap.roles.select(zero.alias("u"), zero.alias("a"), F.lit(1).alias("r"),
                                           zero.alias("p"), zero.alias("s")))
            .unionByName(snap.permissions.select(zero.alias("u"), zero.alias("a"), zero.alias("r"),
                                                 F.lit(1).alias("p"), zero.alias("s")))
            .unionByName(snap.sessions.filter(_live(as_of)).select(
                zero.alias("u"), zero.alias("a"), zero.alias("r"), zero.alias("p"), F.lit(1).alias("s"))))
    return rows.agg(
        F.coalesce(F.sum("u"), zero).cast("bigint").alias("total_users"),
        F.coalesce(F.sum("a"), zero).cast("bigint").alias("active_users"),
        F.coalesce(F.sum("r"), zero).cast("bigint").alias("total_roles"),
        F.coalesce(F.sum("p"), zero).cast("bigint").alias("total_permissions"),
        F.coalesce(F.sum("s"), zero).cast("bigint").alias("active_sessions"))


def user_count_by_role(snap: Snapshot) -> DataFrame:
    """Memberships per role, zero for roles nobody holds; most first.

    Counting is a map-side partial aggregation, so the dominant default role
    never sends more than one row per task to the shuffle.
    """
    counts = snap.user_roles.groupBy("role_id").agg(F.count(F.lit(1)).alias("user_count"))
    return (snap.roles.select(F.col("id").alias("role_id"), F.col("name").alias("role_name"))
            .join(counts, "role_id", "left")
            .select("role_id", "role_name", F.coalesce("user_count", F.lit(0)).cast("bigint").alias("user_count"))
            .orderBy(F.col("user_count").desc(), "role_id"))


def role_details(snap: Snapshot) -> DataFrame:
    """Each role with its existing permissions nested, sorted by id; [] when none."""
    perms = bounded_broadcast(snap.permissions.select(
        F.col("id").alias("permission_id"), "resource", "action", "description"))
    nested = (snap.role_permissions.select("role_id", "permission_id").distinct()
              .join(perms, "permission_id")
              .groupBy("role_id")
              .agg(F.sort_array(F.collect_list(F.struct(
                  F.col("permission_id").alias("id"), "resource", "action", "description"))).alias("permissions")))
    empty = F.array().cast("array<struct<id:bigint,resource:string,action:string,description:string>>")
    return (snap.roles.select(F.col("id").alias("role_id"), "name", "description", "created_at")
            .join(nested, "role_id", "left")
            .select("role_id", "name", "description", "created_at", F.coalesce("permissions", empty).alias("permissions")))


def login_history(snap: Snapshot, as_of=AS_OF_DEFAULT, n: int = 50) -> DataFrame:
    """The n most recent logins of existing accounts with status active, expired or invalidated.

    A top-k: each task keeps its own n best rows before they are merged.
    """
    users = snap.users.select(F.col("id").alias("user_id"), "email")
    status = (F.when(F.col("expires_at") < ntz(as_of), F.lit("expired"))
              .when(F.col("is_valid") == F.lit(False), F.lit("invalidated"))
              .otherwise(F.lit("active")))
    return (snap.sessions.join(users, "user_id")
            .select(F.col("id").alias("session_id"), "email", F.col("created_at").alias("login_time"),
                    "expires_at", "is_valid", status.alias("status"))
            .orderBy(F.col("login_time").desc_nulls_first(), F.col("session_id").desc())
            .limit(n))


def newest_users(snap: Snapshot, n: int = 10) -> DataFrame:
    """The n most recently created accounts, NULL creation times first, ties by id descending."""
    return (snap.users.select(F.col("id").alias("user_id"), "email", "first_name", "last_name", "created_at",
                              "is_active")
            .orderBy(F.col("created_at").desc_nulls_first(), F.col("user_id").desc())
            .limit(n))


def account_access_report(snap: Snapshot, as_of=AS_OF_DEFAULT) -> DataFrame:
    """One audit row per account: role, grant and effective-permission counts, admin standing,
    last login and live sessions.

    All per-account counters come from one union of narrow rows and a single
    aggregation on user_id, so each input is shuffled once.
    """
    from keyward.operators.access import admin_role_ids

    roles = bounded_broadcast(snap.roles.select(F.col("id").alias("role_id")))
    perms = bounded_broadcast(snap.permissions.select(F.col("id").alias("permission_id")))
    admins = bounded_broadcast(admin_role_ids(snap).withColumn("admin", F.lit(1)))
    zero = F.lit(0)
    none_ts = F.lit(None).cast("timestamp_ntz")

    def row(user_id, r=zero, d=zero, e=zero, a=zero, login=none_ts, live=zero):
        return [user_id.alias("user_id"), r.alias("r"), d.alias("d"), e.alias("e"), a.alias("a"),
                login.alias("login"), live.alias("live")]

    memberships = snap.user_roles.join(roles, "role_id").join(admins, "role_id", "left")
    counters = (
        memberships.select(*row(F.col("user_id"), r=F.lit(1), a=F.coalesce("admin", zero)))
        .unionByName(snap.user_permissions.join(perms, "permission_id", "left_semi")
                     .select(*row(F.col("user_id"), d=F.lit(1))))
        .unionByName(effective_permissions(snap).select(*row(F.col("user_id"), e=F.lit(1))))
        .unionByName(snap.sessions.select(*row(
            F.col("user_id"),
            login=F.when(F.col("created_at") <= ntz(as_of), F.col("created_at")),
            live=_live(as_of).cast("int"))))
    )
    per_user = counters.groupBy("user_id").agg(
        F.sum("r").alias("roles"), F.sum("d").alias("direct_grants"), F.sum("e").alias("effective"),
        F.max("a").alias("is_admin"), F.max("login").alias("last_login"), F.sum("live").alias("live_sessions"))
    return (snap.users.select(F.col("id").alias("user_id"), "email", "is_active")
            .join(per_user, "user_id", "left")
            .select("user_id", "email", "is_active",
                    *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("roles", "direct_grants", "effective")],
                    (F.coalesce("is_admin", zero) == 1).alias("is_admin"), "last_login",
                    F.coalesce("live_sessions", zero).cast("bigint").alias("live_sessions")))
