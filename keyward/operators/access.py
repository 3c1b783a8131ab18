"""Effective permissions and everything derived from them.

An account's effective permissions are the union of the permissions linked to
its roles and its direct grants, restricted to roles and permissions that
exist. Roles do not inherit, so two joins reach every permission. Account
state is not consulted here; authentication checks it separately.

Scale: memberships are heavily skewed (nearly every account holds the default
role), so the role side is always expanded through broadcast joins against
the small role and role-link catalogs, never by shuffling on role_id. The only
shuffle is the final de-duplication on (user_id, permission_id), which
combines map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions.joins import bounded_broadcast
from keyward.functions.storage import stored
from keyward.sources.tables import Snapshot

ADMIN_ROLE_NAME = "admin"


def role_grants(snap: Snapshot) -> DataFrame:
    """(user_id, role_id, permission_id) for every membership of an existing role and its links."""
    roles = bounded_broadcast(snap.roles.select(F.col("id").alias("role_id")))
    links = bounded_broadcast(snap.role_permissions.select("role_id", "permission_id"))
    return (snap.user_roles.select("user_id", "role_id")
            .join(roles, "role_id", "left_semi")
            .join(links, "role_id"))


def effective_permission_ids(snap: Snapshot) -> DataFrame:
    """Distinct (user_id, permission_id) held through a role or directly, for existing permissions."""
    perms = bounded_broadcast(snap.permissions.select(F.col("id").alias("permission_id")))
    paths = (role_grants(snap).select("user_id", "permission_id")
             .unionByName(snap.user_permissions.select("user_id", "permission_id")))
    return paths.join(perms, "permission_id", "left_semi").distinct()


def effective_permissions(snap: Snapshot) -> DataFrame:
    """One row per (user_id, permission_id) an account holds, with resource and action as stored."""
    perms = bounded_broadcast(snap.permissions.select(F.col("id").alias("permission_id"), "resource", "action"))
    return effective_permission_ids(snap).join(perms, "permission_id").select(
        "user_id", "permission_id", "resource", "action")


def permission_paths(snap: Snapshot) -> DataFrame:
    """(user_id, permission_id, resource, action, source) for every path to an existing permission.

    source is 'role: <name>' for each role linking it, or 'direct'.
    """
    roles = bounded_broadcast(snap.roles.select(F.col("id").alias("role_id"), F.col("name").alias("role_name")))
    links = bounded_broadcast(snap.role_permissions.select("role_id", "permission_id"))
    perms = bounded_broadcast(snap.permissions.select(F.col("id").alias("permission_id"), "resource", "action"))
    via_roles = (snap.user_roles.select("user_id", "role_id")
                 .join(roles, "role_id").join(links, "role_id")
                 .select("user_id", "permission_id", F.concat(F.lit("role: "), "role_name").alias("source")))
    direct = snap.user_permissions.select("user_id", "permission_id", F.lit("direct").alias("source"))
    return via_roles.unionByName(direct).join(perms, "permission_id").select(
        "user_id", "permission_id", "resource", "action", "source")


def permission_provenance(snap: Snapshot) -> DataFrame:
    """Every path by which each account holds each permission, keyed by the account's email.

    Accounts with no role or only empty roles give no placeholder row.
    """
    users = snap.users.select(F.col("id").alias("user_id"), "email")
    return (permission_paths(snap).join(users, "user_id")
            .select("email", "resource", "action", "source").distinct())


def admin_role_ids(snap: Snapshot) -> DataFrame:
    """Ids of roles whose lower-cased name is exactly 'admin' ('Admin' counts, ' admin' does not)."""
    return snap.roles.filter(F.lower("name") == F.lit(ADMIN_ROLE_NAME)).select(F.col("id").alias("role_id"))


def admin_memberships(snap: Snapshot) -> DataFrame:
    """(user_id, admin_roles): accounts holding at least one admin role, with how many distinct ones."""
    return (snap.user_roles.join(bounded_broadcast(admin_role_ids(snap)), "role_id", "left_semi")
            .groupBy("user_id").agg(F.count_distinct("role_id").alias("admin_roles")))


def admin_accounts(snap: Snapshot) -> DataFrame:
    """Accounts that pass the admin gate; activity is not checked."""
    users = snap.users.select(F.col("id").alias("user_id"), "email", "is_active")
    return users.join(admin_memberships(snap), "user_id").select(
        "user_id", "email", "is_active", F.col("admin_roles").cast("bigint"))


def _narrowed(snap: Snapshot, ids: DataFrame) -> Snapshot:
    """The snapshot with only the memberships and direct grants of the accounts in ``ids`` (distinct user_id).

    Both are written before they are united. Spark takes a union of two joins on
    the same key to be partitioned by that key, and a later join fails when
    adaptive execution has given the two different numbers of partitions.
    """
    return snap.with_tables(**{
        name: stored(snap.tables()[name].join(ids, "user_id", "left_semi"), f"narrowed-{name}")
        for name in ("user_roles", "user_permissions")})


def access_profiles(snap: Snapshot, only: DataFrame | None = None) -> DataFrame:
    """One row per users row: what authentication and authorisation need to know about it.

    ``only`` (a DataFrame with a user_id column) narrows the accounts, and so
    the grant expansion, to those ids before any join.

    Columns: user_id, is_active, is_admin, granted (array of (resource, action)
    structs of its effective permissions). The per-account array is bounded by
    the size of the permission catalog. All three inputs are keyed by user_id,
    so they join on a single shared partitioning.
    """
    if only is not None:
        ids = only.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
        snap = _narrowed(snap, ids).with_tables(
            users=snap.users.join(ids.select(F.col("user_id").alias("id")), "id", "left_semi"))
    granted = (effective_permissions(snap)
               .groupBy("user_id")
               .agg(F.collect_set(F.struct("resource", "action")).alias("granted")))
    admins = admin_memberships(snap).select("user_id", F.lit(True).alias("is_admin"))
    users = snap.users.select(F.col("id").alias("user_id"), "is_active")
    return (users.join(admins, "user_id", "left").join(granted, "user_id", "left")
            .select("user_id", "is_active",
                    F.coalesce("is_admin", F.lit(False)).alias("is_admin"),
                    F.coalesce("granted", F.array().cast("array<struct<resource:string,action:string>>"))
                    .alias("granted")))


def users_with_permission(snap: Snapshot, resource: str = "documents", action: str = "create") -> DataFrame:
    """Accounts holding a permission through a role or directly, ordered by email."""
    target = bounded_broadcast(snap.permissions.filter(
        (F.col("resource") == F.lit(resource)) & (F.col("action") == F.lit(action)))
        .select(F.col("id").alias("permission_id")))
    holders = (effective_permission_ids(snap).join(target, "permission_id", "left_semi")
               .select("user_id").distinct())
    users = snap.users.select(F.col("id").alias("user_id"), "email", "first_name", "last_name")
    return users.join(holders, "user_id", "left_semi").orderBy(F.col("email").asc_nulls_last(), "user_id")


def redundant_direct_grants(snap: Snapshot) -> DataFrame:
    """Direct grants of existing permissions that the account also holds through a role."""
    roles = bounded_broadcast(snap.roles.select(F.col("id").alias("role_id"), F.col("name").alias("role_name")))
    links = bounded_broadcast(snap.role_permissions.select("role_id", "permission_id"))
    perms = bounded_broadcast(snap.permissions.select(F.col("id").alias("permission_id")))
    via = (snap.user_roles.select("user_id", "role_id").join(roles, "role_id").join(links, "role_id")
           .groupBy("user_id", "permission_id")
           .agg(F.sort_array(F.collect_set("role_name")).alias("via_roles")))
    direct = snap.user_permissions.join(perms, "permission_id", "left_semi")
    return direct.join(via, ["user_id", "permission_id"]).select(
        "user_id", "permission_id", "granted_at", "via_roles")


def permission_sources(snap: Snapshot) -> DataFrame:
    """(user_id, permission_id, resource, action, source) with source 'role', 'direct' or 'both'."""
    paths = permission_paths(snap).withColumn(
        "kind", F.when(F.col("source") == F.lit("direct"), F.lit("direct")).otherwise(F.lit("role")))
    return (paths.groupBy("user_id", "permission_id", "resource", "action")
            .agg(F.max((F.col("kind") == "role").cast("int")).alias("r"),
                 F.max((F.col("kind") == "direct").cast("int")).alias("d"))
            .select("user_id", "permission_id", "resource", "action",
                    F.when((F.col("r") == 1) & (F.col("d") == 1), F.lit("both"))
                    .when(F.col("r") == 1, F.lit("role")).otherwise(F.lit("direct")).alias("source")))


def effective_permissions_of(snap: Snapshot, accounts: DataFrame) -> DataFrame:
    """Effective permissions of the existing accounts whose ids are in ``accounts`` (user_id).

    Memberships and grants are narrowed to these accounts before any role is expanded.
    """
    wanted = (accounts.select("user_id").distinct()
              .join(snap.users.select(F.col("id").alias("user_id")), "user_id", "left_semi"))
    return effective_permissions(_narrowed(snap, wanted))


def role_deletion_impact(snap: Snapshot) -> DataFrame:
    """What deleting each role alone would take away, for all roles in one pass.

    An account loses a permission if that role is its only source, so the
    sources of each (account, permission) are reduced to the smallest and
    largest role and whether there is a direct grant. These combine before
    the shuffle, and so do the counts of a role that nearly every account holds.
    """
    perms = bounded_broadcast(snap.permissions.select(F.col("id").alias("permission_id")))
    sources = (role_grants(snap).select("user_id", "permission_id", "role_id")
               .unionByName(snap.user_permissions.select("user_id", "permission_id"), allowMissingColumns=True)
               .join(perms, "permission_id", "left_semi"))

    def only_role(frame: DataFrame, *key: str) -> DataFrame:
        low, high = F.min("role_id").alias("role_id"), F.max("role_id").alias("other")
        direct = F.max(F.col("role_id").isNull()).alias("direct")
        return frame.groupBy(*key).agg(low, high, direct).where("role_id = other AND NOT direct").drop("other", "direct")

    lost = (only_role(sources, "user_id", "permission_id").groupBy("role_id", "user_id").agg(F.count("*").alias("lost"))
            .groupBy("role_id").agg(F.count("*").alias("accounts_affected"), F.sum("lost").alias("permissions_lost")))
    admins = snap.user_roles.select("user_id", "role_id").join(bounded_broadcast(admin_role_ids(snap)), "role_id", "left_semi")
    admins_lost = (only_role(admins, "user_id").join(snap.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
                   .groupBy("role_id").agg(F.count("*").alias("admins_lost")))
    holders = (snap.user_roles.select("user_id", "role_id").distinct().groupBy("role_id").agg(F.count("*").alias("holders")))
    counts = ["holders", "accounts_affected", "permissions_lost", "admins_lost"]
    roles = snap.roles.select(F.col("id").alias("role_id"), F.col("name").alias("role_name"))
    return (roles.join(holders, "role_id", "left").join(lost, "role_id", "left").join(admins_lost, "role_id", "left")
            .select("role_id", "role_name", *(F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in counts)))
