"""Reconciling the baseline catalog: permissions, the admin and user roles and the administrator account.

Idempotent: a second run over its own output changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions.timefmt import ntz
from keyward.sources.tables import Snapshot

# The baseline catalog: every resource gets every action; the user role gets the read ones.
BASELINE_RESOURCES = ("documents", "projects", "reports")
BASELINE_ACTIONS = ("read", "create", "update", "delete")
READ_ACTION = "read"
ADMIN_ROLE = "admin"
USER_ROLE = "user"
ADMIN_EMAIL = "admin@example.com"
ADMIN_FIRST_NAME = "System"
ADMIN_LAST_NAME = "Administrator"
# Stored for the administrator account created here: no password can match it until one is set.
NO_PASSWORD = "!"
AT_DEFAULT = dt.datetime(2025, 7, 1)


def _add_missing(existing: DataFrame, wanted: list[tuple], cols: list[str], base_row: dict) -> DataFrame:
    """Rows of ``wanted`` (tuples over ``cols``) missing from ``existing``, with new ids above all ids."""
    spark = existing.sparkSession
    top = existing.agg(F.max("id")).first()[0] or 0
    want = spark.createDataFrame([(i + 1, *w) for i, w in enumerate(wanted)], ["rank", *cols])
    missing = want.join(existing.select(*cols), cols, "left_anti")
    extra = [F.lit(v).alias(k) for k, v in base_row.items()]
    return missing.select((F.lit(top) + F.col("rank")).alias("id"), *cols, *extra)


def reconcile_baseline(snap: Snapshot, at=AT_DEFAULT) -> tuple[DataFrame, Snapshot]:
    """Ensure the baseline; returns (grants of the two roles afterwards, snapshot')."""
    pairs = [(r, a) for r in BASELINE_RESOURCES for a in BASELINE_ACTIONS]
    new_perms = _add_missing(snap.permissions, pairs, ["resource", "action"],
                             {"description": None}).select(
        "id", "resource", "action", F.col("description").cast("string"))
    permissions = snap.permissions.unionByName(new_perms)

    new_roles = _add_missing(snap.roles, [(ADMIN_ROLE,), (USER_ROLE,)], ["name"], {}).select(
        "id", "name", F.lit(None).cast("string").alias("description"), ntz(at).alias("created_at"))
    roles = snap.roles.unionByName(new_roles)

    role_ids = roles.filter(F.col("name").isin(ADMIN_ROLE, USER_ROLE)).groupBy("name").agg(F.min("id").alias("role_id"))
    perm_ids = (permissions.filter(F.col("resource").isin(*BASELINE_RESOURCES) & F.col("action").isin(*BASELINE_ACTIONS))
                .groupBy("resource", "action").agg(F.min("id").alias("permission_id")))
    grants = (perm_ids.withColumn("name", F.lit(ADMIN_ROLE))
              .unionByName(perm_ids.filter(F.col("action") == F.lit(READ_ACTION)).withColumn("name", F.lit(USER_ROLE)))
              .join(role_ids, "name"))
    reset = role_ids.select("role_id")
    role_permissions = (snap.role_permissions.join(reset, "role_id", "left_anti")
                        .unionByName(grants.select("role_id", "permission_id")))

    users_needed = snap.users.filter(F.col("email") == F.lit(ADMIN_EMAIL)).limit(1).count() == 0
    users = snap.users
    if users_needed:
        top = snap.users.agg(F.max("id")).first()[0] or 0
        admin_user = snap.users.sparkSession.createDataFrame(
            [(top + 1, ADMIN_FIRST_NAME, ADMIN_LAST_NAME, None, ADMIN_EMAIL, NO_PASSWORD, True, at, at)],
            snap.users.schema)
        users = users.unionByName(admin_user)
    admin_uid = users.filter(F.col("email") == F.lit(ADMIN_EMAIL)).agg(F.min("id")).first()[0]
    admin_rid = role_ids.filter(F.col("name") == F.lit(ADMIN_ROLE)).agg(F.min("role_id")).first()[0]
    wanted = snap.users.sparkSession.createDataFrame(
        [(admin_uid, admin_rid, at)], "user_id BIGINT, role_id BIGINT, assigned_at TIMESTAMP_NTZ")
    user_roles = snap.user_roles.unionByName(
        wanted.join(snap.user_roles.select("user_id", "role_id"), ["user_id", "role_id"], "left_anti")
        .select("user_id", "role_id", "assigned_at"))
    listing = grants.select(F.col("name").alias("role_name"), "resource", "action")
    return listing, snap.with_tables(permissions=permissions, roles=roles, role_permissions=role_permissions,
                                     users=users, user_roles=user_roles)
