"""Bulk lookups: each key of an input table matched exactly against a catalog table.

A miss gives NULL columns. Keys are de-duplicated first, so the join sees each
key once however often the input repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions.joins import bounded_broadcast


def lookup_users_by_email(users: DataFrame, emails: DataFrame) -> DataFrame:
    """Exact-email match (case, padding and Unicode as stored), inactive accounts included."""
    keys = emails.select("email").filter(F.col("email").isNotNull()).distinct()
    accounts = users.select("email", F.col("id").alias("user_id"), "first_name", "last_name", "is_active")
    return keys.join(accounts, "email", "left").select("email", "user_id", "first_name", "last_name", "is_active")


def lookup_users_by_id(users: DataFrame, ids: DataFrame) -> DataFrame:
    """The account with each user_id, inactive ones included."""
    keys = ids.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    accounts = users.select(F.col("id").alias("user_id"), "email", "first_name", "last_name", "is_active")
    return keys.join(accounts, "user_id", "left").select("user_id", "email", "first_name", "last_name", "is_active")


def lookup_roles_by_id(roles: DataFrame, ids: DataFrame) -> DataFrame:
    """The role with each role_id."""
    keys = ids.select("role_id").filter(F.col("role_id").isNotNull()).distinct()
    catalog = bounded_broadcast(roles.select(F.col("id").alias("role_id"), "name", "description"))
    return keys.join(catalog, "role_id", "left").select("role_id", "name", "description")


def lookup_permissions_by_id(permissions: DataFrame, ids: DataFrame) -> DataFrame:
    """The permission with each permission_id."""
    keys = ids.select("permission_id").filter(F.col("permission_id").isNotNull()).distinct()
    catalog = bounded_broadcast(permissions.select(F.col("id").alias("permission_id"), "resource", "action",
                                                   "description"))
    return keys.join(catalog, "permission_id", "left").select("permission_id", "resource", "action", "description")


def lookup_roles_by_name(roles: DataFrame, names: DataFrame) -> DataFrame:
    """Case-sensitive role-name match."""
    keys = names.select("role_name").filter(F.col("role_name").isNotNull()).distinct()
    catalog = bounded_broadcast(roles.select(F.col("name").alias("role_name"), F.col("id").alias("role_id"),
                                             "description"))
    return keys.join(catalog, "role_name", "left").select("role_name", "role_id", "description")


def lookup_permissions_by_pair(permissions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Exact (resource, action) match to a permission id."""
    keys = pairs.select("resource", "action").filter(
        F.col("resource").isNotNull() & F.col("action").isNotNull()).distinct()
    catalog = bounded_broadcast(permissions.select("resource", "action", F.col("id").alias("permission_id")))
    return keys.join(catalog, ["resource", "action"], "left").select("resource", "action", "permission_id")


def emails_taken(users: DataFrame, candidates: DataFrame) -> DataFrame:
    """Whether each candidate's email belongs to an account other than its own user_id.

    Input columns: seq, email, user_id (NULL excludes nobody). Deactivated
    accounts keep their email. Accounts are first reduced to one row per
    email (lowest id, highest id, count), so a heavily shared email never fans
    a candidate out. The owner reported is the lowest other id when it is not
    the candidate's own, else the highest.
    """
    owners = users.filter(F.col("email").isNotNull()).groupBy("email").agg(
        F.min("id").alias("lo"), F.max("id").alias("hi"), F.count(F.lit(1)).alias("n"))
    cand = candidates.filter(F.col("email").isNotNull()).select("seq", "email", "user_id")
    own_is_lo = F.col("lo").eqNullSafe(F.col("user_id"))
    owner = (F.when(F.col("lo").isNull(), F.lit(None))
             .when(~own_is_lo, F.col("lo"))
             .when(F.col("n") >= 2, F.col("hi")))
    return (cand.join(owners, "email", "left")
            .select("seq", "email", owner.isNotNull().alias("taken"), owner.cast("bigint").alias("owner_id")))
