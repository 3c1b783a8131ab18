"""Jobs about who holds which permission and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyward.operators import access
from keyward.sources.tables import load_snapshot, read_table

# DuckDB SQL over the same tables (views named after them) stating what
# effective_permissions returns; tests compare the Spark job with it.
EFFECTIVE_PERMISSIONS_SQL = """
SELECT DISTINCT g.user_id, p.id AS permission_id, p.resource, p.action
FROM (
    SELECT ur.user_id, rp.permission_id
    FROM user_roles ur
    JOIN roles r ON r.id = ur.role_id
    JOIN role_permissions rp ON rp.role_id = ur.role_id
    UNION ALL
    SELECT user_id, permission_id FROM user_permissions
) g
JOIN permissions p ON p.id = g.permission_id
"""

PERMISSION_PROVENANCE_SQL = """
SELECT DISTINCT u.email, p.resource, p.action, 'role: ' || r.name AS source
FROM users u JOIN user_roles ur ON ur.user_id = u.id
JOIN roles r ON r.id = ur.role_id
JOIN role_permissions rp ON rp.role_id = r.id
JOIN permissions p ON p.id = rp.permission_id
UNION
SELECT DISTINCT u.email, p.resource, p.action, 'direct' AS source
FROM users u JOIN user_permissions up ON up.user_id = u.id
JOIN permissions p ON p.id = up.permission_id
"""

ADMIN_ACCOUNTS_SQL = """
SELECT u.id AS user_id, u.email, u.is_active, COUNT(DISTINCT r.id) AS admin_roles
FROM users u JOIN user_roles ur ON ur.user_id = u.id
JOIN roles r ON r.id = ur.role_id
WHERE lower(r.name) = 'admin'
GROUP BY u.id, u.email, u.is_active
"""

USERS_WITH_PERMISSION_SQL = """
SELECT u.id AS user_id, u.email, u.first_name, u.last_name
FROM users u
WHERE u.id IN (
    SELECT ur.user_id FROM user_roles ur
    JOIN roles r ON r.id = ur.role_id
    JOIN role_permissions rp ON rp.role_id = r.id
    JOIN permissions p ON p.id = rp.permission_id
    WHERE p.resource = 'documents' AND p.action = 'create'
    UNION
    SELECT up.user_id FROM user_permissions up
    JOIN permissions p ON p.id = up.permission_id
    WHERE p.resource = 'documents' AND p.action = 'create'
)
"""

REDUNDANT_DIRECT_GRANTS_SQL = """
SELECT up.user_id, up.permission_id, up.granted_at,
       list_sort(list_distinct(list(r.name))) AS via_roles
FROM user_permissions up
JOIN permissions p ON p.id = up.permission_id
JOIN user_roles ur ON ur.user_id = up.user_id
JOIN roles r ON r.id = ur.role_id
JOIN role_permissions rp ON rp.role_id = r.id AND rp.permission_id = up.permission_id
GROUP BY up.user_id, up.permission_id, up.granted_at
"""

EFFECTIVE_PERMISSIONS_OF_ACCOUNTS_SQL = f"""
SELECT * FROM ({EFFECTIVE_PERMISSIONS_SQL}) e
WHERE user_id IN (SELECT user_id FROM admin_commands) AND user_id IN (SELECT id FROM users)
"""

# Deletes each role in turn and compares what is left with what there was.
ROLE_DELETION_IMPACT_SQL = f"""
WITH held AS ({EFFECTIVE_PERMISSIONS_SQL}), admins AS ({ADMIN_ACCOUNTS_SQL}),
kept AS (
    SELECT DISTINCT gone.id AS role_id, ur.user_id, rp.permission_id
    FROM roles gone, user_roles ur JOIN roles r ON r.id = ur.role_id JOIN role_permissions rp ON rp.role_id = r.id
    WHERE r.id <> gone.id
    UNION SELECT gone.id, user_id, permission_id FROM roles gone, user_permissions),
lost AS (
    SELECT gone.id AS role_id, held.user_id, held.permission_id FROM roles gone, held
    EXCEPT SELECT role_id, user_id, permission_id FROM kept),
admins_lost AS (
    SELECT gone.id AS role_id, admins.user_id FROM roles gone, admins
    EXCEPT SELECT gone.id, ur.user_id FROM roles gone, user_roles ur JOIN roles r ON r.id = ur.role_id
    WHERE r.id <> gone.id AND lower(r.name) = 'admin')
SELECT id AS role_id, name AS role_name,
       (SELECT count(DISTINCT user_id) FROM user_roles ur WHERE ur.role_id = roles.id) AS holders,
       (SELECT count(DISTINCT user_id) FROM lost WHERE lost.role_id = roles.id) AS accounts_affected,
       (SELECT count(*) FROM lost WHERE lost.role_id = roles.id) AS permissions_lost,
       (SELECT count(*) FROM admins_lost a WHERE a.role_id = roles.id) AS admins_lost
FROM roles
"""


def effective_permissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account's effective permissions: role grants union direct grants."""
    return access.effective_permissions(load_snapshot(spark, base_dir))


def permission_provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every path (named role or direct grant) by which each account holds each permission."""
    return access.permission_provenance(load_snapshot(spark, base_dir))


def admin_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts holding a role whose name, ignoring case, is 'admin'."""
    return access.admin_accounts(load_snapshot(spark, base_dir))


def users_with_permission(spark: SparkSession, base_dir: str, resource: str = "documents",
                          action: str = "create") -> DataFrame:
    """Accounts holding (resource, action) through a role or directly."""
    return access.users_with_permission(load_snapshot(spark, base_dir), resource, action)


def redundant_direct_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct grants also held through a role, with the roles that grant them."""
    return access.redundant_direct_grants(load_snapshot(spark, base_dir))


def effective_permissions_of_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effective permissions of the accounts that administrative commands name by id."""
    named = read_table(spark, base_dir, "admin_commands").select("user_id")
    return access.effective_permissions_of(load_snapshot(spark, base_dir), named)


def role_deletion_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many accounts would lose permissions or admin standing if a role were deleted, for each role."""
    return access.role_deletion_impact(load_snapshot(spark, base_dir))
