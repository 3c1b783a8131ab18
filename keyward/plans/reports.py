"""Report jobs over the access-control tables, with DuckDB SQL stating their results.

The ``*_SQL`` constants state, in DuckDB SQL over views named after the
tables, what each job returns with its default parameters; tests compare the
Spark jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.operators import audits, lookups, reports
from keyward.operators.reports import AS_OF_DEFAULT
from keyward.sources.tables import load_snapshot, read_table

AS_OF_SQL = "TIMESTAMP '2025-07-01 00:00:00'"

USER_PROFILES_SQL = "SELECT id, first_name, middle_name, last_name, email, is_active, created_at FROM users"
VALID_SESSIONS_SQL = "SELECT id, user_id, token_hash, expires_at, created_at, is_valid FROM sessions WHERE is_valid"
SEARCH_USERS_BY_EMAIL_SQL = """SELECT id, email, first_name, last_name, is_active, created_at FROM users
WHERE contains(lower(email), 'example')"""
SEARCH_USERS_BY_NAME_SQL = """SELECT id, first_name, last_name, email, is_active FROM users
WHERE contains(lower(first_name), 'john') OR contains(lower(last_name), 'john')"""
INACTIVE_USERS_SQL = "SELECT id, email, first_name, last_name, created_at, updated_at FROM users WHERE is_active = false"
USERS_WITH_ROLES_SQL = """SELECT u.id, u.email, u.first_name, u.last_name, u.is_active, ur.role_id, r.name, ur.assigned_at
FROM users u LEFT JOIN user_roles ur ON ur.user_id = u.id LEFT JOIN roles r ON r.id = ur.role_id"""
ROLE_PERMISSION_LISTING_SQL = """SELECT r.id, r.name, r.description, rp.permission_id, p.resource, p.action, p.description
FROM roles r LEFT JOIN role_permissions rp ON rp.role_id = r.id LEFT JOIN permissions p ON p.id = rp.permission_id"""
DIRECT_GRANTS_SQL = """SELECT up.user_id, u.email, up.permission_id, p.resource, p.action, up.granted_at
FROM user_permissions up JOIN users u ON u.id = up.user_id JOIN permissions p ON p.id = up.permission_id"""
ROLES_OF_USERS_SQL = """SELECT DISTINCT ur.user_id, r.id, r.name, r.description
FROM user_roles ur JOIN roles r ON r.id = ur.role_id
WHERE ur.user_id IN (SELECT user_id FROM sessions)"""
USERS_IN_ROLE_SQL = """SELECT u.id, u.email, u.first_name, u.last_name FROM users u
WHERE u.id IN (SELECT ur.user_id FROM user_roles ur JOIN roles r ON r.id = ur.role_id WHERE r.name = 'admin')"""
USERS_WITHOUT_ROLES_SQL = """SELECT id, email, first_name, last_name, created_at FROM users
WHERE is_active AND id NOT IN (SELECT user_id FROM user_roles WHERE user_id IS NOT NULL)"""
ACTIVE_SESSIONS_SQL = f"""SELECT s.id, u.email, u.first_name, u.last_name, s.created_at, s.expires_at,
       date_diff('microsecond', {AS_OF_SQL}, s.expires_at) / 60000000.0
FROM sessions s JOIN users u ON u.id = s.user_id
WHERE s.is_valid AND s.expires_at > {AS_OF_SQL}"""
RECENTLY_EXPIRED_SESSIONS_SQL = f"""SELECT s.id, u.email, s.created_at, s.expires_at
FROM sessions s JOIN users u ON u.id = s.user_id
WHERE s.expires_at >= {AS_OF_SQL} - INTERVAL 24 HOUR AND s.expires_at < {AS_OF_SQL}"""
ACTIVE_USER_ROLE_LISTS_SQL = """SELECT u.id, u.email, u.first_name || ' ' || u.last_name,
       (SELECT string_agg(r.name, ', ' ORDER BY r.name) FROM user_roles ur JOIN roles r ON r.id = ur.role_id
        WHERE ur.user_id = u.id)
FROM users u WHERE u.is_active"""
PERMISSION_COUNT_BY_ROLE_SQL = """SELECT r.id, r.name, (SELECT count(*) FROM role_permissions rp WHERE rp.role_id = r.id)
FROM roles r"""
ACTIONS_BY_RESOURCE_SQL = """SELECT resource, string_agg(action, ', ' ORDER BY action)
FROM permissions GROUP BY resource"""
SESSION_COUNTS_BY_USER_SQL = f"""SELECT u.id, u.email,
       (SELECT count(*) FROM sessions s WHERE s.user_id = u.id),
       (SELECT count(*) FROM sessions s WHERE s.user_id = u.id AND s.is_valid AND s.expires_at > {AS_OF_SQL})
FROM users u"""
SYSTEM_STATS_SQL = f"""SELECT (SELECT count(*) FROM users), (SELECT count(*) FROM users WHERE is_active),
       (SELECT count(*) FROM roles), (SELECT count(*) FROM permissions),
       (SELECT count(*) FROM sessions WHERE is_valid AND expires_at > {AS_OF_SQL})"""
USER_COUNT_BY_ROLE_SQL = """SELECT r.id, r.name, (SELECT count(*) FROM user_roles ur WHERE ur.role_id = r.id) FROM roles r"""
ROLE_DETAILS_SQL = """SELECT r.id, r.name, r.description, r.created_at,
       coalesce((SELECT list({'id': p.id, 'resource': p.resource, 'action': p.action, 'description': p.description}
                             ORDER BY p.id)
                 FROM permissions p WHERE p.id IN (SELECT permission_id FROM role_permissions rp WHERE rp.role_id = r.id)),
                [])
FROM roles r"""
LOGIN_HISTORY_SQL = f"""SELECT s.id, u.email, s.created_at, s.expires_at, s.is_valid,
       CASE WHEN s.expires_at < {AS_OF_SQL} THEN 'expired' WHEN s.is_valid = false THEN 'invalidated' ELSE 'active' END
FROM sessions s JOIN users u ON u.id = s.user_id
ORDER BY s.created_at DESC NULLS FIRST, s.id DESC LIMIT 50"""
NEWEST_USERS_SQL = """SELECT id, email, first_name, last_name, created_at, is_active FROM users
ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 10"""
LOOKUP_USERS_BY_EMAIL_SQL = """SELECT k.email, u.id, u.first_name, u.last_name, u.is_active
FROM (SELECT DISTINCT email FROM auth_events WHERE kind = 'login' AND email IS NOT NULL) k
LEFT JOIN users u ON u.email = k.email"""
LOOKUP_USERS_BY_ID_SQL = """SELECT k.user_id, u.email, u.first_name, u.last_name, u.is_active
FROM (SELECT DISTINCT user_id FROM account_commands WHERE user_id IS NOT NULL) k LEFT JOIN users u ON u.id = k.user_id"""
LOOKUP_ROLES_BY_ID_SQL = """SELECT k.role_id, r.name, r.description
FROM (SELECT DISTINCT role_id FROM admin_commands WHERE role_id IS NOT NULL) k LEFT JOIN roles r ON r.id = k.role_id"""
LOOKUP_PERMISSIONS_BY_ID_SQL = """SELECT k.id, p.resource, p.action, p.description
FROM (SELECT permission_id AS id FROM admin_commands WHERE permission_id IS NOT NULL
      UNION SELECT x FROM (SELECT unnest(permission_ids) AS x FROM admin_commands) WHERE x IS NOT NULL) k
LEFT JOIN permissions p ON p.id = k.id"""
LOOKUP_ROLES_BY_NAME_SQL = """SELECT k.role_name, r.id, r.description
FROM (SELECT DISTINCT role_name FROM admin_commands WHERE role_name IS NOT NULL) k
LEFT JOIN roles r ON r.name = k.role_name"""
LOOKUP_PERMISSIONS_BY_PAIR_SQL = """SELECT k.resource, k.action, p.id
FROM (SELECT DISTINCT resource, action FROM admin_commands WHERE resource IS NOT NULL AND action IS NOT NULL) k
LEFT JOIN permissions p ON p.resource = k.resource AND p.action = k.action"""
DORMANT_ACCOUNTS_SQL = f"""SELECT u.id, u.email, u.created_at, l.last_login, coalesce(l.n, 0)
FROM users u LEFT JOIN (
    SELECT user_id, max(CASE WHEN created_at <= {AS_OF_SQL} THEN created_at END) AS last_login, count(*) AS n
    FROM sessions GROUP BY user_id) l ON l.user_id = u.id
WHERE u.is_active AND (l.last_login IS NULL OR l.last_login < {AS_OF_SQL} - INTERVAL 30 DAY)"""
LIVE_SESSIONS_OF_DISABLED_ACCOUNTS_SQL = f"""SELECT s.id, s.user_id, s.created_at, s.expires_at,
       CASE WHEN u.id IS NULL THEN 'missing_account' ELSE 'inactive_account' END
FROM sessions s LEFT JOIN users u ON u.id = s.user_id
WHERE s.is_valid AND s.expires_at > {AS_OF_SQL} AND (u.id IS NULL OR u.is_active IS NOT TRUE)"""
EMAIL_CASE_COLLISIONS_SQL = """SELECT lower(email), count(*), list_sort(list(id)), count(*) FILTER (WHERE is_active)
FROM users WHERE email IS NOT NULL GROUP BY lower(email) HAVING count(DISTINCT email) >= 2"""
DAILY_SESSION_ACTIVITY_SQL = f"""SELECT CAST(created_at AS DATE), count(*), count(DISTINCT user_id),
       count(*) FILTER (WHERE is_valid = false),
       count(*) FILTER (WHERE is_valid AND expires_at > {AS_OF_SQL}),
       count(*) FILTER (WHERE is_valid IS NULL),
       avg(date_diff('microsecond', created_at, expires_at) / 60000000.0)
FROM sessions WHERE created_at IS NOT NULL GROUP BY 1"""
ACCOUNT_ACCESS_REPORT_SQL = f"""WITH eff AS (
    SELECT DISTINCT g.user_id, g.permission_id FROM (
        SELECT ur.user_id, rp.permission_id FROM user_roles ur JOIN roles r ON r.id = ur.role_id
        JOIN role_permissions rp ON rp.role_id = ur.role_id
        UNION ALL SELECT user_id, permission_id FROM user_permissions) g
    JOIN permissions p ON p.id = g.permission_id)
SELECT u.id, u.email, u.is_active,
    (SELECT count(*) FROM user_roles ur JOIN roles r ON r.id = ur.role_id WHERE ur.user_id = u.id),
    (SELECT count(*) FROM user_permissions up JOIN permissions p ON p.id = up.permission_id WHERE up.user_id = u.id),
    (SELECT count(*) FROM eff WHERE eff.user_id = u.id),
    EXISTS (SELECT 1 FROM user_roles ur JOIN roles r ON r.id = ur.role_id WHERE ur.user_id = u.id AND lower(r.name) = 'admin'),
    (SELECT max(created_at) FROM sessions s WHERE s.user_id = u.id AND s.created_at <= {AS_OF_SQL}),
    (SELECT count(*) FROM sessions s WHERE s.user_id = u.id AND s.is_valid AND s.expires_at > {AS_OF_SQL})
FROM users u"""


def _snap(spark, base_dir):
    return load_snapshot(spark, base_dir)


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Public profile of every account, never the password hash."""
    return reports.user_profiles(_snap(spark, base_dir))


def valid_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions still flagged valid, expired or not."""
    return reports.valid_sessions(_snap(spark, base_dir))


def search_users_by_email(spark: SparkSession, base_dir: str, term: str = "example") -> DataFrame:
    """Accounts whose email contains ``term``, ignoring case."""
    return reports.search_users_by_email(_snap(spark, base_dir), term)


def search_users_by_name(spark: SparkSession, base_dir: str, term: str = "john") -> DataFrame:
    """Accounts whose first or last name contains ``term``, ignoring case."""
    return reports.search_users_by_name(_snap(spark, base_dir), term)


def inactive_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deactivated accounts with creation and last-update times."""
    return reports.inactive_users(_snap(spark, base_dir))


def users_with_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account with each role it holds, keeping accounts without roles."""
    return reports.users_with_roles(_snap(spark, base_dir))


def role_permission_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every role with each permission it grants, keeping roles that grant nothing."""
    return reports.role_permission_listing(_snap(spark, base_dir))


def direct_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every direct grant with the account's email and the permission's resource and action."""
    return reports.direct_grants(_snap(spark, base_dir))


def roles_of_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roles of every account that owns a session."""
    snap = _snap(spark, base_dir)
    return reports.roles_of_users(snap, snap.sessions.select("user_id"))


def users_in_role(spark: SparkSession, base_dir: str, role_name: str = "admin") -> DataFrame:
    """Accounts holding the role with exactly this name."""
    return reports.users_in_role(_snap(spark, base_dir), role_name)


def users_without_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active accounts holding no role at all."""
    return reports.users_without_roles(_snap(spark, base_dir))


def active_sessions(spark: SparkSession, base_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    """Live sessions at ``as_of`` with minutes left before expiry."""
    return reports.active_sessions(_snap(spark, base_dir), as_of)


def recently_expired_sessions(spark: SparkSession, base_dir: str, as_of=AS_OF_DEFAULT, hours: int = 24) -> DataFrame:
    """Sessions that expired within ``hours`` before ``as_of``."""
    return reports.recently_expired_sessions(_snap(spark, base_dir), as_of, hours)


def active_user_role_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active accounts with their full name and comma-separated role names."""
    return reports.active_user_role_lists(_snap(spark, base_dir))


def permission_count_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permission links per role, keeping roles with none."""
    return reports.permission_count_by_role(_snap(spark, base_dir))


def actions_by_resource(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each resource with its sorted list of actions."""
    return reports.actions_by_resource(_snap(spark, base_dir))


def session_counts_by_user(spark: SparkSession, base_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    """Every account's total and live session counts."""
    return reports.session_counts_by_user(_snap(spark, base_dir), as_of)


def system_stats(spark: SparkSession, base_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    """One row of headline counts."""
    return reports.system_stats(_snap(spark, base_dir), as_of)


def user_count_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts holding each role, keeping roles nobody holds."""
    return reports.user_count_by_role(_snap(spark, base_dir))


def role_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each role with its permissions nested in one row."""
    return reports.role_details(_snap(spark, base_dir))


def login_history(spark: SparkSession, base_dir: str, as_of=AS_OF_DEFAULT, n: int = 50) -> DataFrame:
    """The most recent logins with account and status."""
    return reports.login_history(_snap(spark, base_dir), as_of, n)


def newest_users(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The most recently registered accounts."""
    return reports.newest_users(_snap(spark, base_dir), n)


def account_access_report(spark: SparkSession, base_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    """One audit row per account."""
    return reports.account_access_report(_snap(spark, base_dir), as_of)


def lookup_users_by_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account behind every email used in a login attempt."""
    events = read_table(spark, base_dir, "auth_events").filter(F.col("kind") == F.lit("login"))
    return lookups.lookup_users_by_email(read_table(spark, base_dir, "users"), events)


def lookup_users_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account behind every user id named in account commands."""
    return lookups.lookup_users_by_id(read_table(spark, base_dir, "users"),
                                      read_table(spark, base_dir, "account_commands"))


def lookup_roles_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The role behind every role id named in administrative commands."""
    return lookups.lookup_roles_by_id(read_table(spark, base_dir, "roles"),
                                      read_table(spark, base_dir, "admin_commands"))


def lookup_permissions_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The permission behind every id named in administrative commands, singly or in a list."""
    commands = read_table(spark, base_dir, "admin_commands")
    named = commands.select("permission_id").union(commands.select(F.explode("permission_ids")))
    return lookups.lookup_permissions_by_id(read_table(spark, base_dir, "permissions"), named)


def lookup_roles_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """The role behind every role name used in administrative commands."""
    return lookups.lookup_roles_by_name(read_table(spark, base_dir, "roles"),
                                        read_table(spark, base_dir, "admin_commands"))


def lookup_permissions_by_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The permission id behind every (resource, action) pair used in administrative commands."""
    return lookups.lookup_permissions_by_pair(read_table(spark, base_dir, "permissions"),
                                              read_table(spark, base_dir, "admin_commands"))


def emails_taken(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every email requested in an account command, whether another account uses it."""
    return lookups.emails_taken(read_table(spark, base_dir, "users"),
                                read_table(spark, base_dir, "account_commands"))


def dormant_accounts(spark: SparkSession, base_dir: str, as_of=AS_OF_DEFAULT, days: int = 30) -> DataFrame:
    """Active accounts without a login in the last ``days`` days."""
    return audits.dormant_accounts(_snap(spark, base_dir), as_of, days)


def live_sessions_of_disabled_accounts(spark: SparkSession, base_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    """Live sessions of deactivated or missing accounts."""
    return audits.live_sessions_of_disabled_accounts(_snap(spark, base_dir), as_of)


def email_case_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts whose emails differ only by letter case."""
    return audits.email_case_collisions(_snap(spark, base_dir))


def daily_session_activity(spark: SparkSession, base_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    """Sessions opened per day and how they stand now."""
    return audits.daily_session_activity(_snap(spark, base_dir), as_of)


def approx_session_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of sessions per account."""
    return audits.session_count_quantiles(_snap(spark, base_dir))


def constraint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking declared key, not-null, length or foreign-key rules."""
    return audits.constraint_violations(_snap(spark, base_dir))


def revoked_token_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged-out sessions whose tokens still appear in requests."""
    return audits.revoked_token_usage(read_table(spark, base_dir, "sessions"),
                                      read_table(spark, base_dir, "access_requests"))


CONSTRAINT_AUDIT_SQL = """
WITH v AS (
  SELECT 'users' t, 'pk' r, CAST(id AS VARCHAR) k FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'roles', 'pk', CAST(id AS VARCHAR) FROM roles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'permissions', 'pk', CAST(id AS VARCHAR) FROM permissions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'sessions', 'pk', CAST(id AS VARCHAR) FROM sessions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'user_roles', 'pk', user_id || ',' || role_id FROM user_roles
      WHERE user_id IS NOT NULL AND role_id IS NOT NULL GROUP BY user_id, role_id HAVING count(*) > 1
  UNION ALL SELECT 'role_permissions', 'pk', role_id || ',' || permission_id FROM role_permissions
      WHERE role_id IS NOT NULL AND permission_id IS NOT NULL GROUP BY role_id, permission_id HAVING count(*) > 1
  UNION ALL SELECT 'user_permissions', 'pk', user_id || ',' || permission_id FROM user_permissions
      WHERE user_id IS NOT NULL AND permission_id IS NOT NULL GROUP BY user_id, permission_id HAVING count(*) > 1
  UNION ALL SELECT 'users', 'unique:email', email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
  UNION ALL SELECT 'roles', 'unique:name', name FROM roles WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
  UNION ALL SELECT 'permissions', 'unique:resource,action', resource || ',' || action FROM permissions
      WHERE resource IS NOT NULL AND action IS NOT NULL GROUP BY resource, action HAVING count(*) > 1
  UNION ALL SELECT 'sessions', 'unique:token_hash', token_hash FROM sessions WHERE token_hash IS NOT NULL
      GROUP BY token_hash HAVING count(*) > 1
  UNION ALL SELECT 'users', 'not_null:' || c, CAST(id AS VARCHAR) FROM (
      SELECT id, unnest(['id', 'first_name', 'last_name', 'email', 'password_hash']) c,
             unnest([id IS NULL, first_name IS NULL, last_name IS NULL, email IS NULL, password_hash IS NULL]) bad
      FROM users) WHERE bad
  UNION ALL SELECT 'users', 'length:' || c, CAST(id AS VARCHAR) FROM (
      SELECT id, unnest(['first_name', 'middle_name', 'last_name', 'email', 'password_hash']) c,
             unnest([length(first_name) > 100, length(middle_name) > 100, length(last_name) > 100,
                     length(email) > 255, length(password_hash) > 255]) bad FROM users) WHERE bad
  UNION ALL SELECT 'roles', 'length:name', CAST(id AS VARCHAR) FROM roles WHERE length(name) > 100
  UNION ALL SELECT 'permissions', 'length:resource', CAST(id AS VARCHAR) FROM permissions WHERE length(resource) > 100
  UNION ALL SELECT 'permissions', 'length:action', CAST(id AS VARCHAR) FROM permissions WHERE length(action) > 50
  UNION ALL SELECT 'sessions', 'length:token_hash', CAST(id AS VARCHAR) FROM sessions WHERE length(token_hash) > 255
  UNION ALL SELECT 'sessions', 'fk:user_id', CAST(id AS VARCHAR) FROM sessions s
      WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = s.user_id)
  UNION ALL SELECT 'user_roles', 'fk:user_id', user_id || ',' || role_id FROM user_roles x
      WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = x.user_id)
  UNION ALL SELECT 'user_roles', 'fk:role_id', user_id || ',' || role_id FROM user_roles x
      WHERE role_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM roles r WHERE r.id = x.role_id)
  UNION ALL SELECT 'user_permissions', 'fk:user_id', user_id || ',' || permission_id FROM user_permissions x
      WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = x.user_id)
  UNION ALL SELECT 'user_permissions', 'fk:permission_id', user_id || ',' || permission_id FROM user_permissions x
      WHERE permission_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM permissions p WHERE p.id = x.permission_id)
  UNION ALL SELECT 'role_permissions', 'fk:role_id', role_id || ',' || permission_id FROM role_permissions x
      WHERE role_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM roles r WHERE r.id = x.role_id)
  UNION ALL SELECT 'role_permissions', 'fk:permission_id', role_id || ',' || permission_id FROM role_permissions x
      WHERE permission_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM permissions p WHERE p.id = x.permission_id)
)
SELECT DISTINCT t, r, k FROM v
"""

REVOKED_TOKEN_USAGE_SQL = """
WITH r AS (
  SELECT DISTINCT request_id, ts, sha256(split_part("authorization", ' ', 2)) AS token_hash
  FROM access_requests WHERE starts_with("authorization", 'Bearer '))
SELECT s.id, s.user_id, count(DISTINCT r.request_id), min(r.ts), max(r.ts),
       count(DISTINCT r.request_id) FILTER (WHERE r.ts < s.expires_at)
FROM r JOIN sessions s ON s.token_hash = r.token_hash
WHERE s.is_valid = false
GROUP BY s.id, s.user_id
"""

EMAILS_TAKEN_SQL = """
SELECT c.seq, c.email,
       EXISTS (SELECT 1 FROM users u WHERE u.email = c.email AND u.id IS DISTINCT FROM c.user_id),
       (SELECT CASE WHEN min(u.id) FILTER (WHERE u.id IS DISTINCT FROM c.user_id) IS NULL THEN NULL
                    WHEN min(u.id) IS DISTINCT FROM c.user_id THEN min(u.id) ELSE max(u.id) END
        FROM users u WHERE u.email = c.email)
FROM account_commands c WHERE c.email IS NOT NULL
"""


def subject_session_mismatch(spark: SparkSession, base_dir: str, key: str = "throwaway-signing-key-0001") -> DataFrame:
    """Requests whose signed token belongs to a stored session of another account."""
    return audits.subject_session_mismatch(read_table(spark, base_dir, "sessions"),
                                           read_table(spark, base_dir, "access_requests"), key)


def peak_concurrent_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's largest number of simultaneously open sessions."""
    return audits.peak_concurrent_sessions(read_table(spark, base_dir, "sessions"),
                                           read_table(spark, base_dir, "users"))
