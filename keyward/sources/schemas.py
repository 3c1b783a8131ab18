"""Declared schemas of the access-control tables and their input logs.

Ids are BIGINT, text STRING, flags BOOLEAN and times naive UTC TIMESTAMP_NTZ.
Files are always read with these schemas, never with an inferred one.
"""

USERS = ("id BIGINT, first_name STRING, last_name STRING, middle_name STRING, email STRING, "
         "password_hash STRING, is_active BOOLEAN, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ")
ROLES = "id BIGINT, name STRING, description STRING, created_at TIMESTAMP_NTZ"
PERMISSIONS = "id BIGINT, resource STRING, action STRING, description STRING"
ROLE_PERMISSIONS = "role_id BIGINT, permission_id BIGINT"
USER_ROLES = "user_id BIGINT, role_id BIGINT, assigned_at TIMESTAMP_NTZ"
USER_PERMISSIONS = "user_id BIGINT, permission_id BIGINT, granted_at TIMESTAMP_NTZ"
SESSIONS = ("id BIGINT, user_id BIGINT, token_hash STRING, expires_at TIMESTAMP_NTZ, "
            "created_at TIMESTAMP_NTZ, is_valid BOOLEAN")

ACCESS_REQUESTS = ("request_id BIGINT, ts TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ, client_ip STRING, "
                   "method STRING, path STRING, gate STRING, resource STRING, action STRING, "
                   "authorization STRING")
AUTH_EVENTS = ("event_id BIGINT, ts TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ, kind STRING, email STRING, "
               "password_ok BOOLEAN, user_id BIGINT, token STRING")
ACCOUNT_COMMANDS = ("seq BIGINT, ts TIMESTAMP_NTZ, kind STRING, user_id BIGINT, first_name STRING, "
                    "last_name STRING, middle_name STRING, email STRING, password STRING, "
                    "password_confirm STRING")
ADMIN_COMMANDS = ("seq BIGINT, ts TIMESTAMP_NTZ, kind STRING, user_id BIGINT, email STRING, role_id BIGINT, "
                  "role_name STRING, permission_id BIGINT, permission_ids ARRAY<BIGINT>, resource STRING, "
                  "action STRING, name STRING, description STRING")
PROTECTED_RECORDS = ("id BIGINT, kind STRING, title STRING, body STRING, owner STRING, status STRING, "
                     "created_at TIMESTAMP_NTZ")

SNAPSHOT_TABLES = {
    "users": USERS,
    "roles": ROLES,
    "permissions": PERMISSIONS,
    "role_permissions": ROLE_PERMISSIONS,
    "user_roles": USER_ROLES,
    "user_permissions": USER_PERMISSIONS,
    "sessions": SESSIONS,
}

LOG_TABLES = {
    "access_requests": ACCESS_REQUESTS,
    "auth_events": AUTH_EVENTS,
    "account_commands": ACCOUNT_COMMANDS,
    "admin_commands": ADMIN_COMMANDS,
    "admin_command_actors": "seq BIGINT, actor_id BIGINT",
    "protected_records": PROTECTED_RECORDS,
}

ALL_TABLES = {**SNAPSHOT_TABLES, **LOG_TABLES}


def column_names(ddl: str) -> list[str]:
    """Top-level column names of a schema written as DDL text."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ")[0])
            start = i + 1
    return names
