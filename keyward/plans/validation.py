"""Validation jobs over the command and event logs.

Jobs over commands write their findings to a folder (a fresh one by default), and the
rejected commands, with the names of the failed fields and the values as sent, to its quarantine table. They
return the findings as written. No written table holds a password.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyward.operators import validation
from keyward.plans.changes import publish, quarantined
from keyward.session import fresh_dir
from keyward.sources.tables import read_table


def _with_quarantine(checked: DataFrame, commands: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    return publish(checked.sparkSession, out_dir or fresh_dir(checked.sparkSession, name), checked,
                   {"quarantine": quarantined(checked, commands)}, "checks")


def validate_registrations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every sign-up command and normalise the good values."""
    commands = read_table(spark, base_dir, "account_commands")
    return _with_quarantine(validation.validate_registrations(commands), commands, out_dir, "registrations")


def validate_profile_updates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every profile-update command; each field is optional."""
    commands = read_table(spark, base_dir, "account_commands")
    return _with_quarantine(validation.validate_profile_updates(commands), commands, out_dir, "profile-updates")


def validate_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check each login attempt for a well-formed email and a supplied password."""
    return validation.validate_logins(read_table(spark, base_dir, "auth_events"))


def validate_permissions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every permission-creation command."""
    commands = read_table(spark, base_dir, "admin_commands")
    return _with_quarantine(validation.validate_permissions(commands), commands, out_dir, "permissions")


def validate_roles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every role-creation command."""
    commands = read_table(spark, base_dir, "admin_commands")
    return _with_quarantine(validation.validate_roles(commands), commands, out_dir, "roles")


def validate_role_updates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every role permission-set edit."""
    commands = read_table(spark, base_dir, "admin_commands")
    return _with_quarantine(validation.validate_role_updates(commands), commands, out_dir, "role-updates")


# DuckDB SQL stating what validate_role_updates returns.
VALIDATE_ROLE_UPDATES_SQL = """
SELECT seq,
       permission_ids IS NOT NULL AND coalesce(list_bool_and(list_transform(permission_ids, lambda x: coalesce(x > 0, false))), true),
       CASE WHEN permission_ids IS NOT NULL
                 AND coalesce(list_bool_and(list_transform(permission_ids, lambda x: coalesce(x > 0, false))), true)
            THEN [] ELSE ['permission_ids'] END
FROM admin_commands
WHERE kind IN ('add_role_permissions', 'remove_role_permissions', 'set_role_permissions')
"""
