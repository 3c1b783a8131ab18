"""Field-by-field validation of incoming commands, as table jobs.

Each validator adds ``valid`` and ``error_fields`` (the failed field names,
sorted, each once) and the normalised values, NULL where a field failed or
was not given. Callers split accepted rows from quarantined ones with
``valid``. Every check is a built-in column expression, so validation runs
inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.functions.text import email_ok, name_ok, normalise_email, password_ok, trim_unicode

ACTIONS = ("create", "read", "update", "delete")


def _errors(checks: dict[str, Column]) -> Column:
    """Sorted array of the field names whose failure flag is true."""
    flags = [F.when(failed, F.lit(name)) for name, failed in sorted(checks.items())]
    return F.array_compact(F.array(*flags))


def _validated(df: DataFrame, key: str, checks: dict[str, Column], values: dict[str, Column]) -> DataFrame:
    errors = _errors(checks)
    cols = [F.col(key), (F.size(errors) == 0).alias("valid"), errors.alias("error_fields")]
    cols += [F.when(~checks[name], value).alias(name) if name in checks else value.alias(name)
             for name, value in values.items()]
    return df.select(*cols)


def _optional(c: Column, rule: Column) -> Column:
    """Failure flag of an optional field: only a given value can fail."""
    return c.isNotNull() & ~rule


def _registration_checks(given_only: bool) -> dict[str, Column]:
    fn, ln, mn = F.col("first_name"), F.col("last_name"), F.col("middle_name")
    email, pw = F.col("email"), F.col("password")
    middle_fail = _optional(mn, name_ok(mn))
    if given_only:
        return {
            "first_name": _optional(fn, name_ok(fn)),
            "last_name": _optional(ln, name_ok(ln)),
            "middle_name": middle_fail,
            "email": _optional(email, email_ok(email)),
            "password": _optional(pw, password_ok(pw)),
        }
    return {
        "first_name": ~name_ok(fn),
        "last_name": ~name_ok(ln),
        "middle_name": middle_fail,
        "email": ~email_ok(email),
        "password": ~password_ok(pw),
        "password_confirm": password_ok(pw) & ~F.coalesce(F.col("password_confirm") == pw, F.lit(False)),
    }


def _normalised_profile() -> dict[str, Column]:
    return {
        "first_name": trim_unicode(F.col("first_name")),
        "last_name": trim_unicode(F.col("last_name")),
        "middle_name": trim_unicode(F.col("middle_name")),
        "email": normalise_email(F.col("email")),
    }


def validate_registrations(commands: DataFrame) -> DataFrame:
    """Sign-up commands: names, email syntax, password strength and confirmation. Passwords are not output."""
    regs = commands.filter(F.col("kind") == F.lit("register"))
    return _validated(regs, "seq", _registration_checks(False), _normalised_profile())


def validate_profile_updates(commands: DataFrame) -> DataFrame:
    """Profile-update commands: the sign-up rules for every given field; NULL means not given."""
    ups = commands.filter(F.col("kind") == F.lit("update_profile"))
    return _validated(ups, "seq", _registration_checks(True), _normalised_profile())


def validate_logins(events: DataFrame) -> DataFrame:
    """Login attempts: a well-formed email and a supplied password (password_ok not NULL)."""
    logins = events.filter(F.col("kind") == F.lit("login")).select(
        "event_id", "email", "password_ok").distinct()
    checks = {"email": ~email_ok(F.col("email")), "password": F.col("password_ok").isNull()}
    return _validated(logins, "event_id", checks, {"email": normalise_email(F.col("email"))})


def validate_permissions(commands: DataFrame) -> DataFrame:
    """Permission creations: resource and action present and trimmed, action one of four verbs."""
    creates = commands.filter(F.col("kind") == F.lit("create_permission"))
    res, act, desc = F.col("resource"), F.col("action"), F.col("description")
    action_norm = F.lower(trim_unicode(act))
    checks = {
        "resource": ~name_ok(res, 100),
        "action": ~(name_ok(act, 50) & F.coalesce(action_norm.isin(*ACTIONS), F.lit(False))),
        "description": _optional(desc, F.length(desc) <= 500),
    }
    values = {"resource": trim_unicode(res), "action": action_norm}
    return _validated(creates, "seq", checks, values)


def _positive_ids(ids: Column) -> Column:
    return F.coalesce(F.forall(ids, lambda x: x > 0), F.lit(False))


def validate_roles(commands: DataFrame) -> DataFrame:
    """Role creations: a present trimmed name, a bounded description and only positive permission ids."""
    creates = commands.filter(F.col("kind") == F.lit("create_role"))
    name, desc = F.col("name"), F.col("description")
    ids = F.coalesce(F.col("permission_ids"), F.array().cast("array<bigint>"))
    checks = {
        "name": ~name_ok(name, 100),
        "description": _optional(desc, F.length(desc) <= 500),
        "permission_ids": ~_positive_ids(ids),
    }
    errors = _errors(checks)
    return creates.select(
        "seq", (F.size(errors) == 0).alias("valid"), errors.alias("error_fields"),
        F.when(~checks["name"], trim_unicode(name)).alias("name"), ids.alias("permission_ids"))


ROLE_EDIT_KINDS = ("add_role_permissions", "remove_role_permissions", "set_role_permissions")


def validate_role_updates(commands: DataFrame) -> DataFrame:
    """Role permission-set edits: the id list is required and holds only positive ids."""
    edits = commands.filter(F.col("kind").isin(*ROLE_EDIT_KINDS))
    ids = F.col("permission_ids")
    checks = {"permission_ids": ids.isNull() | ~_positive_ids(ids)}
    return _validated(edits, "seq", checks, {})
