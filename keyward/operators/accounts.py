"""Bulk account changes: registrations, profile updates, lifecycle commands and purges.

Commands are applied as if one by one in ``seq`` order. Per-account outcomes
come from aggregates over each account's commands; email uniqueness, which
couples accounts, is decided by ``resolve_name_claims``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.functions.storage import stored
from keyward.operators.ordering import last_before, resolve_name_claims
from keyward.operators.sessions import next_ids
from keyward.operators.validation import validate_profile_updates, validate_registrations
from keyward.sources.tables import Snapshot

DEFAULT_ROLE_NAME = "user"
PROFILE_FIELDS = ("first_name", "last_name", "middle_name", "email")
NEVER = -(2 ** 62)


def opaque_password_hash(user_id: Column, password: Column) -> Column:
    """A one-way digest standing in for the password; the raw password is never stored.

    It is keyed by account id, so equal passwords of different accounts
    differ, and setting the same password again leaves the stored value
    unchanged.
    """
    return F.concat(F.lit("sha256$"), F.sha2(F.concat(user_id.cast("string"), F.lit(":"), password), 256))


def registration_batch(snap: Snapshot, commands: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate sign-ups, create accounts for the valid ones with a free email, give them the default role.

    Returns (outcomes, new_users, new_memberships). A valid row whose email
    equals an existing account's, or an earlier valid row's, gets 409.
    """
    regs = commands.filter(F.col("kind") == F.lit("register")).select("seq", "ts", "password")
    checked = validate_registrations(commands).join(regs, "seq")
    valid = checked.filter(F.col("valid"))
    existing = snap.users.select("email").filter(F.col("email").isNotNull()).distinct().withColumn(
        "exists", F.lit(True))
    first = valid.groupBy("email").agg(F.min("seq").alias("first_seq"))
    decided = (valid.join(existing, "email", "left").join(first, "email")
               .withColumn("created", F.col("exists").isNull() & (F.col("seq") == F.col("first_seq"))))
    created = next_ids(snap.users.select("id").union(commands.select("user_id")), decided.filter(F.col("created")), "seq")
    outcomes = (decided.join(created.select("seq", F.col("id").alias("user_id")), "seq", "left")
                .select("seq",
                        F.when(F.col("created"), F.lit(201)).otherwise(F.lit(409)).alias("status"),
                        F.when(F.col("created"), F.lit("created")).otherwise(F.lit("email_taken")).alias("reason"),
                        "user_id")
                .unionByName(checked.filter(~F.col("valid")).select(
                    "seq", F.lit(422).alias("status"), F.lit("invalid").alias("reason"),
                    F.lit(None).cast("bigint").alias("user_id"))))
    return outcomes, *_new_accounts(snap, created)


def _new_accounts(snap: Snapshot, created: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The users and user_roles rows of accepted sign-ups, which carry their new id."""
    new_users = created.select(
        "id", "first_name", "last_name", "middle_name", "email",
        opaque_password_hash(F.col("id"), F.col("password")).alias("password_hash"),
        F.lit(True).alias("is_active"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    default_role = snap.roles.filter(F.col("name") == F.lit(DEFAULT_ROLE_NAME)).agg(F.min("id")).first()[0]
    new_memberships = created.select(F.col("id").alias("user_id"), F.lit(default_role).cast("bigint").alias("role_id"),
                                     F.col("ts").alias("assigned_at"))
    if default_role is None:
        new_memberships = new_memberships.limit(0)
    return new_users, new_memberships


def profile_update_batch(snap: Snapshot, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply profile updates in seq order: 422 invalid, 404 unknown account, 409 email taken, else 200.

    A NULL field means unchanged; updated_at moves to a command's ts only when
    it really changes a stored value. Returns (outcomes, users').
    """
    ups = commands.filter(F.col("kind") == F.lit("update_profile")).select("seq", "ts", "user_id", "password")
    checked = validate_profile_updates(commands).join(ups, "seq")
    known = snap.users.select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
    staged = checked.join(known, "user_id", "left")
    eligible = staged.filter(F.col("valid") & F.col("known").isNotNull())
    claims = eligible.filter(F.col("email").isNotNull()).select(
        "seq", F.col("user_id").alias("holder"), F.col("email").alias("name"), F.lit("claim").alias("kind"))
    initial = snap.users.select(F.col("id").alias("holder"), F.col("email").alias("name")).filter(
        F.col("name").isNotNull())
    resolved = resolve_name_claims(initial, claims).select("seq", F.col("ok").alias("email_ok"))
    decided = _update_outcomes(staged.join(resolved, "seq", "left"))
    users = _edited_users(snap.users, decided.filter(F.col("reason") == F.lit("updated")))
    return decided.select("seq", "status", "reason"), users.drop("changed_seq")


def _update_outcomes(staged: DataFrame) -> DataFrame:
    """Add status and reason to profile updates that carry valid, known and email_ok."""
    reason = (F.when(~F.col("valid"), F.lit("invalid"))
              .when(F.col("known").isNull(), F.lit("not_found"))
              .when(F.col("email_ok") == F.lit(False), F.lit("email_taken"))
              .otherwise(F.lit("updated")))
    status = {"invalid": 422, "not_found": 404, "email_taken": 409, "updated": 200}
    status_col = F.create_map(*[x for k, v in status.items() for x in (F.lit(k), F.lit(v))])[F.col("reason")]
    return staged.withColumn("reason", reason).withColumn("status", status_col)


def _edited_users(users: DataFrame, applied: DataFrame) -> DataFrame:
    """Users after the accepted profile updates, with ``changed_seq``, the last command that changed a stored value."""
    applied = applied.withColumn(
        "password_hash", F.when(F.col("password").isNotNull(), opaque_password_hash(F.col("user_id"), F.col("password"))))
    fields = (*PROFILE_FIELDS, "password_hash")
    touched = applied.select("user_id").distinct()
    before = users.join(touched.select(F.col("user_id").alias("id")), "id", "left_semi")

    def long_form(df: DataFrame, seq: Column, ts: Column) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
        return df.select(F.col("user_id"), seq.alias("seq"), ts.alias("ts"), pairs.alias("p")).select(
            "user_id", "seq", "ts", "p.field", "p.value")

    base = long_form(before.withColumnRenamed("id", "user_id"), F.lit(NEVER), F.lit(None).cast("timestamp_ntz"))
    edits = long_form(applied, F.col("seq"), F.col("ts")).filter(F.col("value").isNotNull())
    timeline = last_before(base.unionByName(edits), ["user_id", "field"], ["seq"], "value", "prev")
    changed = (F.col("seq") != F.lit(NEVER)) & ~F.col("value").eqNullSafe(F.col("prev"))
    per_field = timeline.groupBy("user_id", "field").agg(
        F.max_by("value", F.when(F.col("value").isNotNull(), F.col("seq"))).alias("value"),
        F.max_by("ts", F.when(changed, F.col("seq"))).alias("changed_at"),
        F.max(F.when(changed, F.col("seq"))).alias("changed_seq"))
    final = per_field.groupBy("user_id").agg(
        *[F.max(F.when(F.col("field") == F.lit(f), F.col("value"))).alias(f) for f in fields],
        F.max_by("changed_at", "changed_seq").alias("changed_at"), F.max("changed_seq").alias("changed_seq"))
    return (users.alias("u").join(final.alias("f"), F.col("u.id") == F.col("f.user_id"), "left")
            .select("u.id",
                    *[F.coalesce(F.col(f"f.{f}"), F.col(f"u.{f}")).alias(f)
                      for f in ("first_name", "last_name", "middle_name", "email", "password_hash")],
                    "u.is_active", "u.created_at",
                    F.coalesce("f.changed_at", "u.updated_at").alias("updated_at"), "f.changed_seq"))


LIFECYCLE_KINDS = ("deactivate", "delete_account", "reactivate", "purge")


def account_lifecycle_batch(snap: Snapshot, commands: DataFrame) -> tuple[DataFrame, Snapshot]:
    """Apply deactivations, deletions, reactivations and purges in seq order.

    An account exists at a command when it is in users and no earlier purge
    removed it. delete_account also invalidates the account's valid sessions
    (only its first successful deletion finds any). Returns (outcomes,
    snapshot with users, sessions, user_roles and user_permissions changed).
    """
    cmds = commands.filter(F.col("kind").isin(*LIFECYCLE_KINDS)).select("seq", "ts", "kind", "user_id")
    known = snap.users.select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
    purge_at = (cmds.filter(F.col("kind") == F.lit("purge")).groupBy("user_id")
                .agg(F.min("seq").alias("purge_seq")))
    staged = (cmds.join(known, "user_id", "left").join(purge_at, "user_id", "left")
              .withColumn("ok", F.col("known").isNotNull()
                          & (F.col("purge_seq").isNull() | (F.col("seq") <= F.col("purge_seq")))))
    first_delete = (staged.filter(F.col("ok") & (F.col("kind") == F.lit("delete_account")))
                    .groupBy("user_id").agg(F.min("seq").alias("delete_seq")))
    valid_counts = (snap.sessions.filter(F.col("is_valid") == F.lit(True)).groupBy("user_id")
                    .agg(F.count(F.lit(1)).alias("valid_sessions")))
    outcomes = (staged.join(first_delete, "user_id", "left").join(valid_counts, "user_id", "left")
                .select("seq",
                        F.when(F.col("ok"), F.lit(200)).otherwise(F.lit(404)).alias("status"),
                        F.when(F.col("ok"), F.lit("ok")).otherwise(F.lit("not_found")).alias("reason"),
                        F.when(F.col("ok") & (F.col("seq") == F.col("delete_seq")),
                               F.coalesce("valid_sessions", F.lit(0))).otherwise(F.lit(0))
                        .cast("bigint").alias("sessions_invalidated")))

    flips = staged.filter(F.col("ok") & (F.col("kind") != F.lit("purge")))
    last_flip = flips.groupBy("user_id").agg(
        F.max_by(F.col("kind") == F.lit("reactivate"), "seq").alias("active_after"),
        F.max_by("ts", "seq").alias("flip_ts"))
    purged = purge_at.join(known, "user_id", "left_semi").select("user_id")
    users = (snap.users.join(purged.select(F.col("user_id").alias("id")), "id", "left_anti")
             .join(last_flip.withColumnRenamed("user_id", "id"), "id", "left")
             .withColumn("is_active", F.coalesce("active_after", "is_active"))
             .withColumn("updated_at", F.coalesce("flip_ts", "updated_at"))
             .select(*snap.users.columns))
    ended = first_delete.select("user_id", F.lit(True).alias("ended"))
    sessions = (snap.sessions.join(purged, "user_id", "left_anti").join(ended, "user_id", "left")
                .withColumn("is_valid", F.when(F.col("ended") & (F.col("is_valid") == F.lit(True)), F.lit(False))
                            .otherwise(F.col("is_valid")))
                .select(*snap.sessions.columns))
    changed = snap.with_tables(
        users=users, sessions=sessions,
        user_roles=snap.user_roles.join(purged, "user_id", "left_anti"),
        user_permissions=snap.user_permissions.join(purged, "user_id", "left_anti"))
    return outcomes, changed


def account_command_batch(snap: Snapshot, commands: DataFrame) -> tuple[DataFrame, Snapshot]:
    """Replay the mixed log of account commands in seq order: sign-ups, profile updates, lifecycle commands.

    Each command meets the tables as all earlier ones of any kind left them. What
    couples the kinds is which accounts still exist and who holds an email, so
    lifecycle commands are decided first (nothing else affects them), and then all
    sign-ups, updates and purges compete for emails on one timeline. A refused
    command takes no email and frees none. Ids are set aside for every valid
    sign-up, so refused ones leave gaps. Returns (outcomes, snapshot with users,
    user_roles, user_permissions and sessions changed); outcomes hold seq, status,
    reason and sessions_invalidated.
    """
    lifecycle, after = account_lifecycle_batch(snap, commands)
    secrets = commands.filter(F.col("kind").isin("register", "update_profile")).select("seq", "ts", "user_id", "password")
    purges = (commands.filter(F.col("kind") == F.lit("purge")).groupBy(F.col("user_id").alias("id"))
              .agg(F.min("seq").alias("purge_seq")))
    # Written first, so that its size is known and a join with an account that sends many commands can be split.
    lifetimes = stored(snap.users.select("id").distinct().join(purges, "id", "left")
                       .select(F.col("id").alias("user_id"), "purge_seq"), "lifetimes")

    signups = stored(next_ids(snap.users.select("id").union(commands.select("user_id")),
                              validate_registrations(commands).join(secrets.drop("user_id"), "seq"), "seq"), "sign-ups")
    alive = F.col("user_id").isNotNull() & (F.col("purge_seq").isNull() | (F.col("seq") < F.col("purge_seq")))
    updates = stored(validate_profile_updates(commands).join(secrets, "seq")
                     .join(lifetimes.withColumn("listed", F.lit(True)), "user_id", "left")
                     .withColumn("known", F.when(F.col("listed") & alive, F.lit(True))).drop("listed", "purge_seq"), "updates")

    claim, release = F.lit("claim").alias("kind"), F.lit("release").alias("kind")
    timeline = (signups.filter("valid").select("seq", F.col("id").alias("holder"), F.col("email").alias("name"), claim)
                .unionByName(updates.filter("valid AND known AND email IS NOT NULL")
                             .select("seq", F.col("user_id").alias("holder"), F.col("email").alias("name"), claim))
                .unionByName(lifetimes.filter("purge_seq IS NOT NULL")
                             .select(F.col("purge_seq").alias("seq"), F.col("user_id").alias("holder"),
                                     F.lit(None).cast("string").alias("name"), release)))
    held = snap.users.select(F.col("id").alias("holder"), F.col("email").alias("name")).filter("name IS NOT NULL")
    resolved = resolve_name_claims(held, timeline).select("seq", F.col("ok").alias("email_ok"))

    signups = signups.join(resolved, "seq", "left")
    created = F.col("valid") & F.col("email_ok")
    updates = stored(_update_outcomes(updates.join(resolved, "seq", "left")), "updates")
    nothing = F.lit(0).cast("bigint").alias("sessions_invalidated")
    outcomes = (lifecycle
                .unionByName(updates.select("seq", "status", "reason", nothing))
                .unionByName(signups.select(
                    "seq", F.when(~F.col("valid"), 422).when(created, 201).otherwise(409).alias("status"),
                    F.when(~F.col("valid"), "invalid").when(created, "created").otherwise("email_taken").alias("reason"),
                    nothing)))

    new_users, new_memberships = _new_accounts(snap, signups.filter(created))
    flips = (commands.filter(F.col("kind").isin("deactivate", "delete_account", "reactivate"))
             .groupBy(F.col("user_id").alias("id")).agg(F.max("seq").alias("flip_seq")))
    edited = _edited_users(snap.users, updates.filter(F.col("reason") == F.lit("updated"))).join(flips, "id", "left")
    later_edit = F.col("changed_seq") > F.coalesce("flip_seq", F.lit(NEVER))
    flipped = after.users.select("id", F.col("is_active").alias("active_after"), F.col("updated_at").alias("flipped_at"))
    users = (edited.join(flipped, "id")
             .withColumn("updated_at", F.when(later_edit, F.col("updated_at")).otherwise(F.col("flipped_at")))
             .withColumn("is_active", F.col("active_after")).select(*snap.users.columns))
    return outcomes, after.with_tables(users=users.unionByName(new_users),
                                       user_roles=after.user_roles.unionByName(new_memberships))


def purge_accounts(snap: Snapshot, user_ids: DataFrame) -> tuple[DataFrame, Snapshot]:
    """Hard-delete the listed accounts with their sessions, memberships and direct grants.

    Returns (per-table removed and kept counts, snapshot').
    """
    gone = user_ids.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    after = {
        "users": snap.users.join(gone.select(F.col("user_id").alias("id")), "id", "left_anti"),
        "sessions": snap.sessions.join(gone, "user_id", "left_anti"),
        "user_roles": snap.user_roles.join(gone, "user_id", "left_anti"),
        "user_permissions": snap.user_permissions.join(gone, "user_id", "left_anti"),
    }
    tables = snap.tables()
    parts = []
    for name, kept in after.items():
        flagged = tables[name].join(
            gone.select(F.col("user_id").alias("id" if name == "users" else "user_id"), F.lit(True).alias("gone")),
            "id" if name == "users" else "user_id", "left")
        parts.append(flagged.agg(F.count_if(F.col("gone").isNotNull()).alias("removed"),
                                 F.count_if(F.col("gone").isNull()).alias("kept"))
                     .select(F.lit(name).alias("table_name"), F.col("removed").cast("bigint"),
                             F.col("kept").cast("bigint")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts, snap.with_tables(**after)
