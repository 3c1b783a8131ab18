"""Administrative batches: memberships, direct grants, the permission catalog and role definitions.

Commands are applied as if one by one in ``seq`` order. Pair tables
(memberships, direct grants, role links) change by idempotent add and remove
commands, whose combined effect on each pair is decided by the last command
touching it, computed with per-pair aggregates that combine map-side, so a
pair named by a third of all commands is still reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.functions.text import trim_unicode
from keyward.operators.ordering import last_before, resolve_name_claims
from keyward.operators.sessions import next_ids
from keyward.operators.validation import validate_permissions, validate_role_updates, validate_roles
from keyward.sources.tables import Snapshot

NEVER = -(2 ** 62)
FOREVER = 2 ** 62


def _status(reason: Column, codes: dict[str, int]) -> Column:
    return F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])[reason]


def apply_pair_changes(pairs: DataFrame, changes: DataFrame, a: str, b: str, stamp: str) -> DataFrame:
    """Apply idempotent add/remove commands to a pair table.

    ``pairs``: (a, b, stamp). ``changes``: (seq, ts, a, b, add) for accepted
    commands only. A pair ends held when its last command adds it; its stamp
    is kept when it was held throughout, else it is the ts of the first add
    after its last removal (or of its first add when never removed).
    """
    last = changes.groupBy(a, b).agg(
        F.max_by("add", "seq").alias("held"),
        F.max(F.when(~F.col("add"), F.col("seq"))).alias("last_removal"))
    readds = (changes.filter(F.col("add")).join(last, [a, b])
              .filter(F.col("seq") > F.coalesce("last_removal", F.lit(NEVER)))
              .groupBy(a, b).agg(F.min_by("ts", "seq").alias("first_add_ts")))
    current = pairs.select(a, b, F.col(stamp).alias("old_stamp"), F.lit(True).alias("was_held"))
    touched = last.join(readds, [a, b], "left").join(current, [a, b], "left")
    new_stamp = F.when(F.col("last_removal").isNull() & F.col("was_held").isNotNull(),
                       F.col("old_stamp")).otherwise(F.col("first_add_ts"))
    kept = touched.filter(F.col("held")).select(a, b, new_stamp.alias(stamp))
    untouched = pairs.join(last.select(a, b), [a, b], "left_anti").select(a, b, stamp)
    return untouched.unionByName(kept)


def _resolve_accounts(users: DataFrame, cmds: DataFrame) -> DataFrame:
    """Add ``account`` to commands: the user_id when it exists, else the account with that exact email."""
    by_id = users.select(F.col("id").alias("user_id"), F.col("id").alias("by_id"))
    by_email = users.filter(F.col("email").isNotNull()).groupBy("email").agg(F.min("id").alias("by_email"))
    return (cmds.join(by_id, "user_id", "left").join(by_email, "email", "left")
            .withColumn("account", F.when(F.col("user_id").isNotNull(), F.col("by_id"))
                        .otherwise(F.col("by_email")))
            .drop("by_id", "by_email"))


def _as_of(cmds: DataFrame, spans: DataFrame, on: list[str], picked: str, alias: str) -> DataFrame:
    """For each command, the ``picked`` id whose span [start, end) on ``on`` contains the command's seq."""
    hits = (cmds.select("seq", *on).join(spans, on)
            .filter((F.col("start") < F.col("seq")) & (F.col("seq") < F.col("end")))
            .groupBy("seq").agg(F.min(picked).alias(alias)))
    return cmds.join(hits, "seq", "left")


def _with_named(table: DataFrame, *named: DataFrame) -> DataFrame:
    """The ids of a table and those that commands name, known or not, which no new row may take."""
    ids = table.select("id")
    for column in named:
        ids = ids.union(column)
    return ids


def membership_batch(snap: Snapshot, commands: DataFrame, role_lifetimes: DataFrame | None = None,
                     name_spans: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Assign and revoke roles by id or by email and exact role name. Returns (outcomes, user_roles').

    With ``role_lifetimes`` and ``name_spans`` (from ``role_changes``) roles
    are resolved as they stand at each command's seq, for a replay
    interleaved with role definitions; otherwise against ``snap.roles``.
    """
    cmds = commands.filter(F.col("kind").isin("assign_role", "revoke_role")).select(
        "seq", "ts", "kind", "user_id", "email", "role_id", "role_name")
    if role_lifetimes is None:
        role_lifetimes = snap.roles.select(F.col("id").alias("role_id"), F.lit(NEVER).alias("born"),
                                           F.lit(FOREVER).alias("died"))
        name_spans = snap.roles.select(F.col("id").alias("role_id"), "name", F.lit(NEVER).alias("start"),
                                       F.lit(FOREVER).alias("end"))
    by_id = role_lifetimes.select("role_id", F.col("role_id").alias("rid"), F.col("born").alias("start"),
                                  F.col("died").alias("end"))
    by_name = name_spans.select(F.col("name").alias("role_name"), F.col("role_id").alias("rname"), "start", "end")
    resolved = _as_of(_as_of(_resolve_accounts(snap.users, cmds), by_id, ["role_id"], "rid", "rid"),
                      by_name, ["role_name"], "rname", "rname")
    resolved = resolved.withColumn(
        "role", F.when(F.col("role_id").isNotNull(), F.col("rid")).otherwise(F.col("rname")))
    reason = (F.when(F.col("account").isNull(), F.lit("user_not_found"))
              .when(F.col("role").isNull(), F.lit("role_not_found")).otherwise(F.lit("ok")))
    decided = resolved.withColumn("reason", reason)
    outcomes = decided.select(
        "seq", F.when(F.col("reason") == "ok", F.lit(200)).otherwise(F.lit(404)).alias("status"), "reason",
        F.col("account").alias("user_id"),
        F.col("role").alias("role_id"))
    changes = decided.filter(F.col("reason") == "ok").select(
        "seq", "ts", F.col("account").alias("user_id"), F.col("role").alias("role_id"),
        (F.col("kind") == F.lit("assign_role")).alias("add"))
    return outcomes, apply_pair_changes(snap.user_roles, changes, "user_id", "role_id", "assigned_at")


def direct_grant_batch(snap: Snapshot, commands: DataFrame,
                       permission_lifetimes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Grant and revoke direct permissions by id or exact (resource, action). Returns (outcomes, user_permissions').

    With ``permission_lifetimes`` (from ``catalog_changes``) permissions are
    resolved as they stand at each command's seq; otherwise against
    ``snap.permissions``.
    """
    cmds = commands.filter(F.col("kind").isin("grant_permission", "revoke_permission")).select(
        "seq", "ts", "kind", "user_id", "email", "permission_id", "resource", "action")
    if permission_lifetimes is None:
        permission_lifetimes = snap.permissions.select(
            F.col("id").alias("permission_id"), "resource", "action", F.lit(NEVER).alias("born"),
            F.lit(FOREVER).alias("died"))
    spans = permission_lifetimes.select("permission_id", "resource", "action", F.col("born").alias("start"),
                                        F.col("died").alias("end"))
    by_id = spans.select("permission_id", F.col("permission_id").alias("pid"), "start", "end")
    by_pair = spans.select("resource", "action", F.col("permission_id").alias("ppair"), "start", "end")
    resolved = _as_of(_as_of(_resolve_accounts(snap.users, cmds), by_id, ["permission_id"], "pid", "pid"),
                      by_pair, ["resource", "action"], "ppair", "ppair")
    resolved = resolved.withColumn(
        "perm", F.when(F.col("permission_id").isNotNull(), F.col("pid")).otherwise(F.col("ppair")))
    reason = (F.when(F.col("account").isNull(), F.lit("user_not_found"))
              .when(F.col("perm").isNull(), F.lit("permission_not_found")).otherwise(F.lit("ok")))
    decided = resolved.withColumn("reason", reason)
    outcomes = decided.select(
        "seq", F.when(F.col("reason") == "ok", F.lit(200)).otherwise(F.lit(404)).alias("status"), "reason",
        F.col("account").alias("user_id"),
        F.col("perm").alias("permission_id"))
    changes = decided.filter(F.col("reason") == "ok").select(
        "seq", "ts", F.col("account").alias("user_id"), F.col("perm").alias("permission_id"),
        (F.col("kind") == F.lit("grant_permission")).alias("add"))
    return outcomes, apply_pair_changes(snap.user_permissions, changes, "user_id", "permission_id", "granted_at")


def permission_catalog_batch(snap: Snapshot, commands: DataFrame) -> tuple[DataFrame, Snapshot]:
    """Create and delete permissions in seq order, cascading deletions to role and direct grants.

    Returns (outcomes, snapshot'); see ``catalog_changes``.
    """
    outcomes, after, _ = catalog_changes(snap, commands)
    return outcomes, after


def catalog_changes(snap: Snapshot, commands: DataFrame) -> tuple[DataFrame, Snapshot, DataFrame]:
    """Apply permission creations and deletions; also report each permission's lifetime.

    A deletion of a present id succeeds the first time. A valid creation of
    pair P succeeds when P has no live permission at that point: every
    existing permission with pair P was deleted earlier and no earlier
    creation of P succeeded. Returns (outcomes, snapshot', lifetimes), where
    lifetimes gives each permission id's (resource, action) and the seq span
    (born, died) in which it exists.
    """
    cmds = commands.filter(F.col("kind").isin("create_permission", "delete_permission")).select(
        "seq", "ts", "kind", "permission_id", "description")
    deletes = cmds.filter(F.col("kind") == F.lit("delete_permission"))
    present = snap.permissions.select(F.col("id").alias("permission_id"), "resource", "action")
    first_delete = deletes.groupBy("permission_id").agg(F.min("seq").alias("deleted_at"))
    delete_out = (deletes.join(present.select("permission_id", F.lit(True).alias("present")), "permission_id", "left")
                  .join(first_delete, "permission_id", "left")
                  .withColumn("ok", F.col("present").isNotNull() & (F.col("seq") == F.col("deleted_at")))
                  .select("seq", F.when(F.col("ok"), F.lit("deleted")).otherwise(F.lit("not_found")).alias("reason"),
                          F.when(F.col("ok"), F.col("permission_id")).alias("permission_id")))
    # When the last live permission of each pair disappears (NULL: it never does).
    gone_at = (present.join(first_delete, "permission_id", "left")
               .groupBy("resource", "action")
               .agg(F.max(F.coalesce("deleted_at", F.lit(2 ** 62))).alias("free_from")))
    checked = validate_permissions(commands).join(cmds.select("seq", "ts", "description"), "seq")
    valid = checked.filter(F.col("valid")).join(gone_at, ["resource", "action"], "left")
    eligible = valid.filter(F.col("seq") > F.coalesce("free_from", F.lit(NEVER)))
    winners = eligible.groupBy("resource", "action").agg(F.min("seq").alias("seq")).withColumn("won", F.lit(True))
    created = next_ids(_with_named(
        snap.permissions, commands.select("permission_id"), commands.select(F.explode("permission_ids"))), valid.join(winners.select("seq", "won"), "seq"), "seq")
    create_out = (valid.join(created.select("seq", F.col("id").alias("permission_id")), "seq", "left")
                  .select("seq", F.when(F.col("permission_id").isNotNull(), F.lit("created"))
                          .otherwise(F.lit("exists")).alias("reason"), "permission_id")
                  .unionByName(checked.filter(~F.col("valid")).select(
                      "seq", F.lit("invalid").alias("reason"), F.lit(None).cast("bigint").alias("permission_id"))))
    codes = {"created": 201, "exists": 409, "invalid": 422, "deleted": 200, "not_found": 404}
    outcomes = create_out.unionByName(delete_out).select(
        "seq", _status(F.col("reason"), codes).alias("status"), "reason", "permission_id")
    removed = delete_out.filter(F.col("reason") == "deleted").select("permission_id")
    permissions = (snap.permissions.join(removed.select(F.col("permission_id").alias("id")), "id", "left_anti")
                   .unionByName(created.select("id", "resource", "action", "description")))
    lifetimes = (present.join(first_delete.join(removed, "permission_id", "left_semi"), "permission_id", "left")
                 .select("permission_id", "resource", "action", F.lit(NEVER).alias("born"),
                         F.coalesce("deleted_at", F.lit(FOREVER)).alias("died"))
                 .unionByName(created.select(F.col("id").alias("permission_id"), "resource", "action",
                                             F.col("seq").alias("born"), F.lit(FOREVER).alias("died"))))
    return outcomes, snap.with_tables(
        permissions=permissions,
        role_permissions=snap.role_permissions.join(removed, "permission_id", "left_anti"),
        user_permissions=snap.user_permissions.join(removed, "permission_id", "left_anti")), lifetimes


ROLE_KINDS = ("create_role", "update_role", "delete_role",
              "add_role_permissions", "remove_role_permissions", "set_role_permissions")


def role_definition_batch(snap: Snapshot, commands: DataFrame) -> tuple[DataFrame, Snapshot]:
    """Create, rename, delete roles and edit their permission sets in seq order; see ``role_changes``."""
    outcomes, after, _, _ = role_changes(snap, commands)
    return outcomes, after


def role_changes(snap: Snapshot, commands: DataFrame) -> tuple[DataFrame, Snapshot, DataFrame, DataFrame]:
    """Create, rename, delete roles and edit their permission sets in seq order.

    Returns (outcomes, snapshot with roles, role_permissions and user_roles
    changed, role lifetimes (role_id, born, died), name spans (role_id, name,
    start, end): which role holds each name between which seqs). Role-name
    uniqueness across creations, renames and deletions is decided by
    ``resolve_name_claims``.
    """
    cmds = commands.filter(F.col("kind").isin(*ROLE_KINDS)).select(
        "seq", "ts", "kind", "role_id", "permission_ids", "name", "description")
    known_ids = snap.permissions.filter(F.col("id") > 0).select(F.col("id").alias("pid")).distinct()
    present = snap.roles.select(F.col("id").alias("role_id"), F.lit(True).alias("present"))
    first_delete = (cmds.filter(F.col("kind") == F.lit("delete_role")).groupBy("role_id")
                    .agg(F.min("seq").alias("deleted_at")))
    creates = validate_roles(commands).join(cmds.select("seq", "ts", "description"), "seq")
    edits_checked = validate_role_updates(commands).select("seq", F.col("valid").alias("edit_valid"))

    others = (cmds.filter(F.col("kind") != F.lit("create_role"))
              .join(present, "role_id", "left").join(first_delete, "role_id", "left")
              .join(edits_checked, "seq", "left")
              .withColumn("exists", F.col("present").isNotNull()
                          & (F.col("deleted_at").isNull() | (F.col("seq") <= F.col("deleted_at")))))
    pre_reason = (F.when(~F.col("exists"), F.lit("not_found"))
                  .when(F.col("edit_valid") == F.lit(False), F.lit("invalid")))
    others = others.withColumn("pre", pre_reason)

    # Name claims: creations (new holders, keyed by -seq) and renames; deletions release.
    new_key = -F.col("seq")
    claim_events = (
        creates.filter(F.col("valid")).select("seq", new_key.alias("holder"), F.col("name"),
                                              F.lit("claim").alias("kind"))
        .unionByName(others.filter(F.col("pre").isNull() & (F.col("kind") == F.lit("update_role"))
                                   & F.col("name").isNotNull())
                     .select("seq", F.col("role_id").alias("holder"), trim_unicode(F.col("name")).alias("name"),
                             F.lit("claim").alias("kind")))
        .unionByName(others.filter(F.col("pre").isNull() & (F.col("kind") == F.lit("delete_role")))
                     .select("seq", F.col("role_id").alias("holder"), F.lit(None).cast("string").alias("name"),
                             F.lit("release").alias("kind"))))
    initial = snap.roles.select(F.col("id").alias("holder"), "name")
    resolved = resolve_name_claims(initial, claim_events)
    claims = resolved.select("seq", F.col("ok").alias("name_ok"))

    created_ok = creates.filter(F.col("valid")).join(claims, "seq").filter(F.col("name_ok"))
    new_roles = next_ids(_with_named(snap.roles, commands.select("role_id")), created_ok, "seq")
    create_out = (creates.join(claims, "seq", "left").join(new_roles.select("seq", F.col("id").alias("new_id")),
                                                            "seq", "left")
                  .select("seq", F.when(~F.col("valid"), F.lit("invalid"))
                          .when(F.col("new_id").isNotNull(), F.lit("created")).otherwise(F.lit("exists")).alias("reason"),
                          F.col("new_id").alias("role_id")))
    kind_reason = {"update_role": "updated", "delete_role": "deleted"}
    other_out = (others.join(claims, "seq", "left")
                 .select("seq", F.coalesce(
                     F.col("pre"),
                     F.when((F.col("kind") == F.lit("update_role")) & (F.col("name_ok") == F.lit(False)),
                            F.lit("exists")),
                     F.create_map(*[x for k, v in kind_reason.items() for x in (F.lit(k), F.lit(v))])[F.col("kind")],
                     F.lit("updated")).alias("reason"),
                     F.col("role_id").alias("addressed")))
    other_out = other_out.select(
        "seq", "reason", F.when(F.col("reason").isin("updated", "deleted"), F.col("addressed")).alias("role_id"))
    codes = {"created": 201, "updated": 200, "deleted": 200, "exists": 409, "not_found": 404, "invalid": 422}
    outcomes = create_out.unionByName(other_out).select(
        "seq", _status(F.col("reason"), codes).alias("status"), "reason", "role_id")

    done = others.join(other_out.filter(F.col("reason").isin("updated", "deleted")).select("seq"), "seq", "left_semi")
    deleted = done.filter(F.col("kind") == F.lit("delete_role")).select("role_id").distinct()
    renames = done.filter(F.col("kind") == F.lit("update_role"))
    role_updates = renames.groupBy("role_id").agg(
        F.max_by(trim_unicode(F.col("name")), F.when(F.col("name").isNotNull(), F.col("seq"))).alias("new_name"),
        F.max_by("description", F.when(F.col("description").isNotNull(), F.col("seq"))).alias("new_description"))
    roles = (snap.roles.join(deleted.select(F.col("role_id").alias("id")), "id", "left_anti")
             .join(role_updates.withColumnRenamed("role_id", "id"), "id", "left")
             .select("id", F.coalesce("new_name", "name").alias("name"),
                     F.coalesce("new_description", "description").alias("description"), "created_at")
             .unionByName(new_roles.select("id", "name", "description", F.col("ts").alias("created_at"))))

    # Permission sets: the last whole-set command per role, then later adds and removes per pair.
    def known(ids: Column) -> Column:
        return F.array_distinct(F.filter(F.coalesce(ids, F.array().cast("array<bigint>")), lambda x: x > 0))

    set_events = (done.filter(F.col("kind") == F.lit("set_role_permissions")).select("seq", "role_id", "permission_ids")
                  .unionByName(new_roles.select("seq", F.col("id").alias("role_id"), "permission_ids")))
    last_set = set_events.groupBy("role_id").agg(F.max("seq").alias("set_seq"))
    set_members = (set_events.join(last_set, "role_id").filter(F.col("seq") == F.col("set_seq"))
                   .select("role_id", "set_seq", F.explode(known(F.col("permission_ids"))).alias("pid"))
                   .join(known_ids, "pid", "left_semi"))
    toggles = (done.filter(F.col("kind").isin("add_role_permissions", "remove_role_permissions"))
               .select("seq", "role_id", (F.col("kind") == F.lit("add_role_permissions")).alias("add"),
                       F.explode(known(F.col("permission_ids"))).alias("pid"))
               .join(known_ids, "pid", "left_semi")
               .join(last_set, "role_id", "left")
               .filter(F.col("seq") > F.coalesce("set_seq", F.lit(NEVER)))
               .groupBy("role_id", "pid").agg(F.max_by("add", "seq").alias("held")))
    base_links = snap.role_permissions.select("role_id", F.col("permission_id").alias("pid"))
    untouched_roles = base_links.join(last_set.select("role_id"), "role_id", "left_anti")
    start = untouched_roles.unionByName(set_members.select("role_id", "pid"))
    links = (start.join(toggles.select("role_id", "pid"), ["role_id", "pid"], "left_anti")
             .unionByName(toggles.filter(F.col("held")).select("role_id", "pid"))
             .join(deleted, "role_id", "left_anti")
             .select("role_id", F.col("pid").alias("permission_id")))
    lifetimes = (snap.roles.select(F.col("id").alias("role_id"))
                 .join(done.filter(F.col("kind") == F.lit("delete_role")).groupBy("role_id")
                       .agg(F.min("seq").alias("died")), "role_id", "left")
                 .select("role_id", F.lit(NEVER).alias("born"), F.coalesce("died", F.lit(FOREVER)).alias("died"))
                 .unionByName(new_roles.select(F.col("id").alias("role_id"), F.col("seq").alias("born"),
                                               F.lit(FOREVER).alias("died"))))
    holder_ids = new_roles.select((-F.col("seq")).alias("holder"), F.col("id").alias("role_id"))
    steps = (resolved.filter(F.col("ok")).select("holder", F.col("seq").alias("start"), "name")
             .unionByName(initial.select("holder", F.lit(NEVER).alias("start"), "name")))
    following = last_before(steps.withColumn("back", -F.col("start")), ["holder"], ["back"], "start", "end")
    spans = (following.filter(F.col("name").isNotNull())
             .join(holder_ids, "holder", "left")
             .select(F.coalesce("role_id", "holder").alias("role_id"), "name", "start",
                     F.coalesce("end", F.lit(FOREVER)).alias("end")))
    return outcomes, snap.with_tables(
        roles=roles, role_permissions=links,
        user_roles=snap.user_roles.join(deleted, "role_id", "left_anti")), lifetimes, spans


def admin_command_batch(snap: Snapshot, commands: DataFrame) -> tuple[DataFrame, Snapshot]:
    """Replay the whole administrative log in seq order, all twelve kinds interleaved.

    Catalog and role commands do not depend on memberships or grants, so
    they are applied first, keeping the seq span in which every permission,
    role and role name exists. Membership and grant commands then resolve
    their role and permission references as they stand at their own seq, and
    deletions cascade at the end to memberships, role links and grants.
    Returns (outcomes (seq, status, reason), snapshot').
    """
    out_catalog, after_catalog, permission_spans = catalog_changes(snap, commands)
    out_roles, after_roles, role_spans, name_spans = role_changes(snap, commands)
    out_members, user_roles = membership_batch(snap, commands, role_spans, name_spans)
    out_grants, grants = direct_grant_batch(snap, commands, permission_spans)
    dead_roles = role_spans.filter(F.col("died") < F.lit(FOREVER)).select("role_id")
    dead_perms = permission_spans.filter(F.col("died") < F.lit(FOREVER)).select("permission_id")
    outcomes = (out_catalog.select("seq", "status", "reason")
                .unionByName(out_roles.select("seq", "status", "reason"))
                .unionByName(out_members.select("seq", "status", "reason"))
                .unionByName(out_grants.select("seq", "status", "reason")))
    return outcomes, snap.with_tables(
        permissions=after_catalog.permissions,
        roles=after_roles.roles,
        role_permissions=after_roles.role_permissions.join(dead_perms, "permission_id", "left_anti"),
        user_roles=user_roles.join(dead_roles, "role_id", "left_anti"),
        user_permissions=grants.join(dead_perms, "permission_id", "left_anti"))
