"""Who held what when: grants as spans of time, derived from the administrative command log.

A replay of the log tells which commands succeeded. From these and the starting
tables come spans of marks: ``start`` is the mark of the command that gave a
membership, grant, role link or role name, and ``end`` that of the command that took it
away. A mark is the command's time or its seq. Something is in force at mark x if
``start <= x < end``.

Spans of one account are gathered into arrays, which are as long as its grants changed
often. Spans of roles are grouped by what they open (a permission or the admin gate)
and broadcast within the usual bound, so a log is joined with the accounts' arrays
alone, once, and never multiplied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyward.functions.joins import bounded_broadcast
from keyward.functions.storage import stored
from keyward.operators.admin import FOREVER, NEVER, catalog_changes, direct_grant_batch, membership_batch, role_changes
from keyward.operators.ordering import last_before
from keyward.sources.tables import Snapshot


@dataclass(frozen=True)
class GrantHistory:
    """``accounts``: user_id, memberships (role_id, start, end), grants (resource, action, start, end).
    ``routes``: gate, resource, action and the roles (role_id, start, end) that open them; the admin gate has
    neither resource nor action."""

    accounts: DataFrame
    routes: DataFrame


def micros(ts: Column) -> Column:
    """A time as a mark."""
    return F.unix_micros(ts.cast("timestamp"))


def in_time_order(commands: DataFrame) -> DataFrame:
    """Commands renumbered in (ts, seq) order, with their time as ``mark``.

    The rows are sorted over all partitions, so numbers that rise within and
    between partitions rise with the order; they are written once.
    """
    ordered = commands.withColumn("mark", micros(F.col("ts"))).orderBy("ts", "seq")
    return stored(ordered.withColumn("seq", F.monotonically_increasing_id()), "ordered-commands")


def spans(held: DataFrame, changes: DataFrame, a: str, b: str) -> DataFrame:
    """When each pair is held: columns a, b, start, end.

    ``held`` has the pairs held at first, ``changes`` the columns seq, mark, a,
    b and add. Every addition lasts until the next removal of its pair;
    additions that end together are one span. Pairs that no change names
    take no part in the scan.
    """
    touched = changes.select(a, b).distinct()
    first = held.select(a, b).distinct().join(touched.withColumn("touched", F.lit(True)), [a, b], "left")
    never, forever = F.lit(NEVER), F.lit(FOREVER)
    events = first.where("touched").select(a, b, (-never).alias("back"), never.alias("mark"), F.lit(True).alias("add"))
    events = events.unionByName(changes.select(a, b, (-F.col("seq")).alias("back"), "mark", "add"))
    events = events.withColumn("removed", F.when(~F.col("add"), F.col("mark")))
    # Read backwards, the removal that comes next is the one met last.
    added = last_before(events, [a, b], ["back"], "removed", "end").where("add")
    found = added.groupBy(a, b, F.coalesce("end", forever).alias("end")).agg(F.min("mark").alias("start"))
    return (first.where("touched IS NULL").select(a, b, never.alias("start"), forever.alias("end"))
            .unionByName(found.where("start < end").select(a, b, "start", "end")))


def _within(frame: DataFrame, life: DataFrame, key: str) -> DataFrame:
    """Cut spans to the spans (start, end) in which the thing they refer to exists."""
    life = life.withColumnsRenamed({"start": "born", "end": "died"})
    return (frame.join(bounded_broadcast(life), key)
            .withColumn("start", F.greatest("start", "born")).withColumn("end", F.least("end", "died"))
            .drop("born", "died").where("start < end"))


def _link_changes(commands: DataFrame, outcomes: DataFrame, links: DataFrame) -> DataFrame:
    """Role links given or taken by successful commands: seq, mark, role_id, permission_id, add.

    A command that sets all permissions of a role takes those that it doesn't name.
    """
    done = (outcomes.where("status < 300").select("seq", "role_id").join(commands.select("seq", "mark", "kind", "permission_ids"), "seq")
            .withColumn("ids", F.array_distinct(F.filter(F.coalesce("permission_ids", F.array().cast("array<bigint>")), lambda x: x > 0))))
    one_by_one = (done.where(F.col("kind").isin("add_role_permissions", "remove_role_permissions", "set_role_permissions", "create_role"))
                  .select("seq", "mark", "role_id", F.explode("ids").alias("permission_id"),
                          (F.col("kind") != "remove_role_permissions").alias("add")))
    known = links.select("role_id", "permission_id").union(one_by_one.select("role_id", "permission_id")).distinct()
    taken = (done.where("kind = 'set_role_permissions'").join(known, "role_id")
             .where(~F.array_contains("ids", F.col("permission_id")))
             .select("seq", "mark", "role_id", "permission_id", F.lit(False).alias("add")))
    return one_by_one.unionByName(taken)


def grant_history(snap: Snapshot, commands: DataFrame) -> GrantHistory:
    """Replay administrative commands, which carry a ``mark``, and return what was in force when."""
    _, _, permission_lives = catalog_changes(snap, commands)
    role_outcomes, _, role_lives, names = role_changes(snap, commands)
    permission_lives, role_lives, names = (stored(x, "lives") for x in (permission_lives, role_lives, names))
    member_outcomes, _ = membership_batch(snap, commands, role_lives, names)
    grant_outcomes, _ = direct_grant_batch(snap, commands, permission_lives)
    marks = commands.select("seq", "mark")

    def marked(frame: DataFrame, start: str, end: str) -> DataFrame:
        for column, new in ((start, "start"), (end, "end")):
            mark = marks.select(F.col("seq").alias(column), F.col("mark").alias(f"{new}_mark"))
            frame = (frame.join(mark, column, "left")
                     .withColumn(f"{new}_mark", F.coalesce(f"{new}_mark", F.col(column))).drop(column))
        return stored(frame.withColumnsRenamed({"start_mark": "start", "end_mark": "end"}), "marked")

    permissions = marked(permission_lives, "born", "died")
    roles = marked(role_lives, "born", "died").select("role_id", "start", "end")
    admin_names = marked(names, "start", "end").where(F.lower("name") == "admin").select("role_id", "start", "end")

    def changes(outcomes: DataFrame, key: str, adding: str) -> DataFrame:
        done = outcomes.where("status = 200").select("seq", "user_id", key)
        return done.join(commands.select("seq", "mark", (F.col("kind") == adding).alias("add")), "seq")

    memberships = _within(spans(snap.user_roles, changes(member_outcomes, "role_id", "assign_role"), "user_id", "role_id"),
                          roles, "role_id")
    grants = _within(spans(snap.user_permissions, changes(grant_outcomes, "permission_id", "grant_permission"),
                           "user_id", "permission_id"), permissions, "permission_id")
    link_changes = stored(_link_changes(commands, role_outcomes, snap.role_permissions), "link-changes")
    links = _within(_within(spans(snap.role_permissions, link_changes, "role_id", "permission_id"), permissions, "permission_id"),
                    roles, "role_id")
    opened = (links.select(F.lit("permission").alias("gate"), "resource", "action", "role_id", "start", "end")
              .unionByName(_within(admin_names, roles, "role_id").withColumn("gate", F.lit("admin")), allowMissingColumns=True))
    routes = opened.groupBy("gate", "resource", "action").agg(F.collect_set(F.struct("role_id", "start", "end")).alias("roles"))
    held = memberships.select("user_id", F.struct("role_id", "start", "end").alias("membership")).unionByName(
        grants.select("user_id", F.struct("resource", "action", "start", "end").alias("grant")), allowMissingColumns=True)
    accounts = held.groupBy("user_id").agg(F.collect_list("membership").alias("memberships"), F.collect_list("grant").alias("grants"))
    return GrantHistory(stored(accounts, "account-history"), stored(routes, "routes"))


def _in_force(span: Column, at: Column) -> Column:
    return (span["start"] <= at) & (at < span["end"])


def with_gate_result(rows: DataFrame, history: GrantHistory, at: Column, out: str = "passes") -> DataFrame:
    """Add whether each row's user_id passed its gate (gate, resource, action) at mark ``at``."""
    routes = history.routes.select(F.col("gate").alias("__gate"), F.coalesce("resource", F.lit("")).alias("__resource"),
                                   F.coalesce("action", F.lit("")).alias("__action"), F.col("roles").alias("__roles"))
    by_permission = F.col("gate") == "permission"
    opened = ((F.col("gate") == F.col("__gate")) & (F.when(by_permission, F.col("resource")).otherwise("") == F.col("__resource"))
              & (F.when(by_permission, F.col("action")).otherwise("") == F.col("__action")))
    accounts = history.accounts.select("user_id", F.col("memberships").alias("__memberships"), F.col("grants").alias("__grants"))
    joined = rows.withColumn("__at", at).join(accounts, "user_id", "left").join(bounded_broadcast(routes), opened, "left")
    now = F.col("__at")
    through_role = F.exists("__memberships", lambda held: _in_force(held, now) & F.exists(
        "__roles", lambda role: (role["role_id"] == held["role_id"]) & _in_force(role, now)))
    directly = by_permission & F.exists("__grants", lambda grant: (grant["resource"] == F.col("resource"))
                                        & (grant["action"] == F.col("action")) & _in_force(grant, now))
    passes = F.coalesce(through_role, F.lit(False)) | F.coalesce(directly, F.lit(False))
    return joined.withColumn(out, passes).drop("__at", "__memberships", "__grants", "__gate", "__resource", "__action", "__roles")


def historical_decisions(decided: DataFrame, snap: Snapshot, commands: DataFrame) -> DataFrame:
    """Decide requests on the grants in force at their own time: request_id, ts, status, reason, user_id, differs.

    ``decided`` has the decisions of a replay against the starting grants.
    Authentication doesn't depend on grants, so only requests that got as far as the gate are
    judged again. ``differs`` tells whether the status is another one.
    """
    history = grant_history(snap, in_time_order(commands))
    at_gate = F.col("reason").isin("ok", "forbidden")
    # Requests that failed before the gate get keys that match no account and hash evenly.
    keyed = decided.withColumns({"subject": F.col("user_id"), "user_id": F.when(at_gate, F.col("user_id")).otherwise(
        F.lit(NEVER) - F.abs(F.xxhash64("request_id") % (1 << 40)))})
    judged = with_gate_result(keyed, history, micros(F.col("ts")))
    reason = F.when(at_gate, F.when(F.col("passes"), F.lit("ok")).otherwise(F.lit("forbidden"))).otherwise(F.col("reason"))
    status = F.when(at_gate, F.when(F.col("passes"), F.lit(200)).otherwise(F.lit(403))).otherwise(F.col("status"))
    return judged.select("request_id", "ts", status.alias("status"), reason.alias("reason"), F.col("subject").alias("user_id"),
                         (status != F.col("status")).alias("differs"))


def privilege_changes(snap: Snapshot, commands: DataFrame, actors: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every administrative command with its issuer, whether the issuer was an admin by then, target and status.

    An issuer is an admin if an account that exists held an admin role after all commands of lower seq.
    """
    history = grant_history(snap, commands.withColumn("mark", F.col("seq")))
    users = snap.users.select("id", "email")
    issued = (commands.join(outcomes.select("seq", "status"), "seq", "left").join(actors.select("seq", "actor_id"), "seq", "left")
              .join(users.select(F.col("id").alias("actor_id"), F.col("email").alias("actor_email"), F.lit(True).alias("known")),
                    "actor_id", "left"))
    asked = issued.select("seq", F.col("actor_id").alias("user_id"), F.lit("admin").alias("gate"), F.lit("").alias("resource"),
                          F.lit("").alias("action")).where("user_id IS NOT NULL")
    standing = with_gate_result(asked, history, F.col("seq") - 1, "was_admin").select("seq", "was_admin")
    by_email = users.groupBy("email").agg(F.min("id").alias("by_email"))
    return (issued.join(standing, "seq", "left").join(by_email, "email", "left")
            .select("seq", "ts", "kind", "status", "actor_id", "actor_email",
                    F.coalesce(F.col("known") & F.col("was_admin"), F.lit(False)).alias("actor_is_admin"),
                    F.coalesce("user_id", "by_email").alias("target_user_id"), "role_id", "role_name", "permission_id",
                    "permission_ids", "resource", "action", "name"))
