"""Tracing refreshed sessions back to the login they stem from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions.storage import stored


def trace_origins(links: DataFrame) -> DataFrame:
    """Follow parents to the end of every chain: node, origin, hops.

    ``links`` holds each node once, with its parent or NULL. A parent that is not
    listed ends the chain. Every pass doubles the distance that a node has looked
    ahead, so a chain of a million links takes 20 passes. Chains that bite their
    own tail raise a ValueError.
    """
    known = links.select("node", F.coalesce("parent", "node").alias("origin"),
                         F.when(F.col("parent").isNull(), 0).otherwise(1).cast("bigint").alias("hops"))
    known = stored(known, "origins")
    total = known.count()
    while True:
        ahead = known.select(F.col("node").alias("origin"), F.col("origin").alias("next"), F.col("hops").alias("more"))
        known = stored(known.join(ahead, "origin", "left").select(
            "node", F.coalesce("next", "origin").alias("origin"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
            (F.coalesce("more", F.lit(0)) > 0).alias("moved")), "origins")
        moved, longest = known.agg(F.bool_or("moved"), F.max("hops")).first()
        if not moved or longest == 0:
            return known.drop("moved")
        if longest > total:
            raise ValueError("a session descends from itself")


def session_lineage(issues: DataFrame) -> DataFrame:
    """The login behind every refreshed session, so that all sessions of a stolen login can be ended.

    ``issues`` holds each login and refresh that issued a token once: event_id,
    user_id, kind and parent_event_id, the event whose token was presented. One row
    per refresh: the first event of its chain, whether that is a login, the number
    of steps to it, and whether another refresh presented the same token.
    """
    issues = stored(issues.select("event_id", "user_id", "kind", "parent_event_id"), "issues")
    refreshes = issues.filter(F.col("kind") == F.lit("refresh"))
    origins = trace_origins(issues.select(F.col("event_id").alias("node"), F.col("parent_event_id").alias("parent")))
    uses = refreshes.groupBy("parent_event_id").agg(F.count("*").alias("uses")).filter("parent_event_id IS NOT NULL")
    logins = issues.filter(F.col("kind") == F.lit("login")).select(F.col("event_id").alias("origin"), F.lit(True).alias("login"))
    return (refreshes.join(origins.withColumnRenamed("node", "event_id"), "event_id")
            .join(stored(uses, "uses"), "parent_event_id", "left").join(logins, "origin", "left")
            .select("event_id", "user_id", "parent_event_id", F.col("origin").alias("origin_event_id"),
                    F.col("login").isNotNull().alias("from_login"), "hops",
                    (F.coalesce("uses", F.lit(0)) > 1).alias("reused")))
