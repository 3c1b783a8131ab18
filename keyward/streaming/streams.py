"""Continuous jobs: request decisions, hourly outcome counts, failed-login bursts and session upkeep."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from keyward.functions.storage import read_or_empty, stored
from keyward.operators.decisions import SIGNING_KEY_DEFAULT, authorize_checked, checked_requests
from keyward.operators.sessions import (SESSION_COLUMNS, event_outcomes_from_facts, session_event_facts,
                                        sessions_from_facts)
from keyward.session import fresh_dir
from keyward.sources.snapshots import write_snapshot
from keyward.sources.tables import load_snapshot, read_table
from keyward.streaming.common import ALLOWED_LATENESS, drop_repeated, log_stream, new_rows, overwrite_batch, run_to_end

BURST_THRESHOLD = 5
# The columns of the decision sink that its readers use.
DECISIONS = StructType([StructField("request_id", LongType()), StructField("ts", TimestampNTZType()),
                        StructField("client_ip", StringType()), StructField("status", IntegerType()),
                        StructField("reason", StringType()), StructField("user_id", LongType()),
                        StructField("day", DateType())])


def _decide_stream(spark: SparkSession, base_dir: str, target: str, key: str, on_batch=None,
                   max_files_per_trigger: int | None = None) -> None:
    """Decide every new request of the log, writing decisions under ``target/decisions``.

    The grant and session tables are reloaded for every micro-batch, so
    changes to them apply to the next requests decided. A micro-batch is written
    when its tokens are checked, so each token is checked only once.
    """
    requests = log_stream(spark, base_dir, "access_requests", max_files_per_trigger)

    def decide(batch: DataFrame, batch_id: int) -> None:
        snap = load_snapshot(spark, base_dir)
        fresh = new_rows(batch, batch_id, "request_id", f"{target}/decisions", DECISIONS)
        checked = stored(checked_requests(fresh, key), "checked-requests")
        earliest = checked.agg(F.min("ts")).first()[0]
        decided = authorize_checked(snap, checked, sessions_from=earliest, narrow=True).withColumn("day", F.to_date("ts"))
        overwrite_batch(decided, f"{target}/decisions", batch_id, ["day"])
        if on_batch is not None:
            written = spark.read.schema(decided.schema).parquet(f"{target}/decisions/batch_id={batch_id}")
            on_batch(written, batch_id)

    run_to_end(requests.writeStream.foreachBatch(decide), f"{target}/_checkpoint")


def authorize_request_stream(spark: SparkSession, base_dir: str, key: str = SIGNING_KEY_DEFAULT,
                             out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Decide requests as they arrive, exactly once each; returns the decision sink's contents.

    Rerunning with the same ``out_dir`` resumes from its checkpoint and
    decides only requests not seen before.
    """
    target = out_dir or fresh_dir(spark, "decision-stream")
    _decide_stream(spark, base_dir, target, key, max_files_per_trigger=max_files_per_trigger)
    return read_or_empty(spark, f"{target}/decisions", DECISIONS).select("request_id", "status", "reason", "user_id")


COUNTS = StructType([StructField("window_start", TimestampNTZType()), StructField("status", IntegerType()),
                     StructField("requests", LongType()), StructField("accounts", LongType()),
                     StructField("clients", LongType()), StructField("batch_id", IntegerType())])
WINDOWS = StructType([StructField("email", StringType()), StructField("window_start", TimestampNTZType()),
                      StructField("window_end", TimestampNTZType()), StructField("failures", LongType()),
                      StructField("known_account", BooleanType()), StructField("batch_id", IntegerType())])


def _hour(ts) -> F.Column:
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def request_outcome_stream(spark: SparkSession, base_dir: str, key: str = SIGNING_KEY_DEFAULT,
                           out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counts of decisions per status, kept current as requests arrive.

    After each micro-batch, the hours it touched are recounted exactly from
    the decisions written so far (reading only those days' partitions), and
    the new counts are written under that batch's id; the current value of an
    hour is the one from the latest batch that touched it.
    """
    target = out_dir or fresh_dir(spark, "outcome-stream")

    def recount(decided: DataFrame, batch_id: int) -> None:
        touched = decided.select(_hour(F.col("ts")).alias("window_start"), "day").distinct()
        days = [r.day for r in touched.select("day").distinct().collect()]
        history = read_or_empty(spark, f"{target}/decisions", DECISIONS).filter(F.col("day").isin(days))
        counts = (history.withColumn("window_start", _hour(F.col("ts")))
                  .join(touched.select("window_start"), "window_start", "left_semi")
                  .groupBy("window_start", "status")
                  .agg(F.count_distinct("request_id").alias("requests"),
                       F.count_distinct("user_id").alias("accounts"),
                       F.count_distinct("client_ip").alias("clients")))
        overwrite_batch(counts, f"{target}/counts", batch_id)

    _decide_stream(spark, base_dir, target, key, recount, max_files_per_trigger)
    counts = read_or_empty(spark, f"{target}/counts", COUNTS)
    latest = counts.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    return counts.join(latest, ["window_start", "batch_id"]).select(
        "window_start", F.col("status").cast("int"), *[F.col(c).cast("bigint") for c in ("requests", "accounts",
                                                                                             "clients")])


def failed_login_bursts(spark: SparkSession, base_dir: str, threshold: int = BURST_THRESHOLD,
                        out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Emails with at least ``threshold`` failed logins in a ten-minute window of event time.

    A watermarked streaming aggregation in update mode: each micro-batch
    writes the windows it changed, and the current count of a window is the
    one from the latest batch that changed it. Events up to six hours late
    still count; repeated deliveries count once.
    """
    target = out_dir or fresh_dir(spark, "login-bursts")
    users = read_table(spark, base_dir, "users").groupBy("email").agg(
        F.min_by(F.struct("id", "is_active"), "id").alias("account"))
    events = drop_repeated(log_stream(spark, base_dir, "auth_events", max_files_per_trigger), "event_id",
                           ALLOWED_LATENESS)
    logins = events.filter(F.col("kind") == F.lit("login")).join(users, "email", "left")
    failed = logins.filter(F.col("account").isNull()
                           | (F.coalesce("account.is_active", F.lit(False))
                              & ~F.coalesce("password_ok", F.lit(False))))
    windows = (failed.groupBy(F.window("event_time", "10 minutes"), "email",
                              F.col("account").isNotNull().alias("known_account"))
               .agg(F.count(F.lit(1)).alias("failures")))

    def keep(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch.select(
            "email", F.col("window.start").cast("timestamp_ntz").alias("window_start"),
            F.col("window.end").cast("timestamp_ntz").alias("window_end"), "failures", "known_account"),
            f"{target}/windows", batch_id)

    run_to_end(windows.writeStream.outputMode("update").foreachBatch(keep), f"{target}/_checkpoint")
    written = read_or_empty(spark, f"{target}/windows", WINDOWS)
    latest = F.row_number().over(Window.partitionBy("email", "window_start").orderBy(F.col("batch_id").desc()))
    return (written.withColumn("rank", latest).filter(F.col("rank") == 1)
            .filter(F.col("failures") >= threshold)
            .select("email", "window_start", "window_end", F.col("failures").cast("bigint"), "known_account"))


FACT_BUCKETS = 64
OUTCOMES = StructType([StructField("event_id", LongType()), StructField("kind", StringType()),
                       StructField("outcome", StringType())])
ENDINGS = StructType([StructField("token_hash", StringType()), StructField("event_id", LongType())])


def _bucket(col: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(FACT_BUCKETS))


def _in_buckets(store: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    """Rows of a bucketed fact store whose ``col`` is among ``keys``, reading only the needed buckets."""
    buckets = [r[0] for r in keys.select(_bucket(col)).distinct().collect()]
    needed = store.filter(F.col("bucket").isin(buckets))
    # Where nothing was filed before, as in a first micro-batch, the keys needn't be shuffled.
    return needed.limit(0) if needed.isEmpty() else needed.join(keys, col, "left_semi")


def _follow_sessions(spark: SparkSession, base_dir: str, target: str, key: str, update,
                     max_files_per_trigger: int | None = None) -> None:
    """Hand ``update`` what each micro-batch of authentication events can affect.

    Each micro-batch turns its events into token-free facts and files them in two
    bucketed stores, by digest and by account. Affected are the digests it
    touches and every digest of the accounts it touches; for those digests, every
    competing login and the deletions of every account involved are read from the
    needed buckets of earlier micro-batches only. A repeated delivery replaces the
    facts of the earlier one, however late it arrives. ``update`` gets the affected digests, their initial
    sessions, the facts about them, and the batch id.
    """
    events = log_stream(spark, base_dir, "auth_events", max_files_per_trigger)
    initial = read_table(spark, base_dir, "sessions")

    def apply(batch: DataFrame, batch_id: int) -> None:
        users = read_table(spark, base_dir, "users")
        # The facts feed several writes and lookups; compute them once.
        facts = stored(session_event_facts(users, batch.dropDuplicates(["event_id"]), key), "event-facts")
        for name, col in (("facts_by_digest", "token_hash"), ("facts_by_account", "user_id")):
            filed = facts.filter(F.col(col).isNotNull()).withColumn("bucket", _bucket(col)).repartition("bucket")
            overwrite_batch(filed, f"{target}/{name}", batch_id, ["bucket"])
        filed_schema = StructType([*facts.schema, StructField("bucket", IntegerType()), StructField("batch_id", LongType())])
        by_digest, by_account = (
            spark.read.schema(filed_schema).parquet(f"{target}/{name}").filter(F.col("batch_id") != batch_id)
            .select(*filed_schema.names) for name in ("facts_by_digest", "facts_by_account"))

        touched_users = facts.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
        own = _in_buckets(by_account, touched_users, "user_id").drop("bucket")
        digests = (facts.select("token_hash").unionByName(own.select("token_hash"))
                   .filter(F.col("token_hash").isNotNull())
                   .unionByName(initial.join(touched_users, "user_id", "left_semi").select("token_hash"))
                   .distinct())
        # Written, so that the plans of later steps start from these rows instead of repeating how they came about.
        digests = stored(digests, "digests")
        on_digests = _in_buckets(by_digest, digests, "token_hash").drop("bucket")
        base = stored(initial.join(digests, "token_hash", "left_semi"), "affected-sessions")
        involved = (on_digests.select("user_id").unionByName(base.select("user_id"))
                    .unionByName(touched_users).filter(F.col("user_id").isNotNull()).distinct())
        deletions = (_in_buckets(by_account, involved, "user_id")
                     .filter(F.col("kind") == F.lit("account_deleted")).drop("bucket"))
        earlier = (_latest(own.unionByName(on_digests).unionByName(deletions).distinct(), "event_id")
                   .join(facts.select("event_id"), "event_id", "left_anti").select(*facts.columns))
        update(digests, base, facts.unionByName(stored(earlier, "earlier-events")), batch_id)

    run_to_end(events.writeStream.foreachBatch(apply), f"{target}/_checkpoint")


def _latest(rows: DataFrame, key: str) -> DataFrame:
    """The rows that the latest micro-batch to write each ``key`` gave it."""
    latest = F.max("batch_id").over(Window.partitionBy(key))
    return rows.withColumn("latest", latest).filter(F.col("batch_id") == F.col("latest")).drop("latest")


def _written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_or_empty(spark, path, StructType([*schema, StructField("batch_id", IntegerType())]))


def session_event_stream(spark: SparkSession, base_dir: str, key: str = SIGNING_KEY_DEFAULT,
                         out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the sessions table current from the authentication event stream.

    Each micro-batch recomputes only the sessions it can affect and writes them
    under its id. Events apply in event-time order, so a logout that arrives
    before its login still ends that session, and a late deletion revokes
    sessions opened after it. When all available events are applied, the whole
    current table is written as a snapshot folder of its own,
    ``tables/<run>``, which any reader can load; earlier ones stay as they are.
    """
    target = out_dir or fresh_dir(spark, "session-stream")
    initial = read_table(spark, base_dir, "sessions").select(*SESSION_COLUMNS)
    top_id = initial.agg(F.max("id")).first()[0] or 0

    def update(digests: DataFrame, base: DataFrame, facts: DataFrame, batch_id: int) -> None:
        recomputed = sessions_from_facts(base, facts, top_id)
        changed = digests.join(recomputed, "token_hash", "left")
        overwrite_batch(changed.select(*SESSION_COLUMNS), f"{target}/changes", batch_id)

    _follow_sessions(spark, base_dir, target, key, update, max_files_per_trigger)
    # The sessions as given count as older than any change. A change without an id says that there is no session.
    versions = initial.withColumn("batch_id", F.lit(-1)).unionByName(
        _written(spark, f"{target}/changes", initial.schema).withColumn("changed", F.lit(True)), allowMissingColumns=True)
    current = _latest(versions, "token_hash").filter("changed IS NULL OR id IS NOT NULL").select(*SESSION_COLUMNS)
    return write_snapshot({"sessions": current}, f"{target}/tables/{uuid.uuid4().hex}")["sessions"]


def session_event_stream_outcomes(spark: SparkSession, base_dir: str, key: str = SIGNING_KEY_DEFAULT,
                                  out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tell for every authentication event whether it was applied to the sessions, and if not, why.

    An older event that arrives later can revise what was said before: a
    micro-batch writes the outcomes of all events it can affect, and for every
    affected session the event that ended it. The latest word on each counts, so
    the result is the same whatever order the events arrive in.
    """
    target = out_dir or fresh_dir(spark, "session-outcomes")

    def update(digests: DataFrame, base: DataFrame, facts: DataFrame, batch_id: int) -> None:
        outcomes, endings = event_outcomes_from_facts(base, facts)
        overwrite_batch(outcomes, f"{target}/outcomes", batch_id)
        overwrite_batch(digests.join(endings, "token_hash", "left"), f"{target}/endings", batch_id)

    _follow_sessions(spark, base_dir, target, key, update, max_files_per_trigger)
    outcomes = _latest(_written(spark, f"{target}/outcomes", OUTCOMES).filter(F.col("event_id").isNotNull()), "event_id")
    ended = (_latest(_written(spark, f"{target}/endings", ENDINGS), "token_hash").filter(F.col("event_id").isNotNull())
             .groupBy("event_id").agg(F.count("*").alias("ended")))
    return outcomes.join(ended, "event_id", "left").select(
        "event_id", "kind", "outcome", F.coalesce("ended", F.lit(0)).cast("bigint").alias("sessions_invalidated"))
