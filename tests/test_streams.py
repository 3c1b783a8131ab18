"""Streams equal their batch jobs, also when the log grows between a stop and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyward.operators.decisions import authorize_requests
from keyward.sources.schemas import ALL_TABLES, SNAPSHOT_TABLES
from keyward.sources.tables import load_snapshot, read_table
from keyward.streaming import ingest, streams
from tests import bruteforce


@pytest.fixture(scope="module")
def growing_log(spark, data_root):
    """A data folder whose request and event logs are folders of files, filled in two steps."""
    src = f"{data_root}/sf0.001"
    base = tempfile.mkdtemp(prefix="keyward-stream-test-")
    for name in SNAPSHOT_TABLES:
        read_table(spark, src, name).write.parquet(f"{base}/{name}.parquet")
    requests = read_table(spark, src, "access_requests")
    events = read_table(spark, src, "auth_events")
    # The log grows in arrival order: rows logged before mid-June come first, the rest
    # later, and a few early rows are delivered a second time in the later step.
    cut = F.lit("2025-06-15 00:00:00").cast("timestamp_ntz")
    first_req = requests.filter(F.col("logged_at") < cut)
    second_req = requests.filter(F.col("logged_at") >= cut).unionByName(first_req.limit(25))
    first_ev = events.filter(F.col("logged_at") < cut)
    second_ev = events.filter(F.col("logged_at") >= cut).unionByName(first_ev.limit(25))

    done = set()

    def add(step):
        if step in done:
            return
        done.add(step)
        req, ev = (first_req, first_ev) if step == 1 else (second_req, second_ev)
        req.repartition(2).write.mode("append").parquet(f"{base}/access_requests.parquet")
        ev.repartition(2).write.mode("append").parquet(f"{base}/auth_events.parquet")

    return base, src, add


def test_decision_stream_survives_restart_and_equals_batch(spark, growing_log):
    base, src, add = growing_log
    out = tempfile.mkdtemp(prefix="keyward-stream-out-")
    add(1)
    first = streams.authorize_request_stream(spark, base, out_dir=out, max_files_per_trigger=1).count()
    add(2)
    got = streams.authorize_request_stream(spark, base, out_dir=out, max_files_per_trigger=1)
    rows = got.collect()
    ids = [r.request_id for r in rows]
    assert first > 0 and len(ids) == len(set(ids))
    batch = authorize_requests(load_snapshot(spark, src), read_table(spark, src, "access_requests")).collect()
    assert {r.request_id: (r.status, r.reason, r.user_id) for r in rows} == {
        r.request_id: (r.status, r.reason, r.user_id) for r in batch}


def test_event_ingest_keeps_each_event_once_across_restart(spark, growing_log):
    base, src, add = growing_log
    add(1)
    add(2)
    out = tempfile.mkdtemp(prefix="keyward-ingest-out-")
    got = ingest.auth_event_ingest(spark, base, out_dir=out, max_files_per_trigger=1)
    again = ingest.auth_event_ingest(spark, base, out_dir=out, max_files_per_trigger=1)
    ids = [r.event_id for r in again.collect()]
    expected = read_table(spark, src, "auth_events").select("event_id").distinct().count()
    assert len(ids) == len(set(ids)) == expected == got.count()
    assert "token" not in again.columns


def test_outcome_stream_counts_equal_batch_counts(spark, growing_log):
    base, src, add = growing_log
    add(1)
    add(2)
    got = streams.request_outcome_stream(spark, base, max_files_per_trigger=2)
    decided = authorize_requests(load_snapshot(spark, src), read_table(spark, src, "access_requests"))
    want = (decided.groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("window_start"), "status")
            .agg(F.count_distinct("request_id").alias("requests"), F.count_distinct("user_id").alias("accounts"),
                 F.count_distinct("client_ip").alias("clients")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_event_outcomes_are_revised_by_older_events(spark, data_root):
    """Files arrive newest first, with a stop in between; the outcomes equal a replay in event order."""
    src, base = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="keyward-outcomes-")
    for name in SNAPSHOT_TABLES:
        read_table(spark, src, name).write.parquet(f"{base}/{name}.parquet")
    events, cut = read_table(spark, src, "auth_events"), F.lit("2025-06-15 00:00:00").cast("timestamp_ntz")
    out = tempfile.mkdtemp(prefix="keyward-outcomes-out-")
    for part in (events.filter(F.col("ts") >= cut), events.filter(F.col("ts") < cut).unionByName(events.limit(9))):
        part.coalesce(1).write.mode("append").parquet(f"{base}/auth_events.parquet")
        got = streams.session_event_stream_outcomes(spark, base, out_dir=f"{out}/outcomes").collect()
    want = bruteforce.session_event_outcomes(src)
    assert len(got) == len(want)
    assert {r.event_id: (r.kind, r.outcome, r.sessions_invalidated) for r in got} == want
    assert len({said for _, said, _ in want.values()}) > 5 and any(kind == "account_deleted" and n for kind, _, n in want.values())


@pytest.fixture
def late_log(spark, data_root):
    """Event files of one batch each, read by time: the later ones hold older rows and a repetition."""
    src = f"{data_root}/sf0.001"
    base = tempfile.mkdtemp(prefix="keyward-late-test-")
    for name in SNAPSHOT_TABLES:
        read_table(spark, src, name).write.parquet(f"{base}/{name}.parquet")
    logouts = read_table(spark, src, "auth_events").filter(F.col("kind") == F.lit("logout")).limit(1)
    requests = read_table(spark, src, "access_requests").limit(1)
    for number, day in ((1, "2025-06-20"), (2, "2025-06-21"), (3, "2025-06-01"), (1, "2025-06-20")):
        at = F.lit(f"{day} 08:00:00").cast("timestamp_ntz")
        logouts.withColumns({"event_id": F.lit(number).cast("bigint"), "ts": at}).write.mode("append").parquet(
            f"{base}/auth_events.parquet")
        requests.withColumns({"request_id": F.lit(number).cast("bigint"), "ts": at}).write.mode("append").parquet(
            f"{base}/access_requests.parquet")
    return base


def test_very_late_rows_count_once(spark, late_log):
    out = tempfile.mkdtemp(prefix="keyward-late-out-")
    for _ in range(2):
        events = ingest.auth_event_ingest(spark, late_log, f"{out}/events", max_files_per_trigger=1)
        assert sorted(r.event_id for r in events.collect()) == [1, 2, 3]
    decided = streams.authorize_request_stream(spark, late_log, out_dir=f"{out}/requests", max_files_per_trigger=1)
    assert sorted(r.request_id for r in decided.collect()) == [1, 2, 3]
    # The first batches hold only logouts, which concern no account.
    current = streams.session_event_stream(spark, late_log, out_dir=f"{out}/sessions", max_files_per_trigger=1)
    assert current.count() == read_table(spark, late_log, "sessions").count()


def test_streams_over_empty_logs_give_no_rows(spark, data_root):
    src, base = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="keyward-empty-log-")
    for name in SNAPSHOT_TABLES:
        read_table(spark, src, name).write.parquet(f"{base}/{name}.parquet")
    for name in ("access_requests", "auth_events"):
        read_table(spark, src, name).limit(0).write.parquet(f"{base}/{name}.parquet")
    for stream in (streams.authorize_request_stream, streams.request_outcome_stream, streams.failed_login_bursts,
                   streams.session_event_stream_outcomes):
        assert stream(spark, base).count() == 0


def test_event_repeated_after_its_account_changed_has_one_outcome(spark):
    base, out = tempfile.mkdtemp(prefix="keyward-repeated-"), tempfile.mkdtemp(prefix="keyward-repeated-out-")
    at = F.lit("2025-06-01 08:00:00").cast("timestamp_ntz")

    def write(name, mode="overwrite", **values):
        # Made-up accounts and tokens.
        row = spark.range(1).select(*(F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
                                      for field in spark.createDataFrame([], ALL_TABLES[name]).schema))
        for column in {"ts", "logged_at"} & set(row.columns):
            row = row.withColumn(column, at)
        row.where("coalesce(id, 1) > 0" if "id" in row.columns else "true").write.mode(mode).parquet(f"{base}/{name}.parquet")

    write("sessions", id=0)
    for active, outcome in ((True, "applied"), (False, "account_inactive")):
        write("users", id=7, email="ann@example.org", is_active=active)
        write("auth_events", "append", event_id=1, kind="login", email="ann@example.org", password_ok=True, token="made up")
        got = streams.session_event_stream_outcomes(spark, base, out_dir=out).collect()
        assert [(r.event_id, r.outcome) for r in got] == [(1, outcome)]
