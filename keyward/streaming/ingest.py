"""Turning the raw logs into clean tables: one row per id, raw tokens replaced by digests, partitioned by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.functions.dedup import one_per_delivery
from keyward.functions.storage import read_or_empty
from keyward.functions.tokens import bearer_token, header_scheme, token_digest
from keyward.session import fresh_dir
from keyward.sources.tables import read_table
from keyward.streaming.common import log_stream, new_rows, overwrite_batch, run_to_end

LATE_AFTER_MINUTES = 10


def clean_requests(requests: DataFrame) -> DataFrame:
    """One row per request: logged fields, header scheme, token digest and a lateness flag; no raw header."""
    header = F.col("authorization")
    cleaned = requests.select(
        "request_id", "ts", "logged_at", "client_ip", "method", "path", "gate", "resource", "action",
        header_scheme(header).alias("scheme"),
        token_digest(bearer_token(header)).alias("token_digest"),
        (F.col("logged_at") > F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(LATE_AFTER_MINUTES)))
        .alias("late"))
    return one_per_delivery(cleaned)


def request_log_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean request table partitioned by request date and return it read back.

    Rerunning over the same input into the same ``out_dir`` replaces the
    table with identical content.
    """
    target = out_dir or fresh_dir(spark, "requests")
    cleaned = clean_requests(read_table(spark, base_dir, "access_requests")).withColumn("day", F.to_date("ts"))
    cleaned.write.mode("overwrite").partitionBy("day").parquet(target)
    return spark.read.schema(cleaned.schema).parquet(target).drop("day")


def clean_events(events: DataFrame) -> DataFrame:
    return events.select("event_id", "ts", "logged_at", "kind", "email", "password_ok", "user_id",
                         token_digest(F.col("token")).alias("token_digest"))


def auth_event_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the authentication events into a clean table partitioned by event date.

    An event is written once, however late it or a repetition of it arrives:
    each micro-batch leaves out the events that are in the table already, and
    replaces what an earlier attempt of the same batch wrote. Progress is kept
    in the checkpoint under ``out_dir``.
    """
    target = out_dir or fresh_dir(spark, "auth-events")
    cleaned = clean_events(log_stream(spark, base_dir, "auth_events", max_files_per_trigger))
    schema = cleaned.withColumn("day", F.to_date("ts")).schema

    def keep(batch: DataFrame, batch_id: int) -> None:
        fresh = new_rows(batch, batch_id, "event_id", f"{target}/table", schema)
        overwrite_batch(fresh.withColumn("day", F.to_date("ts")), f"{target}/table", batch_id, ["day"])

    run_to_end(cleaned.writeStream.foreachBatch(keep), f"{target}/_checkpoint")
    return read_or_empty(spark, f"{target}/table", schema).select(*cleaned.columns)
