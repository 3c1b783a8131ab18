"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyward.functions.storage import read_or_empty
from keyward.sources.schemas import ALL_TABLES

# How late an event may arrive, after its own timestamp, and still be counted.
ALLOWED_LATENESS = "6 hours"


def log_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one log dataset of ``base_dir`` in arrival order, with its declared schema.

    The dataset may be a single Parquet file or a folder of files; a glob
    with a one-character class matches either. Watermarks need TIMESTAMP
    event times, converted from the naive UTC log times through the session
    time zone, so the session is pinned to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.readStream.schema(ALL_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]")


def with_event_time(df: DataFrame, col: str = "ts") -> DataFrame:
    """Add ``event_time``, the naive UTC timestamp as a TIMESTAMP, which watermarks require."""
    return df.withColumn("event_time", F.col(col).cast("timestamp"))


def new_rows(batch: DataFrame, batch_id: int, key: str, sink: str, schema: StructType) -> DataFrame:
    """Rows of a micro-batch whose ``key`` no earlier batch has written to ``sink``, one for each key.

    The sink is partitioned by ``day``, the date of ``ts``. Repeated deliveries
    are equal rows, so only the days in the batch are read, however late its
    rows are. What this batch wrote in an earlier attempt doesn't count.
    """
    days = [row.day for row in batch.select(F.to_date("ts").alias("day")).distinct().collect()]
    written = read_or_empty(batch.sparkSession, sink, StructType([*schema, StructField("batch_id", LongType())]))
    dated = F.col("day").isin([day for day in days if day is not None])
    seen = written.filter((dated | F.col("day").isNull()) & (F.col("batch_id") != batch_id)).select(key)
    return batch.dropDuplicates([key]).join(seen, key, "left_anti")


def drop_repeated(df: DataFrame, key: str, horizon: str) -> DataFrame:
    """Drop repeated deliveries of ``key`` that arrive within ``horizon`` of event time.

    The same watermark also bounds any later windowed aggregation: rows older
    than the watermark when they arrive are dropped. Only for windows whose
    lateness is bounded anyway.
    """
    return with_event_time(df).withWatermark("event_time", horizon).dropDuplicatesWithinWatermark([key])


def run_to_end(writer, checkpoint: str) -> None:
    """Start a stream that processes everything available, then stops; progress is saved in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def overwrite_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch under ``path/batch_id=<id>``, replacing an earlier attempt of the same batch."""
    target = f"{path.rstrip('/')}/batch_id={batch_id}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
