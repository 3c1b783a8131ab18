"""Writing snapshot folders safely.

A snapshot folder holds one Parquet dataset per table, named like the input
folders (``users.parquet``, ...), and a ``_manifest`` dataset written last
that lists the tables with their row counts. Readers treat a folder without
a manifest as incomplete. Inputs are never overwritten: every run writes to a
new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.sources.tables import table_path

MANIFEST = "_manifest"


def write_table(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write one table into a snapshot folder and return it read back with its declared schema.

    Sessions are partitioned by the calendar date of expires_at, so retention
    and live-session filters on expiry prune whole partitions.
    """
    path = table_path(out_dir, name)
    writer = df.write.mode("errorifexists")
    if name == "sessions":
        writer = (df.withColumn("expires_on", F.to_date("expires_at"))
                  .write.mode("errorifexists").partitionBy("expires_on"))
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_manifest(spark: SparkSession, out_dir: str, counts: dict[str, int]) -> None:
    """Mark a snapshot folder complete; call only after every table is written."""
    rows = [(name, int(n)) for name, n in sorted(counts.items())]
    (spark.createDataFrame(rows, "table_name STRING, rows BIGINT").coalesce(1)
     .write.mode("errorifexists").json(f"{out_dir.rstrip('/')}/{MANIFEST}"))


def write_snapshot(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write the given tables to a new snapshot folder, then its manifest; return the written tables."""
    written = {name: write_table(df, out_dir, name) for name, df in tables.items()}
    if written:
        spark = next(iter(written.values())).sparkSession
        write_manifest(spark, out_dir, {name: df.count() for name, df in written.items()})
    return written


def is_complete(spark: SparkSession, out_dir: str) -> bool:
    """True when the folder's manifest exists, i.e. every table was written."""
    try:
        spark.read.schema("table_name STRING, rows BIGINT").json(f"{out_dir.rstrip('/')}/{MANIFEST}").limit(1).collect()
        return True
    except Exception:
        return False


def load_written_snapshot(spark: SparkSession, folder: str, base_dir: str | None = None):
    """Load a snapshot folder written by keyward, refusing one whose manifest is missing.

    Tables the folder does not hold (a batch writes only what it changed) are
    taken from ``base_dir`` when given.
    """
    from dataclasses import fields

    from keyward.sources.tables import Snapshot, read_table

    if not is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} has no manifest: the run that wrote it did not finish")
    listed = {r.table_name for r in spark.read.schema("table_name STRING, rows BIGINT")
              .json(f"{folder.rstrip('/')}/{MANIFEST}").collect()}
    tables = {}
    for f in fields(Snapshot):
        if f.name in listed:
            tables[f.name] = read_table(spark, folder, f.name)
        elif base_dir is not None:
            tables[f.name] = read_table(spark, base_dir, f.name)
        else:
            raise FileNotFoundError(f"{folder} does not hold table {f.name}")
    return Snapshot(**tables)
