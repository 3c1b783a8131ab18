"""Join helpers.

Small catalog tables (roles, permissions, role links) are broadcast so that
joins against the large, skewed membership and request tables never shuffle on
a hot key. A table is broadcast only after its row count is checked against a
bound; beyond the bound the plain DataFrame is returned and Spark plans a
shuffle join, with adaptive execution splitting any skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest catalog table, in rows, that is broadcast to every executor. Catalog
# rows are narrow (ids, names, short descriptions), so this stays in the tens
# of megabytes; wider tables pass their own, smaller bound.
BROADCAST_MAX_ROWS = 100_000
# Protected records carry bodies of up to a few thousand characters.
RECORDS_BROADCAST_MAX_ROWS = 20_000

_checked: dict[int, bool] = {}


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; counts at most max_rows + 1 rows.

    The answer is remembered per plan and set of input files, so a table
    rewritten with new files is counted again.
    """
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    small = _checked.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _checked[key] = small
    return small


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def salted_join(big: DataFrame, wide: DataFrame, key: str, buckets: int) -> DataFrame:
    """Equi-join on a low-cardinality ``key`` without one task per key value.

    Rows of ``wide`` get a salt from a hash of all their columns; each row of
    ``big`` is repeated once per salt, so every (key, salt) pair is its own
    join partition. The output is the same as the plain join.
    """
    salted = wide.withColumn("__salt", F.pmod(F.xxhash64(*wide.columns), F.lit(buckets)))
    spread_big = big.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return spread_big.join(salted, [key, "__salt"]).drop("__salt")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame over the cluster when it arrives in fewer partitions than cores.

    A log written as one large file or row group is read by a single task;
    CPU-heavy per-row work (token decoding, HMAC) would then run on one core.
    When the input already has at least as many partitions as the default
    parallelism this is a no-op, so large inputs pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
