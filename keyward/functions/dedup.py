"""Keeping one copy of repeatedly delivered log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_delivery(df: DataFrame) -> DataFrame:
    """Keep one row of each set of repeated deliveries.

    Repeated deliveries of a request or event are identical rows, so a
    full-row distinct keeps exactly one per id. It runs as a hash
    aggregation that combines map-side, so even an id delivered many times
    sends at most one row per task to the shuffle. (Keeping the first row per
    id instead would need a sort-based aggregation over the string columns.)
    Project the columns a job needs before calling this, so the shuffle
    carries only those.
    """
    return df.distinct()


def first_delivery(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep the earliest-arriving row per ``key`` (by ``order``), as a window step.

    Use this instead of a distinct when later filters test columns computed
    from expensive expressions: Catalyst does not push such filters below a
    window, so the expressions are evaluated once per row in the projection
    that defines them instead of being inlined into every filter. Spark plans
    ``row_number() = 1`` with a partial group limit before the shuffle, so a
    key delivered many times still sends at most one row per task.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last()))
    return df.withColumn("__delivery", rank).filter(F.col("__delivery") == 1).drop("__delivery")
