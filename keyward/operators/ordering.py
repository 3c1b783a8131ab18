"""Sequential semantics for batches of commands, computed with set operations.

Commands carry a unique ``seq`` and must behave as if applied one by one. Most
outcomes depend only on the history of one key (a pair held or not, an id
present or not) and are computed with per-key aggregates. Unique names are
harder: a rename frees one name and claims another, so whether a claim
succeeds depends on other keys' history. ``resolve_name_claims`` handles that
exactly by fixpoint iteration: every command depends only on earlier ones, so
starting from "every claim succeeds" and re-deciding all claims from the
previous decisions converges after as many passes as the longest chain of
dependent claims (in practice two or three). Passes go on until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyward.functions.storage import stored


def _ranged(df: DataFrame, columns: list[str], parts: int) -> DataFrame:
    """Range-partitioned rows with the number of their partition, written and read back."""
    ranges = df.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in columns])
    return stored(ranges.withColumn("__part", F.spark_partition_id()), "ranges")


def last_before(df: DataFrame, key: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the latest non-NULL ``value`` among rows of the same key strictly earlier in ``order``.

    A segmented scan that never puts one key in one task. Rows are range
    partitioned on (key, order), so a key holding a third of all rows spans
    many partitions; each partition scans its own slice, and the last value
    of every (partition, key) slice, a table of at most keys + partitions
    rows, is carried into the following slices of the same key. ``order``
    must be unique within a key. The partitioned rows are written once, since
    range borders are sampled anew, and may differ, each time they are computed.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _ranged(df, key + order, parts)
    ordering = [F.col(c).asc_nulls_first() for c in order]
    local_w = Window.partitionBy("__part", *key).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("__local", F.last(value, ignorenulls=True).over(local_w))
    rank = F.struct(*[F.col(c) for c in order])
    tails = ranged.groupBy("__part", *key).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), rank)).alias("__tail"))
    carry_w = Window.partitionBy(*key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.withColumn("__carry", F.last("__tail", ignorenulls=True).over(carry_w)).drop("__tail")
    return (scanned.join(carried, ["__part", *key], "left")
            .withColumn(out, F.coalesce("__local", "__carry"))
            .drop("__part", "__local", "__carry"))


def running_total(df: DataFrame, key: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same key up to and including this one in ``order``.

    The same segmented scan as ``last_before``: range partitions on
    (key, order), a local running sum per slice, plus the totals of the
    earlier slices of the key. ``order`` must be unique within a key.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _ranged(df, key + order, parts)
    ordering = [F.col(c).asc_nulls_first() for c in order]
    local_w = Window.partitionBy("__part", *key).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    scanned = ranged.withColumn("__local", F.sum(value).over(local_w))
    totals = ranged.groupBy("__part", *key).agg(F.sum(value).alias("__total"))
    carry_w = Window.partitionBy(*key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.withColumn("__carry", F.sum("__total").over(carry_w)).drop("__total")
    return (scanned.join(carried, ["__part", *key], "left")
            .withColumn(out, F.col("__local") + F.coalesce("__carry", F.lit(0)))
            .drop("__part", "__local", "__carry"))


def _releases(initial: DataFrame, events: DataFrame) -> DataFrame:
    """Name releases implied by successful events: (seq, name, holder).

    A holder releases its current name when a claim of it succeeds with a
    different name, or when it is deleted. Its current name is its latest
    successful claim before, else its initial name.
    """
    ok = events.filter(F.col("ok"))
    touched = initial.join(ok.select("holder").distinct(), "holder", "left_semi")
    states = (ok.select("holder", "seq", "name", "kind")
              .unionByName(touched.select("holder", F.lit(None).cast("bigint").alias("seq"), "name",
                                          F.lit("initial").alias("kind"))))
    states = states.withColumn("order", F.coalesce("seq", F.lit(-(2 ** 62))))
    prev = last_before(states, ["holder"], ["order"], "name", "prev_name")
    return (prev.filter(F.col("seq").isNotNull() & F.col("prev_name").isNotNull()
                        & ((F.col("kind") == F.lit("release")) | (F.col("prev_name") != F.col("name"))))
            .select("seq", F.col("prev_name").alias("name"), "holder"))


def resolve_name_claims(initial: DataFrame, events: DataFrame) -> DataFrame:
    """Decide which claims of unique names succeed when applied in seq order.

    ``initial``: (holder, name) names held before the batch.
    ``events``: (seq, holder, name, kind) with kind 'claim' (the holder wants
    ``name``; NULL name means no change) or 'release' (the holder is deleted).
    Only events whose other checks passed belong here. Releases always
    succeed. A claim succeeds when, just before it, the name is free or
    already the holder's.

    Returns ``events`` with a boolean column ``ok``. Each pass is written to
    the shared folder and read back, so plans and their size estimates don't
    grow with the passes, and a lost executor never reruns earlier ones.
    """
    holder_type = events.schema["holder"].dataType
    events = events.select("seq", "holder", "name", "kind")
    first_holder = initial.groupBy("name").agg(F.min("holder").alias("initial_holder"))
    claims = events.filter((F.col("kind") == F.lit("claim")) & F.col("name").isNotNull())
    decided = stored(events.withColumn("ok", F.lit(True)), "claims")
    while True:
        releases = _releases(initial, decided)
        timeline = (
            decided.join(claims.select("seq"), "seq", "left_semi")
            .select("seq", "name", "holder", F.col("ok").alias("claim_ok"), F.lit(0).alias("order"))
            .unionByName(releases.select("seq", "name", F.lit(None).cast(holder_type).alias("holder"),
                                         F.lit(None).cast("boolean").alias("claim_ok"), F.lit(1).alias("order")))
        )
        # The name's state just before each claim: the last successful claim or release before it.
        marker = (F.when(F.col("order") == 1, F.struct(F.lit(True).alias("free"),
                                                        F.lit(None).cast(holder_type).alias("by")))
                  .when(F.col("claim_ok"), F.struct(F.lit(False).alias("free"), F.col("holder").alias("by"))))
        marked = timeline.withColumn("marker", marker)
        before = (last_before(marked, ["name"], ["seq", "order"], "marker", "state")
                  .filter(F.col("order") == 0)
                  .join(first_holder, "name", "left"))
        held_by = (F.when(F.col("state").isNotNull(), F.when(~F.col("state.free"), F.col("state.by")))
                   .otherwise(F.col("initial_holder")))
        verdict = before.select("seq", (held_by.isNull() | (held_by == F.col("holder"))).alias("new_ok"))
        redecided = stored(decided.join(verdict, "seq", "left")
                           .select("seq", "holder", "name", "kind", "ok",
                                   F.coalesce("new_ok", F.lit(True)).alias("new_ok")), "claims")
        changed = redecided.filter(F.col("new_ok") != F.col("ok")).limit(1).count()
        decided = redecided.select("seq", "holder", "name", "kind", F.col("new_ok").alias("ok"))
        if not changed:
            return decided
