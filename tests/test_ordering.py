"""The segmented scans and the name-claim resolver on inputs with a hot key."""

import random

from keyward.operators.ordering import last_before, resolve_name_claims, running_total


def _hot_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 != 0 else f"k{i % 11}"  # two thirds of all rows share one key
        value = rnd.choice([None, None, rnd.randint(-5, 5)])
        rows.append((key, i, value))
    rnd.shuffle(rows)
    return rows


def test_scans_match_python_with_a_hot_key_split_over_partitions(spark):
    rows = _hot_rows()
    df = spark.createDataFrame(rows, "k STRING, o BIGINT, v BIGINT").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got_last = {(r.k, r.o): r.prev for r in last_before(df, ["k"], ["o"], "v", "prev").collect()}
        summed = running_total(df.fillna(0, ["v"]), ["k"], ["o"], "v", "total")
        got_sum = {(r.k, r.o): r.total for r in summed.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want_last, want_sum = {}, {}
    for key in {r[0] for r in rows}:
        last, total = None, 0
        for _, o, v in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            want_last[(key, o)] = last
            total += v or 0
            want_sum[(key, o)] = total
            if v is not None:
                last = v
    assert got_last == want_last
    assert got_sum == want_sum


def test_name_claims_follow_command_order(spark):
    # Made-up holders: 1 holds "a", 2 holds "b".
    # seq 2: 2 renames to "c", freeing "b"      -> ok
    # seq 3: 3 claims "b"                        -> ok, it is free
    # seq 4: 1 claims "c"                        -> fails, 2 holds it
    # seq 5: 2 is deleted, freeing "c"           -> ok
    # seq 6: 1 claims "c", freeing "a"           -> ok
    # seq 7: 4 claims "a"                        -> ok, 1 released it at seq 6
    # seq 8: 5 claims "c"                        -> fails, 1 holds it
    initial = spark.createDataFrame([(1, "a"), (2, "b")], "holder BIGINT, name STRING")
    events = spark.createDataFrame([
        (2, 2, "c", "claim"), (3, 3, "b", "claim"), (4, 1, "c", "claim"),
        (5, 2, None, "release"), (6, 1, "c", "claim"), (7, 4, "a", "claim"), (8, 5, "c", "claim"),
    ], "seq BIGINT, holder BIGINT, name STRING, kind STRING")
    got = {r.seq: r.ok for r in resolve_name_claims(initial, events).collect()}
    assert got == {2: True, 3: True, 4: False, 5: True, 6: True, 7: True, 8: False}


def test_scans_are_exact_when_more_columns_ride_along(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = spark.range(2_000_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("k"), F.xxhash64("id").alias("o"),
        F.when(F.col("id") % 7 == 0, F.col("id")).alias("v"), F.md5(F.col("id").cast("string")).alias("unused"))
    before = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.select("o", F.last("v", ignorenulls=True).over(before).alias("want"))
    got = last_before(rows, ["k"], ["o"], "v", "prev").join(want, "o")
    assert got.filter(~F.col("prev").eqNullSafe(F.col("want"))).count() == 0 and got.count() == 2_000_000


def test_long_chain_of_claims(spark):
    # Made-up holders 1, 2, 3, ... hold n1, n2, n3, ...; each wants the next one's name, which only the
    # last gives up, after the others have asked: every claim but the last fails.
    size = 12
    initial = spark.createDataFrame([(n, f"n{n}") for n in range(1, size + 1)], "holder BIGINT, name STRING")
    claims = [(10 + n, n, f"n{n + 1}", "claim") for n in range(1, size)]
    freed = [(100 + size - n, n, f"n{n + 1}", "claim") for n in range(1, size + 1)]
    events = spark.createDataFrame(claims + freed, "seq BIGINT, holder BIGINT, name STRING, kind STRING")
    got = {r.seq: r.ok for r in resolve_name_claims(initial, events).collect()}
    assert got == {**{10 + n: False for n in range(1, size)}, **{100 + n: True for n in range(size)}}
