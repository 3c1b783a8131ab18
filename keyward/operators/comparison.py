"""Comparing two snapshots of the access-control tables, record by record."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.sources.tables import Snapshot

# The columns that name a record, for tables where that is not ``id``.
LINK_KEYS = {"role_permissions": ["role_id", "permission_id"], "user_roles": ["user_id", "role_id"],
             "user_permissions": ["user_id", "permission_id"]}
BEFORE, AFTER, BOTH = 1, 2, 3


def table_changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Records that differ between two states of a table: row_key, change and changed_columns.

    ``change`` is added, removed or changed; for changed records the names of the
    columns that differ are given in ascending order, else NULL. NULL equals only
    NULL, and identical copies of a row count as one. Where different rows share a
    key, a column differs when the rows found on one side only hold other values
    there. Both states are dealt by key once; rows are compared where they land.
    """
    columns = before.columns
    rows = (before.withColumn("side", F.lit(BEFORE)).unionByName(after.select(*columns).withColumn("side", F.lit(AFTER)))
            .repartition(*key).groupBy(*columns).agg(F.bit_or("side").alias("side")))

    def values(column: str, side: int) -> F.Column:
        return F.sort_array(F.collect_set(F.when(F.col("side") == side, F.struct(column))))

    differing = [F.when(values(c, BEFORE) != values(c, AFTER), F.lit(c)) for c in sorted(set(columns) - set(key))]
    records = rows.groupBy(*key).agg(F.bit_or("side").alias("sides"), F.min("side").alias("least"),
                                     F.array_compact(F.array(*differing).cast("array<string>")).alias("differing"))
    in_both = F.col("sides") == BOTH
    return records.filter(F.col("least") != BOTH).select(
        F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key]).alias("row_key"),
        F.when(in_both, "changed").when(F.col("sides") == AFTER, "added").otherwise("removed").alias("change"),
        F.when(in_both, F.col("differing")).alias("changed_columns"))


def snapshot_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """The records of all seven tables that differ between two snapshots, with their table_name."""
    new = after.tables()
    parts = [table_changes(old, new[name], LINK_KEYS.get(name, ["id"])).select(F.lit(name).alias("table_name"), "*")
             for name, old in before.tables().items()]
    return reduce(DataFrame.unionByName, parts)
