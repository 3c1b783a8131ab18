"""Reading tables and the access-control snapshot.

A snapshot is the seven access-control tables taken together. Readers always
apply the declared schema, so a file with an unexpected type fails loudly
instead of being silently reinterpreted.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from keyward.sources.schemas import ALL_TABLES, column_names


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema (partition columns are not returned)."""
    ddl = ALL_TABLES[name]
    return spark.read.schema(ddl).parquet(table_path(base_dir, name)).select(*column_names(ddl))


@dataclass(frozen=True)
class Snapshot:
    """The seven access-control tables as DataFrames."""

    users: DataFrame
    roles: DataFrame
    permissions: DataFrame
    role_permissions: DataFrame
    user_roles: DataFrame
    user_permissions: DataFrame
    sessions: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **changed: DataFrame) -> "Snapshot":
        return replace(self, **changed)


def load_snapshot(spark: SparkSession, base_dir: str) -> Snapshot:
    """Load the seven access-control tables of a data folder."""
    return Snapshot(**{f.name: read_table(spark, base_dir, f.name) for f in fields(Snapshot)})
