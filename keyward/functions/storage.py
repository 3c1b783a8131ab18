"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyward.session import fresh_dir


def stored(frame: DataFrame, name: str, files: int | None = None) -> DataFrame:
    """Write a DataFrame to a new shared folder and read it back.

    This cuts the lineage: later steps read the files, also after executors are
    lost, instead of computing the rows again. Every reader sees the same rows,
    and Spark knows the table's real size.

    ``files`` is the number of files that the rows fill. If shuffles have more
    partitions than that, the rows are gathered in so many files after they are
    computed. Each file costs requests to the file system, and on a local disk
    without Hadoop's native library also two new processes. Leave it out where
    a second run of a task could give other rows.
    """
    spark = frame.sparkSession
    if files and files < int(spark.conf.get("spark.sql.shuffle.partitions")):
        frame = frame.repartition(files)
    path = fresh_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet folder with its schema; one that doesn't exist yet has no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
