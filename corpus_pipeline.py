"""Prepare a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, base_dir)``: the documents its predecessor
kept, and the data folder that holds the labels and the benchmark. ``run``
writes what each stage returns to the shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyward.llm import contamination, jobs, near_duplicates, pieces, repeats, toxicity
from keyward.functions.storage import stored
from keyward.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove the documents whose toxicity score is 0.5 or more."""
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    return toxicity.without_toxic(docs, jobs.toxicity_model(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut out passages of 100 bytes or more that stand earlier in the corpus."""
    return repeats.without_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove the documents of which a twentieth or more stands in the benchmark."""
    return contamination.without_contaminated(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write every text as sampled vocabulary pieces, which decode to it exactly."""
    return pieces.with_pieces(docs, pieces.load_vocabulary(pieces.default_model_path()), keep_text=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every stage to the documents of a data folder and return what the last one gives."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
