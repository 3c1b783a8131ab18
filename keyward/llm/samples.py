"""Bounded training samples and folds for the corpus classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id written as text; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    limit: int) -> DataFrame:
    """Texts and labels of at most ``limit`` labelled documents outside the held-out fold.

    The sample is even over the labelled ids (the smallest hashes win), and its
    ids, bounded by ``limit``, are broadcast, so the texts are not shuffled.
    Columns: text, label (0 or 1). A document labelled twice counts once.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .where(fold(F.col("doc_id"), folds) != held_out)
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
              .dropDuplicates(["doc_id"]))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
