"""Corpus jobs: each applies one operator to the tables of a data folder.

Every job takes ``(spark, base_dir)`` and returns a DataFrame with one row per
document or page, with its integer id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyward.llm import (contamination, exact_copies, filter_audit, fuzzy_hash, language, near_duplicates, periodic_runs, pieces,
                         quality, repeats, sentence_spans, toxicity, warc)
from keyward.llm.samples import fold, labelled_sample
from keyward.session import fresh_dir
from keyward.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name)).select(*columns)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.FactorizationMachine:
    """The toxicity model learned from labelled documents outside fold 0 of 5."""
    return toxicity.fit(labelled_sample(docs, labels, "toxic", 5, 0, toxicity.SAMPLE_DOCS))


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the held-out fifth."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    model = toxicity_model(docs, _table(spark, base_dir, "labels", "doc_id", "toxic"))
    scored = toxicity.toxicity_scores(docs, model, keep_text=False)
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    return near_duplicates.near_duplicate_classes(docs).select("doc_id", "class_id")


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    benchmark = _table(spark, base_dir, "benchmark", "item_id", "text")
    found = contamination.benchmark_hits(docs, benchmark, keep_text=False)
    return (found.withColumn("n_hit", contamination.words_hit())
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    contamination.contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated")))


def sample_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sampled segmentation of every document into vocabulary pieces, checked by decoding it."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    return pieces.with_pieces(docs, pieces.load_vocabulary(pieces.default_model_path()), keep_text=False)


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier in the corpus."""
    kept = repeats.kept_bytes(_table(spark, base_dir, "documents", "doc_id", "text"))
    return kept.select("original.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fuzzy fingerprint of every document, and how it stands to an edited text and to the next document."""
    found = fuzzy_hash.compared_with_next(_table(spark, base_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, from a model that never saw the held-out fifth."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    labels = _table(spark, base_dir, "labels", "doc_id", "quality")
    field = quality.fit(labelled_sample(docs, labels, "quality", 5, 0, quality.SAMPLE_DOCS))
    return quality.quality_scores(docs, field, keep_text=False).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def remove_repeated_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without long sentences and runs of three sentences seen earlier in the corpus."""
    kept = sentence_spans.without_repeated_sentences(_table(spark, base_dir, "documents", "doc_id", "text"))
    return kept.select("original.doc_id", "n_sentences", "n_removed", "text")


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, from trees that never saw the held-out quarter."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text", "lang")
    found = language.with_language(docs.select("doc_id", "text"), language.fit(docs), keep_text=False)
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and tell what each capture holds."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(_table(spark, base_dir, "pages", "page_id", "url", "html"), path)
    found = warc.transactions(warc.read_archives(spark, path, with_payload=False))
    page_id = F.regexp_extract(F.decode("metadata.payload", "UTF-8"), r"page-id: (-?\d+)", 1).try_cast("bigint")
    return found.select(page_id.alias("page_id"), "response.payload_bytes", F.col("response.digest").alias("payload_digest"),
                        F.col("response.kind").alias("record_type"),
                        F.regexp_extract("response.refers_to", r"page:(-?\d+)", 1).try_cast("bigint").alias("refers_to"))


def copies_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of those with equal texts: the one with the largest id."""
    return exact_copies.exact_copies(_table(spark, base_dir, "documents", "doc_id", "text"), keep="largest")


def audit_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of application."""
    return filter_audit.filter_interactions(_table(spark, base_dir, "documents", "doc_id", "text", "source"),
                                            _table(spark, base_dir, "labels", "doc_id", "quality", "toxic"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the longest one, and digests of all and of the collapsed text."""
    found = periodic_runs.with_runs(docs.select("doc_id", "text"), keep_text=False)
    # The greatest length wins, then the smallest start and period.
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"),
                                                                         (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    length, start, period = (F.col("longest")[name] for name in ("length", "start", "period"))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-start).alias("start"), length.alias("length"),
                    (-period).alias("period"), F.floor(1000 * length / -period).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
