"""Queries that run each corpus operator with production settings.

Each query takes a SparkSession and a source folder containing the Parquet tables documents,
pages, benchmark and labels.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.decontamination import find_contamination
from cartlens.llm.language import fit_language_model, identify_languages
from cartlens.llm.licenses import scan_licenses
from cartlens.llm.main_text import extract_main_text
from cartlens.llm.minhash import MinHash
from cartlens.llm.mixing import MixConfig, plan_mix
from cartlens.llm.near_duplicates import find_near_duplicates
from cartlens.llm.quality import assess_quality
from cartlens.llm.toxicity import DEFAULT_THRESHOLD, flag_toxic
from cartlens.llm.warc import PAGE_ID, REFERS_TO_PAGE_ID, read_warc, write_warc
from cartlens.sources.scratch import create_scratch_dir
from cartlens.sources.storage import join_path

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, most_epochs=2)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the source folder."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and keep flag at 0.85 similarity."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_near_duplicates(docs, MinHash(threshold=0.85))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals, keep flag and quality probability."""
    quality_df = assess_quality(read_corpus_table(spark, folder, "documents"))
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select(
        "doc_id", *signal_cols, "base_failed", "kept", "quality_probability"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    plan_df = plan_mix(read_corpus_table(spark, folder, "documents"), TRAINING_MIX)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_corpus_table(spark, folder, "documents")
    pred_df = identify_languages(docs, fit_language_model(docs.filter(~_is_holdout())))
    languages = F.array_join("languages.lang", ",").alias("languages")
    return pred_df.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score", languages
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC and read the records back. A corrupt record raises an error."""
    archive_dir = create_scratch_dir(spark)
    write_warc(read_corpus_table(spark, folder, "pages"), archive_dir)
    headers = F.col("headers")
    is_response = F.col("record_type") == "response"
    error = F.raise_error(
        F.concat_ws(" ", "problem", F.lit("in"), "path", F.lit("at"), "offset")
    )
    content_length = F.col("http_headers")["content-length"].cast("long")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return read_warc(spark, archive_dir).select(
        headers[PAGE_ID.lower()].cast("long").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        F.when(F.col("problem").isNull(), declared_digest)
        .otherwise(error)
        .alias("payload_digest"),
        "record_type",
        headers[REFERS_TO_PAGE_ID.lower()].cast("long").alias("refers_to"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document and whether their text was modified."""
    licenses_df = scan_licenses(read_corpus_table(spark, folder, "documents"))
    return licenses_df.select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("findings").cast("long").alias("n_findings"),
        F.exists("findings.similarity", lambda similarity: similarity < 1).alias(
            "reworded"
        ),
        F.to_json("findings").alias("findings"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap in words, with a digest of the matched item IDs."""
    docs, benchmark = (
        read_corpus_table(spark, folder, n) for n in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout labels."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    return flag_toxic(docs, labels.filter(~_is_holdout())).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "flagged",
    )


def _is_holdout() -> Column:
    """Flag the deterministic 20% of IDs excluded from training. Null IDs are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
