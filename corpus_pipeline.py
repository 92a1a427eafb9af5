"""From raw documents to a training mix, in five stages of `cartlens.llm`.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE TARGET

Each stage takes the session, the previous stage's output and the source directory.
Its output is written to Parquet and read back, so upstream stages are never recomputed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cartlens.llm.decontamination import drop_contaminated
from cartlens.llm.language import fit_language_model, filter_by_language
from cartlens.llm.mixing import mix_sources
from cartlens.llm.near_duplicates import drop_near_duplicates
from cartlens.llm.quality import drop_low_quality
from cartlens.llm.queries import TRAINING_MIX, read_corpus_table
from cartlens.session import create_session_builder, tune_shuffle_partitions
from cartlens.sources.scratch import create_scratch_dir, scratch_scope
from cartlens.sources.storage import (
    is_write_complete,
    join_path,
    read_table,
    write_table,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the combined quality rules rate as more likely good than bad."""
    return drop_low_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half of their text in the corpus's labelled languages.

    If no document has a label, there is no training data and all documents are kept.
    """
    model = fit_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which less than 5% of the words overlap benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that the sources reach their target weights."""
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` using a scratch directory and return the mix."""
    return run_with_checkpoints(spark, sf_dir, create_scratch_dir(spark))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, target: str, resume: bool = False
) -> DataFrame:
    """Run all stages, checkpointing each stage's output in a subdirectory of `target`.

    With `resume`, continue from the first stage that a previous run did not complete.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        path = join_path(target, stage_name)
        resume = resume and is_write_complete(spark, path)
        if not resume:
            with scratch_scope(spark):
                write_table(transform(spark, docs, sf_dir), path)
        docs = read_table(spark, path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="folder for each stage's documents")
    parser.add_argument("--resume", action="store_true", help="continue a stopped run")
    args = parser.parse_args()
    spark = create_session_builder("cartlens corpus pipeline").getOrCreate()
    tune_shuffle_partitions(spark, args.source)
    run_with_checkpoints(spark, args.source, args.target, args.resume)


if __name__ == "__main__":
    main()
