"""Build training sequences from raw documents: filter by quality, drop near duplicates, redact secrets, and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage is materialized as Parquet and read back by the next, so a lost executor recomputes at most part of one
stage, and an interrupted run resumes after its last committed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.llm.jaccard_join import drop_near_duplicates
from papertone.llm.quality_classifier import filter_by_quality_score
from papertone.llm.quality_rules import filter_by_quality_rules
from papertone.llm.queries import pack_corpus, fit_corpus_quality_model
from papertone.llm.secret_scan import redact_secrets
from papertone.session import build_session
from papertone.sources.data_folder import repartition_if_needed, table_path
from papertone.storage.commits import attempt, find_committed_attempt
from papertone.storage.scratch import new_scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outside the perplexity range for their language."""
    return filter_by_quality_rules(repartition_if_needed(docs))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier rejects. It is trained on the raw corpus, which still has negative examples."""
    return filter_by_quality_score(docs, fit_corpus_quality_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all detected secrets without dropping any documents."""
    return redact_secrets(docs, new_scratch_path(spark, "ledger")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks, with their token IDs, and pack them into 1,024-token sequences."""
    return pack_corpus(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("secret_scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Stages already committed under `output` by an earlier run on the same documents are skipped.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        if not (stage_path := find_committed_attempt(spark, f"{output}/{name}")):
            with attempt(spark, f"{output}/{name}") as stage_path:
                stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the stages")
    arguments = parser.parse_args()
    print(
        f"{run(build_session('corpus pipeline'), arguments.data, arguments.output).count()} pieces"
    )
