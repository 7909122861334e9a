"""From raw documents to training shards.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps. Between
stages the documents are written as Parquet, so a stage starts from files, not from the
work of the stages before it.

    python corpus_pipeline.py <tables_dir>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from contrail.config import build_session, run_folder
from contrail.llm import decontaminate, kd_shards, mixing, quality_rules, simhash
from contrail.sources.tables import read_table

SHARD_BYTES = 64 << 20  # text that one shard should hold


def drop_bad_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that the quality rules reject."""
    return quality_rules.drop_rejected(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and sample documents until each source has its share."""
    return mixing.mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    return kd_shards.documents_in_shards(docs, target_bytes=SHARD_BYTES)


STAGES = [
    ("quality rules", drop_bad_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the sharded corpus."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = build_session(app_name="corpus-pipeline")
    run(session, sys.argv[1]).groupBy("shard").count().orderBy("shard").show()
