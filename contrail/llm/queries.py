"""The corpus operators applied to whole tables of a folder: ``documents``, ``pages``,
``benchmark`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (decontaminate, kd_shards, language_profiles, license_scan, mixing,
                          quality_rules, quality_votes, shingle_join, simhash, target_sampling,
                          token_alignment, url_templates, warc)
from contrail.sources.tables import read_table

SHARDS = 8
MIN_SCORE = 0.3


def _share(key: Column, parts: int) -> Column:
    """Number 0 to ``parts`` - 1 that a key keeps for good, to set rows apart for testing."""
    return F.crc32(key.cast("string")) % parts


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights 1, 2, 3, ... takes of each document."""
    return mixing.mixed_sizes(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and read them back: per page the size and digest of
    its payload, and the page whose payload it repeats, if any. A page lost to damage is
    absent here and appears as a gap in :func:`warc.read_archives`."""
    records = warc.archive_round_trip(read_table(spark, tables_dir, "pages")).filter(
        "problem is null")
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", page("refers_to").alias("refers_to"))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _share(F.col("doc_id"), 4) == 2
    guessed = language_profiles.identify_from_labelled(docs, docs.filter(~held_out))
    return guessed.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _share(F.col("doc_id"), 5) == 0
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    scores = quality_votes.score_quality(docs, quality_votes.fit_space(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_templates.judge_urls(read_table(spark, tables_dir, "pages"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place in it for every document; shards hold nearly equal bytes."""
    placed = kd_shards.shard_documents(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def check_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality_rules.apply_quality_rules(read_table(spark, tables_dir, "documents"),
                                               read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *(f"measures.{m}" for m in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept")


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with a few edits."""
    return decontaminate.find_items(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "benchmark"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, with a digest of the groups."""
    docs = read_table(spark, tables_dir, "documents")
    links = token_alignment.count_links(docs)
    aligned = token_alignment.align_documents(docs, links)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups")
    return token_alignment.add_rare_links(aligned, links)


def draw_benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of all documents by likeness to the benchmark, and a sample drawn by them."""
    return target_sampling.sample_like_target(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return shingle_join.similar_documents(read_table(spark, tables_dir, "documents"))
