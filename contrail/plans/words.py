"""Word queries over ``text_lines`` and ``seed_words``. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import words as wd
from contrail.sources.tables import read_table


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.tokenize_lines(read_table(spark, tables_dir, "text_lines"))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.word_counts(read_table(spark, tables_dir, "text_lines"))


def seeded_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.seeded_word_counts(read_table(spark, tables_dir, "text_lines"),
                                 read_table(spark, tables_dir, "seed_words"))
