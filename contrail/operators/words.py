"""Word tokens and word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import space_tokens
from contrail.operators.aggregate import count_by


def tokenize_lines(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """One row per token: ``line_id, pos`` (1-based) ``, word``."""
    return (lines.select(id_col, F.posexplode(space_tokens(F.col("value"))).alias("p", "word"))
            .select(id_col, (F.col("p") + 1).cast("int").alias("pos"), "word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences per exact token: ``word, n``. Tokens are counted map-side before
    the shuffle, so a very frequent word costs one partial row per task."""
    tokens = lines.select(F.explode(space_tokens(F.col("value"))).alias("word"))
    return count_by(tokens, "word")


def add_seed(counts: DataFrame, seed: DataFrame) -> DataFrame:
    """Counts plus seed counts; every word of either side appears.

    Union then aggregate rather than a full outer join: the seed is just more
    partial counts, so there is one shuffle and no join on skewed words."""
    both = counts.select("word", "n").unionByName(seed.select("word", F.col("n").cast("bigint")))
    return both.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def seeded_word_counts(lines: DataFrame, seed: DataFrame) -> DataFrame:
    return add_seed(word_counts(lines), seed)
