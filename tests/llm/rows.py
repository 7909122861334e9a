"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string"
# Columns whose names the operators use inside; they must come through unharmed.
CLASHING = ["copies", "shard", "size", "rank", "kept_id", "found_id", "copy_number", "measures",
            "row_", "key_", "target", "cut", "box"]


def words(seed: int, count: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(count))


def odd_documents(spark):
    long_text = words(99, 40_000)
    rows = [(1, words(1, 60), "en", "a"), (2, words(1, 60), "en", "a"), (2, words(1, 60), "en", "a"),
            (3, None, "en", "a"), (4, "", None, None), (5, " \t\n ", "de", None),
            (None, words(2, 30), None, "b"), (6, long_text, "de", "b"),
            (7, "\U0001f600 é ñ 漢字", "fr", "c"), (8, "one", "en", "")]
    return spark.createDataFrame(rows, SCHEMA)


def with_clashing_columns(docs):
    from pyspark.sql import functions as F
    return docs.withColumns({name: F.lit("own") for name in CLASHING})


def assert_own_columns_kept(result):
    for row in result.collect():
        for name in CLASHING:
            if name != "shard":
                assert row[name] == "own"
