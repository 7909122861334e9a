"""Targets against a plain redistribution, and what the mix takes."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from contrail.llm import mixing
from tests.llm.rows import assert_own_columns_kept, odd_documents, with_clashing_columns, words


def slow_targets(sizes, weights, cap=3):
    """Share by weight, cap, and share the excess again until none is above its cap."""
    total, targets, full = sum(sizes.values()), dict.fromkeys(sizes, 0.0), set()
    while True:
        free = {s: weights[s] for s in sizes if s not in full}
        rest = total - sum(cap * sizes[s] for s in full)
        targets = {s: cap * sizes[s] if s in full else rest * weights[s] / sum(free.values())
                   for s in sizes}
        over = {s for s in free if targets[s] > cap * sizes[s]}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("lengths", [{"a": 900, "b": 900, "c": 900}, {"a": 3000, "b": 20, "c": 10},
                                     {"a": 50, "b": 4000, "c": 30, None: 60}])
def test_targets_and_taken_words(spark, lengths):
    rows, number = [], 0
    for source, total in lengths.items():
        while total > 0:
            size = min(total, 1 + number % 9)
            rows.append((number, words(number, size), "en", source))
            number, total = number + 1, total - size
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mixing.mixed_sizes(docs).collect()
    order = sorted(lengths, key=lambda s: (s is None, s or ""))
    expected = slow_targets(lengths, {s: i % 3 + 1 for i, s in enumerate(order)})
    taken = defaultdict(int)
    for r in got:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(expected[r.source])
        assert r.taken == r.copies * r["size"] <= 3 * r["size"]
    assert all(abs(taken[s] - expected[s]) <= 9 for s in lengths)
    assert sorted(got) == sorted(mixing.mixed_sizes(docs).collect())


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert mixing.mixed_sizes(docs).count() == docs.count()
    assert mixing.mixed_sizes(docs.limit(0)).count() == 0
    mixed = mixing.mix_documents(with_clashing_columns(docs))
    assert mixed.columns == with_clashing_columns(docs).columns
    assert_own_columns_kept(mixed)
    copies = {(r.doc_id, r["size"]): r.copies for r in mixing.mixed_sizes(docs).collect()}
    found = mixed.groupBy("doc_id").agg(F.count("*").alias("n")).collect()
    assert sum(r.n for r in found) == sum(
        copies[r.doc_id, r["size"]] for r in mixing.mixed_sizes(docs).collect())
