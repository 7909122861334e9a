"""Fingerprints and groups against a plain implementation of their definition."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from contrail.llm import graph, simhash
from tests.llm.rows import assert_own_columns_kept, odd_documents, with_clashing_columns, words


def slow_fingerprint(text, size=3):
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = [b" ".join(parts[i:i + size]) for i in range(max(1, len(parts) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "one", "Two words", "three WORDS here", "É é ñ x",
                                  words(5, 300), "a b c " * 50])
def test_fingerprint_of_one_text(text):
    got = simhash.text_fingerprint(text.encode() if text is not None else None, 3)
    assert got & (2 ** 64 - 1) == slow_fingerprint(text)


def test_long_text_is_cut_without_effect(monkeypatch):
    text = words(6, 500)
    whole = simhash.text_fingerprint(text.encode(), 3)
    monkeypatch.setattr(simhash, "text_blocks",
                        lambda t: (word + b" " for word in t.split(b" ")))
    assert simhash.text_fingerprint(text.encode(), 3) == whole


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_values_within_the_distance_share_an_anchor(distance):
    rng = np.random.default_rng(distance)
    values = rng.integers(-2 ** 63, 2 ** 63 - 1, 500, dtype=np.int64)
    bits = np.array([sum(1 << int(b) for b in rng.choice(64, distance, replace=False))
                     for _ in values], dtype=np.uint64).view(np.int64)
    both = np.concatenate([values, values ^ bits])
    rows, keys = simhash.anchors(both, distance)
    held = [set() for _ in both]
    for row, key in zip(rows, keys):
        held[row].add(int(key))
    assert all(held[i] & held[i + 500] for i in range(500))


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(3)
    values = {0}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(6):  # a chain in which neighbours differ in up to three bits
            values.add(value)
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
    signed = [v - 2 ** 64 if v >> 63 else v for v in values]
    groups = {v: {v} for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for v in groups[b]:
                    groups[v] = groups[a]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = {r.node: r.root for r in graph.components(
        simhash.fingerprint_links(frame, 2)).collect()}
    for v, s in zip(values, signed):
        same = {m - 2 ** 64 if m >> 63 else m for m in groups[v]}
        assert found.get(s, s) == min(same)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == docs.count()
    group = {r.doc_id: r.component_id for r in got}
    assert group[2] == 1 and group[4] == group[5] == 3 and group[6] == 6
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_document_of_a_group_stays(spark):
    docs = with_clashing_columns(odd_documents(spark))
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 6, 7, 8]
    assert_own_columns_kept(kept)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in graph.components(links).collect()} == {1}
    assert graph.components(links.limit(0)).count() == 0
