"""Groups of similar documents equal those of comparing every pair."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from contrail.llm import shingle_join
from tests.llm.rows import odd_documents, with_clashing_columns, words


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def by_every_pair(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        least[g] = min(least.get(g, doc_id), doc_id)
    return {(doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(rows, sets, group)}


def edited(text, edits, rng):
    """The text with some words replaced by made-up ones."""
    parts = text.split()
    for place in rng.sample(range(len(parts)), edits):
        parts[place] = f"x{rng.random()}"
    return " ".join(parts)


def variants(seed):
    rng = random.Random(seed)
    passage = words(1000, 40)  # many documents share it, most of them nothing else
    texts = [passage + " " + words(i, rng.randint(1, 60)) for i in range(60)]
    for i in range(12):
        base = words(100 + i, rng.randint(30, 200))
        texts += [edited(base, rng.randint(0, 6), rng) for _ in range(rng.randint(1, 9))]
    chain = words(500, 100).split()  # each text is similar to the next one only
    texts += [" ".join(chain[i * 5:i * 5 + 60]) for i in range(8)]
    texts += ["one two three", "ONE two\tthree ", "one two", "", None, "é É", "é é", passage, passage]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("cluster_marks", [4_000_000, 700])
def test_equals_every_pair(spark, monkeypatch, cluster_marks):
    monkeypatch.setattr(shingle_join, "CLUSTER_MARKS", cluster_marks)
    monkeypatch.setattr(shingle_join, "BUCKET_BYTES", 20_000)
    rows = variants(cluster_marks)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = shingle_join.similar_documents(docs).collect()
    assert {tuple(r) for r in found} == by_every_pair(rows)
    assert len(found) == len(rows)


def test_search_finds_what_comparing_finds():
    rng = np.random.default_rng(5)
    base = rng.choice(2000, 120, replace=False)
    sets = [np.unique(np.where(rng.random(120) < share, rng.integers(2000, 9000, 120), base))
            for share in rng.uniform(0, 0.2, 80)]
    sizes = np.array([len(s) for s in sets])
    index = shingle_join.SetIndex(sizes, sizes, np.concatenate(sets), 80)
    for i in range(len(sets)):
        assert sorted(index.search(i)) == [j for j in index.compare_with_all(i) if j != i]


def test_odd_rows(spark):
    docs = with_clashing_columns(odd_documents(spark))
    found = [tuple(r) for r in shingle_join.similar_documents(docs).collect()]
    assert len(found) == docs.count()
    assert found.count((2, 56, 1)) == 2 and (3, 0, 3) in found and (5, 0, 5) in found
    assert (None, 26, None) in found
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0
