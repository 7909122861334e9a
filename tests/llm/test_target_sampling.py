"""Weights and drawn documents equal a plain calculation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from contrail.llm import target_sampling
from tests.llm.rows import odd_documents, with_clashing_columns, words


def features(text, max_words):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(found[i:i + n]) for n in range(1, max_words + 1)
            for i in range(len(found) - n + 1)]
    return len(found), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def drawn(docs, target, max_words):
    described = [(doc_id, *features(text, max_words)) for doc_id, text in docs]
    source = Counter(b for _, _, f in described for b in f)
    wanted = Counter(b for text in target for b in features(text, max_words)[1])
    s_all, t_all = sum(source.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000)
                                          / ((source[b] + 1) * (t_all + 10_000)))) for b in source}
    rows, able = {}, []
    for doc_id, n_words, found in described:
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [doc_id, len(found), weight, score, None]
        able += [(-score, doc_id)] if n_words >= 20 else []
    for rank, (_, doc_id) in enumerate(sorted(able)[:10 * len(able) // 100], 1):
        rows[doc_id][4] = rank
    return {tuple(r) for r in rows.values()}


@pytest.mark.parametrize("max_words", [1, 3])
def test_equals_plain_calculation(spark, max_words):
    texts = [words(i % 90, i % 70).replace("a", ["A", "é", "-", "7", "\n"][i % 5]) for i in range(400)]
    docs = list(enumerate([*texts, None, "", " -- ", "ÀÉ漢字 x\x00y"]))
    target = [words(i, 50) for i in range(5)] + [None]
    found = target_sampling.sample_like_target(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame([(t,) for t in target], "text string"), max_words=max_words)
    assert {tuple(r) for r in found.collect()} == drawn(docs, target, max_words)


def test_odd_rows(spark):
    docs = with_clashing_columns(odd_documents(spark))
    found = target_sampling.sample_like_target(docs, docs.limit(0), percent=100).collect()
    assert len(found) == docs.count()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5]
    assert all(r.weight == 0 for r in found if r.n_features == 0)
    assert target_sampling.sample_like_target(docs.limit(0), docs).count() == 0
