"""Language profiles and neighbour votes: counts by brute force, held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pytest

from contrail.llm import language_profiles as lp
from contrail.llm import quality_votes as qv
from tests.llm.rows import odd_documents

SYLLABLES = {"xx": ["ka", "to", "mi", "ren"], "yy": ["schu", "berg", "ein", "to"],
             "zz": ["eau", "ille", "ka", "oux"]}


def made_up(lang, seed, count=60):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(count))


def slow_ngrams(text):
    spaced = " " + "".join(c.lower()[0] if c.isalpha() else " " for c in text) + " "
    grams = Counter()
    for n in (1, 2, 3):
        for i in range(len(spaced) - n + 1):
            gram = spaced[i:i + n]
            if gram.strip() and not (n == 3 and gram[1] == " "):
                grams[gram] += 1
    return grams


@pytest.mark.parametrize("block", [1 << 20, 7])
@pytest.mark.parametrize("text", ["", "a", " É é! ", "two  words, 3 numbers", made_up("yy", 1)])
def test_ngrams(monkeypatch, text, block):
    monkeypatch.setattr(lp, "BLOCK", block)
    grams, counts = lp.ngrams(text)
    assert sorted(counts.tolist()) == sorted(slow_ngrams(text).values())
    assert len(set(grams.tolist())) == len(grams)


def test_held_out_languages(spark):
    rows = [(i, made_up(lang, i), lang) for lang in SYLLABLES for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = lp.identify_from_labelled(docs.filter("doc_id >= 10"), docs.filter("doc_id < 10"))
    right = {made_up(lang, i): lang for lang in SYLLABLES for i in range(20)}
    joined = got.select("lang_pred", "score").collect()
    assert Counter(r.lang_pred for r in joined) == Counter(
        lang for text, lang in right.items()) - Counter({k: 10 for k in SYLLABLES})
    assert all(0 < r.score <= 1 for r in joined)


def test_language_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = {r.doc_id: (r.lang_pred, r.score) for r in lp.identify_from_labelled(docs, docs).collect()}
    assert got[3] == got[4] == got[5] == ("und", 0.0)
    assert got[6][0] == "de"
    none = lp.identify_from_labelled(docs, docs.limit(0)).collect()
    assert len(none) == docs.count() and {r.lang_pred for r in none} == {"und"}


def test_votes_separate_held_out_texts(spark):
    junk = lambda i: " ".join([made_up("xx", i, 3).upper() + "!!"] * 12)
    rows = [(2 * i, made_up("xx", i), 1) for i in range(60)] + [(2 * i + 1, junk(i), 0)
                                                                for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    space = qv.fit_space(docs, docs.filter("doc_id < 80"))
    scores = {r.doc_id: r.score for r in qv.score_quality(docs, space).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(80, 120))


def test_scores_of_odd_rows(spark):
    docs = odd_documents(spark)
    labelled = docs.selectExpr("*", "case when doc_id < 5 then 1 when doc_id < 8 then 0 end quality")
    scores = qv.score_quality(docs, qv.fit_space(docs, labelled)).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert qv.fit_space(docs, labelled.limit(0)) is None
    assert {r.score for r in qv.score_quality(docs, None).collect()} == {0.5}


def test_blocked_cosines_find_the_nearest():
    rng = np.random.default_rng(1)
    terms = np.abs(rng.normal(size=(80, qv.TERMS))).astype(np.float32)
    space = qv.LabelledSpace.fit(terms, np.arange(80) % 2)
    query = space.unit(terms[:5] @ space.projection)
    for i, score in enumerate(space.votes(terms[:5])):
        cosines = space.vectors @ query[i]
        best = np.argsort(-cosines)[:qv.NEIGHBOURS]
        weight = np.maximum(cosines[best], 1e-6) ** 8
        assert score == pytest.approx((weight * (best % 2)).sum() / weight.sum(), rel=1e-3)
