"""Quality rules, benchmark items, licences and URL rules against plain versions."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from contrail.llm import decontaminate as dc
from contrail.llm import license_scan as ls
from contrail.llm import quality_rules as qr
from contrail.llm import url_templates as ut
from tests.llm.rows import assert_own_columns_kept, odd_documents, with_clashing_columns, words


def slow_measures(text):
    parts = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(parts[i:i + 5]) for i in range(len(parts) - 4))
    covered = {i + k for i in range(len(parts) - 4) if windows[tuple(parts[i:i + 5])] > 1
               for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(parts), sum(map(len, parts)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures(spark):
    texts = [None, "", "a\n\na\n \n", "x y z " * 9, "a b c d e f a b c d e", "#1 $2 \U0001f600",
             words(3, 50) + "\n" + words(3, 50), "a b c d e a b c d e a b c d e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in qr.measure(docs).collect():
        m = row.measures
        assert slow_measures(row.text) == (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines,
                                           m.n_repeat_words)


def test_binomial_probability(spark):
    for n, k, p in [(50, 0, 0.1), (400, 3, 0.02), (5000, 40, 0.0125)]:
        exact = sum(math.comb(n, j) * p ** j * (1 - p) ** (n - j) for j in range(k + 1))
        got = spark.range(1).select(qr._at_most(F.lit(k).cast("long"), F.lit(n).cast("long"), p))
        assert got.first()[0] == pytest.approx(exact, rel=1e-9)


def test_cutoffs_reject_junk_and_spare_good_text(spark):
    good = [(i, words(i, 40), "en", 1) for i in range(1500)]
    bad = [(2000 + i, words(i, 40).replace(" ", " | "), "en", 0) for i in range(100)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, quality int")
    judged = qr.apply_quality_rules(docs.drop("quality"), docs.select("doc_id", "quality")).collect()
    assert all(r.kept == (r.doc_id < 2000) for r in judged)


def test_few_labels_per_stratum_suffice(spark):
    rows = []
    for lang in ("de", "en", "fr", None):
        rows += [(words(i, 40), lang, 1) for i in range(300)]
        rows += [(words(i, 40).replace(" ", " | "), lang, 0) for i in range(40)]
        rows += [(words(i, 40).upper(), lang, 0) for i in range(30)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                 "doc_id long, text string, lang string, quality int")
    judged = qr.apply_quality_rules(docs.drop("quality"), docs.select("doc_id", "quality")).collect()
    assert len(judged) == len(rows)
    assert all(r.kept == (rows[r.doc_id][2] == 1) for r in judged)


def test_cutoffs_together_stay_within_the_risk(spark):
    # One in 30 good texts has symbols and one in 30 others capitals: each could go, not both.
    good = [words(i, 40).replace(" ", " | ") if i % 30 == 0 else
            words(i, 40).upper() if i % 30 == 1 else words(i, 40) for i in range(3000)]
    bad = [words(i, 40).replace(" ", " | ") if i % 2 else words(i, 40).upper() for i in range(1000)]
    docs = spark.createDataFrame(
        [(i, text, "en", int(i < 3000)) for i, text in enumerate(good + bad)],
        "doc_id long, text string, lang string, quality int")
    judged = qr.apply_quality_rules(docs.drop("quality"), docs.select("doc_id", "quality"))
    lost = judged.filter("not kept")
    assert lost.filter("doc_id < 3000").count() == 100
    assert lost.filter("doc_id >= 3000").count() == 500


def test_rules_on_odd_rows(spark):
    docs, labels = with_clashing_columns(odd_documents(spark)), spark.createDataFrame(
        [], "doc_id long, quality int")
    kept = qr.drop_rejected(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 2, 6]
    assert_own_columns_kept(kept)
    assert qr.apply_quality_rules(docs.limit(0), labels).count() == 0


def slow_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row), row.index(min(row))


def test_bit_parallel_distance():
    rng = random.Random(4)
    for _ in range(500):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 12)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 30)))
        assert dc.edit_ends(pattern, text, 99) == slow_distance(pattern, text)


def test_items_within_the_budget_are_found(spark):
    rng = random.Random(5)
    items = [(i, words(700 + i, 40)) for i in range(4)] + [(9, None), (10, "too short")]
    docs = [(100, words(1, 200), "en", "a")]
    for i in range(40):
        item = list(items[i % 4][1])
        for _ in range(i % 8):
            item[rng.randrange(len(item))] = rng.choice("xyz")
        docs.append((i, f"{words(i, 30)} {''.join(item).upper()}, {words(i + 50, 30)}", "en", "a"))
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for scan in (20_000, 2):
        found = dc.find_items(docs, bench, items_per_scan=scan).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i % 4) for i in range(40)]
        assert all(r.edits <= r.doc_id % 8 for r in found)
    odd = with_clashing_columns(odd_documents(spark))
    clean = dc.drop_contaminated(odd, bench)
    assert clean.count() == odd.count()
    assert_own_columns_kept(clean)
    assert dc.find_items(odd.limit(0), bench.limit(0)).count() == 0


@pytest.mark.parametrize("count", [8, 15, 33, 68])
def test_the_whole_edit_budget_counts(count):
    rng = random.Random(count)
    item = dc.plain(words(count, count))
    budget = min(int(len(item) * 0.08), len(item) // 12 - 1)
    index = dc.ItemIndex.of([(1, item)], error_rate=0.08, min_piece=12, min_chars=40)
    automaton = index.automaton()
    for _ in range(60):
        text = list(item)
        for at in sorted(rng.sample(range(1, len(item) - 1), budget), reverse=True):
            text[at:at + 1] = rng.choice(["", "x", text[at] + "y"])
        found = index.matches(automaton, f"{dc.plain(words(1, 50))}{''.join(text)}{words(2, 50)} ")
        assert [(f[0], f[1] <= budget) for f in found] == [(1, True)]


def test_short_items_are_found_as_whole_words():
    # Made-up questions.
    items = [(1, "Who won?"), (2, "水の色は何ですか"), (3, "GPU是什么"), (4, None), (5, " ?! ")]
    index = dc.ItemIndex.of(items, error_rate=0.08, min_piece=12, min_chars=40)
    automaton = index.automaton()
    cases = {"So, who  WON? Nobody.": [(1, 0, 4, 11)], "who wonders": [], "who on": [],
             "who wonders who won": [(1, 0, 13, 20)], "では水の色は何ですかと聞く": [(2, 0, 3, 11)],
             "请问GPU是什么呢": [(3, 0, 3, 9)], "水の色は何です": [], "": []}
    for text, found in cases.items():
        assert index.matches(automaton, dc.plain(text)) == found


def test_licence_notices(spark):
    rows = [(1, f"{words(1, 30)} Licensed under the Apache License, Version 2.0. {words(2, 9)}"),
            (2, "licensed under the big Apache License version 2.0"), (3, "the MIT building"),
            (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in ls.scan_licenses(docs).collect()}
    assert set(got) == {1, 2}
    assert (got[1].license, got[1].coverage, got[1].first_word, got[1].last_word) == (
        "Apache-2.0", 1.0, 30, 37)
    assert got[2].matched_words == 8
    assert ls.scan_licenses(docs.limit(0)).count() == 0


def test_url_rules(spark):
    # Made-up addresses and what the standing rules say of them.
    cases = [("https://www.EXAMPLE.org/es/1?x", "www.example.org", "/es/1", "example.org/es/", "block"),
             ("http://a.org/q#t", "a.org", "/q", "org/", "allow"),
             ("http://borg/q", "borg", "/q", None, "allow"),
             ("http://a.com/de/3", "a.com", "/de/3", "com/de/", "block"),
             ("http://a.com/fr/3", "a.com", "/fr/3", "com/fr/", "allow"),
             ("http://b.net", "b.net", "", None, "allow"), ("no address", "", "", None, "allow"),
             (None, "", "", None, "allow")]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id int, url string")
    for r in ut.judge_urls(pages).collect():
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.page_id][1:]
    assert ut.judge_urls(pages.limit(0)).count() == 0


def test_bad_branch_is_blocked_beyond_its_rules(spark):
    rules = [("block", "a.net/x/1"), ("allow", "a.net/y/1")]
    urls = [f"http://a.net/{branch}/{n}" for branch in "xy" for n in range(100, 250)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {urls[r.page_id]: r for r in ut.judge_urls(pages, rules=rules).collect()}
    assert got["http://a.net/x/222"].rule is None and got["http://a.net/x/222"].verdict == "block"
    assert got["http://a.net/y/222"].verdict == "allow"
    assert got["http://a.net/x/222"].template == "/x/*"


def test_small_steps_do_not_join_opposite_branches(spark):
    branches = [("h", f"/{bad:02}", 10 - bad, bad) for bad in range(11)] + [("other", "/00", 10, 0)]
    rows = spark.createDataFrame(branches, "host string, template string, good long, bad long")
    purity = {(r.host, r.template): r.purity for r in ut.branch_purity(rows).collect()}
    assert purity["h", "/00"] < 0.25 and purity["h", "/10"] > 0.75
    assert len({round(purity["h", f"/{bad:02}"], 1) for bad in range(11)}) < 11
    assert purity["other", "/00"] < 0.2
