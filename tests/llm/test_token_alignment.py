"""Alignment of whole texts equals a plain walk over both rows of tokens."""

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from contrail.llm import token_alignment as ta
from tests.llm.rows import odd_documents, with_clashing_columns, words

# Made up: blanks of all kinds, special tokens as plain text, and a character that the piece
# tokenizer writes as a blank.
TEXTS = [None, "", " ", "  a  b ", "a▁b c", "x  y\n\n  w", "foo ", " foo", "smile 😀 👍🏽 a",
         "<|endoftext|> a <s> </s>", "漢字 かな 漢字", "\x00 \x01 a", "é é ﬁ … “quoted” — dash",
         "can't  won't ’s", "a\tb \t c\r\n d", "x" * 3000, *(words(i, 40) for i in range(20)),
         *["The quick brown fox, internationally"] * 3]


@pytest.fixture(scope="module")
def pair():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return ta.TokenizerPair((folder / ta.BYTE_BPE).read_bytes(), (folder / ta.PIECE_BPE).read_bytes())


def walk(pair, text):
    """Groups as text and links (a id, b id) of one text."""
    a = pair.a.encode(f" {text}", add_special_tokens=False).ids
    b = pair.b.encode(text or "")
    whole = f" {text}".encode()
    if not text or any(b"".join(table[i] for i in ids) != whole
                       for table, ids in ((pair.a_bytes, a), (pair.b_bytes, b))):
        return 0, 0, [], []
    spans = []
    for ids, table in ((a, pair.a_bytes), (b, pair.b_bytes)):
        end = 0
        spans.append([(i, end, end := end + len(table[i])) for i in ids])
    groups, start = [], 0
    for end in sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]}):
        groups.append("|".join(",".join(str(i) for i, s, e in row if start <= s and e <= end)
                               for row in spans))
        start = end
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    return len(a), len(b), groups, links


def test_equals_plain_walk(spark, pair, monkeypatch):
    monkeypatch.setattr(ta, "COMMON_LINKS", 20)  # so that most links take the way of rare ones
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    links = ta.count_links(docs)
    found = ta.add_rare_links(ta.align_documents(docs, links), links).collect()
    walked = [walk(pair, t) for t in TEXTS]
    counts = Counter(link for w in walked for link in set(w[3]))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    assert {(r.a_id, r.b_id, r.n_docs, r.best) for r in links.collect()} == {
        (a, b, n, n == most[a]) for (a, b), n in counts.items()}
    expected = {(i, n_a, n_b, len(groups), len(held), sum(counts[x] == most[x[0]] for x in held),
                 sum(counts[x] for x in held), ";".join(groups))
                for i, (n_a, n_b, groups, held) in enumerate(walked)}
    assert {tuple(r) for r in found} == expected


def test_odd_rows(spark):
    docs = with_clashing_columns(odd_documents(spark))
    links = ta.count_links(docs)
    found = ta.add_rare_links(ta.align_documents(docs, links), links)
    assert found.count() == docs.count()
    assert found.filter("n_a = 0").count() == 2  # null and empty; blanks have tokens
    none = docs.limit(0)
    assert ta.align_documents(none, ta.count_links(none)).count() == 0
    assert found.filter(F.col("n_links") < F.col("n_best")).count() == 0
