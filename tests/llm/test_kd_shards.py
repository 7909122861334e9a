"""Shards hold near-equal bytes, keep copies together and number their rows."""

from collections import defaultdict

import pytest

import corpus_pipeline
from contrail.llm import kd_shards
from tests.llm.rows import assert_own_columns_kept, odd_documents, with_clashing_columns, words


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_shards(spark, shards):
    rows = [(i, words(i % 700, 5 + i % 40), ["en", "de", None][i % 3], f"s{i % 7}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    size, slots, texts = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in kd_shards.shard_documents(docs, shards).collect():
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        texts[rows[r.doc_id][1]].add(r.shard)
    assert sorted(size) == list(range(shards))
    assert max(size.values()) - min(size.values()) <= 4 * 400
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(found) == 1 for found in texts.values())


def test_sources_with_a_common_start_have_places_of_their_own(spark):
    rows = [(i, f"{i:05}" * 30, "en", f"archive/{i % 20:02}" if i % 21 else None) for i in range(840)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kinds = docs.select("source").distinct()
    places = kd_shards._with_position(kinds, "source", "place").orderBy("place").collect()
    assert [r.source for r in places] == [None, *(f"archive/{i:02}" for i in range(20))]
    assert [r.place for r in places] == pytest.approx([i / 20 for i in range(21)])
    shards = defaultdict(set)
    for r in kd_shards.documents_in_shards(docs, 4).collect():
        shards[r.source].add(r.shard)
    assert sum(map(len, shards.values())) <= 21 + 3  # each cut parts one source at most


def test_odd_rows(spark):
    docs = with_clashing_columns(odd_documents(spark))
    assert kd_shards.shard_documents(docs, 8).count() == docs.count()
    assert kd_shards.shard_documents(docs, target_bytes=50_000).count() == docs.count()
    placed = kd_shards.documents_in_shards(docs, 3)
    assert sorted(placed.columns) == sorted(docs.columns) and placed.count() == docs.count()
    assert_own_columns_kept(placed)
    assert kd_shards.shard_documents(docs.limit(0), 8).count() == 0


def test_more_text_gives_more_shards(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "SHARD_BYTES", 10_000)
    for count in (60, 600):
        rows = [(i, f"{i:05}" * 60, "en", f"s{i % 5}") for i in range(count)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        size = defaultdict(int)
        for r in corpus_pipeline.assign_shards(spark, docs, "").collect():
            size[r.shard] += len(r.text) + 1
        assert sorted(size) == list(range(-(-count * 301 // 10_000)))
        assert max(size.values()) <= 10_000 + 4 * 301


def test_jobs_do_not_grow_with_the_shards(spark):
    rows = [(i, f"{i:05}" * 30, "en", f"s{i % 7}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    jobs = {}
    for shards in (2, 64):
        spark.sparkContext.setJobGroup(f"shards-{shards}", "")
        assert kd_shards.documents_in_shards(docs, shards).select("shard").distinct().count() == shards
        jobs[shards] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"shards-{shards}"))
    spark.sparkContext.setJobGroup("other", "")
    assert 0 < jobs[64] <= jobs[2] + 12  # one more stage for each level


def test_large_boxes_are_cut_at_the_same_places(spark, monkeypatch):
    rows = [(i, words(i, 5 + i % 60), ["en", "de", None][i % 3], f"s{i % 7}") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    placed = lambda: {r.doc_id: r.shard for r in kd_shards.documents_in_shards(docs, 11).collect()}
    sorted_in_tasks = placed()
    monkeypatch.setattr(kd_shards, "SORTED_CELLS", 150)
    assert placed() == sorted_in_tasks
