"""Tables that are published by changed keys. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter

from contrail.operators import weblogs
from contrail.sinks.keyed import KeyedPublisher, KeyedTable


def test_newest_rows_count_and_batches_stay_small(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", ["k"], full_every=3)
    frame = lambda rows: spark.createDataFrame(rows, "k string, n long")
    publish = KeyedPublisher(table, "job", start=frame([("seed", 1), ("a", 1)]))
    expected = {"seed": 1}
    for batch in range(8):
        rows = [("a", batch), (None, 10 * batch), (f"k{batch}", 0)]
        publish(frame(rows), batch)
        expected.update(rows)
        assert dict(map(tuple, table.read().collect())) == expected
        publish(frame([("a", -1)]), batch)  # delivered again
        KeyedPublisher(table, "job")(frame([("a", -1)]), batch)  # and after a restart
    assert dict(map(tuple, table.read().collect())) == expected
    assert {table.changes.read(v).count() for v in table.changes.versions()} == {3}
    assert table.full.versions() == [1, 4, 7]
    KeyedPublisher(table, "another job")(frame([("b", 1)]), 0)
    assert [tuple(r) for r in table.read().collect()] == [("b", 1)]


def test_top_endpoints_follow_from_changed_counts(spark):
    rng, counts, top = random.Random(4), Counter(), None
    for _ in range(6):
        batch = Counter(f"/{min(rng.randrange(40), rng.randrange(40))}" for _ in range(60))
        counts += batch
        changed = spark.createDataFrame([(e, counts[e]) for e in batch], "endpoint string, n long")
        rows = weblogs.top_endpoints_so_far(top, changed, 5).collect()
        best = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:5]
        assert [tuple(r) for r in rows] == [(i, *c) for i, c in enumerate(best, 1)]
        top = spark.createDataFrame(rows)
