"""Physical plans: no Python evaluation, no cartesian products, bounded top-k
operators, pruned scans and pushed filters."""

from __future__ import annotations

import datetime as dt
import re
from contrail.plans import flights as fq
from contrail.plans import weblogs as wq
from contrail.plans import words as tq


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_spark_only(p: str):
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p


def test_board_limits_each_group_before_the_shuffle(spark, sf01):
    p = plan(fq.top_carriers_by_origin(spark, sf01))
    assert "WindowGroupLimit" in p and "HashAggregate" in p
    assert "ReadSchema: struct<value:string>" in p
    assert_spark_only(p)


def test_global_top_k_is_bounded(spark, sf01):
    for df in (fq.top_origin_airports(spark, sf01), wq.top_endpoints(spark, sf01),
               fq.top_ontime_carriers(spark, sf01)):
        p = plan(df)
        assert "TakeOrderedAndProject" in p
        assert_spark_only(p)


def test_every_line_is_matched_once(spark, sf01):
    p = plan(fq.ontime(spark, sf01))
    assert p.count("regexp_replace") == 1
    assert p.count("RLIKE") == 0


def test_word_count_pre_aggregates(spark, sf01):
    p = plan(tq.word_counts(spark, sf01))
    assert p.count("HashAggregate") >= 2
    assert_spark_only(p)
