"""Rankings on skewed input: a group holding a third of all rows is split over
several tasks and still ranked exactly."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail.operators.ranking import rank_within_groups, top_k, top_k_per_group


def _skewed(spark):
    hot = spark.range(0, 3000).select(F.lit("hot").alias("g"), (F.col("id") % 97).alias("v"))
    cold = spark.range(0, 6000).select(F.concat(F.lit("g"), (F.col("id") % 50).cast("string"))
                                       .alias("g"), (F.col("id") % 13).alias("v"))
    return hot.unionByName(cold).repartition(8)


def test_full_ranks_split_hot_group_and_match_brute_force(spark):
    # Small input: keep adaptive execution from coalescing it into one partition,
    # as a large input would never be.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        _check_split_ranks(spark)
    finally:
        spark.conf.set(key, "true")


def _check_split_ranks(spark):
    df = _skewed(spark)
    ranked = rank_within_groups(df, ["g"], ["v"])
    got = sorted((r.g, r.rank, r.v) for r in ranked.collect())
    brute = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("v")))
    expected = sorted((r.g, r.rank, r.v) for r in brute.collect())
    assert got == expected
    tasks = (df.sort("g", "v").withColumn("t", F.spark_partition_id())
             .where(F.col("g") == "hot").select("t").distinct().count())
    assert tasks > 1


def test_top_k_per_group_and_global(spark):
    df = _skewed(spark)
    best = top_k_per_group(df, ["g"], [F.col("v").desc()], 2).where(F.col("g") == "hot")
    assert sorted(r.v for r in best.collect()) == [96, 96]
    assert [r.v for r in top_k(df, [F.col("v").desc(), F.col("g")], 3).orderBy("rank").collect()] \
        == [96, 96, 96]
