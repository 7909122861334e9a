"""Approximate heavy-hitter queries. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import sketches as sk
from contrail.plans.flights import airport_pairs
from contrail.plans.weblogs import requests


def approx_top_endpoints(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return sk.approx_top(requests(spark, tables_dir), "endpoint", k)


def approx_frequent_ips(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    return sk.approx_frequent(requests(spark, tables_dir), "ip_address", share)


def approx_busiest_airports(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return sk.approx_top(airport_pairs(spark, tables_dir), "origin", k)
