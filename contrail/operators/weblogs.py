"""Access log statistics: response sizes, status codes, clients and endpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.aggregate import LARGEST_BIGINT, count_by
from contrail.operators.ranking import top_k

DEFAULT_K = 10
FREQUENT_THRESHOLD = 10
REPORT_CAP = 100


def size_figures(requests: DataFrame) -> DataFrame:
    """One global aggregate of ``content_size``: ``n, sum_size, min_size, max_size``. The sum
    is a decimal, which no number of requests can overflow."""
    return requests.agg(*size_columns())


def size_columns() -> list[Column]:
    return [F.count(F.lit(1)).alias("n"),
            F.sum(F.col("content_size").cast("decimal(20,0)")).alias("sum_size"),
            F.min("content_size").alias("min_size"), F.max("content_size").alias("max_size")]


def with_integer_mean(figures: DataFrame) -> DataFrame:
    """Add ``avg_size = floor(sum_size / n)``; no row at all when nothing counted. A sum that
    no bigint can hold is the largest bigint; the mean is right all the same."""
    total = F.least(F.col("sum_size"), F.lit(LARGEST_BIGINT).cast("decimal(20,0)")).cast("bigint")
    return (figures.where(F.col("n") > 0)
            .select("n", total.alias("sum_size"), "min_size", "max_size",
                    F.expr("sum_size div n").alias("avg_size")))


def latest_figures(figures: DataFrame) -> DataFrame:
    """Of several states of the running size figures, the one with the most requests."""
    return figures.orderBy(F.desc("n")).limit(1)


def content_size_stats(requests: DataFrame) -> DataFrame:
    return with_integer_mean(size_figures(requests))


def response_code_counts(requests: DataFrame) -> DataFrame:
    return count_by(requests, "response_code")


def requests_by_ip(requests: DataFrame) -> DataFrame:
    return count_by(requests, "ip_address")


def endpoint_counts(requests: DataFrame) -> DataFrame:
    return count_by(requests, "endpoint")


def frequent_ips(ip_counts: DataFrame, threshold: int = FREQUENT_THRESHOLD) -> DataFrame:
    """Addresses with strictly more than ``threshold`` requests."""
    return ip_counts.where(F.col("n") > threshold).select("ip_address")


def capped_report(df: DataFrame, key: str, cap: int = REPORT_CAP) -> DataFrame:
    """The first ``cap`` rows in ascending key order, as the report prints them."""
    return df.orderBy(key).limit(cap)


def top_endpoints_so_far(top: DataFrame | None, changed: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most requested endpoints after a batch, from those before it and the counts of
    the endpoints that the batch changed. Counts only grow, so no other endpoint can rise."""
    if top is not None:
        kept = top.select("endpoint", "n").join(changed.select("endpoint"), "endpoint", "left_anti")
        changed = kept.unionByName(changed.select("endpoint", "n"))
    return top_endpoints(changed, k)


def top_endpoints(counts: DataFrame, k: int = DEFAULT_K, most: bool = True) -> DataFrame:
    """The k most (or, with ``most=False``, least) requested endpoints, ties by
    ascending endpoint."""
    n = F.col("n").desc() if most else F.col("n").asc()
    return top_k(counts, [n, F.col("endpoint").asc()], k).select("rank", "endpoint", "n")
