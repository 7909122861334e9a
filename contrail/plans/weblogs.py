"""Access log queries over ``access_log_lines``. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import ingest as ing
from contrail.operators import weblogs as wl
from contrail.plans.landing import ingest_table
from contrail.sources.tables import read_table


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted access log lines as typed request rows."""
    return ing.ingest_access_log(read_table(spark, tables_dir, "access_log_lines")).accepted


def ingest_access_log(spark: SparkSession, tables_dir: str, on_error: str = "drop",
                      folder: str | None = None) -> DataFrame:
    """Typed lines; see :func:`~contrail.plans.landing.ingest_table` for rejects."""
    return ingest_table(spark, tables_dir, "access_log_lines", ing.ACCESS_LOG, on_error, folder)


def content_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.content_size_stats(requests(spark, tables_dir))


def response_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.response_code_counts(requests(spark, tables_dir))


def requests_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.requests_by_ip(requests(spark, tables_dir))


def endpoint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.endpoint_counts(requests(spark, tables_dir))


def frequent_ips(spark: SparkSession, tables_dir: str,
                 threshold: int = wl.FREQUENT_THRESHOLD) -> DataFrame:
    return wl.frequent_ips(wl.requests_by_ip(requests(spark, tables_dir)), threshold)


def top_endpoints(spark: SparkSession, tables_dir: str, k: int = wl.DEFAULT_K) -> DataFrame:
    return wl.top_endpoints(wl.endpoint_counts(requests(spark, tables_dir)), k)


def top_endpoints_as_coded(spark: SparkSession, tables_dir: str,
                           k: int = wl.DEFAULT_K) -> DataFrame:
    """The k least requested endpoints, the form of the top-endpoints report that
    earlier published reports used (kept for comparison with them)."""
    return wl.top_endpoints(wl.endpoint_counts(requests(spark, tables_dir)), k, most=False)
