"""Heavy hitters in bounded memory with Spark's frequent-items sketch.

``approx_top_k`` / ``approx_top_k_accumulate`` keep a mergeable frequent-items
sketch per task and merge them, so memory per task is bounded by
``max_items_tracked`` however many distinct keys there are, and one hot key costs
one counter. For a sketch tracking M items, every estimate is within
``ERROR_FACTOR / M * N`` of the true count (N rows). The sketch may return its
candidates in any order at a tie, so candidates are re-ranked here with a
deterministic tie-break.

On a stream the same sketch is the aggregation state
(:func:`sketch_state` then :func:`top_from_state`), which stays one row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Worst-case estimate error of the frequent-items sketch, as a multiple of N / M.
ERROR_FACTOR = 3.5
DEFAULT_MAX_ITEMS = 16384


def error_share(max_items: int = DEFAULT_MAX_ITEMS) -> float:
    """Largest estimate error as a share of N."""
    return ERROR_FACTOR / max_items


def _ranked(candidates: DataFrame, key: str, k: int | None) -> DataFrame:
    w = Window.orderBy(F.col("n_est").desc(), F.col(key).asc())
    ranked = candidates.withColumn("rank", F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def _candidates(df: DataFrame, key: str, fetch: int, max_items: int) -> DataFrame:
    top = df.agg(F.expr(f"approx_top_k(`{key}`, {fetch}, {max_items})").alias("top"),
                 F.count(F.lit(1)).alias("total"))
    return (top.select(F.explode("top").alias("c"), "total")
            .select(F.col("c.item").alias(key), F.col("c.count").cast("bigint").alias("n_est"),
                    "total"))


def approx_top(df: DataFrame, key: str, k: int = 10,
               max_items: int = DEFAULT_MAX_ITEMS) -> DataFrame:
    """The k keys with the highest estimated counts: ``rank, key, n_est``. The
    sketch is asked for extra candidates so that ties at the k-th place are
    resolved by ascending key, not by the sketch's internal order."""
    fetch = min(max_items, max(4 * k, k + 16))
    return _ranked(_candidates(df, key, fetch, max_items), key, k).select("rank", key, "n_est")


def approx_frequent(df: DataFrame, key: str, share: float = 0.001,
                    max_items: int = DEFAULT_MAX_ITEMS) -> DataFrame:
    """Keys whose estimated count is at least ``(share - e) * N``, e being the
    sketch's error share: every key with at least ``share * N`` rows is reported,
    and none with fewer than ``(share - 2e) * N``. ``key, n_est``."""
    e = error_share(max_items)
    if share <= 2 * e:
        raise ValueError(f"share {share} is too small for a sketch of {max_items} items")
    fetch = min(max_items, math.ceil(1 / (share - 2 * e)) + 1)
    cands = _candidates(df, key, fetch, max_items)
    return (cands.where(F.col("n_est") >= F.lit(share - e) * F.col("total"))
            .select(key, "n_est"))


def sketch_state(df: DataFrame, key: str, max_items: int = DEFAULT_MAX_ITEMS) -> DataFrame:
    """One row holding the mergeable sketch of ``key`` and the row count; valid as a
    streaming aggregate, whose state is then this single row."""
    return df.agg(F.expr(f"approx_top_k_accumulate(`{key}`, {max_items})").alias("sketch"),
                  F.count(F.lit(1)).alias("total"))


def top_from_state(state: DataFrame, key: str, k: int = 10) -> DataFrame:
    """``rank, key, n_est`` from a sketch state row."""
    fetch = max(4 * k, k + 16)
    cands = (state.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {fetch})")).alias("c"))
             .select(F.col("c.item").alias(key), F.col("c.count").cast("bigint").alias("n_est")))
    return _ranked(cands, key, k).select("rank", key, "n_est")
