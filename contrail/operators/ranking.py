"""Global and per-group rankings.

* :func:`top_k` is a bounded selection (``TakeOrderedAndProject``): each task keeps
  its best k rows and one task merges them.
* :func:`top_k_per_group` is ``row_number() <= k`` over a window; Catalyst inserts a
  ``WindowGroupLimit`` before the shuffle, so at most k rows per group leave each
  task even when one group holds most of the data.
* :func:`rank_within_groups` numbers every row of every group without sending a
  group to one task: a range-partitioned sort spreads a hot group over several
  tasks, and each row's rank is its position in its task plus the rows of its group
  in earlier tasks.

Ties are always broken by the order columns given, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import checkpoint_root

RANK = "rank"


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: list, k: int, rank_col: str = RANK) -> DataFrame:
    """The first k rows by ``order`` with a 1-based int ``rank``."""
    order_cols = _cols(order)
    best = df.orderBy(*order_cols).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int | None,
                    rank_col: str = RANK) -> DataFrame:
    """Per group, the first k rows by ``order`` with a 1-based int ``rank``."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def rank_within_groups(df: DataFrame, group: list[str], order: list,
                       rank_col: str = RANK) -> DataFrame:
    """Every row with its 1-based (bigint) position in its group by ``order``.

    The sort by (group, order) is range-partitioned, so a group larger than one
    task is split across consecutive tasks. Within a task the row index comes from
    ``monotonically_increasing_id`` (task id in the upper bits, row index in the
    lower 33 bits). A small table of row counts per (task, group) gives each task's
    offset within the group; its size is bounded by groups plus tasks, not by rows.

    The numbered rows are written once with a reliable ``checkpoint()`` (under
    ``spark.checkpoint.dir``): both the counts and the final rows read the same
    numbering, whatever partition coalescing or task retries happen later.
    """
    checkpoint_root(df.sparkSession)
    numbered = (df.sort(*_cols(group), *_cols(order))
                .withColumn("_rid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    sorted_rows = (numbered
                   .withColumn("_task", F.shiftright(F.col("_rid"), 33))
                   .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))))
    per_task = (sorted_rows.groupBy("_task", *group)
                .agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_cnt")))
    before = Window.partitionBy(*group).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    joined = sorted_rows.join(offsets.select("_task", *group, "_first", "_before"),
                              on=["_task", *group], how="inner")
    return (joined.withColumn(rank_col, (F.col("_idx") - F.col("_first") + F.col("_before")
                                         + F.lit(1)).cast("bigint"))
            .drop("_rid", "_task", "_idx", "_first", "_before"))
