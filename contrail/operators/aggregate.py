"""Counts and delay statistics per key.

Both are two-phase hash aggregates in the physical plan: each task combines its
rows before the shuffle, so a hot key (one airport holding a third of all flights)
ships one partial row per task, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


DELAY = "decimal(28,10)"
DELAY_SUM = "decimal(38,10)"  # has room for ten billion of the longest delays
LONGEST_DELAY = 9.99e17
LARGEST_INT, LARGEST_BIGINT = 2 ** 31 - 1, 2 ** 63 - 1


def exact(measure: str) -> Column:
    """A delay as a decimal with ten places. Sums of doubles depend on their order, so that
    equal means could differ in the last digit and rank in the wrong order.

    A line may hold a delay of any length, and none may stop a job: delays above 9.99e17
    minutes count as that."""
    return F.least(F.col(measure), F.lit(LONGEST_DELAY)).cast(DELAY)


def mean(total: str = "sum_delay", n: str = "n") -> Column:
    """Mean of an exact sum, as the nearest double. A quotient has more places the fewer
    digits its type allows before the point, so sums that fit are narrowed first."""
    return F.coalesce(*((F.col(total).try_cast(kind) / F.col(n)).cast("double")
                        for kind in (DELAY, DELAY_SUM)))


def whole_delay(*terms: str) -> Column:
    """Sum of whole-minute delays as int; one that is too large for it is the largest int."""
    total = sum((F.col(t).cast("bigint") for t in terms[1:]), F.col(terms[0]).cast("bigint"))
    return F.least(total, F.lit(LARGEST_INT)).cast("int")


def with_mean(sums: DataFrame) -> DataFrame:
    """Add ``avg_delay`` to exact sums and give ``sum_delay`` as a double."""
    return sums.withColumns({"sum_delay": F.col("sum_delay").cast("double"), "avg_delay": mean()})


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per distinct key: ``keys..., n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def delay_stats(df: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """``keys..., n, sum_delay, avg_delay`` of one delay column.

    Only rows with the measure present count (accepted rows always have it)."""
    grouped = (df.where(F.col(measure).isNotNull()).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("n"), F.sum(exact(measure)).alias("sum_delay")))
    return with_mean(grouped)


def sum_count(df: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """``keys..., n`` plus one sum per measure, named by the dict keys. Used to
    aggregate once at a fine grain and roll up to coarser boards."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(exact(src)).alias(name) for name, src in measures.items()])


def roll_up(fine: DataFrame, keys: list[str], sum_col: str) -> DataFrame:
    """Re-aggregate a fine-grained ``n`` and sum to ``keys``, giving
    ``keys..., n, sum_delay, avg_delay``."""
    grouped = fine.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum(sum_col).alias("sum_delay"))
    return with_mean(grouped)
