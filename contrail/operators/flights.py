"""Flight operators: airport counts, delay statistics and delay leaderboards.

Aggregation and ranking are separate steps so that a stream can keep the
aggregate in its state store and rank each snapshot with the same code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.config import checkpoint_root
from contrail.operators.aggregate import count_by, delay_stats, exact, mean, roll_up, sum_count
from contrail.operators.ranking import top_k, top_k_per_group

DEFAULT_K = 10


def departures_by_airport(pairs: DataFrame) -> DataFrame:
    """Flights per origin: ``origin, n``."""
    return count_by(pairs, "origin")


def arrivals_by_airport(pairs: DataFrame) -> DataFrame:
    """Flights per destination: ``dest, n``. Never added to departures."""
    return count_by(pairs, "dest")


def carrier_arrival_delay(ontime: DataFrame) -> DataFrame:
    """``carrier, n, sum_delay, avg_delay`` of arrival delay."""
    return delay_stats(ontime, ["carrier"], "arr_delay")


def origin_carrier_delay(ontime: DataFrame) -> DataFrame:
    """Departure delay per (origin, carrier)."""
    return delay_stats(ontime, ["origin", "carrier"], "dep_delay")


def origin_dest_delay(ontime: DataFrame) -> DataFrame:
    """Departure delay per (origin, dest); origin equal to dest is kept."""
    return delay_stats(ontime, ["origin", "dest"], "dep_delay")


def route_carrier_delay(ontime: DataFrame) -> DataFrame:
    """Arrival delay per directed route and carrier."""
    return delay_stats(ontime, ["origin", "dest", "carrier"], "arr_delay")


def delay_percentiles(ontime: DataFrame, keys: list[str], measure: str = "arr_delay",
                      accuracy: int = 10000) -> DataFrame:
    """``keys..., n, p50, p90`` of a delay column: the median and 90th percentile,
    each within ``n / accuracy`` ranks of the exact one. ``percentile_approx`` keeps
    a bounded, mergeable summary per group, so a carrier with a third of all
    flights costs one summary per task, not a sort of its rows."""
    q = F.percentile_approx(measure, [0.5, 0.9], accuracy)
    return (ontime.where(F.col(measure).isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(*keys, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def weekly_delay(ontime: DataFrame, key: str = "carrier", measure: str = "arr_delay") -> DataFrame:
    """``key, week_start, n, avg_delay`` per week (Monday) of flight date; lines whose
    date is not a real calendar date form a week of their own (null)."""
    week = F.date_trunc("week", F.col("flight_date")).cast("date").alias("week_start")
    return (ontime.where(F.col(measure).isNotNull()).groupBy(key, week)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(exact(measure)).alias("sum_delay"))
            .select(key, "week_start", "n", mean().alias("avg_delay")))


def top_airports(counts: DataFrame, airport_col: str, k: int = DEFAULT_K) -> DataFrame:
    """The k airports with the highest ``n``, ties by ascending code."""
    ranked = top_k(counts, [F.col("n").desc(), F.col(airport_col).asc()], k)
    return ranked.select(F.col("rank"), airport_col, "n")


def top_ontime_carriers(stats: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k carriers with the lowest mean arrival delay, however few flights."""
    ranked = top_k(stats, [F.col("avg_delay").asc(), F.col("carrier").asc()], k)
    return ranked.select("rank", "carrier", "n", "sum_delay", "avg_delay")


def delay_board(stats: DataFrame, group: list[str], member: str,
                k: int | None = DEFAULT_K) -> DataFrame:
    """Per group, the k members with the lowest ``avg_delay`` (ties by member):
    ``group..., rank, member, n, avg_delay``."""
    ranked = top_k_per_group(stats, group, [F.col("avg_delay").asc(), F.col(member).asc()], k)
    return ranked.select(*group, "rank", member, "n", "avg_delay")


def with_rankings(stats: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The first k members of each ``ranking``: ``ranking, rank, member, n, avg_delay``.
    Rankings with a mean delay go by it, the others by descending ``n``; ties by member."""
    order = [F.col("avg_delay"), F.when(F.col("avg_delay").isNull(), -F.col("n")), F.col("member")]
    return top_k_per_group(stats, ["ranking"], order, k).select(
        "ranking", "rank", "member", "n", "avg_delay")


def daily_boards(daily: DataFrame, since: dt.date, k: int = DEFAULT_K) -> DataFrame:
    """The carriers-per-origin board after each day that has flights, from the last one before
    ``since`` on: ``day`` (their number), ``capture_day, origin, rank, carrier, n, avg_delay``.

    ``daily`` holds counts ``n`` and exact sums ``total`` per ``capture_day, origin, carrier``.
    A carrier's running sum counts from its day until the day of its next one."""
    pair = Window.partitionBy("origin", "carrier").orderBy("day")
    days = daily.select("capture_day").distinct().withColumn(
        "day", F.row_number().over(Window.orderBy("capture_day")))  # a row per day in all
    before, last = days.agg(F.max(F.when(F.col("capture_day") < since, F.col("day"))),
                            F.max("day")).first()
    running = (daily.groupBy("capture_day", "origin", "carrier")
               .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
               .join(days, "capture_day")
               .select("origin", "carrier", F.sum("n").over(pair).alias("n"),
                       F.sum("total").over(pair).alias("total"),
                       F.greatest("day", F.lit(before or 1)).alias("day"),
                       (F.lead("day", default=(last or 0) + 1).over(pair) - 1).alias("until"))
               .where("day <= until")
               .withColumn("day", F.explode(F.sequence("day", "until"))))
    board = delay_board(running.withColumn("avg_delay", mean("total")), ["day", "origin"], "carrier", k)
    return board.join(days, "day")


def board_changes(boards: DataFrame, since: dt.date) -> DataFrame:
    """Carriers whose place on an origin's board differs from the day before: ``entered``,
    ``left`` or ``moved``. ``boards`` are those of :func:`daily_boards`."""
    days = boards.select("day", "capture_day").distinct()
    old, new = (boards.select((F.col("day") + later).alias("day"), "origin", "carrier",
                              F.col("rank").alias(f"{age}_rank"),
                              F.col("avg_delay").alias(f"{age}_avg_delay"))
                for age, later in (("old", 1), ("new", 0)))
    change = (F.when(F.col("old_rank").isNull(), "entered")
              .when(F.col("new_rank").isNull(), "left").otherwise("moved"))
    return (old.join(new, ["day", "origin", "carrier"], "full_outer")
            .where(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
            .join(days, "day").where(F.col("capture_day") >= since)
            .select("capture_day", "origin", "carrier", change.alias("change"), "old_rank",
                    "new_rank", "old_avg_delay", "new_avg_delay"))


def all_boards(ontime: DataFrame, k: int = DEFAULT_K) -> dict[str, DataFrame]:
    """The three delay boards from one aggregate at the finest grain.

    One shuffle aggregates (origin, dest, carrier) with both delay sums; the three
    boards roll that up. The fine aggregate is bounded by the number of routes
    times carriers, not by the number of flights, and is written once with a
    reliable checkpoint: left to the optimizer, each board would prune it to the
    one sum it needs, and the three differing plans would each read the feed.
    """
    checkpoint_root(ontime.sparkSession)
    fine = sum_count(ontime, ["origin", "dest", "carrier"],
                     {"sum_dep": "dep_delay", "sum_arr": "arr_delay"}).checkpoint(eager=True)
    return {
        "origin_airline": delay_board(roll_up(fine, ["origin", "carrier"], "sum_dep"),
                                      ["origin"], "carrier", k),
        "origin_destination": delay_board(roll_up(fine, ["origin", "dest"], "sum_dep"),
                                          ["origin"], "dest", k),
        "top_carriers_route": delay_board(roll_up(fine, ["origin", "dest", "carrier"], "sum_arr"),
                                          ["origin", "dest"], "carrier", k),
    }


def union_boards(boards: dict[str, DataFrame]) -> DataFrame:
    """The three boards in one frame: ``board, group_key, member, rank, n, avg_delay``."""
    a = boards["origin_airline"].select(
        F.lit("origin_airline").alias("board"), F.col("origin").alias("group_key"),
        F.col("carrier").alias("member"), "rank", "n", "avg_delay")
    b = boards["origin_destination"].select(
        F.lit("origin_destination").alias("board"), F.col("origin").alias("group_key"),
        F.col("dest").alias("member"), "rank", "n", "avg_delay")
    c = boards["top_carriers_route"].select(
        F.lit("top_carriers_route").alias("board"),
        F.concat_ws(":", "origin", "dest").alias("group_key"),
        F.col("carrier").alias("member"), "rank", "n", "avg_delay")
    return a.unionByName(b).unionByName(c)
