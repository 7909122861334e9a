"""Matching each new flight with all earlier ones, however long ago they arrived.

A stream-stream join would keep every flight in its state. Here the flights lie in files
sorted by date, and a batch reads only the dates on which its own flights find partners.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import journeys as jr
from contrail.sinks.snapshots import SnapshotTable


class LegStore:
    """The flights of one streaming query, kept under ``root``. The flights of a batch are one
    version of a table, so a batch that is delivered again finds the same partners as before.
    Every ``merge_every`` batches their files are merged, which keeps the number of files low."""

    def __init__(self, spark: SparkSession, root: str, rules: jr.JourneyRules = jr.DOCUMENTED,
                 merge_every: int = 20):
        self.batches = SnapshotTable(spark, f"{root}/batches")
        self.merged = SnapshotTable(spark, f"{root}/merged")
        self.rules, self.merge_every = rules, merge_every

    @staticmethod
    def _by_date(legs: DataFrame) -> DataFrame:
        # The second column splits a date that holds a large part of the flights.
        return legs.repartitionByRange("flight_date", "msg_id").sortWithinPartitions("flight_date")

    def _earlier(self, version: int) -> DataFrame:
        if version > 1 and version % self.merge_every == 1:
            last = self.batches.read_between(version - self.merge_every, version - 1)
            self.merged.publish(self._by_date(last), version=version - 1)
        merged = (version - 1) // self.merge_every * self.merge_every
        parts = [self.merged.read_between(1, merged), self.batches.read_between(merged + 1, version - 1)]
        parts = [p for p in parts if p is not None]
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def _store(self, legs: DataFrame, version: int) -> DataFrame:
        # Sorting by range reads its input twice, and the lines are costly to parse.
        legs = legs.persist()
        self.batches.publish(self._by_date(legs), version=version)
        legs.unpersist()
        return self.batches.read(version)

    @staticmethod
    def _partner_days(legs: DataFrame, gap: int):
        """The condition that a flight leaves ``gap`` days before (1) or after (-1) one of ``legs``."""
        # A batch has no more dates than the calendar.
        days = [r[0] for r in legs.select("flight_date").distinct().collect()]
        return lambda sign: F.date_add("flight_date", sign * gap).isin(days)

    def schedule(self, legs: DataFrame, batch_id: int) -> DataFrame:
        """Store the flights of a batch and return one journey per route and delay
        (:func:`~contrail.operators.journeys.route_schedule`) of those that they complete."""
        version = batch_id + 1
        new = self._store(legs, version)
        met = new.withColumn(jr.FRESH, F.lit(True))
        if version > 1:
            on = self._partner_days(new, self.rules.gap_days)
            met = met.unionByName(self._earlier(version).where(on(1) | on(-1))
                                  .withColumn(jr.FRESH, F.lit(False)))
        return jr.route_schedule_from_legs(met, self.rules)

    def journeys(self, legs: DataFrame, batch_id: int) -> DataFrame:
        """Store the flights of a batch and return the scored journeys that they complete.

        The number of tasks follows the journeys, which outnumber the flights by far."""
        version, rules = batch_id + 1, self.rules
        new = met = self._store(legs, version)
        sides = [(new, new)]
        if version > 1:
            earlier, on = self._earlier(version), self._partner_days(new, rules.gap_days)
            before, after = earlier.where(on(1)), earlier.where(on(-1))
            sides += [(new, after), (before, new)]
            met = new.unionByName(earlier.where(on(1) | on(-1)))
        keys, tasks = ["hub", "date2"], jr.pairing_tasks(met, rules, jr.WRITTEN_JOURNEYS)
        pairs = [jr.first_legs(a, rules).repartition(tasks, *keys)
                 .join(jr.second_legs(b, rules).repartition(tasks, *keys), keys)
                 .select(*jr.CONNECTION_COLUMNS) for a, b in sides]
        return jr.score(reduce(DataFrame.unionByName, pairs), rules)
