"""Watching running jobs: what each batch did, as text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from contrail.operators import ingest as ing

PREVIEW_ROWS = 10
LINES = "label string, line_no int, text string"


def count_lines(classified: DataFrame, name: str) -> DataFrame:
    """``classified`` lines whose accepted and rejected ones are counted as they pass. The
    counts of each batch are in the query's progress under ``name``."""
    status = F.col("status")
    return classified.observe(name, F.count_if(status == ing.ACCEPTED).alias("accepted"),
                              F.count_if(status == ing.REJECTED).alias("rejected"))


class LineCounts(StreamingQueryListener):
    """Hands on a text with the counts of :func:`count_lines` once after every batch."""

    def __init__(self, show: Callable[[str], None]):
        self.show = show
        self.newest: dict[str, int] = {}  # the last batch shown of each query

    def report(self, progress) -> None:
        query, batch = str(progress.runId), progress.batchId
        if not progress.observedMetrics or batch <= self.newest.get(query, -1):
            return
        self.newest[query] = batch
        for name, counts in progress.observedMetrics.items():
            self.show(f"{name}, batch {batch}: {counts.accepted} accepted, "
                      f"{counts.rejected} rejected")

    def onQueryProgress(self, event) -> None:
        self.report(event.progress)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def preview(name: str, rows: DataFrame) -> str:
    """The first rows of a published table under its name."""
    found = [", ".join(map(str, row)) for row in rows.limit(PREVIEW_ROWS).collect()]
    return "\n".join([name, *found])


def labelled(lines: DataFrame) -> str:
    """Report lines (``label, line_no, text``) as text, each report under its label. Reports are
    rankings or short lists, so they fit on a console and in the driver."""
    out, last = [], None
    for row in lines.orderBy("label", "line_no").collect():
        if row.label != last:
            out.append(last := row.label)
        out.append(row.text)
    return "\n".join(out)


def report_lines(rows: DataFrame, label: str, number, *parts) -> DataFrame:
    """One line per row: numbered by ``number``, its text the joined ``parts``."""
    return rows.select(F.lit(label).alias("label"), number.cast("int").alias("line_no"),
                       F.concat(*(F.lit(p) if isinstance(p, str) else p.cast("string")
                                  for p in parts)).alias("text"))
