"""Sessionization by inactivity gap, split by day so one busy key never lands in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, keys: list[str], ts: str, gap_minutes: int = 30,
               session_col: str = "session_start") -> DataFrame:
    """Attach to every event the start time of its session.

    A session is a maximal run of events whose consecutive times are at most ``gap_minutes``
    apart. The row-level windows are partitioned by key *and day*; the step from one day to the
    next is resolved on a per-day summary (one row per key and day), so the work for a key with a
    third of all rows is spread over its days instead of sorted in a single task.
    """
    day = "_day"
    ev = events.withColumn(day, F.to_date(F.col(ts)))
    kd = keys + [day]
    w_row = Window.partitionBy(*kd).orderBy(ts)
    w_day = Window.partitionBy(*keys).orderBy(day)

    # last event time of the previous active day, per key and day
    days = ev.groupBy(*kd).agg(F.max(ts).alias("_day_max"))
    days = days.withColumn("_prev_day_max", F.lag("_day_max").over(w_day)).drop("_day_max")

    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    prev = F.coalesce(F.lag(ts).over(w_row), F.col("_prev_day_max"))
    ev = (ev.join(days, on=kd, how="inner")
          .withColumn("_prev", prev)
          .withColumn("_is_start", F.col("_prev").isNull() | (F.col(ts) > F.col("_prev") + gap)))
    upto = w_row.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_start_in_day", F.max(F.when(F.col("_is_start"), F.col(ts))).over(upto))

    # sessions that began on an earlier day and are still open at the start of this day
    starts = ev.groupBy(*kd).agg(F.max(F.when(F.col("_is_start"), F.col(ts))).alias("_last_start"))
    before = w_day.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carried", F.max("_last_start").over(before)).drop("_last_start")

    return (ev.join(starts, on=kd, how="inner")
            .withColumn(session_col, F.coalesce(F.col("_start_in_day"), F.col("_carried")))
            .drop(day, "_prev_day_max", "_prev", "_is_start", "_start_in_day", "_carried"))
