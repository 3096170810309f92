"""Overlap of time intervals, counted by a sweep over their starts and ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000
DAY = 86_400 * SECOND


def _which(at: Column, unit: int) -> Column:
    """Number of the ``unit`` since the epoch that holds the microsecond ``at``."""
    return ((at - F.pmod(at, F.lit(unit))) / unit).cast("long")


def _event(at: Column, change: int, opened: int) -> Column:
    return F.struct(at.cast("long").alias("at"), F.lit(change).alias("change"), F.lit(opened).alias("opened"))


def _highest(rows: DataFrame, unit: str, open: str) -> DataFrame:
    """One row per ``unit``: its net change, its number of intervals, and its highest count with the first moment of it.

    Each input row is a stretch with its highest count ``open``, counted from
    its own start, at the moment ``at``; the changes before it within the unit
    are added here.  Rows move to their unit with plain numbers only.
    """
    before = Window.partitionBy(unit).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("base", F.coalesce(F.sum("change").over(before), F.lit(0)))
    top = F.max(F.struct((F.col(open) + F.col("base")).alias("open"), (-F.col("at")).alias("minus_at")))
    return rows.groupBy(unit).agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"), top.alias("top")).select(
        unit, "change", "opened", F.col("top.open").alias("open"), (-F.col("top.minus_at")).alias("at"))


def daily_peaks(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """For each day with an open interval: how many, the most open at one moment, and the first such moment.

    ``start`` (included) and ``end`` (excluded) are whole microseconds since the
    epoch; intervals that are null or do not end after they start are left out.
    Returns ``day`` (days since the epoch), ``intervals`` (open at any moment of
    the day), ``peak`` and ``peak_at`` (microseconds since the epoch).

    The sweep adds up level by level: events of one microsecond, the moments of
    a second, the seconds of a day, and the days.  Each stretch hands on one row,
    so a task runs through at most a million moments of one second or the
    seconds of one day, however many intervals there are.
    """
    spans = df.select(start.cast("long").alias("s"), end.cast("long").alias("e")).filter("e > s")
    # An interval is counted once on each day that it touches: at its start, then at every midnight.
    first, last = _which(F.col("s"), DAY) + 1, _which(F.col("e") - 1, DAY)
    midnights = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    events = spans.select(F.inline(F.concat(
        F.array(_event(F.col("s"), 1, 1), _event(F.col("e"), -1, 0)),
        F.transform(midnights, lambda day: _event(day * DAY, 0, 1)))))
    moments = events.groupBy("at").agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))
    seconds = _highest(moments.withColumn("second", _which(F.col("at"), SECOND)), "second", "change")
    days = _highest(seconds.drop("second").withColumn("day", _which(F.col("at"), DAY)), "day", "open")
    carried = F.coalesce(F.sum("change").over(  # one row per day
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (days.withColumn("peak", F.col("open") + carried).filter("opened > 0")
            .select("day", F.col("opened").alias("intervals"), "peak", F.col("at").alias("peak_at")))
