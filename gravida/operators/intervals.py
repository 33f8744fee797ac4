"""Periods of days: joining those that touch, and the days two periods share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merged_periods(periods: DataFrame, by: str, start: str, end: str, sums: tuple[str, ...] = ()) -> DataFrame:
    """``periods`` of each ``by`` value joined where they share a day or lie on neighbouring days.

    Chains count: a period belongs to the one before it if it starts by the
    day after the latest end so far, whichever earlier period that end
    belongs to.  ``sums`` are added up.  Periods that start on the same day
    are grouped first, so the window holds at most one row per day and key.
    """
    days = periods.groupBy(by, start).agg(F.max(end).alias(end), *[F.sum(c).alias(c) for c in sums])
    in_order = Window.partitionBy(by).orderBy(start)
    latest = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = latest.isNull() | (F.col(start) > F.date_add(latest, 1))
    numbered = days.withColumn("__opens", opens.cast("int")).withColumn("__run", F.sum("__opens").over(in_order))
    return numbered.groupBy(by, "__run").agg(
        F.min(start).alias(start), F.max(end).alias(end), *[F.sum(c).alias(c) for c in sums]
    ).drop("__run")


def shared_days(start: Column, end: Column, first: Column, last: Column) -> Column:
    """Number of days that lie both from ``start`` to ``end`` and from ``first`` to ``last``."""
    return F.greatest(F.lit(0), F.datediff(F.least(end, last), F.greatest(start, first)) + 1)
