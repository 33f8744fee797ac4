"""Pregnancies seen against the time in which their mothers were insured.

Flags of a pregnancy can only be trusted as far back as the member was
insured, and the first pregnancy on record is only known to be one when
some insured time lies before it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravida.functions import codes as C
from gravida.operators import conditions
from gravida.operators.intervals import merged_periods, shared_days

DATA_START = date(2015, 1, 1)
NO_END = date(9999, 12, 31)


def enrolled_periods(membership_periods: DataFrame) -> DataFrame:
    """Disjoint (member_id, start_date, end_date) in which each member was insured.

    An open end counts as no end.  Periods without a start, or that end
    before they start, are left out.
    """
    end = F.coalesce("end_date", F.lit(NO_END))
    valid = membership_periods.select("member_id", "start_date", end.alias("end_date")).where("start_date <= end_date")
    return merged_periods(valid, "member_id", "start_date", "end_date")


def enrolled_refs(refs: DataFrame, periods: DataFrame) -> DataFrame:
    """``refs`` with first_year, days_before, days_during and washed_out.

    ``first_year`` is the year of the member's first insured day, but not
    before the data's first year; the days are insured ones before and during
    the pregnancy, within the data.  A first pregnancy is washed out if it
    ended in the data before or in the member's first year.
    """
    first = periods.groupBy("member_id").agg(F.year(F.min("start_date")).alias("first_year"))
    start, end = F.col("start_date"), F.col("end_date")
    data_start = F.lit(DATA_START)
    before = shared_days(start, end, data_start, F.date_sub("ref_start", 1))
    during = shared_days(start, end, F.greatest("ref_start", data_start), F.col("ref"))
    days = (
        refs.join(periods, "member_id")
        .groupBy("member_id", "n_preg")
        .agg(F.sum(before).cast("int").alias("days_before"), F.sum(during).cast("int").alias("days_during"))
    )
    first_year = F.greatest(F.coalesce("first_year", F.lit(DATA_START.year)), F.lit(DATA_START.year))
    known = refs.join(first, "member_id", "left").join(days, ["member_id", "n_preg"], "left")
    return known.select(
        *refs.columns,
        first_year.cast("int").alias("first_year"),
        F.coalesce("days_before", F.lit(0)).alias("days_before"),
        F.coalesce("days_during", F.lit(0)).alias("days_during"),
        ((F.col("n_preg") == 1) & F.col("ref_year").between(DATA_START.year, first_year)).alias("washed_out"),
    )


def enrolled_pregnancies(visit_level: DataFrame, refs: DataFrame) -> DataFrame:
    """The pregnancy level of the refs of :func:`enrolled_refs` that are not washed out."""
    kept = refs.where(~F.col("washed_out"))
    level = conditions.flagged_pregnancies(visit_level, kept)
    days = kept.select("member_id", "n_preg", "first_year", "days_before", "days_during")
    return level.join(days, ["member_id", "n_preg"]).select(
        *conditions.PREGNANCY_LEVEL_KEYS, "first_year", "days_before", "days_during", *C.flag_columns()
    )
