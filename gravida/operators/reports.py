"""Episode reports: counts over time, spending, antenatal care, outcome rates.

All of them start from the episode anchors (one row per pregnancy) and join
member-level facts.  Date-range joins are turned into equi joins on
(member, month) so that a member with many records spreads over many keys
instead of loading one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.functions import codes as C
from gravida.operators.visits import DX_COLUMNS

POST_EPISODE_DAYS = 30
PRENATAL_CODES = ("Z34", "Z35", "Z36")


def monthly_episode_counts(anchors: DataFrame) -> DataFrame:
    """Episodes and distinct members per (end month, kind)."""
    return (
        anchors.where(F.col("member_id").isNotNull())
        .groupBy(F.trunc("fin_g", "month").alias("end_month"), "kind")
        .agg(F.count(F.lit(1)).alias("episodes"), F.count_distinct("member_id").alias("members"))
    )


def pregnancy_counts_by_year(clean: DataFrame) -> DataFrame:
    """Pregnancies and abortive ones per (ref_year, n_preg) of the cleaned level."""
    return clean.groupBy("ref_year", "n_preg").agg(
        F.count(F.lit(1)).alias("pregnancies"), F.count_if(F.col("c_abortive") == 1).alias("abortive")
    )


def _months_between(start: Column, end: Column) -> Column:
    """Array of first-of-month dates covering [start, end]."""
    return F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))


def episode_claim_costs(anchors: DataFrame, latest_claims: DataFrame, post_days: int = POST_EPISODE_DAYS) -> DataFrame:
    """Claims, inpatient claims and amount per episode, from ref_start to fin_g + 30 d.

    Claims are first summed per (member, admission day), a partial
    aggregation that leaves every member — also one owning a large share of
    all claims — at most one row per calendar day.  Episodes are exploded
    over the months their window touches (at most a dozen), and the join
    runs on (member_id, month) before the exact date filter: a range join
    as an equi join whose hottest key holds at most 31 claim-day rows.
    """
    episodes = anchors.where(F.col("member_id").isNotNull()).select("member_id", "n_preg", "fin_g", "ref_start")
    window_end = F.date_add("fin_g", post_days)
    keyed = episodes.select(
        "member_id",
        "n_preg",
        "ref_start",
        window_end.alias("window_end"),
        F.explode(_months_between(F.col("ref_start"), window_end)).alias("month"),
    )
    claim_days = (
        latest_claims.where(F.col("member_id").isNotNull() & F.col("admit_date").isNotNull())
        .groupBy("member_id", "admit_date")
        .agg(
            F.count(F.lit(1)).alias("day_claims"),
            F.count_if(F.col("care_type") == "inpatient").alias("day_inpatient"),
            F.sum("claim_amount").alias("day_amount"),
        )
        .withColumn("month", F.trunc("admit_date", "month"))
    )
    hits = (
        keyed.join(claim_days, ["member_id", "month"])
        .where(F.col("admit_date").between(F.col("ref_start"), F.col("window_end")))
        .groupBy("member_id", "n_preg")
        .agg(
            F.sum("day_claims").alias("claims"),
            F.sum("day_inpatient").alias("inpatient"),
            F.sum("day_amount").alias("amount"),
        )
    )
    return (
        episodes.select("member_id", "n_preg")
        .join(hits, ["member_id", "n_preg"], "left")
        .select(
            "member_id",
            "n_preg",
            F.coalesce("claims", F.lit(0)).cast("long").alias("claims"),
            F.coalesce("inpatient", F.lit(0)).cast("long").alias("inpatient"),
            F.coalesce("amount", F.lit(0)).cast("long").alias("amount"),
        )
    )


def approx_interval_quantiles(intervals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """n and approximate p25/p50/p75/p90 of interval_days per prev_kind.

    ``percentile_approx`` returns values that occur in the group, with rank
    error at most n/accuracy (0.01 % of n by default).
    """
    q = F.percentile_approx("interval_days", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        intervals.groupBy("prev_kind")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select(
            "prev_kind",
            "n",
            *[F.col("__q")[i].cast("int").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
        )
    )


def _prenatal_code(col: str) -> Column:
    """Any O code, sub-codes included, or exactly a three-character code of antenatal care."""
    t = F.upper(F.trim(F.col(col)))
    return t.startswith("O") | t.isin(*PRENATAL_CODES)


def antenatal_care_visits(visit_level: DataFrame, refs: DataFrame, dx_columns=DX_COLUMNS) -> DataFrame:
    """Days with any visit within [ref_start, ref] and days with a pregnancy code.

    Visits are first reduced to one row per (member, day); a member has at
    most one row per calendar day and at most seven pregnancies, so the
    member join stays small for every member.
    """
    coded = F.greatest(*[F.coalesce(_prenatal_code(c), F.lit(False)) for c in dx_columns])
    days = (
        visit_level.where(F.col("member_id").isNotNull() & F.col("combined_date").isNotNull())
        .groupBy("member_id", "combined_date")
        .agg(F.max(coded.cast("int")).alias("coded"))
    )
    hits = (
        refs.select("member_id", "n_preg", "ref", "ref_start")
        .join(days, "member_id")
        .where(F.col("combined_date").between(F.col("ref_start"), F.col("ref")))
        .groupBy("member_id", "n_preg")
        .agg(F.count(F.lit(1)).alias("care_days"), F.count_if(F.col("coded") == 1).alias("coded_days"))
    )
    return (
        refs.select("member_id", "n_preg")
        .join(hits, ["member_id", "n_preg"], "left")
        .select(
            "member_id",
            "n_preg",
            F.coalesce("care_days", F.lit(0)).cast("long").alias("care_days"),
            F.coalesce("coded_days", F.lit(0)).cast("long").alias("coded_days"),
        )
    )


def abortion_outcome_rates(anchors: DataFrame, enrollees: DataFrame) -> DataFrame:
    """Share of episodes ending in abortion per (maternal age band, subsid)."""
    members = enrollees.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.min("birth_date").alias("birth_date"), F.min("segment").alias("segment")
    )
    age = F.year("fin_g") - F.year("birth_date")
    band = F.when(age < 20, "<20").when(age <= 35, "20-35").otherwise(">35")
    segment = F.col("segment")
    subsid = (
        F.when(segment.isin(*C.SUBSIDISED_SEGMENTS), 1).when(segment.isNull(), None).otherwise(0).cast("int")
    )
    return (
        anchors.where(F.col("member_id").isNotNull())
        .join(members, "member_id")
        .where(F.col("birth_date").isNotNull())
        .groupBy(band.alias("age_band"), subsid.alias("subsid"))
        .agg(F.count(F.lit(1)).alias("episodes"), F.count_if(F.col("kind") == "abortion").alias("abortions"))
        .withColumn("pct", F.round(F.lit(100.0) * F.col("abortions") / F.col("episodes"), 1))
    )
