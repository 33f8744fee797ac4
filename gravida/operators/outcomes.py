"""What follows a pregnancy's end: hospital stays, the next pregnancy, and indicators per region and year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gravida.functions.expressions import any_code_in, dbl
from gravida.operators.intervals import merged_periods
from gravida.operators.quality import last_loaded
from gravida.operators.visits import DX_COLUMNS

#: The account that stands for all unidentified patients.
COLLECTIVE_MEMBER = 9999999999999
STUDY_START, STUDY_END = date(2015, 1, 1), date(2023, 12, 31)

#: Days after a delivery's date in which its stay may begin, and after a stay in which the next is a readmission.
STAY_WITHIN_DAYS = 7
READMITTED_WITHIN_DAYS = 42


def inpatient_stays(hospital_claims: DataFrame) -> DataFrame:
    """(member_id, stay_start, stay_end, amount) of each patient's hospital stays.

    Built from the latest versions of inpatient claims, verbatim repeats
    once.  Claims that share a day or lie on neighbouring days, as split bills
    and transfers do, form one stay.  A missing or earlier discharge counts as
    the admission's day.
    """
    claims = last_loaded(hospital_claims, "claim_id").where(
        (F.col("care_type") == "inpatient") & F.col("admit_date").isNotNull() & (F.col("member_id") != COLLECTIVE_MEMBER)
    )
    days = claims.distinct().select(
        "member_id",
        F.col("admit_date").alias("stay_start"),
        F.greatest("admit_date", "discharge_date").alias("stay_end"),
        F.col("claim_amount").alias("amount"),
    )
    return merged_periods(days, "member_id", "stay_start", "stay_end", ("amount",))


def postpartum_readmissions(anchors: DataFrame, hospital_claims: DataFrame) -> DataFrame:
    """The stay of each delivery, and the mother's next stay if it began soon after.

    The stay is the first one that covers a day of the week from the
    delivery's date; deliveries without one are left out.
    """
    stays = inpatient_stays(hospital_claims)
    following = F.lead("stay_start").over(Window.partitionBy("member_id").orderBy("stay_start"))
    after = F.datediff(following, "stay_end")
    soon = after <= READMITTED_WITHIN_DAYS
    stays = stays.withColumns({"readmit_date": F.when(soon, following), "days_after": F.when(soon, after)})
    deliveries = anchors.where(F.col("kind") == "delivery").select("member_id", "n_preg", "fin_g")
    covers = (F.col("stay_end") >= F.col("fin_g")) & (F.col("stay_start") <= F.date_add("fin_g", STAY_WITHIN_DAYS))
    first = F.min(F.struct("stay_start", "stay_end", "amount", "readmit_date", "days_after")).alias("stay")
    return deliveries.join(stays, "member_id").where(covers).groupBy("member_id", "n_preg").agg(first).select("member_id", "n_preg", "stay.*")


def time_to_next_pregnancy(anchors: DataFrame, start: date = STUDY_START, end: date = STUDY_END) -> DataFrame:
    """Kaplan-Meier curve, per kind of pregnancy, of the days until the next one ends.

    Women without a further pregnancy by ``end`` are counted as at risk until
    then.  Only the counts per kind and day, a few thousand rows, are sorted
    and added up; the standard error is Greenwood's.
    """
    following = F.lead("fin_g").over(Window.partitionBy("member_id").orderBy("fin_g"))
    known = anchors.where(F.col("member_id").isNotNull()).withColumn("next", following)
    known = known.where(F.col("fin_g").between(start, end))
    event = F.coalesce(F.col("next") <= F.lit(end), F.lit(False))
    days = F.datediff(F.when(event, F.col("next")).otherwise(F.lit(end)), "fin_g")
    counts = known.groupBy("kind", days.alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count_if(event).alias("events"))
    from_here = Window.partitionBy("kind").orderBy(F.desc("days"))
    rows = counts.withColumn("at_risk", F.sum("n").over(from_here)).where("events > 0")

    so_far = Window.partitionBy("kind").orderBy("days")
    events, left = dbl("events"), dbl(F.col("at_risk") - F.col("events"))
    some = F.min(left).over(so_far) > 0
    # The product of the shares left, as a sum of logarithms; 0 once nobody is left.
    survival = F.when(some, F.exp(F.sum(F.when(left > 0, F.ln(left / dbl("at_risk")))).over(so_far))).otherwise(0.0)
    spread = F.sqrt(F.sum(F.when(left > 0, events / (dbl("at_risk") * left))).over(so_far))
    return rows.select("kind", "days", "at_risk", "events", survival.alias("survival"), F.when(some, survival * spread).alias("std_error"))


def maternal_indicators(
    events: DataFrame, anchors: DataFrame, hospital_claims: DataFrame, enrollees: DataFrame, start: date = STUDY_START, end: date = STUDY_END
) -> DataFrame:
    """Deliveries, caesarean and abortion shares and deaths, weighted to the population.

    One row per province and year, per province, per year, and for all, in
    one aggregation with grouping sets; ``level`` tells them apart, as the
    province can be unknown.  Episodes of members without a sampling weight
    are left out.
    """
    weight = F.when((F.col("weight") > 0) & (F.col("weight") < float("inf")), F.col("weight"))
    weights = enrollees.groupBy("member_id").agg(F.min(weight).alias("weight")).where("weight IS NOT NULL")
    event_days = (
        events.where(F.col("is_abortion") | F.col("is_delivery"))
        .groupBy("member_id", F.col("combined_date").alias("fin_g"))
        .agg(F.min(F.coalesce("h_province", "p_province")).alias("province"), F.max(any_code_in(DX_COLUMNS, ["O82"])).alias("caesarean"))
    )
    episodes = anchors.where(F.col("fin_g").between(start, end)).join(event_days, ["member_id", "fin_g"]).join(weights, "member_id")

    died = last_loaded(hospital_claims, "claim_id").where(F.col("discharge_status") == "died").select("member_id", "admit_date").distinct()
    near = F.col("admit_date").between(F.col("ref_start"), F.date_add("fin_g", READMITTED_WITHIN_DAYS))
    deaths = anchors.join(died, "member_id").where(near).select("member_id", "n_preg", F.lit(True).alias("death")).distinct()
    episodes = episodes.join(deaths, ["member_id", "n_preg"], "left")

    def total(*conditions) -> F.Column:
        counted = F.lit(True)
        for c in conditions:
            counted = counted & c
        return F.coalesce(F.sum(F.when(counted, F.col("weight"))), F.lit(0.0))

    delivery = F.col("kind") == "delivery"
    sums = episodes.cube("province", F.year("fin_g").alias("year")).agg(
        F.grouping_id().alias("grouping"),
        F.count(F.lit(1)).alias("episodes"),
        total().alias("all"),
        total(delivery).alias("deliveries"),
        total(delivery, F.col("caesarean")).alias("caesareans"),
        total(~delivery).alias("abortions"),
        total(F.col("death")).alias("deaths"),
    )

    def share(part: str, whole: str, of: float) -> F.Column:
        return F.when(F.col(whole) > 0, of * F.col(part) / F.col(whole))

    levels = F.array(*[F.lit(x) for x in ("province_year", "province", "year", "all")])
    return sums.where("episodes > 0").select(
        levels[F.col("grouping").cast("int")].alias("level"),
        "province",
        "year",
        "episodes",
        "deliveries",
        share("caesareans", "deliveries", 100.0).alias("caesarean_pct"),
        share("abortions", "all", 100.0).alias("abortion_pct"),
        share("deaths", "deliveries", 100_000.0).alias("deaths_per_100000"),
    )
