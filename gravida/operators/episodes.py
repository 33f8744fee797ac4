"""Pregnancy episodes: gap-based sessionisation of abortion and delivery dates.

An event is a visit row with a combined date that carries an abortion or a
delivery code.  Per member (all null member ids form one group), an event
date starts a new episode when it is the member's first event date or the
previous event date, anchor or not, lies at least ``gap_days`` earlier.

Only the previous *distinct* event date matters, so the work runs on
distinct (member, date) pairs: the aggregation is partial (map side), which
bounds every member — also the collective account that owns a large share of
all visits — to at most one row per calendar day before the window sorts it.
The window is therefore never skewed by a hot member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELIVERY_OFFSET_DAYS = 280
ABORTION_OFFSET_DAYS = 140
EPISODE_GAP_DAYS = 180


def event_days(events: DataFrame) -> DataFrame:
    """Distinct (member_id, combined_date) of event rows with kind flags."""
    return (
        events.where(F.col("combined_date").isNotNull() & (F.col("is_abortion") | F.col("is_delivery")))
        .groupBy("member_id", "combined_date")
        .agg(F.max(F.col("is_delivery").cast("int")).alias("has_delivery"))
    )


def episode_anchors(
    events: DataFrame,
    gap_days: int = EPISODE_GAP_DAYS,
    delivery_offset: int = DELIVERY_OFFSET_DAYS,
    abortion_offset: int = ABORTION_OFFSET_DAYS,
) -> DataFrame:
    """One row per episode: member_id, n_preg, fin_g, ref_start, kind.

    ``events`` needs member_id, combined_date, is_abortion, is_delivery.
    n_preg numbers a member's episodes by date (no upper bound); fin_g is the
    anchor date; kind is 'delivery' when any event row of that member and
    date is a delivery, else 'abortion'; ref_start is fin_g minus the kind's
    offset.
    """
    days = event_days(events)
    by_member = Window.partitionBy("member_id").orderBy("combined_date")
    prev = F.lag("combined_date").over(by_member)
    anchors = days.withColumn(
        "is_anchor", prev.isNull() | (F.datediff("combined_date", prev) >= gap_days)
    ).where("is_anchor")
    kind = F.when(F.col("has_delivery") == 1, F.lit("delivery")).otherwise(F.lit("abortion"))
    offset = F.when(F.col("has_delivery") == 1, F.lit(delivery_offset)).otherwise(F.lit(abortion_offset))
    return anchors.select(
        "member_id",
        F.row_number().over(by_member).cast("int").alias("n_preg"),
        F.col("combined_date").alias("fin_g"),
        F.date_sub("combined_date", offset).alias("ref_start"),
        kind.alias("kind"),
    )


#: Parts into which a member's event rows of one day are dealt to pick an anchor's carrier.
CARRIER_PARTS = 64


def attach_anchors(events: DataFrame, anchors: DataFrame) -> DataFrame:
    """Carry each anchor's fin_g, ref_start and n_preg on exactly one visit row.

    The carrier is an event row of that member on the anchor date, a
    delivery row if there is one; other rows get nulls.  Among equal
    candidates the choice is by the full row content, so the output is the
    same multiset of rows whatever the input order.

    Rows without a date or an abortion or delivery code never carry an anchor and
    pass straight through: no join, shuffle or sort.  Only event rows — a
    small share of all visits — are shuffled.  The carrier is picked in two
    steps, first within each of ``CARRIER_PARTS`` parts of a member's day,
    dealt by row content, then among the firsts of the parts, so that no task
    holds all rows of a day on which one member id has very many.  In the
    second step the anchors stand as rows of their own before the firsts of
    their day, and the row that follows an anchor carries it, which saves a
    join.  Read ``events`` from stored files: it is used by both branches and
    by the anchor computation.
    """
    is_event = (F.col("is_abortion") | F.col("is_delivery")) & F.col("combined_date").isNotNull()
    passthrough = events.where(~is_event).select(
        *events.columns,
        F.lit(None).cast("date").alias("fin_g"),
        F.lit(None).cast("date").alias("ref_start"),
        F.lit(None).cast("int").alias("n_preg"),
    )
    order_cols = [F.col("is_delivery").desc()] + [
        F.col(c).asc_nulls_first() for c in events.columns if c not in ("is_abortion", "is_delivery")
    ]
    day = ("member_id", "combined_date")
    part = F.pmod(F.xxhash64(*events.columns), F.lit(CARRIER_PARTS))
    first = F.row_number().over(Window.partitionBy(*day, "__part").orderBy(*order_cols)) == 1
    firsts = F.when(first, F.lit(-1).cast("long")).otherwise(F.col("__part"))
    dealt = events.where(is_event).withColumn("__part", part).withColumn("__part", firsts)
    marks = anchors.select(
        "member_id",
        F.col("fin_g").alias("combined_date"),
        F.lit(-1).cast("long").alias("__part"),
        F.col("fin_g").alias("a_fin_g"),
        F.col("ref_start").alias("a_ref_start"),
        F.col("n_preg").alias("a_n_preg"),
    )
    is_mark = F.col("a_fin_g").isNotNull()
    pick = Window.partitionBy(*day, "__part").orderBy(is_mark.desc(), *order_cols)
    carried = (
        dealt.unionByName(marks, allowMissingColumns=True)
        .select(
            *events.columns,
            is_mark.alias("__mark"),
            F.lag("a_fin_g").over(pick).alias("fin_g"),
            F.lag("a_ref_start").over(pick).alias("ref_start"),
            F.lag("a_n_preg").over(pick).alias("n_preg"),
        )
        .where(~F.col("__mark"))
        .drop("__mark")
    )
    return passthrough.unionByName(carried)


def pregnancy_refs(anchors: DataFrame, max_k: int = 7) -> DataFrame:
    """Reference dates per (member, pregnancy ordinal 1..max_k).

    Rows of the anchor table with a known member: ref = fin_g, ref_start,
    ref_year = year(ref).
    """
    return anchors.where(F.col("member_id").isNotNull() & F.col("n_preg").between(1, max_k)).select(
        "member_id",
        "n_preg",
        F.col("fin_g").alias("ref"),
        "ref_start",
        F.year("fin_g").alias("ref_year"),
    )


def anchors_from_visit_level(visit_level: DataFrame) -> DataFrame:
    """Recover the anchor table (without kind) from a visit-level table.

    The carrier rows are those with fin_g; they hold the anchor's own
    ordinal under either fill of n_preg.
    """
    return visit_level.where(F.col("fin_g").isNotNull()).select("member_id", "n_preg", "fin_g", "ref_start")


def running_ordinal(visit_level: DataFrame) -> DataFrame:
    """The visit level with n_preg on every dated row: the running count.

    n_preg becomes the number of the member's episodes that ended on or
    before the row's combined date (0 before the first; all null member ids
    are one member); rows without a date get null.  Anchor rows keep their
    own ordinal, and fin_g / ref_start stay on the carrier rows only, so
    the pregnancy level built from either fill is the same.

    The count runs on distinct (member, day) pairs against the member's
    anchors (a handful per member, one per 180 days at most), so a member
    with very many visits is bounded by its days; the counts join back on
    (member, day), which spreads such a member over its days.
    """
    anchors = visit_level.where(F.col("fin_g").isNotNull()).select(
        F.col("member_id").alias("a_member_id"), F.col("fin_g").alias("a_fin_g")
    )
    days = visit_level.where(F.col("combined_date").isNotNull()).select("member_id", "combined_date").distinct()
    counts = (
        days.join(
            anchors,
            days["member_id"].eqNullSafe(anchors["a_member_id"]) & (anchors["a_fin_g"] <= days["combined_date"]),
            "left",
        )
        .groupBy("member_id", "combined_date")
        .agg(F.count("a_fin_g").cast("int").alias("__running"))
        .select(F.col("member_id").alias("r_member_id"), F.col("combined_date").alias("r_date"), "__running")
    )
    joined = visit_level.join(
        counts,
        visit_level["member_id"].eqNullSafe(counts["r_member_id"]) & (visit_level["combined_date"] == counts["r_date"]),
        "left",
    )
    return joined.select(*[F.col("__running").alias(c) if c == "n_preg" else visit_level[c] for c in visit_level.columns])


def pregnancy_order_counts(anchors: DataFrame) -> DataFrame:
    """Members with a 1st, 2nd, ... pregnancy episode."""
    return (
        anchors.where(F.col("member_id").isNotNull())
        .groupBy("n_preg")
        .agg(F.count_distinct("member_id").alias("members"))
    )


def inter_pregnancy_intervals(anchors: DataFrame) -> DataFrame:
    """Days between consecutive episode ends of each member (n_preg ≥ 2).

    A lag over the member's anchors: at most one anchor per ``gap_days``
    per member, so the window partitions are small for every member.
    """
    by_member = Window.partitionBy("member_id").orderBy("n_preg")
    return (
        anchors.where(F.col("member_id").isNotNull())
        .select(
            "member_id",
            "n_preg",
            "fin_g",
            "kind",
            F.lag("n_preg").over(by_member).alias("prev_n_preg"),
            F.lag("fin_g").over(by_member).alias("prev_fin_g"),
            F.lag("kind").over(by_member).alias("prev_kind"),
        )
        .where(F.col("prev_n_preg") == F.col("n_preg") - 1)
        .select(
            "member_id",
            "n_preg",
            "prev_fin_g",
            F.datediff("fin_g", "prev_fin_g").alias("interval_days"),
            "kind",
            "prev_kind",
        )
    )


def npreg_value_counts(visit_level: DataFrame) -> DataFrame:
    """Visit rows per n_preg value, null counted as a value of its own."""
    return visit_level.groupBy("n_preg").agg(F.count(F.lit(1)).alias("rows"))
