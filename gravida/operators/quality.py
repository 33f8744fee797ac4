"""Quality views of the raw claims tables: versions, quarantine, lateness, orphans.

These run on the raw extracts before the cohort build and tell a data team
what the register delivered: the current version of each record, rows that
fail basic validation, late arrivals, codes without a claim, how diagnosis
text is written, repeated memberships and patients without membership.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gravida.functions.expressions import is_true, is_valid_code, normalized_code

STUDY_START, STUDY_END = date(2015, 1, 1), date(2023, 12, 31)
LATE_AFTER_DAYS = 90
DAY_MICROS = 86_400_000_000


def latest_versions(df: DataFrame, key: str, order: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    A grouped ``max`` over a struct led by ``order``, partial on the map
    side.  Ties at the greatest ``order`` resolve by the remaining columns,
    so reruns pick the same row.
    """
    others = [c for c in df.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("__best")
    return df.groupBy(key).agg(best).select(
        key, *[F.col(f"__best.{c}").alias(c) for c in others], F.col(f"__best.{order}").alias(order)
    ).select(*df.columns)


def last_loaded(df: DataFrame, key: str, order: str = "loaded_at") -> DataFrame:
    """All rows of each ``key`` that carry its greatest ``order`` value, ties included."""
    newest = df.groupBy(key).agg(F.max(order).alias(order))
    return df.join(newest, [key, order], "left_semi")


def _in_window(d: Column, start: date, end: date) -> Column:
    return (d >= F.lit(start)) & (d <= F.lit(end))


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    arr = F.array(*[F.when(is_true(cond), F.lit(name)) for name, cond in checks])
    return F.array_sort(F.array_distinct(F.array_compact(arr)))


def _no_valid_code(cols) -> Column:
    return ~F.exists(F.array(*[normalized_code(c) for c in cols]), is_valid_code)


def primary_reasons(start: date = STUDY_START, end: date = STUDY_END) -> Column:
    """Why a primary-care row fails validation; empty if it does not."""
    day = F.col("visit_date")
    return _reasons(
        [
            ("member_null", F.col("member_id").isNull()),
            ("date_null", day.isNull()),
            ("date_out_of_window", day.isNotNull() & ~_in_window(day, start, end)),
            ("no_valid_code", _no_valid_code(["dx"])),
        ]
    )


def hospital_reasons(start: date = STUDY_START, end: date = STUDY_END) -> Column:
    """Why a hospital claim row fails validation; empty if it does not."""
    day = F.col("admit_date")
    return _reasons(
        [
            ("member_null", F.col("member_id").isNull()),
            ("date_null", day.isNull()),
            ("date_out_of_window", day.isNotNull() & ~_in_window(day, start, end)),
            ("discharge_before_admit", F.col("discharge_date") < day),
            ("no_valid_code", _no_valid_code(["dx_in", "dx_out"])),
        ]
    )


def quarantine(primary: DataFrame, hospital: DataFrame) -> DataFrame:
    """Source, key, load time and reasons of every row; accepted when there is no reason.

    Both tables carry a ``reasons`` column.
    """
    prim = primary.select(F.lit("primary").alias("source"), F.col("visit_no").alias("record_key"), "loaded_at", "reasons")
    key = F.col("claim_id").cast("string").alias("record_key")
    hosp = hospital.select(F.lit("hospital").alias("source"), key, "loaded_at", "reasons")
    return prim.unionByName(hosp).withColumn("accepted", F.size("reasons") == 0)


def late_arrivals(primary_care: DataFrame, hospital_claims: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Records and late records per (source, service month).

    Late means loaded more than ``after_days`` after the start (UTC) of the
    service day; computed on epoch microseconds, so the session time zone does
    not move the boundary.
    """

    def per_source(df: DataFrame, source: str, date_col: str) -> DataFrame:
        d = F.col(date_col)
        lag = F.unix_micros("loaded_at") - F.unix_date(d).cast("long") * DAY_MICROS
        return df.where(d.isNotNull()).select(
            F.lit(source).alias("source"),
            F.trunc(d, "month").alias("service_month"),
            (lag > F.lit(after_days) * DAY_MICROS).alias("late"),
        )

    rows = per_source(primary_care, "primary", "visit_date").unionByName(
        per_source(hospital_claims, "hospital", "admit_date")
    )
    return (
        rows.groupBy("source", "service_month")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("late").alias("late"))
        .withColumn("pct_late", F.round(F.lit(100.0) * F.col("late") / F.col("records"), 2))
    )


def orphan_secondary_codes(secondary_codes: DataFrame, hospital_claims: DataFrame) -> DataFrame:
    """Secondary code rows whose claim id is in no hospital claim row."""
    claims = hospital_claims.select("claim_id").distinct()
    return secondary_codes.join(claims, "claim_id", "left_anti")


# Text classes of raw diagnosis codes, first match wins.  \A and \z anchor
# the whole text (``$`` would also match before a final line break).
CLEAN_CODE = r"\A[A-Z][0-9]{2}\z"
SUBCODE = r"\A[A-Z][0-9]{3}\z"
DOTTED = r"\A[A-Z][0-9]{2}\.[0-9]+\z"


def code_text_class(col: str) -> Column:
    c = F.col(col)
    return (
        F.when(c.isNull(), "null")
        .when(c.rlike(CLEAN_CODE), "clean")
        .when(c.rlike(SUBCODE), "exact_subcode")
        .when(c.rlike(DOTTED), "dotted")
        .when(F.upper(F.trim(c)).rlike(CLEAN_CODE), "case_or_space")
        .otherwise("other")
    )


def code_text_profile(primary_care: DataFrame, hospital_claims: DataFrame, secondary_codes: DataFrame) -> DataFrame:
    """Rows per (raw code column, text class)."""
    parts = [
        (primary_care, "primary_care.dx", "dx"),
        (hospital_claims, "hospital_claims.dx_in", "dx_in"),
        (hospital_claims, "hospital_claims.dx_out", "dx_out"),
        (secondary_codes, "secondary_codes.dx", "dx"),
    ]
    classed = None
    for df, name, col in parts:
        part = df.select(F.lit(name).alias("column_name"), code_text_class(col).alias("text_class"))
        classed = part if classed is None else classed.unionByName(part)
    return classed.groupBy("column_name", "text_class").agg(F.count(F.lit(1)).alias("rows"))


def enrollee_duplicates(enrollees: DataFrame) -> DataFrame:
    """Members listed more than once; conflicting when the copies differ.

    min and max of the whole row as a struct differ exactly when the rows
    are not all equal (struct order treats null as equal to null).
    """
    row = F.struct(*[F.col(c) for c in enrollees.columns])
    return (
        enrollees.groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("__lo"), F.max(row).alias("__hi"))
        .where(F.col("copies") > 1)
        .select("member_id", "copies", (F.col("__lo") != F.col("__hi")).alias("conflicting"))
    )


def visits_without_enrollment(primary_care: DataFrame, hospital_claims: DataFrame, enrollees: DataFrame) -> DataFrame:
    """Per (source, member_id): raw rows of members missing from enrollees.

    Rows are counted per member first (partial aggregation), so the anti
    join sees one row per member and source, whatever a member's volume.
    """
    counts = (
        primary_care.select(F.lit("primary").alias("source"), "member_id")
        .unionByName(hospital_claims.select(F.lit("hospital").alias("source"), "member_id"))
        .where(F.col("member_id").isNotNull())
        .groupBy("source", "member_id")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    members = enrollees.select("member_id").distinct()
    return counts.join(members, "member_id", "left_anti").select("source", "member_id", "records")


def top_members_by_visits(primary_care: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` members with most primary-care rows, ties by smaller id.

    A top-k: counts are a partial aggregation, the ordering keeps ``n`` rows
    per task, and the rank window runs on those ``n`` rows only.
    """
    counts = (
        primary_care.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    top = counts.orderBy(F.desc("visits"), "member_id").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("visits"), "member_id"))
    return top.select(rank.cast("int").alias("rank"), "member_id", "visits")


def approx_patients_by_province(primary_care: DataFrame, hospital_claims: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct patients per province (HyperLogLog++ sketches).

    ``rsd`` 0.02 is the sketch's relative standard deviation: the error
    stays within 5 % with well over 95 % confidence, and each task ships a
    fixed-size sketch per province instead of member ids.
    """
    rows = primary_care.select("member_id", "province").unionByName(hospital_claims.select("member_id", "province"))
    return (
        rows.where(F.col("member_id").isNotNull() & F.col("province").isNotNull())
        .groupBy("province")
        .agg(F.approx_count_distinct("member_id", rsd).alias("patients"))
    )
