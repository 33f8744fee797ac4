"""Visit assembly: hospital claims, secondary diagnoses, primary care, membership.

One assembled visit row is a hospital claim row (fanned out over its
secondary diagnoses) matched to the primary-care visit it was referred from,
or either side alone, plus the patient's membership data.  Raw rows count as
they are: repeated rows and claim versions multiply rows, and code text is
carried unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.functions import codes as C
from gravida.functions.expressions import any_code_in

DX_COLUMNS = ("dx_primary", "dx_in", "dx_out", "dx_secondary")

VISIT_COLUMNS = (
    "member_id",
    "visit_no",
    "claim_id",
    "visit_date",
    "admit_date",
    "p_province",
    "h_province",
    "dx_primary",
    "dx_in",
    "dx_out",
    "dx_secondary",
    "birth_date",
    "segment",
)


def assemble_visits(
    primary_care: DataFrame,
    hospital_claims: DataFrame,
    secondary_codes: DataFrame,
    enrollees: DataFrame,
) -> DataFrame:
    """Join the four raw tables into assembled visit rows.

    1. hospital ⟕ secondary codes on claim_id (one row per secondary code);
    2. ⟗ primary care on (member_id, visit_no), null never matching;
    3. ⟕ enrollees on member_id.

    All three are equi joins Catalyst plans as shuffle (or, for a small
    enrollees table, AQE broadcast) joins; the collective account's skew on
    member_id is split by AQE's skew-join handling on the left outer join.

    The full outer join also compares a hash: of (member, visit number) when
    both are known, else of the row's own id (its claim id or its visit
    number).  Rows that cannot match would otherwise all go by their non-null
    half, or to one reducer when both halves are null, and a full outer join
    cannot have its skew split at run time; with a hash of their own they
    spread like any other row.  It stands first, so that rows are sorted by a
    number that hardly any two visits share: had the member stood first, each
    comparison within a member would work the hash out again.  It is computed
    where it is needed, not shuffled.
    """
    matched = matched_visits(primary_care, hospital_claims, secondary_codes)
    return with_members(matched, enrollees).select(*VISIT_COLUMNS)


def matched_visits(primary_care: DataFrame, hospital_claims: DataFrame, secondary_codes: DataFrame) -> DataFrame:
    """The first two joins of :func:`assemble_visits`: its rows without membership data."""
    hosp = hospital_claims.select(
        "claim_id",
        "visit_no",
        "member_id",
        "admit_date",
        F.col("province").alias("h_province"),
        "dx_in",
        "dx_out",
    )
    sec = secondary_codes.select("claim_id", F.col("dx").alias("dx_secondary"))
    hosp_dx = hosp.join(sec, "claim_id", "left")

    prim = primary_care.select(
        F.col("member_id").alias("p_member_id"),
        F.col("visit_no").alias("p_visit_no"),
        "visit_date",
        F.col("province").alias("p_province"),
        F.col("dx").alias("dx_primary"),
    )
    same_visit = (
        (_visit_hash("member_id", "visit_no", "claim_id") == _visit_hash("p_member_id", "p_visit_no", "p_visit_no"))
        & (F.col("member_id") == F.col("p_member_id"))
        & (F.col("visit_no") == F.col("p_visit_no"))
    )
    return hosp_dx.join(prim, same_visit, "full").select(
        F.coalesce("member_id", "p_member_id").alias("member_id"),
        F.coalesce("visit_no", "p_visit_no").alias("visit_no"),
        "claim_id",
        "visit_date",
        "admit_date",
        "p_province",
        "h_province",
        "dx_primary",
        "dx_in",
        "dx_out",
        "dx_secondary",
    )


def with_members(visits: DataFrame, enrollees: DataFrame) -> DataFrame:
    """Add birth_date and segment from membership."""
    return visits.join(enrollees.select("member_id", "birth_date", "segment"), "member_id", "left")


def _visit_hash(member: str, visit_no: str, own: str) -> Column:
    """A hash of member and visit number when both are known, else of the row's own id."""
    known = F.col(member).isNotNull() & F.col(visit_no).isNotNull()
    return F.when(known, F.xxhash64(member, visit_no)).otherwise(F.xxhash64(own))


def age_expr(admit_date="admit_date", visit_date="visit_date", birth_date="birth_date") -> Column:
    """Calendar-year age at the hospital date, else at the primary-care date."""
    return F.when(
        F.col(admit_date).isNotNull(), F.year(admit_date) - F.year(birth_date)
    ).otherwise(F.year(visit_date) - F.year(birth_date))


def with_demographics(visits: DataFrame) -> DataFrame:
    """Add age, age_risk, dom and subsid (int, null when unknown)."""
    age = F.col("age")
    province = F.coalesce("h_province", "p_province")
    segment = F.col("segment")
    return visits.withColumn("age", age_expr().cast("int")).withColumns(
        {
            "age_risk": F.when(age.isNull(), None).when((age < 20) | (age > 35), 1).otherwise(0).cast("int"),
            "dom": F.when(province.isin(*C.MAIN_REGION_PROVINCES), 0)
            .when(province.isNull(), None)
            .otherwise(1)
            .cast("int"),
            "subsid": F.when(segment.isin(*C.SUBSIDISED_SEGMENTS), 1)
            .when(segment.isNull(), None)
            .otherwise(0)
            .cast("int"),
        }
    )


def demographic_facts(visits: DataFrame) -> DataFrame:
    """Visits with no more than :func:`with_demographics` tells apart: the year and the province that count."""
    return visits.withColumns(
        {
            "admit_date": F.trunc(F.coalesce("admit_date", "visit_date"), "year"),
            "visit_date": F.lit(None).cast("date"),
            "h_province": F.coalesce("h_province", "p_province"),
            "p_province": F.lit(None).cast("int"),
        }
    )


def with_events(visits: DataFrame, dx_columns=DX_COLUMNS, normalize: bool = False) -> DataFrame:
    """Add combined_date, is_abortion and is_delivery.

    combined_date is the earlier non-null of the two visit dates.  Event
    codes match the raw text exactly (no trimming or case folding) unless
    ``normalize``, which matches the normalised three-character code as the
    odds-ratio studies do; null codes never match, so both flags are false
    rather than null.
    """
    return visits.withColumns(
        {
            "combined_date": F.least("visit_date", "admit_date"),
            "is_abortion": any_code_in(dx_columns, C.ABORTION_EVENT_CODES, normalize),
            "is_delivery": any_code_in(dx_columns, C.DELIVERY_EVENT_CODES, normalize),
        }
    )
