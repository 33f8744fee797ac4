"""Person-level tables: filtered visits, attributes, normalised codes, case status.

The odds-ratio studies normalise diagnosis text (spaces trimmed, upper
case, first three characters) and keep valid ICD-10 shaped codes only,
unlike the cohort build, which matches raw text exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravida.functions.expressions import is_abortion_outcome, is_valid_code, normalized_code
from gravida.operators.visits import DX_COLUMNS

AGE_MIN, AGE_MAX = 12, 55
PERSON_ATTRIBUTES = ("age_risk", "dom", "subsid", "n_preg")


def individual_filtered(visit_level: DataFrame, age_min: int = AGE_MIN, age_max: int = AGE_MAX) -> DataFrame:
    """Visit rows with a known member and age in [age_min, age_max]."""
    return visit_level.where(F.col("member_id").isNotNull() & F.col("age").between(age_min, age_max))


def individual_level(filtered: DataFrame) -> DataFrame:
    """One row per member: maximum of age, age_risk, dom, subsid, n_preg."""
    cols = ("age", *PERSON_ATTRIBUTES)
    return filtered.groupBy("member_id").agg(*[F.max(c).alias(c) for c in cols])


def person_attributes(filtered: DataFrame) -> DataFrame:
    """One row per member: maximum of each exposure attribute."""
    return filtered.groupBy("member_id").agg(*[F.max(c).alias(c) for c in PERSON_ATTRIBUTES])


def row_codes(dx_columns=DX_COLUMNS) -> F.Column:
    """Array of the row's valid normalised codes (duplicates kept)."""
    return F.filter(
        F.array(*[normalized_code(c) for c in dx_columns]),
        lambda code: is_valid_code(code),
    )


def normalized_codes(filtered: DataFrame, dx_columns=DX_COLUMNS) -> DataFrame:
    """Distinct (member_id, code) of valid normalised codes."""
    return (
        filtered.select("member_id", F.explode(row_codes(dx_columns)).alias("code"))
        .distinct()
    )


def person_case_status(filtered: DataFrame, dx_columns=DX_COLUMNS) -> DataFrame:
    """Per member: is_case (any O00..O08 code), has_valid (any valid code).

    One partial aggregation over the filtered rows, no join: each row
    says whether it holds a valid and an abortion code, the member takes
    the maximum.
    """
    codes = row_codes(dx_columns)
    return filtered.groupBy("member_id").agg(
        F.max(F.exists(codes, is_abortion_outcome).cast("int")).alias("is_case"),
        F.max((F.size(codes) > 0).cast("int")).alias("has_valid"),
    )
