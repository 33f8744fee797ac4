"""Data-quality checks of the visit and pregnancy levels, and the cleaning step.

Every check returns lazy DataFrames (failing rows, summaries); writing them
is the job's business.  Predicates read null as "not failing" unless a rule
says otherwise, and membership tests treat a null member id as a value of
its own (null matches null), as the study's checks do.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.functions import codes as C
from gravida.functions.expressions import all_of, any_of, is_true
from gravida.sources.claims import require_columns

AGE_MIN, AGE_MAX = 12, 55
STUDY_START, STUDY_END = date(2015, 1, 1), date(2023, 12, 31)

VISIT_REQUIRED = ("member_id", "combined_date", "age", "age_risk", "dom", "subsid")
VISIT_DX = ("dx_primary", "dx_in", "dx_out", "dx_secondary")
VISIT_DATES = ("combined_date", "ref_start", "fin_g")
PREGNANCY_REQUIRED = ("member_id", "age", "age_risk", "dom", "subsid")


def _age_out(age: str = "age", lo: int = AGE_MIN, hi: int = AGE_MAX) -> Column:
    return is_true((F.col(age) < lo) | (F.col(age) > hi))


def rows_of_members(df: DataFrame, failing: DataFrame, key: str = "member_id") -> DataFrame:
    """Rows of ``df`` whose key equals a key of ``failing`` (null equals null).

    A left semi join on a null-safe equality: Catalyst plans it as a hash
    join on (coalesce(key), isnull(key)), so no nested loop.
    """
    keys = failing.select(F.col(key).alias("__k")).distinct()
    return df.join(keys, df[key].eqNullSafe(keys["__k"]), "left_semi")


# ---------------------------------------------------------------- visit level


def visit_completeness(visits: DataFrame) -> DataFrame:
    """Rows missing a required value or all four codes; identical rows once."""
    required = [c for c in VISIT_REQUIRED if c in visits.columns]
    dx = [c for c in VISIT_DX if c in visits.columns]
    fails = any_of(F.col(c).isNull() for c in required)
    if dx:
        fails = fails | all_of(F.col(c).isNull() for c in dx)
    return visits.where(fails).distinct()


def visit_age_rows(visits: DataFrame) -> DataFrame:
    return visits.where(_age_out())


def visit_age_members(visits: DataFrame) -> DataFrame:
    """All rows of members with an out-of-range age row.

    Rows that are out of range themselves belong to such a member for
    certain; only the others are joined.
    """
    failing = visit_age_rows(visits)
    return failing.unionByName(rows_of_members(visits.where(~_age_out()), failing))


def _outside_window(columns, start: date, end: date) -> Column:
    return any_of(is_true((F.col(c) < F.lit(start)) | (F.col(c) > F.lit(end))) for c in columns)


def visit_date_window(visits: DataFrame, start: date = STUDY_START, end: date = STUDY_END) -> DataFrame:
    """Rows with any present date column outside [start, end]; nulls never fail."""
    cols = [c for c in VISIT_DATES if c in visits.columns]
    return visits.where(_outside_window(cols, start, end))


def one_row(parts: list[DataFrame], order: list[str]) -> DataFrame:
    """Combine one-row count results into one row with columns ``order``.

    Each part is turned into (metric, value) rows; the union is pivoted back
    on the metric names, a keyless aggregation over a handful of rows.
    """
    long = None
    for part in parts:
        pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("long").alias("value")) for c in part.columns])
        rows = part.select(F.explode(pairs).alias("m")).select("m.metric", "m.value")
        long = rows if long is None else long.unionByName(rows)
    return long.groupBy().pivot("metric", order).agg(F.max("value")).select(*order)


def visit_summary(
    visits: DataFrame, start: date = STUDY_START, end: date = STUDY_END, incomplete: DataFrame | None = None
) -> DataFrame:
    """One row: rows_total, completeness_fail, age_out_of_range, temporal_out_of_range.

    ``incomplete`` may give the stored rows of :func:`visit_completeness`, which are then only counted.
    """
    cols = [c for c in VISIT_DATES if c in visits.columns]
    counts = visits.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(_age_out()).alias("age_out_of_range"),
        F.count_if(_outside_window(cols, start, end)).alias("temporal_out_of_range"),
    )
    incomplete = visit_completeness(visits) if incomplete is None else incomplete
    complete = incomplete.agg(F.count(F.lit(1)).alias("completeness_fail"))
    return one_row(
        [counts, complete], ["rows_total", "completeness_fail", "age_out_of_range", "temporal_out_of_range"]
    )


@dataclass
class VisitQc:
    completeness: DataFrame
    age_rows: DataFrame
    age_members: DataFrame
    date_window: DataFrame
    summary: DataFrame


def qc_visit(visits: DataFrame, start: date = STUDY_START, end: date = STUDY_END) -> VisitQc:
    """All visit-level checks as lazy results."""
    return VisitQc(
        completeness=visit_completeness(visits),
        age_rows=visit_age_rows(visits),
        age_members=visit_age_members(visits),
        date_window=visit_date_window(visits, start, end),
        summary=visit_summary(visits, start, end),
    )


# ------------------------------------------------------------ pregnancy level


def flag_columns_present(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.lower().startswith(("a_", "b_", "c_"))]


def conflict_columns_present(df: DataFrame) -> list[str]:
    lower = {c.lower(): c for c in df.columns}
    return [lower[c] for c in C.CONFLICT_COLUMNS if c in lower]


def preg_completeness(preg: DataFrame) -> DataFrame:
    """Rows missing a required attribute or with every flag null; once each."""
    required = [c for c in PREGNANCY_REQUIRED if c in preg.columns]
    flags = flag_columns_present(preg)
    fails = any_of(F.col(c).isNull() for c in required)
    if flags:
        all_null = F.coalesce(*[F.col(c).cast("long") for c in flags]).isNull()
    else:
        all_null = F.lit(True)
    fails = fails | all_null
    return preg.where(fails).distinct()


def preg_age_rows(preg: DataFrame) -> DataFrame:
    """All rows of members with an out-of-range age row, marked in_range_fail."""
    marked = preg.withColumn("in_range_fail", _age_out())
    return rows_of_members(marked, marked.where("in_range_fail"))


def preg_dup_rows(preg: DataFrame) -> DataFrame:
    """Rows whose (member_id, n_preg) occurs on two or more rows (null equals null).

    Only the keys are counted; the wide rows are then met with the repeated
    keys, of which there are normally none.
    """
    require_columns(preg, ["n_preg"], "pregnancy level")
    counts = preg.groupBy(F.col("member_id").alias("__m"), F.col("n_preg").alias("__k")).count()
    keys = counts.where(F.col("count") > 1)
    same = preg["member_id"].eqNullSafe(keys["__m"]) & preg["n_preg"].eqNullSafe(keys["__k"])
    return preg.join(keys, same, "left_semi")


def preg_dup_summary(preg: DataFrame) -> DataFrame:
    """Rows per repeated (member_id, n_preg), most repeated first."""
    require_columns(preg, ["n_preg"], "pregnancy level")
    return (
        preg.where(F.col("member_id").isNotNull() & F.col("n_preg").isNotNull())
        .groupBy("member_id", "n_preg")
        .agg(F.count(F.lit(1)).alias("dup_count"))
        .where(F.col("dup_count") > 1)
        .orderBy(F.desc("dup_count"), "member_id", "n_preg")
    )


def conflict_predicate(preg: DataFrame) -> Column:
    """c_abortive = 1 and a present conflict flag > 0 (nulls as 0).

    The sum folds over an array of the present columns with a
    higher-order function rather than a 31-term ``+`` tree, which keeps
    Catalyst's constraint propagation small on the 290-column table.
    """
    require_columns(preg, ["c_abortive"], "pregnancy level")
    cols = conflict_columns_present(preg)
    if not cols:
        return F.lit(False)
    values = F.array(*[F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")) for c in cols])
    total = F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return is_true((F.coalesce(F.col("c_abortive"), F.lit(0)) == 1) & (total > 0))


def preg_conflicts(preg: DataFrame) -> DataFrame:
    return preg.where(conflict_predicate(preg))


def preg_summary(preg: DataFrame, incomplete: DataFrame | None = None, repeated: DataFrame | None = None) -> DataFrame:
    """One row: rows_total, completeness_fail, age_out_of_range,
    duplicate_member_npreg_keys, validation_conflicts.

    ``incomplete`` and ``repeated`` may give the stored rows of :func:`preg_completeness`
    and :func:`preg_dup_summary`, which are then only counted.
    """
    counts = preg.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(_age_out()).alias("age_out_of_range"),
        F.count_if(conflict_predicate(preg)).alias("validation_conflicts"),
    )
    incomplete = preg_completeness(preg) if incomplete is None else incomplete
    complete = incomplete.agg(F.count(F.lit(1)).alias("completeness_fail"))
    repeated = preg_dup_summary(preg) if repeated is None else repeated
    dups = repeated.agg(F.count(F.lit(1)).alias("duplicate_member_npreg_keys"))
    return one_row(
        [counts, complete, dups],
        [
            "rows_total",
            "completeness_fail",
            "age_out_of_range",
            "duplicate_member_npreg_keys",
            "validation_conflicts",
        ],
    )


@dataclass
class PregnancyQc:
    completeness: DataFrame
    age_rows: DataFrame
    dup_rows: DataFrame
    dup_summary: DataFrame
    conflicts: DataFrame
    summary: DataFrame


def qc_pregnancy(preg: DataFrame) -> PregnancyQc:
    """All pregnancy-level checks; raises if member_id, n_preg or age is absent."""
    require_columns(preg, ["member_id", "n_preg", "age"], "pregnancy level")
    return PregnancyQc(
        completeness=preg_completeness(preg),
        age_rows=preg_age_rows(preg),
        dup_rows=preg_dup_rows(preg),
        dup_summary=preg_dup_summary(preg),
        conflicts=preg_conflicts(preg),
        summary=preg_summary(preg),
    )


# --------------------------------------------------------------- person level

PERSON_REQUIRED = ("member_id", "age", "age_risk", "dom", "subsid")
BINARY_ATTRIBUTES = ("age_risk", "dom", "subsid")
PERSON_SUMMARY_COLUMNS = (
    "rows_total",
    "missing_attribute",
    "age_out_of_range",
    "non_binary_attribute",
    "duplicate_members",
    "without_pregnancy",
)


def person_summary(persons: DataFrame, lo: int = AGE_MIN, hi: int = AGE_MAX) -> DataFrame:
    """One row of checks on the person level, the table the person-level
    odds ratios read, which must hold one row per member.

    rows_total; missing_attribute = rows with a null member or attribute;
    age_out_of_range = age outside [lo, hi]; non_binary_attribute = rows
    where a 0/1 attribute holds another value; duplicate_members = member
    ids found on two or more rows; without_pregnancy = persons with no
    pregnancy ordinal (no episode anchor among their kept visits).

    One pass counts the row checks; the duplicate check is a grouped count
    by member, partial on the map side, so the table is never collected.
    """
    require_columns(persons, list(PERSON_REQUIRED) + ["n_preg"], "person level")
    counts = persons.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(any_of(F.col(c).isNull() for c in PERSON_REQUIRED)).alias("missing_attribute"),
        F.count_if(_age_out("age", lo, hi)).alias("age_out_of_range"),
        F.count_if(any_of(is_true(~F.col(c).isin(0, 1)) for c in BINARY_ATTRIBUTES)).alias("non_binary_attribute"),
        F.count_if(F.col("n_preg").isNull()).alias("without_pregnancy"),
    )
    dups = (
        persons.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("__n"))
        .agg(F.count_if(F.col("__n") > 1).alias("duplicate_members"))
    )
    return one_row([counts, dups], list(PERSON_SUMMARY_COLUMNS))


# ------------------------------------------------------------------- cleaning


def remove_flagged(preg: DataFrame) -> DataFrame:
    """Keep age 12..55 (null dropped), then drop abortive-with-conflict rows."""
    require_columns(preg, ["c_abortive", "age"], "pregnancy level")
    return preg.where(F.col("age").between(AGE_MIN, AGE_MAX)).where(~conflict_predicate(preg))


def remove_flagged_audit(preg: DataFrame) -> DataFrame:
    """One row of cleaning counts, in a single pass over the table."""
    require_columns(preg, ["c_abortive", "age"], "pregnancy level")
    in_age = is_true(F.col("age").between(AGE_MIN, AGE_MAX))
    conflict = conflict_predicate(preg)
    return preg.agg(
        F.count(F.lit(1)).alias("n_original"),
        F.count_if(~in_age).alias("n_dropped_age"),
        F.count_if(in_age).alias("n_after_age"),
        F.count_if(in_age & conflict).alias("n_dropped_conflict"),
        F.count_if(in_age & ~conflict).alias("n_final"),
    )
