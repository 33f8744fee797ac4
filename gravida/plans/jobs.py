"""Whole jobs: read raw claims, build, check, clean and study, writing each table.

Each job writes its tables with ``mode("overwrite")`` so a rerun after a
stop replaces, never appends, and reads what it wrote back for the next
stage.  Reading the written Parquet cuts the lineage: a lost executor costs
a re-read of the stage's output, not a recomputation from the raw tables.
Jobs take their output folder as an argument; :func:`work_dir` derives one
from the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.operators import adjusted, conditions, enrolment, episodes, individual, odds, qc, quality, visits
from gravida.plans import cohort
from gravida.sources.claims import (
    COHORT_COLUMNS,
    SchemaError,
    read_claims,
    read_table,
    require_columns,
    schema_status,
    unreadable_values,
    write_table,
)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder ``<spark.checkpoint.dir>/gravida/<name>/<run id>`` per call.

    Each call gets its own run folder, so a stored table, a stream
    checkpoint or a lazily read result of one run is never mixed with, or
    overwritten by, another run over other source tables.  Raises if the
    setting is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an output folder explicitly")
    return f"{root.rstrip('/')}/gravida/{name}/{uuid.uuid4().hex}"


def _write_read(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet", sort_by=None) -> DataFrame:
    write_table(df, path, fmt, sort_by)
    if fmt == "csv":
        return spark.read.option("header", True).schema(df.schema).csv(path)
    return spark.read.format(fmt).load(path)


def check_claims(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> None:
    """Stop before any work if a raw table lacks a column or has a lossy type."""
    bad = [r for r in schema_status(spark, source_dir, fmt) if r[2] != "ok"]
    if bad:
        raise SchemaError("raw claims tables do not match: " + ", ".join(f"{r[0]}.{r[1]}={r[2]}" for r in bad))


def visit_level_build(
    spark: SparkSession, source_dir: str, out_dir: str, fmt: str = "parquet", fill: str = "anchor"
) -> DataFrame:
    """Raw claims -> ``out_dir/assembled_visits`` -> ``out_dir/visit_level``.

    The assembled visits (with demographics, combined date and event flags)
    are stored first: the raw tables are joined once, and the anchor search
    and the carrier step read the stored columns they need instead of
    repeating the joins.  Returns the written visit level.  CSV values that
    can't be read become null and are listed in ``out_dir/unreadable_values``.

    ``fill`` says where n_preg is set: ``"anchor"`` on the anchor rows only,
    ``"running"`` on every dated row as the count of the member's episodes
    ended so far (written to ``out_dir/visit_level_running`` from the stored
    anchor-fill level).
    """
    if fill not in ("anchor", "running"):
        raise ValueError(f"fill must be 'anchor' or 'running', not {fill!r}")
    check_claims(spark, source_dir, fmt)
    if fmt == "csv":
        write_table(unreadable_values(spark, source_dir), f"{out_dir}/unreadable_values")
    level = visit_level_of(spark, read_claims(spark, source_dir, fmt, check=False, columns=COHORT_COLUMNS), out_dir)
    if fill == "running":
        level = _write_read(spark, episodes.running_ordinal(level), f"{out_dir}/visit_level_running")
    return level


def visit_level_of(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """The visit level of the four raw tables, stored with its assembled visits under ``out_dir``."""
    events = _write_read(spark, cohort.visit_events(tables), f"{out_dir}/assembled_visits")
    return _write_read(spark, cohort.visit_level_from_events(events), f"{out_dir}/visit_level")


def pregnancy_cohort_build(spark: SparkSession, source_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw claims -> visit level -> ``out_dir/pregnancy_level`` (290 columns)."""
    visit_level = visit_level_build(spark, source_dir, out_dir, fmt)
    preg = conditions.pregnancy_level(visit_level)
    conditions.check_pregnancy_level_columns(preg)
    return _write_read(spark, preg, f"{out_dir}/pregnancy_level")


def pregnancy_level_build(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Raw claims -> ``out_dir/pregnancy_level``, as :func:`pregnancy_level_of` builds it."""
    check_claims(spark, source_dir)
    return pregnancy_level_of(spark, read_claims(spark, source_dir, check=False, columns=COHORT_COLUMNS), out_dir)


def pregnancy_level_of(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """The pregnancy level of the four raw tables, stored under ``out_dir``, for work that keeps no visit level.

    The rows are those of :func:`pregnancy_cohort_build`.  Visits are stored once,
    as ``out_dir/studied_visits``, with what pregnancies take from them.  Membership
    is joined to the distinct years and provinces of each member instead of to all
    visits, which would be shuffled and sorted once more.
    """
    claims = (tables[t] for t in ("primary_care", "hospital_claims", "secondary_codes"))
    facts = ("member_id", "admit_date", "visit_date", "h_province", "p_province")
    marks = ("member_id", "combined_date", "is_abortion", "is_delivery")
    events = visits.demographic_facts(visits.with_events(visits.matched_visits(*claims)))
    events = events.select(*facts, *visits.DX_COLUMNS, *marks[1:]).where("member_id IS NOT NULL")
    events = _write_read(spark, events, f"{out_dir}/studied_visits")

    anchored = episodes.attach_anchors(events.select(*marks), episodes.episode_anchors(events))
    refs = conditions.washout(cohort.refs_from_visit_level(anchored))
    refs = _write_read(spark, refs, f"{out_dir}/pregnancy_refs")
    known = visits.with_members(events.select(*facts).distinct(), tables["enrollees"])
    attributes = conditions.member_attributes(visits.with_demographics(known))
    preg = conditions.flagged_pregnancies(events, refs, attributes=attributes)
    conditions.check_pregnancy_level_columns(preg)
    return _write_read(spark, preg, f"{out_dir}/pregnancy_level")


def pregnancy_cohort_enrolled(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """The pregnancy level with the washout by each member's first insured year.

    Writes ``out_dir/pregnancy_level_enrolled``, with the insured days before
    and during each pregnancy, and ``out_dir/washed_out``, the pregnancies
    left out.
    """
    visit_level = visit_level_build(spark, source_dir, out_dir)
    periods = enrolment.enrolled_periods(read_table(spark, source_dir, "membership_periods"))
    refs = _write_read(
        spark, enrolment.enrolled_refs(cohort.refs_from_visit_level(visit_level), periods), f"{out_dir}/enrolled_refs"
    )
    write_table(refs.where("washed_out").drop("washed_out"), f"{out_dir}/washed_out")
    return _write_read(spark, enrolment.enrolled_pregnancies(visit_level, refs), f"{out_dir}/pregnancy_level_enrolled")


def individual_level_build(spark: SparkSession, visit_level: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Visit level -> filtered visits and individual level, sorted by member."""
    filtered = _write_read(
        spark, individual.individual_filtered(visit_level), f"{out_dir}/individual_filtered", sort_by=["member_id"]
    )
    level = _write_read(
        spark, individual.individual_level(filtered), f"{out_dir}/individual_level", sort_by=["member_id"]
    )
    return filtered, level


def qc_visit_run(
    spark: SparkSession,
    visit_level: DataFrame,
    out_prefix: str,
    start: date = qc.STUDY_START,
    end: date = qc.STUDY_END,
) -> DataFrame:
    """Run the visit checks; write each result and the summary under ``out_prefix``."""
    result = qc.qc_visit(visit_level, start, end)
    incomplete = _write_read(spark, result.completeness, f"{out_prefix}_completeness")
    for name in ("age_rows", "age_members", "date_window"):
        write_table(getattr(result, name), f"{out_prefix}_{name}")
    return _write_read(spark, qc.visit_summary(visit_level, start, end, incomplete), f"{out_prefix}_summary")


def qc_pregnancy_run(spark: SparkSession, preg: DataFrame, out_prefix: str) -> DataFrame:
    """Run the pregnancy checks; write each result and the summary."""
    result = qc.qc_pregnancy(preg)
    incomplete = _write_read(spark, result.completeness, f"{out_prefix}_completeness")
    repeated = _write_read(spark, result.dup_summary, f"{out_prefix}_dup_summary")
    for name in ("age_rows", "dup_rows", "conflicts"):
        write_table(getattr(result, name), f"{out_prefix}_{name}")
    return _write_read(spark, qc.preg_summary(preg, incomplete, repeated), f"{out_prefix}_summary")


def claims_quarantine(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Split the raw visits and claims into valid and failing rows.

    Writes whole rows: ``out_dir/<table>_clean`` and, with the reasons,
    ``out_dir/<table>_quarantined``.  Returns the verdict on every row.
    """
    checked = {}
    for table, reasons in (("primary_care", quality.primary_reasons()), ("hospital_claims", quality.hospital_reasons())):
        rows = tables[table].withColumn("reasons", reasons)
        clean = F.size("reasons") == 0
        write_table(rows.where(clean).drop("reasons"), f"{out_dir}/{table}_clean")
        write_table(rows.where(~clean), f"{out_dir}/{table}_quarantined")
        checked[table] = rows
    return quality.quarantine(checked["primary_care"], checked["hospital_claims"])


@dataclass
class Cleaned:
    table: DataFrame
    audit: DataFrame


def cleaned_cohort_build(spark: SparkSession, preg: DataFrame, out_dir: str) -> Cleaned:
    """Drop out-of-age and conflicting pregnancies; write the table and audit."""
    require_columns(preg, ["c_abortive", "age"], "pregnancy level")
    table = _write_read(spark, qc.remove_flagged(preg), f"{out_dir}/pregnancy_level_clean")
    audit = _write_read(spark, qc.remove_flagged_audit(preg), f"{out_dir}/remove_flagged_audit")
    return Cleaned(table, audit)


def _report(spark: SparkSession, df: DataFrame, path: str, sort_by) -> DataFrame:
    """Write a small report as one sorted CSV file and return it."""
    return _write_read(spark, df.coalesce(1), path, fmt="csv", sort_by=sort_by)


def or_visit_report(spark: SparkSession, visit_level: DataFrame, out_path: str) -> DataFrame:
    result = odds.or_visit(individual.individual_filtered(visit_level))
    return _report(spark, result, out_path, ["rank"])


def or_individual_report(spark: SparkSession, visit_level: DataFrame, out_path: str) -> DataFrame:
    result = odds.or_individual(individual.individual_filtered(visit_level))
    return _report(spark, result, out_path, ["analysis_type", "rank"])


def or_pregnancy_report(spark: SparkSession, clean: DataFrame, out_path: str) -> DataFrame:
    require_columns(clean, ["c_abortive"], "pregnancy level")
    return _report(spark, odds.or_pregnancy(clean), out_path, ["analysis_type", "rank"])


def or_pregnancy_adjusted(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Odds ratios adjusted for each other; ``out_dir/exposure_patterns`` is what every step of the fit reads."""
    patterns = _write_read(spark, adjusted.exposure_patterns(clean), f"{out_dir}/exposure_patterns")
    return adjusted.adjusted_odds_ratios(patterns)


def cohort_study_run(spark: SparkSession, source_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every stage in order; returns (stage, path, rows) of what was written."""
    visit_level = visit_level_build(spark, source_dir, out_dir, fmt)
    preg = conditions.pregnancy_level(visit_level)
    conditions.check_pregnancy_level_columns(preg)
    preg = _write_read(spark, preg, f"{out_dir}/pregnancy_level")
    individual_level_build(spark, visit_level, out_dir)
    qc_visit_run(spark, visit_level, f"{out_dir}/qc/visit")
    qc_pregnancy_run(spark, preg, f"{out_dir}/qc/pregnancy")
    clean = cleaned_cohort_build(spark, preg, out_dir)
    or_visit_report(spark, visit_level, f"{out_dir}/reports/or_visit")
    or_individual_report(spark, visit_level, f"{out_dir}/reports/or_individual")
    or_pregnancy_report(spark, clean.table, f"{out_dir}/reports/or_pregnancy")
    stages = [
        ("visit_level", f"{out_dir}/visit_level", "parquet"),
        ("pregnancy_level", f"{out_dir}/pregnancy_level", "parquet"),
        ("individual_filtered", f"{out_dir}/individual_filtered", "parquet"),
        ("individual_level", f"{out_dir}/individual_level", "parquet"),
        ("qc_visit_summary", f"{out_dir}/qc/visit_summary", "parquet"),
        ("qc_pregnancy_summary", f"{out_dir}/qc/pregnancy_summary", "parquet"),
        ("pregnancy_level_clean", f"{out_dir}/pregnancy_level_clean", "parquet"),
        ("or_visit", f"{out_dir}/reports/or_visit", "csv"),
        ("or_individual", f"{out_dir}/reports/or_individual", "csv"),
        ("or_pregnancy", f"{out_dir}/reports/or_pregnancy", "csv"),
    ]
    parts = []
    for stage, path, kind in stages:
        reader = spark.read.option("header", True).csv(path) if kind == "csv" else spark.read.parquet(path)
        parts.append(reader.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), F.lit(path).alias("path"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
