"""Every named result of the library as a function of (spark, source_dir).

``source_dir`` holds the four raw claims tables as ``<name>.parquet``.  The
functions are lazy unless their name says they build (``*_build``, ``*_run``,
``*_report``): those run the whole job, write its tables under
:func:`gravida.plans.jobs.work_dir` and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.functions import codes
from gravida.operators import associations, conditions, episodes, individual, matching, odds, outcomes, qc, quality, reports, visits
from gravida.plans import cohort, jobs, refresh
from gravida.sources import claims as src
from gravida.sources import store
from gravida.streaming import claims_stream, episodes_stream


# Columns of the person- and pregnancy-level report views (the written files
# also hold prevalences and pair ordinals).
REPORT_COLUMNS = (
    "analysis_type",
    "label",
    "rank",
    "odds_ratio",
    "ci_lower",
    "ci_upper",
    "significance",
    "cell_a",
    "cell_b",
    "cell_c",
    "cell_d",
)


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return src.read_claims(spark, source_dir)


def _visit_level(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The stored visit level, built under the work folder of ``name``.

    Every visit-level result reads the stored table, so the raw tables are
    joined once per build and the lineage is cut there.
    """
    return jobs.visit_level_build(spark, source_dir, jobs.work_dir(spark, name))


def _refs(spark: SparkSession, source_dir: str) -> DataFrame:
    return episodes.pregnancy_refs(cohort.anchors(_tables(spark, source_dir)))


def _pregnancy_level(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The written pregnancy level, built under the work folder of ``name``.

    Checks and studies read the stored 290-column table, as the study does:
    the stored table cuts the lineage, and Catalyst no longer has to carry
    constraints through the 283 pivoted aliases.
    """
    return jobs.pregnancy_level_build(spark, source_dir, jobs.work_dir(spark, name))


def _clean(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return qc.remove_flagged(_pregnancy_level(spark, source_dir, name))


def _filtered(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return individual.individual_filtered(_visit_level(spark, source_dir, name))


# ------------------------------------------------------------------ sources


def claims_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return src.claims_schema_check(spark, source_dir)


# ------------------------------------------------------------- visit level


def assemble_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort.assembled(_tables(spark, source_dir))


def visit_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    df = visits.with_demographics(cohort.assembled(_tables(spark, source_dir)))
    return df.select("member_id", "visit_no", "claim_id", "visit_date", "admit_date", "age", "age_risk", "dom", "subsid")


def visit_events(spark: SparkSession, source_dir: str) -> DataFrame:
    df = visits.with_events(cohort.assembled(_tables(spark, source_dir)))
    return df.select("member_id", "visit_no", "claim_id", "combined_date", "is_abortion", "is_delivery")


def episode_anchors(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort.anchors(_tables(spark, source_dir))


def pregnancy_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _refs(spark, source_dir)


def pregnancy_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return episodes.pregnancy_order_counts(cohort.anchors(_tables(spark, source_dir)))


def inter_pregnancy_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return episodes.inter_pregnancy_intervals(cohort.anchors(_tables(spark, source_dir)))


def npreg_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return episodes.npreg_value_counts(_visit_level(spark, source_dir, "npreg_value_counts"))


def visit_sample(spark: SparkSession, source_dir: str, n: int = 20, seed: int = 42) -> DataFrame:
    """``n`` visit-level rows for inspection, repeatable for a fixed seed."""
    rows = sample_rows(_visit_level(spark, source_dir, "visit_sample"), n, seed)
    return rows.select("member_id", "visit_no", "combined_date", "ref_start", "fin_g")


def sample_rows(df: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """``n`` rows drawn at random without replacement, each row as likely as any other.

    Rows are drawn by a seeded hash of their content and, among identical
    rows, of a running number, so the same seed and input give the same rows
    whatever their order.  Only hashes are shuffled; the ``n`` drawn ones
    then pick their rows.
    """
    content = F.xxhash64(*df.columns)
    copies = df.groupBy(content.alias("__row")).agg(F.count(F.lit(1)).alias("__n"))
    numbered = copies.select("__row", F.explode(F.sequence(F.lit(1), F.col("__n"))).alias("__copy"))
    drawn = numbered.orderBy(F.xxhash64(F.lit(seed), "__row", "__copy"), "__row", "__copy").limit(n)
    times = drawn.groupBy("__row").agg(F.count(F.lit(1)).alias("__times"))
    picked = df.withColumn("__row", content).join(F.broadcast(times), "__row").dropDuplicates(["__row"])
    return picked.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(*df.columns)


def visit_level_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.visit_level_build(spark, source_dir, jobs.work_dir(spark, "visit_level_build"))


def visit_level_running(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visit level with n_preg on every dated row as a running count of episodes."""
    return jobs.visit_level_build(spark, source_dir, jobs.work_dir(spark, "visit_level_running"), fill="running")


# --------------------------------------------------------- pregnancy level


def period_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    vl = _visit_level(spark, source_dir, "period_labels")
    return conditions.period_labels(vl, cohort.refs_from_visit_level(vl))


def condition_long(spark: SparkSession, source_dir: str) -> DataFrame:
    vl = _visit_level(spark, source_dir, "condition_long")
    return conditions.condition_long(vl, cohort.refs_from_visit_level(vl))


def first_pregnancy_washout(spark: SparkSession, source_dir: str) -> DataFrame:
    return conditions.washed_out(_refs(spark, source_dir)).select("member_id", "n_preg", "ref", "ref_year")


def pregnancy_cohort_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.pregnancy_cohort_build(spark, source_dir, jobs.work_dir(spark, "pregnancy_cohort_build"))


def pregnancy_flag_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    return conditions.flag_prevalence(_pregnancy_level(spark, source_dir, "pregnancy_flag_prevalence"))


def flag_prevalence_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of pregnancies carrying each condition during pregnancy, per reference year.

    Coding habits drift across data years; a flag whose share jumps in one
    year points at coding, not at the pregnancies, and should be checked
    before the years are pooled in the odds-ratio studies.  Flags for before
    and after a pregnancy are left out: they cover all data on that side, so
    their shares move with the year whatever the coding.
    """
    preg = _pregnancy_level(spark, source_dir, "flag_prevalence_by_year")
    return conditions.flag_prevalence(preg, by=("ref_year",), flags=[f for f in codes.flag_columns() if f.startswith("c_")])


# --------------------------------------------------------------- individual


def individual_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    return _filtered(spark, source_dir, "individual_filtered").select(
        "member_id", "age", "age_risk", "dom", "subsid", "n_preg", "combined_date"
    )


def individual_level_build(spark: SparkSession, source_dir: str) -> DataFrame:
    out = jobs.work_dir(spark, "individual_level_build")
    vl = jobs.visit_level_build(spark, source_dir, out)
    return jobs.individual_level_build(spark, vl, out)[1]


def qc_individual_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks of the written person level: one row per member, attributes in range."""
    out = jobs.work_dir(spark, "qc_individual_level")
    vl = jobs.visit_level_build(spark, source_dir, out)
    return qc.person_summary(jobs.individual_level_build(spark, vl, out)[1])


def person_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return individual.person_attributes(_filtered(spark, source_dir, "person_attributes"))


def normalized_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return individual.normalized_codes(_filtered(spark, source_dir, "normalized_codes"))


def person_case_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return individual.person_case_status(_filtered(spark, source_dir, "person_case_status"))


def person_code_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return odds.person_groups(_filtered(spark, source_dir, "person_code_groups"))


# ---------------------------------------------------------------------- qc


def _visit_qc(spark: SparkSession, source_dir: str, name: str) -> qc.VisitQc:
    return qc.qc_visit(_visit_level(spark, source_dir, name))


def qc_visit_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return _visit_qc(spark, source_dir, "qc_visit_completeness").completeness


def qc_visit_age_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _visit_qc(spark, source_dir, "qc_visit_age_rows").age_rows


def qc_visit_age_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return _visit_qc(spark, source_dir, "qc_visit_age_members").age_members


def qc_visit_date_window(spark: SparkSession, source_dir: str) -> DataFrame:
    return _visit_qc(spark, source_dir, "qc_visit_date_window").date_window


def qc_visit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _visit_qc(spark, source_dir, "qc_visit_summary").summary


def qc_visit_run(spark: SparkSession, source_dir: str) -> DataFrame:
    out = jobs.work_dir(spark, "qc_visit_run")
    vl = jobs.visit_level_build(spark, source_dir, out)
    return jobs.qc_visit_run(spark, vl, f"{out}/qc_pregvisit")


def _preg_qc(spark: SparkSession, source_dir: str, name: str) -> qc.PregnancyQc:
    return qc.qc_pregnancy(_pregnancy_level(spark, source_dir, name))


def qc_preg_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return _preg_qc(spark, source_dir, "qc_preg_completeness").completeness


def qc_preg_age_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _preg_qc(spark, source_dir, "qc_preg_age_rows").age_rows


def qc_preg_dup_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _preg_qc(spark, source_dir, "qc_preg_dup_rows").dup_rows


def qc_preg_dup_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _preg_qc(spark, source_dir, "qc_preg_dup_summary").dup_summary


def qc_preg_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _preg_qc(spark, source_dir, "qc_preg_conflicts").conflicts


def qc_preg_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _preg_qc(spark, source_dir, "qc_preg_summary").summary


def qc_pregnancy_run(spark: SparkSession, source_dir: str) -> DataFrame:
    out = jobs.work_dir(spark, "qc_pregnancy_run")
    preg = jobs.pregnancy_cohort_build(spark, source_dir, out)
    return jobs.qc_pregnancy_run(spark, preg, f"{out}/qc_preg")


def remove_flagged(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "remove_flagged")


def remove_flagged_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return qc.remove_flagged_audit(_pregnancy_level(spark, source_dir, "remove_flagged_audit"))


def cleaned_cohort_build(spark: SparkSession, source_dir: str) -> DataFrame:
    out = jobs.work_dir(spark, "cleaned_cohort_build")
    preg = jobs.pregnancy_cohort_build(spark, source_dir, out)
    return jobs.cleaned_cohort_build(spark, preg, out).table


# --------------------------------------------------------------- odds ratios


def exposure_two_by_two(spark: SparkSession, source_dir: str) -> DataFrame:
    return odds.exposure_two_by_two(_clean(spark, source_dir, "exposure_two_by_two"))


def odds_ratio_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return odds.odds_ratio_cells(odds.exposure_two_by_two(_clean(spark, source_dir, "odds_ratio_cells")))


def or_npreg_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return odds.or_npreg_pairs(_clean(spark, source_dir, "or_npreg_pairs"))


def or_pregnancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return odds.or_pregnancy(_clean(spark, source_dir, "or_pregnancy"))


def or_pregnancy_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pregnancy-level study by the mother's age in the year the pregnancy ended."""
    clean = _clean(spark, source_dir, "or_pregnancy_by_age_band")
    return odds.or_pregnancy_by_age_band(odds.with_age_at_pregnancy(clean, src.read_table(spark, source_dir, "enrollees")))


def or_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    return odds.or_visit(_filtered(spark, source_dir, "or_visit"))


def or_individual(spark: SparkSession, source_dir: str) -> DataFrame:
    return odds.or_individual(_filtered(spark, source_dir, "or_individual"))


def or_individual_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return odds.or_individual_by_age_band(_filtered(spark, source_dir, "or_individual_by_age_band"))


def or_visit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    out = jobs.work_dir(spark, "or_visit_report")
    vl = jobs.visit_level_build(spark, source_dir, out)
    return jobs.or_visit_report(spark, vl, f"{out}/or_visit")


def or_individual_report(spark: SparkSession, source_dir: str) -> DataFrame:
    out = jobs.work_dir(spark, "or_individual_report")
    vl = jobs.visit_level_build(spark, source_dir, out)
    return jobs.or_individual_report(spark, vl, f"{out}/or_individual").select(*REPORT_COLUMNS)


def or_pregnancy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    out = jobs.work_dir(spark, "or_pregnancy_report")
    preg = jobs.pregnancy_level_build(spark, source_dir, out)
    clean = jobs.cleaned_cohort_build(spark, preg, out).table
    return jobs.or_pregnancy_report(spark, clean, f"{out}/or_pregnancy").select(*REPORT_COLUMNS)


def cohort_study_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.cohort_study_run(spark, source_dir, jobs.work_dir(spark, "cohort_study_run"))


# ------------------------------------------------------ raw-table quality


def claims_latest_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hospital claims load merged into the stored latest-version table."""
    store_path = f"{jobs.work_dir(spark, 'claims_latest_versions')}/claims_latest"
    return store.merge_latest(spark, store_path, src.read_table(spark, source_dir, "hospital_claims"), "claim_id")


def primary_latest_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    store_path = f"{jobs.work_dir(spark, 'primary_latest_versions')}/primary_latest"
    return store.merge_latest(spark, store_path, src.read_table(spark, source_dir, "primary_care"), "visit_no")


def claims_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    out = jobs.work_dir(spark, "claims_stream_ingest")
    return claims_stream.ingest_claims(
        spark, src.table_path(source_dir, "hospital_claims"), f"{out}/claims_latest", f"{out}/_checkpoint"
    )


def claims_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate raw rows; writes a clean and a quarantine table per source."""
    return jobs.claims_quarantine(spark, _tables(spark, source_dir), jobs.work_dir(spark, "claims_quarantine"))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.late_arrivals(t["primary_care"], t["hospital_claims"])


def orphan_secondary_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.orphan_secondary_codes(t["secondary_codes"], t["hospital_claims"])


def code_text_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.code_text_profile(t["primary_care"], t["hospital_claims"], t["secondary_codes"])


def enrollee_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.enrollee_duplicates(src.read_table(spark, source_dir, "enrollees"))


def visits_without_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.visits_without_enrollment(t["primary_care"], t["hospital_claims"], t["enrollees"])


def top_members_by_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.top_members_by_visits(src.read_table(spark, source_dir, "primary_care"))


def approx_patients_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.approx_patients_by_province(t["primary_care"], t["hospital_claims"])


# ----------------------------------------------------------- episode reports


def monthly_episode_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_episode_counts(cohort.anchors(_tables(spark, source_dir)))


def pregnancy_counts_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.pregnancy_counts_by_year(_clean(spark, source_dir, "pregnancy_counts_by_year"))


def episode_claim_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    latest = quality.latest_versions(t["hospital_claims"], "claim_id")
    return reports.episode_claim_costs(cohort.anchors(t), latest)


def approx_interval_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    anchors = cohort.anchors(_tables(spark, source_dir))
    return reports.approx_interval_quantiles(episodes.inter_pregnancy_intervals(anchors))


def antenatal_care_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    vl = _visit_level(spark, source_dir, "antenatal_care_visits")
    return reports.antenatal_care_visits(vl, cohort.refs_from_visit_level(vl))


def abortion_outcome_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.abortion_outcome_rates(cohort.anchors(t), t["enrollees"])


def visit_stream_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anchors maintained from the four raw tables read as streams."""
    return episodes_stream.stream_episode_anchors(spark, source_dir, jobs.work_dir(spark, "visit_stream_episodes"))


# ------------------------------------------------- follow-up and comparisons


def cohort_refresh(spark: SparkSession, source_dir: str, since: datetime = datetime(2023, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """What the records loaded since ``since`` change in a pregnancy level stored before them."""
    out = jobs.work_dir(spark, "cohort_refresh")
    refresh.level_before(spark, source_dir, since, f"{out}/before")
    return refresh.refresh_pregnancy_level(spark, f"{out}/before/pregnancy_level", source_dir, since, f"{out}/after").changes


def pregnancy_cohort_enrolled(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.pregnancy_cohort_enrolled(spark, source_dir, jobs.work_dir(spark, "pregnancy_cohort_enrolled"))


def or_pregnancy_adjusted(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = _clean(spark, source_dir, "or_pregnancy_adjusted")
    return jobs.or_pregnancy_adjusted(spark, clean, jobs.work_dir(spark, "or_pregnancy_adjusted"))


def or_outcome_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return associations.or_outcome_scan(_clean(spark, source_dir, "or_outcome_scan"))


def or_pregnancy_clustered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pregnancy-level odds ratios with hospitals as clusters; the refs come from the stored visit level."""
    out = jobs.work_dir(spark, "or_pregnancy_clustered")
    clean = qc.remove_flagged(jobs.pregnancy_cohort_build(spark, source_dir, out))
    refs = cohort.refs_from_visit_level(spark.read.parquet(f"{out}/visit_level"))
    claims, sites = (src.read_table(spark, source_dir, t) for t in ("hospital_claims", "hospital_sites"))
    return associations.or_pregnancy_clustered(clean, associations.pregnancy_hospitals(refs, claims, sites))


def matched_controls(spark: SparkSession, source_dir: str) -> DataFrame:
    enrollees = src.read_table(spark, source_dir, "enrollees")
    return matching.matched_controls(_clean(spark, source_dir, "matched_controls"), enrollees)


def postpartum_readmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return outcomes.postpartum_readmissions(cohort.anchors(t), t["hospital_claims"])


def time_to_next_pregnancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return outcomes.time_to_next_pregnancy(cohort.anchors(_tables(spark, source_dir)))


def maternal_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    events = cohort.visit_events(t)
    return outcomes.maternal_indicators(events, episodes.episode_anchors(events), t["hospital_claims"], t["enrollees"])
