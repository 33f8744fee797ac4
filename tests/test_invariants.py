"""Laws the cohort tables keep on the test tables, whatever the partitioning."""

from pyspark.sql import functions as F

from gravida.functions import codes as C
from gravida.operators import qc
from gravida.plans import results as R


def test_pregnancy_level_shape(spark, sf001):
    preg = R.pregnancy_cohort_build(spark, sf001)
    assert len(preg.columns) == 7 + 283
    assert preg.where(F.col("member_id").isNull()).count() == 0
    assert preg.groupBy("member_id", "n_preg").count().where("count > 1").count() == 0
    flags = C.flag_columns()
    bad = preg.where(F.exists(F.array(*[F.col(f) for f in flags]), lambda x: x.isNull() | ~x.isin(0, 1)))
    assert bad.count() == 0


def test_audit_counts_close(spark, sf001):
    a = R.remove_flagged_audit(spark, sf001).collect()[0]
    assert a.n_original == a.n_dropped_age + a.n_dropped_conflict + a.n_final
    assert a.n_final == R.remove_flagged(spark, sf001).count()


def test_visit_level_keeps_rows_and_carries_each_anchor_once(spark, sf001):
    vl = R.visit_level_build(spark, sf001)
    assert vl.count() == R.assemble_visits(spark, sf001).count()
    anchors = R.episode_anchors(spark, sf001)
    carried = vl.where(F.col("n_preg").isNotNull())
    assert carried.count() == anchors.count()
    assert carried.join(anchors, carried["member_id"].eqNullSafe(anchors["member_id"]) & (carried["n_preg"] == anchors["n_preg"]) & (carried["fin_g"] == anchors["fin_g"]), "left_anti").count() == 0


def test_result_does_not_depend_on_shuffle_partitions(spark, sf001):
    def snapshot():
        vl = R._visit_level(spark, sf001, "invariants")
        rows = vl.where(F.col("n_preg").isNotNull()).select("member_id", "visit_no", "claim_id", "dx_secondary", "n_preg")
        return sorted(tuple(repr(v) for v in r) for r in rows.collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_visit_sample_is_repeatable_and_real(spark, sf001):
    a = R.visit_sample(spark, sf001).collect()
    b = R.visit_sample(spark, sf001).collect()
    assert len(a) == 20 and sorted(map(tuple, a)) == sorted(map(tuple, b))
    vl = R._visit_level(spark, sf001, "invariants").select("member_id", "visit_no", "combined_date", "ref_start", "fin_g")
    sample = spark.createDataFrame(a, vl.schema)
    assert sample.exceptAll(vl).count() == 0


def test_top_members_and_approximations(spark, sf001):
    top = R.top_members_by_visits(spark, sf001).collect()
    assert [r["rank"] for r in top] == list(range(1, 21))
    assert all(top[i].visits >= top[i + 1].visits for i in range(19))
    exact = (
        spark.read.parquet(f"{sf001}/primary_care.parquet").select("member_id", "province")
        .unionByName(spark.read.parquet(f"{sf001}/hospital_claims.parquet").select("member_id", "province"))
        .where("member_id IS NOT NULL AND province IS NOT NULL")
        .groupBy("province").agg(F.count_distinct("member_id").alias("exact"))
    )
    approx = R.approx_patients_by_province(spark, sf001)
    rows = approx.join(exact, "province").collect()
    assert len(rows) == exact.count() == approx.count()
    assert all(abs(r.patients - r.exact) <= 0.05 * r.exact for r in rows)


def test_interval_quantiles_within_rank_error(spark, sf001):
    intervals = R.inter_pregnancy_intervals(spark, sf001)
    q = {r.prev_kind: r for r in R.approx_interval_quantiles(spark, sf001).collect()}
    for kind, row in q.items():
        values = sorted(r.interval_days for r in intervals.where(F.col("prev_kind") == kind).collect())
        n = len(values)
        assert row.n == n
        for p, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)):
            assert got in values
            ranks = [i for i, v in enumerate(values) if v == got]
            target = p * n
            assert min(abs(i - target) for i in ranks + [ranks[-1] + 1]) <= max(1, 0.01 * n) + 1


def test_flag_prevalence_covers_every_flag(spark, sf001):
    prev = R.pregnancy_flag_prevalence(spark, sf001)
    assert prev.count() == 283
    preg = R.pregnancy_cohort_build(spark, sf001)
    n = preg.count()
    row = prev.where(F.col("flag") == "c_abortive").collect()[0]
    assert row.pregnancies == n and row.with_flag == preg.where("c_abortive = 1").count()


def test_conflict_columns_skip_absent_ones(spark, sf001):
    preg = R.pregnancy_cohort_build(spark, sf001)
    assert "c_prev" not in qc.conflict_columns_present(preg)
    assert len(qc.conflict_columns_present(preg)) == 31


def test_pregnancy_level_is_the_same_under_either_fill(spark, sf001):
    from gravida.operators import conditions

    anchor_fill = R.visit_level_build(spark, sf001)
    running_fill = R.visit_level_running(spark, sf001)
    assert running_fill.count() == anchor_fill.count()
    assert running_fill.where(F.col("combined_date").isNotNull() & F.col("n_preg").isNull()).count() == 0
    a = conditions.pregnancy_level(anchor_fill)
    b = conditions.pregnancy_level(running_fill)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
