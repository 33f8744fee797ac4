"""Adjusted, clustered and matched studies, follow-up after pregnancies, and the refresh, by hand.

All rows here are made up for the tests; ids, dates and codes are invented.
"""

import math
import random
from collections import Counter
from datetime import date as D
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from gravida.functions import codes as C
from gravida.operators import adjusted, associations, enrolment, matching, outcomes
from gravida.operators.conditions import PREGNANCY_LEVEL_KEYS
from gravida.operators.intervals import merged_periods
from gravida.plans import refresh, results
from gravida.sources.claims import CLAIMS_SCHEMAS

LEVEL = [*PREGNANCY_LEVEL_KEYS, *C.flag_columns()]


def level(spark, rows):
    """Pregnancy-level rows from dicts; what they leave out is 0."""
    schema = ", ".join(f"{c} {'bigint' if c == 'member_id' else 'int'}" for c in LEVEL)
    return spark.createDataFrame([tuple({"n_preg": 1, "member_id": i, **r}.get(c, 0) for c in LEVEL) for i, r in enumerate(rows)], schema)


def claims(spark, rows):
    """Hospital claims from dicts, inpatient and loaded on one day unless they say otherwise."""
    fields = CLAIMS_SCHEMAS["hospital_claims"].fieldNames()
    usual = {"care_type": "inpatient", "claim_amount": 10, "loaded_at": datetime(2020, 1, 1), "discharge_status": "home"}
    return spark.createDataFrame([tuple({**usual, **r}.get(f) for f in fields) for r in rows], CLAIMS_SCHEMAS["hospital_claims"])


def test_periods_that_touch_are_joined(spark):
    rows = [(1, 1, 20), (1, 3, 5), (1, 21, 22), (1, 24, 24), (2, 1, 1), (2, 1, 2), (2, 3, 3), (None, 7, 8)]
    rows = [(m, D(2020, 5, a), D(2020, 5, b), 1) for m, a, b in rows]
    got = merged_periods(spark.createDataFrame(rows, "m long, a date, b date, n int"), "m", "a", "b", ("n",)).collect()
    assert {(r.m, r.a.day, r.b.day, r.n) for r in got} == {(1, 1, 22, 3), (1, 24, 24, 1), (2, 1, 3, 3), (None, 7, 8, 1)}


def test_stays_and_readmissions(spark):
    rows = [
        {"claim_id": 1, "member_id": 1, "admit_date": D(2020, 3, 1), "discharge_date": D(2020, 3, 3)},
        {"claim_id": 1, "member_id": 1, "admit_date": D(2020, 3, 1), "discharge_date": D(2020, 3, 3)},  # A verbatim repeat.
        {"claim_id": 2, "member_id": 1, "admit_date": D(2020, 3, 4), "discharge_date": D(2020, 3, 1)},  # Transferred the day after.
        {"claim_id": 3, "member_id": 1, "admit_date": D(2020, 4, 15)},  # 42 days after the stay.
        {"claim_id": 4, "member_id": 1, "admit_date": D(2020, 3, 10), "loaded_at": datetime(2019, 1, 1)},
        {"claim_id": 4, "member_id": 1, "admit_date": D(2020, 3, 10), "care_type": "outpatient"},  # Replaces the version above.
        {"claim_id": 5, "member_id": 2, "admit_date": D(2020, 3, 8)},
        {"claim_id": 6, "member_id": 2, "admit_date": D(2020, 4, 20)},  # 43 days after.
        {"claim_id": 7, "member_id": 3, "admit_date": D(2020, 3, 9)},  # More than a week after the delivery.
    ]
    anchors = [(m, 1, D(2020, 3, 1), D(2019, 6, 1), "delivery") for m in (1, 2, 3)] + [(3, 2, D(2020, 3, 9), D(2019, 10, 1), "abortion")]
    anchors = spark.createDataFrame(anchors, "member_id long, n_preg int, fin_g date, ref_start date, kind string")
    got = {tuple(r) for r in outcomes.postpartum_readmissions(anchors, claims(spark, rows)).collect()}
    assert got == {(1, 1, D(2020, 3, 1), D(2020, 3, 4), 20, D(2020, 4, 15), 42), (2, 1, D(2020, 3, 8), D(2020, 3, 8), 10, None, None)}


def test_survival_counts_the_censored_of_the_day_as_at_risk(spark):
    rows = [(1, D(2020, 1, 1)), (1, D(2020, 7, 19)), (2, D(2020, 1, 1)), (2, D(2020, 8, 8)), (3, D(2020, 6, 14)), (None, D(2020, 1, 1))]
    rows = [(m, d, "delivery") for m, d in rows]
    anchors = spark.createDataFrame(rows, "member_id long, fin_g date, kind string")
    got = outcomes.time_to_next_pregnancy(anchors, D(2020, 1, 1), D(2020, 12, 31)).orderBy("days").collect()
    # Followed for 200 (event), 220 (event), 200, 165 and 145 days.
    assert [(r.days, r.at_risk, r.events) for r in got] == [(200, 3, 1), (220, 1, 1)]
    assert got[0].survival == pytest.approx(2 / 3) and got[0].std_error == pytest.approx(2 / 3 * math.sqrt(1 / 6))
    assert (got[1].survival, got[1].std_error) == (0.0, None)


def test_enrolled_days_and_washout(spark):
    periods = [(1, D(2013, 7, 1), D(2015, 1, 10)), (1, D(2015, 1, 5), D(2015, 1, 20)), (1, None, D(2019, 1, 1)), (2, D(2017, 5, 1), None), (2, D(2016, 1, 1), D(2015, 1, 1))]
    periods = enrolment.enrolled_periods(spark.createDataFrame(periods, "member_id long, start_date date, end_date date"))
    refs = [(1, 1, D(2016, 1, 1), D(2015, 1, 16)), (2, 1, D(2017, 5, 3), D(2016, 9, 1)), (2, 2, D(2019, 1, 2), D(2018, 5, 1)), (3, 1, D(2015, 2, 1), D(2014, 9, 1))]
    refs = [(*r, r[2].year) for r in refs]
    refs = spark.createDataFrame(refs, "member_id long, n_preg int, ref date, ref_start date, ref_year int")
    got = {tuple(r)[:2]: (r.first_year, r.days_before, r.days_during, r.washed_out) for r in enrolment.enrolled_refs(refs, periods).collect()}
    assert got == {(1, 1): (2015, 15, 5, False), (2, 1): (2017, 0, 3, True), (2, 2): (2017, 365, 247, False), (3, 1): (2015, 0, 0, True)}


def test_matched_controls_keep_their_counts(spark, monkeypatch):
    monkeypatch.setattr(matching, "PARTS", 4)
    rng, rows = random.Random(5), []
    for dom, cases, controls in ((0, 5, 13), (1, 3, 40), (None, 2, 1), (2, 2, 0), (3, 0, 9)):
        rows += [{"dom": dom, "c_abortive": y, "ref_year": 2020, "subsid": None} for y in [1] * cases + [0] * controls]
    rng.shuffle(rows)
    rows = [{"member_id": i, **r} for i, r in enumerate(rows)]
    births = spark.createDataFrame([(i, D(1990, 1, 1)) for i in range(0, len(rows))], "member_id long, birth_date date")

    def draw(order, seed=1):
        got = matching.matched_controls(level(spark, order).repartition(3), births, seed=seed).collect()
        return sorted((r.dom or -1, r.member_id, r.control_member_id or -1, r.maternal_age) for r in got)

    got, kinds = draw(rows), {r["member_id"]: r for r in rows}
    assert got == draw(rows[::-1]) != draw(rows, seed=2)
    used = [c for _, _, c, _ in got if c >= 0]
    assert len(used) == len(set(used)) and all(age == 30 for *_, age in got)
    assert all(kinds[c]["c_abortive"] == 0 and kinds[c]["dom"] == kinds[m]["dom"] for _, m, c, _ in got if c >= 0)
    per_case = Counter({m: 0 for m, r in kinds.items() if r["c_abortive"]})
    per_case.update(m for _, m, c, _ in got if c >= 0)
    by_stratum = {dom: sorted(per_case[m] for m in per_case if kinds[m]["dom"] == dom) for dom in (0, 1, None, 2)}
    assert by_stratum == {0: [2, 2, 3, 3, 3], 1: [4, 4, 4], None: [0, 1], 2: [0, 0]}


def cells_of(rows, x, y):
    return [sum((r.get(y, 0), r.get(x, 0)) == k for r in rows) for k in ((1, 1), (1, 0), (0, 1), (0, 0))]


def test_clusters_of_one_pregnancy_give_the_plain_interval(spark):
    rows = [{"c_abortive": y, "b_preecl": x} for y, x, n in ((1, 1, 4), (1, 0, 3), (0, 1, 5), (0, 0, 9)) for _ in range(n)]
    clean = level(spark, rows)
    a, b, c, d = cells_of(rows, "b_preecl", "c_abortive")

    def study(hospitals):
        hospitals = spark.createDataFrame([(i, 1, f) for i, f in hospitals.items()], "member_id long, n_preg int, facility_id long")
        return associations.or_pregnancy_clustered(clean, hospitals).where("exposure = 'b_preecl'").collect()[0]

    for hospitals in ({}, {i: 100 + i for i in range(21)}, {i: i for i in range(0, 21, 2)}):
        r = study(hospitals)
        assert (r.cell_a, r.cell_b, r.cell_c, r.cell_d, r.clusters) == (a, b, c, d, 21)
        assert r.odds_ratio == pytest.approx(a * d / b / c)
        assert math.log(r.ci_upper / r.odds_ratio) / 1.96 == pytest.approx(math.sqrt(1 / a + 1 / b + 1 / c + 1 / d))
    # Two cases of one hospital, exposed and not, take each other's weight away.
    r = study({0: 7, a: 7})
    v = (1 / a - 1 / b) ** 2 + (a - 1) / a**2 + (b - 1) / b**2 + 1 / c + 1 / d
    assert r.clusters == 20 and math.log(r.ci_upper / r.odds_ratio) / 1.96 == pytest.approx(math.sqrt(v))


def test_outcome_scan(spark):
    rng = random.Random(2)
    names = ("b_dm", "b_tb", "b_pid", "c_preterm", "c_caesar", "c_pph")
    rows = [{n: int(rng.random() < 0.3) for n in names} for _ in range(200)] + [{"b_hf": 1}]
    clean = level(spark, rows)
    result = associations.or_outcome_scan(clean)
    got = {(r.exposure, r.outcome): r for r in result.collect()}
    assert len(got) == 4 * 3
    p = {}
    for (x, y), r in got.items():
        cells = cells_of(rows, x, y)
        assert [r.cell_a, r.cell_b, r.cell_c, r.cell_d] == cells
        a, b, c, d = cells if min(cells) else [n + 0.5 for n in cells]
        score = math.log(a * d / b / c) / math.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
        p[x, y] = math.erfc(abs(score) / math.sqrt(2))
    for k, r in got.items():
        q = min(len(p) * v / sum(w <= v for w in p.values()) for v in p.values() if v >= p[k])
        assert (r.p_value, r.q_value) == (pytest.approx(p[k], abs=1e-6), pytest.approx(min(q, 1), abs=1e-6))
    assert result._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") <= 2  # The rows and the grid, read once.


def test_adjusted_ratios_maximise_the_penalised_likelihood(spark):
    rng = random.Random(4)
    names = ("age_risk", "dom", "subsid", "b_dm", "b_tb", "b_preecl", "b_pid")
    rows = [{n: int(rng.random() < 0.4) for n in names} | {"n_preg": rng.randint(1, 3)} for _ in range(300)]
    for r in rows:
        r["c_abortive"] = int(rng.random() < (0.7 if r["b_dm"] else 0.2))
    patterns = adjusted.exposure_patterns(level(spark, [*rows, {"dom": None}, {"c_abortive": None}]))
    got = {r.exposure: r for r in adjusted.adjusted_odds_ratios(patterns).collect()}
    assert list(got) == adjusted.exposures() and len(got) == 117

    x = np.array([[1.0] + [(r["n_preg"] > 1) if n == "later_pregnancy" else r.get(n, 0) for n in got] for r in rows])
    y = np.array([r["c_abortive"] for r in rows])
    beta = np.array([0.0] + [math.log(r.odds_ratio) for r in got.values()])
    low, high = -20.0, 20.0
    while high - low > 1e-13:  # The constant: expected and observed cases agree.
        beta[0] = (low + high) / 2
        low, high = (low, beta[0]) if (1 / (1 + np.exp(-x @ beta))).sum() > y.sum() else (beta[0], high)
    p = 1 / (1 + np.exp(-x @ beta))
    assert np.abs(x.T @ (y - p) - np.r_[0, beta[1:]]).max() < 1e-6
    curve = (x.T * (p * (1 - p))) @ x + np.diag([0.0] + [1.0] * 117)
    for i, (name, r) in enumerate(got.items(), 1):
        assert r.std_error == pytest.approx(math.sqrt(np.linalg.solve(curve, np.eye(118)[i])[i]))
        assert (r.exposed, r.exposed_cases) == (x[:, i].sum(), (x[:, i] * y).sum())
    assert (got["b_hiv"].odds_ratio, got["b_hiv"].std_error) == (1.0, 1.0)
    alike = level(spark, [{"c_abortive": 1, "dom": i % 2} for i in range(5)])
    assert adjusted.adjusted_odds_ratios(adjusted.exposure_patterns(alike)).collect() == []


def test_refresh_takes_in_new_records_only(spark, data_root, scratch, monkeypatch):
    source, since = f"{data_root}/sf0.001", datetime(2023, 1, 1)
    old = refresh.level_before(spark, source, since, f"{scratch}/old")
    # A mark that only rows kept as stored still have.
    spark.createDataFrame(old.withColumn("age", F.lit(99)).collect(), old.schema).write.parquet(f"{scratch}/stored")

    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "level_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_pregnancy_level(spark, f"{scratch}/stored", source, since, f"{scratch}/new")
    done = refresh.refresh_pregnancy_level(spark, f"{scratch}/stored", source, since, f"{scratch}/new")

    late = refresh.loaded_since(since)
    tables = [spark.read.parquet(f"{source}/{t}.parquet").where(late) for t in refresh.LOADED_TABLES]
    touched = {r.member_id for t in tables for r in t.select("member_id").distinct().collect()}
    before = {(r.member_id, r.n_preg): r.asDict() for r in old.collect()}
    after = {(r.member_id, r.n_preg): r.asDict() for r in results.pregnancy_cohort_build(spark, source).collect()}
    expected = {k: r if k[0] in touched else r | {"age": 99} for k, r in after.items()}
    assert {(r.member_id, r.n_preg): r.asDict() for r in done.level.collect()} == expected
    assert any(k[0] not in touched for k in after)

    report = {}
    for k in before.keys() | after.keys():
        if k not in before or k not in after:
            report[k] = ("added" if k in after else "removed", [])
        elif names := sorted(c for c in after[k] if before[k][c] != after[k][c]):
            report[k] = ("changed", names)
    got = {(r.member_id, r.n_preg): (r.change, r.changed_columns) for r in results.cohort_refresh(spark, source).collect()}
    assert got == report and report
    with pytest.raises(ValueError):
        refresh.refresh_pregnancy_level(spark, f"{scratch}/new/pregnancy_level", source, since, f"{scratch}/new")
