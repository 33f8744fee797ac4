"""The pregnancy-level study, its report, and the files that jobs write, by hand.

All rows here are made up for the tests; ids, dates and codes are invented.
"""

import csv
import glob
import math
from datetime import date as D

import pyarrow.parquet as pq
import pytest

from gravida.functions import codes as C
from gravida.operators import odds
from gravida.plans import jobs
from gravida.sources.claims import SchemaError, write_table

#: Abortive, earlier pre-eclampsia, ordinal of the pregnancy.
STUDIED = [
    *[(1, 1, k) for k in (1, 1, 1, 2)],
    *[(1, 0, k) for k in (1, 3)],
    (0, 1, 1),
    *[(0, 0, k) for k in (1, 1, 2, None, 8)],  # ordinals over 7 and missing ones are in no pair
    (1, None, None),  # counts for the other exposures only
    (None, 1, 2),  # no outcome: nowhere
]


@pytest.fixture()
def clean(spark):
    names = C.pregnancy_exposures()
    schema = "member_id bigint, c_abortive int, n_preg int, " + ", ".join(f"{n} int" for n in names)
    rows = [(i, y, k, *[x if n == "b_preecl" else 0 for n in names]) for i, (y, x, k) in enumerate(STUDIED)]
    return spark.createDataFrame(rows, schema)


def test_pregnancy_study(clean):
    result = odds.or_pregnancy(clean).collect()
    groups = sorted((r for r in result if r.analysis_type == "preg_group"), key=lambda r: r["rank"])
    first, others = groups[0], groups[1:]
    assert (first.label, first.cell_a, first.cell_b, first.cell_c, first.cell_d) == ("b_preecl", 4, 2, 1, 5)
    width = 1.96 * math.sqrt(1 / 4 + 1 / 2 + 1 / 1 + 1 / 5)
    assert (first.odds_ratio, first.ci_lower) == (10.0, round(10 / math.exp(width), 3))
    assert first.ci_upper == pytest.approx(10 * math.exp(width), abs=6e-4)
    assert (first.significance, first.prevalence_abortus_pct, first.prevalence_non_abortus_pct) == ("Not Significant", 66.7, 16.7)
    # What nobody has differs by the added halves only; such ties are ranked by name.
    assert {(r.cell_a, r.cell_b, r.cell_c, r.cell_d, r.odds_ratio) for r in others} == {(0, 7, 0, 6, round(6.5 / 7.5, 3))}
    assert [r.label for r in others] == sorted(set(C.pregnancy_exposures()) - {"b_preecl"})
    assert [r["rank"] for r in groups] == list(range(1, len(groups) + 1))


def test_first_pregnancies_against_later_ones(clean):
    # Cases and controls among first pregnancies, then among the k-th.
    expected = [("n_preg_1_vs_2", 4, 3, 1, 1, round(4 / 3, 3)), ("n_preg_1_vs_3", 4, 3, 1, 0, round(4.5 * 0.5 / 3.5 / 1.5, 3))]
    columns = ("label", "cell_a", "cell_b", "cell_c", "cell_d", "odds_ratio")
    assert sorted(tuple(r) for r in odds.or_npreg_pairs(clean).select(*columns).collect()) == expected
    study = odds.or_pregnancy(clean).where("analysis_type = 'n_preg_pair'").orderBy("rank")
    assert [tuple(r) for r in study.select(*columns).collect()] == expected
    assert [(r.ref_n_preg, r.cmp_n_preg) for r in study.collect()] == [(1, 2), (1, 3)]
    # Without first pregnancies there is nothing to compare with.
    assert odds.or_npreg_pairs(clean.where("n_preg > 1")).count() == 0


def test_pregnancy_report_is_one_sorted_file(spark, clean, scratch):
    returned = jobs.or_pregnancy_report(spark, clean.repartition(4), f"{scratch}/report")
    (file,) = glob.glob(f"{scratch}/report/part-*")
    with open(file, newline="") as lines:
        written = list(csv.DictReader(lines))
    order = [(r["analysis_type"], int(r["rank"])) for r in written]
    assert order == sorted(order) and len(order) == len(C.pregnancy_exposures()) + 2
    assert sorted(map(str, returned.collect())) == sorted(map(str, odds.or_pregnancy(clean).collect()))
    with pytest.raises(SchemaError):
        jobs.or_pregnancy_report(spark, clean.drop("c_abortive"), f"{scratch}/none")


def test_sorted_tables_are_sorted_across_files(spark, scratch):
    write_table(spark.range(5000).selectExpr("(id * 7919) % 5000 AS member_id").repartition(5), f"{scratch}/t", sort_by=["member_id"])
    files = sorted(glob.glob(f"{scratch}/t/part-*"))
    assert [m for f in files for m in pq.read_table(f)["member_id"].to_pylist()] == list(range(5000))


def test_pregnancy_checks_write_every_result(spark, scratch):
    schema = "member_id bigint, n_preg int, age int, age_risk int, dom int, subsid int, c_abortive int, c_caesar int"
    rows = [
        (1, 1, 30, 0, 0, 0, 1, 1),  # an abortion with a caesarean
        (2, 1, 30, 0, None, 0, 0, 0),  # no domicile
        (3, 1, 60, 1, 0, 0, 0, 1),  # too old; the member's other row comes along
        (3, 2, 30, 0, 0, 0, 0, 1),
        (4, 1, 30, 0, 0, 0, 0, 0),  # one ordinal twice
        (4, 1, 31, 0, 0, 0, 0, 0),
    ]
    summary = jobs.qc_pregnancy_run(spark, spark.createDataFrame(rows, schema), f"{scratch}/qc")

    def members(name):
        return sorted(r.member_id for r in spark.read.parquet(f"{scratch}/qc_{name}").collect())

    found = {n: members(n) for n in ("completeness", "age_rows", "dup_rows", "dup_summary", "conflicts")}
    assert found == {"completeness": [2], "age_rows": [3, 3], "dup_rows": [4, 4], "dup_summary": [4], "conflicts": [1]}
    assert [tuple(r) for r in summary.collect()] == [(6, 1, 1, 1, 1)]
    assert spark.read.parquet(f"{scratch}/qc_summary").collect() == summary.collect()


def test_visit_checks_write_every_result(spark, scratch):
    schema = "member_id bigint, combined_date date, age int, age_risk int, dom int, subsid int, ref_start date, fin_g date, dx_primary string"
    day = D(2020, 1, 1)
    rows = [
        (1, day, 30, 0, 0, 0, None, None, None),  # no code
        (2, day, 11, 1, 0, 0, None, None, "J00"),  # too young; the member's other row comes along
        (2, day, 12, 1, 0, 0, None, None, "J00"),
        (3, day, 30, 0, 0, 0, D(2014, 12, 31), day, "O80"),  # starts before the study
        (4, D(2023, 12, 31), 55, 1, 0, 0, D(2015, 1, 1), None, "O80"),  # within all limits
    ]
    summary = jobs.qc_visit_run(spark, spark.createDataFrame(rows, schema), f"{scratch}/qc")

    def members(name):
        return sorted(r.member_id for r in spark.read.parquet(f"{scratch}/qc_{name}").collect())

    found = {n: members(n) for n in ("completeness", "age_rows", "age_members", "date_window")}
    assert found == {"completeness": [1], "age_rows": [2], "age_members": [2, 2], "date_window": [3]}
    assert [tuple(r) for r in summary.collect()] == [(5, 1, 1, 1)]
    assert spark.read.parquet(f"{scratch}/qc_summary").collect() == summary.collect()
