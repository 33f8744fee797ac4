"""CSV deliveries, validation output, row samples and age-band studies on small rows.

All rows here are made up for the tests.
"""

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from gravida.functions import codes
from gravida.operators import odds, quality, reports
from gravida.plans import jobs
from gravida.plans.results import sample_rows
from gravida.sources.claims import CLAIMS_SCHEMAS, SchemaError, claims_schema_check, read_table, unreadable_values

D, T = dt.date, dt.datetime

CSV_TABLES = {
    "enrollees": "SEGMENT,BIRTH_DATE,MEMBER_ID\n2.0,1990-05-01,1\n2.5,1990,2\n",
    "primary_care": 'DX,PROVINCE,VISIT_DATE,MEMBER_ID,VISIT_NO\n"O80, ""x""\nnext",31.0,2020-01-01,1,v1\n"",,unknown,1, v2\n,31,2020-02-01,2,v3\n',
    "hospital_claims": "DX_OUT,DX_IN,PROVINCE,ADMIT_DATE,MEMBER_ID,VISIT_NO,CLAIM_ID\nO80,O80,31,2020-01-02,1,v1,7\n",
    "secondary_codes": "DX,CLAIM_ID\nZ37,7\n",
}


def _csv(folder, tables):
    for name, text in tables.items():
        pathlib.Path(folder, f"{name}.csv").write_text(text)


def test_csv_values(spark, scratch):
    _csv(scratch, CSV_TABLES)
    columns = ("visit_no", "member_id", "visit_date", "province", "dx")
    rows = read_table(spark, scratch, "primary_care", "csv", columns=columns).collect()
    assert [tuple(r) for r in rows] == [
        ("v1", 1, D(2020, 1, 1), 31, 'O80, "x"\nnext'),
        (" v2", 1, None, None, ""),
        ("v3", 2, D(2020, 2, 1), 31, None),
    ]
    assert sorted(tuple(r) for r in unreadable_values(spark, scratch).collect()) == [
        ("enrollees", "birth_date", "1990", 1),
        ("enrollees", "segment", "2.5", 1),
        ("primary_care", "visit_date", "unknown", 1),
    ]
    assert jobs.visit_level_build(spark, scratch, f"{scratch}/out", fmt="csv").count() == 3


def test_csv_without_a_needed_column_stops_before_output(spark, scratch):
    _csv(scratch, CSV_TABLES | {"enrollees": "BIRTH_DATE,MEMBER_ID\n1990-05-01,1\n"})
    with pytest.raises(SchemaError):
        jobs.visit_level_build(spark, scratch, f"{scratch}/out", fmt="csv")
    assert not pathlib.Path(scratch, "out").exists()


def test_schema_check_asks_only_for_columns_the_jobs_read(spark, scratch):
    for table, schema in CLAIMS_SCHEMAS.items():
        df = spark.createDataFrame([], schema).drop("household_id", "ward_class")
        if "visit_no" in df.columns:
            df = df.withColumn("visit_no", F.col("visit_no").cast("int"))
        df.write.parquet(f"{scratch}/{table}.parquet")
    status = claims_schema_check(spark, scratch).collect()
    assert len(status) == 17 and {r.status for r in status} == {"ok"}


def test_quarantine_writes_whole_rows(spark, scratch):
    visit = ("v", 1, D(2020, 1, 1), "clinic", 31, "none", "O80", T(2020, 1, 2))
    failing = ("v", None, None, "clinic", 31, "none", "?", T(2020, 1, 2))
    tables = {
        "primary_care": spark.createDataFrame([visit, visit, failing], CLAIMS_SCHEMAS["primary_care"]),
        "hospital_claims": spark.createDataFrame([], CLAIMS_SCHEMAS["hospital_claims"]),
    }
    verdicts = jobs.claims_quarantine(spark, tables, scratch).collect()
    assert [r.accepted for r in verdicts].count(True) == 2 and len(verdicts) == 3
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/primary_care_clean").collect()] == [visit, visit]
    bad = spark.read.parquet(f"{scratch}/primary_care_quarantined").collect()
    assert [tuple(r) for r in bad] == [(*failing, ["date_null", "member_null", "no_valid_code"])]


def test_a_microsecond_past_the_limit_is_late(spark):
    day = D(2020, 1, 1)
    limit = T(2020, 3, 31)
    rows = [("a", 1, day, "c", 1, "n", "O80", limit), ("b", 1, day, "c", 1, "n", "O80", limit.replace(microsecond=1))]
    visits = spark.createDataFrame(rows, CLAIMS_SCHEMAS["primary_care"])
    got = quality.late_arrivals(visits, spark.createDataFrame([], CLAIMS_SCHEMAS["hospital_claims"])).collect()
    assert [(r.records, r.late) for r in got] == [(2, 1)]


def test_sample_draws_rows_not_contents(spark):
    df = spark.createDataFrame([(1, None)] * 900 + [(i, "x") for i in range(2, 102)], "a int, b string")
    got = [tuple(r) for r in sample_rows(df, 100).collect()]
    assert len(got) == 100 and 75 <= got.count((1, None)) <= 99
    assert sorted(got, key=str) == sorted((tuple(r) for r in sample_rows(df.repartition(5), 100).collect()), key=str)
    assert sample_rows(df.limit(0), 5).count() == 0


def test_antenatal_codes_are_whole_codes(spark):
    df = spark.createDataFrame([(" z34 ",), ("Z34.0",), ("o801",), (None,)], "dx string")
    assert [r[0] for r in df.select(reports._prenatal_code("dx")).collect()] == [True, False, True, None]


def test_one_member_can_fall_in_two_age_bands(spark):
    preg = spark.createDataFrame([(1, 1, 2016, 18), (1, 2, 2020, 18), (2, 1, 2020, 30)], "member_id bigint, n_preg int, ref_year int, age int")
    enrollees = spark.createDataFrame([(1, D(1998, 6, 1)), (1, D(1998, 6, 1)), (2, None)], "member_id bigint, birth_date date")
    aged = odds.with_age_at_pregnancy(preg, enrollees)
    got = {(r.member_id, r.n_preg): r.b for r in aged.select("*", odds.age_band(F.col("age")).alias("b")).collect()}
    assert got == {(1, 1): "under_20", (1, 2): "20_to_35", (2, 1): None}


def test_person_study_by_age_band(spark):
    schema = """member_id bigint, age int, age_risk int, dom int, subsid int, n_preg int,
        dx_primary string, dx_in string, dx_out string, dx_secondary string"""

    def visit(member, age, subsid, code):
        return (member, age, 0, 0, subsid, None, code, None, None, None)

    rows = [
        visit(1, 18, 1, "O03"),
        visit(2, 19, 0, "J00"),
        visit(3, 34, 1, "O04"),
        visit(3, 36, 0, "J00"),  # the higher age counts: over 35
        visit(4, 40, 0, "J00"),
        visit(5, 25, 1, "?"),  # no valid code: not in the study, so nobody is 20 to 35
    ]
    filtered = spark.createDataFrame(rows, schema)
    got = {(r.label, r.age_band): tuple(r)[2:6] for r in odds.or_individual_by_age_band(filtered).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "subsid"} == {
        "<20": (1, 0, 0, 1),
        ">35": (1, 0, 0, 1),
        "adjusted": (2, 0, 0, 2),
    }
    pooled = odds.or_individual(filtered).where("analysis_type = 'preg_group'").collect()
    assert {r.label: (r.cell_a, r.cell_b, r.cell_c, r.cell_d) for r in pooled} == {
        label: cells for (label, band), cells in got.items() if band == "adjusted"
    }


STUDY_VISIT = """member_id bigint, age int, age_risk int, dom int, subsid int, n_preg int,
    dx_primary string, dx_in string, dx_out string, dx_secondary string"""


def test_visit_study_counts_each_visit_once_per_label(spark):
    rows = [
        (1, 30, 0, 1, 1, 1, "O03", " o14.1", "O14", None),  # a case; its two O14 count once
        (1, 30, 0, 1, 0, 2, "O14", None, None, None),
        (2, 30, 0, 0, 1, 2, "J00", "O02", None, None),
        (3, 30, 0, None, 1, 7, "J00", None, None, None),  # ordinals over 6 are in no pair
        (4, 30, 0, 0, 1, 1, "?", None, "", None),  # no valid code: not in the study
        (4, 30, 0, 0, 0, None, "J00", None, None, "J01"),
    ]
    result = odds.or_visit(spark.createDataFrame(rows, STUDY_VISIT)).collect()
    got = {r.group_name: tuple(r)[-4:] for r in result}
    o14 = dict(codes.pregnancy_group_rows())["O14"]
    # Of 5 visits, 2 are cases.
    assert got[o14] == (1, 1, 1, 2)
    assert got["subsid"] == (2, 0, 1, 2)
    assert got["dom"] == (1, 1, 1, 2)
    assert "age_risk" not in got
    # First against k-th pregnancies: cases of both, then controls of both.
    pairs = {k: v for k, v in got.items() if k.startswith("n_preg=")}
    assert pairs == {"n_preg=1_vs_2": (1, 1, 0, 1), **{f"n_preg=1_vs_{k}": (1, 0, 0, 0) for k in range(3, 7)}}
    assert sorted(r["rank"] for r in result) == list(range(1, len(result) + 1))
    assert odds.or_visit(spark.createDataFrame([], STUDY_VISIT)).count() == 0


def test_person_study_gathers_all_visits_of_a_member(spark):
    rows = [
        (1, 30, 0, 0, 0, 1, "O03", None, None, None),
        (1, 31, 0, 0, 1, 2, "O14", None, None, None),  # member 1: case, O14, subsidised, two pregnancies
        (2, 30, 0, 0, 0, 1, "O14", None, None, None),
        (3, 30, 0, 0, 1, 1, "J00", None, None, None),
        (4, 30, 0, 0, 0, None, "J00", None, None, None),
        (5, 30, 0, 0, 1, 3, None, "?", None, None),  # no valid code: not in the study
    ]
    result = odds.or_individual(spark.createDataFrame(rows, STUDY_VISIT)).collect()
    got = {r.label: (r.cell_a, r.cell_b, r.cell_c, r.cell_d) for r in result}
    o14 = dict(codes.pregnancy_group_rows())["O14"]
    assert got[o14] == (1, 0, 1, 2)
    assert got["subsid"] == (1, 0, 1, 2)
    # One pair: cases and controls with one pregnancy, then those with two.
    pairs = [(r.label, r.ref_n_preg, r.cmp_n_preg) for r in result if r.analysis_type == "n_preg_pair"]
    assert pairs == [("n_preg_1_vs_2", 1, 2)] and got["n_preg_1_vs_2"] == (0, 2, 1, 0)
    assert odds.or_individual(spark.createDataFrame([], STUDY_VISIT)).count() == 0
