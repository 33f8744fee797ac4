"""Steps that run once for every visit or pregnancy, kept cheap, with the rows they must give.

All rows here are made up for the tests; ids, dates and codes are invented.
"""

import datetime as dt
import glob
import re

import pyarrow.parquet as pq

from gravida.functions import codes as C
from gravida.operators import conditions, odds, qc, visits
from gravida.plans import jobs, refresh, results
from gravida.sources.claims import CLAIMS_SCHEMAS, write_table

DAY = dt.date(2020, 1, 1)


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_visits_are_matched_by_their_hash_first(spark, capsys):
    primary = spark.createDataFrame([(1, "v1", DAY, 31, "O80")], "member_id bigint, visit_no string, visit_date date, province int, dx string")
    hospital = spark.createDataFrame(
        [(7, "v1", 1, DAY, 31, "O80", None)],
        "claim_id bigint, visit_no string, member_id bigint, admit_date date, province int, dx_in string, dx_out string",
    )
    secondary = spark.createDataFrame([], "claim_id bigint, dx string")
    enrollees = spark.createDataFrame([(1, DAY, 2)], "member_id bigint, birth_date date, segment int")
    joined = visits.assemble_visits(primary, hospital, secondary, enrollees)
    assert re.search(r"SortMergeJoin \[CASE WHEN .*FullOuter", plan_of(joined, capsys))
    assert [(r.visit_no, r.claim_id, r.dx_primary, r.segment) for r in joined.collect()] == [("v1", 7, "O80", 2)]


def test_conditions_of_a_day_are_found_without_array_functions(spark, capsys):
    schema = "member_id bigint, combined_date date, dx_primary string, dx_in string, dx_out string, dx_secondary string"
    rows = [(1, DAY, "xM05", "xM05", None, "O80"), (1, DAY, None, "m05", None, None), (2, DAY, None, None, "M99", None)]
    found = conditions.day_conditions(spark.createDataFrame(rows, schema))
    assert "lambda" not in plan_of(found, capsys)
    (row,) = found.collect()
    bits = sum(row[f"w{w}"] << (C.WORD_BITS * w) for w in range(len(row) - 2))
    names = {name for name, bit in C.condition_bits().items() if bits >> bit & 1}
    assert row.member_id == 1
    assert names == {("regex", "arthropathy")} | {(f, c) for f, c, code in C.exact_code_rows() if code == "O80"}


def test_codes_of_a_visit_are_judged_without_array_functions(spark, capsys):
    schema = "id int, dx_primary string, dx_in string, dx_out string, dx_secondary string"
    rows = [(1, " o03.9", None, "O80", "O80"), (2, None, "J00", None, "o1"), (3, None, None, "zz", ""), (4, "O99", None, None, "O11x")]
    marked = odds.with_code_marks(spark.createDataFrame(rows, schema))
    assert "lambda" not in plan_of(marked, capsys)
    group = dict(C.pregnancy_group_rows())
    got = {r.id: (r.case, r.valid, set(r.names)) for r in marked.select("id", "case", "valid", odds.groups_of_bits(marked["groups"]).alias("names")).collect()}
    assert got == {
        1: (True, True, {group["O03"], group["O80"]}),
        2: (False, True, set()),
        3: (False, False, set()),
        4: (False, True, {group["O11"]}),
    }


def test_pregnancies_without_any_flag_are_told_without_array_functions(spark, capsys):
    schema = "member_id bigint, age int, age_risk int, dom int, subsid int, b_dm int, c_abortive int"
    rows = [(1, 30, 0, 0, 0, None, None), (1, 30, 0, 0, 0, None, None), (2, 30, 0, 0, 0, None, 0), (3, None, 0, 0, 0, 1, 1)]
    failing = qc.preg_completeness(spark.createDataFrame(rows, schema))
    assert "lambda" not in plan_of(failing, capsys)
    assert sorted(r.member_id for r in failing.collect()) == [1, 3]


def test_summaries_count_stored_checks(spark):
    schema = "member_id bigint, n_preg int, age int, age_risk int, dom int, subsid int, c_abortive int, combined_date date"
    rows = spark.createDataFrame([(1, 1, 30, 0, 0, 0, 0, DAY)], schema)
    stored = spark.range(3)
    assert qc.preg_summary(rows, stored, stored.limit(2)).collect() == [(1, 3, 0, 2, 0)]
    assert qc.visit_summary(rows, incomplete=stored).collect() == [(1, 3, 0, 0)]


def test_record_numbers_are_stored_without_a_dictionary(spark, scratch):
    write_table(spark.range(1000).selectExpr("string(id) AS visit_no", "id AS claim_id", "id % 3 AS dom").coalesce(1), f"{scratch}/t")
    (file,) = glob.glob(f"{scratch}/t/part-*")
    columns = pq.ParquetFile(file).metadata.row_group(0)
    assert [columns.column(i).has_dictionary_page for i in range(3)] == [False, False, True]


def made_up_claims(spark, path):
    """Claims of three members and a nameless one: repeated rows, unmatched visits, nulls and a member listed twice."""
    loaded = dt.datetime(2020, 1, 1)
    late = dt.datetime(2023, 6, 1)
    day = dt.date
    rows = {
        "enrollees": [(1, day(1990, 5, 1), "F", 1, 1, 1.0), (1, day(1985, 5, 1), "F", 4, 1, 1.0), (2, None, "F", None, 2, 1.0), (4, day(1999, 1, 1), "F", 2, 3, 1.0)],
        "primary_care": [
            ("v1", 1, day(2018, 3, 1), "a", 31, "r", "O80", loaded),
            ("v1", 1, day(2018, 3, 1), "a", 31, "r", "O80", loaded),
            ("v2", 1, day(2017, 12, 30), "a", 12, "r", "E11", loaded),
            ("v3", 2, day(2019, 7, 1), "a", None, "r", "O03", late),
            ("v4", None, day(2019, 7, 1), "a", 31, "r", "O80", loaded),
            ("v5", 3, None, "a", 31, "r", "O80", loaded),
        ],
        "hospital_claims": [
            (7, "v2", 1, day(2018, 1, 2), None, 32, "c", "w", "d", 5, "O14", None, loaded),
            (8, None, 1, day(2021, 2, 1), None, 32, "c", "w", "d", 5, "O04", "M05", late),
            (9, "v9", 2, day(2022, 2, 1), None, 31, "c", "w", "d", 5, None, "O82", loaded),
            (10, "v5", 3, day(2016, 2, 1), None, 31, "c", "w", "d", 5, None, None, loaded),
        ],
        "secondary_codes": [(7, "O60"), (7, None), (8, "I10"), (10, "O80")],
    }
    for table, schema in CLAIMS_SCHEMAS.items():
        spark.createDataFrame(rows[table], schema).write.parquet(f"{path}/{table}.parquet")


def stored_columns(path):
    """The columns of each stored table that holds visits."""
    tables = {re.sub("/part-[^/]*$", "", f): f for f in glob.glob(f"{path}/**/part-*.parquet", recursive=True)}
    found = {t: pq.read_schema(f).names for t, f in tables.items()}
    return [names for names in found.values() if "dx_primary" in names]


def test_pregnancies_store_their_visits_once_without_record_numbers(spark, scratch, monkeypatch):
    made_up_claims(spark, f"{scratch}/claims")
    whole = jobs.pregnancy_cohort_build(spark, f"{scratch}/claims", f"{scratch}/whole")
    expected = sorted(whole.collect())
    assert {(r.member_id, r.n_preg) for r in expected} == {(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)}

    refresh.level_before(spark, f"{scratch}/claims", dt.datetime(2030, 1, 1), f"{scratch}/before")
    assert sorted(spark.read.parquet(f"{scratch}/before/pregnancy_level").collect()) == expected
    monkeypatch.setattr(jobs, "work_dir", lambda spark, name: f"{scratch}/{name}")
    results.or_pregnancy_report(spark, f"{scratch}/claims")
    assert sorted(spark.read.parquet(f"{scratch}/or_pregnancy_report/pregnancy_level").collect()) == expected
    for job in ("before", "or_pregnancy_report"):
        (columns,) = stored_columns(f"{scratch}/{job}")
        assert not {"visit_no", "claim_id", "birth_date"} & set(columns)
