"""Hand-made cases for the boundary rules of the cohort build and the studies.

All rows here are made up for the tests; ids, dates and codes are invented.
"""

import datetime as dt
import glob
import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gravida.functions import codes as C
from gravida.functions.expressions import is_valid_code, normalized_code
from gravida.operators import conditions, episodes, odds, qc, visits
from gravida.sources.claims import SchemaError, claims_schema_check, read_claims, read_table, require_columns, write_table

D = dt.date


def _events(spark, rows):
    schema = "member_id bigint, combined_date date, is_abortion boolean, is_delivery boolean"
    return spark.createDataFrame(rows, schema)


def test_anchor_gap_counts_from_previous_event(spark):
    rows = [
        (1, D(2020, 1, 1), False, True),
        (1, D(2020, 6, 28), False, True),  # 179 days: same episode
        (1, D(2020, 12, 25), True, False),  # 180 days after the previous event
        (2, D(2020, 1, 1), True, False),
        (2, D(2020, 5, 30), True, False),  # 150 days
        (2, D(2020, 10, 27), True, False),  # 150 days after the last event, 300 after the anchor
        (3, D(2020, 1, 1), True, True),  # both kinds on one row: delivery
        (4, None, False, True),  # no date: never an anchor
        (5, D(2020, 1, 1), False, False),  # not an event
        (None, D(2021, 1, 1), True, False),
        (None, D(2021, 1, 11), True, False),  # null members form one group
    ]
    got = {
        (r.member_id, r.n_preg): (r.fin_g, r.ref_start, r.kind)
        for r in episodes.episode_anchors(_events(spark, rows)).collect()
    }
    assert got == {
        (1, 1): (D(2020, 1, 1), D(2019, 3, 27), "delivery"),
        (1, 2): (D(2020, 12, 25), D(2020, 8, 7), "abortion"),
        (2, 1): (D(2020, 1, 1), D(2019, 8, 14), "abortion"),
        (3, 1): (D(2020, 1, 1), D(2019, 3, 27), "delivery"),
        (None, 1): (D(2021, 1, 1), D(2020, 8, 14), "abortion"),
    }


def test_one_carrier_per_anchor_prefers_delivery(spark):
    schema = "member_id bigint, visit_no string, combined_date date, is_abortion boolean, is_delivery boolean"
    rows = [
        (7, "v1", D(2020, 3, 1), True, False),
        (7, "v2", D(2020, 3, 1), False, True),
        (7, "v2", D(2020, 3, 1), False, True),  # a verbatim repeat of the delivery row
        (7, "v3", D(2020, 3, 1), False, False),
        (7, "v4", D(2020, 9, 1), False, False),
    ]
    ev = spark.createDataFrame(rows, schema)
    out = episodes.attach_anchors(ev, episodes.episode_anchors(ev)).collect()
    carriers = [r for r in out if r.n_preg is not None]
    assert len(out) == 5
    assert len(carriers) == 1
    assert carriers[0].visit_no == "v2" and carriers[0].fin_g == D(2020, 3, 1)


def test_period_labels_at_the_bounds(spark):
    ref, start = D(2020, 10, 1), D(2019, 12, 26)
    days = [D(2019, 12, 25), D(2019, 12, 26), D(2020, 10, 1), D(2020, 10, 2), D(2020, 10, 31), D(2020, 11, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    cols = [
        conditions.period_label(f, F.col("d"), F.lit(ref), F.lit(start)).alias(f)
        for f in ("chronic", "infectious", "pregnancy")
    ]
    got = [(r.chronic, r.infectious, r.pregnancy) for r in df.select("d", *cols).orderBy(F.col("d").asc_nulls_last()).collect()]
    assert got == [
        ("b", "b", "b"),
        ("b", "c", "c"),
        ("b", "c", "c"),
        ("a", "a", "c"),
        ("a", "a", "c"),
        ("a", "a", "a"),
        (None, None, None),
    ]


def test_odds_ratio_hand_checks(spark):
    cells = spark.createDataFrame([(10, 20, 5, 40), (0, 5, 3, 7)], "cell_a long, cell_b long, cell_c long, cell_d long")
    got = [
        (r.odds_ratio, r.ci_lower, r.ci_upper, r.significance)
        for r in odds.with_odds_ratio(cells).orderBy("cell_a").collect()
    ]
    assert got == [
        (0.195, 0.008, 4.596, "Not Significant"),
        (4.0, 1.204, 13.284, "Significant"),
    ]


def test_null_cells_give_null_ratio(spark):
    cells = spark.createDataFrame([(None, None, None, None)], "cell_a long, cell_b long, cell_c long, cell_d long")
    r = odds.with_odds_ratio(cells).collect()[0]
    assert (r.odds_ratio, r.ci_lower, r.ci_upper, r.significance) == (None, None, None, "Not Significant")


def test_event_codes_match_raw_text_exactly(spark):
    schema = "dx_primary string, dx_in string, dx_out string, dx_secondary string"
    rows = [("O03", None, None, None), (" o03 ", None, None, None), ("O031", None, None, None), ("O08", None, None, None),
            (None, None, None, "O80"), (None, None, None, None)]
    df = spark.createDataFrame(rows, schema).withColumn("visit_date", F.lit(None).cast("date")).withColumn(
        "admit_date", F.lit(None).cast("date")
    )
    got = [(r.is_abortion, r.is_delivery) for r in visits.with_events(df).collect()]
    assert got == [(True, False), (False, False), (False, False), (False, False), (False, True), (False, False)]


def test_code_normalisation_for_studies(spark):
    raw = ["O03", " o03 ", "O031", "M05.1", "O8", "\tO03", "", "???", None, "ＯＯ３"]
    df = spark.createDataFrame([(x,) for x in raw], "dx string")
    got = [(r.code, r.ok) for r in df.select(normalized_code("dx").alias("code"), is_valid_code(normalized_code("dx")).alias("ok")).collect()]
    assert [ok for _, ok in got] == [True, True, True, True, False, False, False, False, False, False]
    assert [c for c, ok in got if ok] == ["O03", "O03", "O03", "M05"]


def test_regex_conditions_search_anywhere(spark):
    rows = [(1, D(2020, 1, 1), "M05.1"), (1, D(2020, 1, 1), "O80"), (1, D(2020, 1, 1), "xxT36yy")]
    codes = spark.createDataFrame(rows, "member_id bigint, combined_date date, code string")
    got = {(r.family, r.condition) for r in conditions.matched_conditions(codes, spark).collect()}
    assert got == {("regex", "arthropathy"), ("pregnancy", "normal"), ("regex", "poison")}


def test_dictionary_sizes():
    flags = C.flag_columns()
    assert len(flags) == 283 and len(set(flags)) == 283
    assert len(C.CHRONIC) == 44 and len(C.INFECTIOUS) == 18 and len(C.PREGNANCY) == 39 and len(C.REGEX) == 12
    assert len(C.pregnancy_exposures()) == 119
    assert len(C.CONFLICT_COLUMNS) == 32


def test_domicile_uses_hospital_province_first(spark):
    schema = "h_province int, p_province int, segment int, admit_date date, visit_date date, birth_date date"
    rows = [(None, 31, 2, None, D(2020, 1, 1), D(2000, 6, 1)), (61, 31, None, D(2020, 1, 1), None, None),
            (None, None, 4, None, None, D(2000, 1, 1))]
    got = [(r.dom, r.subsid, r.age, r.age_risk) for r in visits.with_demographics(spark.createDataFrame(rows, schema)).collect()]
    assert got == [(0, 1, 20, 0), (1, None, None, None), (None, 0, None, None)]


def test_member_rows_match_null_member(spark):
    schema = "member_id bigint, age int, v int"
    rows = [(None, 60, 1), (None, 30, 2), (1, 30, 3), (2, 70, 4), (2, 20, 5)]
    df = spark.createDataFrame(rows, schema)
    assert sorted(r.v for r in qc.visit_age_members(df).collect()) == [1, 2, 4, 5]


def test_completeness_collapses_identical_rows(spark):
    schema = ("member_id bigint, combined_date date, age int, age_risk int, dom int, subsid int, "
              "dx_primary string, dx_in string, dx_out string, dx_secondary string")
    rows = [(1, D(2020, 1, 1), 30, 0, 1, 0, None, None, None, None)] * 2 + [(2, D(2020, 1, 1), 30, 0, 1, 0, "", None, None, None)]
    assert qc.visit_completeness(spark.createDataFrame(rows, schema)).count() == 1


def test_washout_keeps_missing_year(spark):
    refs = spark.createDataFrame([(1, 1, 2015), (2, 1, None), (3, 2, 2015), (4, 1, 2016)], "member_id bigint, n_preg int, ref_year int")
    assert sorted(r.member_id for r in conditions.washout(refs).collect()) == [2, 3, 4]


def test_conflict_rules_and_required_columns(spark):
    schema = "member_id bigint, n_preg int, age int, c_abortive int, c_normal int, c_caesar int"
    rows = [(1, 1, 30, 1, 1, 0), (2, 1, 30, 1, None, 0), (3, 1, 60, 0, 0, 0), (4, 1, None, 0, 0, 0), (5, 1, 30, 0, 1, 1)]
    df = spark.createDataFrame(rows, schema)
    assert [r.member_id for r in qc.preg_conflicts(df).collect()] == [1]
    assert sorted(r.member_id for r in qc.remove_flagged(df).collect()) == [2, 5]
    audit = qc.remove_flagged_audit(df).collect()[0].asDict()
    assert audit == {"n_original": 5, "n_dropped_age": 2, "n_after_age": 3, "n_dropped_conflict": 1, "n_final": 2}
    with pytest.raises(SchemaError):
        qc.remove_flagged(df.drop("c_abortive"))
    with pytest.raises(SchemaError):
        qc.preg_dup_rows(df.drop("n_preg"))


def test_duplicate_keys_with_null_equal_null(spark):
    rows = [(1, 1, 30), (1, 1, 31), (None, 2, 30), (None, 2, 30), (2, 1, 30)]
    df = spark.createDataFrame(rows, "member_id bigint, n_preg int, age int")
    assert qc.preg_dup_rows(df).count() == 4
    assert [(r.member_id, r.n_preg, r.dup_count) for r in qc.preg_dup_summary(df).collect()] == [(1, 1, 2)]


def test_exposure_without_usable_rows_keeps_null_cells(spark):
    rows = [(1, 1, None), (0, 0, None), (1, 0, None)]
    df = spark.createDataFrame(rows, "c_abortive int, b_preecl int, c_preecl int")
    got = {r.exposure: (r.cell_a, r.cell_b, r.cell_c, r.cell_d) for r in odds.exposure_two_by_two(df).collect()}
    assert got == {"b_preecl": (1, 1, 0, 1), "c_preecl": (None, None, None, None)}


def test_schema_check_reports_missing_and_lossy_columns(spark, sf001, scratch):
    enrollees = spark.read.parquet(f"{sf001}/enrollees.parquet")
    enrollees.drop("segment").withColumn("member_id", F.col("member_id").cast("string")).write.parquet(
        f"{scratch}/enrollees.parquet"
    )
    for t in ("primary_care", "hospital_claims", "secondary_codes"):
        spark.read.parquet(f"{sf001}/{t}.parquet").write.parquet(f"{scratch}/{t}.parquet")
    status = {(r.table_name, r.column_name): r.status for r in claims_schema_check(spark, scratch).collect()}
    assert status[("enrollees", "segment")] == "missing"
    assert status[("enrollees", "member_id")] == "type"
    assert status[("primary_care", "dx")] == "ok"
    with pytest.raises(SchemaError):
        read_table(spark, scratch, "enrollees")
    with pytest.raises(SchemaError):
        require_columns(enrollees, ["member_id", "nope"])


def test_person_level_checks(spark):
    schema = "member_id bigint, age int, age_risk int, dom int, subsid int, n_preg int"
    rows = [
        (1, 30, 0, 0, 1, 2),
        (2, 40, 1, None, 0, 1),  # unknown domicile
        (3, 11, 1, 1, 0, None),  # too young, no pregnancy
        (4, 25, 0, 2, 0, 1),  # a domicile code outside 0/1
        (4, 25, 0, 2, 0, 1),  # the same member twice
        (None, 20, 0, 0, 0, 1),  # no member
    ]
    got = qc.person_summary(spark.createDataFrame(rows, schema)).collect()
    assert [r.asDict() for r in got] == [
        {
            "rows_total": 6,
            "missing_attribute": 2,
            "age_out_of_range": 1,
            "non_binary_attribute": 2,
            "duplicate_members": 1,
            "without_pregnancy": 1,
        }
    ]
    empty = qc.person_summary(spark.createDataFrame([], schema)).collect()
    assert [tuple(r) for r in empty] == [(0, 0, 0, 0, 0, 0)]


def test_flag_prevalence_per_group_lists_every_flag(spark):
    flags = C.flag_columns()
    schema = ", ".join(["ref_year int"] + [f"{f} int" for f in flags])
    one = [1 if f == flags[0] else 0 for f in flags]
    none = [0] * len(flags)
    rows = [(2016, *one), (2016, *none), (2017, *none), (None, *one)]
    got = conditions.flag_prevalence(spark.createDataFrame(rows, schema), by=("ref_year",))
    assert got.columns == ["ref_year", "flag", "pregnancies", "with_flag", "pct"]
    by_key = {(r.ref_year, r.flag): (r.pregnancies, r.with_flag, r.pct) for r in got.collect()}
    assert len(by_key) == 3 * len(flags)
    assert by_key[(2016, flags[0])] == (2, 1, 50.0)
    assert by_key[(2016, flags[1])] == (2, 0, 0.0)
    assert by_key[(2017, flags[0])] == (1, 0, 0.0)
    assert by_key[(None, flags[0])] == (1, 1, 100.0)


def test_mantel_haenszel_by_hand(spark):
    schema = "label string, stratum string, cell_a bigint, cell_b bigint, cell_c bigint, cell_d bigint"
    rows = [
        ("x", "s1", 10, 20, 30, 40),  # R = 10*40/100 = 4, S = 20*30/100 = 6
        ("x", "s2", 5, 5, 10, 30),  # R = 5*30/50 = 3,  S = 5*10/50 = 1
        ("x", "s3", 0, 0, 0, 0),  # an empty stratum adds nothing
        ("y", "s1", 3, 0, 0, 7),  # every S is 0: no ratio
        ("z", "s1", None, None, None, None),  # no usable rows
    ]
    got = {r.label: r for r in odds.mantel_haenszel(spark.createDataFrame(rows, schema), "label").collect()}
    x = got["x"]
    assert (x.cell_a, x.cell_b, x.cell_c, x.cell_d) == (15, 25, 40, 70)
    assert x["__or"] == pytest.approx(1.0)
    # Robins-Breslow-Greenland: (sum PR + sum(PS+QR) + sum QS) / (2 * 7 * 7) with sum R = sum S = 7.
    half = 1.96 * math.sqrt((4.1 + 6.6 + 3.3) / 98)
    assert x["__lo"] == pytest.approx(math.exp(-half))
    assert x["__hi"] == pytest.approx(math.exp(half))
    assert got["y"]["__or"] is None and got["y"]["__lo"] is None
    assert got["z"]["__or"] is None and got["z"].cell_a is None


def test_age_bands_cut_where_age_risk_does(spark):
    df = spark.createDataFrame([(19,), (20,), (35,), (36,), (None,)], "age int")
    got = [r.b for r in df.select(odds.age_band(F.col("age")).alias("b")).collect()]
    assert got == ["under_20", "20_to_35", "20_to_35", "over_35", None]


def test_running_ordinal_counts_episodes_ended_so_far(spark):
    schema = "member_id bigint, combined_date date, fin_g date, ref_start date, n_preg int"
    rows = [
        (1, D(2019, 6, 1), None, None, None),  # before the first episode
        (1, D(2020, 1, 1), D(2020, 1, 1), D(2019, 3, 27), 1),  # the anchor row
        (1, D(2020, 1, 1), None, None, None),  # same day as the anchor
        (1, D(2020, 6, 1), None, None, None),
        (1, D(2021, 2, 1), D(2021, 2, 1), D(2020, 9, 14), 2),
        (1, D(2022, 1, 1), None, None, None),
        (1, None, None, None, None),  # no date
        (2, D(2020, 1, 1), None, None, None),  # a member without episodes
        (None, D(2020, 2, 1), D(2020, 2, 1), D(2019, 9, 15), 1),  # null members are one member
        (None, D(2020, 3, 1), None, None, None),
    ]
    got = episodes.running_ordinal(spark.createDataFrame(rows, schema))
    assert got.columns == ["member_id", "combined_date", "fin_g", "ref_start", "n_preg"]
    counts = sorted(
        ((r.member_id or 0, str(r.combined_date), r.fin_g is not None, r.n_preg) for r in got.collect()),
    )
    assert counts == [
        (0, "2020-02-01", True, 1),
        (0, "2020-03-01", False, 1),
        (1, "2019-06-01", False, 0),
        (1, "2020-01-01", False, 1),
        (1, "2020-01-01", True, 1),
        (1, "2020-06-01", False, 1),
        (1, "2021-02-01", True, 2),
        (1, "2022-01-01", False, 2),
        (1, "None", False, None),
        (2, "2020-01-01", False, 0),
    ]
    anchors = episodes.anchors_from_visit_level(got).collect()
    assert sorted((r.member_id or 0, r.n_preg) for r in anchors) == [(0, 1), (1, 1), (1, 2)]


def test_normalised_matching_on_request(spark):
    schema = "dx_primary string, dx_in string, dx_out string, dx_secondary string"
    rows = [("O03", None, None, None), (" o03 ", None, None, None), ("O031", None, None, None), ("O08", None, None, None),
            (None, None, None, "o80.1"), ("\tO80", None, None, None)]
    df = spark.createDataFrame(rows, schema).withColumn("visit_date", F.lit(None).cast("date")).withColumn(
        "admit_date", F.lit(None).cast("date")
    )
    got = [(r.is_abortion, r.is_delivery) for r in visits.with_events(df, normalize=True).collect()]
    # O08 is no abortion event either way; a tab is not trimmed.
    assert got == [(True, False), (True, False), (True, False), (False, False), (False, True), (False, False)]

    dated = df.select(
        F.lit(1).cast("bigint").alias("member_id"), F.lit(D(2020, 1, 1)).alias("combined_date"), *visits.DX_COLUMNS
    )
    raw = {r.code for r in conditions.member_day_codes(dated).collect()}
    norm = {r.code for r in conditions.member_day_codes(dated, normalize=True).collect()}
    assert raw == {"O03", " o03 ", "O031", "O08", "o80.1", "\tO80"}
    assert norm == {"O03", "O08", "O80", "\tO8"}


def test_age_band_study_on_odd_rows(spark):
    exposures = [e for e in C.pregnancy_exposures() if e != "age_risk"]
    schema = ", ".join(["member_id bigint", "age int", "age_risk int", "c_abortive int"] + [f"{e} int" for e in exposures])
    first = exposures[0]

    def row(member, age, case, exposed):
        return (member, age, 1, case, *[exposed if e == first else 0 for e in exposures])

    rows = [
        row(1, 18, 1, 1),
        row(2, 19, 0, 0),
        row(3, 30, 1, 0),
        row(4, 31, 0, 1),
        row(5, None, 1, 1),  # no age: in no band
        row(6, 25, None, 1),  # no outcome: in no table
    ]  # nobody over 35: that band has no usable rows
    got = odds.or_pregnancy_by_age_band(spark.createDataFrame(rows, schema)).collect()
    assert {r.label for r in got} == set(exposures)
    assert sorted({r.age_band for r in got}) == ["20_to_35", "adjusted", "over_35", "under_20"]
    assert len(got) == 4 * len(exposures)
    cells = {(r.age_band, r.label): (r.cell_a, r.cell_b, r.cell_c, r.cell_d) for r in got}
    assert cells[("under_20", first)] == (1, 0, 0, 1)
    assert cells[("20_to_35", first)] == (0, 1, 1, 0)
    assert cells[("over_35", first)] == (None, None, None, None)
    assert cells[("adjusted", first)] == (1, 1, 1, 1)
    over = [r for r in got if r.age_band == "over_35" and r.label == first][0]
    assert over.odds_ratio is None and over.significance == "Not Significant"
    # Within each band and among the adjusted rows, ranks run 1..n.
    for band in ("under_20", "20_to_35", "over_35", "adjusted"):
        assert sorted(r["rank"] for r in got if r.age_band == band) == list(range(1, len(exposures) + 1))


def test_pregnancy_flags_equal_the_named_list(spark):
    day = D(2020, 5, 1)
    refs = spark.createDataFrame(
        [(1, 1, D(2019, 9, 1), D(2018, 12, 1), 2019), (1, 2, day, D(2019, 7, 26), 2020), (2, 1, day, D(2019, 7, 26), 2020)],
        "member_id bigint, n_preg int, ref date, ref_start date, ref_year int",
    )
    codes = [c for _, _, c in C.exact_code_rows()] + ["M05.1", "xxT36yy", "N17M30", "Z00", "", " o80", None]
    days = [D(2018, 11, 30), D(2018, 12, 1), D(2019, 9, 1), D(2019, 10, 2), D(2020, 4, 30), day, D(2020, 5, 31), D(2020, 6, 1), None]
    rows = [(i % 2 + 1 if i % 11 else None, days[(i * 5 + i // 9) % 9], codes[i % len(codes)], codes[(i * 7) % len(codes)]) for i in range(600)]
    visits_ = spark.createDataFrame(rows, "member_id bigint, combined_date date, dx_primary string, dx_in string").selectExpr(
        "*", "dx_in AS dx_out", "cast(null AS string) AS dx_secondary", "1 AS subsid", "30 AS age", "0 AS dom", "0 AS age_risk"
    )
    for normalize in (False, True):
        named = {tuple(r) for r in conditions.condition_long(visits_, refs, normalize=normalize).collect()}
        level = conditions.flagged_pregnancies(visits_, refs, normalize=normalize).collect()
        assert {(r.member_id, r.n_preg, f) for r in level for f in C.flag_columns() if r[f]} == named
        assert len(level) == 3 and len({f for _, _, f in named}) > 200
        assert {r[f] for r in level for f in C.flag_columns()} == {0, 1}


def _shuffled_text_columns(df) -> set[str]:
    """Names of the text columns that the plan computes for its shuffles."""
    return set(re.findall(r"AS (\w*(?:key|flags?|condition))#", df._jdf.queryExecution().executedPlan().toString()))


def test_builds_shuffle_no_names_or_joined_keys(spark, sf001):
    tables = read_claims(spark, sf001)
    assembled = visits.assemble_visits(*[tables[t] for t in ("primary_care", "hospital_claims", "secondary_codes", "enrollees")])
    assert not _shuffled_text_columns(assembled)
    refs = spark.createDataFrame([], "member_id bigint, n_preg int, ref date, ref_start date, ref_year int")
    dated = visits.with_events(visits.with_demographics(assembled))
    assert not _shuffled_text_columns(conditions.flagged_pregnancies(dated, refs))


def test_members_with_an_age_out_of_range_keep_all_rows(spark):
    rows = [(1, 11), (1, 30), (1, 30), (1, None), (2, 30), (None, 60), (None, 20), (3, None), (4, 56), (4, 56)]
    got = qc.visit_age_members(spark.createDataFrame(rows, "member_id bigint, age int")).collect()
    kept = [r for r in rows if r[0] in (1, None, 4)]
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, kept))


def test_one_row_of_a_day_carries_its_anchor(spark):
    rows = [(m, D(2020, 1, 1), i % 3 == 0, i % 5 == 4) for m in (1, None) for i in range(300)] + [(1, D(2020, 2, 1), True, False)]
    ev = _events(spark, rows)
    out = episodes.attach_anchors(ev, episodes.episode_anchors(ev)).collect()
    assert sorted(map(str, (tuple(r)[:4] for r in out))) == sorted(map(str, rows))
    carriers = [(r.member_id, r.is_delivery, r.fin_g, r.n_preg) for r in out if r.fin_g or r.n_preg or r.ref_start]
    assert sorted(carriers, key=str) == [(1, True, D(2020, 1, 1), 1), (None, True, D(2020, 1, 1), 1)]


def test_written_tables_are_packed_with_zstd(spark, scratch):
    write_table(spark.range(1000), f"{scratch}/numbers")
    files = glob.glob(f"{scratch}/numbers/*.parquet")
    assert files and all(pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "ZSTD" for f in files)
