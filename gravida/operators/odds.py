"""Odds-ratio studies of abortion at visit, person and pregnancy level.

Every study reduces its input to a handful of 2×2 tables with partial
aggregations (at most a few hundred rows leave the map side), then computes
odds ratios, Woolf intervals, prevalences and ranks on those small tables.
The rank windows have no partition key; they only ever see the aggregated
tables (≤ 119 exposures + 8 pairs), never visit or person rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gravida.functions import codes as C
from gravida.functions.expressions import (
    any_of,
    is_abortion_outcome,
    is_valid_code,
    normalized_code,
    odds_ratio_columns,
    pct,
    significance,
)
from gravida.operators.individual import PERSON_ATTRIBUTES
from gravida.operators.visits import DX_COLUMNS
from gravida.sources.claims import require_columns

#: Outcome and exposure, outcome only, exposure only, neither.
CELLS = ("cell_a", "cell_b", "cell_c", "cell_d")


def with_odds_ratio(cells: DataFrame) -> DataFrame:
    """Add rounded odds_ratio, ci_lower, ci_upper and significance.

    ``cells`` holds cell_a..cell_d.  Significance is decided on the
    unrounded interval; the three values are rounded to 3 decimals.  The
    unrounded ratio is kept in ``__or`` for ranking.
    """
    raw = odds_ratio_columns()
    return (
        cells.withColumns({"__or": raw["odds_ratio"], "__lo": raw["ci_lower"], "__hi": raw["ci_upper"]})
        .withColumns(
            {
                "odds_ratio": F.round("__or", 3),
                "ci_lower": F.round("__lo", 3),
                "ci_upper": F.round("__hi", 3),
                "significance": significance("__lo", "__hi"),
            }
        )
        .drop("__lo", "__hi")
    )


def effect_rank(label: str = "label", partition: str | None = None) -> F.Column:
    """row_number by |ln OR| descending, nulls last, ties by label."""
    w = Window.orderBy(F.abs(F.ln("__or")).desc_nulls_last(), F.col(label).asc())
    if partition:
        w = Window.partitionBy(partition).orderBy(F.abs(F.ln("__or")).desc_nulls_last(), F.col(label).asc())
    return F.row_number().over(w)


def _cells_cast(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("long") for c in ("cell_a", "cell_b", "cell_c", "cell_d")})


def npreg_pair_cells(counts: DataFrame, max_k: int) -> DataFrame:
    """Pairs 'n_preg_1_vs_K' from per-ordinal case/control counts.

    ``counts`` has n_preg, cases, controls (one row per ordinal present).
    A pair exists when both ordinal 1 and K have a row.  The ordinal-1 cells
    reach the other rows through a window over the whole table, which holds
    at most ``max_k`` rows.
    """
    whole = Window.partitionBy()
    ref_cases = F.max(F.when(F.col("n_preg") == 1, F.col("cases"))).over(whole)
    ref_controls = F.max(F.when(F.col("n_preg") == 1, F.col("controls"))).over(whole)
    rows = counts.where(F.col("n_preg").between(1, max_k)).select(
        F.col("n_preg").alias("cmp_n_preg"),
        ref_cases.alias("cell_a"),
        ref_controls.alias("cell_b"),
        F.col("cases").alias("cell_c"),
        F.col("controls").alias("cell_d"),
    )
    return _cells_cast(
        rows.where(F.col("cmp_n_preg").between(2, max_k) & F.col("cell_a").isNotNull()).select(
            F.concat(F.lit("n_preg_1_vs_"), F.col("cmp_n_preg").cast("string")).alias("label"),
            "cell_a",
            "cell_b",
            "cell_c",
            "cell_d",
            F.lit(1).cast("int").alias("ref_n_preg"),
            F.col("cmp_n_preg").cast("int").alias("cmp_n_preg"),
        )
    )


def _pairs_output(pairs: DataFrame) -> DataFrame:
    return with_odds_ratio(pairs).select(
        F.lit("n_preg_pair").alias("analysis_type"),
        "label",
        F.row_number().over(Window.orderBy("cmp_n_preg")).cast("int").alias("rank"),
        "odds_ratio",
        "ci_lower",
        "ci_upper",
        "significance",
        F.lit(None).cast("double").alias("prevalence_abortus_pct"),
        F.lit(None).cast("double").alias("prevalence_non_abortus_pct"),
        "cell_a",
        "cell_b",
        "cell_c",
        "cell_d",
        "ref_n_preg",
        "cmp_n_preg",
    )


# ------------------------------------------------------------ pregnancy level


def exposures_present(df: DataFrame) -> list[str]:
    present = {c.lower(): c for c in df.columns}
    return [present[e] for e in C.pregnancy_exposures() if e in present]


def exposure_two_by_two(clean: DataFrame, outcome: str = "c_abortive") -> DataFrame:
    """2×2 counts of the outcome against every present exposure.

    One scan: the exposures are unpivoted in the row (an array of up to 119
    (name, value) structs), rows with a null on either side are dropped, and
    one grouped count follows; the map side emits at most 119 rows per
    task.  A left join to the exposure list keeps exposures without a usable
    row, with null cells.
    """
    require_columns(clean, [outcome], "pregnancy level")
    names = exposures_present(clean)
    spark = clean.sparkSession
    if not names:
        return spark.createDataFrame([], "exposure string, cell_a bigint, cell_b bigint, cell_c bigint, cell_d bigint")
    counts = grouped_cells(clean, names, outcome)
    names_df = spark.createDataFrame([(n,) for n in names], "exposure string")
    return _cells_cast(names_df.join(counts, "exposure", "left"))


def grouped_cells(clean: DataFrame, names: list[str], outcome: str, keys: dict[str, F.Column] | None = None) -> DataFrame:
    """2×2 cells per exposure (and per ``keys``), from one unpivoting scan.

    Rows with a null outcome or exposure value are dropped; the map side
    emits at most one row per exposure and key per task.
    """
    keys = keys or {}
    pairs = F.array(*[F.struct(F.lit(n).alias("exposure"), F.col(n).cast("int").alias("value")) for n in names])
    long = (
        clean.select(*[c.alias(k) for k, c in keys.items()], F.col(outcome).cast("int").alias("y"), F.explode(pairs).alias("e"))
        .select(*keys, "y", "e.exposure", "e.value")
        .where(F.col("y").isNotNull() & F.col("value").isNotNull())
    )
    y, x = F.col("y"), F.col("value")
    return long.groupBy(*keys, "exposure").agg(
        F.count_if((y == 1) & (x == 1)).alias("cell_a"),
        F.count_if((y == 1) & (x == 0)).alias("cell_b"),
        F.count_if((y == 0) & (x == 1)).alias("cell_c"),
        F.count_if((y == 0) & (x == 0)).alias("cell_d"),
    )


def odds_ratio_cells(cells: DataFrame) -> DataFrame:
    """Odds ratio, interval and significance for each exposure's 2×2 table."""
    return with_odds_ratio(cells).select(
        "exposure", "cell_a", "cell_b", "cell_c", "cell_d", "odds_ratio", "ci_lower", "ci_upper", "significance"
    )


def pregnancy_npreg_counts(clean: DataFrame, max_k: int = 7, outcome: str = "c_abortive") -> DataFrame:
    return (
        clean.where(F.col(outcome).isNotNull() & F.col("n_preg").between(1, max_k))
        .groupBy("n_preg")
        .agg(
            F.count_if(F.col(outcome) == 1).alias("cases"),
            F.count_if(F.col(outcome) == 0).alias("controls"),
        )
    )


def or_npreg_pairs(clean: DataFrame, max_k: int = 7) -> DataFrame:
    """First versus K-th pregnancy odds ratios on the cleaned level."""
    require_columns(clean, ["c_abortive", "n_preg"], "pregnancy level")
    pairs = npreg_pair_cells(pregnancy_npreg_counts(clean, max_k), max_k)
    return with_odds_ratio(pairs).select(
        "label", "cell_a", "cell_b", "cell_c", "cell_d", "odds_ratio", "ci_lower", "ci_upper", "significance"
    )


def or_pregnancy(clean: DataFrame, max_k: int = 7) -> DataFrame:
    """Pregnancy-level study: up to 119 exposures and pregnancy-order pairs."""
    require_columns(clean, ["c_abortive", "n_preg"], "pregnancy level")
    cells = exposure_two_by_two(clean)
    groups = with_odds_ratio(cells.withColumnRenamed("exposure", "label")).select(
        F.lit("preg_group").alias("analysis_type"),
        "label",
        effect_rank().cast("int").alias("rank"),
        "odds_ratio",
        "ci_lower",
        "ci_upper",
        "significance",
        pct("cell_a", F.col("cell_a") + F.col("cell_b")).alias("prevalence_abortus_pct"),
        pct("cell_c", F.col("cell_c") + F.col("cell_d")).alias("prevalence_non_abortus_pct"),
        "cell_a",
        "cell_b",
        "cell_c",
        "cell_d",
        F.lit(None).cast("int").alias("ref_n_preg"),
        F.lit(None).cast("int").alias("cmp_n_preg"),
    )
    pairs = _pairs_output(npreg_pair_cells(pregnancy_npreg_counts(clean, max_k), max_k))
    return groups.unionByName(pairs)


# Maternal age bands of the stratified study, cut where age_risk is: under 20
# and over 35 are the risk ages.
AGE_BANDS = ("under_20", "20_to_35", "over_35")
ADJUSTED = "adjusted"

OR_BAND_COLUMNS = (
    "age_band",
    "label",
    "rank",
    "odds_ratio",
    "ci_lower",
    "ci_upper",
    "significance",
    "prevalence_abortus_pct",
    "prevalence_non_abortus_pct",
    "cell_a",
    "cell_b",
    "cell_c",
    "cell_d",
)
# Spark types of OR_BAND_COLUMNS, for the empty result.
_BAND_TYPES = ("string", "string", "int", "double", "double", "double", "string", "double", "double", "bigint", "bigint", "bigint", "bigint")


def age_band(age: F.Column) -> F.Column:
    """'under_20', '20_to_35', 'over_35'; null for an unknown age."""
    return F.when(age < 20, AGE_BANDS[0]).when(age <= 35, AGE_BANDS[1]).when(age > 35, AGE_BANDS[2])


def mantel_haenszel(cells: DataFrame, by: str, z: float = 1.96) -> DataFrame:
    """Mantel–Haenszel odds ratio over strata, per ``by`` value.

    ``cells`` holds one 2×2 table (cell_a..cell_d) per stratum and ``by``
    value.  OR_MH = Σ(ad/n) / Σ(bc/n) over strata with n > 0; the 95 %
    interval uses the Robins–Breslow–Greenland variance of ln OR_MH.  Both
    are null when either sum is 0 (no informative stratum).  The summed
    cells are returned beside them.
    """
    a, b, c, d = (F.col(x).cast("double") for x in ("cell_a", "cell_b", "cell_c", "cell_d"))
    n = a + b + c + d
    usable = n > 0
    r = F.when(usable, a * d / n)
    s = F.when(usable, b * c / n)
    p = F.when(usable, (a + d) / n)
    q = F.when(usable, (b + c) / n)
    sums = cells.groupBy(by).agg(
        *[F.sum(x).cast("long").alias(x) for x in ("cell_a", "cell_b", "cell_c", "cell_d")],
        F.sum(r).alias("__r"),
        F.sum(s).alias("__s"),
        F.sum(p * r).alias("__pr"),
        F.sum(p * s + q * r).alias("__psqr"),
        F.sum(q * s).alias("__qs"),
    )
    sr, ss = F.col("__r"), F.col("__s")
    defined = (sr > 0) & (ss > 0)
    odds = F.when(defined, sr / ss)
    var = F.when(
        defined,
        F.col("__pr") / (F.lit(2.0) * sr * sr) + F.col("__psqr") / (F.lit(2.0) * sr * ss) + F.col("__qs") / (F.lit(2.0) * ss * ss),
    )
    half_width = F.lit(z) * F.sqrt(var)
    return sums.select(
        by,
        "cell_a",
        "cell_b",
        "cell_c",
        "cell_d",
        odds.alias("__or"),
        F.exp(F.ln(odds) - half_width).alias("__lo"),
        F.exp(F.ln(odds) + half_width).alias("__hi"),
    )


def with_age_at_pregnancy(preg: DataFrame, enrollees: DataFrame) -> DataFrame:
    """The pregnancy level with ``age`` as the mother's age in the reference year.

    The pregnancy level itself holds the member's lowest age over all visits,
    the same for each of her pregnancies.  Unknown birth dates give null.
    """
    births = enrollees.groupBy(F.col("member_id").alias("__m")).agg(F.year(F.min("birth_date")).alias("__born"))
    joined = preg.join(births, preg["member_id"] == births["__m"], "left")
    return joined.withColumn("age", (F.col("ref_year") - F.col("__born")).cast("int")).drop("__m", "__born")


def or_pregnancy_by_age_band(clean: DataFrame, outcome: str = "c_abortive") -> DataFrame:
    """Pregnancy-level odds ratios within maternal age bands, and age-adjusted.

    Age risk confounds most pregnancy conditions, and the pooled study does
    not adjust for it.  Here every exposure (age_risk aside, which the band
    replaces) gets one 2×2 table per age band, with the pooled study's odds
    ratio, interval, prevalences and a rank within the band, and one
    'adjusted' row: the Mantel–Haenszel ratio over the three bands with its
    Robins–Breslow–Greenland interval and the summed cells.

    One unpivoting scan with a grouped count per (band, exposure); the rest
    runs on at most 3 × 118 rows.  A band or exposure without usable rows
    keeps its row with null cells.
    """
    require_columns(clean, [outcome, "age"], "pregnancy level")
    names = [n for n in exposures_present(clean) if n.lower() != "age_risk"]
    spark = clean.sparkSession
    if not names:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(OR_BAND_COLUMNS, _BAND_TYPES)))
    counts = grouped_cells(clean, names, outcome, {"age_band": age_band(F.col("age"))})
    grid = spark.createDataFrame([(band, n) for band in AGE_BANDS for n in names], "age_band string, exposure string")
    cells = _cells_cast(grid.join(counts, ["age_band", "exposure"], "left")).withColumnRenamed("exposure", "label")

    bands = with_odds_ratio(cells).withColumn("rank", effect_rank(partition="age_band"))
    adjusted = (
        mantel_haenszel(cells, "label")
        .withColumns(
            {
                "age_band": F.lit(ADJUSTED),
                "odds_ratio": F.round("__or", 3),
                "ci_lower": F.round("__lo", 3),
                "ci_upper": F.round("__hi", 3),
                "significance": significance("__lo", "__hi"),
            }
        )
        .withColumn("rank", effect_rank())
    )
    prevalence = [
        pct("cell_a", F.col("cell_a") + F.col("cell_b")).alias("prevalence_abortus_pct"),
        pct("cell_c", F.col("cell_c") + F.col("cell_d")).alias("prevalence_non_abortus_pct"),
    ]
    out = [
        "age_band",
        "label",
        F.col("rank").cast("int").alias("rank"),
        "odds_ratio",
        "ci_lower",
        "ci_upper",
        "significance",
        *prevalence,
        "cell_a",
        "cell_b",
        "cell_c",
        "cell_d",
    ]
    return bands.select(*out).unionByName(adjusted.select(*out))


# ---------------------------------------------------------------- visit level


def with_code_marks(filtered: DataFrame) -> DataFrame:
    """The visits with what their normalised codes tell.

    ``case``: has an abortion code; ``valid``: has a valid code; ``groups``: the
    pregnancy-condition groups as bits of one number.  Each code column is
    looked at by itself, without arrays, so it all runs as compiled code.
    """
    names = [f"__{c}" for c in DX_COLUMNS]
    codes = [F.col(n) for n in names]
    marks = {
        "case": any_of(is_abortion_outcome(c) for c in codes),
        "valid": any_of(is_valid_code(c) for c in codes),
        "groups": reduce(lambda a, b: a.bitwiseOR(b), [group_bits(c) for c in codes]),
    }
    coded = filtered.withColumns({n: normalized_code(c) for n, c in zip(names, DX_COLUMNS, strict=True)})
    return coded.withColumns(marks).drop(*names)


def group_bits(code: F.Column) -> F.Column:
    """The pregnancy-condition groups of a normalised code as bits of one bigint."""
    groups = C.pregnancy_groups()
    kv = [x for code, group in C.pregnancy_group_rows() for x in (F.lit(code), F.lit(1 << groups.index(group)).cast("long"))]
    return F.coalesce(F.when(code.startswith("O"), F.try_element_at(F.create_map(*kv), code)), F.lit(0).cast("long"))


def groups_of_bits(bits: F.Column) -> F.Column:
    """Names of the groups whose bits are set."""
    return F.array_compact(
        F.array(*[F.when(F.getbit(bits, F.lit(i)) == 1, F.lit(g)) for i, g in enumerate(C.pregnancy_groups())])
    )


def study_labels() -> F.Column:
    """Names of a row's pregnancy-condition groups and of the demographics that apply."""
    demographics = F.array_compact(F.array(*[F.when(F.col(d) == 1, F.lit(d)) for d in C.DEMOGRAPHIC_EXPOSURES]))
    return F.concat(groups_of_bits(F.col("groups")), demographics)


#: Label that every visit or person of a study carries.
EVERYONE = ""


def study_counts(rows: DataFrame, max_k: int) -> DataFrame:
    """Cases and controls of every label, of all rows and of each pregnancy ordinal.

    ``rows`` holds the visits or persons with ``case``, ``groups``, ``n_preg`` and the
    demographics.  Those alike in all of that are counted first, so labels are
    named once for each kind of row, not for every row.  The whole
    (``EVERYONE``) and the ordinals 1..``max_k`` are counted as further labels,
    so one scan gives all of them.  The counts of the whole
    (``total_cases``, ``total_controls``) and of each ordinal (``cases_k``,
    ``controls_k``, null if nobody has it) stand beside every label; the window
    that puts them there sees one row per label, whose number the code
    dictionary fixes.
    """
    ordinal = F.col("n_preg").cast("int")
    ordinal = F.when(ordinal.between(1, max_k), ordinal.cast("string"))
    labels = F.array_compact(F.concat(study_labels(), F.array(F.lit(EVERYONE), ordinal)))
    kinds = rows.groupBy("case", "groups", "n_preg", *C.DEMOGRAPHIC_EXPOSURES).agg(F.count(F.lit(1)).alias("times"))

    def times(counted: F.Column) -> F.Column:
        return F.sum(F.when(counted, F.col("times")).otherwise(0))

    counts = (
        kinds.select("case", "times", F.explode(labels).alias("label"))
        .groupBy("label")
        .agg(times(F.col("case")).alias("cases"), times(~F.col("case")).alias("controls"))
    )

    def of_label(label: str, count: str) -> F.Column:
        return F.max(F.when(F.col("label") == label, F.col(count))).over(Window.partitionBy())

    beside = {f"total_{n}": of_label(EVERYONE, n) for n in ("cases", "controls")}
    beside |= {f"{n}_{k}": of_label(str(k), n) for k in range(1, max_k + 1) for n in ("cases", "controls")}
    return counts.withColumns(beside)


def _ordinal_labels(max_k: int) -> list[str]:
    return [str(k) for k in range(1, max_k + 1)]


def _label_cells() -> list[F.Column]:
    """The 2×2 table of a row of :func:`study_counts`: label present or absent."""
    return [
        F.col("label"),
        F.col("cases").alias("cell_a"),
        (F.col("total_cases") - F.col("cases")).alias("cell_b"),
        F.col("controls").alias("cell_c"),
        (F.col("total_controls") - F.col("controls")).alias("cell_d"),
    ]


def or_visit(filtered: DataFrame, max_k: int = 6) -> DataFrame:
    """Visit-level study; one rank over groups, demographics and pairs.

    Visits are filtered rows with at least one valid normalised code; a
    visit is a case when one of its codes is O00..O08.  :func:`study_counts`
    counts its groups and the demographics equal to 1 in the row.
    """
    visits = with_code_marks(filtered).where("valid")

    def count(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0))

    pairs = [
        F.when(
            F.coalesce("cases_1", f"cases_{k}").isNotNull(),
            F.struct(
                F.lit(f"n_preg=1_vs_{k}").alias("label"),
                count("cases_1").alias("cell_a"),
                count(f"cases_{k}").alias("cell_b"),
                count("controls_1").alias("cell_c"),
                count(f"controls_{k}").alias("cell_d"),
            ),
        )
        for k in range(2, max_k + 1)
    ]
    tables = F.when(F.col("label") == EVERYONE, F.array_compact(F.array(*pairs))).otherwise(
        F.array(F.struct(*_label_cells()))
    )
    both = _cells_cast(
        study_counts(visits, max_k)
        .where(~F.col("label").isin(_ordinal_labels(max_k)))
        .select("total_cases", "total_controls", F.explode(tables).alias("t"))
        .select("t.*", "total_cases", "total_controls")
    )
    return with_odds_ratio(both).select(
        effect_rank().cast("int").alias("rank"),
        F.col("label").alias("group_name"),
        "odds_ratio",
        "ci_lower",
        "ci_upper",
        pct("cell_a", "total_cases", empty=0.0).alias("prevalence_abortus_pct"),
        pct("cell_c", "total_controls", empty=0.0).alias("prevalence_non_abortus_pct"),
        "significance",
        F.col("cell_a").alias("abortus_with_group"),
        F.col("cell_b").alias("abortus_without_group"),
        F.col("cell_c").alias("non_abortus_with_group"),
        F.col("cell_d").alias("non_abortus_without_group"),
    )


# --------------------------------------------------------------- person level


def person_table(filtered: DataFrame) -> DataFrame:
    """Per member with a valid code: case, groups, age and maximum attributes.

    One hash aggregation of the visits: the groups a member was coded with
    are gathered as bits of one number, however many visits there are.
    """
    persons = with_code_marks(filtered).groupBy("member_id").agg(
        F.max("case").alias("case"),
        F.max("valid").alias("valid"),
        F.bit_or("groups").alias("groups"),
        *[F.max(c).alias(c) for c in ("age", *PERSON_ATTRIBUTES)],
    )
    return persons.where("valid").drop("valid")


def person_groups(filtered: DataFrame) -> DataFrame:
    """Distinct (member_id, code_group) of the member's normalised codes."""
    bits = with_code_marks(filtered).groupBy("member_id").agg(F.bit_or("groups").alias("groups"))
    return bits.select("member_id", F.explode(groups_of_bits(F.col("groups"))).alias("code_group"))


PERSON_AGE_BANDS = ("<20", "20-35", ">35")


def or_individual_by_age_band(filtered: DataFrame) -> DataFrame:
    """Person-level odds ratios within age bands, and age-adjusted.

    Persons, cases and labels are those of :func:`or_individual`; a person's
    band follows from the highest age on the visits.  Every label has a row
    for each band that holds persons, and one row 'adjusted' with the
    Mantel-Haenszel ratio over the bands and the summed cells.

    One grouped count over the persons; the rest runs on a row per label,
    whose number the code dictionary fixes.
    """
    everyone = F.lit("")
    age, case = F.col("age"), F.col("case")
    band = F.when(age < 20, 0).when(age <= 35, 1).otherwise(2)
    labelled = person_table(filtered).select(
        case, band.alias("band"), F.explode(F.array_append(study_labels(), everyone)).alias("label")
    )
    bands = range(len(PERSON_AGE_BANDS))
    counts = labelled.groupBy("label").agg(
        *[F.count_if(case & (F.col("band") == i)).alias(f"cases_{i}") for i in bands],
        *[F.count_if(~case & (F.col("band") == i)).alias(f"controls_{i}") for i in bands],
    )

    def of_everyone(count: str) -> F.Column:
        return F.max(F.when(F.col("label") == everyone, F.col(count))).over(Window.partitionBy())

    with_all = counts.withColumns({f"all_{c}": of_everyone(c) for c in counts.columns if c != "label"})
    tables = [
        F.struct(
            F.lit(PERSON_AGE_BANDS[i]).alias("age_band"),
            F.col(f"cases_{i}").alias("cell_a"),
            (F.col(f"all_cases_{i}") - F.col(f"cases_{i}")).alias("cell_b"),
            F.col(f"controls_{i}").alias("cell_c"),
            (F.col(f"all_controls_{i}") - F.col(f"controls_{i}")).alias("cell_d"),
        )
        for i in bands
    ]
    cells = (
        with_all.where(F.col("label") != everyone)
        .select("label", F.explode(F.array(*tables)).alias("t"))
        .select("label", "t.*")
        .where(F.col("cell_a") + F.col("cell_b") + F.col("cell_c") + F.col("cell_d") > 0)
    )
    adjusted = mantel_haenszel(cells, "label").select(
        "label",
        F.lit(ADJUSTED).alias("age_band"),
        "cell_a",
        "cell_b",
        "cell_c",
        "cell_d",
        F.round("__or", 3).alias("odds_ratio"),
        F.round("__lo", 3).alias("ci_lower"),
        F.round("__hi", 3).alias("ci_upper"),
        significance("__lo", "__hi").alias("significance"),
    )
    return with_odds_ratio(cells).select(*adjusted.columns).unionByName(adjusted)


def or_individual(filtered: DataFrame, max_k: int = 9) -> DataFrame:
    """Person-level study: groups and demographics, then pregnancy-order pairs."""
    counts = study_counts(person_table(filtered), max_k)
    ordinals = _ordinal_labels(max_k)
    cells = _cells_cast(
        counts.where(~F.col("label").isin(EVERYONE, *ordinals)).select(
            *_label_cells(), "total_cases", "total_controls"
        )
    )
    groups = with_odds_ratio(cells).select(
        F.lit("preg_group").alias("analysis_type"),
        "label",
        effect_rank().cast("int").alias("rank"),
        "odds_ratio",
        "ci_lower",
        "ci_upper",
        "significance",
        pct("cell_a", "total_cases", empty=0.0).alias("prevalence_abortus_pct"),
        pct("cell_c", "total_controls", empty=0.0).alias("prevalence_non_abortus_pct"),
        "cell_a",
        "cell_b",
        "cell_c",
        "cell_d",
        F.lit(None).cast("int").alias("ref_n_preg"),
        F.lit(None).cast("int").alias("cmp_n_preg"),
    )
    pairs = _cells_cast(
        counts.where(F.col("label").isin(ordinals[1:]) & F.col("cases_1").isNotNull()).select(
            F.concat(F.lit("n_preg_1_vs_"), "label").alias("label"),
            F.col("cases_1").alias("cell_a"),
            F.col("controls_1").alias("cell_b"),
            F.col("cases").alias("cell_c"),
            F.col("controls").alias("cell_d"),
            F.lit(1).alias("ref_n_preg"),
            F.col("label").cast("int").alias("cmp_n_preg"),
        )
    )
    return groups.unionByName(_pairs_output(pairs))
