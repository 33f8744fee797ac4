"""Condition flags of each pregnancy and the pregnancy-level table.

A visit of a member matches a condition when one of its four raw codes
equals one of the condition's codes (exact, case-sensitive, untrimmed) or,
for the regex family, contains the condition's pattern.  The visit's
combined date is then labelled before (b), during (c) or after (a) each of
the member's pregnancies under the family's period regime, giving flags such
as ``b_dm`` or ``c_preterm``.

The pregnancy level keeps conditions as bits of a few long integers.  Codes
meet the fixed code dictionary through a broadcast hash join (its size is a
constant of the dictionary, ~400 rows), and a member's day takes the union
of its codes' bits before anything is shuffled — a partial aggregation that
bounds every member by days.  Only then are the member's pregnancies joined
and the bits gathered per pregnancy and period.  The final projection widens
them to 283 columns, so no wide projection ever runs over visit rows and no
condition names are shuffled.  :func:`condition_long` lists the same flags
by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.functions import codes as C
from gravida.functions.expressions import any_of, normalized_code
from gravida.operators.visits import DX_COLUMNS

PREGNANCY_POST_DAYS = 30
WASHOUT_YEAR = 2015
ATTRIBUTE_COLUMNS = ("subsid", "age", "dom", "age_risk")
PREGNANCY_LEVEL_KEYS = ("member_id", "subsid", "age", "dom", "age_risk", "n_preg", "ref_year")


def code_dimension(spark: SparkSession) -> DataFrame:
    """(family, condition, code) for every exact-match code of the dictionary."""
    return spark.createDataFrame(C.exact_code_rows(), "family string, condition string, code string")


def period_label(family: str, d: Column, ref: Column, ref_start: Column, post_days: int = PREGNANCY_POST_DAYS) -> Column:
    """'b', 'c', 'a' or null for date ``d`` under ``family``'s regime."""
    if family in ("chronic", "regex"):
        return F.when(d <= ref, "b").when(d > ref, "a")
    if family == "infectious":
        return F.when(d < ref_start, "b").when(d <= ref, "c").when(d > ref, "a")
    if family == "pregnancy":
        end = F.date_add(ref, post_days)
        return F.when(d < ref_start, "b").when(d <= end, "c").when(d > end, "a")
    raise ValueError(f"unknown family {family!r}")


def family_period(family: Column, d: Column, ref: Column, ref_start: Column, post_days: int = PREGNANCY_POST_DAYS) -> Column:
    """Period label with the family given as a column."""
    return (
        F.when(family.isin("chronic", "regex"), period_label("chronic", d, ref, ref_start, post_days))
        .when(family == "infectious", period_label("infectious", d, ref, ref_start, post_days))
        .when(family == "pregnancy", period_label("pregnancy", d, ref, ref_start, post_days))
    )


def period_labels(visit_level: DataFrame, refs: DataFrame, post_days: int = PREGNANCY_POST_DAYS) -> DataFrame:
    """Every pregnancy of a member × every distinct visit date of that member."""
    dates = (
        visit_level.where(F.col("member_id").isNotNull() & F.col("combined_date").isNotNull())
        .select("member_id", "combined_date")
        .distinct()
    )
    d, ref, start = F.col("combined_date"), F.col("ref"), F.col("ref_start")
    return refs.join(dates, "member_id").select(
        "member_id",
        "n_preg",
        "combined_date",
        period_label("chronic", d, ref, start, post_days).alias("period_chronic"),
        period_label("infectious", d, ref, start, post_days).alias("period_infectious"),
        period_label("pregnancy", d, ref, start, post_days).alias("period_pregnancy"),
    )


def member_day_codes(visit_level: DataFrame, dx_columns=DX_COLUMNS, normalize: bool = False) -> DataFrame:
    """Distinct (member_id, combined_date, code) of codes on dated visits.

    Codes are the raw text, or the normalised three-character code when
    ``normalize``.
    """
    codes = [normalized_code(c) if normalize else F.col(c) for c in dx_columns]
    return (
        visit_level.where(F.col("member_id").isNotNull() & F.col("combined_date").isNotNull())
        .select("member_id", "combined_date", F.explode(F.array(*codes)).alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )


def matched_conditions(day_codes: DataFrame, spark: SparkSession) -> DataFrame:
    """(member_id, combined_date, family, condition) for matching codes."""
    exact = day_codes.join(F.broadcast(code_dimension(spark)), "code").select(
        "member_id", "combined_date", "family", "condition"
    )
    hits = F.array_compact(
        F.array(*[F.when(F.col("code").rlike(pattern), F.lit(cond)) for cond, pattern in C.REGEX.items()])
    )
    regex = day_codes.select("member_id", "combined_date", F.explode(hits).alias("condition")).select(
        "member_id", "combined_date", F.lit("regex").alias("family"), "condition"
    )
    return exact.unionByName(regex)


def condition_long(
    visit_level: DataFrame, refs: DataFrame, post_days: int = PREGNANCY_POST_DAYS, normalize: bool = False
) -> DataFrame:
    """Distinct (member_id, n_preg, flag) with flag = period_condition.

    Codes match as raw text unless ``normalize`` (see :func:`member_day_codes`).
    """
    spark = visit_level.sparkSession
    matched = matched_conditions(member_day_codes(visit_level, normalize=normalize), spark).distinct()
    d, ref, start = F.col("combined_date"), F.col("ref"), F.col("ref_start")
    period = family_period(F.col("family"), d, ref, start, post_days)
    return (
        matched.join(refs.select("member_id", "n_preg", "ref", "ref_start"), "member_id")
        .select("member_id", "n_preg", F.concat(period, F.lit("_"), F.col("condition")).alias("flag"))
        .where(F.col("flag").isNotNull())
        .distinct()
    )


def member_attributes(visit_level: DataFrame) -> DataFrame:
    """Per member over all visit rows: subsid max; age, dom, age_risk min."""
    return (
        visit_level.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.max("subsid").alias("subsid"),
            F.min("age").alias("age"),
            F.min("dom").alias("dom"),
            F.min("age_risk").alias("age_risk"),
        )
    )


def washout(refs: DataFrame, year: int = WASHOUT_YEAR, k: int = 1) -> DataFrame:
    """Drop pregnancy ``k`` when its reference year is the first data year."""
    dropped = (F.col("n_preg") == k) & F.col("ref_year").eqNullSafe(year)
    return refs.where(~dropped)


def washed_out(refs: DataFrame, year: int = WASHOUT_YEAR, k: int = 1) -> DataFrame:
    """The pregnancies :func:`washout` removes."""
    return refs.where((F.col("n_preg") == k) & F.col("ref_year").eqNullSafe(year))


def _condition_words() -> int:
    return -(-len(C.condition_bits()) // C.WORD_BITS)


def _words(bits: int) -> list[int]:
    """A set of condition bits, cut into the long integers that hold it."""
    return [bits >> (C.WORD_BITS * w) & ((1 << C.WORD_BITS) - 1) for w in range(_condition_words())]


def _bits_of_code(spark: SparkSession) -> DataFrame:
    """(code, w0, w1, ...): the conditions of every exact-match code."""
    of_code: dict[str, int] = {}
    for family, condition, code in C.exact_code_rows():
        of_code[code] = of_code.get(code, 0) | 1 << C.condition_bits()[family, condition]
    words = ", ".join(f"w{w} long" for w in range(_condition_words()))
    return spark.createDataFrame([(code, *_words(bits)) for code, bits in of_code.items()], f"code string, {words}")


def day_conditions(visit_level: DataFrame, normalize: bool = False) -> DataFrame:
    """(member_id, combined_date, w0, w1, ...): the conditions coded for a member on a day, as bits.

    Only codes with a letter of the search patterns are searched; one pattern
    made of all of them first sorts out the codes that none of them finds.
    """
    codes = [normalized_code(c) if normalize else F.col(c) for c in DX_COLUMNS]
    found = (
        visit_level.where(F.col("member_id").isNotNull() & F.col("combined_date").isNotNull())
        .select("member_id", "combined_date", F.explode(F.array(*codes)).alias("code"))
        .where(F.col("code").isNotNull())
        .join(F.broadcast(_bits_of_code(visit_level.sparkSession)), "code", "left")
    )
    possible = any_of(F.col("code").contains(letter) for letter in C.search_letters())
    found_any = possible & F.col("code").rlike("|".join(f"(?:{p})" for p in C.REGEX.values()))
    zero = F.lit(0).cast("long")
    searched = [zero] * _condition_words()
    for condition, pattern in C.REGEX.items():
        for w, mask in enumerate(_words(1 << C.condition_bits()["regex", condition])):
            if mask:
                searched[w] = searched[w].bitwiseOR(F.when(F.col("code").rlike(pattern), F.lit(mask).cast("long")).otherwise(zero))
    names = [f"w{w}" for w in range(_condition_words())]
    bits = [F.coalesce(n, zero).bitwiseOR(F.when(found_any, s).otherwise(zero)).alias(n) for n, s in zip(names, searched, strict=True)]
    return (
        found.select("member_id", "combined_date", *bits)
        .where(any_of(F.col(n) != 0 for n in names))
        .groupBy("member_id", "combined_date")
        .agg(*[F.bit_or(n).alias(n) for n in names])
    )


def flag_bits(visit_level: DataFrame, refs: DataFrame, post_days: int = PREGNANCY_POST_DAYS, normalize: bool = False) -> DataFrame:
    """(member_id, n_preg, b0, b1, ..., c0, ..., a0, ...): each pregnancy's conditions per period, as bits."""
    d, ref, start = F.col("combined_date"), F.col("ref"), F.col("ref_start")
    in_family = {
        family: _words(sum(1 << bit for (f, _), bit in C.condition_bits().items() if f == family)) for family in C.FAMILY_PERIODS
    }
    bits = {}
    for period in C.PERIODS:
        for w in range(_condition_words()):
            seen = F.lit(0).cast("long")
            for family, words in in_family.items():
                if words[w] and period in C.FAMILY_PERIODS[family]:
                    labelled = period_label(family, d, ref, start, post_days) == period
                    seen = seen.bitwiseOR(F.when(labelled, F.lit(words[w]).cast("long")).otherwise(F.lit(0).cast("long")))
            bits[f"{period}{w}"] = F.bit_or(F.col(f"w{w}").bitwiseAND(seen))
    return (
        day_conditions(visit_level, normalize)
        .join(refs.select("member_id", "n_preg", "ref", "ref_start"), "member_id")
        .groupBy("member_id", "n_preg")
        .agg(*[value.alias(name) for name, value in bits.items()])
    )


def flag_columns_expr() -> list[str]:
    """One int 0/1 column per flag: is the condition's bit set in the period?

    Given as SQL expression text so the 283 columns are resolved in one
    call instead of one round trip per column.
    """
    exprs = []
    for (family, condition), bit in C.condition_bits().items():
        word, place = divmod(bit, C.WORD_BITS)
        for period in C.FAMILY_PERIODS[family]:
            exprs.append(f"cast(coalesce(shiftright({period}{word}, {place}) & 1, 0) as int) AS {period}_{condition}")
    return exprs


def pregnancy_level(
    visit_level: DataFrame,
    max_k: int = 7,
    washout_year: int = WASHOUT_YEAR,
    post_days: int = PREGNANCY_POST_DAYS,
    normalize: bool = False,
) -> DataFrame:
    """One row per (member, pregnancy ordinal 1..max_k) with 283 flags.

    Attributes come from all the member's visit rows; ref_year is the year
    of the pregnancy's end; the first pregnancy is dropped when its
    reference year is ``washout_year``.  Flags are int 0/1, never null.
    Codes match as raw text unless ``normalize``.

    The flags are aggregated as bits, a few long integers per pregnancy, and
    only the final projection widens them to 283 columns, so no wide row is
    shuffled and no 283-way pivot is planned.
    """
    from gravida.operators.episodes import anchors_from_visit_level, pregnancy_refs

    refs = washout(pregnancy_refs(anchors_from_visit_level(visit_level), max_k), washout_year)
    return flagged_pregnancies(visit_level, refs, post_days, normalize)


def flagged_pregnancies(
    visit_level: DataFrame,
    refs: DataFrame,
    post_days: int = PREGNANCY_POST_DAYS,
    normalize: bool = False,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """The pregnancies of ``refs`` with the member's attributes and the 283 flags.

    ``attributes`` are those of :func:`member_attributes`, by default of the same visits.
    """
    flags = flag_bits(visit_level, refs, post_days, normalize)
    return (
        refs.select("member_id", "n_preg", "ref_year")
        .join(member_attributes(visit_level) if attributes is None else attributes, "member_id")
        .join(flags, ["member_id", "n_preg"], "left")
        .selectExpr(*PREGNANCY_LEVEL_KEYS, *flag_columns_expr())
    )


def check_pregnancy_level_columns(df: DataFrame) -> None:
    """Raise unless ``df`` has the 7 attribute and 283 flag columns."""
    expected = list(PREGNANCY_LEVEL_KEYS) + C.flag_columns()
    if df.columns != expected:
        missing = sorted(set(expected) - set(df.columns))
        extra = sorted(set(df.columns) - set(expected))
        raise ValueError(f"pregnancy level columns differ: missing {missing}, extra {extra}")


def flag_prevalence(preg_level: DataFrame, by: tuple[str, ...] = (), flags: list[str] | None = None) -> DataFrame:
    """Share of pregnancies carrying each of the 283 flags, or of ``flags``, per ``by`` group.

    One pass with one sum per flag and group, then a stack of the grouped result:
    the scan is read once, not once per flag.  The sums are partial on the
    map side, so only one row per group and task is shuffled, however the
    pregnancies spread over the groups.  Without ``by`` there is exactly
    one row per flag, also for an empty table; with ``by`` every group
    present gets all flags.
    """
    flag_cols = flags or C.flag_columns()
    sums = preg_level.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(F.when(F.col(f) == 1, 1).otherwise(0)).alias(f) for f in flag_cols],
    )
    stacked = sums.select(
        *by,
        "__n",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).cast("long").alias("with_flag")) for f in flag_cols])
        ).alias("s"),
    )
    return stacked.select(
        *by,
        F.col("s.flag").alias("flag"),
        F.col("__n").alias("pregnancies"),
        F.coalesce(F.col("s.with_flag"), F.lit(0)).alias("with_flag"),
        F.when(F.col("__n") > 0, F.round(F.lit(100.0) * F.col("s.with_flag") / F.col("__n"), 1)).alias("pct"),
    )
