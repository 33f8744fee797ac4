"""Matched controls: comparable pregnancies without the outcome, drawn at random for those with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gravida.sources.claims import require_columns

STRATUM = ("maternal_age", "n_preg", "ref_year", "dom", "subsid")
#: Parts into which a stratum's pregnancies are dealt to be put in random order.
PARTS = 1024


def in_random_order(rows: DataFrame, group: str, keys: tuple[str, ...], seed: int) -> DataFrame:
    """``rows`` with ``place``, a random order from 0 within ``group``, and ``of``, the group's size.

    The order is that of a seeded hash of ``keys``, which must tell the rows of
    a group apart, so it does not depend on how the rows are stored.  Each
    group is cut into ``PARTS`` ranges of the hash, which are numbered apart
    and moved by the number of rows before them: no task sorts a whole group.
    """
    hashed = rows.withColumn("__hash", F.xxhash64(F.lit(seed), *keys)).withColumn("__part", F.col("__hash").bitwiseAND(PARTS - 1))
    whole = Window.partitionBy(group)
    before = F.sum("__n").over(whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    counts = hashed.groupBy(group, "__part").agg(F.count(F.lit(1)).alias("__n"))
    counts = counts.select(group, "__part", F.coalesce(before, F.lit(0)).alias("__before"), F.sum("__n").over(whole).alias("of"))
    number = F.row_number().over(Window.partitionBy(group, "__part").orderBy("__hash", *keys))
    placed = hashed.withColumn("__number", number).join(counts, [group, "__part"])
    return placed.select(*rows.columns, (F.col("__number") - 1 + F.col("__before")).alias("place"), "of")


def matched_controls(clean: DataFrame, enrollees: DataFrame, per_case: int = 4, seed: int = 42) -> DataFrame:
    """Up to ``per_case`` non-abortive pregnancies for each abortive one, none used twice.

    Cases and controls agree in the mother's age in the year the pregnancy
    ended, its ordinal and year, domicile and subsidy; unknown equals unknown.
    Both are put in random order, and the first controls, as many as there is
    use for, are dealt out in turn, so cases of one kind differ by one
    control at most.  A case without any control has one row with a null.
    """
    require_columns(clean, ["c_abortive", "n_preg", "ref_year", "dom", "subsid"], "pregnancy level")
    births = enrollees.groupBy("member_id").agg(F.year(F.min("birth_date")).alias("born"))
    rows = clean.where(F.col("c_abortive").isin(0, 1)).join(births, "member_id", "left")
    rows = rows.withColumn("maternal_age", (F.col("ref_year") - F.col("born")).cast("int"))
    is_case = F.col("c_abortive") == 1
    # Structs are equal if their fields are, nulls too.
    stratum = F.struct(*STRATUM)
    rows = rows.select("member_id", "n_preg", stratum.alias("stratum"), F.struct(stratum, is_case).alias("group"))
    placed = in_random_order(rows, "group", ("member_id", "n_preg"), seed)

    cases = placed.where(F.col("group.col2")).select("member_id", "n_preg", "stratum", "place", "of")
    sizes = cases.where("place = 0").select("stratum", F.col("of").alias("cases"))
    controls = placed.where(~F.col("group.col2")).join(sizes, "stratum").where(F.col("place") < per_case * F.col("cases"))
    dealt = controls.select("stratum", (F.col("place") % F.col("cases")).alias("place"), F.col("member_id").alias("control_member_id"))
    return cases.join(dealt, ["stratum", "place"], "left").select(
        "member_id", "n_preg", "control_member_id", *[F.col(f"stratum.{c}").alias(c) for c in STRATUM if c != "n_preg"]
    )
