"""Odds ratios over many pairs at once, and with hospitals as clusters."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gravida.functions import codes as C
from gravida.functions.expressions import all_of, dbl, odds_ratio_columns
from gravida.operators.odds import CELLS, exposures_present, grouped_cells
from gravida.sources.claims import require_columns

#: A pregnancy belongs to the hospital that saw the mother within so many days from its end.
HOSPITAL_WITHIN_DAYS = 30


def _two_sided(score: pd.Series) -> pd.Series:
    """Probability of a normal value at least as far from 0."""
    return score.map(lambda s: math.erfc(abs(s) / math.sqrt(2)))


def or_outcome_scan(clean: DataFrame, z: float = 1.96) -> DataFrame:
    """Odds ratios of every earlier chronic or infectious condition with every pregnancy outcome.

    One scan: each pregnancy gives its pairs of conditions and outcomes, and
    each condition and outcome by itself under an empty name, and a grouped
    count follows.  All else runs on at most 74 × 39 rows.  q-values are
    Benjamini and Hochberg's.
    """
    before = [f"b_{c}" for family in (C.CHRONIC, C.INFECTIOUS, C.REGEX) for c in family]
    during = [f"c_{c}" for c in C.PREGNANCY]
    require_columns(clean, before + during, "pregnancy level")

    def present(names: list[str]) -> F.Column:
        return F.array_compact(F.array(F.lit(""), *[F.when(F.col(c) == 1, c) for c in names]))

    pairs = clean.select(present(during).alias("outcomes"), F.explode(present(before)).alias("exposure"))
    counts = pairs.select("exposure", F.explode("outcomes").alias("outcome")).groupBy("exposure", "outcome").agg(F.count(F.lit(1)).alias("n"))

    grid = clean.sparkSession.createDataFrame([(e, o) for e in ["", *before] for o in ["", *during]], "exposure string, outcome string")
    table = grid.join(counts, ["exposure", "outcome"], "left").fillna(0, ["n"])
    both = F.col("n")
    exposed = F.max(F.when(F.col("outcome") == "", both)).over(Window.partitionBy("exposure"))
    ill = F.max(F.when(F.col("exposure") == "", both)).over(Window.partitionBy("outcome"))
    everyone = F.max("n").over(Window.partitionBy())
    cells = table.select("exposure", "outcome", "n", exposed.alias("x"), ill.alias("y"), everyone.alias("all"))
    cells = cells.where("exposure <> '' AND outcome <> '' AND x > 0 AND y > 0").selectExpr(
        "exposure", "outcome", "n AS cell_a", "y - n AS cell_b", "x - n AS cell_c", "all - x - y + n AS cell_d"
    )
    ratios = cells.withColumns(odds_ratio_columns(z=z))
    error = (F.ln("ci_upper") - F.ln("odds_ratio")) / z
    scored = ratios.withColumn("p", F.pandas_udf(_two_sided, "double")(F.ln("odds_ratio") / error))

    at_most = F.count(F.lit(1)).over(Window.orderBy("p"))
    scored = scored.withColumn("__q", F.count(F.lit(1)).over(Window.partitionBy()) * F.col("p") / at_most)
    q = F.least(F.min("__q").over(Window.orderBy(F.desc("p"))), F.lit(1.0))
    return scored.select(
        "exposure", "outcome", *CELLS, "odds_ratio", "ci_lower", "ci_upper", F.round("p", 6).alias("p_value"), F.round(q, 6).alias("q_value")
    )


def pregnancy_hospitals(refs: DataFrame, hospital_claims: DataFrame, hospital_sites: DataFrame) -> DataFrame:
    """(member_id, n_preg, facility_id): the first hospital that saw the mother from the pregnancy's end on.

    Pregnancies without one are left out.  Claims are first reduced to one
    hospital per patient and day.
    """
    sites = hospital_sites.where(F.col("facility_id").isNotNull()).groupBy("claim_id").agg(F.min("facility_id").alias("facility_id"))
    seen = hospital_claims.select("claim_id", "member_id", "admit_date").join(sites, "claim_id")
    days = seen.groupBy("member_id", "admit_date").agg(F.min("facility_id").alias("facility_id"))
    near = F.col("admit_date").between(F.col("ref"), F.date_add("ref", HOSPITAL_WITHIN_DAYS))
    first = F.min(F.struct("admit_date", "facility_id"))["facility_id"].alias("facility_id")
    return refs.join(days, "member_id").where(near).groupBy("member_id", "n_preg").agg(first)


def or_pregnancy_clustered(clean: DataFrame, hospitals: DataFrame, outcome: str = "c_abortive", z: float = 1.96) -> DataFrame:
    """Odds ratios of the outcome with intervals for pregnancies that are alike within hospitals.

    The variance of ln(ad/bc) adds up, over clusters, the square of
    a'/a - b'/b - c'/c + d'/d, with the cluster's own cells marked by '.  A
    pregnancy without a hospital is a cluster of its own: it lies in one
    cell, so these clusters need only be counted by cell.  Two levels of
    sums, by hospital and exposure, then by exposure.
    """
    names = exposures_present(clean)
    rows = clean.join(hospitals, ["member_id", "n_preg"], "left")
    cells = grouped_cells(rows, names, outcome, {"facility_id": F.col("facility_id")})
    whole = Window.partitionBy("exposure")
    cells = cells.withColumns({f"all_{c}": F.sum(c).over(whole) for c in CELLS})
    own = {c: dbl(c) / F.nullif(dbl(f"all_{c}"), F.lit(0.0)) for c in CELLS}
    a, b, c, d = own.values()
    alone = sum(share / dbl(f"all_{c}") for c, share in own.items())
    square = F.when(F.col("facility_id").isNull(), alone).otherwise(F.pow(a - b - c + d, F.lit(2)))
    held = sum(F.col(c) for c in CELLS)
    clusters = F.when(F.col("facility_id").isNull(), held).otherwise((held > 0).cast("long"))
    sums = cells.groupBy("exposure").agg(*[F.sum(c).alias(c) for c in CELLS], F.sum(square).alias("v"), F.sum(clusters).alias("clusters"))

    every = clean.sparkSession.createDataFrame([(n,) for n in names], "exposure string").join(sums, "exposure", "left")
    a, b, c, d = map(dbl, CELLS)
    ratio = F.when(all_of(F.col(x) > 0 for x in CELLS), a * d / (b * c))
    width = z * F.sqrt("v")
    return every.select(
        "exposure", *CELLS, F.coalesce("clusters", F.lit(0)).alias("clusters"), ratio.alias("odds_ratio"),
        F.exp(F.ln(ratio) - width).alias("ci_lower"), F.exp(F.ln(ratio) + width).alias("ci_upper"),
    )
