"""Odds ratios adjusted for each other: a logistic model with a ridge penalty, fitted on Spark.

The exposures are 0 or 1 and mostly 0, so a pregnancy is a short list of
exposure numbers, and pregnancies with the same list and outcome are counted
together once.  Each Newton step is one grouped sum over pairs of exposures,
which gives the value, the slope and the curvature of the penalised
likelihood; only these sums, one row per pair, reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravida.functions import codes as C
from gravida.functions.expressions import any_of
from gravida.sources.claims import require_columns

DEMOGRAPHICS = ("age_risk", "dom", "subsid")
LATER = "later_pregnancy"
RESULT = (
    "exposure string, odds_ratio double, std_error double, ci_lower double, ci_upper double, exposed bigint, exposed_cases bigint"
)
#: The fit ends once no coefficient would move by more than this.
TOLERANCE = 1e-9
MOST_STEPS = 100


def exposures() -> list[str]:
    """Demographics, pregnancy order and every condition before the pregnancy."""
    return [*DEMOGRAPHICS, LATER, *[f for f in C.flag_columns() if f.startswith("b_")]]


def exposure_patterns(clean: DataFrame, outcome: str = "c_abortive") -> DataFrame:
    """(x, y, n): the numbers of a pregnancy's exposures, from 1, led by 0; its outcome; how many are alike.

    Pregnancies with an unknown outcome or demographic value are left out.
    """
    require_columns(clean, [outcome, "n_preg", *DEMOGRAPHICS], "pregnancy level")
    unknown = any_of(F.col(c).isNull() for c in (outcome, *DEMOGRAPHICS))
    present = [F.when((F.col("n_preg") > 1) if name == LATER else (F.col(name) == 1), i) for i, name in enumerate(exposures(), 1)]
    x = F.array_compact(F.array(F.lit(0), *present))
    return clean.where(~unknown).groupBy(x.alias("x"), F.col(outcome).cast("int").alias("y")).agg(F.count(F.lit(1)).alias("n"))


class _Sums:
    """Value, slope and negated curvature of the penalised likelihood at ``beta``."""

    def __init__(self, patterns: DataFrame, beta: np.ndarray):
        weights = F.lit(beta.tolist())
        score = F.aggregate("x", F.lit(0.0), lambda total, i: total + weights[i])
        rows = patterns.select("x", "y", "n", score.alias("score"))
        p = 1 / (1 + F.exp(-F.col("score")))
        log_likelihood = F.col("y") * F.col("score") - F.greatest("score", F.lit(0.0)) - F.log1p(F.exp(-F.abs("score")))
        pairs = rows.select(
            "x", "n", (F.col("n") * F.col("y")).alias("cases"), (F.col("n") * log_likelihood).alias("value"),
            (F.col("n") * (F.col("y") - p)).alias("slope"), (F.col("n") * p * (1 - p)).alias("curve"), F.explode("x").alias("i"),
        ).withColumn("j", F.explode("x")).where("i <= j")
        sums = ("n", "cases", "value", "slope", "curve")
        found = pairs.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in sums]).toPandas()

        size = len(beta)
        penalty = np.r_[0.0, np.ones(size - 1)]
        single = found[found.i == found.j].set_index("i").reindex(range(size), fill_value=0)
        self.exposed, self.cases = single["n"].astype(int).tolist(), single["cases"].astype(int).tolist()
        self.value = single["value"][0] - 0.5 * (penalty * beta**2).sum()
        self.slope = single["slope"].to_numpy(float) - penalty * beta
        self.curve = np.diag(penalty)
        upper = np.zeros((size, size))
        upper[found.i, found.j] = found.curve
        self.curve += upper + np.triu(upper, 1).T


def fit(patterns: DataFrame, size: int) -> tuple[np.ndarray, _Sums] | None:
    """Coefficients (the constant first) that maximise the penalised likelihood, and the sums there.

    Newton's method; a step that would lower the value is halved.  None if all
    outcomes are equal, as there is no finite constant then.
    """
    beta = np.zeros(size)
    now = _Sums(patterns, beta)
    if now.cases[0] in (0, now.exposed[0]):
        return None
    for _ in range(MOST_STEPS):
        step = np.linalg.solve(now.curve, now.slope)
        if np.abs(step).max() < TOLERANCE:
            return beta, now
        while (then := _Sums(patterns, beta + step)).value < now.value - 1e-9 * abs(now.value):
            step /= 2
        beta, now = beta + step, then
    raise RuntimeError(f"no convergence after {MOST_STEPS} steps")


def adjusted_odds_ratios(patterns: DataFrame, z: float = 1.96) -> DataFrame:
    """One row per exposure from the stored :func:`exposure_patterns`, which every step reads again."""
    spark, names = patterns.sparkSession, exposures()
    fitted = fit(patterns, len(names) + 1)
    if fitted is None:
        return spark.createDataFrame([], RESULT)
    beta, at_end = fitted
    # The inverse's diagonal, one column at a time: BLAS may wait forever for threads of its own beside a JVM.
    inverse = [np.linalg.solve(at_end.curve, unit)[i] for i, unit in enumerate(np.eye(len(beta)))]
    error = np.sqrt(inverse)
    rows = [
        (name, *map(float, (np.exp(b), e, np.exp(b - z * e), np.exp(b + z * e))), exposed, cases)
        for name, b, e, exposed, cases in zip(names, beta[1:], error[1:], at_end.exposed[1:], at_end.cases[1:])
    ]
    return spark.createDataFrame(rows, RESULT)
