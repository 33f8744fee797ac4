"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Null rules are explicit: a predicate over a missing value is false, never
null, so negations and filters behave like the masks of the study protocol.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gravida.functions import codes as C


def is_true(cond: Column) -> Column:
    """``cond`` with null read as false."""
    return F.coalesce(cond, F.lit(False))


def any_of(conds) -> Column:
    conds = list(conds)
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def all_of(conds) -> Column:
    conds = list(conds)
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def any_code_in(columns, codes, normalize: bool = False) -> Column:
    """True if any of ``columns`` equals one of ``codes``; never null.

    The raw text must match exactly unless ``normalize``, which compares the
    normalised code (see :func:`normalized_code`) instead.
    """
    values = [normalized_code(c) if normalize else F.col(c) for c in columns]
    return is_true(any_of(v.isin(*codes) for v in values))


def normalized_code(col) -> Column:
    """First three characters of the upper-cased text, spaces trimmed.

    Only the space character is trimmed; tabs and other white space stay,
    so tab-padded codes do not normalise to a valid code.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.left(F.upper(F.trim(c)), F.lit(3))


def is_valid_code(code: Column) -> Column:
    """True if a normalised code is one ASCII letter and two ASCII digits."""
    return is_true(code.rlike(C.VALID_CODE_PATTERN))


def is_abortion_outcome(code: Column) -> Column:
    """True if a normalised code is O00..O08."""
    return is_true(code.rlike(C.ABORTION_OUTCOME_PATTERN))


def dbl(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def odds_ratio_columns(a="cell_a", b="cell_b", c="cell_c", d="cell_d", z: float = 1.96) -> dict[str, Column]:
    """Odds ratio of a 2×2 table with Woolf's interval.

    OR = ad/bc when all four cells are positive; otherwise Haldane's +0.5 on
    every cell.  The interval is exp(ln OR ± z·√Σ1/cell) on the same cells.
    Returns unrounded ``odds_ratio``, ``ci_lower``, ``ci_upper`` (doubles,
    null when any cell is null).  Cells are cast to double first, so large
    products never overflow and no decimal arithmetic creeps in.
    """
    ca, cb, cc, cd = (dbl(x) for x in (a, b, c, d))
    positive = (ca > 0) & (cb > 0) & (cc > 0) & (cd > 0)
    half = F.lit(0.5)
    aa = F.when(positive, ca).otherwise(ca + half)
    bb = F.when(positive, cb).otherwise(cb + half)
    cc2 = F.when(positive, cc).otherwise(cc + half)
    dd = F.when(positive, cd).otherwise(cd + half)
    odds = (aa * dd) / (bb * cc2)
    se = F.sqrt(F.lit(1.0) / aa + F.lit(1.0) / bb + F.lit(1.0) / cc2 + F.lit(1.0) / dd)
    log_or = F.ln(odds)
    return {
        "odds_ratio": odds,
        "ci_lower": F.exp(log_or - F.lit(z) * se),
        "ci_upper": F.exp(log_or + F.lit(z) * se),
    }


def significance(ci_lower="ci_lower", ci_upper="ci_upper") -> Column:
    lo, hi = F.col(ci_lower), F.col(ci_upper)
    return F.when(
        lo.isNotNull() & hi.isNotNull() & ((lo > 1) | (hi < 1)), F.lit("Significant")
    ).otherwise(F.lit("Not Significant"))


def pct(num, den, digits: int = 1, empty=None) -> Column:
    """round(100·num/den, digits); ``empty`` when den is 0 or null."""
    n, d = dbl(num), dbl(den)
    value = F.round(F.lit(100.0) * n / d, digits)
    return F.when(d > 0, value).otherwise(F.lit(empty).cast("double"))
