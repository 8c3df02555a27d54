"""Column expressions: safe ratios, report rounding, tail probabilities and labels.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation. Ratios use ``try_divide`` so a zero denominator yields NULL rather than an
error under ANSI mode.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(col(part).cast("double"), col(whole))


def round_half_away(x: ColumnOrName, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero.

    The shortest decimal that stands for the double is rounded, so 23 of 4000, exactly
    0.575%, becomes 0.58.
    """
    return F.round(col(x), digits)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole`` unrounded; NULL on a zero denominator."""
    return F.try_divide(F.lit(100.0) * col(part), col(whole))


def safe_percent(part: ColumnOrName, whole: ColumnOrName, digits: int = 2) -> Column:
    """A percentage rounded to ``digits`` (2 by default); NULL on a zero denominator."""
    return round_half_away(percent(part, whole), digits)


def erfc(x: ColumnOrName) -> Column:
    """Complementary error function, evaluated by the JVM's commons-math (shipped with Spark).

    NULL in gives NULL out.
    """
    return F.try_reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                         col(x).cast("double")).cast("double")


def normal_two_sided_p(z: ColumnOrName) -> Column:
    """Two-sided standard-normal tail probability ``P(|Z| >= |z|)``."""
    return erfc(F.abs(col(z)) / F.lit(math.sqrt(2.0)))


def chi2_upper_tail_df1(chi2: ColumnOrName) -> Column:
    """Upper-tail probability of a chi-square variable with one degree of freedom."""
    return erfc(F.sqrt(col(chi2) / F.lit(2.0)))


def chi2_upper_tail(chi2: ColumnOrName, df: ColumnOrName) -> Column:
    """Upper-tail chi-square probability for any degrees of freedom (regularized gamma Q)."""
    return F.try_reflect(F.lit("org.apache.commons.math3.special.Gamma"),
                         F.lit("regularizedGammaQ"),
                         (col(df).cast("double") / F.lit(2.0)),
                         (col(chi2).cast("double") / F.lit(2.0))).cast("double")


def signed(x: ColumnOrName, digits: int = 2, suffix: str = "") -> Column:
    """Display string with an explicit sign, e.g. ``+0.08 pp`` or ``-0.16 pp``."""
    v = col(x)
    body = F.format_string(f"%+.{digits}f", v)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(F.concat(body, F.lit(suffix)))


def percent_label(x: ColumnOrName, digits: int = 2) -> Column:
    """A fraction shown as a percentage string, e.g. 0.1188 -> ``11.88%``."""
    v = col(x)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.format_string(f"%.{digits}f", v * F.lit(100.0)), F.lit("%")))


def thousands(x: ColumnOrName, digits: int = 0) -> Column:
    """Thousands-separated number, e.g. 278000 -> ``278,000``."""
    return F.format_number(col(x).cast("double"), digits)


def yes_no(flag: ColumnOrName) -> Column:
    """``Yes`` when the flag is true, ``No`` when it is false or NULL."""
    return F.when(F.coalesce(col(flag), F.lit(False)), F.lit("Yes")).otherwise(F.lit("No"))


def label_or(x: ColumnOrName, label: str) -> Column:
    """Replace NULL with a fixed label."""
    return F.coalesce(col(x), F.lit(label))


def title_case(x: ColumnOrName) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the rest."""
    return F.initcap(col(x))
