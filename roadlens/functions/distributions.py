"""Tail probabilities of the t, F and normal distributions as column expressions.

Spark ships Apache Commons Math, so the regularised incomplete beta function and
the complementary error function are called on the JVM inside the plan
(``try_reflect``), with no Python in the row path.  A NULL input or an
undefined statistic gives a NULL probability.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _call(cls: str, method: str, *args: Column) -> Column:
    """Call a static Commons Math method that returns a double."""
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return _call("org.apache.commons.math3.special.Beta", "regularizedBeta", x, a, b)


def erfc(x: Column) -> Column:
    return _call("org.apache.commons.math3.special.Erf", "erfc", x)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    t = t.cast("double")
    df = df.cast("double")
    x = df / (df + t * t)
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0),
                  regularized_beta(x, df / 2.0, F.lit(0.5)))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    f = f.cast("double")
    d1 = d1.cast("double")
    d2 = d2.cast("double")
    x = d2 / (d2 + d1 * f)
    return F.when(f.isNotNull() & (d1 > 0) & (d2 > 0), regularized_beta(x, d2 / 2.0, d1 / 2.0))


def normal_two_sided_p(z: Column) -> Column:
    """2 (1 - Phi(|z|)) for a standard normal statistic."""
    z = z.cast("double")
    return F.when(z.isNotNull(), erfc(F.abs(z) / F.lit(2.0 ** 0.5)))


def reject(p_value: Column, alpha: float = 0.05) -> Column:
    """Reject the null hypothesis when p < alpha; an undefined p never rejects."""
    return F.coalesce(p_value < F.lit(alpha), F.lit(False))
