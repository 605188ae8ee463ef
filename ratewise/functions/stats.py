"""Statistical tails that Spark SQL lacks, as vectorised pandas UDFs over small aggregated tables.

The statistics themselves (slopes, correlations, KS gaps) are Spark aggregates; only the final
probability of each already-aggregated row is computed here, one Arrow batch at a time.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

# Ship this module's functions to Python workers by value, so the UDFs run even where the package is
# installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def corr_p_value(r: float, n: float) -> float:
    """Two-sided p-value of a Pearson correlation (or of an OLS slope) with n - 2 degrees of freedom."""
    if r is None or n is None or np.isnan(r) or n < 3:
        return float("nan")
    df = n - 2.0
    r2 = min(max(r * r, 0.0), 1.0)
    return betainc(df / 2.0, 0.5, 1.0 - r2)


@pandas_udf(T.DoubleType())
def _corr_p_udf(r: pd.Series, n: pd.Series) -> pd.Series:
    out = [corr_p_value(float(a), float(b)) if pd.notna(a) and pd.notna(b) else float("nan") for a, b in zip(r, n)]
    return pd.Series(out, dtype="float64")


def corr_p(r: Column, n: Column) -> Column:
    """Column of two-sided p-values for correlation ``r`` over ``n`` pairs; NULL when undefined."""
    p = _corr_p_udf(r.cast("double"), n.cast("double"))
    return F.when(r.isNotNull() & (n >= 3), F.nanvl(p, F.lit(None).cast("double")))


def ks_exact_p(m: int, n: int, d: float) -> float:
    """Exact two-sided p-value P(D >= d) of the two-sample KS statistic for sizes m and n.

    Counts monotone lattice paths from (0, 0) to (m, n) that stay strictly inside |i/m - j/n| < d, walking
    anti-diagonals s = i + j. On each diagonal the inside cells form one contiguous band of i, so each step
    is a few slice operations over that band. Path counts are kept divided by the binomial coefficient of
    their cell, which keeps every value in [0, 1].
    """
    g = math.gcd(m, n)
    lcm = (m // g) * n
    h = int(round(d * lcm))
    if h == 0:
        return 1.0
    bound, mn = h * g, m + n
    prev_lo, prev = 0, np.array([1.0])
    for s in range(1, mn + 1):
        lo = max(0, s - n, (s * m - bound) // mn + 1)
        hi = min(m, s, -((-(s * m + bound)) // mn) - 1)
        if hi < lo:
            return 1.0
        cur = np.zeros(hi - lo + 1)
        prev_hi = prev_lo + len(prev) - 1
        a, b = max(lo, prev_lo + 1), min(hi, prev_hi + 1)
        if a <= b:
            cur[a - lo:b - lo + 1] += prev[a - 1 - prev_lo:b - prev_lo] * np.arange(a, b + 1) / s
        a, b = max(lo, prev_lo), min(hi, prev_hi, s - 1)
        if a <= b:
            cur[a - lo:b - lo + 1] += prev[a - prev_lo:b - prev_lo + 1] * (s - np.arange(a, b + 1)) / s
        prev_lo, prev = lo, cur
    inside = prev[m - prev_lo] if prev_lo <= m < prev_lo + len(prev) else 0.0
    return float(min(max(1.0 - inside, 0.0), 1.0))


def kolmogorov_sf(x: float) -> float:
    """Survival function of the Kolmogorov distribution."""
    if x <= 0:
        return 1.0
    if x < 1.0:
        # Small-x form converges faster.
        s = sum(math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8 * x * x)) for k in range(1, 50))
        return float(min(max(1.0 - math.sqrt(2 * math.pi) / x * s, 0.0), 1.0))
    s = sum((-1) ** (k - 1) * math.exp(-2 * k * k * x * x) for k in range(1, 100))
    return float(min(max(2.0 * s, 0.0), 1.0))


# Sample sizes above which the asymptotic KS tail replaces exact path counting.
KS_EXACT_MAX_N = 10000


def ks_p_value(m: int, n: int, d: float) -> float:
    """Two-sided two-sample KS p-value: exact up to KS_EXACT_MAX_N, else Stephens' corrected asymptotic tail."""
    if m <= 0 or n <= 0 or d is None or np.isnan(d):
        return float("nan")
    en = math.sqrt(m * n / (m + n))
    asymptotic = kolmogorov_sf((en + 0.12 + 0.11 / en) * d)
    # Far in the tail both forms are zero at any useful precision; skip the path count there.
    if max(m, n) > KS_EXACT_MAX_N or (min(m, n) >= 50 and asymptotic < 1e-9):
        return asymptotic
    return ks_exact_p(int(m), int(n), float(d))


@pandas_udf(T.DoubleType())
def _ks_p_udf(m: pd.Series, n: pd.Series, d: pd.Series) -> pd.Series:
    out = [ks_p_value(int(a), int(b), float(c)) if pd.notna(a) and pd.notna(b) and pd.notna(c) else float("nan")
           for a, b, c in zip(m, n, d)]
    return pd.Series(out, dtype="float64")


def ks_p(m: Column, n: Column, d: Column) -> Column:
    """Column of two-sided KS p-values from the two sample sizes and the statistic."""
    return F.nanvl(_ks_p_udf(m.cast("long"), n.cast("long"), d.cast("double")), F.lit(None).cast("double"))
