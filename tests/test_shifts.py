"""Sentiment shifts against all possible cuts, and their openings and closures."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from ratewise.operators import shifts
from ratewise.plans import drift
from support import rows


def brute_force(y, w, shortest, price):
    """The best of all ways to cut, by total, then number of cuts, then position."""
    m = len(y)
    v = np.mean([(b - a) ** 2 / (1 / p + 1 / q) for a, b, p, q in zip(y, y[1:], w, w[1:])]) if m > 1 else 0
    options = []
    for n in range(m // shortest):
        for cuts in itertools.combinations(range(1, m), n):
            edges = [0, *cuts, m]
            if min(b - a for a, b in zip(edges, edges[1:])) >= shortest:
                total = sum(float(np.sum(w[a:b] * (y[a:b] - np.average(y[a:b], weights=w[a:b])) ** 2)) for a, b in zip(edges, edges[1:]))
                options.append((round(total + price * v * math.log(m) * n, 9), n, list(cuts)))
    return min(options)[2] if options else []


def test_cuts_equal_brute_force():
    rng, found = np.random.default_rng(3), 0
    for k in range(300):
        m, shortest = int(rng.integers(1, 16)), int(rng.integers(2, 5))
        level = np.repeat(rng.integers(0, 4, 5), 4)[:m]
        y, w = level + rng.normal(0, 0.2, m) * (k % 3 > 0), rng.integers(1, 9, m).astype(float)
        cuts = shifts.best_cuts(y, w, shortest, 1.0)
        assert cuts == brute_force(y, w, shortest, 1.0)
        found += len(cuts)
    assert found > 100


def test_constant_and_short_series_have_no_cut():
    assert shifts.best_cuts(np.full(40, 0.3), np.ones(40)) == [] and shifts.best_cuts(np.r_[np.zeros(5), np.ones(6)], np.ones(11)) == []


def test_shift_with_openings_and_closures(spark):
    months = [f"{2019 + k // 12}-{k % 12 + 1:02d}" for k in range(24)]
    series = [("A", "S", month, 0.1 + 0.5 * (k >= 12) + 0.01 * (k % 2), 10 + k % 3) for k, month in enumerate(months)]
    series += [("B", None, month, 0.1 * (k % 2), 5) for k, month in enumerate(months)]
    monthly = spark.createDataFrame(series, "city string, state string, year_month string, mean_sentiment double, review_count long")
    d = dt.date
    life = [("A", "S", d(2019, 8, 1), d(2020, 1, 31), True), ("A", "S", d(2019, 7, 31), d(2019, 12, 5), False), ("A", "S", d(2020, 1, 31), d(2020, 2, 1), True),
            ("a", "S", d(2019, 12, 1), d(2019, 12, 1), True)]
    lifecycle = spark.createDataFrame(life, "city string, state string, opening_proxy_date date, last_review_date date, closure_candidate boolean")
    found = rows(shifts.with_lifecycle(shifts.sentiment_shifts(monthly), lifecycle))
    assert [(r[0], r[2], r[5], r[6]) for r in found] == [("A", "2020-01", 2, 1)]
    assert found[0][3] == pytest.approx(0.105, abs=1e-3) and found[0][4] == pytest.approx(0.605, abs=1e-3)


def test_job(spark, small_dir):
    found = drift.sentiment_shift_job(spark, small_dir)
    assert found.columns == ["city", "state", "change_month", "mean_before", "mean_after", "opening_count", "closure_count"]
    assert found.count() == found.select("city", "state", "change_month").distinct().count()
