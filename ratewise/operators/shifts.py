"""Lasting shifts in a city's review sentiment: the best cut of each monthly series into runs of one level.

A series has one row per month at most, so it is cut in one task whatever the number of reviews; cities are spread over all.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import year_month

CITY = ["city", "state"]
# Totals closer than this share of the whole series' total count as equal.
TIE = 1e-9


def best_cuts(y: np.ndarray, w: np.ndarray, shortest: int = 6, price: float = 3.0) -> list[int]:
    """Positions at which new runs start when ``y`` (weights ``w``) is cut so that distances and cuts together cost least.

    Distances are w * (y - run mean)^2, with run means weighted by w. A cut costs ``price`` * v * ln(months), where v is how much
    successive months differ beyond their weights. Of equally good ways, the one with fewest cuts wins, then the earliest.
    """
    m = len(y)
    if m < 2 * shortest:
        return []
    cut = price * math.log(m) * np.mean(np.diff(y) ** 2 / (1 / w[1:] + 1 / w[:-1]))
    centred = y - np.average(y, weights=w)
    sums = [np.r_[0.0, np.cumsum(x)] for x in (w, w * centred, w * centred**2)]

    def distance(a: int, b: np.ndarray) -> np.ndarray:
        n, s, ss = (x[b] - x[a] for x in sums)
        return np.maximum(ss - s * s / n, 0.0)

    tie = TIE * float(distance(0, np.array([m]))[0])
    # From the end on: the least cost of the months from a on, its number of cuts and the start of the next run.
    cost, cuts, following = np.full(m + 1, np.inf), np.zeros(m + 1, int), np.full(m + 1, m)
    for a in range(m - shortest, -1, -1):
        cost[a] = distance(a, np.array([m]))[0]
        ends = np.arange(a + shortest, m - shortest + 1)
        if not len(ends):
            continue
        totals = distance(a, ends) + cut + cost[ends]
        least = min(totals.min(), cost[a])
        if cost[a] <= least + tie:
            continue
        near = ends[totals <= least + tie]
        b = near[cuts[near].argmin()]
        cost[a], cuts[a], following[a] = totals[b - ends[0]], cuts[b] + 1, b
    found, a = [], following[0]
    while a < m:
        found.append(int(a))
        a = following[a]
    return found


def _shifts_of_city(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("year_month")
    y, w = rows["mean_sentiment"].to_numpy(), rows["review_count"].to_numpy().astype(float)
    starts = [0, *best_cuts(y, w), len(y)]
    means = [float(np.average(y[a:b], weights=w[a:b])) for a, b in zip(starts, starts[1:])]
    at = pa.array(starts[1:-1], pa.int64())
    return pa.table({"city": rows["city"].take(at), "state": rows["state"].take(at), "change_month": rows["year_month"].take(at),
                     "mean_before": pa.array(means[:-1], pa.float64()), "mean_after": pa.array(means[1:], pa.float64())})


def sentiment_shifts(monthly: DataFrame) -> DataFrame:
    """One row per lasting shift: the first month of the new level and the mean sentiment of the runs before and after it."""
    series = monthly.select(*CITY, "year_month", "mean_sentiment", "review_count")
    return series.groupBy(*CITY).applyInArrow(_shifts_of_city, "city string, state string, change_month string, mean_before double, mean_after double")


def with_lifecycle(shifts: DataFrame, lifecycle: DataFrame, months: int = 6) -> DataFrame:
    """Shifts with the openings and closures of the same city in the ``months`` calendar months up to the change.

    Openings and closures are counted per month first; the months of each shift are then looked up.
    """
    opened = lifecycle.select(*CITY, year_month("opening_proxy_date").alias("month"), F.lit(1).alias("_o"), F.lit(0).alias("_c"))
    closed = lifecycle.where("closure_candidate").select(*CITY, year_month("last_review_date").alias("month"), F.lit(0).alias("_o"), F.lit(1).alias("_c"))
    events = opened.unionByName(closed).groupBy(*CITY, "month").agg(F.sum("_o").alias("_o"), F.sum("_c").alias("_c"))
    back = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: year_month(F.add_months(F.to_date("change_month", "yyyy-MM"), -k))))
    wanted = shifts.select("*", back.alias("month"))
    same = [wanted[c].eqNullSafe(events[c]) for c in [*CITY, "month"]]
    keys = [wanted[c] for c in shifts.columns]
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return wanted.join(events, same, "left").groupBy(*keys).agg(total("_o").alias("opening_count"), total("_c").alias("closure_count"))
