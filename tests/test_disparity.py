"""Disparity audit: concentration, Simpson reversals, proxies and fairness metrics."""

from __future__ import annotations

import math

import numpy as np

from support import rows
from ratewise.operators import disparity as E


def test_gini_example(spark):
    cov = spark.createDataFrame([("d", f"g{i}", x, 1) for i, x in enumerate([0, 0, 0, 100])],
                                "subgroup_type string, subgroup_value string, review_count long, business_count long")
    r = {x["measure"]: x for x in E.imbalance(cov).collect()}["review_count"]
    assert math.isclose(r["gini_coefficient"], 0.75) and r["top_10_pct_share"] == 1.0 and r["bottom_10_pct_share"] == 0.0
    flat = {x["measure"]: x for x in E.imbalance(cov).collect()}["business_count"]
    assert flat["gini_coefficient"] == 0.0


def test_lorenz_curve_starts_at_origin(spark):
    cov = spark.createDataFrame([("d", "a", 1, 1), ("d", "b", 3, 1)],
                                "subgroup_type string, subgroup_value string, review_count long, business_count long")
    pts = rows(E.lorenz_curve(cov), "point", "subgroup_share", "cumulative_review_share")
    assert pts == [(0, 0.0, 0.0), (1, 0.5, 0.25), (2, 1.0, 1.0)]


def _fact_groups(spark):
    """Made-up reviews of four businesses in two cities."""
    # City A beats B overall, yet B beats A inside both shared categories.
    fact = [("a1", "A", 5.0)] * 8 + [("a2", "A", 2.0)] * 2 + [("b1", "B", 5.0)] * 1 + [("b2", "B", 3.0)] * 9
    fact = spark.createDataFrame([(f"r{i}", b, "u", s, 0) for i, (b, _, s) in enumerate(fact)],
                                 "review_id string, business_id string, user_id string, review_stars double, useful long")
    groups = spark.createDataFrame([("a1", "A", "S", "Food", "low", "<10"), ("a2", "A", "S", "Bars", "low", "<10"),
                                    ("b1", "B", "S", "Food", "low", "<10"), ("b2", "B", "S", "Bars", "low", "<10")],
                                   "business_id string, city string, state string, primary_category string, price_tier string, review_volume_tier string")
    return fact, groups


def test_simpson_flags_reversal(spark):
    fact, groups = _fact_groups(spark)
    ks = spark.createDataFrame([("city", "A", "B")], "subgroup_type string, group_a string, group_b string")
    r = E.simpson_flags(fact, groups, ks).first()
    assert r["shared_strata"] == 2 and r["overall_diff"] > 0
    # Food: 5 vs 5 (no difference); Bars: 2 vs 3 (reversed) -> flagged.
    assert r["simpson_flag"]


def test_star_disparity_and_suppression(spark):
    fact, groups = _fact_groups(spark)
    got = {(r["subgroup_type"], r["subgroup_value"]): r for r in E.star_disparity(fact, groups).collect()}
    a = got[("city", "A")]
    assert a["review_count"] == 10 and math.isclose(a["mean_stars"], 4.4) and a["median_stars"] == 5.0
    assert math.isclose(a["std_stars"], float(np.std([5.0] * 8 + [2.0] * 2, ddof=1)))
    assert math.isclose(a["pct_5star"], 0.8)
    assert E.subgroup_coverage(fact, groups).count() == 0   # two businesses per subgroup are suppressed


def test_proxy_correlation_matches_numpy(spark):
    rng = np.random.default_rng(1)
    n = 40
    ids = [f"b{i}" for i in range(n)]
    city = ["X" if i < 15 else "Y" for i in range(n)]
    feat = [float(rng.normal(3 if c == "X" else 1, 1)) for c in city]
    features = spark.createDataFrame([(i, f, f, f, f) for i, f in zip(ids, feat)],
                                     "business_id string, review_count_asof double, avg_stars_asof double, text_length_mean_asof double, useful_mean_asof double")
    groups = spark.createDataFrame([(i, c, "S", "Food", "low", "<10") for i, c in zip(ids, city)],
                                   "business_id string, city string, state string, primary_category string, price_tier string, review_volume_tier string")
    got = {(r["feature_name"], r["indicator_name"]): r for r in E.proxy_correlations(features, groups).collect()}
    expected = float(np.corrcoef(feat, [1.0 if c == "X" else 0.0 for c in city])[0, 1])
    r = got[("avg_stars_asof", "city_X")]
    assert math.isclose(r["correlation"], expected, rel_tol=1e-9) and r["is_proxy_risk"] and r["n"] == n
    assert ("avg_stars_asof", "state_S") not in got   # a constant indicator has no correlation


def test_fairness_metrics_pick_extremes(spark):
    stars = spark.createDataFrame([("d", "a", 4.0), ("d", "b", 3.5), ("d", "c", 4.0)], "subgroup_type string, subgroup_value string, mean_stars double")
    useful = spark.createDataFrame([("d", "a", 1.0), ("d", "b", 1.05)], "subgroup_type string, subgroup_value string, mean_useful double")
    cov = spark.createDataFrame([("d", "a", 100), ("d", "b", 10)], "subgroup_type string, subgroup_value string, review_count long")
    ks = spark.createDataFrame([("d", "a", "b", 0.3), ("d", "a", "c", 0.3)], "subgroup_type string, group_a string, group_b string, ks_statistic double")
    got = {r["metric_name"]: r for r in E.fairness_metrics(stars, useful, cov, ks).collect()}
    s = got["demographic_parity_gap_stars"]
    assert (s["group_a"], s["group_b"], s["gap"], s["exceeds_threshold"]) == ("a", "b", 0.5, True)
    assert not got["demographic_parity_gap_useful"]["exceeds_threshold"]
    c = got["coverage_parity_ratio"]
    assert c["ratio"] == 0.1 and c["exceeds_threshold"]
    k = got["calibration_gap"]
    assert (k["group_a"], k["group_b"], k["value_a"], k["exceeds_threshold"]) == ("a", "b", None, False)
    prio = E.mitigation_priority(E.fairness_metrics(stars, useful, cov, ks), spark.createDataFrame(
        [], "feature_name string, indicator_name string, subgroup_type string, correlation double, is_proxy_risk boolean"),
        E.imbalance(cov.withColumn("business_count", cov.review_count)))
    ranked = prio.orderBy("priority_rank").collect()
    assert [r["priority_rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    scores = [r["priority_score"] for r in ranked]
    assert scores == sorted(scores, reverse=True)
    assert {r["item_kind"] for r in ranked} == {"fairness", "imbalance"}


def test_pairwise_ks_pairs_are_ordered(spark, small_dir):
    from ratewise.plans.disparity import pairwise_ks
    ks = pairwise_ks(spark, small_dir).collect()
    assert ks and all(r["group_a"] < r["group_b"] for r in ks)
    assert all(0 <= r["p_value"] <= 1 and 0 <= r["ks_statistic"] <= 1 for r in ks)
    assert any(r["subgroup_type"] == "city" for r in ks)
