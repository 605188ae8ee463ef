"""Queries without SQL: drift tests and KS checked by brute force, clusters and models on planted signal."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.functions.stats import ks_p_value
from ratewise.operators import drift as C
from ratewise.operators import models as M
from ratewise.plans import disparity, drift


def _t_two_sided(t: float, df: int) -> float:
    """Two-sided t tail by numerical integration, independent of the incomplete beta function.

    With t = sqrt(df) tan(theta) the density becomes proportional to cos(theta)^(df - 1) on [0, pi/2), so
    the tail is a ratio of two integrals over finite ranges.
    """
    theta0 = math.atan(abs(t) / math.sqrt(df))
    whole = np.linspace(0.0, math.pi / 2, 200001)
    tail = np.linspace(theta0, math.pi / 2, 200001)
    return float(np.trapezoid(np.cos(tail) ** (df - 1), tail) / np.trapezoid(np.cos(whole) ** (df - 1), whole))


def test_sentiment_drift_matches_numpy(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    monthly = drift.sentiment_by_city_month(spark, d).toPandas()
    got = {(r["city"], r["state"]): r for r in drift.sentiment_drift_track(spark, d).collect()}
    checked = 0
    for (city, state), g in monthly.groupby(["city", "state"]):
        g = g.sort_values("year_month")
        y = g["mean_sentiment"].to_numpy()
        r = got[(city, state)]
        assert r["n_periods"] == len(y)
        if len(y) < 3 or np.ptp(y) == 0:
            assert r["slope"] is None
            continue
        x = np.arange(len(y), dtype=float)
        slope, intercept = np.polyfit(x, y, 1)
        rr = np.corrcoef(x, y)[0, 1]
        t = rr * math.sqrt((len(y) - 2) / max(1e-300, 1 - rr * rr))
        assert math.isclose(r["slope"], slope, rel_tol=1e-6, abs_tol=1e-12)
        assert math.isclose(r["r_squared"], rr * rr, rel_tol=1e-6, abs_tol=1e-12)
        assert math.isclose(r["p_value"], _t_two_sided(t, len(y) - 2), abs_tol=1e-5)
        checked += 1
    assert checked > 5


def test_pairwise_ks_statistics_by_enumeration(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    from ratewise.plans.curation import review_fact
    groups = disparity.subgroups(spark, d).toPandas()
    fact = review_fact(spark, d).select("business_id", "review_stars").toPandas().merge(groups, on="business_id")
    ks = disparity.pairwise_ks(spark, d).where(F.col("subgroup_type") == "price_tier").collect()
    assert ks
    for r in ks:
        a = fact.loc[fact["price_tier"] == r["group_a"], "review_stars"].to_numpy()
        b = fact.loc[fact["price_tier"] == r["group_b"], "review_stars"].to_numpy()
        grid = np.union1d(a, b)
        stat = max(abs((a <= g).mean() - (b <= g).mean()) for g in grid)
        assert (r["n_a"], r["n_b"]) == (len(a), len(b))
        assert math.isclose(r["ks_statistic"], stat, abs_tol=1e-12)
        assert math.isclose(r["p_value"], ks_p_value(len(a), len(b), stat), abs_tol=1e-12)


def test_topic_clusters_recover_planted_topics(spark):
    # Made-up texts drawn from three disjoint vocabularies.
    rng = np.random.default_rng(3)
    vocab = [["pizza", "pasta", "cheese", "oven", "crust"], ["haircut", "salon", "stylist", "color", "shampoo"],
             ["engine", "brakes", "tires", "mechanic", "oil"]]
    rows = []
    for topic, words in enumerate(vocab):
        for i in range(100):
            rows.append((f"{topic}-{i}", " ".join(rng.choice(words, size=12)), topic))
    texts = spark.createDataFrame(rows, "review_id string, text string, topic int")
    clusters = C.topic_clusters(texts.select("review_id", "text"), seed=42).collect()
    assert len(clusters) == 3 and sum(r["cluster_size"] for r in clusters) == 300
    tops = [set(r["top_terms"].split(", ")[:5]) for r in clusters]
    assert sorted(max(len(t & set(v)) for t in tops) for v in vocab) == [5, 5, 5]


def test_rating_model_beats_naive_on_planted_signal(spark):
    # Made-up features: stars follow the business's prior mean, plus noise.
    rng = np.random.default_rng(0)
    rows = []
    for i in range(3000):
        biz = float(rng.uniform(1, 5))
        stars = float(min(5, max(1, round(biz + rng.normal(0, 0.4)))))
        split = "train" if i < 2000 else ("validation" if i < 2500 else "test")
        rows.append((f"r{i}", split, stars, biz, float(rng.integers(10, 300))))
    df = spark.createDataFrame(rows, "review_id string, split string, review_stars double, biz_prior_avg_stars double, text_word_count double")
    for name in M.RATING_FEATURES:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("double"))
    train = df.where(F.col("split") == "train")
    model = M.fit(train, M.RATING_FEATURES, "review_stars")
    metrics = {(r["model"], r["split"]): r for r in M.regression_metrics(M.score(model, df.where("split <> 'train'"), M.RATING_FEATURES), train).collect()}
    assert metrics[("gbt", "test")]["mae"] < 0.5 * metrics[("naive_mean", "test")]["mae"]
    assert metrics[("naive_mean", "test")]["row_count"] == 500


def test_proxy_correlations_match_numpy(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    from ratewise.operators import disparity as E
    from ratewise.plans.curation import review_fact
    feats = E.proxy_features(review_fact(spark, d)).toPandas()
    groups = disparity.subgroups(spark, d).toPandas()
    merged = feats.merge(groups, on="business_id")
    got = {(r["feature_name"], r["indicator_name"]): r for r in disparity.proxy_correlations(spark, d).collect()}
    assert got
    for (feature, indicator), r in list(got.items())[:40]:
        dim = next(x for x in ["primary_category", "review_volume_tier", "price_tier", "state", "city"] if indicator.startswith(x + "_"))
        value = indicator[len(dim) + 1:]
        sub = merged[merged[feature].notna()]
        ind = (sub[dim].astype(str) == value).astype(float).to_numpy()
        x = sub[feature].to_numpy(dtype=float)
        corr = float(np.corrcoef(x, ind)[0, 1])
        n = len(x)
        t = corr * math.sqrt((n - 2) / (1 - corr * corr))
        assert r["n"] == n and math.isclose(r["correlation"], corr, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r["p_value"], _t_two_sided(t, n - 2), abs_tol=1e-6)


def test_topic_drift_matches_numpy(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    trends = drift.keyword_trends(spark, d).toPandas()
    got = {(r["city"], r["state"], r["keyword"]): r for r in drift.topic_drift(spark, d).collect()}
    checked = 0
    for (city, state, kw), g in trends.groupby(["city", "state", "keyword"]):
        g = g.sort_values(["year_quarter", "category"])
        y = g["relative_frequency"].to_numpy()
        r = got[(city, state, kw)]
        assert r["n_periods"] == len(y) and r["period_start"] == g["year_quarter"].min()
        if len(y) < 3 or np.ptp(y) == 0:
            assert r["slope"] is None and not r["is_significant"]
            continue
        x = np.arange(len(y), dtype=float)
        assert math.isclose(r["slope"], np.polyfit(x, y, 1)[0], rel_tol=1e-6, abs_tol=1e-12)
        checked += 1
    assert checked > 5
