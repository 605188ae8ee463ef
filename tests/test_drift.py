"""Text, sentiment and drift operators."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from support import rows
from ratewise.functions.stats import corr_p_value, ks_exact_p, ks_p_value
from ratewise.functions.windows import spearman
from ratewise.operators import drift as C


def test_lexicon_sentiment_example(spark):
    # Made-up review texts.
    df = spark.createDataFrame([("Great food, great staff, slow bar",), ("",), (None,), ("Très BAD!!",)], "text string")
    got = [r[0] for r in df.select(C.lexicon_sentiment(F.col("text"))).collect()]
    assert math.isclose(got[0], 1 / 6) and got[1] == 0.0 and got[2] == 0.0
    assert math.isclose(got[3], -1 / 3)   # 'tr', 's', 'bad': the accented letter splits a token


def test_spearman_example_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (2.0, 3.0), (3.0, 4.0)], "x double, y double")
    r = spearman(df, "x", "y").first()
    assert math.isclose(r["spearman_corr"], 0.948683, abs_tol=1e-6) and r["n"] == 4
    flat = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert spearman(flat, "x", "y").first()["spearman_corr"] is None


def test_linear_drift_finds_planted_trend(spark):
    months = [f"2020-{m:02d}" for m in range(1, 13)]
    rng = np.random.default_rng(0)
    data = [("Up", "up", "S", m, 0.01 * i + float(rng.normal(0, 0.001))) for i, m in enumerate(months)]
    data += [("Flat", "flat", "S", m, 0.5) for m in months]
    data += [("Short", "short", "S", m, float(i)) for i, m in enumerate(months[:2])]
    df = spark.createDataFrame(data, "city string, normalized_city string, state string, year_month string, mean_sentiment double")
    got = {r["city"]: r for r in C.sentiment_drift(df).collect()}
    assert got["Up"]["is_significant"] and got["Up"]["slope"] > 0.009 and got["Up"]["p_value"] < 1e-6
    assert got["Up"]["period_start"] == "2020-01" and got["Up"]["period_end"] == "2020-12"
    assert got["Flat"]["slope"] is None and not got["Flat"]["is_significant"]
    assert got["Short"]["p_value"] is None and got["Short"]["n_periods"] == 2


def test_p_values_against_closed_forms():
    # With two points of freedom the t-test p-value is 1 - |r| for df = 2 (n = 4).
    for r in (0.1, 0.5, 0.9):
        assert math.isclose(corr_p_value(r, 4), 1 - abs(r), rel_tol=1e-9)
    assert math.isclose(ks_exact_p(3, 3, 1.0), 0.1, rel_tol=1e-12)
    # Brute force over all C(8, 4) orderings of two samples of four.
    import itertools
    a, b = [1, 2, 3, 4], [5, 6, 7, 8]
    pooled = a + b
    def stat(xs, ys):
        grid = sorted(set(xs + ys))
        return max(abs(sum(v <= g for v in xs) / len(xs) - sum(v <= g for v in ys) / len(ys)) for g in grid)
    d_obs = stat([1, 2, 5, 6], [3, 4, 7, 8])
    hits = total = 0
    for idx in itertools.combinations(range(8), 4):
        xs = [pooled[i] for i in idx]
        ys = [pooled[i] for i in range(8) if i not in idx]
        total += 1
        hits += stat(xs, ys) >= d_obs - 1e-12
    assert math.isclose(ks_p_value(4, 4, d_obs), hits / total, rel_tol=1e-9)


def test_keyword_trends_count_substrings(spark):
    # Made-up review texts.
    texts = spark.createDataFrame([
        ("r1", "b", "The waitress was slow", 4.0, dt.date(2020, 1, 5), "A", "S", "Food, Bars"),
        ("r2", "b", "No DELIVERY here", 4.0, dt.date(2020, 2, 5), "A", "S", "Food"),
        ("r3", "b", "nothing", 4.0, dt.date(2020, 3, 5), "A", "S", None),
    ], "review_id string, business_id string, text string, review_stars double, review_date date, city string, state string, categories string")
    cities = spark.createDataFrame([], "normalized_city string, is_analyzable boolean")
    got = rows(C.keyword_trends(texts.select("*", *C.keyword_facts(F.col("text"))), cities), "category", "year_quarter", "keyword", "frequency", "review_count")
    assert got == [("Food", "2020-Q1", "delivery", 1, 2), ("Food", "2020-Q1", "wait", 1, 2)]


def test_analyzable_filter_matches_normalized_names(spark):
    scored = spark.createDataFrame([("r1", "Big ", "S"), ("r2", "small", "S")], "review_id string, city string, state string")
    cities = spark.createDataFrame([("big", True), ("small", False)], "normalized_city string, is_analyzable boolean")
    assert rows(C.analyzable_filter(scored, cities), "review_id") == [("r1",)]


def test_text_quality_and_language(spark):
    # Made-up texts with markup, accents and blanks.
    texts = spark.createDataFrame([("a b  c",), ("<br>ok",), ("ééé a",), ("  \n ",)], "text string")
    q = dict(rows(C.text_quality(texts.select(*C.quality_facts(F.col("text"))))))
    assert q["sample_size"] == 4 and math.isclose(q["html_artifact_rate"], 0.25)
    assert math.isclose(q["mean_words"], (3 + 1 + 2 + 0) / 4)
    lang = dict(rows(C.language_mix(texts.select(C.ascii_language(F.col("text")).alias("language"))), "language", "review_count"))
    assert lang == {"en": 2, "unknown": 2}


def test_topic_clusters_size_total(spark, small_dir):
    from ratewise.plans.drift import texts_of
    from ratewise.sources.tables import Tables
    texts = texts_of(Tables(spark, small_dir))
    n = texts.count()
    clusters = C.topic_clusters(texts)
    got = clusters.collect()
    assert len(got) == max(2, min(10, n // 100))
    assert sum(r["cluster_size"] for r in got) == n
    assert C.topic_clusters(texts.limit(5)).count() == 0


def test_checkin_correlation_lags_paired_rows(spark):
    chk = spark.createDataFrame([("A", "a", "S", f"2020-0{m}", c) for m, c in [(1, 10), (2, 20), (3, 30), (4, 40)]],
                                "city string, normalized_city string, state string, year_month string, checkin_count long")
    sent = spark.createDataFrame([("A", "a", "S", f"2020-0{m}", s) for m, s in [(1, 0.1), (2, 0.2), (3, 0.3), (5, 0.9)]],
                                 "city string, normalized_city string, state string, year_month string, mean_sentiment double")
    r = C.checkin_sentiment_corr(chk, sent).first()
    assert r["paired_months"] == 3 and math.isclose(r["pearson_corr"], 1.0) and math.isclose(r["spearman_corr"], 1.0)
    assert math.isclose(r["lag1_pearson_corr"], 1.0)
