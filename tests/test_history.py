"""Rating history: strictly-earlier-date windows, splits and their audits."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from support import rows
from ratewise.operators import history as H

FACT = "review_id string, user_id string, business_id string, review_date date, review_stars double"


def _fact(spark, data):
    """Made-up curated reviews: (review_id, user, business, day of January 2020, stars)."""
    return spark.createDataFrame([(r, u, b, dt.date(2020, 1, d), s) for r, u, b, d, s in data], FACT)


def test_same_day_reviews_never_see_each_other(spark):
    fact = _fact(spark, [("a", "u", "b1", 1, 5.0), ("b", "u", "b2", 2, 3.0), ("c", "u", "b1", 2, 1.0), ("d", "u", "b3", 3, 4.0)])
    got = {r["review_id"]: r for r in H.rating_history(fact).collect()}
    assert got["a"]["user_prior_review_count"] == 0 and got["a"]["user_prior_avg_stars"] is None
    assert got["b"]["user_prior_review_count"] == 1 and got["c"]["user_prior_review_count"] == 1
    assert got["b"]["user_prior_std_stars"] is None
    assert got["d"]["user_prior_review_count"] == 3
    assert math.isclose(got["d"]["user_prior_avg_stars"], 3.0)
    assert math.isclose(got["d"]["user_prior_std_stars"], 2.0)
    assert got["c"]["biz_prior_review_count"] == 1 and got["c"]["biz_prior_avg_stars"] == 5.0


def test_later_rows_do_not_change_history(spark):
    base = [("a", "u", "b1", 1, 5.0), ("b", "u", "b1", 2, 3.0), ("c", "v", "b1", 3, 1.0)]
    before = rows(H.rating_history(_fact(spark, base)))
    after = H.rating_history(_fact(spark, base + [("z", "u", "b1", 9, 2.0), ("y", "v", "b1", 3, 4.0)]))
    assert rows(after.where(~F.col("review_id").isin("z", "y")).where(F.col("review_id") != "c")) == [r for r in before if r[0] != "c"]
    c = after.where(F.col("review_id") == "c").first()
    assert c["biz_prior_review_count"] == 2   # the same-day row 'y' is not history


def test_history_is_independent_of_partitioning(spark):
    data = [(f"r{i}", f"u{i % 5}", f"b{i % 3}", 1 + i % 20, float(1 + i % 5)) for i in range(200)]
    a = rows(H.rating_history(_fact(spark, data)))
    b = rows(H.rating_history(_fact(spark, data).repartition(7)))
    assert a == b


def test_history_depth_buckets(spark):
    hist = spark.createDataFrame([(0, None, None), (3, 4.0, 1.0), (4, 2.0, None), (150, 3.0, 0.5)],
                                 "user_prior_review_count long, user_prior_avg_stars double, user_prior_std_stars double")
    got = {r[0]: r for r in H.history_depth(hist).collect()}
    assert got["0 (first review)"]["n_reviews"] == 1 and got["0 (first review)"]["mean_prior_avg_stars"] is None
    assert got["1-4"]["n_reviews"] == 2 and got["1-4"]["mean_prior_avg_stars"] == 3.0 and got["1-4"]["mean_prior_std_stars"] == 1.0
    assert got["100+"]["n_reviews"] == 1


def test_split_candidates_recommend_exactly_one(spark, small_dir):
    from ratewise.plans.curation import review_fact
    cands = H.split_candidates(review_fact(spark, small_dir)).collect()
    assert [c["candidate_id"] for c in cands] == ["65_82", "70_85", "70_90", "75_88"]
    assert sum(c["recommended"] for c in cands) == 1
    for c in cands:
        assert c["t1"] < c["t2"]
        assert math.isclose(c["train_fraction"] + c["val_fraction"] + c["test_fraction"], 1.0)
        assert 0 <= c["ks_train_test"] <= 1


def test_split_cut_positions_follow_distinct_dates(spark):
    data = [(f"r{d}", "u", "b", d, 5.0 if d % 2 else 1.0) for d in range(1, 21)]
    cands = {c["candidate_id"]: c for c in H.split_candidates(_fact(spark, data)).collect()}
    # 20 distinct dates: index round_half_even(19 * 0.65) = 12 -> day 13; 19 * 0.82 = 15.58 -> 16 -> day 17
    assert cands["65_82"]["t1"] == dt.date(2020, 1, 13) and cands["65_82"]["t2"] == dt.date(2020, 1, 17)
    assert cands["65_82"]["train_rows"] == 12


def test_temporal_split_and_overlap(spark):
    fact = _fact(spark, [("a", "u", "b", 1, 5.0), ("b", "u", "b", 5, 3.0), ("c", "u", "b", 9, 1.0), ("d", "v", "c", 9, 1.0)])
    splits = H.temporal_split(fact, dt.date(2020, 1, 5), dt.date(2020, 1, 9))
    assert dict(rows(splits, "review_id", "split")) == {"a": "train", "b": "validation", "c": "test", "d": "test"}
    overlap = dict(rows(H.split_overlap(fact.withColumn("user_id", F.col("user_id")), splits), "check_name", "pair_count"))
    assert overlap == {"train_validation": 1, "train_test": 1, "validation_test": 1, "all_three": 1}


def test_choose_cut_dates_fallback_and_strict(spark):
    empty = spark.createDataFrame([], "t1 date, t2 date, recommended boolean")
    assert H.choose_cut_dates(empty, fallback=(dt.date(2020, 1, 1), dt.date(2020, 6, 1))) == (dt.date(2020, 1, 1), dt.date(2020, 6, 1))
    try:
        H.choose_cut_dates(None, strict=True)
        raise AssertionError("strict mode must raise without candidates")
    except ValueError:
        pass


def test_value_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(0,), (5,), (10,), (2000,)], "text_word_count int")
    h = {r["bin"]: r["row_count"] for r in H.value_histogram(df, "text_word_count", bins=10, cap=10).collect()}
    assert len(h) == 10 and h[0] == 1 and h[5] == 1 and h[9] == 2 and sum(h.values()) == 4


def test_ecdf_and_matrix(spark):
    from ratewise.functions.windows import ecdf, metric_matrix
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 3), ("b", 2)], "g string, v long")
    got = {(r["g"], r["v"]): r["ecdf"] for r in ecdf(df, "v", ["g"]).collect()}
    assert math.isclose(got[("a", 1)], 2 / 3) and got[("a", 3)] == 1.0 and got[("b", 2)] == 1.0
    wide = metric_matrix(df.withColumn("m", F.col("v") * 10), "g", "v", "m", [1, 2, 3])
    assert wide.columns == ["g", "1", "2", "3"]


def test_exact_percentile_matches_spark_percentile(spark):
    from ratewise.functions.windows import exact_percentile
    df = spark.range(5000).select(
        (F.col("id") % 3).alias("g"), F.when(F.col("id") % 7 == 0, F.lit(0.0)).otherwise(F.round(F.rand(5), 3)).alias("v")
    ).union(spark.createDataFrame([(9, 1.5), (10, 2.0), (10, 4.0), (11, None)], "g long, v double"))
    for p in (0.5, 0.95):
        expected = {r["g"]: r["m"] for r in df.groupBy("g").agg(F.percentile("v", p).alias("m")).collect() if r["m"] is not None}
        got = {r["g"]: r["m"] for r in exact_percentile(df, ["g"], "v", p, "m").collect()}
        assert got.keys() == expected.keys()
        assert all(math.isclose(got[k], expected[k], abs_tol=1e-12) for k in got)
