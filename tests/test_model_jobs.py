"""The rating and ranking model jobs: written predictions, their corrections, and models with and without text."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratewise.operators import ablation as A
from ratewise.operators import disparity as E
from ratewise.plans import models
from ratewise.sources.tables import Tables
from support import rows


def test_predictions_agree_with_the_reported_errors(spark, small_dir, tmp_path):
    metrics = {(r.model, r.split): r for r in models.rating_model_job(spark, small_dir, str(tmp_path / "a")).collect()}
    assert metrics["gbt", "test"].mae < metrics["naive_mean", "test"].mae
    found = models.rating_predictions(spark, small_dir, str(tmp_path / "b"))
    assert found.columns == ["review_id", "split", "review_stars", "predicted_stars"]
    for r in found.groupBy("split").agg(F.count("*").alias("n"), F.avg(F.abs(F.col("predicted_stars") - F.col("review_stars"))).alias("mae")).collect():
        assert r.n == metrics["gbt", r.split].row_count and r.mae == pytest.approx(metrics["gbt", r.split].mae, abs=1e-9)
    mean = {r.review_stars: r.mean_prediction for r in spark.read.parquet(str(tmp_path / "b/calibration")).where("split = 'test'").collect()}
    assert mean[5.0] > mean[1.0]


def test_features_read_reviews_from_the_saved_fact(spark, data_root):
    found = models.features_of(Tables(spark, f"{data_root}/sf0.001"))
    assert found.count() and not found.inputFiles()


def test_corrections_equal_a_plain_recount(spark):
    rng = random.Random(4)
    table = [(f"r{k}", rng.choice(["validation", "test"]), float(rng.randint(1, 5)), rng.uniform(1, 5), "city", rng.choice("AAAABBC") if k % 40 else "D") for k in range(400)]
    errors = spark.createDataFrame(table, "review_id string, split string, review_stars double, predicted_stars double, subgroup_type string, subgroup_value string")
    held, test = defaultdict(list), defaultdict(list)
    for _, split, stars, predicted, _, value in table:
        (held if split == "validation" else test)[value].append((stars, predicted))
    corrections = E.error_corrections(errors)
    expected = {v: sum(p - s for s, p in x) / len(x) for v, x in held.items() if len(x) >= 10}
    assert dict(rows(corrections, "subgroup_value", "correction")) == pytest.approx(expected) and "D" not in expected
    found = {r.subgroup_value: r for r in E.corrected_errors(errors, corrections).collect()}
    assert set(found) == {v for v, x in test.items() if len(x) >= 10}
    for value, r in found.items():
        after = [min(5, max(1, p - expected.get(value, 0))) - s for s, p in test[value]]
        assert (r.review_count, r.corrected_mean_error, r.corrected_mae) == (len(after), pytest.approx(sum(after) / len(after)), pytest.approx(sum(map(abs, after)) / len(after)))
    gap = E.error_gaps(E.corrected_errors(errors, corrections)).first()
    assert gap.gap == pytest.approx(max(r.mean_error for r in found.values()) - min(r.mean_error for r in found.values()))


def test_text_tells_what_history_does_not(spark):
    # Made-up reviews: one word gives the stars away, all numbers are noise, and some texts are missing.
    rng = random.Random(5)
    table = []
    for k in range(900):
        stars = float(rng.randint(1, 5))
        text = None if k % 100 == 0 else f"Some words, the place was {['awful', 'poor', 'fine', 'good', 'GREAT'][int(stars) - 1]}!"
        table.append((f"r{k}", "train" if k < 600 else "test", stars, text, rng.random()))
    # The first review comes twice, and a word that only test reviews have must not matter.
    review = spark.createDataFrame([*table, table[0]], "review_id string, split string, review_stars double, text string, noise double")
    features = review.dropDuplicates(["review_id"]).select("review_id", "split", "review_stars", *[
        (F.col("noise") if c != "price_range" else F.lit(None).cast("int")).alias(c) for c in A.FEATURE_SETS["all"][0]])
    found = A.ablation_predictions(features.join(A.word_vectors(review), "review_id"))
    errors = {r.feature_set: r for r in A.ablation_errors(found).collect()}
    assert {r.row_count for r in errors.values()} == {300} and all(r.rmse >= r.mae for r in errors.values())
    assert errors["text"].mae < 0.3 < 1 < errors["history"].mae and errors["all"].mae < 0.3
    assert math.isfinite(errors["business"].mae)


def test_ranking_job(spark, data_root):
    found = models.ranking_model_job(spark, f"{data_root}/sf0.001", rounds=3).collect()
    assert {r.model for r in found} == {"gbt", "text_length_only", "review_stars_only"}
    for model in {r.model for r in found}:
        for split in {r.split for r in found}:
            own = [r for r in found if (r.model, r.split) == (model, split)]
            every = [r for r in own if r.age_bucket == "ALL"]
            buckets = [r.ndcg_at_10 for r in own if r.age_bucket != "ALL"]
            assert len(every) == 1 and every[0].ndcg_at_10 == pytest.approx(sum(buckets) / len(buckets))
