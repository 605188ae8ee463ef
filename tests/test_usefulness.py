"""Usefulness ranking: labels, pair counts, hashed splits and per-group ranking metrics."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from support import rows
from ratewise.operators import usefulness as U

SNAP = "review_id string, business_id string, primary_category string, age_bucket string, useful long"


def _snap(spark, data):
    """Made-up snapshot rows for the test."""
    return spark.createDataFrame(data, SNAP)


def test_pair_counts_example(spark):
    labels = spark.createDataFrame([(f"r{i}", "business", "b", "A: 0-90d", u, 0, "0", 0.5, 0) for i, u in enumerate([0, 0, 0, 1, 5])],
                                   "review_id string, group_type string, group_id string, age_bucket string, useful long, "
                                   "binary_useful int, graded_useful string, within_group_percentile double, top_decile_label int")
    r = U.group_pair_counts(labels).first()
    assert (r["raw_pairs"], r["tied_pairs"], r["valid_pairs"]) == (10, 3, 7)
    assert r["raw_pairs"] == r["tied_pairs"] + r["valid_pairs"]


def test_labels_prefer_business_groups_and_share_ties(spark):
    data = [(f"b{i}", "biz1", "Food", "A: 0-90d", u) for i, u in enumerate([0, 0, 1, 2, 5])]
    data += [(f"c{i}", f"other{i}", "Food", "A: 0-90d", u) for i, u in enumerate([0, 1, 2, 3, 4, 5, 6, 7, 8, 9])]
    data += [("t0", "tied", None, "B: 91-180d", 3)] * 1
    snap = _snap(spark, data)
    labels = {r["review_id"]: r for r in U.usefulness_labels(snap, U.ranking_groups(snap)).collect()}
    assert labels["b0"]["group_type"] == "business" and labels["c0"]["group_type"] == "category"
    assert "t0" not in labels
    assert labels["b0"]["within_group_percentile"] == 0.4 and labels["b1"]["within_group_percentile"] == 0.4
    assert labels["b4"]["top_decile_label"] == 1 and labels["b3"]["top_decile_label"] == 0
    assert labels["b4"]["graded_useful"] == "5-9" and labels["b2"]["binary_useful"] == 1


def test_all_tied_group_is_wholly_top_decile(spark):
    snap = _snap(spark, [(f"r{i}", "b", "X", "A: 0-90d", 1) for i in range(6)] + [("s", "b", "X", "A: 0-90d", 2)])
    labels = U.usefulness_labels(snap, U.ranking_groups(snap))
    got = {r["review_id"]: r["top_decile_label"] for r in labels.collect()}
    assert got["s"] == 1 and got["r0"] == 0
    tied = _snap(spark, [(f"r{i}", "b", None, "A: 0-90d", 1) for i in range(6)] + [("s", "b", None, "A: 0-90d", 2)])
    groups = U.ranking_groups(tied).withColumn("qualifies", F.lit(True))
    one = U.usefulness_labels(tied.where(F.col("useful") == 1), groups.where(F.col("group_type") == "business"))
    assert {r["top_decile_label"] for r in one.collect()} == {1}


def test_group_hash_split_example(spark):
    labels = spark.createDataFrame([("r", "business", "abc", "A: 0-90d")], "review_id string, group_type string, group_id string, age_bucket string")
    r = U.group_hash_split(labels).first()
    assert r["hash_bucket"] == 1 and r["split"] == "train" and r["group_size"] == 1


def test_ndcg_example_and_recall(spark):
    scored = spark.createDataFrame([("a", 3.0, 1, 0), ("b", 2.0, 2, 0), ("c", 1.0, 3, 1)],
                                   "review_id string, score double, useful long, top_decile_label int")
    scored = scored.withColumn("group_type", F.lit("business")).withColumn("group_id", F.lit("g")).withColumn("age_bucket", F.lit("A"))
    r = U.ranking_group_metrics(scored, "score", "m").first()
    assert math.isclose(r["ndcg_at_10"], 0.789998, abs_tol=1e-6)
    assert r["recall_at_10_top_decile"] == 1.0 and r["group_size"] == 3


def test_ndcg_ties_follow_review_id_and_zero_ideal(spark):
    scored = spark.createDataFrame([("b", 1.0, 0, 0), ("a", 1.0, 0, 0)], "review_id string, score double, useful long, top_decile_label int")
    scored = scored.withColumn("group_type", F.lit("business")).withColumn("group_id", F.lit("g")).withColumn("age_bucket", F.lit("A"))
    r = U.ranking_group_metrics(scored, "score", "m").first()
    assert r["ndcg_at_10"] == 0.0 and r["recall_at_10_top_decile"] is None


def test_label_scheme_summary_picks_two(spark, small_dir):
    from ratewise.plans import ranking
    summary = ranking.label_scheme_summary(spark, small_dir).collect()
    assert sorted(r["scheme"] for r in summary) == sorted(U.LABEL_SCHEMES)
    assert sorted(r["selection"] for r in summary) == ["", "", "primary", "secondary"]


def test_feasibility_rollups_include_all_rows(spark, small_dir):
    from ratewise.plans import ranking
    stats = ranking.pairwise_stats(spark, small_dir)
    keys = rows(stats, "group_type", "age_bucket")
    assert ("ALL", "ALL") in keys and any(k[0] == "ALL" and k[1] != "ALL" for k in keys)
    for r in stats.collect():
        assert r["raw_pairs"] == r["tied_pairs"] + r["valid_pairs"]


def test_label_audit_flags_repeats(spark):
    labels = spark.createDataFrame([("a", "A"), ("a", "A"), ("b", None)], "review_id string, age_bucket string")
    assert dict(rows(U.label_scope_audit(labels), "finding_name", "finding_count")) == {"unique_review_id": 1, "age_bucket_not_null": 1}


def test_hash_cap_is_exact_and_repeatable(spark):
    from ratewise.operators.models import hash_cap
    df = spark.range(1000).withColumn("review_id", F.concat(F.lit("r"), F.col("id").cast("string")))
    a = rows(hash_cap(df, "review_id", 37), "review_id")
    assert len(a) == 37 and a == rows(hash_cap(df.repartition(5), "review_id", 37), "review_id")
    assert hash_cap(df, "review_id", 5000).count() == 1000
