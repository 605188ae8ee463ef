"""Plan checks: no Cartesian products and no row-at-a-time Python UDFs in the main jobs."""

from __future__ import annotations

import os
import re

import pytest

from ratewise.plans import coldstart, curation, disparity, drift, ranking, rating

JOBS = [
    curation.review_fact, rating.rating_history_track, rating.split_candidates, ranking.usefulness_label_track,
    ranking.ranking_group_metrics, drift.sentiment_drift_track, drift.keyword_trends, coldstart.user_candidates,
    coldstart.business_candidates, disparity.pairwise_ks, disparity.disparity_audit_track,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("job", [ranking.usefulness_label_track, coldstart.popularity_asof, coldstart.user_candidates],
                         ids=["labels", "popularity", "user_candidates"])
def test_results_do_not_depend_on_shuffle_partitions(spark, data_root, job):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in job(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and a


def test_counts_do_not_read_review_text(spark, small_dir):
    from ratewise.plans import rating

    plan = rating.stars_by_month(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "review_id" in plan and "text" not in plan.replace("text_word_count", "").lower().split("readschema")[1]


def exchanged_columns(df) -> set[str]:
    """Names of all columns that some exchange of the plan carries."""
    plan = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    blocks = re.findall(r"^\(\d+\) (?:Broadcast)?Exchange[^\n]*\nInput \[\d+\]: \[(.*?)\]$", plan, re.M)
    assert blocks
    return {name for block in blocks for name in re.findall(r"([\w.]+)#\d+", block)}


@pytest.mark.parametrize("job", [drift.sentiment_score, drift.keyword_trends, drift.text_quality, drift.language_mix, drift.sentiment_by_star],
                         ids=lambda j: j.__name__)
def test_no_exchange_carries_text(spark, data_root, job):
    columns = exchanged_columns(job(spark, os.path.join(data_root, "sf0.001")))
    assert "review_id" in columns and "text" not in columns


@pytest.mark.parametrize("job", [disparity.star_disparity, coldstart.cohort_sizes, ranking.vote_distribution, ranking.ranking_groups], ids=lambda j: j.__name__)
def test_materialised_tables_hold_no_text_lengths(spark, data_root, job, monkeypatch):
    written = []
    for plans in (curation, coldstart, disparity, ranking):
        if hasattr(plans, "cut_lineage"):
            monkeypatch.setattr(plans, "cut_lineage", lambda df, needed=False: written.append(df.columns) or df)
    columns = exchanged_columns(job(spark, os.path.join(data_root, "sf0.001")))
    assert not {"text", "text_char_count", "text_word_count"} & columns.union(*written)
