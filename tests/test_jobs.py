"""Track writers, their guards and gates, and the resumable full refresh, on the smallest sample."""

from __future__ import annotations

import os
import shutil

import pytest

from ratewise.plans import jobs, ranking


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def test_track_writers_write_every_table(spark, tiny, tmp_path):
    written = jobs.write_rating_track(spark, tiny, str(tmp_path / "rating"))
    assert {"rating_history", "split_candidates", "history_depth", "feature_availability"} <= set(written)
    assert (tmp_path / "rating" / "history_depth" / "_SUCCESS").exists()
    drift = jobs.write_drift_track(spark, tiny, str(tmp_path / "drift"))
    assert all("text" not in {c.lower() for c in df.columns} for df in drift.values())
    disp = jobs.write_disparity_track(spark, tiny, str(tmp_path / "disparity"))
    assert all(r["business_count"] >= 10 for r in disp["subgroup_coverage"].collect())
    cold = jobs.write_cold_start_track(spark, tiny, str(tmp_path / "cold"))
    assert (tmp_path / "cold" / "leakage_gate" / "_SUCCESS").exists() and "eval_summary" in cold


def test_ranking_writer_stops_without_buckets(spark, tiny, tmp_path):
    with pytest.raises(ranking.NoRecommendedBucket):
        jobs.write_ranking_track(spark, tiny, str(tmp_path / "rank"))
    assert (tmp_path / "rank" / "recommended_buckets" / "_SUCCESS").exists()
    out = jobs.write_ranking_track(spark, tiny, str(tmp_path / "rank2"), min_groups=1)
    assert (tmp_path / "rank2" / "leakage_gate" / "_SUCCESS").exists() and out["labels"].count() > 0


def test_stratified_sample_writes_closure(spark, data_root, tmp_path):
    from ratewise.plans.curation import write_stratified_sample
    assert write_stratified_sample(spark, os.path.join(data_root, "sf0.01"), str(tmp_path / "sample"), n=300).count() == 300
    written = spark.read.option("header", True).schema("table_name string, row_count long").csv(str(tmp_path / "sample" / "row_counts"))
    counts = {r["table_name"]: r["row_count"] for r in written.collect()}
    assert counts["fact"] == 300
    assert {"business", "checkin", "reviewer", "tip_by_business", "tip_by_user"} <= set(counts)
    sample = spark.read.parquet(str(tmp_path / "sample" / "fact"))
    users = spark.read.parquet(str(tmp_path / "sample" / "reviewer"))
    assert users.join(sample.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert (tmp_path / "sample" / "row_counts").exists()


def test_full_refresh_completes_and_resumes(spark, tiny, tmp_path):
    out = str(tmp_path / "all")
    first = {r["stage"]: (r["status"], r["output_rows"]) for r in jobs.full_refresh(spark, tiny, out).collect()}
    assert {s for s, _ in first.values()} == {"completed"}, first
    assert first["intake"][1] == 5 and first["curation"][1] == first["track_a"][1] > 0
    assert (tmp_path / "all" / "track_d" / "attempt-1" / "eval_summary" / "_SUCCESS").exists()
    second = {r["stage"]: (r["status"], r["output_rows"]) for r in jobs.full_refresh(spark, tiny, out).collect()}
    assert second == {k: ("reused", n) for k, (_, n) in first.items()}


def test_full_refresh_blocks_after_a_failure_and_sees_changed_input(spark, tiny, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    for name in ("ingest_lines", "photo", "photo_file", "business", "reviewer", "review", "tip", "checkin"):
        shutil.copyfile(os.path.join(tiny, f"{name}.parquet"), data / f"{name}.parquet")
    run = lambda: {r["stage"]: r["status"] for r in jobs.full_refresh(spark, str(data), str(tmp_path / "out"), max_loss=0.0).collect()}
    first = run()
    assert first == {"intake": "completed", "photo_intake": "completed", "curation": "failed", **{f"track_{t}": "blocked" for t in "abcde"}}
    os.utime(data / "photo.parquet", (1, 1))
    second = run()
    assert (second["intake"], second["photo_intake"]) == ("reused", "completed")
