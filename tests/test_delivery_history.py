"""The refresh after a delivery against a full recomputation of both states."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from ratewise.operators import curate, history
from ratewise.plans import delivery
from ratewise.sources import intake
from ratewise.sources.tables import Tables
from ratewise.streaming.reviews import CURRENT_REVIEWS_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_merge_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(delivery.review_delivery_merge(spark, data_dir), duck(data_dir), CURRENT_REVIEWS_SQL)


def with_ids(table, lines, file_name, key):
    """The stored table and an otherwise empty row for each delivered id that it lacks."""
    more = intake.typed_entity(lines, file_name).select(key).where(F.col(key).isNotNull()).distinct().join(table, key, "left_anti")
    return table.unionByName(more, allowMissingColumns=True)


def plain(rows):
    return {r["review_id"]: tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows}


def made_delivery(spark, stored, folder):
    """A data folder with the stored tables and a made-up delivery: changed, moved, new and incomplete reviews, missing ids."""
    for name in ("business", "reviewer", "review"):
        stored.read(name).write.parquet(f"{folder}/{name}.parquet")
    reviews = [r.asDict() for r in stored.review.where("date is not null and stars is not null").dropDuplicates(["review_id"]).orderBy("review_id").limit(60).collect()]
    orphans = stored.review.join(stored.business, "business_id", "left_anti").select("business_id").distinct().collect()
    lines = [{"review_id": f"new{k}", **{c: r[c] for c in ("user_id", "business_id", "useful")}, "stars": 3.0, "text": "x", "date": str(r["date"])[:19]} for k, r in enumerate(reviews[:20])]
    for k, r in enumerate(reviews[20:]):
        changed = [{"stars": 6.0 - r["stars"]}, {"business_id": reviews[0]["business_id"]}, {"business_id": "nowhere"}, {"text": "only the text"}, {"stars": None, "user_id": "no one"}][k % 5]
        lines.append({c: r[c] for c in ("review_id", "user_id", "business_id", "stars", "useful", "text")} | {"date": str(r["date"])[:19]} | changed)
    found = [{"business_id": r.business_id, **dict.fromkeys(["name", "city", "state", "stars", "review_count", "is_open", "categories"])} for r in orphans]
    rows = [("review.json", k, json.dumps(x)) for k, x in enumerate(lines)] + [("business.json", k, json.dumps(x)) for k, x in enumerate(found)]
    spark.createDataFrame(rows, "file_name string, line_number long, line string").write.parquet(f"{folder}/ingest_lines.parquet")


@pytest.mark.parametrize("made", [False, True])
def test_refresh_equals_full_recomputation(spark, data_root, made, tmp_path):
    data_dir, out = f"{data_root}/odd", str(tmp_path / "out")
    if made:
        made_delivery(spark, Tables(spark, data_dir), tmp_path / "data")
        data_dir = str(tmp_path / "data")
    t = Tables(spark, data_dir)

    def curated(review, business, reviewer):
        fact = curate.review_fact(review, business, reviewer)
        stars = fact.select("review_id", "review_stars")
        full = history.rating_history(fact).join(stars, "review_id")
        return plain(full.select("review_id", "user_id", "business_id", "review_stars", "review_date", *history.HISTORY_COLUMNS).collect())

    before = curated(t.review, t.business, t.reviewer)
    business, reviewer = with_ids(t.business, t.ingest_lines, "business.json", "business_id"), with_ids(t.reviewer, t.ingest_lines, "user.json", "user_id")
    merged = delivery.review_delivery_merge(spark, data_dir)
    after = curated(merged, business, reviewer)
    expected = {k: (*v, "new" if k not in before else "unchanged" if v == before[k] else "changed") for k, v in after.items()}
    found = plain(delivery.delivery_history_refresh(spark, data_dir, out).collect())
    assert found == expected
    assert not made or {v[-1] for v in found.values()} == {"new", "changed", "unchanged"}
    assert {r.review_id for r in spark.read.parquet(f"{out}/removed_reviews").collect()} == set(before) - set(after)
    delivered = {r.review_id for r in spark.read.parquet(f"{out}/delivery/changes").collect()}
    reasons = {r.review_id: r.missing_reason for r in curate.review_orphans(merged, business, reviewer).collect() if r.review_id in delivered}
    written = spark.read.schema("review_id string, missing_reason string").json(f"{out}/rejected_deliveries")
    assert {r.review_id: r.missing_reason for r in written.collect()} == reasons
