"""Reviews kept current from delivery lines: any split, order and repetition of lines gives the same table."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from ratewise.streaming.reviews import COLUMNS, LINES_SCHEMA, follow_deliveries, merged_reviews
from support import rows

STORED = [
    ("r1", "u1", "b1", 5.0, 1, 2, 3, "stored", dt.datetime(2020, 1, 1)), ("r1", "u1", "b1", 5.0, 1, 2, 3, "stored", dt.datetime(2020, 1, 1)),
    ("r2", "u2", "b1", 4.0, 0, 0, 0, "kept", dt.datetime(2020, 1, 2)), ("r3", "u2", "b2", 1.0, 0, 0, 0, None, None), ("r3", "u2", "b2", 1.0, 0, 0, 0, None, None),
]


def line(review_id, text, **changed):
    """A made-up delivery line."""
    return json.dumps({"review_id": review_id, "user_id": "u9", "business_id": "b9", "stars": 2.0, "useful": 7, "text": text,
                       "date": "2021-05-06 07:08:09"} | changed)


LINES = [
    ("review.json", 1, line("r1", "older")), ("review.json", 2, line("r4", "new", cool=3, extra=1)), ("review.json", 3, "{broken"),
    ("review.json", 4, line("r1", "newest é\n")), ("review.json", 5, " "), ("review.json", 6, line(None, "nameless")),
    ("review.json", 7, '{"review_id": "r2"}'), ("tip.json", 8, line("r2", "not a review")), ("review.json", 9, line("R2", "another id", date=None)),
]


@pytest.fixture
def stored(spark):
    kinds = "review_id string, user_id string, business_id string, stars double, useful long, funny long, cool long, text string, date timestamp_ntz"
    return spark.createDataFrame(STORED, kinds)


def deliver(spark, folder, lines):
    spark.createDataFrame(lines, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def expected():
    when = dt.datetime(2021, 5, 6, 7, 8, 9)
    return sorted([("R2", "another id", None, 7, None), ("r1", "newest é\n", None, 7, when), ("r2", "kept", 0, 0, dt.datetime(2020, 1, 2)),
                   ("r3", None, 0, 0, None), ("r4", "new", 3, 7, when)])


def test_order_split_and_repeats_do_not_matter(spark, tmp_path, stored):
    for seed in range(3):
        lines = LINES + LINES[:4] * (seed > 0)
        random.Random(seed).shuffle(lines)
        landing, out = tmp_path / f"lines{seed}", str(tmp_path / f"out{seed}")
        for k in range(0, len(lines), 5):
            deliver(spark, landing, lines[k : k + 5])
        follow_deliveries(spark, str(landing), out, max_files_per_trigger=1).awaitTermination()
        merged = merged_reviews(stored, spark.read.parquet(f"{out}/changes"))
        assert merged.columns == COLUMNS
        assert rows(merged, "review_id", "text", "cool", "useful", "date") == expected()
        reasons = spark.read.parquet(f"{out}/quarantine").select("line_number", "reason").distinct()
        assert rows(reasons) == [(3, "invalid_json"), (5, "blank"), (6, "null_review_id"), (7, "missing_keys:user_id,business_id,stars,date,text,useful")]


def test_a_stopped_run_goes_on(spark, tmp_path, stored):
    landing, out = tmp_path / "lines", str(tmp_path / "out")
    deliver(spark, landing, LINES[3:])
    follow_deliveries(spark, str(landing), out).awaitTermination()
    changes = spark.read.parquet(f"{out}/changes")
    assert changes.count() == 2
    deliver(spark, landing, LINES[:3])
    follow_deliveries(spark, str(landing), out).awaitTermination()
    changes = spark.read.parquet(f"{out}/changes")
    assert changes.count() == 4 and changes.select("batch_id").distinct().count() == 2
    assert rows(merged_reviews(stored, changes), "review_id", "text", "cool", "useful", "date") == expected()
