"""Incremental intake: new delivery files are loaded once, finished files are not read again."""

from __future__ import annotations

import json

from ratewise.streaming.intake import start_intake


def _write(path, objs):
    with open(path, "w") as f:
        for o in objs:
            f.write((o if isinstance(o, str) else json.dumps(o)) + "\n")


def test_stream_loads_new_files_once(spark, tmp_path):
    landing, out, ckpt = tmp_path / "landing", tmp_path / "out", tmp_path / "ckpt"
    landing.mkdir()
    # Made-up deliveries, one with a broken line.
    tip = {"user_id": "u", "business_id": "b", "text": "ok", "date": "2020-01-02 03:04:05", "compliment_count": 1}
    _write(landing / "tip.json", [tip, tip, "{broken"])
    start_intake(spark, str(landing), str(out), str(ckpt)).awaitTermination()
    assert spark.read.parquet(str(out / "tip")).count() == 2
    audit = spark.read.parquet(str(out / "ingest_audit")).collect()
    assert [(r["file_name"], r["invalid_json_lines"], r["loaded_rows"]) for r in audit] == [("tip.json", 1, 2)]

    checkin = {"business_id": "b", "date": "2020-01-01 10:00:00"}
    _write(landing / "checkin-2020-02.json", [checkin])
    start_intake(spark, str(landing), str(out), str(ckpt)).awaitTermination()
    assert spark.read.parquet(str(out / "tip")).count() == 2          # the first file is not read again
    assert spark.read.parquet(str(out / "checkin")).count() == 1
