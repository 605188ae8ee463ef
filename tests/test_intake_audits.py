"""Raw intake, photo manifest, banned columns, claim scan, guarded export and the findings gate."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from support import rows
from ratewise.operators import audits as G
from ratewise.sources import intake as S
from ratewise.sources.sinks import BannedColumnError, guard_columns, guarded_sink


def _expected_audit(path):
    t = pq.read_table(path).to_pandas()
    out = {}
    for fn, g in t.groupby("file_name"):
        checked = inv = miss = loaded = 0
        extra = set()
        cols = {c for c, _ in S.ENTITY_SCHEMAS[S.ENTITY_FILES[fn]]}
        for line in g.line:
            if not line.strip():
                continue
            checked += 1
            try:
                obj = json.loads(line)
            except ValueError:
                inv += 1
                continue
            if not isinstance(obj, dict):
                inv += 1
                continue
            extra |= set(obj) - cols
            if set(S.REQUIRED_KEYS[fn]) - set(obj):
                miss += 1
            else:
                loaded += 1
        out[fn] = (checked, inv, miss, ", ".join(sorted(extra)), loaded)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_audit_matches_line_by_line_parse(spark, data_root, folder):
    path = os.path.join(data_root, folder, "ingest_lines.parquet")
    got = {r[0]: tuple(r[1:6]) for r in S.ingest_audit(spark.read.parquet(path)).collect()}
    assert got == _expected_audit(path)


def test_typed_load_and_quarantine(spark):
    # Made-up delivery lines, including broken ones.
    lines = spark.createDataFrame([
        ("tip.json", 1, '{"user_id": "u", "business_id": "b", "text": "hi", "date": "2020-01-02 03:04:05", "compliment_count": 2, "x": 1}'),
        ("tip.json", 2, '{"user_id": "u", "business_id": "b", "text": "hi"}'),
        ("tip.json", 3, '["not", "an", "object"]'),
        ("tip.json", 4, '{"user_id": "u", "busi'),
        ("tip.json", 5, "   "),
    ], "file_name string, line_number long, line string")
    typed = S.typed_entity(lines, "tip.json").collect()
    assert len(typed) == 1 and typed[0]["compliment_count"] == 2 and typed[0]["date"].second == 5
    assert list(S.typed_entity(lines, "tip.json").columns) == [c for c, _ in S.ENTITY_SCHEMAS["tip"]]
    q = dict(rows(S.quarantine(lines), "line_number", "reason"))
    assert q == {2: "missing_keys:date,compliment_count", 3: "invalid_json", 4: "invalid_json", 5: "blank"}
    audit = S.ingest_audit(lines).first()
    assert (audit["lines_checked"], audit["invalid_json_lines"], audit["missing_key_lines"], audit["loaded_rows"]) == (4, 2, 1, 1)
    assert audit["extra_keys_observed"] == "x" and audit["status"] == "WARN"


def test_photo_manifest_rules_and_contract(spark):
    photo = spark.createDataFrame([(" p1 ", "b", None, "Food"), ("p2", "b", "", ""), ("p3", "b", "", "x"), ("  ", "b", "", "x"), ("p4", "b", "", "")],
                                  "photo_id string, business_id string, caption string, label string")
    files = spark.createDataFrame([("file:/arch/p1.jpg", 5), ("file:/arch/p2.jpg", 9), ("file:/arch/p3.jpg", 0)], "path string, length long")
    m = {r["photo_id"]: r for r in S.photo_manifest(photo, files, "file:/arch").collect()}
    assert (m["p1"]["image_status"], m["p1"]["caption"], m["p1"]["label"]) == ("usable", "", "Food")
    assert m["p2"]["reason_code"] == "linked" and m["p3"]["reason_code"] == "image_unreadable"
    assert m["p4"]["reason_code"] == "image_file_missing" and (m[""]["reason_code"], m[""]["image_path"]) == ("metadata_missing_keys", "")
    counts = dict(((a, b), c) for a, b, c in rows(S.photo_contract(S.photo_manifest(photo, files, "file:/arch"))))
    assert len(counts) == 6 and sum(counts.values()) == 5 and counts[("missing", "archive_missing")] == 0
    gone = {r["reason_code"] for r in S.photo_manifest(photo, None, "file:/arch").collect()}
    assert gone == {"archive_missing", "metadata_missing_keys"}


def test_banned_columns_and_guard(spark, tmp_path):
    df = spark.createDataFrame([("r", "x", 1)], "review_id string, Text string, funny long")
    found = {(r["policy"], r["table_name"]): (r["banned_found"], r["status"]) for r in G.banned_column_audit(
        spark, [("B", "t", df), ("A", "t", df), ("C", "missing", None)]).collect()}
    assert found[("B", "t")] == ("funny,text", "FAIL") and found[("A", "t")] == ("text", "FAIL")
    assert found[("C", "missing")][1] == "FAIL"
    with pytest.raises(BannedColumnError):
        guarded_sink(df, str(tmp_path / "refused"))
    assert not (tmp_path / "refused").exists()
    assert guard_columns(df, drop=True).columns == ["review_id", "funny"]


def test_claim_scan(spark):
    # Made-up texts that make forbidden claims.
    docs = spark.createDataFrame([("d1", "We PREDICT   future usefulness"), ("d2", "vote\ntrend"), ("d3", "votes trend up"), ("d4", None)],
                                 "document_id string, text string")
    got = rows(G.claim_scan(docs), "document_id", "pattern_name")
    assert got == [("d1", "future_prediction_claim"), ("d1", "future_usefulness_claim"), ("d3", "vote_trend_claim")]
    clean = G.claim_scan(docs.where("document_id = 'd4'")).collect()
    assert [(r["document_id"], r["pattern_name"], r["status"]) for r in clean] == [(None, "no_claims", "PASS")]


def test_findings_gate(spark):
    findings = spark.createDataFrame([("B", "x", "FAIL"), ("B", "y", "WARN"), ("A", "z", "FAIL"), ("D", "w", "PASS")],
                                     "track string, finding_name string, status string")
    gate = G.findings_gate(findings)
    got = {r["track"]: r for r in gate.collect()}
    assert got["B"]["hard"] and not got["B"]["passed"] and got["B"]["failing_findings"] == "x"
    assert not got["A"]["hard"] and got["D"]["passed"]
    with pytest.raises(G.GateFailure):
        G.enforce_gate(gate)
    G.enforce_gate(gate.where("track <> 'B'"))


def test_read_entity_json_renames_and_casts(spark, tmp_path):
    path = tmp_path / "user.json"
    # Made-up member records in the platform's export layout.
    path.write_text('{"user_id": "u1", "name": "Ana", "review_count": 3, "joined_at": "2019-04-20 08:00:00", "extra": 1}\n'
                    '{"user_id": "u2", "name": "Bo", "review_count": 0}\n')
    df = S.read_entity_json(spark, str(path), "reviewer", {"joined_at": "member_since"})
    got = {r["user_id"]: r for r in df.collect()}
    assert df.columns == [c for c, _ in S.ENTITY_SCHEMAS["reviewer"]]
    assert got["u1"]["member_since"].year == 2019 and got["u1"]["review_count"] == 3 and got["u2"]["member_since"] is None


def test_photo_metadata_lines(spark):
    lines = spark.createDataFrame([('{"photo_id": " p1 ", "business_id": "b", "label": null}',), ("  ",)], "line string")
    assert rows(S.photo_metadata(lines)) == [("p1", "b", "", "")]
    broken = spark.createDataFrame([("[1, 2]",)], "line string")
    with pytest.raises(Exception):
        S.photo_metadata(broken).collect()


def test_sinks_never_replace_existing_outputs(spark, tmp_path):
    from ratewise.sources.sinks import parquet_sink
    target = str(tmp_path / "out")
    parquet_sink(spark.createDataFrame([(1,)], "x int"), target)
    with pytest.raises(Exception):
        parquet_sink(spark.createDataFrame([(2,)], "x int"), target)
    assert [r["x"] for r in spark.read.parquet(target).collect()] == [1]


def test_text_after_an_object_is_invalid(spark):
    from ratewise.sources.intake import ingest_audit

    good = '{"user_id":"u","business_id":"b","text":"t","date":"2020-01-01 00:00:00","compliment_count":1}'
    lines = [good, good + " x", good + good, good + " ,", good + "}", good + "]", f"[{good}]", good + "  "]
    data = [("tip.json", n, line) for n, line in enumerate(lines)] + [("user.json", 1, " "), ("user.json", 2, "")]
    found = {r.file_name: r for r in ingest_audit(spark.createDataFrame(data, "file_name string, line_number long, line string")).collect()}
    assert (found["tip.json"].lines_checked, found["tip.json"].invalid_json_lines, found["tip.json"].loaded_rows) == (8, 6, 2)
    assert (found["user.json"].lines_checked, found["user.json"].status) == (0, "PASS")


def test_photo_intake_is_verified(spark, small_dir, tmp_path):
    from ratewise.plans import intake

    checks = intake.photo_intake_verification(spark, small_dir, str(tmp_path / "run")).collect()
    assert len(checks) == 12 and {r.status for r in checks} == {"PASS"} and all(r.expected == r.actual for r in checks)
    done = str(tmp_path / "run/intake")
    manifest = spark.read.parquet(f"{done}/image_manifest")
    lost = tmp_path / "lost"
    # A copy of the intake that lacks one usable photo and has its columns in another order.
    manifest.subtract(manifest.where("image_status = 'usable'").limit(1)).select("business_id", "photo_id", "image_path", "image_status", "reason_code").write.parquet(f"{lost}/image_manifest")
    for name in ("photo_metadata", "photo_counts"):
        spark.read.parquet(f"{done}/{name}").write.parquet(f"{lost}/{name}")
    with pytest.raises(G.GateFailure):
        intake.verify_photo_intake(spark, str(lost), str(tmp_path / "report"))
    failed = {r.check_name for r in spark.read.parquet(str(tmp_path / "report/photo_checks")).where("status = 'FAIL'").collect()}
    assert {"image_manifest_columns", "image_manifest_rows", "status:usable"} <= failed and "photo_metadata_rows" not in failed
