"""Leakage and privacy audits: banned output columns, forbidden temporal claims in texts, and the findings
gate that decides whether a track may publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names each track may not publish, compared case-insensitively.
BANNED_BY_POLICY = {
    "A": ["stars", "review_count", "is_open", "average_stars", "fans", "elite", "text"],
    "B": ["funny", "cool", "text", "review_text", "raw_text", "full_text"],
    "C": ["text", "review_text", "raw_text"],
    "D": ["stars", "review_count", "is_open", "average_stars", "fans", "elite", "text", "review_text", "raw_text"],
    "E": ["text", "review_text", "raw_text", "gender", "race", "income", "ethnicity", "nationality"],
}

# Forbidden claims about future usefulness or vote growth: (name, case-insensitive pattern).
CLAIM_PATTERNS = [
    ("future_prediction_claim", r"predict\s+future"),
    ("vote_growth_claim", r"vote\s+growth"),
    ("future_usefulness_claim", r"future\s+useful(ness)?"),
    ("temporal_target_claim", r"temporal\s+target"),
    ("vote_trend_claim", r"vote.*(trajectory|trend|accumulate)"),
    ("usefulness_at_time_claim", r"usefulness.at.time"),
    ("vote_reconstruction_claim", r"reconstruct.*(vote|useful)"),
]

# Tracks whose gate stops the job on a FAIL.
HARD_TRACKS = ("B", "D")


class GateFailure(RuntimeError):
    """A hard findings gate failed."""


def banned_column_audit(spark: SparkSession, tables: list[tuple[str, str, DataFrame | None]]) -> DataFrame:
    """One finding per (policy, table): the banned names present, in lower case and sorted; a missing table is a FAIL.

    Only column names are inspected, so no table is scanned.
    """
    rows = []
    for policy, name, df in tables:
        if df is None:
            rows.append((policy, name, "<missing table>", "FAIL"))
            continue
        banned = {b.lower() for b in BANNED_BY_POLICY[policy]}
        found = sorted({c.lower() for c in df.columns} & banned)
        rows.append((policy, name, ",".join(found), "FAIL" if found else "PASS"))
    return spark.createDataFrame(rows, "policy string, table_name string, banned_found string, status string")


def claim_scan(docs: DataFrame, id_col: str = "document_id", text_col: str = "text",
               patterns: list[tuple[str, str]] = CLAIM_PATTERNS) -> DataFrame:
    """One FAIL per document and matching pattern, or a single PASS row 'no_claims' when nothing matches.

    Patterns are case-insensitive and '.' stops at a line feed; NULL text matches nothing. Repeated documents are
    removed from the findings, so no text is shuffled.
    """
    t = F.col(text_col)
    hits = F.filter(
        F.array(*[F.when(t.rlike(f"(?idU){p}"), F.lit(name)) for name, p in patterns]), lambda x: x.isNotNull()
    )
    found = docs.select(F.col(id_col).alias("document_id"), F.explode(hits).alias("pattern_name")).distinct().withColumn("status", F.lit("FAIL"))
    none = found.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0).select(
        F.lit(None).cast("string").alias("document_id"), F.lit("no_claims").alias("pattern_name"), F.lit("PASS").alias("status")
    )
    return found.unionByName(none)


def findings_gate(findings: DataFrame) -> DataFrame:
    """Per track: FAIL and WARN counts, the failing finding names and whether the track may publish."""
    out = findings.groupBy("track").agg(
        F.count_if(F.col("status") == "FAIL").alias("fail_count"),
        F.count_if(F.col("status") == "WARN").alias("warn_count"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("status") == "FAIL", F.col("finding_name")))), ", ").alias("failing_findings"),
    )
    return out.select("track", "fail_count", "warn_count", "failing_findings", F.col("track").isin(*HARD_TRACKS).alias("hard"),
                      (F.col("fail_count") == 0).alias("passed"))


def enforce_gate(gate: DataFrame) -> None:
    """Raises :class:`GateFailure` when a hard track failed; the gate table is a few rows."""
    bad = gate.where(F.col("hard") & ~F.col("passed")).select("track", "failing_findings").collect()
    if bad:
        raise GateFailure("; ".join(f"track {r['track']}: {r['failing_findings']}" for r in bad))


def as_findings(df: DataFrame, track: str, name: F.Column) -> DataFrame:
    """Audit rows as (track, finding_name, status) findings."""
    return df.select(F.lit(track).alias("track"), name.alias("finding_name"), F.col("status"))

# Forbidden claims in distinct review texts, as independent SQL (DuckDB dialect).
CLAIM_SCAN_SQL = """
WITH docs AS (SELECT review_id AS document_id, any_value(text) AS text FROM review GROUP BY review_id),
pats AS (SELECT * FROM (VALUES """ + ", ".join(f"('{n}', '(?i){p}')" for n, p in CLAIM_PATTERNS) + """) v(pattern_name, pattern)),
hits AS (SELECT d.document_id, p.pattern_name, 'FAIL' AS status FROM docs d JOIN pats p ON regexp_matches(d.text, p.pattern))
SELECT * FROM hits
UNION ALL SELECT NULL, 'no_claims', 'PASS' WHERE NOT EXISTS (SELECT 1 FROM hits)
"""
