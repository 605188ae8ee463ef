"""Intake jobs: the raw NDJSON delivery audit and load, and the photo archive manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators.audits import GateFailure
from ratewise.session import cut_lineage, run_folder
from ratewise.sources import intake as S
from ratewise.sources.sinks import parquet_sink
from ratewise.sources.tables import Tables

# Where the photo archive lists its files: one '<photo_id>.jpg' per photo.
PHOTO_ARCHIVE_DIR = "file:/data/archive/photos"


def raw_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the raw delivery (see ``load_delivery``) and returns its audit: checked, invalid, incomplete and loaded lines per file."""
    return load_delivery(spark, data_dir, out_dir or run_folder(spark, "raw_ingest"))


def load_delivery(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes one typed table per entity file, the quarantined lines and the audit; returns the audit."""
    lines = Tables(spark, data_dir).ingest_lines
    for file_name, entity in S.ENTITY_FILES.items():
        parquet_sink(S.typed_entity(lines, file_name), f"{out_dir}/{entity}")
    parquet_sink(S.quarantine(lines), f"{out_dir}/quarantine")
    return parquet_sink(S.ingest_audit(lines), f"{out_dir}/ingest_audit")


def manifest_of(t: Tables, archive_dir: str = PHOTO_ARCHIVE_DIR) -> DataFrame:
    """The photo manifest of a folder."""
    return S.photo_manifest(t.photo, t.photo_file, archive_dir)


def photo_intake_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every photo row linked to the archive listing and classified usable, linked, unreadable or missing.

    Writes it as two tables (``photo_metadata`` and ``image_manifest``), the photos per status and reason (``photo_contract``, which
    fails on any other pair) and the record of counts (``photo_counts``) that a later verification compares.
    """
    out_dir = out_dir or run_folder(spark, "photo_intake_job")
    manifest = cut_lineage(manifest_of(Tables(spark, data_dir)))
    parquet_sink(S.photo_contract(manifest), f"{out_dir}/photo_contract")
    for name, columns in S.PHOTO_TABLES.items():
        parquet_sink(manifest.select(*columns), f"{out_dir}/{name}")
    parquet_sink(S.photo_counts(manifest, manifest), f"{out_dir}/photo_counts")
    return manifest


def verify_photo_intake(spark: SparkSession, intake_dir: str, out_dir: str) -> DataFrame:
    """Checks the tables that ``photo_intake_job`` wrote to ``intake_dir``; a failed check ends the job after the report is written."""
    metadata, manifest, recorded = (spark.read.parquet(f"{intake_dir}/{name}") for name in (*S.PHOTO_TABLES, "photo_counts"))
    checks = parquet_sink(S.photo_checks(metadata, manifest, recorded), f"{out_dir}/photo_checks")
    failed = sorted(r.check_name for r in checks.where("status = 'FAIL'").collect())
    if failed:
        raise GateFailure("the photo intake fails " + ", ".join(failed))
    # Fails on a status or reason outside the vocabulary.
    parquet_sink(S.photo_contract(manifest), f"{out_dir}/photo_contract")
    return checks


def photo_intake_verification(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs a photo intake, then verifies columns, row counts and recorded counters of the tables it wrote."""
    out_dir = out_dir or run_folder(spark, "photo_intake_verification")
    photo_intake_job(spark, data_dir, f"{out_dir}/intake")
    return verify_photo_intake(spark, f"{out_dir}/intake", f"{out_dir}/verification")


def photo_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photos per intake status and reason, zeros included."""
    return S.photo_contract(manifest_of(Tables(spark, data_dir)))


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, invalid and incomplete delivery lines with the reason each was not loaded."""
    return S.quarantine(Tables(spark, data_dir).ingest_lines)
