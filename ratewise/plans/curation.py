"""Curation jobs: each reads the raw tables of a data folder and returns one result DataFrame.

``review_fact_build`` is the full curation job: it writes the fact and its side tables, gated on row loss
and entity quality. The other functions return one of those tables on its own.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import curate
from ratewise.sources.sinks import parquet_sink, record_sink
from ratewise.session import cut_lineage, run_folder
from ratewise.sources.tables import Tables

log = logging.getLogger(__name__)


def fact_of(t: Tables) -> DataFrame:
    """The curated fact of a data folder, as a plan: a job reads only the columns that it uses, and text only if it needs it."""
    return curate.review_fact(t.review, t.business, t.reviewer)


def saved_fact_of(t: Tables, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The curated fact, written once to the checkpoint folder, for tracks that read it in many branches.

    Without the cut, each branch would read reviews, drop repeats and join businesses and reviewers again. A track names the
    ``columns`` that it reads, so that no others are scanned (text for its lengths, above all) or written.
    """
    if columns is None or t.has("fact"):
        return t.shared("fact", lambda: cut_lineage(fact_of(t)))
    return t.shared(f"fact {columns}", lambda: cut_lineage(fact_of(t).select(*columns)))


def review_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated review fact: one row per distinct review with a known business and reviewer."""
    return fact_of(Tables(spark, data_dir))


def review_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews the fact drops, with every reason that applies."""
    t = Tables(spark, data_dir)
    return curate.review_orphans(t.review, t.business, t.reviewer)


def row_loss(spark: SparkSession, data_dir: str, max_loss: float = 0.001) -> DataFrame:
    """Raw, kept and dropped review counts and the loss gate of the fact export."""
    t = Tables(spark, data_dir)
    return curate.row_loss(t.review, fact_of(t), max_loss)


def checkin_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid check-in stamp."""
    return curate.checkin_expand(Tables(spark, data_dir).checkin)


def checkin_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in tokens that are not valid timestamps."""
    return curate.checkin_rejects(Tables(spark, data_dir).checkin)


def snapshot_reference(spark: SparkSession, data_dir: str, release_tag: str = "current") -> DataFrame:
    """The snapshot date of the data set with its release tag."""
    t = Tables(spark, data_dir)
    return curate.snapshot_reference(t.review, t.tip, release_tag)


def entity_tables(t: Tables) -> dict[str, DataFrame]:
    """The five entity tables of a folder by name."""
    return {"business": t.business, "reviewer": t.reviewer, "review": t.review, "tip": t.tip, "checkin": t.checkin}


def entity_quality(spark: SparkSession, data_dir: str, max_null: float = 0.01) -> DataFrame:
    """Row counts, key null rates and date ranges per entity table."""
    return curate.entity_quality(entity_tables(Tables(spark, data_dir)), max_null)


def text_sample(spark: SparkSession, data_dir: str, n: int | None = 100000, seed: int = 42) -> DataFrame:
    """A repeatable seeded sample of curated reviews with non-blank text."""
    t = Tables(spark, data_dir)
    return curate.text_sample(t.review, fact_of(t), n, seed)


def business_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary category, price range, attribute count and listed hours per business."""
    return curate.business_attributes(Tables(spark, data_dir).business)


def write_stratified_sample(spark: SparkSession, data_dir: str, out_dir: str, n: int = 20000, seed: int = 42) -> DataFrame:
    """Writes the sampled fact, every entity table cut to it, and the row count of each written table; returns the sampled fact."""
    t = Tables(spark, data_dir)
    sample = parquet_sink(curate.stratified_sample(fact_of(t), n, seed), f"{out_dir}/fact")
    written = {"fact": sample}
    for name, df in curate.sample_closure(sample, entity_tables(t)).items():
        written[name] = parquet_sink(df, f"{out_dir}/{name}")
    record_sink(curate.row_counts(written), f"{out_dir}/row_counts", "csv")
    return sample


def stratified_review_sample(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 20000, seed: int = 42) -> DataFrame:
    """A repeatable stratified sample of curated reviews by year and star value, written with the entity rows that belong to it."""
    sample = write_stratified_sample(spark, data_dir, out_dir or run_folder(spark, "stratified_review_sample"), n, seed)
    return sample.select("review_id", "user_id", "business_id", "review_stars", "review_date", "review_year")


class GateFailure(RuntimeError):
    """A quality gate failed; the outputs it guards were not written."""


def review_fact_build(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_loss: float = 0.001,
                      release_tag: str = "current") -> DataFrame:
    """The curation job. Returns the fact; with ``out_dir`` it also writes:

    ``fact`` (only if the row-loss gate passes), ``review_orphans`` (JSON Lines), ``row_loss``,
    ``snapshot_reference``, ``checkin_expanded``, ``checkin_rejects`` and ``entity_quality``. A FAIL of the
    loss gate or of entity quality ends the job with :class:`GateFailure` after the findings are written.
    """
    t = Tables(spark, data_dir)
    fact = fact_of(t)
    if out_dir is None:
        return fact
    quality = parquet_sink(curate.entity_quality(entity_tables(t)), f"{out_dir}/entity_quality")
    loss = parquet_sink(curate.row_loss(t.review, fact, max_loss), f"{out_dir}/row_loss")
    record_sink(curate.review_orphans(t.review, t.business, t.reviewer), f"{out_dir}/review_orphans", "jsonl")
    parquet_sink(curate.checked_snapshot(curate.snapshot_reference(t.review, t.tip, release_tag)), f"{out_dir}/snapshot_reference")
    parquet_sink(curate.checkin_expand(t.checkin), f"{out_dir}/checkin_expanded")
    parquet_sink(curate.checkin_rejects(t.checkin), f"{out_dir}/checkin_rejects")
    loss_status = loss.select("status").first()["status"]
    if loss_status == "FAIL":
        raise GateFailure("row-loss gate failed; the fact was not written")
    written = parquet_sink(fact, f"{out_dir}/fact")
    failing = [r["table_name"] + "." + r["key_column"] for r in quality.where(F.col("status") == "FAIL").collect()]
    if failing:
        raise GateFailure("entity quality failed for " + ", ".join(sorted(failing)))
    return written
