"""Jobs that carry a raw delivery into the stored reviews and on to the curated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import delivery as D
from ratewise.session import cut_lineage, run_folder
from ratewise.sources import intake as S
from ratewise.sources.sinks import parquet_sink, record_sink
from ratewise.sources.tables import Tables
from ratewise.streaming.reviews import follow_deliveries, latest_lines, merged_reviews


def _changes(t: Tables, out_dir: str) -> DataFrame:
    """The log of delivered reviews, after the stream has read all lines that are there."""
    follow_deliveries(t.spark, f"{t.root}/ingest_lines.parquet", out_dir).awaitTermination()
    return t.spark.read.parquet(f"{out_dir}/changes")


def review_delivery_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored review table after all delivered lines, one typed row per review.

    The delivery is read as a stream. A run with the ``out_dir`` of an earlier one goes on where that one stopped. There,
    ``changes`` has the delivered reviews and ``quarantine`` the lines that were not loaded, with the reason.
    """
    t = Tables(spark, data_dir)
    return merged_reviews(t.review, _changes(t, out_dir or run_folder(spark, "review_delivery_merge")))


def delivery_history_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curated reviews after a delivery with their star history, marked new, changed or unchanged.

    Businesses and members that the delivery names count as known. Besides the result (``curated_reviews``), the output folder
    gets ``rejected_deliveries`` (delivered reviews that aren't curated, with the reasons) and ``removed_reviews``.
    """
    t = Tables(spark, data_dir)
    out_dir = out_dir or run_folder(spark, "delivery_history_refresh")
    delivered = latest_lines(_changes(t, f"{out_dir}/delivery"))
    business_ids = D.known_ids(t.business, S.typed_entity(t.ingest_lines, "business.json"), "business_id")
    user_ids = D.known_ids(t.reviewer, S.typed_entity(t.ingest_lines, "user.json"), "user_id")
    versions = cut_lineage(D.review_versions(t.review, delivered, business_ids, user_ids))
    record_sink(D.rejected_deliveries(versions), f"{out_dir}/rejected_deliveries", "jsonl")
    parquet_sink(D.removed_reviews(versions), f"{out_dir}/removed_reviews")
    return parquet_sink(D.refreshed_history(versions), f"{out_dir}/curated_reviews")
