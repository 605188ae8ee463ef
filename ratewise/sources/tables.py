"""Reading the raw entity tables.

A data folder holds one Parquet file (or folder) per table: ``business``, ``reviewer``, ``review``, ``tip``,
``checkin``, ``photo``, ``photo_file`` and ``ingest_lines``. Reads are lazy, so the parquet scan only
receives the columns and filters the later operators ask for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

ENTITY_TABLES = ("business", "reviewer", "review", "tip", "checkin", "photo", "photo_file", "ingest_lines")


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, folder).review``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._shared: dict[str, DataFrame] = {}

    def shared(self, name: str, build) -> DataFrame:
        """A derived table that several branches of one job read, built once and kept for this folder."""
        if name not in self._shared:
            self._shared[name] = build()
        return self._shared[name]

    def has(self, name: str) -> bool:
        """Whether ``shared`` holds a table of this name."""
        return name in self._shared

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in ENTITY_TABLES:
            return self.read(name)
        raise AttributeError(name)


def scan(spark: SparkSession, path: str, columns: list[str] | None = None, predicate: Column | None = None) -> DataFrame:
    """A Parquet scan with an optional projection and filter, both pushed into the reader by Catalyst.

    A missing path raises at once rather than at the first action.
    """
    df = spark.read.parquet(path)
    if predicate is not None:
        df = df.where(predicate)
    if columns is not None:
        df = df.select(*columns)
    return df


def distinct_reviews(review: DataFrame) -> DataFrame:
    """Reviews with repeated deliveries removed; copies share a review_id and are identical, so one is kept."""
    return review.dropDuplicates(["review_id"])
