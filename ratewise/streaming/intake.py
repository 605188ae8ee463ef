"""Incremental intake of NDJSON deliveries with Structured Streaming.

Delivery files land in a folder over time (``review.json``, ``review-2024-06-01.json``, ...; the part of the
name before the first '-' or '.' names the entity). A file-source stream picks up new files only, and its
checkpoint records which files are done, so a stopped run resumes without re-reading finished files. Each
micro-batch is audited and loaded with the same operators as the batch intake; its outputs go to folders
keyed by the batch id. A retried batch skips every output already committed (its ``_SUCCESS`` file exists)
and appends the others, so nothing written is ever deleted or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewise.sources import intake as S

# Entity file stem -> delivery file name the intake rules are written for.
STEMS = {name.split(".")[0]: name for name in S.ENTITY_FILES}


def delivery_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of (file_name, source_file, line) over the NDJSON files that land in ``landing_dir``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(landing_dir).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("source_file"))
    stem = F.regexp_extract(F.col("source_file"), r"^([A-Za-z_]+)", 1)
    mapping = F.create_map(*[x for k, v in STEMS.items() for x in (F.lit(k), F.lit(v))])
    return raw.select(F.element_at(mapping, stem).alias("file_name"), "source_file", "line")


def committed(spark: SparkSession, path: str) -> bool:
    """Whether an output was written to its end."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_once(df: DataFrame, path: str) -> None:
    """Writes a batch's output unless an earlier try of the batch has."""
    if not committed(df.sparkSession, path):
        df.write.mode("append").parquet(path)


def _load_batch(out_dir: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("file_name").isNotNull()).withColumn("line_number", F.lit(None).cast("long"))
        lines = lines.persist()
        try:
            for file_name, entity in S.ENTITY_FILES.items():
                write_once(S.typed_entity(lines, file_name), f"{out_dir}/{entity}/batch_id={batch_id}")
            write_once(S.ingest_audit(lines).withColumn("batch_id", F.lit(batch_id)), f"{out_dir}/ingest_audit/batch_id={batch_id}")
            write_once(S.quarantine(lines.drop("source_file")), f"{out_dir}/quarantine/batch_id={batch_id}")
        finally:
            lines.unpersist()
    return load


def start_intake(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, once: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the intake stream; with ``once`` it processes every file present and stops (available-now)."""
    writer = delivery_lines(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(_load_batch(out_dir))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
