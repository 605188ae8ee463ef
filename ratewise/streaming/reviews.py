"""The stored review table kept current from a stream of raw delivery lines.

Each micro-batch reduces its lines to one typed row per review, the one with the highest line number, and adds these rows to
a log of changes keyed by the batch id. The current table is the stored one with the highest line of the whole log in place
of each delivered review. So it doesn't matter in which batches, in which order or how often lines arrive, and a batch that
is tried again after a stop writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewise.sources import intake as S
from ratewise.sources.tables import distinct_reviews
from ratewise.streaming.intake import write_once

REVIEW_FILE = "review.json"
COLUMNS = [name for name, _ in S.ENTITY_SCHEMAS["review"]]
LINES_SCHEMA = "file_name string, line_number long, line string"


def latest_lines(changes: DataFrame) -> DataFrame:
    """The row with the highest line_number of each review."""
    others = [c for c in COLUMNS if c != "review_id"]
    newest = changes.groupBy("review_id").agg(F.max(F.struct("line_number", *others)).alias("_r"))
    return newest.select("_r.line_number", "review_id", *[F.col(f"_r.{c}").alias(c) for c in others])


def delivered_reviews(lines: DataFrame) -> DataFrame:
    """The newest loadable line of each review in ``lines``, typed, with its line_number; lines without a review_id don't count."""
    return latest_lines(S.typed_entity(lines, REVIEW_FILE, numbered=True).where(F.col("review_id").isNotNull()))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Review lines that are not loaded: file_name, line_number, line and the reason."""
    lines = lines.where(F.col("file_name") == REVIEW_FILE)
    complete = S.classify_lines(lines).where(F.col("is_object") & (F.size("missing_keys") == 0))
    nameless = complete.where(F.col("obj")["review_id"].isNull()).select("file_name", "line_number", "line", F.lit("null_review_id").alias("reason"))
    return S.quarantine(lines).unionByName(nameless)


def _follow(out_dir: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        write_once(delivered_reviews(batch), f"{out_dir}/changes/batch_id={batch_id}")
        write_once(rejected_lines(batch), f"{out_dir}/quarantine/batch_id={batch_id}")

    return load


def follow_deliveries(spark: SparkSession, lines_path: str, out_dir: str, once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follows a Parquet table of delivery lines (file_name, line_number, line), from where the last run with ``out_dir`` stopped.

    Writes ``out_dir/changes`` and ``out_dir/quarantine``. With ``once`` the stream ends when all present files are done.
    """
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream reads a table that is a single file only if a pattern names it.
    folder, name = lines_path.rstrip("/").rsplit("/", 1)
    writer = reader.parquet(f"{folder}/{{{name}}}").writeStream.foreachBatch(_follow(out_dir)).option("checkpointLocation", f"{out_dir}/progress")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def merged_reviews(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The current review table: ``stored`` with repeated rows once and delivered reviews replaced or added.

    ``changes`` may hold several lines of a review. Texts of stored reviews are shuffled only where a review_id occurs twice;
    all others stay in the partition that read them if the touched ids fit a broadcast.
    """
    newest = latest_lines(changes).select(COLUMNS)
    repeated = stored.groupBy("review_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("review_id")
    changed = changes.select("review_id").distinct()
    once = stored.select(COLUMNS).join(repeated.unionByName(changed).distinct(), "review_id", "left_anti")
    copies = stored.select(COLUMNS).join(repeated, "review_id", "left_semi").join(changed, "review_id", "left_anti")
    return once.unionByName(distinct_reviews(copies)).unionByName(newest)


# The review table after all delivered lines (DuckDB dialect), over the review and ingest_lines tables.
CURRENT_REVIEWS_SQL = "WITH " + S.INGEST_LINES_CTE + """, delivered AS (
    SELECT line ->> '$.review_id' AS review_id, line ->> '$.user_id' AS user_id, line ->> '$.business_id' AS business_id,
           (line ->> '$.stars')::DOUBLE AS stars, (line ->> '$.useful')::BIGINT AS useful, (line ->> '$.funny')::BIGINT AS funny,
           (line ->> '$.cool')::BIGINT AS cool, line ->> '$.text' AS text, (line ->> '$.date')::TIMESTAMP AS date,
           row_number() OVER (PARTITION BY line ->> '$.review_id' ORDER BY line_number DESC) AS newest
    FROM (SELECT * FROM classified WHERE file_name = 'review.json' AND is_object AND len(missing) = 0)
)
SELECT * EXCLUDE (newest) FROM delivered WHERE newest = 1 AND review_id IS NOT NULL
UNION ALL
SELECT DISTINCT * FROM review WHERE review_id NOT IN (SELECT review_id FROM delivered WHERE review_id IS NOT NULL)
"""
