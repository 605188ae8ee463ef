"""The corpus pipeline: from raw documents to token ids for language-model training.

``STAGES`` names the steps in order. Each takes the session, the documents that the step before it kept and the data folder,
and returns documents with the same columns; the last one adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import byte_bpe, jaccard_join, line_dedup, quality_model, templates
from ratewise.llm.graph import saved, small_side
from ratewise.sources.tables import Tables

GOOD = 0.7


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose chance of good quality is below 0.7, as learned from the labelled ones."""
    labels = Tables(spark, sf_dir).read("labels").select("doc_id", F.col("quality").alias("label"))
    scores = quality_model.score_quality(docs, labels, F.lit(True))
    rejected = saved(scores.where(F.col("score") < GOOD).select("doc_id"))
    return docs.join(small_side(rejected), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line only where it first occurs."""
    return line_dedup.drop_repeated_lines(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = jaccard_join.jaccard_components(docs)
    others = saved(groups.where("doc_id <> component_id").select("doc_id"))
    return docs.join(small_side(others), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return templates.without_benchmark(docs, Tables(spark, sf_dir).read("benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return byte_bpe.encode_texts(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; what each keeps is written to the shared checkpoint folder."""
    docs = Tables(spark, sf_dir).read("documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
