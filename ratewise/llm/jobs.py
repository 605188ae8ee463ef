"""Registered jobs on the text tables of a data folder, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import byte_bpe, compression_rules, context_tree, embedding_groups, jaccard_join, language_spans, line_dedup, quality_model, secret_formats, templates, token_shards, vector_codes
from ratewise.sources.tables import Tables


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its number of 5-word shingles and its group of near copies (Jaccard 0.75 or more)."""
    return jaccard_join.jaccard_components(Tables(spark, folder).read("documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document under a byte-level context tree, beside a single-token baseline.

    A fifth of the documents, chosen by the hash of their id, is held out of training.
    """
    docs = Tables(spark, folder).read("documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = context_tree.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document, learned from four fifths of them chosen by the hash of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language_spans.label_languages(Tables(spark, folder).read("documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, and whether it reaches 0.7.

    A quarter of the documents, chosen by the hash of their id, is held out of training.
    """
    tables = Tables(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = tables.read("labels").select("doc_id", F.col("quality").alias("label"))
    scores = quality_model.score_quality(tables.read("documents"), labels, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of each document and of the text decoded from them."""
    return byte_bpe.round_trip_digests(Tables(spark, folder).read("documents"))


def embedding_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return embedding_groups.near_duplicates(Tables(spark, folder).read("embeddings"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences of 1,024 token ids in a random training order, in shards of 8,192."""
    return token_shards.training_order(Tables(spark, folder).read("documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    return secret_formats.find_secrets(Tables(spark, folder).read("documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each line kept only where it first occurs."""
    return line_dedup.drop_repeated_lines(Tables(spark, folder).read("documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, one row per document and item."""
    tables = Tables(spark, folder)
    return templates.benchmark_passages(tables.read("documents"), tables.read("benchmark"))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with its error and that of its label."""
    return vector_codes.compress(Tables(spark, folder).read("embeddings"))


def texts_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document, and whether it passes the rules on repetition and compression."""
    found = compression_rules.judge_texts(Tables(spark, folder).read("documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "chunk_share", "reason")
