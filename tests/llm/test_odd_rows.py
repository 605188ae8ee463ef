"""Every corpus operator and pipeline stage on NULLs, repeated rows and ids, clashing column names and empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratewise.llm import byte_bpe, context_tree, embedding_groups, jaccard_join, language_spans, line_dedup, quality_model, secret_formats, templates, token_shards

LINE = "this line is long enough to count and two of the documents in the table below repeat it word for word"
CLASHING = ("gone", "hash", "line", "at", "set_key", "score", "label", "ids", "component_id", "share", "item_id", "training_")
ROWS = [(1, f"{LINE}\nfirst", "en"), (1, f"{LINE}\nfirst", "en"), (2, "one text of a repeated id", "en"), (2, f"other text\n{LINE}", None),
        (3, None, "en"), (4, "", None), (None, LINE, "en"), (None, None, None), (5, " \n\t ", "en"), (6, "word " * 60000, "en"), (7, "one text of a repeated id", "en")]


@pytest.fixture
def docs(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    return table.select("*", F.length("text").cast("long").alias("n_chars"), *[F.lit("extra").alias(c) for c in CLASHING])


def operators(spark, docs):
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, label int")
    items = spark.createDataFrame([(1, LINE), (1, LINE), (None, LINE), (2, None)], "item_id long, text string")
    known = docs.doc_id < 6
    return {
        "similar": jaccard_join.jaccard_components(docs), "digests": byte_bpe.round_trip_digests(docs), "encoded": byte_bpe.encode_texts(docs),
        "shards": token_shards.training_order(docs), "languages": language_spans.label_languages(docs, known), "lines": line_dedup.drop_repeated_lines(docs),
        "quality": quality_model.score_quality(docs, labels, F.col("doc_id") < 6), "secrets": secret_formats.find_secrets(docs),
        "benchmark": templates.without_benchmark(docs, items), "scores": context_tree.score_texts(docs, known)}


def test_odd_rows(spark, docs):
    found = {name: df.collect() for name, df in operators(spark, docs).items()}
    for name in ("similar", "digests", "encoded", "languages", "quality", "secrets", "scores"):
        assert sorted(str(r.doc_id) for r in found[name]) == sorted(str(r[0]) for r in ROWS), name
    groups = sorted((r.doc_id, r.component_id) for r in found["similar"] if r.doc_id is not None)
    # One text of id 2 shares 17 of 20 shingles with id 1, the other equals that of id 7.
    assert groups == [(1, 1), (1, 1), (2, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 2)]
    assert {i for r in found["shards"] for i in r.doc_ids} == {r[0] for r in ROWS}
    texts = {(r.doc_id, r.text) for r in found["lines"]}
    assert (2, "one text of a repeated id") in texts and (None, LINE) in texts and (2, "other text") in texts
    assert {r.gone for r in found["lines"]} == {"extra"}
    assert {r.doc_id for r in found["benchmark"]} == {3, 4, 5, 6, 7, None}


def test_empty_tables(spark, docs):
    for name, df in operators(spark, docs.where("false")).items():
        assert df.collect() == [], name


def test_vectors_without_id(spark):
    rows = [(None, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01])]
    found = embedding_groups.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.component_id, r.kept) for r in found} == {(None, None, True), (1, 1, True), (2, 1, False)}


def test_stages_name_the_operators_in_order():
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality_classifier", "line_dedup", "ngram_jaccard_join", "benchmark_decontamination", "byte_bpe"]
