"""Tracks work out each table once: later tables read it as it was written, and texts are read as seldom as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators import disparity as E
from ratewise.operators import drift as C
from ratewise.plans import jobs


def spied(monkeypatch, module, name: str) -> list:
    """The positional arguments of each call of a function, which still runs."""
    calls, own = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *args: calls.append(args) or own(*args))
    return calls


def read_from(table: DataFrame, name: str) -> bool:
    """Whether a table reads the written output of this name and nothing else."""
    files = table.inputFiles()
    return bool(files) and all(f"/out/{name}/" in f for f in files)


def test_topic_clusters_read_texts_twice(spark):
    # Made-up texts of two subjects.
    texts = spark.createDataFrame([(f"r{k}", ["pizza pasta cheese", "haircut salon stylist"][k % 2]) for k in range(40)], "review_id string, text string")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text: str) -> str:
        read.add(1)
        return text

    assert sum(r.cluster_size for r in C.topic_clusters(texts.select("review_id", seen("text").alias("text"))).collect()) == 40
    assert read.value <= 2 * 40


def test_drift_tables_are_read_as_written(spark, data_root, tmp_path, monkeypatch):
    calls = spied(monkeypatch, C, "checkin_sentiment_corr")
    jobs.write_drift_track(spark, f"{data_root}/sf0.001", str(tmp_path / "out"))
    (checkins, sentiment), = calls
    assert read_from(checkins, "checkin_monthly") and read_from(sentiment, "sentiment_by_city_month")


def test_audit_tables_are_read_as_written(spark, data_root, tmp_path, monkeypatch):
    calls = spied(monkeypatch, E, "mitigation_priority")
    jobs.write_disparity_track(spark, f"{data_root}/sf0.001", str(tmp_path / "out"))
    for table, name in zip(calls[0], ("fairness_metrics", "proxy_correlations", "imbalance"), strict=True):
        assert read_from(table, name)


def test_text_helpers_on_odd_texts(spark):
    # Made-up texts: padded by unusual white space, not ASCII, empty and missing.
    odd = ["  café  ", "plain", " a b\n", "", None, "日本"]
    df = spark.createDataFrame([(k, x) for k, x in enumerate(odd)], "k int, text string").orderBy("k")
    found = df.select(C.ws_strip(F.col("text")).alias("s"), C.non_ascii_count(F.col("text")).alias("n")).collect()
    assert [r.s for r in found] == ["café", "plain", "a b", "", None, "日本"]
    assert [r.n for r in found] == [3, 0, 0, 0, None, 2]
