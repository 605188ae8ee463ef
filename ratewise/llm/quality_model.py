"""A text quality classifier from supervised subword embeddings, trained with NumPy.

A text is the mean of the vectors of its words, word pairs and four-byte pieces; a softmax layer turns the mean into
the chance of each label. Vectors sit in a hashed table and are learned by stochastic gradient descent from a
sample of ``SAMPLE`` labelled texts at most. All texts are then scored on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.wordhash import chunks, span_hashes, word_bounds

SAMPLE = 6000
BUCKET_BITS = 16
DIMENSIONS = 8
EPOCHS = 6
RATE = 0.5
#: Bytes of text whose features are in memory at once; these take about eighty times as much.
TEXT_BYTES = 1 << 18


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts and the number of features of each text.

    A pair of words is the exclusive or of their hashes, so all pairs of a word with itself are one feature.
    """
    shift = np.uint64(64 - BUCKET_BITS)
    starts, ends, bounds = word_bounds(data, offsets)
    words = span_hashes(data, starts, ends)
    pairs = ((words[1:] ^ words[:-1]) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    inside = doc[1:] == doc[:-1]
    b = np.r_[data, np.zeros(3, np.uint8)].astype(np.uint32)
    pieces = ((b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24) * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    of_byte = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = np.arange(len(data)) + 4 <= offsets[1:][of_byte]
    doc = np.concatenate([doc, doc[1:][inside], of_byte[whole]])
    order = np.argsort(doc, kind="stable")
    features = np.concatenate([(words >> shift), (pairs[inside] >> shift), pieces[whole]]).astype(np.int32)
    return features[order], np.bincount(doc, minlength=len(offsets) - 1)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled texts as distinct features with their shares."""
    for batch in batches:
        for first, end, data, offsets in chunks(batch.column("text"), TEXT_BYTES):
            features, n = _features(data, offsets)
            keys, shares = [], []
            for k, count in zip(np.cumsum(n) - n, n):
                found, times = np.unique(features[k : k + count], return_counts=True)
                keys.append(found.astype(np.uint16).tobytes())
                shares.append((times / max(count, 1)).astype(np.float32).tobytes())
            yield pa.record_batch({"doc_id": batch.column("doc_id")[first:end], "label": batch.column("label")[first:end], "keys": pa.array(keys, pa.binary()), "shares": pa.array(shares, pa.binary())})


def train(texts: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 7) -> tuple[np.ndarray, float]:
    """Learn vectors and output weights by gradient descent, one text at a time.

    ``texts`` has (label 0 or 1, features, their shares). Returns what each feature adds to the log odds of label
    1, and the log odds of a text without features. With two labels, the softmax needs only the difference of its rows.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights, bias = rng.normal(0, 1, DIMENSIONS).astype(np.float32), 0.0
    total = EPOCHS * max(len(texts), 1)
    for epoch in range(EPOCHS):
        for step, k in enumerate(rng.permutation(len(texts))):
            label, keys, shares = texts[k]
            rate = RATE * (1 - (epoch * len(texts) + step) / total)
            mean = shares @ vectors[keys]
            error = label - 1 / (1 + np.exp(-np.clip(mean @ weights + bias, -30, 30)))
            # Shares are small, so vectors learn faster than weights.
            vectors[keys] += (20 * rate * error) * shares[:, None] * weights
            weights += rate * error * mean
            bias += 0.1 * rate * error
    return vectors @ weights, float(bias)


def _train_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on all sampled texts, in the order of their ids."""
    rows = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("label", pa.int32()), ("keys", pa.binary()), ("shares", pa.binary())])).sort_by("doc_id")
    texts = [(y.as_py(), np.frombuffer(k.as_buffer(), np.uint16), np.frombuffer(s.as_buffer(), np.float32)) for y, k, s in zip(rows["label"], rows["keys"], rows["shares"]) if len(k.as_buffer())]
    gains, bias = train(texts)
    yield pa.record_batch({"gains": pa.array([gains.tobytes()], pa.binary()), "bias": [bias]})


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains, bias = model.value
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text"), TEXT_BYTES):
                features, n = _features(data, offsets)
                total = np.r_[0.0, np.cumsum(gains[features], dtype=np.float64)]
                ends = np.cumsum(n)
                odds = (total[ends] - total[ends - n]) / np.maximum(n, 1) + bias
                yield pa.record_batch({"doc_id": batch.column("doc_id")[first:end], "score": pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))})

    return run


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, sample: int = SAMPLE) -> DataFrame:
    """The chance that each text has label 1, learned from labelled texts.

    ``docs`` has doc_id and text, ``labels`` has doc_id and label (0 or 1; others are ignored). Labels are learned only
    from ids where ``training`` (a condition on doc_id) holds, from ``sample`` of them at most, drawn by a hash of the
    id. Returns doc_id and score. NULL and empty texts, and all texts when no label can be learned, get one common score.
    """
    drawn = labels.where(training & F.col("label").isin(0, 1)).select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", F.col("label").cast("int"))
    features = texts.mapInArrow(_sampled, "doc_id long, label int, keys binary, shares binary")
    made = features.repartition(1).mapInArrow(_train_one, "gains binary, bias double").first()
    model = (np.frombuffer(made.gains, np.float32), made.bias) if made else (np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    return docs.select("doc_id", "text").mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), "doc_id long, score double")
