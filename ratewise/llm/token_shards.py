"""Token sequences in training order, as shards of equal stride.

Texts become token ids, each text followed by an end token, and every task packs its stream into sequences of equal
length. Sequences are numbered from 0. A keyed Feistel network permutes these numbers; where a number leaves the
range, it goes through the network again until it is back inside. The result is the sequence's slot in training order,
without any sort or table of all sequences. Each shard holds the same number of successive slots, in order, so a reader
finds slot s at row s % stride of shard s // stride and can go on from any place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.byte_bpe import PATTERN, Coder, Memo, read_ranks, rank_file
from ratewise.llm.graph import saved
from ratewise.llm.wordhash import chunks, named, numbered

END = 50256
ROUNDS = 4


class _LibraryCoder(Coder):
    """Encodes unknown pieces with the tokenizer library."""

    def __init__(self, ranks: bytes):
        self.encoded = Memo(np.int32)
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})

    def _ids(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self.encoding.encode_ordinary(p.decode()) for p in pieces]
        return np.array([i for x in ids for i in x], np.int32), np.array([*map(len, ids)], np.int64)


def _pack(ranks, length: int):
    """Sequences of ``length`` tokens as little-endian 16-bit numbers, with the documents that each touches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, made = _LibraryCoder(ranks.value), TaskContext.get().partitionId(), 0
        ids, docs = np.zeros(0, np.uint16), np.zeros(0, np.int64)

        def out(n: int) -> pa.RecordBatch:
            own = docs[: n * length].reshape(n, length)
            new = np.ones(own.shape, bool)
            new[:, 1:] = own[:, 1:] != own[:, :-1]
            return pa.record_batch({
                "part": pa.array(np.full(n, part), pa.int32()), "place": pa.array(np.arange(made, made + n)),
                "doc_ids": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(new.sum(1))], pa.int32()), named(own[new])),
                "tokens": pa.array([x.tobytes() for x in ids[: n * length].astype("<u2").reshape(n, length)], pa.binary())})

        for batch in batches:
            names = numbered(batch.column("doc_id"))
            for first, end, data, offsets in chunks(batch.column("text")):
                new, at = code.encode(data, offsets)
                ids = np.r_[ids, np.insert(new, at[1:], END).astype(np.uint16)]
                docs = np.r_[docs, np.repeat(names[first:end], np.diff(at) + 1)]
                n = len(ids) // length
                yield out(n)
                made, ids, docs = made + n, ids[n * length :], docs[n * length :]
        if len(ids):
            docs = np.pad(docs, (0, length - len(ids)), mode="edge")
            ids = np.pad(ids, (0, length - len(ids)), constant_values=END)
            yield out(1)

    return run


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Each number below ``size`` at its place in a keyed permutation of all of them."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for r in range(ROUNDS):
            mixed = (right + np.uint64((key * ROUNDS + r + 1) & 0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def training_order(docs: DataFrame, length: int = 1024, stride: int = 8192, key: int = 1, tokenizer_folder: str | None = None) -> DataFrame:
    """All texts as token sequences in a keyed random order, one Spark partition per shard.

    ``docs`` has doc_id and text; a NULL or empty text is one end token. Returns slot (0 to the number of sequences - 1,
    each once), shard, doc_ids (in order of appearance) and tokens (``length`` little-endian 16-bit ids). Only the last
    sequence of an input partition is padded, with end tokens. Written to Parquet, each shard is one file of ``stride``
    rows, the last one shorter.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(rank_file(tokenizer_folder))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    packed = saved(texts.mapInArrow(_pack(ranks, length), "part int, place long, doc_ids array<long>, tokens binary"))
    sizes = packed.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    total = packed.count()

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, key))

    placed = packed.join(F.broadcast(sizes), "part").select(slot(F.col("before") + F.col("place")).alias("slot"), "doc_ids", "tokens")
    placed = placed.select("slot", F.expr(f"cast(slot div {stride} as int)").alias("shard"), "doc_ids", "tokens")
    return placed.repartitionById(max(1, -(-total // stride)), F.col("shard")).sortWithinPartitions("slot")


def read_slots(spark: SparkSession, path: str, first: int, count: int) -> DataFrame:
    """``count`` sequences from slot ``first`` on, in order, from shards written to ``path``; other files are skipped."""
    return spark.read.parquet(path).where(F.col("slot").between(first, first + count - 1)).orderBy("slot")
