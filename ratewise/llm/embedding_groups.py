"""Near-duplicate embeddings by Euclidean locality-sensitive hashing with exact cosine checks.

Each of ``TABLES`` tables projects the unit vectors on ``PROJECTIONS`` random directions and cuts the results into steps of
``WIDTH``. Vectors in one bucket of any table are compared exactly. At a cosine of 0.95, two vectors meet with a chance
of 99 %; above, with more. Equal vectors count as one with a weight. Buckets beyond ``BLOCK`` vectors are compared block
by block in different tasks. Each pair counts in the first table in which it meets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.graph import components, saved

TABLES = 24
PROJECTIONS = 6
WIDTH = 1.0
BLOCK = 4096


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors that have a direction, as unit vectors of doubles with a key that equal vectors share."""
    for batch in batches:
        ids, keys, units = [], [], []
        for name, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
            x = np.array(vector.as_py() if vector.is_valid else [], object)
            x = np.zeros(0) if any(v is None for v in x) else x.astype(float)
            size = np.sqrt(x @ x) if np.isfinite(x).all() else 0
            if 0 < size < np.inf:
                ids.append(name)
                units.append((x / size).tobytes())
                keys.append(int.from_bytes(hashlib.blake2b(x.tobytes(), digest_size=8).digest(), "little", signed=True))
        yield pa.record_batch({"vec_id": pa.array(ids, pa.int64()), "set_key": pa.array(keys, pa.int64()), "unit": pa.array(units, pa.binary())})


def buckets(units: np.ndarray) -> np.ndarray:
    """The bucket of each unit vector in each table, as 64-bit hashes."""
    rng = np.random.default_rng(units.shape[1])
    directions = rng.normal(size=(units.shape[1], TABLES * PROJECTIONS))
    steps = np.floor(units @ directions / WIDTH + rng.random(TABLES * PROJECTIONS)).astype(np.int64).view(np.uint64)
    out = np.full((len(units), TABLES), units.shape[1], np.uint64)
    for k in range(PROJECTIONS):
        out = (out ^ steps[:, k::PROJECTIONS]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per vector and table."""
    for batch in batches:
        units = [np.frombuffer(x.as_py()) for x in batch.column("unit")]
        sizes = np.array([len(x) for x in units])
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            found = buckets(np.stack([units[k] for k in own]))
            for at in range(0, len(own), 512):
                part, rows = found[at : at + 512], batch.take(pa.array(np.repeat(own[at : at + 512], TABLES)))
                yield pa.record_batch({
                    "table": pa.array(np.tile(np.arange(TABLES), len(part)), pa.int32()), "bucket": pa.array(part.ravel().view(np.int64)),
                    "set_key": rows["set_key"], "copies": rows["copies"], "unit": rows["unit"], "all": pa.array([x for x in map(bytes, part) for _ in range(TABLES)], pa.binary())})


def _compare(least: float):
    """Per vector of two blocks of a bucket: how many vectors it links with here, and the group these links make."""

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        table, low, high = key[0].as_py(), key[2].as_py(), key[3].as_py()
        units = np.stack([np.frombuffer(x.as_py()) for x in rows["unit"]])
        seen = np.stack([np.frombuffer(x.as_py(), np.uint64) for x in rows["all"]])[:, :table]
        names, copies, block = rows["set_key"].to_numpy(), rows["copies"].to_numpy(), rows["block"].to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links, group = np.zeros(len(names), np.int64), np.arange(len(names))
        for at in range(0, len(left), 256):
            own = left[at : at + 256]
            a, b = np.nonzero(units[own] @ units[right].T >= least)
            a, b = own[a], right[b]
            keep = a < b if low == high else a != b
            a, b = a[keep], b[keep]
            for k in range(0, len(a), 1 << 18):
                x, y = a[k : k + (1 << 18)], b[k : k + (1 << 18)]
                new = ~(seen[x] == seen[y]).any(1)
                x, y = x[new], y[new]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                for own_x, own_y in zip(*(np.split(v, np.flatnonzero(np.diff(x)) + 1) for v in (x, y))):
                    met = np.unique(group[np.append(own_y, own_x[:1])])
                    if len(met) > 1:
                        group[np.isin(group, met)] = met[0]
        some = links > 0
        return pa.table({"set_key": names[some], "links": links[some], "near": names[group[some]]})

    return run


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Groups of vectors linked by a cosine of ``least`` or more, in double precision.

    ``vectors`` has vec_id (unique) and embedding. Vectors that are NULL, empty, zero or hold NULL, NaN or infinite parts
    link with nothing, and neither do vectors of different length or a vector without vec_id. Returns vec_id, n_links (vectors linked directly),
    component_id (the smallest vec_id that links reach) and kept (whether that is the vector itself).
    """
    units = saved(vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_unit, "vec_id long, set_key long, unit binary"))
    classes = saved(units.groupBy("set_key").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("unit").alias("unit")))
    dealt = saved(classes.select("set_key", "copies", "unit").mapInArrow(_deal, "table int, bucket long, set_key long, copies long, unit binary, all binary"))
    sizes = dealt.groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    dealt = dealt.join(sizes, ["table", "bucket"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks", "n")
    met = saved(dealt.groupBy("table", "bucket", "low", "high").applyInArrow(_compare(least), "set_key long, links long, near long"))
    links = met.groupBy("set_key").agg(F.sum("links").alias("links"))
    joined = components(met.select(F.col("set_key").alias("a"), F.col("near").alias("b"))).select(F.col("node").alias("set_key"), "component")
    named = classes.select("set_key", "copies", "first_id").join(joined, "set_key", "left").join(links, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("set_key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = units.select("vec_id", "set_key").join(named, "set_key").select("vec_id", "n_links", "component_id")
    out = vectors.select(F.col("vec_id").cast("long")).join(found, "vec_id", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
