"""Exact Jaccard join of documents on their word shingles, with a prefix tree of ordered n-gram sets.

1. One pass counts n-grams in a hashed table of fixed size, which then orders all n-grams, rare ones first. Any such order
   gives the same result; a good one leaves few candidates.
2. Two sets that are similar enough share an n-gram among the first few of each. Documents that share one are
   candidates and form a group, named after the smallest set that holds the n-gram; most documents have none.
3. The sets of a group are stored in a prefix tree. A walk through the tree carries the overlap with all other
   sets along, so that sets with a common path share that work, and leaves a path when what remains of it is too
   short to reach the similarity.

Documents with equal sets count as one until the end, so a large group of copies costs no comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.graph import components, saved, small_side
from ratewise.llm.wordhash import chunks, shingle_sets

CELL_BITS = 26
CELL_SHIFT = np.uint64(64 - CELL_BITS)
#: The table of counts travels and is added up in slices of so many cells, so that no task holds several whole tables.
SLICE = 1 << 20
POSTINGS_PER_PART = 1 << 21
GRAMS_PER_BLOCK = 1 << 21
#: Bytes of text worked on at once; each takes some 60 bytes of memory on the way to its shingles.
TEXT_BYTES = 1 << 19


def _set_key(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _shingled(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for first, end, data, offsets in chunks(batch.column("text"), TEXT_BYTES):
            yield batch.column("doc_id")[first:end], list(shingle_sets(data, offsets, width))


def _pack(cells: np.ndarray) -> bytes:
    return pa.compress(pa.py_buffer(cells), codec="zstd", asbytes=True)


def _unpack(cells: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(cells, SLICE, codec="zstd"), np.uint8)


def _profile(width: int):
    """Per document its number of shingles and the key of its set; one more row per task and slice with n-gram counts."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.int64()), ("slice", pa.int64()), ("cells", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.uint8)
        for ids, sets in _shingled(batches, width):
            cell, count = np.unique((np.concatenate(sets) >> CELL_SHIFT).astype(np.int32), return_counts=True)
            cells[cell] += np.minimum(count, 255 - cells[cell]).astype(np.uint8)
            yield pa.record_batch([ids, pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([_set_key(s) for s in sets], pa.int64()), pa.nulls(len(sets), pa.int64()), pa.nulls(len(sets), pa.binary())], schema=schema)
        for k in range(len(cells) // SLICE):
            own = cells[k * SLICE : (k + 1) * SLICE]
            if own.any():
                yield pa.record_batch([*[pa.nulls(1, pa.int64())] * 3, pa.array([k], pa.int64()), pa.array([_pack(own)], pa.binary())], schema=schema)

    return run


def _add_cells(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of one slice over all tasks, 255 at most."""
    total = np.zeros(SLICE, np.uint8)
    for batch in batches:
        for cells in batch.column("cells"):
            total += np.minimum(_unpack(cells.as_py()), 255 - total)
    yield pa.record_batch({"slice": pa.array([key[0].as_py()], pa.int64()), "cells": pa.array([_pack(total)], pa.binary())})


def _anchored(grams: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort n-grams with the sets that hold them; with each goes the smallest set that holds the n-gram, its anchor."""
    order = np.lexsort((keys, grams))
    grams, keys = grams[order], keys[order]
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    return grams, keys, keys[np.maximum.accumulate(np.where(new, np.arange(len(grams)), 0))]


_POSTINGS = pa.schema([("part", pa.int64()), ("grams", pa.binary()), ("keys", pa.binary()), ("gram", pa.int64()), ("anchor", pa.int64()), ("set_key", pa.int64())])


def _postings(width: int, percent: int, parts: int, levels):
    """The first n-grams of all sets of a task, each n-gram once with its anchor, by part.

    Sets that share an n-gram within the task go out as rows of their own, next to their anchor. So an n-gram that
    many documents share is sent once per task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # 64 MB that go when the task ends: kept in the process, they would weigh on later stages.
        level = np.zeros(1 << CELL_BITS, np.uint8)
        for k, cells in levels.value.items():
            level[k * SLICE : (k + 1) * SLICE] = _unpack(cells)
        grams, keys, held = [], [], 0

        def out() -> Iterator[pa.RecordBatch]:
            g, k, anchor = _anchored(np.concatenate(grams), np.concatenate(keys))
            more = np.flatnonzero(anchor != k)
            more = more[np.r_[True, (k[more][1:] != k[more][:-1]) | (g[more][1:] != g[more][:-1])]] if len(more) else more
            none = pa.nulls(len(more), pa.binary())
            yield pa.record_batch([pa.nulls(len(more), pa.int64()), none, none, *(pa.array(x[more].view(np.int64)) for x in (g, anchor, k))], schema=_POSTINGS)
            one = np.r_[True, g[1:] != g[:-1]]
            g, k = g[one], k[one]
            part = (g % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            g, k, cuts = g[order], k[order], np.searchsorted(part[order], np.arange(parts + 1))
            full = [p for p in range(parts) if cuts[p] < cuts[p + 1]]
            blobs = [pa.array([x[cuts[p]:cuts[p + 1]].tobytes() for p in full], pa.binary()) for x in (g, k)]
            yield pa.record_batch([pa.array(full, pa.int64()), *blobs, *[pa.nulls(len(full), pa.int64())] * 3], schema=_POSTINGS)

        for _, sets in _shingled(batches, width):
            for s in sets:
                first = len(s) - (percent * len(s) + 99) // 100 + 1
                if len(s):
                    rank = (level[(s >> CELL_SHIFT).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (s >> np.uint64(8))
                    grams.append(s[np.argpartition(rank, first - 1)[:first]] if first < len(s) else s)
                    keys.append(np.full(len(grams[-1]), _set_key(s), np.int64))
                    held += len(grams[-1])
            if held > POSTINGS_PER_PART:
                yield from out()
                grams, keys, held = [], [], 0
        if held:
            yield from out()

    return run


def _meet(table: pa.Table) -> pa.Table:
    """N-grams that came from several tasks, with the anchor of all tasks and that of each task."""
    read = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column(name)])
    g, k, anchor = _anchored(read("grams", np.uint64), read("keys", np.int64))
    same = g[1:] == g[:-1]
    several = np.r_[False, same] | np.r_[same, False]
    return pa.table({"gram": g[several].view(np.int64), "anchor": anchor[several], "set_key": k[several]})


def _covered(groups: DataFrame) -> DataFrame:
    """Groups whose members are all in one larger group too, which then compares them.

    Of equally large groups, the one with the smaller anchor stays. Looked at are the three largest groups of
    each member, which only decides how many groups are spared.
    """
    sized = groups.join(groups.groupBy("anchor").agg(F.count("*").alias("size")), "anchor")
    largest = Window.partitionBy("set_key").orderBy(F.desc("size"), "anchor")
    outer = sized.withColumn("at", F.row_number().over(largest)).where("at <= 3").select("set_key", F.col("anchor").alias("outer"), F.col("size").alias("outer_size"))
    both = sized.join(outer, "set_key").where("outer_size > size or outer_size = size and outer < anchor")
    return both.groupBy("anchor", "outer").agg(F.count("*").alias("n"), F.first("size").alias("size")).where("n = size").select("anchor").distinct()


def _grams(width: int):
    """The set of each candidate document as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text"), TEXT_BYTES):
                part = batch.slice(first, end - first)
                sets = list(shingle_sets(data, offsets, width))
                # Where an id comes twice, each of its texts has met the keys of both.
                own = pa.array([_set_key(s) == k for s, k in zip(sets, part.column("set_key").to_pylist())], pa.bool_())
                out = pa.record_batch({"set_key": part.column("set_key"), "anchors": part.column("anchors"), "grams": pa.array([s.tobytes() for s in sets], pa.binary())})
                yield out.filter(own)

    return run


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set of ``left``, the sets of ``right`` with ``100 * overlap >= percent * union``.

    ``left`` becomes a prefix tree: its sets, frequent n-grams first, in lexical order, so that neighbours share
    the longest paths. ``overlaps`` holds the overlap of the current path with every set of ``right``.
    """
    sizes = np.array([len(s) for s in right], np.int64)
    owner = np.repeat(np.arange(len(right)), sizes)
    known, member, count = np.unique(np.concatenate(right), return_inverse=True, return_counts=True)
    by_count = np.argsort(-count, kind="stable")
    rank = np.empty(len(known), np.int64)
    rank[by_count] = np.arange(len(known))
    lists = owner[np.argsort(rank[member], kind="stable")]
    ends = np.cumsum(count[by_count])
    begins = ends - count[by_count]

    def overlap(path: np.ndarray) -> np.ndarray:
        n = ends[path] - begins[path]
        at = np.repeat(begins[path] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return np.bincount(lists[at], minlength=len(right))

    paths = []
    for s in left:
        at = np.minimum(np.searchsorted(known, s), len(known) - 1)
        paths.append(np.sort(rank[at[known[at] == s]]))
    order = sorted(range(len(left)), key=lambda k: paths[k].astype(">u4").tobytes())
    stack = [(0, np.zeros(len(right), np.int64))]
    before = np.zeros(0, np.int64)
    for k in order:
        path = paths[k]
        m = min(len(path), len(before))
        differ = np.flatnonzero(path[:m] != before[:m])
        shared = int(differ[0]) if len(differ) else m
        while stack[-1][0] > shared:
            stack.pop()
        depth, overlaps = stack[-1]
        if depth < shared:
            overlaps = overlaps + overlap(path[depth:shared])
            stack.append((shared, overlaps))
        need = -(-percent * (len(left[k]) + sizes) // (100 + percent))
        if (overlaps + (len(path) - shared) >= need).any():
            overlaps = overlaps + overlap(path[shared:])
            stack.append((len(path), overlaps))
            found = np.flatnonzero(overlaps >= need)
            if len(found):
                yield k, found
            before = path
        else:
            before = path[:shared]


def _join_block(percent: int):
    """Links that connect the similar sets of one pair of blocks, at most one for each set."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        keys, block = table.column("set_key").to_numpy(), table.column("block").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("grams")]
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        root = np.arange(len(keys))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        if len(left) and len(right):
            for k, found in similar_pairs([sets[i] for i in left], [sets[i] for i in right], percent):
                top = find(left[k])
                for x in right[found][root[right[found]] != top]:
                    root[find(x)] = top
        ends = np.array([find(x) for x in range(len(keys))])
        linked = ends != np.arange(len(keys))
        return pa.table({"a": pa.array(keys[linked], pa.int64()), "b": pa.array(keys[ends[linked]], pa.int64())})

    return run


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their ``width``-word shingles.

    Two documents link when ``100 * common shingles >= percent * all their shingles``. ``docs`` has doc_id (unique)
    and text; other columns are ignored. A text shorter than ``width`` words is one shingle; a NULL or blank text
    has none and links with nothing. Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    reach. Shingles count as equal when their 64-bit hashes are. Each row of a repeated id has the group of its own text. A
    row without doc_id makes no links; it has the group of rows with the same shingles, or NULL.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profile = saved(docs.mapInArrow(_profile(width), "doc_id long, n_shingles long, set_key long, slice long, cells binary"))
    sums = profile.where("cells is not null").groupBy("slice").applyInArrow(_add_cells, "slice long, cells binary")
    levels = spark.sparkContext.broadcast({r.slice: bytes(r.cells) for r in sums.collect()})
    profile = profile.where("cells is null").drop("slice", "cells")
    total = profile.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // POSTINGS_PER_PART)
    # Saved, as the n-grams of several tasks and those within a task are read from it: the texts are shingled once for all of them.
    postings = saved(docs.mapInArrow(_postings(width, percent, parts, levels), "part long, grams binary, keys binary, gram long, anchor long, set_key long"))
    met = saved(postings.where("part is not null").groupBy("part").applyInArrow(_meet, "gram long, anchor long, set_key long"))
    local = postings.where("part is null").select("gram", "anchor", "set_key")
    local = local.join(met.groupBy("gram").agg(F.min("anchor").alias("over_all")), "gram", "left").select("gram", F.coalesce("over_all", "anchor").alias("anchor"), "set_key", F.col("anchor").alias("near"))
    groups = met.select("anchor", "set_key").union(local.select("anchor", "set_key")).union(local.select("anchor", "near"))
    groups = saved(groups.union(groups.select("anchor", "anchor")).distinct())

    groups = groups.join(_covered(groups), "anchor", "left_anti")

    classes = profile.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    sized = groups.join(classes, "set_key")
    blocks = sized.groupBy("anchor").agg(F.ceil(F.sum("n") / GRAMS_PER_BLOCK).cast("int").alias("blocks"), F.count("*").alias("sets")).where("sets > 1")
    members = saved(sized.join(blocks, "anchor").groupBy("doc_id", "set_key").agg(F.collect_list(F.struct("anchor", "blocks")).alias("anchors")))
    sets = docs.join(small_side(members), "doc_id").select("text", "set_key", "anchors")
    sets = sets.mapInArrow(_grams(width), "set_key long, anchors array<struct<anchor: long, blocks: int>>, grams binary")
    dealt = sets.select("set_key", "grams", F.explode("anchors").alias("at")).select("set_key", "grams", "at.*")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("anchor", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set_key", "grams")
    links = dealt.groupBy("anchor", "low", "high").applyInArrow(_join_block(percent), "a long, b long")

    joined = components(links).select(F.col("node").alias("set_key"), F.col("component").alias("joined"))
    classes = classes.join(joined, "set_key", "left").withColumn("joined", F.coalesce("joined", "set_key"))
    smallest = classes.groupBy("joined").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(smallest, "joined").select("set_key", "component_id")
    return profile.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
