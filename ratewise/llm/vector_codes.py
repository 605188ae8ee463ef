"""Compression of vectors into short codes, with codebooks searched through geometric near-neighbour access trees (GNAT).

A vector of whole numbers is cut into equal parts, and each part is replaced by the index of the nearest entry of its
codebook. A tree over the entries spares most comparisons: each node has split points, hangs every other entry below its
nearest split point, and knows from how near to how far the entries below each lie from every split point. A query that
knows its distance to the split points skips all entries that must be farther than the best one so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.graph import saved, small_side

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Larger components, once scaled, could overflow the sums of squares.
LARGEST = 1 << 26
SPLITS = 6
#: Distances are roots of whole numbers; bounds are widened by more than their rounding.
SLACK = 1e-12


@dataclass
class Node:
    """Split points (indexes of entries), what lies below each, and the least and largest distance of that to every split point."""

    splits: np.ndarray
    children: list[Node | None]
    near: np.ndarray
    far: np.ndarray


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of a to all rows of b."""
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(2)


def build(entries: np.ndarray, own: np.ndarray | None = None) -> Node | None:
    """A tree over the entries with indexes ``own`` (all by default); split points are chosen far from each other."""
    own = np.arange(len(entries)) if own is None else own
    if not len(own):
        return None
    chosen = [0]
    gap = _squares(entries[own], entries[own[:1]])[:, 0]
    while len(chosen) < min(SPLITS, len(own)):
        gap[chosen] = -1
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _squares(entries[own], entries[own[chosen[-1:]]])[:, 0])
    squares = _squares(entries[own], entries[own[chosen]])
    rest = np.setdiff1d(np.arange(len(own)), chosen)
    home = squares[rest].argmin(1)
    near, far = np.full((len(chosen), len(chosen)), np.inf), np.full((len(chosen), len(chosen)), -np.inf)
    children = []
    for k in range(len(chosen)):
        below = rest[home == k]
        children.append(build(entries, own[below]))
        if len(below):
            distance = np.sqrt(squares[below])
            near[:, k], far[:, k] = distance.min(0) * (1 - SLACK), distance.max(0) * (1 + SLACK)
    return Node(own[chosen], children, near, far)


def nearest(node: Node | None, entries: np.ndarray, queries: np.ndarray, best: np.ndarray, index: np.ndarray, rows: np.ndarray | None = None) -> None:
    """Lower ``best`` (squared distance) and ``index`` of each query to its nearest entry; of equally near ones, the first.

    Entries are skipped only when they must be strictly farther than the best one so far, so ties are always compared, in
    whole numbers.
    """
    if node is None:
        return
    rows = np.arange(len(queries)) if rows is None else rows
    squares = _squares(queries[rows], entries[node.splits])
    for k, entry in enumerate(node.splits):
        better = (squares[:, k] < best[rows]) | ((squares[:, k] == best[rows]) & (entry < index[rows]))
        best[rows[better]], index[rows[better]] = squares[better, k], entry
    distance = np.sqrt(squares)
    for k, child in enumerate(node.children):
        if child is not None:
            reach = np.sqrt(best[rows])[:, None] * (1 + SLACK)
            farther = (distance * (1 - SLACK) - reach > node.far[:, k]) | (distance * (1 + SLACK) + reach < node.near[:, k])
            nearest(child, entries, queries, best, index, rows[~farther.any(1)])


def assign(cells: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and summed squared distances of vectors (rows of ``cells``), by books of the shape (part, entry, component)."""
    codes, error = np.zeros((len(cells), len(books)), np.int64), np.zeros(len(cells), np.int64)
    for part, entries in enumerate(books):
        queries = cells[:, part * entries.shape[1] : (part + 1) * entries.shape[1]]
        best, index = np.full(len(cells), np.iinfo(np.int64).max), np.full(len(cells), len(entries))
        nearest(build(entries), entries, queries, best, index)
        codes[:, part], error = index, error + best
    return codes, error


def _cells(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Length of each vector (-1 if it is NULL or holds NULL, NaN or infinite components), offsets, and all components in whole steps."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    size = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(np.maximum(size, 0))
    bad = np.r_[0, np.cumsum(~np.isfinite(values))]
    at = ends - np.maximum(size, 0)
    size[bad[ends] > bad[at]] = -1
    with np.errstate(invalid="ignore"):
        return size, at, np.floor(values * SCALE)


def _read(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch without unusable vectors, whether each vector can be coded, and the cells of those that can."""
    for batch in batches:
        size, at, values = _cells(batch.column("embedding"))
        usable = size >= 0
        fits = np.flatnonzero(size == width)
        cells = values[at[fits][:, None] + np.arange(width)]
        small = (np.abs(cells) <= LARGEST).all(1)
        can = np.zeros(len(size), bool)
        can[fits[small]] = True
        yield batch.filter(pa.array(usable)), can[usable], cells[small].astype(np.int64)


def _first_cells(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, can, cells in _read(batches, width):
            yield pa.record_batch({"vec_id": batch.column("vec_id").filter(pa.array(can)), "cells": pa.array(cells.tolist(), pa.list_(pa.int64()))})

    return run


def _sums(books: np.ndarray):
    """Per codebook entry: how many parts of a task's vectors are nearest to it, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, width = books.shape
        total = np.zeros((parts * size, width + 1), np.int64)
        for _, _, cells in _read(batches, parts * width):
            codes, _ = assign(cells, books)
            for part in range(parts):
                at = part * size + codes[:, part]
                np.add.at(total, at, np.c_[np.ones(len(cells), np.int64), cells[:, part * width : (part + 1) * width]])
        used = np.flatnonzero(total[:, 0])
        yield pa.record_batch({"entry": pa.array(used, pa.int64()), "sums": pa.array(total[used].tolist(), pa.list_(pa.int64()))})

    return run


def _encode(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, can, cells in _read(batches, books.shape[0] * books.shape[2]):
            codes, error = assign(cells, books)
            text, errors = np.full(len(can), None, object), np.zeros(len(can), np.int64)
            text[can] = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            errors[can] = error
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "label": batch.column("label"), "code": pa.array(text, pa.string()), "error": pa.array(errors, mask=~can)})

    return run


def learn(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for ``vectors`` (vec_id and embedding), of the shape (part, entry, component).

    They start as the parts of the ``entries`` smallest vec_ids (equal ids in the order of their vectors, NULL last). Each
    round assigns every part to its nearest entry, then moves each entry to the mean of its parts, rounded down; entries
    without parts stay. Only sums per entry leave the tasks. The usable vector with the smallest vec_id whose length is a
    multiple of ``parts`` sets the length of all.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part: use 1 to 256 entries")
    source = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    sized = source.where((F.size("embedding") > 0) & (F.size("embedding") % parts == 0) & usable)
    first = sized.orderBy(F.asc_nulls_last("vec_id"), "embedding").select(F.size("embedding")).first()
    if first is None:
        return np.zeros((parts, 0, 0), np.int64)
    width = first[0]
    start = source.mapInArrow(_first_cells(width), "vec_id long, cells array<long>").orderBy(F.asc_nulls_last("vec_id"), "cells").limit(entries).collect()
    books = np.array([r.cells for r in start], np.int64).reshape(len(start), parts, width // parts).transpose(1, 0, 2)
    for _ in range(rounds if len(start) else 0):
        moved = source.mapInArrow(_sums(books), "entry long, sums array<long>")
        each = [F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width // parts + 1)]
        flat = books.reshape(-1, width // parts).copy()
        for entry, count, *sums in moved.groupBy("entry").agg(*each).collect():
            flat[entry] = np.array(sums) // count
        books = flat.reshape(books.shape)
    return books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components of the codebooks as decimal numbers, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """The code of each vector (two hexadecimal digits for each part) and its error, the squared distance to what the code stands for.

    ``vectors`` has vec_id, embedding and label; these come back as vec_id, label, code and error. Vectors that are NULL or hold
    NULL, NaN or infinite components are left out. Vectors of another length than the codebooks', and those with components
    beyond 2**18, which whole-number sums can't hold, have a NULL code and error. Repeated rows are coded each on their own.
    """
    source = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    label = vectors.schema["label"].dataType.simpleString()
    if not books.size:
        books = np.zeros((1, 0, 0), np.int64)
    return source.mapInArrow(_encode(books), f"vec_id long, label {label}, code string, error long")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Learn codebooks from ``vectors`` (vec_id, embedding, label) and code all of them with it; see ``learn`` and ``encode``.

    Returns vec_id, code, error, label_error (the errors of all vectors with the same label, NULL labels together) and
    codebooks_sha256. An empty table gives an empty result.
    """
    books = learn(vectors, parts, entries, rounds)
    coded = saved(encode(vectors, books))
    totals = saved(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(small_side(totals), F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
