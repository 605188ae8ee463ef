"""Boosted regression trees on binned features.

The executors keep the training rows as blocks of bin numbers. A level of a tree is one pass over them that counts a
histogram per node and feature; the histograms are added up, and the best splits follow from the sums.
"""

from __future__ import annotations

import gc
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.windows import hash_unit
from ratewise.session import checkpoint_dir, cut_lineage

RATE = 0.05
DEPTH = 6
LEAST_ROWS = 50
BINS = 32
# Share of the training rows that tell when to stop, and the rounds without gain on them after which boosting ends.
HELD_SHARE = 0.2
PATIENCE = 10
# Rows of a block, and the values by which a block describes the distribution of a feature.
BLOCK = 1 << 17
POINTS = 256
# Training rows that are worth a task of their own.
TASK_ROWS = 20_000
# Every so many trees the rows are written, so that a lost executor repeats no more than these.
WRITTEN_EVERY = 20

# Rows as (bin numbers per feature, what the trees leave over, number of rows that grow trees; these come first).
Block = tuple[np.ndarray, np.ndarray, int]
# A tree as its levels, each with the feature and the last bin on the left of every node.
Levels = list[tuple[np.ndarray, np.ndarray]]


@dataclass
class Binning:
    """Fill value and bin limits of each feature, and the features that some training row lacks."""

    fills: np.ndarray
    limits: list[np.ndarray]
    lacking: list[int]

    @property
    def width(self) -> int:
        return max([2, *(len(x) + 1 for x in self.limits)])

    def codes(self, values: np.ndarray) -> np.ndarray:
        """Bin numbers of ``values`` (a row per feature, NaN if missing), followed by the missing flags."""
        known = [np.searchsorted(cuts, np.where(np.isnan(x), fill, x)) for x, fill, cuts in zip(values, self.fills, self.limits)]
        return np.array([*known, *np.isnan(values[self.lacking])], np.uint8)


@dataclass
class Boosted:
    """Boosted trees with the mean they start from and the binning of their features."""

    mean: float
    binning: Binning
    trees: list[tuple[Levels, np.ndarray]]

    def predict(self, values: np.ndarray) -> np.ndarray:
        codes = self.binning.codes(values)
        return self.mean + RATE * sum((leaves[_places(codes, levels)] for levels, leaves in self.trees), np.zeros(codes.shape[1]))


def _places(codes: np.ndarray, levels: Levels) -> np.ndarray:
    """The node below ``levels`` that each row falls into."""
    flat, rows = codes.ravel(), np.arange(codes.shape[1])
    node = np.zeros(codes.shape[1], np.int64)
    for feature, cut in levels:
        node = 2 * node + (flat.take(feature[node] * codes.shape[1] + rows) > cut[node])
    return node


def _blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in larger frames."""
    kept: list[pd.DataFrame] = []
    for part in parts:
        kept.append(part)
        if sum(map(len, kept)) >= BLOCK:
            yield pd.concat(kept)
            kept = []
    if kept:
        yield pd.concat(kept)


def _described(features: list[str]):
    """Per block and feature: rows with and without a value, and evenly spaced values of the sorted column."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(parts):
            found = []
            for k, name in enumerate(features):
                x = np.sort(block[name].to_numpy(float))
                x = x[:np.count_nonzero(~np.isnan(x))]
                at = np.linspace(0, len(x) - 1, min(len(x), POINTS)).round().astype(int)
                found.append((k, len(x), len(block) - len(x), x[at].tobytes()))
            yield pd.DataFrame(found, columns=["feature", "known", "missing", "points"])
    return run


def _binning(rows: DataFrame, features: list[str]) -> Binning:
    """Medians as fill values and quantiles as bin limits, both from the described blocks; 0 fills a feature without values."""
    told = rows.select(*features).mapInPandas(_described(features), "feature int, known long, missing long, points binary").collect()
    fills, limits, lacking = np.zeros(len(features)), [], []
    for k in range(len(features)):
        own = [(np.frombuffer(r.points), r.known) for r in told if r.feature == k]
        if any(r.missing for r in told if r.feature == k):
            lacking.append(k)
        x = np.concatenate([p for p, _ in own])
        if not len(x):
            limits.append(x)
            continue
        weight = np.concatenate([np.full(len(p), n / max(len(p), 1)) for p, n in own])
        order = np.argsort(x, kind="stable")
        x, share = x[order], np.cumsum(weight[order]) / weight.sum()
        at = lambda q: x[np.minimum(np.searchsorted(share, q), len(x) - 1)]
        fills[k] = at(0.5)
        cuts = np.unique([x[0], *at(np.arange(1, BINS) / BINS)])
        limits.append(cuts[cuts < x[-1]])
    return Binning(fills, limits, lacking)


def _coded(features: list[str], binning: Binning, mean: float):
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(parts):
            block = block.sort_values("_held", kind="stable")
            codes = binning.codes(block[features].to_numpy(float).T)
            left = block["_y"].to_numpy(float) - mean
            yield pd.DataFrame({"codes": [codes.tobytes()], "rest": [left.tobytes()], "growing": [int((~block["_held"]).sum())]})
    return run


def _block(row) -> Block:
    rest = np.frombuffer(row.rest)
    return np.frombuffer(row.codes, np.uint8).reshape(-1, len(rest)), rest, row.growing


@cache
def _settle() -> None:
    """Keeps the modules a worker has loaded out of its later garbage collections.

    A worker collects garbage after every task. Looking through all modules then takes longer than a pass over the rows.
    """
    gc.freeze()


def _histogram(block: Block, levels: Levels, smaller: np.ndarray | None, width: int) -> np.ndarray:
    """Rows and their rest per feature, node and bin: of the root, or of the smaller child of each node of the last level."""
    _settle()
    codes, rest, growing = block
    codes, rest = codes[:, :growing], rest[:growing]
    node, nodes = np.zeros(growing, np.int64), 1
    if levels:
        place, nodes = _places(codes, levels), len(smaller)
        chosen = np.flatnonzero((place & 1) == smaller[place >> 1])
        codes, rest, node = codes[:, chosen], rest[chosen], place[chosen] >> 1
    found = np.empty((2, len(codes), nodes * width))
    start = node * width
    for k, code in enumerate(codes):
        at = start + code
        found[0, k] = np.bincount(at, minlength=nodes * width)
        found[1, k] = np.bincount(at, rest, nodes * width)
    return found.reshape(2, len(codes), nodes, width)


def _split(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and last left bin of each node's best split, and the rows and rest of its two children.

    A node without a split that gains anything sends all rows to the left.
    """
    width, nodes = histogram.shape[3], np.arange(histogram.shape[2])
    below = histogram.cumsum(3)
    (n, s), (all_n, all_s) = below, below[..., -1:]
    fits = (n >= LEAST_ROWS) & (all_n - n >= LEAST_ROWS)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(fits, s ** 2 / n + (all_s - s) ** 2 / (all_n - n) - all_s ** 2 / all_n, 0)
    gain = gain.transpose(1, 0, 2).reshape(len(nodes), -1)
    best = gain.argmax(1)
    feature, cut = np.where(gain[nodes, best] > 1e-9, np.divmod(best, width), [[0], [width - 1]])
    left = below[:, feature, nodes, cut]
    return feature, cut, np.stack([left, below[:, feature, nodes, -1] - left], 2)


def _grow(blocks: RDD, root: np.ndarray) -> tuple[Levels, np.ndarray]:
    """A tree on what is left over, and the mean of each leaf; ``root`` is the histogram of all rows."""
    levels: Levels = []
    histogram, width = root, root.shape[3]
    while True:
        feature, cut, children = _split(histogram)
        levels.append((feature, cut))
        if len(levels) == DEPTH or not children[0, :, 1].any():
            rows, rest = children.reshape(2, -1)
            return levels, rest / np.maximum(rows, 1)
        smaller = children[0].argmin(1)
        counted = blocks.map(lambda b: _histogram(b, levels, smaller, width)).reduce(operator.add)
        # The larger child holds what the smaller one leaves of its parent.
        pair = np.where((smaller[:, None] == [0, 1])[None, None, :, :, None], counted[:, :, :, None], (histogram - counted)[:, :, :, None])
        histogram = pair.reshape(2, pair.shape[1], -1, width)


def _started(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Histogram of the root, and the number and squared rest of the rows that grow no trees."""
    held = block[1][block[2]:]
    return _histogram(block, [], None, width), np.array([len(held), held @ held])


def _without(levels: Levels, leaves: np.ndarray):
    """Takes a tree's share off what is left over of a block."""
    return lambda block: (block[0], block[1] - RATE * leaves[_places(block[0], levels)], block[2])


def fit(train: DataFrame, features: list[str], label: str, seed: int = 42, most: int = 200) -> Boosted:
    """Fits the fill values (training medians, 0 for a feature missing on every training row), then boosted trees.

    Squared loss, rate 0.05, depth 6, at least 50 rows per leaf. Boosting starts from the mean of the label and grows each tree
    on what the trees before leave over. A fifth of the rows, drawn by a hash of review_id, grows no trees: when ten trees in a row
    don't predict it better, or after ``most`` trees, the best number of trees so far is kept. Rows are dealt and ordered by
    review_id, so the same input and seed give the same trees.
    """
    spark = train.sparkSession
    rows = train.where(F.col(label).isNotNull()).select(
        "review_id", *[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("_y"),
        (hash_unit(seed, "review_id") < HELD_SHARE).alias("_held"))
    count = rows.count()
    tasks = max(1, min(spark.sparkContext.defaultParallelism, count // TASK_ROWS))
    rows = cut_lineage(rows.repartition(tasks, "review_id").sortWithinPartitions("review_id", "_y"))
    binning = _binning(rows, features) if count else Binning(np.zeros(len(features)), [np.zeros(0)] * len(features), [])
    mean = rows.agg(F.avg("_y")).first()[0] or 0.0
    model, width = Boosted(mean, binning, []), binning.width
    if rows.where("not _held").limit(1).count() == 0:
        return model
    blocks = rows.mapInPandas(_coded(features, binning, mean), "codes binary, rest binary, growing long").rdd.map(_block).persist(StorageLevel.MEMORY_AND_DISK)
    add = lambda a, b: (a[0] + b[0], a[1] + b[1])
    trees, kept, best, before = [], 0, None, None
    while True:
        root, (held, error) = blocks.map(lambda b: _started(b, width)).reduce(add)
        if before is not None:
            before.unpersist()
        if not held or best is None or error < best:
            best, kept = error, len(trees)
        if len(trees) == most or len(trees) == kept + PATIENCE:
            break
        levels, leaves = _grow(blocks, root)
        trees.append((levels, leaves))
        before, blocks = blocks, blocks.map(_without(levels, leaves)).persist(StorageLevel.MEMORY_AND_DISK)
        if len(trees) % WRITTEN_EVERY == 0 and checkpoint_dir(spark) is not None:
            blocks.checkpoint()
    blocks.unpersist()
    model.trees = trees[:kept]
    return model


def score(model: Boosted, df: DataFrame, features: list[str]) -> DataFrame:
    """``df`` with the ``prediction`` of a fitted model."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def predicted(*columns: pd.Series) -> pd.Series:
        return pd.Series(shared.value.predict(np.array([c.to_numpy(float) for c in columns])))

    return df.withColumn("prediction", predicted(*[F.col(f).cast("double") for f in features]))
