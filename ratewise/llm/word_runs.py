"""Runs of words that repeat with a short period, found through a dictionary of basic factors.

A factor is a stretch of words, named by a hash. Names of stretches of 1, 2, 4, 8, ... words come from the names of their
halves. At each length, an occurrence and the next one of the same name, if within twice the length, propose their distance
as a period; such successors in an unbroken row form one proposal. Each proposal is extended to both sides while the words
keep the period, and equal runs count once, with their smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.wordhash import EXACT, chunks, mix, span_hashes, word_bounds

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _proposals(words: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """Rows of (period, first word, end) in which each word equals the one a period further, in ascending order.

    ``ends`` has for each word the end of its text. A run of three periods or more holds, with its start, a stretch of at
    least one period and at most two that comes again exactly one period later, so none is missed. Stretches too short for
    that in the shortest run wanted are only named.
    """
    names, length, found = words, 1, []
    at = np.arange(len(words))
    while len(at):
        if 3 * length > least:
            order = at[np.argsort(names[at], kind="stable")]
            same = (names[order[1:]] == names[order[:-1]]) & (ends[order[1:]] == ends[order[:-1]])
            gap = np.diff(order)
            near = same & (gap <= 2 * length)
            first, gap = order[:-1][near], gap[near]
            order_by = np.lexsort((first, gap))
            first, gap = first[order_by], gap[order_by]
            new = np.ones(len(first), bool)
            new[1:] = (np.diff(gap) != 0) | (np.diff(first) > length)
            last = np.r_[new[1:], np.ones(min(len(new), 1), bool)]
            found.append(np.stack([gap[new], first[new], first[last] + length], 1))
            # A longer stretch can only come again if its first half does.
            again = np.zeros(len(order), bool)
            again[1:] |= same
            again[:-1] |= same
            at = np.sort(order[again])
        names = mix(names[:-length] * np.uint64(0xD6E8FEB86659FD93) + names[length:]) if len(names) > length else names[:0]
        length *= 2
        at = at[at < len(names)]
        at = at[at + length <= ends[at]]
    found = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return found[np.lexsort((found[:, 1], found[:, 0]))]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays are equal, read in growing steps."""
    at, step, size = 0, 64, min(len(a), len(b))
    while at < size:
        differ = np.flatnonzero(a[at : min(at + step, size)] != b[at : min(at + step, size)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 2
    return size


def find_runs(words: np.ndarray, bounds: np.ndarray, least: int = 24, repeats: int = 3) -> dict[tuple[int, int], int]:
    """All runs in the word hashes of many texts: their smallest period by first word and end.

    ``bounds`` has the first word of each text, and the end. A run is as long as its period holds, and at least ``least``
    words and ``repeats`` periods (3 or more).
    """
    if repeats < 3:
        raise ValueError("runs of fewer than three periods are not found")
    sizes = np.diff(bounds)
    ends, starts = np.repeat(bounds[1:], sizes), np.repeat(bounds[:-1], sizes)
    runs: dict[tuple[int, int], int] = {}
    before = (0, 0)
    for gap, first, stop in _proposals(words, ends, least).tolist():
        if before[0] == gap and stop <= before[1]:
            continue
        low, high = int(starts[first]), int(ends[first])
        stop += _agreeing(words[stop : high - gap], words[stop + gap : high])
        first -= _agreeing(words[low:first][::-1], words[low + gap : first + gap][::-1])
        before = (gap, stop)
        if stop + gap - first >= max(least, repeats * gap):
            runs.setdefault((first, stop + gap), gap)
    return runs


def _collapsed(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    own = np.flatnonzero(kept)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))[own]
    # The byte behind a word stands between words, so it can become the space before the next kept one.
    follows = np.zeros(len(own), bool)
    follows[:-1] = text[1:] == text[:-1]
    step = np.zeros(len(data) + 2, np.int32)
    np.add.at(step, starts[own], 1)
    np.add.at(step, ends[own] + follows, -1)
    taken = np.cumsum(step[: len(data)]) > 0
    data = data.copy()
    data[ends[own[follows]]] = 32
    at = np.r_[0, np.cumsum(taken)][offsets].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data[taken])]).cast(pa.string())


def _search(least: int, repeats: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text")):
                starts, ends, bounds = word_bounds(data, offsets)
                found = find_runs(span_hashes(data, starts, ends, EXACT), bounds, least, repeats)
                runs: list[list[dict[str, int]]] = [[] for _ in range(end - first)]
                kept = np.ones(len(starts), bool)
                for (start, stop), period in sorted(found.items(), key=lambda r: (r[0][0], r[1])):
                    text = int(np.searchsorted(bounds, start, "right")) - 1
                    runs[text].append({"start": start - int(bounds[text]), "length": stop - start, "period": period})
                    kept[start + period : stop] = False
                yield pa.record_batch({"doc_id": batch.column("doc_id")[first:end], "runs": pa.array(runs, kind),
                                       "collapsed": _collapsed(data, offsets, starts, ends, bounds, kept)})

    return run


def periodic_runs(docs: DataFrame, least: int = 24, repeats: int = 3) -> DataFrame:
    """Runs of repeating words in each whole text, and the text with each run cut to its first period.

    ``docs`` has doc_id and text. Words are what stands between spaces, tabs and line ends; case counts. A run is a stretch of
    at least ``least`` words and ``repeats`` periods that no neighbouring word extends. Returns one row per row of ``docs``:
    doc_id, runs (start as a word number from 0, length and smallest period in words; ordered by start, then period) and
    collapsed (the words left, joined by one space). NULL, empty and blank texts have no runs and an empty collapsed text.
    Repeated rows and ids are each searched on their own, and other columns are not read.
    """
    return docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(_search(least, repeats), f"doc_id long, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame, least: int = 24, repeats: int = 3) -> DataFrame:
    """The runs of each text of ``docs`` in figures that are easy to compare; see ``periodic_runs``.

    Returns doc_id, n_runs; start, length, period and exponent_milli (1000 * length / period, rounded down) of the run with
    most periods (of equal ones the first, then the one with the shorter period; NULL without runs); runs_sha256 of the lines
    ``start,length,period`` of all runs; and collapsed_sha256 of the collapsed text.
    """
    found = periodic_runs(docs, least, repeats)
    # Doubles keep the order of these ratios exactly for texts of under 60 million words.
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r.length / r.period).alias("order"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
