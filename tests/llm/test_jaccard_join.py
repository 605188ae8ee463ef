"""The n-gram join against a brute-force comparison of all pairs."""

import random
import re
import tracemalloc
import uuid

import numpy as np
import pyarrow as pa

from ratewise.llm import jaccard_join
from ratewise.llm.jaccard_join import jaccard_components


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {k: k for k in texts}
    changed = True
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return {k: (len(sets[k]), component[k]) for k in texts}


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \t\n", 4: "one two", 5: "ONE  two", 6: "one two three", 7: "É é x", 8: "é é x"}
    for family in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 30, 120]))]
        for _ in range(9):
            copy = [f"e{rng.randrange(10**6)}" if rng.random() < 0.02 else w for w in words[: rng.choice([len(words), len(words) - 3])]]
            texts[100 + len(texts)] = " ".join(copy)
    rows = [(k, t, "x") for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_key string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs).collect()}
    assert found == brute_force(texts)
    assert len({c for _, c in found.values()}) < len(found) - 20


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_first_shingles_are_worked_out_once(spark, tmp_path, monkeypatch):
    postings = jaccard_join._postings

    def noted(*args):
        run = postings(*args)

        def once(batches):
            (tmp_path / uuid.uuid4().hex).touch()
            yield from run(batches)

        return once

    monkeypatch.setattr(jaccard_join, "_postings", noted)
    # Made-up texts: two near copies and another one.
    texts = [" ".join(f"w{k}" for k in range(60)), " ".join(f"w{k}" for k in range(61)), " ".join(f"v{k}" for k in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.jaccard_components(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2}
    assert len(list(tmp_path.iterdir())) == 1


def test_counts_are_added_up_in_slices():
    # Made-up counts of three tasks; together they pass the largest count that a cell holds.
    packed = jaccard_join._pack(np.full(jaccard_join.SLICE, 100, np.uint8))
    batches = [pa.record_batch({"slice": pa.array([5]), "cells": pa.array([packed], pa.binary())}) for _ in range(3)]
    tracemalloc.start()
    (found,) = jaccard_join._add_cells((pa.scalar(5),), iter(batches))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.column("slice").to_pylist() == [5]
    assert set(jaccard_join._unpack(found.column("cells")[0].as_py())) == {255}
    assert peak < 10e6, peak
