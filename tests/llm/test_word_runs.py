"""Runs of repeating words against a brute-force search."""

import hashlib
import random

import pytest

from ratewise.llm.word_runs import periodic_runs, run_digests


def brute_force(words, least, repeats):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(least, repeats * period):
                found.setdefault((start, stop + period - start), period)
            start = stop + 1
    runs = sorted((s, n, p) for (s, n), p in found.items())
    dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for k, w in enumerate(words) if k not in dropped)


def made_texts():
    """Random words with repeated stretches, some of them nested."""
    rng = random.Random(5)
    texts = []
    for k in range(300):
        words = []
        while len(words) < rng.choice([5, 60, 400]):
            part = [rng.choice("abé"[: 1 + k % 3]) for _ in range(rng.choice([1, 2, 3, 7, 16, 17, 40]))]
            words += part * rng.randrange(1, 9) + part[: rng.randrange(len(part) + 1)]
            if rng.random() < 0.2:
                words = words * 3
        texts.append(words)
    return texts


@pytest.mark.parametrize("least, repeats", [(24, 3), (3, 3), (10, 4)])
def test_runs_equal_brute_force(spark, least, repeats):
    texts = made_texts()
    docs = spark.createDataFrame([(k, rng_joined(k, w)) for k, w in enumerate(texts)], "doc_id long, text string")
    rows = periodic_runs(docs, least, repeats).collect()
    assert len(rows) == len(texts)
    for row in rows:
        runs, left = brute_force(texts[row.doc_id], least, repeats)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == left


def rng_joined(seed, words):
    rng = random.Random(seed)
    return rng.choice(["", " \n"]) + "".join(w + rng.choice([" ", "\n", " \t "]) for w in words)


def test_odd_texts(spark):
    rows = [(1, None), (1, ""), (2, " \n "), (None, "x " * 30), (3, "word " * 200000), (4, "a b c"), (4, "a b c"), (5, "A a " * 12)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, runs string")
    found = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=str)
    assert found == sorted([(1, [], ""), (1, [], ""), (2, [], ""), (None, [(0, 30, 1)], "x"), (3, [(0, 200000, 1)], "word"), (4, [], "a b c"),
                            (4, [], "a b c"), (5, [(0, 24, 2)], "A a")], key=str)
    assert periodic_runs(docs.where("false")).collect() == []


def test_digests(spark):
    texts = {1: "a b " * 12 + "c " + "d " * 24, 2: "x " * 30 + "y z " * 30, 3: None}
    found = {r.doc_id: r for r in run_digests(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1])[1:] == (2, 25, 24, 1, 24000, sha("0,24,2\n25,24,1\n"), sha("a b c d"))
    assert tuple(found[2])[1:] == (2, 0, 30, 1, 30000, sha("0,30,1\n30,60,2\n"), sha("x y z"))
    assert tuple(found[3])[1:] == (0, None, None, None, None, sha(""), sha(""))
