"""Counts against a plain recount, and texts that compression must tell apart."""

import base64
import random
import re

from ratewise.llm.compression_rules import judge_texts


def recount(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), repeated, len(inside)


def test_counts_equal_a_recount(spark):
    rng = random.Random(3)
    pieces = ["a", "b", "é漢", "c#", "|", "\n", " ", "\t", "\r\n", " ", "one line\n", "a b a b c\n", "\x85", "\xa0"]
    texts = [None, "", " \n", "a a a a a a", "a b c d", *["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randrange(80))) for _ in range(400)]]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, ratio int")
    rows = judge_texts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = recount(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (r.n_words < 10 or 100 * expected[4] > 20 * r.n_words)
        assert r.kept == (not r.base_failed and r.reason is None)


def prose(rng, n):
    """Made-up words in a made-up order."""
    words = ["".join(rng.choices("etaoinshrdlucmfw", k=rng.randrange(2, 9))) for _ in range(400)]
    return " ".join(rng.choices(words, k=n))


def test_bands(spark):
    rng = random.Random(4)
    noise = base64.b64encode(rng.randbytes(6000)).decode()
    spaced = " ".join(noise[k : k + 40] for k in range(0, len(noise), 40))
    nearly_same = " ".join(f"item {k} is in stock and ships today;" for k in range(1000))
    texts = {1: prose(rng, 300), 2: prose(rng, 20000), 3: nearly_same, 4: spaced, 5: prose(rng, 600) + " " + nearly_same[:12000], 6: prose(rng, 12), 7: prose(rng, 2500) + " " + spaced[:700]}
    found = {r.doc_id: r for r in judge_texts(spark.createDataFrame([*texts.items(), (2, texts[2])], "doc_id long, text string")).collect()}
    assert {k: r.reason for k, r in found.items()} == {1: None, 2: None, 3: "repetitive", 4: "incompressible", 5: found[5].reason, 6: None, 7: None}
    assert found[5].reason.startswith("repetitive")
    assert [k for k in sorted(found) if found[k].kept] == [1, 2, 6, 7]
    assert judge_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
