"""Repeated lines against a brute-force edit distance."""

import random

from ratewise.llm.line_dedup import EDITS, PER_EDIT, drop_repeated_lines, similar_lines


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_pairs_match_brute_force(spark):
    rng = random.Random(5)
    lines = []
    for n in range(16):
        line = "".join(rng.choice("abcdeé ") for _ in range((1 + n % 2) * PER_EDIT + rng.randrange(-2, 8)))
        for _ in range(7):
            copy = list(line)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.choice([0, 1])] = rng.choice(["", "x", "y"])
            lines.append("".join(copy))
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(lines)], "doc_id long, text string")
    hashes = {r.h: r.text for r in docs.selectExpr("xxhash64(text) h", "text").collect()}
    found = {frozenset((hashes[r.a], hashes[r.b])) for r in similar_lines(docs).collect()}
    distinct = sorted(set(lines))
    allowed = lambda a, b: min(EDITS, min(len(a), len(b)) // PER_EDIT)
    assert found == {frozenset((a, b)) for a in distinct for b in distinct if a < b and distance(a, b) <= allowed(a, b)}
    assert {min(map(len, pair)) >= 2 * PER_EDIT for pair in found} == {True, False}


def test_first_occurrence_stays(spark):
    long = "a line that is long enough to be compared with others in every document of the table"
    rows = [(1, f"{long}\nshort\nshort", "k"), (2, f"short\n{long}!", None), (3, long, "k"), (4, None, "k"), (5, "", "k"), (6, "new\n\nshort\nshore", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert found == {1: f"{long}\nshort", 4: None, 5: "", 6: "new\n\nshore"}
