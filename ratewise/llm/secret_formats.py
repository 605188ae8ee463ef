"""Secrets in text: fixed patterns, and formats learned from what these patterns find.

The patterns find assigned credentials, access key ids and long hexadecimal strings. A sample of these becomes a prefix
tree of character classes per kind, whose statistically compatible states are merged into a probabilistic automaton.
All other strings that could be credentials are then scored by their likelihood under each automaton; those that fit as
well as the credentials it was learned from, and better than an automaton learned from strings without digits, which are
mostly ordinary words, are secrets too.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.graph import saved

KINDS = ("assign", "access", "hex")
SAMPLE = 1000
ALPHA = 0.05
#: Share of an automaton's own credentials that score below its limit.
MISSED = 0.05

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,}")
DIGIT = re.compile("[0-9]")

def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Matches of the fixed patterns as (start, kind, end, credential), by start and kind."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def free_strings(text: str, base: list[tuple[int, int, int, str]]) -> Iterator[re.Match]:
    """Strings that could be credentials and touch no span of ``base``, which is ordered by start."""
    at = reach = 0
    for found in CANDIDATE.finditer(text):
        while at < len(base) and base[at][0] < found.end():
            reach = max(reach, base[at][2])
            at += 1
        if reach <= found.start():
            yield found


_CLASS = str.maketrans({c: s for s, group in (("0", "0123456789"), ("a", "abcdef"), ("g", "ghijklmnopqrstuvwxyz"), ("A", "ABCDEF"), ("G", "GHIJKLMNOPQRSTUVWXYZ")) for c in group})
_CLASS_SIZE = {"0": 10, "a": 6, "g": 20, "A": 6, "G": 20}


class Automaton:
    """A probabilistic automaton learned from example strings by merging compatible states of their prefix tree.

    Two states are compatible when the frequencies of their endings and next characters differ by no more than the
    Hoeffding bound at ``ALPHA`` allows, and so on for the states that follow.
    """

    def __init__(self, examples: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[Counter] = [Counter()]
        for example in examples:
            state = 0
            for c in example.translate(_CLASS):
                self.count[state][c] += 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.count.append(Counter())
                state = self.next[state][c]
            self.count[state][""] += 1
        settled, frontier = [0], [(0, c) for c in sorted(self.next[0])]
        while frontier:
            frontier.sort(key=lambda edge: (-sum(self.count[self.next[edge[0]][edge[1]]].values()), edge))
            parent, c = frontier.pop(0)
            state = self.next[parent][c]
            if state in settled:
                continue
            match = next((s for s in settled if self._compatible(s, state)), None)
            if match is None:
                settled.append(state)
            else:
                self.next[parent][c] = match
                self._fold(match, state)
            frontier = [(s, c) for s in settled for c in self.next[s] if self.next[s][c] not in settled]
        scores = sorted(map(self.score, examples))
        self.limit = scores[int(MISSED * len(scores))] if scores else math.inf

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            if not n or not m:
                continue
            bound = math.sqrt(math.log(2 / ALPHA) / 2) * (n**-0.5 + m**-0.5)
            if any(abs(self.count[a][c] / n - self.count[b][c] / m) > bound for c in self.count[a].keys() | self.count[b].keys()):
                return False
            todo += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            if into == state:
                continue
            self.count[into].update(self.count[state])
            for c, after in self.next[state].items():
                if c in self.next[into]:
                    todo.append((self.next[into][c], after))
                else:
                    self.next[into][c] = after

    def score(self, text: str) -> float:
        """Log likelihood per character, less that of random letters, digits and signs."""
        state, total = 0, 0.0
        for c in [*text.translate(_CLASS), ""]:
            count = self.count[state] if state is not None else Counter()
            chance = (count[c] + 0.01) / (sum(count.values()) + 0.1)
            total += math.log(chance / _CLASS_SIZE.get(c, 1)) + math.log(68)
            state = self.next[state].get(c) if state is not None else None
        return total / (len(text) + 1)


def _examples(sample: int):
    """Per task, the shapes of the ``sample`` distinct credentials of each kind, and ordinary strings (kind -1), with the smallest hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, dict[int, str]] = {k: {} for k in (-1, 0, 1, 2)}
        most = dict.fromkeys(kept, 1 << 63)

        @lru_cache(1 << 16)
        def add(kind: int, value: str) -> None:
            key = int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), signed=True)
            if key < most[kind]:
                kept[kind][key] = value.translate(_CLASS)
                if len(kept[kind]) > 4 * sample:
                    kept[kind] = dict(sorted(kept[kind].items())[:sample])
                    most[kind] = max(kept[kind])

        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = base_spans(text)
                for _, kind, _, value in base:
                    add(kind, value)
                for found in free_strings(text, base):
                    if not DIGIT.search(found[0]):
                        add(-1, found[0])
        rows = [(kind, *x) for kind, found in kept.items() for x in sorted(found.items())[:sample]]
        yield pa.record_batch({n: pa.array([r[k] for r in rows], t) for k, (n, t) in enumerate((("kind", pa.int32()), ("hash", pa.int64()), ("shape", pa.string())))})

    return run


def _find(automata):
    """Counts, the digest of the base spans and all spans of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, ordinary = automata.value
        names = [*KINDS, *("like_" + k for k in KINDS)]
        write = lambda spans: ",".join(f"{names[kind]}:{a}:{b}" for a, kind, b in spans)

        @lru_cache(1 << 16)
        def format_of(shape: str) -> int | None:
            """The kind whose format a string of this shape fits best, if it fits one."""
            least = ordinary.score(shape) if len(ordinary.next) > 1 else -math.inf
            scores = [(a.score(shape), a.limit, k) for k, a in enumerate(learned) if len(a.next) > 1]
            fit = max(((score - limit, k) for score, limit, k in scores if score > least), default=(-1.0, 0))
            return fit[1] if fit[0] >= 0 else None

        for batch in batches:
            out: dict[str, list] = {n: [] for n in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")}
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = base_spans(text)
                spans = [(a, kind, b) for a, kind, b, _ in base]
                for kind, name in enumerate(KINDS):
                    out["n_" + name].append(sum(k == kind for _, k, _ in spans))
                out["base_sha256"].append(hashlib.sha256(write(spans).encode()).hexdigest())
                more = [(m.start(), format_of(m[0].translate(_CLASS)), m.end()) for m in free_strings(text, base)]
                out["spans"].append(write(sorted(spans + [(a, kind + len(KINDS), b) for a, kind, b in more if kind is not None])))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **{n: pa.array(v, pa.int64() if n[0] == "n" else pa.string()) for n, v in out.items()}})

    return run


def find_secrets(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Credentials in each text, by pattern and by learned format.

    ``docs`` has doc_id and text; NULL is an empty text, and repeated rows are searched one by one. At most ``sample`` distinct
    credentials of each kind, drawn by hash, teach an automaton; a kind without examples adds nothing. Only their shapes (character
    classes) leave the tasks, so that no credential is written anywhere. Returns doc_id, n_assign, n_access and n_hex (pattern
    matches), base_sha256 (of the pattern matches as ``kind:start:end`` joined by commas) and spans (all findings in that
    form; learned ones are like_assign, like_access and like_hex). Positions count characters; the end is exclusive.
    """
    texts = docs.select("doc_id", "text")
    examples = saved(texts.select("text").mapInArrow(_examples(sample), "kind int, hash long, shape string").distinct())
    shapes = lambda kind: [r["shape"] for r in examples.where(F.col("kind") == kind).orderBy("hash").limit(sample).collect()]
    learned = [Automaton(shapes(kind)) for kind in range(len(KINDS))]
    automata = docs.sparkSession.sparkContext.broadcast((learned, Automaton(shapes(-1))))
    return texts.mapInArrow(_find(automata), "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
