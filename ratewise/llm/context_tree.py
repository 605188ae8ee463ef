"""Language-model scores by context-tree weighting over the bytes of texts.

A text is a sequence of lower-cased words and one end. The model predicts each word byte by byte, with a closing
byte after the last. Each byte is eight binary decisions, and each decision mixes Krichevsky-Trofimov estimates
of all context depths, from no context to the last ``DEPTH`` bytes of the text, with the weights that context-tree
weighting gives them. Contexts run on across words, so word order counts.

Counts come from all training texts. The tree keeps every context that was seen ``LEAST`` times, so it grows with the
texts; rarer contexts of a node share one branch. It is cut into branches by the last ``TOP`` bytes, which lie on the
executors. Only what joins them, whose size the alphabet bounds, is gathered. Texts send their distinct codes to the
branches and get the probabilities back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.graph import saved
from ratewise.llm.wordhash import CHUNK_BYTES, LOWER, chunks, distinct, named, numbered, span_hashes, word_bounds

DEPTH = 7
TOP = 2
LEAST = 2
CHUNK = 1 << 23
#: About so many codes grow a tree at once; the branches of a part are grown in slices of this size.
SLICE = 1 << 18
FREQUENT_WORDS = 1 << 18
FLUSH = 1 << 20
END_OF_TEXT = np.uint64(1)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[new], np.add.reduceat(counts[order], new)


def pack(values: np.ndarray) -> bytes:
    """An array in little space: differences of neighbours where they are numbers of 64 bits, byte by byte."""
    if values.dtype == np.uint64:
        values = np.diff(values, prepend=np.uint64(0))
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    """The reverse of ``pack``."""
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    size = np.dtype(kind).itemsize
    values = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)
    return np.cumsum(values, dtype=np.uint64) if kind == np.uint64 else values


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``span_hashes`` of the words, some bytes at a time: it works with several 64-bit numbers for each byte."""
    cuts = np.append(np.searchsorted(starts, np.arange(0, len(data), CHUNK_BYTES // 2)), len(starts))
    spans = [(starts[a:b], ends[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]
    return np.concatenate([np.zeros(0, np.uint64), *(span_hashes(data[s[0] : e[-1]], s - s[0], e - s[0]) for s, e in spans)])


def _stream(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased words of all texts, each with its closing byte, and where each text begins (with the end)."""
    stop = np.cumsum(ends - starts + 1)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    letter = np.ones(stop[-1] if len(stop) else 0, bool)
    letter[stop - 1] = False
    stream = np.zeros(len(letter), np.uint8)
    stream[letter] = LOWER[data[np.cumsum(inside[:-1], dtype=np.int8) > 0]]
    return stream, np.append(0, stop)[bounds]


def _codes(stream: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each byte a code of the ``DEPTH`` bytes before it and itself; a 1 stands before the begin of a text."""
    code = stream.astype(np.uint64)
    for step in (1, 2, 4):
        code[step:] |= code[:-step] << np.uint64(8 * step)
    for place in range(DEPTH):
        at = first[:-1][np.diff(first) > place] + place
        code[at] = code[at] & np.uint64((1 << 8 * (place + 1)) - 1) | np.uint64(1 << 8 * (place + 1))
    return code


def _branch(codes: np.ndarray) -> np.ndarray:
    """A number for the branch of the tree that each code belongs to."""
    return ((codes >> np.uint64(8) & np.uint64((1 << 8 * TOP) - 1)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)


def _slice(codes: np.ndarray, slices: int) -> np.ndarray:
    """The slice of a part that each code belongs to; a branch lies in one slice."""
    # Parts follow the lower bits of the branch.
    return (_branch(codes) >> np.uint64(16)) % np.uint64(slices)


def _spread(kind: int, keys: np.ndarray, counts: np.ndarray, part: np.ndarray, parts: int) -> pa.RecordBatch:
    part = (part % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    full = [p for p in range(parts) if cuts[p] < cuts[p + 1]]
    return pa.record_batch({"kind": pa.array([kind] * len(full), pa.int32()), "part": pa.array(full, pa.int32()),
                            "keys": pa.array([pack(keys[order[cuts[p]:cuts[p + 1]]]) for p in full], pa.binary()),
                            "counts": pa.array([pack(counts[order[cuts[p]:cuts[p + 1]]]) for p in full], pa.binary())})


def _count(parts: int):
    """Words (kind -1) and codes (kind -2) of a task's texts, added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, codes = [], []

        def out() -> Iterator[pa.RecordBatch]:
            keys, counts = add_up(*(np.concatenate(x) for x in zip(*words)))
            yield _spread(-1, keys, counts, keys, parts)
            keys, counts = add_up(*(np.concatenate(x) for x in zip(*codes)))
            yield _spread(-2, keys, counts, _branch(keys), parts)
            words.clear()
            codes.clear()

        for batch in batches:
            for _, _, data, offsets in chunks(batch.column("text"), CHUNK):
                starts, ends, bounds = word_bounds(data, offsets)
                found, count = np.unique(_word_hashes(data, starts, ends), return_counts=True)
                words.append((np.append(found, END_OF_TEXT), np.append(count, len(offsets) - 1)))
                codes.append(np.unique(_codes(*_stream(data, starts, ends, bounds)), return_counts=True))
                if sum(len(x[0]) for x in words) + sum(len(x[0]) for x in codes) > 4 * FLUSH:
                    yield from out()
        if words:
            yield from out()

    return run


def _joined(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return add_up(*(np.concatenate([unpack(x.as_py(), kind) for x in table.column(name)]) for name, kind in (("keys", np.uint64), ("counts", np.int64))))


def _total(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Counts of all tasks."""
    keys, counts = _joined(table)
    return pa.table({"kind": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([key[1].as_py()], pa.int32()), "keys": pa.array([pack(keys)], pa.binary()), "counts": pa.array([pack(counts)], pa.binary())})


def _frequent(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("counts")):
                keys, counts = unpack(keys.as_py(), np.uint64), unpack(counts.as_py(), np.int64)
                often = counts >= least
                yield pa.record_batch({"n": [int(counts.sum())], "v": [len(counts)], "keys": pa.array([keys[often].tobytes()], pa.binary()), "counts": pa.array([counts[often].tobytes()], pa.binary())})

    return run


_log_gamma = np.vectorize(math.lgamma, otypes=[float])
#: Log gamma of n + 0.5 and of n + 1 for small n.
_GAMMA = {plus: _log_gamma(np.arange(1 << 14) + plus) for plus in (0.5, 1.0)}


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""

    def log_gamma(n: np.ndarray, plus: float) -> np.ndarray:
        known = _GAMMA[plus]
        out = known[np.minimum(n, len(known) - 1)]
        large = np.flatnonzero(n >= len(known))
        if len(large):
            out[large] = _log_gamma(n[large] + plus)
        return out

    return log_gamma(zeros, 0.5) + log_gamma(ones, 0.5) - log_gamma(zeros + ones, 1.0) - math.log(math.pi)


def _sums(at: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(at, n, size).astype(np.int64)


class Decisions:
    """The context tree of one of the eight decisions of a byte, or a part of it from depth ``first`` to ``last``.

    A node is a context with the bits of the byte that are already decided. ``keys``, ``zeros`` and ``ones`` are the nodes
    of depth ``last`` in ascending order; ``below`` has their log weighted probabilities where the tree goes on below.
    """

    def __init__(self, bit: int, first: int, last: int, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None):
        self.bit, self.first = bit, first
        self.levels, self.up = [(keys, zeros, ones)], []
        for d in range(last - 1, first - 1, -1):
            keys, _, up = distinct(self.levels[0][0] & self._mask(d))
            self.levels.insert(0, (keys, *(_sums(up, n, len(keys)) for n in self.levels[0][1:])))
            self.up.insert(0, up)
        self.kept = [zeros + ones >= LEAST for _, zeros, ones in self.levels]
        self.shares, self.rest = [np.ones(len(self.levels[-1][0]))], [(np.zeros_like(zeros), np.zeros_like(ones))]
        self.total = _log_kt(zeros, ones) if below is None else below
        for k in range(len(self.up) - 1, -1, -1):
            (keys, zeros, ones), up, kept = self.levels[k], self.up[k], self.kept[k + 1]
            rest = tuple(_sums(up[~kept], n[~kept], len(keys)) for n in self.levels[k + 1][1:])
            own, deeper = _log_kt(zeros, ones), _log_kt(*rest) + np.bincount(up[kept], self.total[kept], len(keys))
            self.total = np.logaddexp(own, deeper) - math.log(2)
            self.shares.insert(0, np.exp(own - math.log(2) - self.total))
            self.rest.insert(0, rest)

    def _mask(self, depth: int) -> np.uint64:
        return np.uint64((1 << 8 * depth + self.bit) - 1)

    def mix(self, ahead: np.ndarray, left: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Set the chance of a one for paths that stop at each node of the upper ``levels``.

        ``ahead`` and ``left`` are what shallower nodes add to it, and the weight that they leave, for each node of the first
        level. Returns the nodes of the last of these levels with the same for the nodes below them.
        """
        self.stops = []
        for k in range(levels):
            keys, zeros, ones = self.levels[k]
            if k:
                ahead, left = ahead[self.up[k - 1]], left[self.up[k - 1]]
            ahead, left = ahead + left * self.shares[k] * (ones + 0.5) / (zeros + ones + 1), left * (1 - self.shares[k])
            zeros, ones = self.rest[k]
            kept = self.kept[k] if self.first + k else np.ones(len(keys), bool)
            self.stops.append((keys[kept], (ahead + left * (ones + 0.5) / (zeros + ones + 1))[kept]))
        return keys, ahead, left


def descend(stops: list[tuple[np.ndarray, np.ndarray]], bit: int, first: int, codes: np.ndarray, one: np.ndarray) -> None:
    """Put the chance of a one at the deepest node of each code into ``one``, where ``stops`` have a node for it."""
    keys, alive = codes >> np.uint64(8 - bit), np.arange(len(codes))
    for k, (have, chance) in enumerate(stops):
        if not len(have):
            break
        wanted = keys[alive] & np.uint64((1 << 8 * (first + k) + bit) - 1)
        at = np.minimum(np.searchsorted(have, wanted), len(have) - 1)
        hit = have[at] == wanted
        alive = alive[hit]
        one[alive] = chance[at[hit]]


def _nodes(bit: int, codes: np.ndarray, counts: np.ndarray) -> Decisions:
    """The branches of one decision from depth ``TOP`` on, from ascending codes and their counts."""
    keys = codes >> np.uint64(8 - bit)
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    ones = counts * (codes >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64)
    total, ones = (np.add.reduceat(n, new) if len(new) else np.zeros(0, np.int64) for n in (counts, ones))
    return Decisions(bit, TOP, DEPTH, keys[new], total - ones, ones)


def roots(codes: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For each decision the first nodes of these branches: keys, zeros, ones and log weighted probabilities."""

    def first(bit: int, codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        # Only one tree is in memory at a time; its first nodes are a small part of it.
        tree = _nodes(bit, codes, counts)
        return *tree.levels[0], tree.total

    slices = len(codes) // SLICE + 1
    of, found = _slice(codes, slices), []
    for k in range(slices):
        own = of == k
        found.append([first(bit, codes[own], counts[own]) for bit in range(8)])
    return [tuple(map(np.concatenate, zip(*(x[bit] for x in found)))) for bit in range(8)]


def crown(branches: list[list[tuple[np.ndarray, ...]]]) -> list[tuple]:
    """For each decision the tree above all branches: its stops, and its last nodes with what they add and leave."""
    out = []
    for bit in range(8):
        if not branches:
            out.append(([], np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)))
            continue
        found = [np.concatenate(x) for x in zip(*(b[bit] for b in branches))]
        order = np.argsort(found[0])
        tree = Decisions(bit, 0, TOP, *(x[order] for x in found))
        n = len(tree.levels[0][0])
        last = tree.mix(np.zeros(n), np.ones(n), TOP)
        out.append((tree.stops, *last))
    return out


def _ones(bit: int, codes: np.ndarray, counts: np.ndarray, above: tuple, asked: np.ndarray) -> np.ndarray:
    """The chance that this decision is a one for each asked code; ``above`` is its part of the tree above the branches."""
    stops, keys, ahead, left = above
    one = np.full(len(asked), 0.5)
    descend(stops, bit, 0, asked, one)
    if len(codes):
        tree = _nodes(bit, codes, counts)
        at = np.searchsorted(keys, tree.levels[0][0] & tree._mask(TOP - 1))
        tree.mix(ahead[at], left[at], len(tree.levels))
        descend(tree.stops, bit, TOP, asked, one)
    return one


def score(codes: np.ndarray, counts: np.ndarray, top: list[tuple], asked: np.ndarray) -> np.ndarray:
    """log10 of the probability of the lowest byte of each asked code after the bytes above it.

    ``codes`` and ``counts`` are the branches that the asked codes belong to, ``top`` the tree above them.
    """
    out = np.zeros(len(asked))
    for bit, above in enumerate(top):
        one = _ones(bit, codes, counts, above, asked)
        out += np.log10(np.where(asked >> np.uint64(7 - bit) & np.uint64(1), one, 1 - one))
    return out


def answer(codes: np.ndarray, counts: np.ndarray, top: list[tuple], asks: list[np.ndarray]) -> list[np.ndarray]:
    """``score`` of the codes of each ask, with a slice of the branches in memory at a time."""
    slices = len(codes) // SLICE + 1
    out, of, wanted = [np.zeros(len(x), np.float32) for x in asks], _slice(codes, slices), [_slice(x, slices).astype(np.uint16) for x in asks]
    for k in range(slices):
        own, places = of == k, [np.flatnonzero(x == k) for x in wanted]
        asked, _, where = distinct(np.concatenate([x[at] for x, at in zip(asks, places)]))
        found = score(codes[own], counts[own], top, asked).astype(np.float32)[where]
        for into, at, part in zip(out, places, np.split(found, np.cumsum([*map(len, places)])[:-1])):
            into[at] = part
    return out


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, counts in zip(batch.column("keys"), batch.column("counts")):
            found = roots(unpack(keys.as_py(), np.uint64), unpack(counts.as_py(), np.int64))
            yield pa.record_batch({name: pa.array([[x[k].tobytes() for x in found]], pa.list_(pa.binary())) for k, name in enumerate(("keys", "zeros", "ones", "total"))})


_ROWS = pa.schema([("kind", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def _apply(parts: int, model):
    """Texts with the scores of their frequent words; other words and all codes go to the parts that count them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, log_often, end_log = model.value
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text"), CHUNK):
                chunk += 1
                starts, ends, bounds = word_bounds(data, offsets)
                hashes = _word_hashes(data, starts, ends)
                place = np.minimum(np.searchsorted(often, hashes), len(often) - 1)
                known = often[place] == hashes
                doc = np.repeat(np.arange(end - first), np.diff(bounds))
                stream, begin = _stream(data, starts, ends, bounds)
                rows = np.zeros((6, end - first))
                # Ids keep their bits in this table of doubles.
                rows[0] = numbered(batch.column("doc_id")[first:end]).view(np.float64)
                rows[1] = np.diff(bounds)
                # A text goes on with a word or ends; both have the chance they have after a word of the training texts.
                rows[2] = rows[1] * end_log[0] + end_log[1]
                rows[3] = np.bincount(doc, np.where(known, log_often[place], 0), end - first)
                rows[4] = np.bincount(doc, known, end - first)
                rows[5] = np.diff(begin)
                yield pa.record_batch([pa.array([0], pa.int32()), pa.array([chunk % parts], pa.int32()), pa.array([chunk]), pa.array([rows.tobytes()], pa.binary()), pa.array([pack(stream)], pa.binary())], schema=_ROWS)
                codes = np.unique(_codes(stream, begin))
                for ask in (_spread(1, hashes[~known], doc[~known].astype(np.int32), hashes[~known], parts), _spread(2, codes, np.zeros(len(codes), np.uint8), _branch(codes), parts)):
                    yield pa.record_batch([ask["kind"], ask["part"], pa.array([chunk] * len(ask), pa.int64()), ask["keys"], ask["counts"]], schema=_ROWS)

    return run


def _look_up(unseen: float, total: float, top):
    """Answers for the words and codes of each chunk that this part counts; texts pass through."""

    def run(table: pa.Table) -> pa.Table:
        kind = table.column("kind").to_numpy()
        counted = lambda k: _joined(rows) if len(rows := table.filter(pa.array(kind == k))) else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        words, counts = counted(-1)
        words, counts = (words, counts) if len(words) else (np.zeros(1, np.uint64), np.zeros(1, np.int64))
        logs = np.log10((counts + 0.5) / total)
        answers = {}
        if len(asks := np.flatnonzero(kind == 2)):
            answers = dict(zip(asks, answer(*counted(-2), top.value, [unpack(table["keys"][k].as_py(), np.uint64) for k in asks])))
        keep, out = np.flatnonzero(kind >= 0), []
        for k in keep:
            if kind[k] == 0:
                out.append(table["keys"][k].as_py())
            elif kind[k] == 2:
                out.append(pack(answers[k]))
            else:
                seek, doc = unpack(table["keys"][k].as_py(), np.uint64), unpack(table["counts"][k].as_py(), np.int32)
                at = np.minimum(np.searchsorted(words, seek), len(words) - 1)
                hit = (words[at] == seek) & (counts[at] > 0)
                out.append(np.stack([np.bincount(doc, np.where(hit, logs[at], unseen)), np.bincount(doc, hit)]).tobytes())
        rows = table.take(pa.array(keep))
        text = pa.array([x.as_py() if k == 0 else None for k, x in zip(kind[keep], rows["counts"])], pa.binary())
        return pa.table([rows["kind"], rows["part"], rows["chunk"], pa.array(out, pa.binary()), text], schema=_ROWS)

    return run


def _finish(parts: int):
    """Sums over the words and bytes of each text of a chunk."""

    def run(table: pa.Table) -> pa.Table:
        kind = table.column("kind").to_numpy()
        head = int(np.flatnonzero(kind == 0)[0])
        rows = np.frombuffer(table["keys"][head].as_py()).reshape(6, -1).copy()
        begin = np.append(0, np.cumsum(rows[5].astype(np.int64)))
        every = _codes(unpack(table["counts"][head].as_py(), np.uint8), begin)
        # Large arrays go as soon as they have served: each has a number for every byte of the chunk.
        place = np.argsort(every)
        every = every[place]
        new = np.ones(len(every), bool)
        np.not_equal(every[1:], every[:-1], out=new[1:])
        codes, times = every[new], np.diff(np.flatnonzero(new), append=len(new))
        del every, new
        part = (_branch(codes) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts, log = np.searchsorted(part[order], np.arange(parts + 1)), np.zeros(len(codes), np.float32)
        for k in np.flatnonzero(kind > 0):
            if kind[k] == 1:
                more = np.frombuffer(table["keys"][k].as_py()).reshape(2, -1)
                rows[3:5, : more.shape[1]] += more
            else:
                p = table["part"][k].as_py()
                log[order[cuts[p] : cuts[p + 1]]] = unpack(table["keys"][k].as_py(), np.float32)
        found = np.empty(len(place), np.float32)
        found[place] = np.repeat(log, times)
        del place
        rows[2] += np.bincount(np.repeat(np.arange(rows.shape[1]), np.diff(begin)), found, rows.shape[1])
        return pa.table({"doc_id": named(rows[0].view(np.int64)), "n_words": rows[1].astype(np.int64), "n_known": rows[4].astype(np.int64), "base_score": rows[3], "score": rows[2]})

    return run


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """log10 of the probability of every text under a context tree learned from the rows where ``training`` holds.

    ``docs`` has doc_id and text; other columns serve ``training`` only. NULL counts as an empty
    text, which is one end. Returns doc_id, n_tokens (words and the end), n_known (tokens seen in training),
    train_tokens, base_score (smoothed single-token frequencies) and score (the context tree). Without training
    rows, every byte and token has the same chance.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    learn = texts.where("training").select("text")
    n_docs, n_bytes = learn.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    counted = learn.mapInArrow(_count(parts), "kind int, part int, keys binary, counts binary").groupBy("kind", "part")
    counted = saved(counted.applyInArrow(_total, "kind int, part int, keys binary, counts binary"))
    words = counted.where("kind = -1").select("part", "keys", "counts")
    often = words.mapInArrow(_frequent(n_bytes / FREQUENT_WORDS / 2), "n long, v long, keys binary, counts binary").collect()
    n, v = sum(x.n for x in often), sum(x.v for x in often)
    total = n + 0.5 * (v + 1)
    read = lambda rows: add_up(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x["keys"], np.uint64) for x in rows)]), np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(x["counts"], np.int64) for x in rows)]))
    keys, counts = read(often)
    keys, counts = (keys, counts) if len(keys) else (np.zeros(1, np.uint64), np.zeros(1, np.int64))
    numbers = (np.uint64, np.int64, np.int64, np.float64)
    branches = counted.where("kind = -2").select("keys", "counts").mapInArrow(_roots, "keys array<binary>, zeros array<binary>, ones array<binary>, total array<binary>").collect()
    top = spark.sparkContext.broadcast(crown([[tuple(map(np.frombuffer, x, numbers)) for x in zip(*row)] for row in branches]))
    ends = np.log10([(n - n_docs + 0.5) / (n + 1), (n_docs + 0.5) / (n + 1)])
    model = spark.sparkContext.broadcast((keys, np.log10((counts + 0.5) / total), ends))

    columns = "kind int, part int, chunk long, keys binary, counts binary"
    asked = texts.select("doc_id", "text").mapInArrow(_apply(parts, model), columns)
    vocabulary = counted.select("kind", "part", F.lit(0).cast("long").alias("chunk"), "keys", "counts")
    unseen = math.log10(0.5 / total)
    answered = asked.union(vocabulary).groupBy("part").applyInArrow(_look_up(unseen, total, top), columns)
    scored = answered.groupBy("chunk").applyInArrow(_finish(parts), "doc_id long, n_words long, n_known long, base_score double, score double")
    end = math.log10(((n_docs or 0) + 0.5) / total)
    return scored.select("doc_id", (F.col("n_words") + 1).alias("n_tokens"), (F.col("n_known") + (1 if n_docs else 0)).alias("n_known"),
                         F.lit(n).cast("long").alias("train_tokens"), (F.col("base_score") + end).alias("base_score"), "score")
