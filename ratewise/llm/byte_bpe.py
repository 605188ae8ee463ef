"""Byte-level BPE encoding and decoding with DuckDB inside Spark tasks.

The rank file gives each token's bytes and rank; the rank is also the token's id. Each match of the split pattern is
encoded alone: a recursive query lays its tokens out as rows of (word, position), joins neighbours to the table of
possible merges and contracts the leftmost pair of lowest rank of every word until none is left. Decoding joins ids to
their bytes and puts these together in order of position.

A task keeps the words it has met, so both queries see each distinct word of many texts once.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ratewise.llm.wordhash import EXACT, chunks, distinct, span_hashes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
KEPT_WORDS = 2_000_000
WORDS_AT_ONCE = 50_000
STEPS_AT_ONCE = 64

#: Contracts the pairs of each word, at most STEPS_AT_ONCE times, and returns the tokens and steps of each.
CONTRACT = f"""
with recursive token(word, ids, step) as (
    select word, ids, 0 from start
    union all (
        with pair as (
            select word, unnest(ids[:-2]) as first, unnest(ids[2:]) as second, generate_subscripts(ids[2:], 1) as position
            from token where step < {STEPS_AT_ONCE}
        ), best as (
            select word, min(merged::bigint * 4294967296 + position) as best from pair join merge using (first, second) group by word
        )
        select word, ids[:best % 4294967296 - 1] || [best // 4294967296] || ids[best % 4294967296 + 2:], step + 1
        from token join best using (word)
    )
)
select word, arg_max(ids, step), max(step) from token group by word
"""

DECODE = "select text, string_agg(bytes, '' order by position) as bytes from ids join vocabulary using (id) group by text order by text"


def rank_file(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def read_ranks(ranks: bytes) -> dict[bytes, int]:
    """The rank of each token's bytes, from the contents of a rank file."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}


class Memo:
    """Rows of numbers of any length, kept by 64-bit key; starts anew when ``KEPT_WORDS`` are kept."""

    def __init__(self, kind: type):
        self.keys, self.starts, self.lengths, self.values = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Places of the keys that are not kept."""
        if len(self.keys) > KEPT_WORDS:
            self.__init__(self.values.dtype.type)
        if not len(self.keys):
            return np.arange(len(keys))
        return np.flatnonzero(self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys)

    def add(self, keys: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> None:
        starts = np.cumsum(lengths) - lengths + len(self.values)
        at = np.searchsorted(self.keys, keys)
        self.keys, self.starts, self.lengths = np.insert(self.keys, at, keys), np.insert(self.starts, at, starts), np.insert(self.lengths, at, lengths)
        self.values = np.r_[self.values, values]

    def rows(self, keys: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of ``keys[where]`` one after another, and the length of each."""
        at = np.searchsorted(self.keys, keys)[where]
        lengths = self.lengths[at]
        return self.values[np.repeat(self.starts[at] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())], lengths


def _may_be_blank(ascii_blanks: str, others: list[int]) -> np.ndarray:
    found = np.zeros(256, bool)
    found[[*map(ord, ascii_blanks), *others]] = True
    return found


# Bytes that can end or begin a blank character of the split pattern: ASCII blanks, and U+0085, U+00A0, U+1680, U+2000 to
# U+200A, U+2028, U+2029, U+202F, U+205F and U+3000 in UTF-8.
BLANK_ENDS = _may_be_blank(" \t\n\v\f\r", [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
BLANK_BEGINS = _may_be_blank(" \t\n\v\f\r", [0xC2, 0xE1, 0xE2, 0xE3])


def _cuts(offsets: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text that is not empty, and at the places in ``more``."""
    begins = np.zeros(offsets[-1] + 1, bool)
    begins[offsets] = begins[more] = True
    return np.flatnonzero(begins[:-1])


class Coder:
    """Encodes and decodes with one rank file."""

    def __init__(self, ranks: bytes):
        self.tokens = read_ranks(ranks)
        self.pattern = regex.compile(PATTERN)
        self.encoded, self.decoded = Memo(np.int32), Memo(np.uint8)
        self.opens = np.zeros(max(self.tokens.values()) + 1, bool)
        self.opens[[i for t, i in self.tokens.items() if t[:1] == b" "]] = True
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        pairs = [(self.tokens[t[:k]], self.tokens[t[k:]], i) for t, i in self.tokens.items() for k in range(1, len(t)) if t[:k] in self.tokens and t[k:] in self.tokens]
        self._table("merge", first=[p[0] for p in pairs], second=[p[1] for p in pairs], merged=[p[2] for p in pairs])
        self._table("vocabulary", id=list(self.tokens.values()), bytes=[t.hex() for t in self.tokens])

    def _table(self, name: str, **columns: list) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"create table {name} as select * from given")
        self.db.unregister("given")

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word, contracted until no neighbours can merge."""
        out: list[list[int]] = [[self.tokens[w]] if w in self.tokens else [] for w in words]
        byte = np.array([self.tokens[bytes([b])] for b in range(256)])
        todo = [k for k, w in enumerate(words) if w and not out[k]]
        for at in range(0, len(todo), WORDS_AT_ONCE):
            rows = {k: byte[np.frombuffer(words[k], np.uint8)] for k in todo[at : at + WORDS_AT_ONCE]}
            while rows:
                ends = np.cumsum([0, *map(len, rows.values())])
                self.db.register("start", pa.table({"word": list(rows), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(list(rows.values()))))}))
                found = self.db.execute(CONTRACT).fetchall()
                for k, ids, step in found:
                    out[k] = ids
                rows = {k: np.array(ids) for k, ids, step in found if step == STEPS_AT_ONCE}
        return out

    def _ids(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces of text one after another, and how many each has."""
        parts = [self.pattern.findall(p.decode()) for p in pieces]
        words = list(set(chain.from_iterable(parts)))
        known = dict(zip(words, self.encode_words([w.encode() for w in words])))
        ids = [known[ws[0]] if len(ws) == 1 else list(chain.from_iterable([known[w] for w in ws])) for ws in parts]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that follow each other in ``data``, and where those of each text begin and end.

        A space always belongs to what follows, unless three blanks meet. So texts are cut at their spaces, and each
        distinct piece is encoded once. A text where three blanks meet is one piece.
        """
        space = np.flatnonzero(data == 32)
        inner = space[(space > 0) & (space < len(data) - 1)]
        risky = inner[BLANK_ENDS[data[inner - 1]] & BLANK_BEGINS[data[inner + 1]]]
        whole = np.zeros(len(offsets), bool)
        whole[np.searchsorted(offsets, risky, "right") - 1] = True
        space = space[~whole[np.searchsorted(offsets, space, "right") - 1]]
        starts = _cuts(offsets, space)
        ends = np.append(starts[1:], len(data))
        keys, first, where = distinct(span_hashes(data, starts, ends, EXACT))
        new = self.encoded.missing(keys)
        if len(new):
            text = data.tobytes()
            ids, lengths = self._ids([text[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            self.encoded.add(keys[new], lengths, ids)
        ids, lengths = self.encoded.rows(keys, where)
        return ids, np.r_[0, np.cumsum(lengths)][np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of sequences of ids that follow each other, and where those of each sequence begin and end.

        Sequences are cut before each token that opens with a space, and each distinct piece is decoded once.
        """
        starts = _cuts(offsets, np.flatnonzero(self.opens[ids]))
        ends = np.append(starts[1:], len(ids))
        keys, first, where = distinct(span_hashes(ids, starts, ends, EXACT))
        new = self.decoded.missing(keys)
        if len(new):
            begin, lengths = starts[first[new]], (ends - starts)[first[new]]
            at = np.repeat(begin - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
            self.db.register("ids", pa.table({"text": np.repeat(np.arange(len(new)), lengths), "position": at, "id": ids[at]}))
            found = [bytes.fromhex(x) for _, x in self.db.execute(DECODE).fetchall()]
            self.decoded.add(keys[new], np.array([*map(len, found)], np.int64), np.frombuffer(b"".join(found), np.uint8))
        out, lengths = self.decoded.rows(keys, where)
        return out, np.r_[0, np.cumsum(lengths)][np.searchsorted(starts, offsets)]


_coders: dict[bytes, Coder] = {}


def coder(ranks: bytes) -> Coder:
    """The coder of this process for a rank file."""
    key = hashlib.sha256(ranks).digest()
    if key not in _coders:
        _coders[key] = Coder(ranks)
    return _coders[key]


# The decimal digits of every id after a space, and which of these bytes are in use.
_DIGITS = np.array([f" {i}".ljust(6) for i in range(1 << 16)], "S6").view(np.uint8).reshape(-1, 6)
_USED = np.arange(6) < np.array([len(str(i)) + 1 for i in range(1 << 16)])[:, None]


def decimal(ids: np.ndarray) -> bytes:
    """Ids as decimal numbers joined by spaces."""
    return _DIGITS[ids][_USED[ids]].tobytes()[1:]


def _round_trip(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(ranks.value)
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text")):
                ids, at = code.encode(data, offsets)
                back, back_at = code.decode(ids, at)
                back = back.tobytes()
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[first:end], "n_tokens": pa.array(np.diff(at)),
                    "ids_sha256": pa.array([hashlib.sha256(decimal(ids[a:b])).hexdigest() for a, b in zip(at, at[1:])]),
                    "decoded_sha256": pa.array([hashlib.sha256(back[a:b]).hexdigest() for a, b in zip(back_at, back_at[1:])])})

    return run


# Bytes of text encoded at once where whole documents pass through.
TEXT_BYTES = 1 << 19


def _encode(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(ranks.value)
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text"), TEXT_BYTES):
                ids, at = code.encode(data, offsets)
                kept = {n: c[first:end] for n, c in zip(batch.schema.names, batch.columns)}
                yield pa.record_batch(kept | {"ids": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))})

    return run


def encode_texts(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """``docs`` (with a text column) and the token ids of each text in a column ids, which replaces one of that name.

    NULL and empty texts have no ids. Special tokens are never made; their names in a text are ordinary text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file(tokenizer_folder))
    docs = docs.drop("ids")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_encode(ranks), f"{columns}, ids array<int>")


def round_trip_digests(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    ``docs`` has doc_id and text; NULL is an empty text. Returns doc_id, n_tokens, ids_sha256 (of the decimal ids
    joined by spaces) and decoded_sha256 (of the decoded bytes, which equals that of the text).
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file(tokenizer_folder))
    return docs.select("doc_id", "text").mapInArrow(_round_trip(ranks), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
