"""Words and word hashes of UTF-8 text, computed for many documents at once with NumPy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return;
A-Z count as a-z. These bytes never occur inside a multi-byte character, so words can be found on raw UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
#: Stands for a NULL id in arrays of numbers.
NO_ID = -(1 << 63)

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
EXACT = np.random.default_rng(20240501).integers(1, 2**63, 1 << 16, dtype=np.uint64)
CASELESS = EXACT[LOWER]
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def numbered(ids: pa.Array) -> np.ndarray:
    """Ids as 64-bit numbers, with ``NO_ID`` for NULL."""
    return ids.cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)


def named(ids: np.ndarray) -> pa.Array:
    """The reverse of ``numbered``."""
    return pa.array(ids, pa.int64(), mask=ids == NO_ID)


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes (one row at least).

    Yields (first row, end row, bytes of these rows, offset of each row in the bytes and their end). NULL is
    an empty text.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        end = min(end, n)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the index of its first word (with the end).

    ``separator`` tells for each of the 256 bytes whether it stands between words.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separator[data], out=inside[1:-1])
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | fresh))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | fresh))
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = CASELESS) -> np.ndarray:
    """A 64-bit hash of each span of ``data``.

    With the default ``values``, byte spans that differ only in the case of A-Z have the same hash; with ``EXACT``, only
    equal spans of bytes or of other numbers below 65,536 have.
    """
    up, down = _power(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, a place of each, and for every key the index of its distinct one."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    where = np.empty(len(keys), np.int64)
    where[order] = np.cumsum(new) - 1
    return ordered[new], order[new], where


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each row, its distinct ``width``-word shingles as ascending 64-bit hashes.

    A row with fewer words has its whole sequence as one shingle; a row without words has an empty set.
    """
    starts, ends, first = word_bounds(data, offsets)
    words = span_hashes(data, starts, ends)
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(rolled)]
    rolled = mix(rolled)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            short = np.uint64(b - a)
            for w in words[a:b]:
                short = np.uint64((int(short) * 0xA0761D6478BD642F + int(w)) & 0xFFFFFFFFFFFFFFFF)
            yield mix(np.array([short], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
