"""Quality rules for text: compression bands, beside a few counts.

Text that says the same again and again compresses too well, and encoded or random data hardly at all. The ratio of
compressed to plain bytes (zstandard) must lie inside a band, for the whole text and for its chunks of ``CHUNK`` bytes.
Short texts compress worse, so each band holds from a length on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.wordhash import EXACT, chunks, distinct, mix, span_hashes, word_bounds

CHUNK = 2048
#: Least bytes of a text or chunk, and the lowest and highest ratio allowed from there on. Shorter texts are not judged.
BANDS = ((64, 0.40, 2.00), (128, 0.40, 1.00), (256, 0.35, 0.85), (512, 0.33, 0.78), (1024, 0.30, 0.72), (4096, 0.25, 0.70), (32768, 0.20, 0.70))
#: A text is rejected when chunks outside their band hold more than this share of its bytes.
CHUNK_SHARE = 0.25
SYMBOLS = b"#*$%&|<>"
WINDOW = 5

_LINE_END = np.zeros(256, bool)
_LINE_END[10] = True
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of each text."""
    size = len(offsets) - 1
    total = lambda marks: np.diff(np.r_[0, np.cumsum(marks)][offsets])
    starts, ends, bounds = word_bounds(data, offsets)
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    in_word = np.cumsum(edge[:-1], dtype=np.int8) > 0

    line_start, line_end, line_bounds = word_bounds(data, offsets, _LINE_END)
    text = np.repeat(np.arange(size), np.diff(line_bounds))
    worded = np.searchsorted(starts, line_start) < np.searchsorted(starts, line_end)
    text = text[worded]
    lines = mix(span_hashes(data, line_start[worded], line_end[worded], EXACT) + text.astype(np.uint64))
    _, first, _ = distinct(lines)
    repeated = np.bincount(text, minlength=size) - np.bincount(text[first], minlength=size)

    words = span_hashes(data, starts, ends, EXACT)
    text = np.repeat(np.arange(size), np.diff(bounds))
    windows = np.zeros(max(len(words) - WINDOW + 1, 0), np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(windows)]
    at = np.flatnonzero(text[: len(windows)] == text[len(text) - len(windows) :])
    _, _, which = distinct(mix(mix(windows[at]) + text[at].astype(np.uint64)))
    covered = np.zeros(len(words) + 1, np.int64)
    again = at[np.bincount(which, minlength=1)[which] > 1] if len(at) else at
    covered[again] += 1
    covered[again + WINDOW] -= 1
    covered = np.r_[0, np.cumsum(np.cumsum(covered[:-1]) > 0)]
    return dict(zip(_COUNTS, (np.diff(bounds), total(in_word & (data & 0xC0 != 0x80)), total(_SYMBOL[data]), repeated, np.diff(covered[bounds]))))


def outside(size: int, packed: int) -> str | None:
    """What is wrong with ``size`` bytes that compress to ``packed``: 'repetitive', 'incompressible' or None."""
    band = next((b for b in reversed(BANDS) if size >= b[0]), None)
    if band is None or band[1] * size <= packed <= band[2] * size:
        return None
    return "repetitive" if packed < band[1] * size else "incompressible"


def judge(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float | None, float, str | None]:
    """The ratio of a whole text (None if empty), the share of its bytes in chunks outside their band, and why it is rejected."""
    packed = len(compressor.compress(text))
    reason = outside(len(text), packed)
    wrong: dict[str, int] = {}
    if len(text) > CHUNK:
        for at in range(0, len(text), CHUNK):
            part = text[at : at + CHUNK]
            found = outside(len(part), len(compressor.compress(part)))
            if found:
                wrong[found] = wrong.get(found, 0) + len(part)
    share = sum(wrong.values()) / max(len(text), 1)
    if reason is None and share > CHUNK_SHARE:
        reason = max(sorted(wrong), key=wrong.get) + " chunks"
    return packed / len(text) if text else None, share, reason


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    for batch in batches:
        for first, end, data, offsets in chunks(batch.column("text")):
            found = _counts(data, offsets)
            verdicts = [judge(data[a:b].tobytes(), compressor) for a, b in zip(offsets, offsets[1:])]
            ratio, share, reason = zip(*verdicts)
            yield pa.record_batch({"doc_id": batch.column("doc_id")[first:end], **{name: pa.array(found[name].astype(np.int64)) for name in _COUNTS},
                                   "ratio": pa.array(ratio, pa.float64()), "chunk_share": pa.array(share, pa.float64()), "reason": pa.array(reason, pa.string())})


def judge_texts(docs: DataFrame) -> DataFrame:
    """Counts and a verdict for each whole text of ``docs`` (doc_id and text), one row per row.

    Returns doc_id; n_words; word_chars (characters in words); n_symbols (of ``#*$%&|<>``); n_dup_lines (lines with a word that
    equal an earlier line); n_repeat_words (words in windows of five that occur twice or more in the text); base_failed (under
    ten words, or over a fifth of them in such windows); ratio (compressed to plain bytes); chunk_share (bytes in chunks outside
    their band); reason ('repetitive', 'incompressible', either with ' chunks', or NULL) and kept (neither base_failed nor a
    reason). NULL counts as an empty text: no words, so not kept. Repeated rows and ids are judged each on their own; other
    columns are not read.
    """
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    found = docs.select(docs.doc_id.cast("long").alias("doc_id"), "text").mapInArrow(_measure, f"doc_id long, {counts}, ratio double, chunk_share double, reason string")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("reason").isNull())
