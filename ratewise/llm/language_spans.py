"""Languages of mixed text: scripts narrow the choice, then the best path through per-word scores labels spans.

Each word gets a score per language from its letter trigrams. The script of its first letter leaves only the
languages that training texts write in it. A Viterbi search then finds the labels with the best sum of scores,
where each switch of language costs ``SWITCH``. Texts are searched in stretches of ``STRETCH`` words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.graph import saved
from ratewise.llm.wordhash import LOWER, chunks, word_bounds

TRIGRAM_BITS = 16
SWITCH = 12.0
WRONG_SCRIPT = -30.0
UNDETERMINED = "und"

# First code points of Unicode ranges: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic, Thai and other South-East
# Asian, Georgian, Ethiopic and other, Latin and Greek extensions, symbols, kana, Han, Hangul, compatibility forms.
SCRIPT_STARTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1200, 0x1E00, 0x2000, 0x3040, 0x3400, 0xAC00, 0xF900])

_SEPARATOR = np.ones(256, bool)
_SEPARATOR[128:] = _SEPARATOR[65:91] = _SEPARATOR[97:123] = False


def _lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z and the capitals of the Latin-1 range (second byte after 0xC3) in lower case."""
    out = LOWER[data]
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    out[capital] += 0x20
    return out


def _trigrams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word and the hashed value of every byte trigram of ``<word>``."""
    lengths = ends - starts
    word = np.repeat(np.arange(len(starts)), lengths)
    at = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths - starts, lengths)
    padded = np.r_[np.uint8(0), _lower(data), np.uint8(0)].astype(np.uint32)
    left = np.where(at == starts[word], 1, padded[at])
    right = np.where(at == ends[word] - 1, 2, padded[at + 2])
    return word, ((left | padded[at + 1] << 8 | right << 16) * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAM_BITS)


def _scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The script range of the first character of each word."""
    b = np.r_[data, np.zeros(4, np.uint8)].astype(np.int64)
    one, two, three, four = (b[starts + k] for k in range(4))
    point = np.select([one < 0xC0, one < 0xE0, one < 0xF0], [one, (one & 31) << 6 | two & 63, (one & 15) << 12 | (two & 63) << 6 | three & 63], 0x20000)
    return np.searchsorted(SCRIPT_STARTS, point, "right") - 1


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language of a task's texts, trigram counts followed by word counts per script."""
    size = 1 << TRIGRAM_BITS
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for first, end, data, offsets in chunks(batch.column("text")):
            starts, ends, bounds = word_bounds(data, offsets, _SEPARATOR)
            names, lang = np.unique(langs[first:end].astype(str), return_inverse=True)
            of_word = np.repeat(lang, np.diff(bounds))
            word, gram = _trigrams(data, starts, ends)
            script = _scripts(data, starts)
            for k, name in enumerate(names):
                have = counts.setdefault(name, np.zeros(size + len(SCRIPT_STARTS), np.int64))
                have[:size] += np.bincount(gram[of_word[word] == k], minlength=size)
                have[size:] += np.bincount(script[of_word == k], minlength=len(SCRIPT_STARTS))
    yield pa.record_batch({"lang": pa.array(list(counts), pa.string()), "counts": pa.array([x.tobytes() for x in counts.values()], pa.binary())})


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, counts in zip(batch.column("lang").to_pylist(), batch.column("counts")):
            total[lang] = total.get(lang, 0) + np.frombuffer(counts.as_py(), np.int64)
    yield pa.record_batch({"lang": pa.array(list(total), pa.string()), "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())})


def best_labels(scores: np.ndarray, lengths: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Labels with the best sum of scores less switching costs, for many sequences at once.

    ``scores`` holds the scores of all sequences one after another, a row per word and a column per label.
    """
    out = np.zeros(len(scores), np.int64)
    order = np.argsort(-lengths, kind="stable")
    begins = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    stay, turn = [], []
    value = np.zeros((len(lengths), scores.shape[1]))
    for t in range(steps):
        n = active[t]
        now = value[:n]
        top = now.argmax(1)
        jump = (now[np.arange(n), top] - switch)[:, None]
        stay.append(now >= jump)
        turn.append(top)
        value[:n] = np.maximum(now, jump) + scores[begins[:n] + t]
    label = value.argmax(1)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        out[begins[:n] + t] = label[:n]
        label[:n] = np.where(stay[t][np.arange(n), label[:n]], label[:n], turn[t])
    return out


def _label(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table, allowed = model.value
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text")):
                starts, ends, bounds = word_bounds(data, offsets, _SEPARATOR)
                n_words = np.diff(bounds)
                letters = n_words > 0
                ascii_letter = np.r_[0, np.cumsum(~_SEPARATOR[data] & (data < 128))]
                for k in np.flatnonzero(letters & (ascii_letter[offsets[1:]] == ascii_letter[offsets[:-1]])):
                    letters[k] = any(map(str.isalpha, batch.column("text")[first + k].as_py()))
                word, gram = _trigrams(data, starts, ends)
                cuts = np.searchsorted(word, np.arange(len(starts)))
                scores = np.add.reduceat(table[gram], cuts) if len(starts) else np.zeros((0, len(names)), np.float32)
                scores += allowed[_scripts(data, starts)]
                labels = best_labels(scores, n_words)
                doc = np.repeat(np.arange(end - first), n_words)
                share = np.zeros((end - first, len(names)))
                np.add.at(share, (doc, labels), 1)
                best = share.argmax(1)
                new = np.flatnonzero(np.r_[True, (labels[1:] != labels[:-1]) | (doc[1:] != doc[:-1])]) if len(doc) else np.zeros(0, np.int64)
                spans = pa.StructArray.from_arrays([pa.array(names[labels[new]], pa.string()), pa.array(new - bounds[doc[new]], pa.int64()), pa.array(np.diff(np.r_[new, len(doc)]), pa.int64())], ["lang", "first_word", "n_words"])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[first:end], "lang_pred": pa.array(np.where(letters, names[best], UNDETERMINED), pa.string()),
                    "score": pa.array(np.where(letters, share.max(1) / np.maximum(n_words, 1), 0.0)),
                    "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[new], np.arange(end - first + 1)), pa.int32()), spans)})

    return run


def label_languages(docs: DataFrame, training: Column) -> DataFrame:
    """The main language of every text and the spans of each language in it.

    ``docs`` has doc_id, text and lang; languages are learned from the rows where ``training`` holds and lang and text
    are not NULL, and predictions use the text alone. Returns doc_id, lang_pred (the language of most words, the first
    by name among equals), score (its share of the words) and spans (language, first word and number of words; a word
    is a run of letters). Texts that are NULL or without letters get ``und`` and 0, and so does every text when there
    is nothing to learn from.
    """
    texts = docs.select("doc_id", "text")
    learn = docs.where(training & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    columns = "lang string, counts binary"
    counts = saved(learn.mapInArrow(_learn, columns)).repartition(8, "lang").mapInArrow(_sum, columns).where("lang is not null").orderBy("lang").collect()
    names = np.array([x.lang for x in counts] or [UNDETERMINED], object)
    found = np.array([np.frombuffer(x["counts"], np.int64) for x in counts] or [np.zeros((1 << TRIGRAM_BITS) + len(SCRIPT_STARTS))], float)
    grams, scripts = found[:, : 1 << TRIGRAM_BITS] + 0.5, found[:, 1 << TRIGRAM_BITS :]
    table = np.log(grams / grams.sum(1, keepdims=True)).T.astype(np.float32)
    used = scripts >= 0.01 * np.maximum(scripts.sum(1, keepdims=True), 1)
    allowed = np.where(used | ~used.any(0), 0, WRONG_SCRIPT).T.astype(np.float32)
    model = docs.sparkSession.sparkContext.broadcast((names, table, allowed))
    return texts.mapInArrow(_label(model), "doc_id long, lang_pred string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>")
