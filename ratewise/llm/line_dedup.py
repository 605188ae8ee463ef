"""Repeated lines, exact or within a few edits, by hash and by a join on line segments.

Exact repeats have the same hash, at any length. Lines may also differ by one edit per ``PER_EDIT`` characters of the
shorter one, and by ``EDITS`` at most. A line that may have n edits is cut into n + 1 segments. Another line within n
edits has one of them unchanged, at a place that its length limits to a few. So segments of each line meet the substrings
of other lines at just these places, and only lines that share one are compared by edit distance. All steps are DataFrame
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.graph import components, saved, small_side

EDITS = 2
PER_EDIT = 40
#: Letters whose counts tell most unlike lines apart before their texts are compared.
LETTERS = "etaonisr"


def _edits(length: Column) -> Column:
    """How many edits a line of ``length`` may be away from a longer one that counts as the same."""
    return F.least(F.floor(length / PER_EDIT), F.lit(EDITS)).cast("int")


def _segment(length: Column, k: int, edits: int) -> tuple[Column, Column]:
    """Begin (from 0) and size of segment ``k`` (from 0) of a line of ``length`` that may have ``edits``."""
    size = F.floor(length / (edits + 1)).cast("int")
    return size * k, size if k < edits else length - size * edits


def _own_keys(line: Column, length: Column) -> Column:
    """Hashes of the line's own segments."""
    out = F.array().cast("array<bigint>")
    for edits in range(1, EDITS + 1):
        cuts = [(k, *_segment(length, k, edits)) for k in range(edits + 1)]
        out = F.when(_edits(length) == edits, F.array(*[F.xxhash64(length, F.lit(k), F.substr(line, begin + 1, size)) for k, begin, size in cuts])).otherwise(out)
    return out


def _other_keys(line: Column, length: Column) -> Column:
    """Hashes of the substrings where a line of this length or a little less can have one of its segments."""
    out = []
    for edits in range(1, EDITS + 1):
        for k in range(edits + 1):
            for less in range(edits + 1):
                begin, size = _segment(length - less, k, edits)
                for shift in range(max(-k, less - (edits - k)), min(k, less + (edits - k)) + 1):
                    out.append(F.when(_edits(length - less) == edits, F.xxhash64(length - less, F.lit(k), F.substr(line, begin + 1 + shift, size))))
    return F.array_compact(F.array(*out))


def _letters(line: Column) -> Column:
    """How often each of LETTERS occurs, up to 255, a byte each."""
    counts = [F.least(F.length(line) - F.length(F.replace(line, F.lit(c))), F.lit(255)).cast("long") for c in LETTERS]
    return reduce(Column.bitwiseOR, [F.shiftleft(n, 8 * k) for k, n in enumerate(counts)])


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that are not blank, with their place and hash."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).withColumn("length", F.length("line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("hash", F.xxhash64("line"))


def similar_lines(docs: DataFrame) -> DataFrame:
    """Pairs of different lines within the edits that their length allows: columns a and b hold their hashes."""
    lines = _lines(docs).where(F.col("length") >= PER_EDIT)
    line, length = F.col("line"), F.col("length")
    keyed = saved(lines.select("hash", _letters(line).alias("letters"), _own_keys(line, length).alias("own"), _other_keys(line, length).alias("other")).dropDuplicates(["hash"]))
    own, other = (keyed.select("hash", "letters", F.explode(c).alias("key")) for c in ("own", "other"))
    byte = lambda c, k: F.shiftrightunsigned(c, 8 * k).bitwiseAND(255)
    unlike = sum((F.abs(byte("x.letters", k) - byte("y.letters", k)) for k in range(len(LETTERS))), F.lit(0))
    near = (F.col("x.key") == F.col("y.key")) & (F.col("x.hash") != F.col("y.hash")) & (unlike <= 2 * EDITS)
    pairs = saved(own.alias("x").join(other.alias("y"), near).select(F.least("x.hash", "y.hash").alias("a"), F.greatest("x.hash", "y.hash").alias("b")).distinct())
    asked = saved(pairs.select(F.explode(F.array("a", "b")).alias("hash")).distinct())
    texts = saved(lines.select("hash", "line").join(small_side(asked), "hash").dropDuplicates(["hash"]))
    pairs = pairs.join(texts.select(F.col("hash").alias("a"), F.col("line").alias("line_a")), "a").join(texts.select(F.col("hash").alias("b"), F.col("line").alias("line_b")), "b")
    allowed = _edits(F.least(F.length("line_a"), F.length("line_b")))
    return pairs.where(F.levenshtein("line_a", "line_b", EDITS).between(0, allowed)).select("a", "b")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each line kept only where it first occurs, by doc_id and place.

    Lines count as the same when they are equal or when few edits lead from one to the other: one per ``PER_EDIT``
    characters, and ``EDITS`` at most. Blank lines always stay. ``docs`` has doc_id (unique), text and any other columns,
    which come back unchanged but for n_chars, the length of the text where there is such a column. Documents that lose
    all lines but blank ones go; NULL and empty texts stay as they are, and so do rows without doc_id. Where an id comes twice, its rows keep the
    lines that both have at the same place.
    """
    places = saved(_lines(docs).select("doc_id", "at", "hash"))
    groups = components(similar_lines(docs)).select(F.col("node").alias("hash"), "component")
    firsts = places.groupBy("hash").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")).join(groups, "hash", "left")
    firsts = firsts.withColumn("component", F.coalesce("component", "hash"))
    kept = firsts.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("copies")).where("copies > 1")
    again = firsts.join(kept, "component").select("hash", "kept")
    gone = saved(places.join(again, "hash").where(F.struct("doc_id", "at") != F.col("kept")).groupBy("doc_id").agg(F.collect_set(F.struct("at", "hash")).alias("gone")))
    out = docs.alias("docs").join(small_side(gone.alias("again")), "doc_id", "left")
    lines, gone = F.split("docs.text", "\n"), F.col("again.gone")
    rest = F.filter(lines, lambda x, k: ~F.array_contains(gone, F.struct(k.alias("at"), F.xxhash64(x).alias("hash"))))
    # The document is one column here, so that its columns may have any name.
    out = out.select(F.struct(*[F.col(f"docs.`{c}`") for c in docs.columns]).alias("doc"), F.when(gone.isNotNull(), F.array_join(F.nullif(rest, F.array().cast("array<string>")), "\n")).alias("rest"), gone.isNotNull().alias("changed"))
    out = out.where(~F.col("changed") | F.col("rest").rlike(r"\S"))
    new = {"text": F.col("rest"), "n_chars": F.length("rest").cast("long")}
    return out.select([F.when(F.col("changed"), new[c]).otherwise(F.col(f"doc.`{c}`")).alias(c) if c in new else F.col(f"doc.`{c}`") for c in docs.columns])
