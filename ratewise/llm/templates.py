"""Benchmark passages in documents, also where numbers, names or units were changed.

Numbers, capitalised words and units become typed placeholders. Windows of ``WINDOW`` words of these templates are joined
on their hashes. Matches of an item at neighbouring distances are one passage, as words may have been added or left out.
Where enough windows match, the words behind the placeholders in these windows are compared: every value of the item must
stand for the same value all over the passage. All steps are DataFrame expressions.

Capitals tell no names in headlines and upper-case or lower-case copies. Items are therefore known by a second template too,
with names as lower-case words, and stretches of a text in which every word has a capital are read that way as well. Items too
short for a window, or made of numbers and names, are found by their exact words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.graph import saved, small_side

WINDOW = 8
SHARE = 0.25
#: Items of fewer words are ordinary phrases: only a text without any other words is a copy of them.
PHRASE = 4
#: A window's worth of words in a row that start with a capital or a digit.
CAPITALS = rf"(?<![\p{{L}}\p{{N}}])(?:[\p{{Lu}}\p{{N}}][\p{{L}}\p{{N}}]*[^\p{{L}}\p{{N}}]+){{{WINDOW - 1}}}[\p{{Lu}}\p{{N}}]"
#: Windows that may be sent to all executors; beyond, documents and windows are joined by a shuffle.
BROADCAST_WINDOWS = 1 << 20

UNITS = ["mm", "cm", "m", "km", "g", "kg", "mg", "lb", "lbs", "oz", "ml", "l", "s", "min", "h", "hr", "hours", "hour", "minutes", "minute",
         "seconds", "second", "days", "day", "weeks", "week", "months", "month", "years", "year", "miles", "mile", "feet", "foot", "inches",
         "inch", "meters", "metres", "kilometers", "kilometres", "grams", "kilograms", "pounds", "ounces", "liters", "litres", "dollars",
         "dollar", "euros", "euro", "cents", "percent", "degrees", "mph", "kmh"]


def words(text: Column) -> Column:
    """The runs of letters and digits in a text."""
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def template(found: Column) -> Column:
    """Words with 0 for numbers, A for capitalised words and 1 for units; no other word looks like these."""
    first = lambda w: F.substring(w, 1, 1)
    return F.transform(found, lambda w: F.when(w < ":", "0").when(first(w) != F.lower(first(w)), "A").when(w.isin(UNITS), "1").otherwise(w))


def lowered(found: Column) -> Column:
    return F.transform(found, F.lower)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` and its lambdas mention it."""
    return F.transform(F.array(value), use)[0]


def windows(found: Column, length: Column | int = WINDOW) -> Column:
    """The hash of every window of ``length`` words."""
    def hashes(found: Column) -> Column:
        starts = F.when(F.size(found) >= length, F.sequence(F.lit(0), F.size(found) - length)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda k: F.xxhash64(F.slice(found, k + 1, length)))

    return once(found, hashes)


def _aligned(runs: Column) -> Column:
    """Places of the item's words in matched windows with their places in the text, by the longest run that has them."""
    def add(found: Column, run: Column) -> Column:
        places = F.flatten(F.transform(run["places"], lambda k: F.sequence(k, k + WINDOW - 1)))
        return F.concat(found, F.transform(F.array_except(places, found["item"]), lambda k: F.struct(k.alias("item"), (k + run["begin"]).alias("own"))))

    return F.aggregate(F.sort_array(runs, asc=False), F.array().cast("array<struct<item: int, own: int>>"), add)


def exact_copies(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Documents that hold all words of an item in a row, whatever their case; None where there are no items.

    ``items`` has item_id, copy (one per text) and item_words.
    """
    length = F.least(F.size("item_words"), F.lit(WINDOW))
    items = items.withColumn("length", length).where("length > 0")
    # At most WINDOW numbers.
    lengths = [r["length"] for r in items.select("length").distinct().collect()]
    if not lengths:
        return None
    known = items.select("item_id", "copy", F.posexplode(windows(lowered(F.col("item_words")), F.col("length"))).alias("item_at", "window")).distinct()
    total = known.groupBy("item_id", "copy").agg(F.count("*").alias("total"))
    words_of = texts.select("doc_id", lowered(words(F.col("text"))).alias("words"), F.explode(F.array(*map(F.lit, sorted(lengths)))).alias("length"))
    words_of = words_of.where((F.col("length") >= PHRASE) | (F.size("words") == F.col("length")))
    met = words_of.select("doc_id", F.posexplode(windows(F.col("words"), F.col("length"))).alias("at", "window")).join(small_side(saved(known)), "window")
    met = met.groupBy("doc_id", "item_id", "copy", (F.col("at") - F.col("item_at")).alias("begin")).agg(F.count_distinct("item_at").alias("n"))
    return met.join(total, ["item_id", "copy"]).where("n = total").select("doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(0).alias("changed"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text. A document holds an item when at least ``share`` of the
    item's windows match in order and the placeholders in them are consistent. Items of fewer than ``WINDOW`` words or without a
    window of at least half ordinary words are found where all their words stand in a row; with fewer than ``PHRASE`` words, they
    must be the whole text. Case makes no difference. NULL texts and texts without a word match nothing; repeated rows count once.
    Returns one row per document and item: doc_id, item_id, share (of the windows) and changed (how many values differ from the item's).
    """
    items = benchmark.where("text is not null and item_id is not null").select("item_id", words(F.col("text")).alias("item_words"))
    items = items.withColumn("copy", F.xxhash64("item_words")).dropDuplicates(["item_id", "copy"])
    items = saved(items.withColumn("item_template", template(F.col("item_words"))))
    known = items.select("item_id", "copy", "item_template", windows(F.col("item_template")).alias("names"),
                         windows(template(lowered(F.col("item_words")))).alias("plain"))
    known = known.select("item_id", "copy", "item_template", F.posexplode(F.arrays_zip("names", "plain")).alias("item_at", "w"))
    ordinary = F.size(F.filter(F.slice("item_template", F.col("item_at") + 1, WINDOW), lambda w: ~w.isin("0", "A", "1")))
    known = known.where(ordinary >= WINDOW // 2).select("item_id", "copy", "item_at", F.explode(F.array_distinct(F.array("w.names", "w.plain"))).alias("window"))
    known = saved(known)
    exact = items.join(known, ["item_id", "copy"], "left_anti")
    total = known.groupBy("item_id").agg(F.count_distinct("item_at").alias("total"))
    small = known.count() <= BROADCAST_WINDOWS

    texts = docs.select("doc_id", "text").where("text is not null")
    readings = F.when(F.col("text").rlike(CAPITALS), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    met = texts.select("doc_id", words(F.col("text")).alias("words"), F.explode(readings).alias("plain"))
    met = met.select("doc_id", F.when(F.col("plain"), lowered(F.col("words"))).otherwise(F.col("words")).alias("words"))
    met = met.select("doc_id", F.posexplode(windows(template(F.col("words")))).alias("at", "window"))
    met = met.join(F.broadcast(known.drop("copy")) if small else known.drop("copy"), "window")
    met = met.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("begin")).agg(F.collect_set("item_at").alias("places"))
    near = Window.partitionBy("doc_id", "item_id").orderBy("begin")
    met = met.withColumn("apart", (F.col("begin") - F.lag("begin").over(near) > WINDOW).cast("int")).withColumn("passage", F.coalesce(F.sum("apart").over(near), F.lit(0)))
    met = met.groupBy("doc_id", "item_id", "passage").agg(F.collect_list(F.struct(F.size("places").alias("n"), "begin", "places")).alias("runs"))
    met = met.join(total, "item_id").withColumn("share", F.size(F.array_distinct(F.flatten("runs.places"))) / F.col("total"))
    met = saved(met.where(F.col("share") >= share).select("doc_id", "item_id", "share", _aligned(F.col("runs")).alias("aligned")))

    both = texts.join(small_side(met), "doc_id").join(items, "item_id")
    slots = F.filter("aligned", lambda x: F.get("item_template", x["item"]).isin("0", "A", "1"))
    value = lambda own: F.transform(slots, lambda x: F.struct(F.lower(F.get("item_words", x["item"])).alias("other"), F.lower(F.get(own, x["own"])).alias("own")))
    pairs = saved(both.select("doc_id", "item_id", "share", F.array_distinct(once(words(F.col("text")), value)).alias("pairs")))
    steady = pairs.where(F.size("pairs") == F.size(F.array_distinct(F.col("pairs.other"))))
    changed = F.size(F.filter("pairs", lambda x: x["other"] != x["own"]))
    steady = steady.select("doc_id", "item_id", "share", changed.alias("changed"))
    copies = exact_copies(texts, exact)
    found = steady if copies is None else steady.unionByName(copies)
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.min("changed").alias("changed"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``benchmark``."""
    found = saved(benchmark_passages(docs, benchmark).select("doc_id").distinct())
    return docs.join(small_side(found), "doc_id", "left_anti").select(docs.columns)
