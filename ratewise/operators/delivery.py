"""What a delivery changes in the curated reviews and their star histories.

The stored and the delivered state are compared in one pass: each review carries flags that tell on which side it is curated,
and histories of both sides come from the same sums per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import sample_std
from ratewise.operators.history import HISTORY_COLUMNS
from ratewise.session import cut_lineage
from ratewise.sources.tables import distinct_reviews

SLIM = ["review_id", "user_id", "business_id", "stars", "date"]


def known_ids(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL ids of both tables; ``_stored_<key>`` tells whether the stored one has it."""
    both = stored.select(key, F.lit(True).alias("_s")).unionByName(delivered.select(key, F.lit(False).alias("_s")))
    return both.where(F.col(key).isNotNull()).groupBy(key).agg(F.bool_or("_s").alias(f"_stored_{key}"))


def review_versions(review: DataFrame, delivered: DataFrame, business_ids: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Every stored and delivered version of each review, with the sides that curate it.

    ``delivered`` has one row per review. ``origin`` is 'kept' (not delivered), 'replaced' or 'delivered'; ``before`` and
    ``after`` tell whether the version is curated without and with the delivery, and ``missing_reason`` why it isn't after.
    """
    stored = distinct_reviews(review.select(SLIM))
    changed = delivered.select("review_id", F.lit(True).alias("_changed"))
    stored = stored.join(changed, "review_id", "left").withColumn("origin", F.when(F.col("_changed"), "replaced").otherwise("kept"))
    rows = stored.select(*SLIM, "origin").unionByName(delivered.select(*SLIM, F.lit("delivered").alias("origin")))
    rows = rows.join(business_ids, "business_id", "left").join(user_ids, "user_id", "left")
    dated = F.col("date").isNotNull() & F.col("stars").isNotNull()
    before = dated & F.coalesce("_stored_business_id", F.lit(False)) & F.coalesce("_stored_user_id", F.lit(False)) & (F.col("origin") != "delivered")
    after = dated & F.col("_stored_business_id").isNotNull() & F.col("_stored_user_id").isNotNull() & (F.col("origin") != "replaced")
    reason = F.concat_ws(
        ";",
        F.when(F.col("_stored_business_id").isNull(), "missing_business"), F.when(F.col("_stored_user_id").isNull(), "missing_user"),
        F.when(F.col("date").isNull(), "null_review_date"), F.when(F.col("stars").isNull(), "null_review_stars"),
    )
    return rows.select("review_id", "user_id", "business_id", F.col("stars").alias("review_stars"), F.to_date("date").alias("review_date"),
                       "origin", before.alias("before"), after.alias("after"), reason.alias("missing_reason"))


def _both_histories(versions: DataFrame, key: str, prefix: str) -> DataFrame:
    """(key, review_date) with the history of strictly earlier dates on each side; columns of the earlier side start with 'before_'."""
    x, sums = F.col("review_stars"), []
    for side in ("before", "after"):
        for name, value in (("n", F.lit(1)), ("s", x), ("ss", x * x)):
            sums.append(F.sum(F.when(F.col(side), value)).alias(f"_{side}_{name}"))
    w = Window.partitionBy(key).orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    out = versions.groupBy(key, "review_date").agg(*sums)
    columns = []
    for side, start in (("before", "before_"), ("after", "")):
        n, s, ss = (F.sum(f"_{side}_{name}").over(w) for name in ("n", "s", "ss"))
        columns += [F.coalesce(n, F.lit(0)).alias(f"{start}{prefix}_prior_review_count"), F.when(n > 0, s / n).alias(f"{start}{prefix}_prior_avg_stars"),
                    sample_std(n, s, ss).alias(f"{start}{prefix}_prior_std_stars")]
    return out.select(key, "review_date", *columns)


VALUES = ["user_id", "business_id", "review_stars", "review_date", *HISTORY_COLUMNS]


def _same(a: Column, b: Column, double: bool) -> Column:
    """Equal values, NULL equal to NULL; doubles may differ by rounding."""
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) < 1e-9, F.lit(False)) if double else a.eqNullSafe(b)


def refreshed_history(versions: DataFrame) -> DataFrame:
    """Every review that is curated after the delivery, with its star history and whether it is new, changed or unchanged.

    A delivered review also changes the history of later reviews of its user and its business. Only replaced reviews are
    joined to their old version; all others hold both sides already.
    """
    curated = versions.where(F.col("before") | F.col("after"))
    rows = curated.join(_both_histories(curated, "user_id", "user"), ["user_id", "review_date"])
    rows = cut_lineage(rows.join(_both_histories(curated, "business_id", "biz"), ["business_id", "review_date"]))
    old = F.struct(*[F.col(f"before_{c}" if c in HISTORY_COLUMNS else c).alias(c) for c in VALUES])
    current = rows.where("after")
    kept = current.where("origin = 'kept'").select("review_id", *VALUES, F.when(F.col("before"), old).alias("_old"))
    replaced = rows.where("before and origin = 'replaced'").select("review_id", old.alias("_old"))
    delivered = current.where("origin = 'delivered'").select("review_id", *VALUES).join(replaced, "review_id", "left")
    same = F.lit(True)
    for c in VALUES:
        same &= _same(F.col(c), F.col(f"_old.{c}"), c.endswith("_stars"))
    change = F.when(F.col("_old").isNull(), "new").when(same, "unchanged").otherwise("changed")
    return kept.unionByName(delivered).select("review_id", *VALUES, change.alias("change"))


def rejected_deliveries(versions: DataFrame) -> DataFrame:
    """Delivered reviews that aren't curated, with all reasons."""
    return versions.where("origin = 'delivered' and not after").select("review_id", "missing_reason")


def removed_reviews(versions: DataFrame) -> DataFrame:
    """Reviews that were curated before the delivery and aren't after it."""
    left = versions.where("after").select("review_id")
    return versions.where("before and origin = 'replaced'").select("review_id").join(left, "review_id", "left_anti")
