"""Learned recommenders for users and businesses with little or no history, and their comparison with popularity lists.

Each business has an appeal at a date: a weighted sum of how much it was reviewed and tipped in the time before. A business in a
city or category that the user knows gets a bonus. Appeal weights and bonuses are those of a logistic regression that told, at an
earlier date, the next reviewed business of such users from the other candidates. As the score is a sum, the best businesses of
a user are among the best overall, the best of the user's cities and the best of the categories, whose lists are built once.

A business with little history is told in the same way whose customers are likely to come to it next: the score of another business
rises with its own activity and with what the two have in common, which are city, category and price range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import first_category
from ratewise.functions.windows import hash_unit, smallest_n, top_k_per_group
from ratewise.operators.coldstart import FEW
from ratewise.operators.curate import business_attributes
from ratewise.session import cut_lineage
from ratewise.sources.sinks import guard_columns

# Lifetime figures of the platform: they include what happened after the date.
LIFETIME_COLUMNS = ("stars", "review_count", "is_open", "average_stars", "fans", "elite")
SPANS = (30, 90, 365)
ACTIVITY = [*[f"reviews_{d}d" for d in SPANS], "reviews_before", "tips_365d", "mean_stars", "idle_days"]
# Per match, the array of a profile and the column of a candidate that have a value in common.
USER_MATCHES = {"city_known": ("cities", "city"), "category_known": ("categories", "category")}
BUSINESS_MATCHES = {"same_city": ("cities", "city"), "same_category": ("categories", "category"), "same_price": ("prices", "price_range")}


@dataclass(frozen=True)
class Audience:
    """Who gets lists: the id column of the profiles, and what they can have in common with a candidate."""

    who: str
    matches: dict[str, tuple[str, str]]

    @property
    def key(self) -> list[str]:
        return [self.who, "as_of_date"]

    @property
    def scopes(self) -> list[str]:
        return [scope for _, scope in self.matches.values()]

    def met(self, c: Column | None = None) -> dict[str, Column]:
        """For each match, whether it holds for a candidate ``c`` (a struct, or the columns themselves)."""
        value = lambda scope: F.col(scope) if c is None else c[scope]
        return {name: F.coalesce(F.array_contains(known, value(scope)), F.lit(False)) for name, (known, scope) in self.matches.items()}


USERS = Audience("user_id", USER_MATCHES)
BUSINESSES = Audience("business_id", BUSINESS_MATCHES)


@dataclass
class Weights:
    """What one unit of each activity feature and each match adds to the score."""

    activity: dict[str, float]
    matches: dict[str, float]


def unlearned(audience: Audience) -> Weights:
    """Used where no label of the learning window is among the candidates."""
    return Weights(dict.fromkeys(ACTIVITY, 0.0) | {"reviews_365d": 1.0}, dict.fromkeys(audience.matches, 0.0))


def business_activity(fact: DataFrame, tip: DataFrame, business: DataFrame, dates: DataFrame) -> DataFrame:
    """Each business reviewed before an as-of date with its activity up to there, on logarithmic scales, its city and category.

    ``business`` may not hold lifetime figures.
    """
    business = guard_columns(business, LIFETIME_COLUMNS)
    days = F.broadcast(dates.select("as_of_date"))
    key = ["business_id", "as_of_date"]
    age = F.datediff("as_of_date", "_d")

    def within(d: int) -> Column:
        return F.log1p(F.sum(F.when(age <= d, F.col("_n")).otherwise(0)))

    reviews = fact.groupBy("business_id", F.col("review_date").alias("_d")).agg(F.count(F.lit(1)).alias("_n"), F.sum("review_stars").alias("_s"))
    # Five reviews of 3.7 stars keep the means of rarely reviewed businesses near the middle.
    mean = (F.sum("_s") + 5 * 3.7) / (F.sum("_n") + 5)
    reviews = reviews.join(days, F.col("_d") < F.col("as_of_date")).groupBy(key).agg(
        *[within(d).alias(f"reviews_{d}d") for d in SPANS], F.log1p(F.sum("_n")).alias("reviews_before"), mean.alias("mean_stars"),
        F.log1p(F.min(age)).alias("idle_days"))
    tips = tip.groupBy("business_id", F.to_date("date").alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    tips = tips.join(days, F.col("_d") < F.col("as_of_date")).groupBy(key).agg(within(365).alias("tips_365d"))
    meta = business.select("business_id", "city", first_category("categories").alias("category"))
    out = reviews.join(tips, key, "left").join(meta, "business_id")
    return out.select(*key, "city", "category", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ACTIVITY])


def _best(rows: DataFrame, keys: list[str], k: int, columns: list[str]) -> DataFrame:
    """Per key, the k rows with the highest ``appeal`` as an array of structs of ``columns``."""
    top = top_k_per_group(rows, keys, [F.desc("appeal"), "business_id"], k)
    return top.groupBy(keys).agg(F.collect_list(F.struct(*columns)).alias("_l"))


def business_profiles(cohorts: DataFrame, business: DataFrame) -> DataFrame:
    """What a business of ``cohorts`` shares with others: arrays of its city, category and price range, and itself as ``seen``.

    A blank or missing value gives an empty array.
    """
    meta = business.select("business_id", "city", first_category("categories").alias("category")).join(price_ranges(business), "business_id", "left")

    def one(value: str) -> Column:
        return F.filter(F.array(value), lambda x: F.trim(x) != "")

    return cohorts.select("business_id", "as_of_date", "cohort_label").join(meta, "business_id").select(
        "business_id", "as_of_date", "cohort_label", one("city").alias("cities"), one("category").alias("categories"), one("price_range").alias("prices"),
        F.array("business_id").alias("seen"))


def price_ranges(business: DataFrame) -> DataFrame:
    """The price range of each business as text."""
    return business_attributes(business).select("business_id", F.col("price_range").cast("string").alias("price_range"))


def _found(profiles: DataFrame, rated: DataFrame, k: int, columns: list[str], audience: Audience) -> DataFrame:
    """Profiles with ``found``: the best businesses overall and of each city, category or the like that the profile names, each once."""
    key = audience.key
    # One list of k + FEW businesses per as-of date.
    shared = F.broadcast(_best(rated, ["as_of_date"], k + FEW, columns).withColumnRenamed("_l", "_all"))
    own = None
    for known, scope in audience.matches.values():
        lists = _best(rated.where(F.trim(scope) != ""), ["as_of_date", scope], k + FEW, columns)
        part = profiles.select(*key, F.explode(known).alias(scope)).join(lists, ["as_of_date", scope]).select(*key, "_l")
        own = part if own is None else own.unionByName(part)
    own = own.groupBy(key).agg(F.flatten(F.collect_list("_l")).alias("_own"))
    out = profiles.join(own, key, "left").join(shared, "as_of_date")
    return out.withColumn("found", F.array_distinct(F.concat("_all", F.coalesce("_own", F.slice("_all", 1, 0))))).drop("_all", "_own")


def learn_weights(profiles: DataFrame, activity: DataFrame, labels: DataFrame, k: int = 100, users: int = 20000, seed: int = 42,
                  audience: Audience = USERS) -> Weights:
    """Weights that tell the labels of each profile from its other candidates, at the as-of date of ``profiles``.

    Learned from at most ``users`` labels, drawn by a hash; they bound the size of the training table.
    """
    key, matches = audience.key, list(audience.matches)
    labelled = labels.join(profiles.select(key), key, "left_semi").select(*key, "label_business_id")
    # Labels with the same hash are equal rows, so it doesn't matter which of them is taken.
    drawn = cut_lineage(smallest_n(labelled.withColumn("_u", hash_unit(seed, audience.who, "label_business_id")), users, "_u", audience.who))
    rated = activity.withColumn("appeal", F.col("reviews_365d"))
    found = _found(profiles.join(drawn, key, "left_semi"), rated, k, ["business_id", *audience.scopes, *ACTIVITY], audience)
    known = [known for known, _ in audience.matches.values()]
    rows = found.join(drawn, key).select(*known, "seen", "label_business_id", F.inline("found"))
    rows = rows.where(~F.array_contains("seen", F.col("business_id"))).select(
        *ACTIVITY, *[on.cast("double").alias(name) for name, on in audience.met().items()], (F.col("business_id") == F.col("label_business_id")).cast("double").alias("label"))
    rows = VectorAssembler(inputCols=[*ACTIVITY, *matches], outputCol="features").transform(rows).select("features", "label").persist()
    try:
        if rows.where("label = 1").limit(1).count() == 0:
            return unlearned(audience)
        model = LogisticRegression(regParam=1e-4, maxIter=100).fit(rows)
    finally:
        rows.unpersist()
    values = [float(x) for x in model.coefficients]
    return Weights(dict(zip(ACTIVITY, values)), dict(zip(matches, values[len(ACTIVITY):])))


def recommend(profiles: DataFrame, activity: DataFrame, weights: Weights, k: int = 100, audience: Audience = USERS) -> DataFrame:
    """``candidates``: up to k businesses for each profile, best score first, without those in ``seen``."""
    appeal = sum((F.col(c) * w for c, w in weights.activity.items()), F.lit(0.0))
    rated = activity.withColumn("appeal", appeal)
    found = _found(profiles, rated, k, ["business_id", "appeal", *audience.scopes], audience)
    fresh = F.filter("found", lambda c: ~F.array_contains("seen", c["business_id"]))

    def scored(c: Column) -> Column:
        score = c["appeal"] + sum((F.when(on, weights.matches[name]).otherwise(0.0) for name, on in audience.met(c).items()), F.lit(0.0))
        return F.struct((-score).alias("order"), c["business_id"].alias("business_id"))

    ranked = F.transform(F.array_sort(F.transform(fresh, scored)), lambda c: c["business_id"])
    return found.select(*audience.key, "cohort_label", "seen", F.slice(ranked, 1, k).alias("candidates"))


def ranking_quality(lists: DataFrame, labels: DataFrame, cuts: tuple[int, ...] = (5, 10, 20), audience: Audience = USERS) -> DataFrame:
    """Recall and NDCG at each cut per model and cohort, over all labels; a label outside the list counts as missed.

    ``user_count`` is the number of labels: each user has one, a business has one per customer.
    """
    rank = F.array_position("candidates", F.col("label_business_id"))
    ranked = lists.join(labels.select(*audience.key, "label_business_id"), audience.key).select("model", "cohort_label", rank.alias("_rank"), F.explode(F.array(*map(F.lit, cuts))).alias("k"))
    hit = (F.col("_rank") > 0) & (F.col("_rank") <= F.col("k"))
    return ranked.groupBy("model", "cohort_label", "k").agg(
        F.count(F.lit(1)).alias("user_count"), F.avg(hit.cast("double")).alias("recall_at_k"),
        F.avg(F.when(hit, 1 / F.log2(F.col("_rank") + 1)).otherwise(0.0)).alias("ndcg_at_k"))
