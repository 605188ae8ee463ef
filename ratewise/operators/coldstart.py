"""Cold-start recommendation: point-in-time cohorts of businesses and users, early signals, popularity
baselines, candidate sets with labels, and their evaluation summaries.

Every as-of computation joins to a small table of as-of dates (one row per date, two in practice) with a
strict ``<`` condition, so one pass serves all dates and nothing after a date leaks into it. Reviews dated
exactly on an as-of date are neither history nor label. Candidate lists are built as arrays per scope
(city or category), never by looping over entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import first_category
from ratewise.functions.windows import ecdf, rank_by_global_sort, top_k_per_group
from ratewise.operators.curate import ATTRIBUTES_CTE, FACT_CTE, business_attributes
from ratewise.operators.history import SPLIT_CTE

CITY_TYPES = ["highest_rated_in_city", "most_reviewed_in_city"]
CATEGORY_TYPE = "most_reviewed_in_category"
BUSINESS_FEATURES = [
    "price_range", "has_hours", "attribute_count", "latitude", "longitude", "prior_review_mean_stars",
    "prior_review_mean_length", "prior_tip_count", "prior_checkin_count",
]
USER_FEATURES = ["prior_categories", "prior_cities", "prior_avg_stars", "prior_review_length_mean", "prior_unique_business_count"]


def asof_dates(fact: DataFrame, t1, t2) -> DataFrame:
    """(as_of_date, label_end): t1 with window end t2, and t2 with window end the last curated review date."""
    last = fact.agg(F.max("review_date").alias("_last"))
    d1, d2 = F.lit(t1).cast("date"), F.lit(t2).cast("date")
    rows = F.explode(F.array(
        F.struct(d1.alias("as_of_date"), d2.alias("label_end")),
        F.struct(d2.alias("as_of_date"), F.col("_last").alias("label_end")),
    ))
    return last.select(rows.alias("_d")).select("_d.as_of_date", "_d.label_end")


def _before(df: DataFrame, date_col: Column, dates: DataFrame) -> DataFrame:
    """Rows of ``df`` paired with every as-of date strictly after their date (a theta join to a tiny table)."""
    d = F.broadcast(dates.select("as_of_date"))
    return df.join(d, date_col < F.col("as_of_date"))


def business_cohort_label(n: Column) -> Column:
    """zero_history, sparse_history (<= 3), emerging (<= 10) or established, by prior reviews."""
    return F.when(n <= 0, "zero_history").when(n <= 3, "sparse_history").when(n <= 10, "emerging").otherwise("established")


def user_cohort_label(n: Column) -> Column:
    """zero_history, first_interaction (1), early (<= 3) or established, by prior interactions."""
    return F.when(n <= 0, "zero_history").when(n == 1, "first_interaction").when(n <= 3, "early").otherwise("established")


def business_cohorts(fact: DataFrame, business: DataFrame, dates: DataFrame) -> DataFrame:
    """Every business at every as-of date with its prior review count and cohort label."""
    daily = fact.groupBy("business_id", "review_date").agg(F.count(F.lit(1)).alias("_n"))
    prior = _before(daily, F.col("review_date"), dates).groupBy("business_id", "as_of_date").agg(
        F.sum("_n").alias("prior_review_count")
    )
    first = daily.groupBy("business_id").agg(F.min("review_date").alias("first_seen_date"))
    grid = business.select("business_id").crossJoin(F.broadcast(dates.select("as_of_date")))
    out = grid.join(prior, ["business_id", "as_of_date"], "left").join(first, "business_id", "left")
    n = F.coalesce(F.col("prior_review_count"), F.lit(0)).cast("long")
    seen = F.col("first_seen_date") <= F.col("as_of_date")
    age = F.datediff(F.col("as_of_date"), F.col("first_seen_date"))
    return out.select(
        "business_id", F.lit("D1").alias("subtrack"), "as_of_date", n.alias("prior_review_count"), "first_seen_date",
        business_cohort_label(n).alias("cohort_label"),
        F.coalesce(seen & (age <= 30), F.lit(False)).alias("seen_within_30d"),
        F.coalesce(seen & (age <= 90), F.lit(False)).alias("seen_within_90d"),
    )


def user_cohorts(fact: DataFrame, tip: DataFrame, dates: DataFrame, primary_k: int = 0) -> DataFrame:
    """Every user with a curated review or a tip at every as-of date, labelled by prior interactions."""
    events = fact.select("user_id", F.col("review_date").alias("_d"), F.lit(1).alias("_r"), F.lit(0).alias("_t")).unionByName(
        tip.select("user_id", F.to_date("date").alias("_d"), F.lit(0).alias("_r"), F.lit(1).alias("_t"))
    )
    daily = events.groupBy("user_id", "_d").agg(F.sum("_r").alias("_r"), F.sum("_t").alias("_t"))
    prior = _before(daily, F.col("_d"), dates).groupBy("user_id", "as_of_date").agg(
        F.sum("_r").alias("_pr"), F.sum("_t").alias("_pt")
    )
    users = daily.select("user_id").distinct()
    grid = users.crossJoin(F.broadcast(dates.select("as_of_date")))
    out = grid.join(prior, ["user_id", "as_of_date"], "left")
    r = F.coalesce(F.col("_pr"), F.lit(0)).cast("long")
    t = F.coalesce(F.col("_pt"), F.lit(0)).cast("long")
    label = user_cohort_label(r + t)
    primary = {1: "first_interaction", 3: "early"}.get(primary_k, "zero_history")
    return out.select(
        "user_id", F.lit("D2").alias("subtrack"), "as_of_date", r.alias("prior_review_count"), t.alias("prior_tip_count"),
        (r + t).alias("prior_total"), label.alias("cohort_label"), (label == primary).alias("is_primary_cohort"),
    )


def cohort_sizes(business_cohorts: DataFrame, user_cohorts: DataFrame) -> DataFrame:
    """Businesses and users per subtrack, date and cohort label."""
    both = business_cohorts.select("subtrack", "as_of_date", "cohort_label").unionByName(
        user_cohorts.select("subtrack", "as_of_date", "cohort_label")
    )
    return both.groupBy("subtrack", "as_of_date", "cohort_label").agg(F.count(F.lit(1)).alias("entity_count"))


def business_early_signals(cohorts: DataFrame, business: DataFrame, fact: DataFrame, tip: DataFrame,
                           checkins: DataFrame, dates: DataFrame) -> DataFrame:
    """Listing attributes plus review, tip and check-in activity strictly before each as-of date."""
    attrs = business_attributes(business).select("business_id", "price_range", "has_hours", "attribute_count").join(
        business.select("business_id", "latitude", "longitude"), "business_id"
    )
    rev_daily = fact.groupBy("business_id", "review_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("review_stars").alias("_s"),
        F.sum("text_word_count").alias("_w"), F.count("text_word_count").alias("_wn"),
    )
    rev = _before(rev_daily, F.col("review_date"), dates).groupBy("business_id", "as_of_date").agg(
        (F.sum("_s") / F.sum("_n")).alias("prior_review_mean_stars"),
        F.try_divide(F.sum("_w").cast("double"), F.sum("_wn").cast("double")).alias("prior_review_mean_length"),
        F.sum("_n").alias("_prior_reviews"),
    )
    tips = tip.groupBy("business_id", F.to_date("date").alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    tips = _before(tips, F.col("_d"), dates).groupBy("business_id", "as_of_date").agg(F.sum("_n").alias("_tips"))
    chk = checkins.groupBy("business_id", F.to_date("checkin_date").alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    chk = _before(chk, F.col("_d"), dates).groupBy("business_id", "as_of_date").agg(F.sum("_n").alias("_checkins"))
    key = ["business_id", "as_of_date"]
    out = cohorts.select("business_id", "as_of_date", "cohort_label").join(attrs, "business_id", "left")
    out = out.join(rev, key, "left").join(tips, key, "left").join(chk, key, "left")
    has_prior = F.col("_prior_reviews") > 0
    return out.select(
        "business_id", "as_of_date", "cohort_label", "price_range", "has_hours", "attribute_count", "latitude", "longitude",
        F.when(has_prior, F.col("prior_review_mean_stars")).alias("prior_review_mean_stars"),
        F.when(has_prior, F.col("prior_review_mean_length")).alias("prior_review_mean_length"),
        F.when(has_prior, F.coalesce(F.col("_tips"), F.lit(0))).cast("long").alias("prior_tip_count"),
        F.when(has_prior, F.coalesce(F.col("_checkins"), F.lit(0))).cast("long").alias("prior_checkin_count"),
    )


def user_warmup(cohorts: DataFrame, fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Each user's curated reviews before each as-of date: categories, cities, stars, length, businesses.

    Categories and cities are NULL when none is known.
    """
    rows = fact.select(
        "user_id", "business_id", "review_date", "review_stars", "text_word_count", "city",
        F.trim(F.split_part(F.col("categories"), F.lit(","), F.lit(1))).alias("_cat"),
    )

    def joined(name: str) -> Column:
        known = F.array_sort(F.collect_set(name))
        return F.when(F.size(known) > 0, F.array_join(known, "|"))

    prior = _before(rows, F.col("review_date"), dates).groupBy("user_id", "as_of_date").agg(
        joined("_cat").alias("prior_categories"),
        joined("city").alias("prior_cities"),
        F.avg("review_stars").alias("prior_avg_stars"),
        F.avg("text_word_count").alias("prior_review_length_mean"),
        F.count_distinct("business_id").alias("prior_unique_business_count"),
    )
    return cohorts.select("user_id", "as_of_date", "cohort_label").join(prior, ["user_id", "as_of_date"], "left")


def cohort_feature_coverage(df: DataFrame, subtrack: str, features: list[str]) -> DataFrame:
    """Per cohort label and feature, pooled over dates: rows, non-NULL rows and their share."""
    agg = df.groupBy(F.col("cohort_label").alias("segment_label")).agg(
        F.count(F.lit(1)).alias("row_count"), *[F.count(f).alias(f"_nn_{i}") for i, f in enumerate(features)]
    )
    stack = F.explode(F.array(*[F.struct(F.lit(f).alias("feature_name"), F.col(f"_nn_{i}").alias("non_null_count")) for i, f in enumerate(features)]))
    return agg.select(F.lit(subtrack).alias("subtrack"), "segment_label", "row_count", stack.alias("_f")).select(
        "subtrack", "segment_label", "_f.feature_name", "row_count", "_f.non_null_count",
        (F.col("_f.non_null_count") / F.col("row_count")).alias("coverage_rate"),
    )


def popularity_asof(fact: DataFrame, business: DataFrame, dates: DataFrame, min_support: int = 3, most: int | None = None) -> DataFrame:
    """Businesses ranked by prior popularity per city and per category at each as-of date, for both subtracks.

    Ranks are row numbers inside one scope (a city or a category), taken from one global sort so that a
    city holding a large share of all businesses is still ranked by many tasks. With ``most``, only ranks up to it
    come back, and each task drops the others before the shuffle.
    """
    daily = fact.groupBy("business_id", "review_date").agg(F.count(F.lit(1)).alias("_n"), F.sum("review_stars").alias("_s"))
    prior = _before(daily, F.col("review_date"), dates).groupBy("business_id", "as_of_date").agg(
        F.sum("_n").alias("prior_review_count"), (F.sum("_s") / F.sum("_n")).alias("prior_mean_stars")
    )
    meta = business.select("business_id", "city", first_category("categories").alias("primary_category"))
    ranked = prior.join(meta, "business_id")
    n, m = F.col("prior_review_count").cast("double"), F.col("prior_mean_stars")
    # Rows of the three rankings, each with its scope and a two-part sort key, so one sort ranks them all.
    specs = [
        ("most_reviewed_in_city", "city", n, m, None),
        ("highest_rated_in_city", "city", m, n, F.col("prior_review_count") >= min_support),
        ("most_reviewed_in_category", "primary_category", n, m, None),
    ]
    parts = []
    for btype, scope, first, second, cond in specs:
        rows = ranked.where(F.col(scope).isNotNull())
        if cond is not None:
            rows = rows.where(cond)
        parts.append(rows.select(
            "as_of_date", F.lit(btype).alias("baseline_type"), F.col("city").alias("scope_key"), F.col(scope).alias("scope_value"),
            "business_id", "prior_review_count", "prior_mean_stars", first.alias("_k1"), second.alias("_k2"),
        ))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    scope, order = ["as_of_date", "baseline_type", "scope_value"], [F.desc("_k1"), F.desc("_k2"), F.asc("business_id")]
    if most is None:
        out = rank_by_global_sort(rows, scope, order, "popularity_rank").drop("_k1", "_k2")
    else:
        out = top_k_per_group(rows, scope, order, most, rank_col="popularity_rank").drop("_k1", "_k2")
    subtracks = F.explode(F.array(F.lit("D1"), F.lit("D2"))).alias("subtrack")
    return out.select(subtracks, *out.columns)


def cap_per_group(df: DataFrame, id_col: str, cap: int = 0) -> DataFrame:
    """The first ``cap`` ids per cohort label and date in string order (all when cap <= 0)."""
    if cap <= 0:
        return df
    return top_k_per_group(df, ["cohort_label", "as_of_date"], [id_col], cap)


def _pool(popularity: DataFrame, subtrack: str, k: int) -> DataFrame:
    """Pool rows of one subtrack with rank <= k and their pool-order key."""
    p = popularity.where((F.col("subtrack") == subtrack) & (F.col("popularity_rank") <= k))
    return p.select("as_of_date", "baseline_type", "scope_value", "business_id", "popularity_rank")


def _ordered_ids(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the business ids ordered by ``order`` with repeats removed (first occurrence kept)."""
    s = F.struct(*[F.col(c) for c in order], F.col("business_id"))
    return rows.groupBy(*keys).agg(F.array_sort(F.collect_list(s)).alias("_l")).select(
        *keys, F.array_distinct(F.transform("_l", lambda e: e["business_id"])).alias("_ids")
    )


def _label_window(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Curated reviews paired with the as-of dates whose label window (as_of_date, label_end] holds them."""
    d = F.broadcast(dates)
    return fact.join(d, (F.col("review_date") > F.col("as_of_date")) & (F.col("review_date") <= F.col("label_end")))


def business_candidates(cohorts: DataFrame, business: DataFrame, popularity: DataFrame, fact: DataFrame,
                        dates: DataFrame, k: int = 100, cap: int = 0) -> DataFrame:
    """Candidate lists for businesses: their city's pool rows, then their category's, first occurrences, cut to k."""
    pool = _pool(popularity, "D1", k)
    city_lists = _ordered_ids(
        pool.where(F.col("baseline_type").isin(CITY_TYPES)), ["as_of_date", "scope_value"], ["baseline_type", "popularity_rank"]
    ).withColumnRenamed("scope_value", "city").withColumnRenamed("_ids", "_city_ids")
    cat_lists = _ordered_ids(
        pool.where(F.col("baseline_type") == CATEGORY_TYPE), ["as_of_date", "scope_value"], ["baseline_type", "popularity_rank"]
    ).withColumnRenamed("scope_value", "primary_category").withColumnRenamed("_ids", "_cat_ids")
    meta = business.select("business_id", "city", first_category("categories").alias("primary_category"))
    entities = cap_per_group(cohorts.select("business_id", "as_of_date", "cohort_label"), "business_id", cap).join(meta, "business_id")
    # Lists are built once per city and category, and come to the entities last: a list is up to k times as long as its entity.
    scope = ["as_of_date", "city", "primary_category"]
    lists = entities.select(scope).distinct().join(city_lists, ["as_of_date", "city"], "left").join(cat_lists, ["as_of_date", "primary_category"], "left")
    empty = F.array().cast("array<string>")
    ids = F.slice(F.array_distinct(F.concat(F.coalesce("_city_ids", empty), F.coalesce("_cat_ids", empty))), 1, k)
    lists = lists.select(*[F.col(c).alias(f"_{c}") for c in scope], ids.alias("_ids"))
    labelled = _label_window(fact.select("business_id", "review_date"), dates).select("business_id", "as_of_date").distinct()
    labelled = labelled.withColumn("has_label", F.lit(True))
    out = entities.join(labelled, ["business_id", "as_of_date"], "left").join(lists, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in scope])
    out = out.select("*", F.posexplode("_ids").alias("_pos", "candidate_business_id"))
    has_label = F.coalesce(F.col("has_label"), F.lit(False))
    return out.select(
        F.lit("D1").alias("subtrack"), "as_of_date", "business_id", "cohort_label",
        (F.col("_pos") + 1).cast("int").alias("candidate_rank"), "candidate_business_id", has_label.alias("has_label"),
        (has_label & (F.col("candidate_business_id") == F.col("business_id"))).alias("is_label"),
    )


# The most interactions of a user in the 'zero_history', 'first_interaction' and 'early' cohorts.
FEW = 3


def user_profiles(users: DataFrame, fact: DataFrame, dates: DataFrame) -> DataFrame:
    """What users with little history reviewed before each as-of date: arrays of cities, categories and businesses.

    ``users`` has user_id, as_of_date and cohort_label, without the 'established' cohort, so that the arrays are short.
    Cities and categories are in string order, blank ones left out; users without a review have empty arrays.
    """
    key = ["user_id", "as_of_date"]
    rows = fact.select("user_id", "business_id", "review_date", "city", first_category("categories").alias("_cat"))
    rows = _before(rows, F.col("review_date"), dates).join(users.select(key), key, "left_semi")

    def known(name: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.trim(name) != "", F.col(name))))

    found = rows.groupBy(key).agg(known("city").alias("cities"), known("_cat").alias("categories"), F.collect_set("business_id").alias("seen"))
    empty = F.array().cast("array<string>")
    out = users.select(*key, "cohort_label").join(found, key, "left")
    return out.select(*key, "cohort_label", *[F.coalesce(c, empty).alias(c) for c in ("cities", "categories", "seen")])


def user_lists(profiles: DataFrame, business: DataFrame, popularity: DataFrame, k: int = 100) -> DataFrame:
    """The popularity list of each user with little history: an array ``candidates`` of up to k business ids.

    The pool holds the businesses of rank k or better in any ranking, in the order of ranking, rank and id. A user gets the pool's
    businesses of each prior city, one city after the other, then those of each prior category; users with neither get the pool
    itself. Businesses that the user had reviewed are taken out before the cut, so every scope needs k + FEW businesses at most.
    """
    meta = business.select("business_id", "city", first_category("categories").alias("category"))
    pool = _pool(popularity, "D2", k).groupBy("as_of_date", "business_id").agg(F.min(F.struct("baseline_type", "popularity_rank", "business_id")).alias("_o"))
    placed = pool.join(meta, "business_id")

    def lists(scope: str | None) -> DataFrame:
        keys = ["as_of_date"] + ([scope] if scope else [])
        rows = top_k_per_group(placed.where(F.trim(scope) != "") if scope else pool, keys, ["_o"], k + FEW)
        ids = F.transform(F.array_sort(F.collect_list("_o")), lambda o: o["business_id"])
        return rows.groupBy(keys).agg(ids.alias("_ids"))

    key, parts = ["user_id", "as_of_date"], []
    for part, (scopes, scope) in enumerate((("cities", "city"), ("categories", "category"))):
        own = profiles.select(*key, F.posexplode(scopes).alias("_at", scope)).join(lists(scope), ["as_of_date", scope])
        parts.append(own.select(*key, F.struct(F.lit(part).alias("part"), "_at", "_ids").alias("_l")))
    local = parts[0].unionByName(parts[1]).groupBy(key).agg(F.flatten(F.transform(F.array_sort(F.collect_list("_l")), lambda x: x["_ids"])).alias("_own"))
    # One list of at most k + FEW ids per as-of date.
    shared = F.broadcast(lists(None).withColumnRenamed("_ids", "_all"))
    out = profiles.join(local, key, "left").join(shared, "as_of_date", "left")
    nowhere = (F.size("cities") == 0) & (F.size("categories") == 0)
    ids = F.coalesce(F.when(nowhere, F.col("_all")).otherwise(F.col("_own")), F.array().cast("array<string>"))
    return out.select(*key, "cohort_label", "seen", F.slice(F.array_except(ids, "seen"), 1, k).alias("candidates"))


def next_reviews(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """The business of each user's first review in the label window of each as-of date."""
    window = _label_window(fact.select("user_id", "business_id", "review_id", "review_date"), dates)
    return window.groupBy("user_id", "as_of_date").agg(F.min_by("business_id", F.struct("review_date", "review_id")).alias("label_business_id"))


def customer_origins(fact: DataFrame, businesses: DataFrame, dates: DataFrame) -> DataFrame:
    """Where the customers of ``businesses`` (business_id, as_of_date) come from.

    One row per business and user who reviewed it in the label window, with the business that the user had reviewed last before the
    as-of date. Users without an earlier review, and those who come back to the same business, are left out.
    """
    key = ["business_id", "as_of_date"]
    came = _label_window(fact.select("business_id", "user_id", "review_date"), dates).join(businesses.select(key), key, "left_semi")
    last = _before(fact.select("user_id", "business_id", "review_id", "review_date"), F.col("review_date"), dates)
    last = last.groupBy("user_id", "as_of_date").agg(F.max_by("business_id", F.struct("review_date", "review_id")).alias("label_business_id"))
    out = came.select(*key, "user_id").distinct().join(last, ["user_id", "as_of_date"])
    return out.where("business_id <> label_business_id").select(*key, "user_id", "label_business_id")


def user_candidates(cohorts: DataFrame, business: DataFrame, popularity: DataFrame, fact: DataFrame,
                    dates: DataFrame, k: int = 100, cap: int = 0) -> DataFrame:
    """Popularity lists (see ``user_lists``) of the primary cohort's users, one row per candidate.

    The label is the business of the user's first review in the label window and is never added to the list.
    """
    users = cap_per_group(cohorts.where("is_primary_cohort").select("user_id", "as_of_date", "cohort_label"), "user_id", cap)
    members = user_lists(user_profiles(users, fact, dates), business, popularity, k)
    out = members.join(next_reviews(fact, dates), ["user_id", "as_of_date"], "left")
    out = out.select("*", F.posexplode("candidates").alias("_at", "candidate_business_id"))
    return out.select(
        F.lit("D2").alias("subtrack"), "as_of_date", "user_id", "cohort_label", (F.col("_at") + 1).cast("int").alias("candidate_rank"),
        "candidate_business_id", "label_business_id",
        F.coalesce(F.col("candidate_business_id") == F.col("label_business_id"), F.lit(False)).alias("is_label"),
    )


def eval_cohorts(business_cands: DataFrame, user_cands: DataFrame) -> DataFrame:
    """One record per candidate set with its label and size."""
    d1 = business_cands.groupBy("as_of_date", F.col("business_id").alias("entity_id"), "cohort_label").agg(
        F.bool_or("has_label").alias("has_label"), F.count(F.lit(1)).cast("int").alias("candidate_set_size")
    ).select(
        F.lit("D1").alias("subtrack"), "entity_id", "as_of_date", "cohort_label", "has_label",
        F.when(F.col("has_label"), F.col("entity_id")).alias("label_business_id"), "candidate_set_size",
    )
    # Counted per label first, which needs no sort of the candidates; a set has one label, so few rows are left.
    key = ["as_of_date", "entity_id", "cohort_label"]
    counts = user_cands.withColumnRenamed("user_id", "entity_id").groupBy(*key, "label_business_id").agg(F.count(F.lit(1)).alias("_n"))
    d2 = counts.groupBy(key).agg(
        F.first("label_business_id", ignorenulls=True).alias("label_business_id"), F.sum("_n").cast("int").alias("candidate_set_size"),
    ).select(
        F.lit("D2").alias("subtrack"), "entity_id", "as_of_date", "cohort_label",
        F.col("label_business_id").isNotNull().alias("has_label"), "label_business_id", "candidate_set_size",
    )
    out = d1.unionByName(d2)
    set_id = F.concat_ws(":", F.col("subtrack"), F.col("entity_id"), F.date_format("as_of_date", "yyyy-MM-dd"))
    return out.select(set_id.alias("candidate_set_id"), "subtrack", "entity_id", "as_of_date", "cohort_label", "has_label",
                      "label_business_id", "candidate_set_size")


def eval_summary(evals: DataFrame) -> DataFrame:
    """Entities with candidates, their label rate and mean list size per subtrack, date and label."""
    return evals.groupBy("subtrack", "as_of_date", "cohort_label").agg(
        F.count(F.lit(1)).alias("entity_count"),
        F.avg(F.when(F.col("has_label"), 1.0).otherwise(0.0)).alias("label_rate"),
        F.avg("candidate_set_size").alias("avg_candidate_set_size"),
    )


def candidate_contamination(user_cands: DataFrame, fact: DataFrame) -> DataFrame:
    """Candidates the user had already reviewed before the as-of date; any is a FAIL."""
    m = user_cands.select("user_id", "as_of_date", F.col("candidate_business_id").alias("business_id"))
    prior = fact.select(F.col("user_id").alias("_u"), F.col("business_id").alias("_b"), F.col("review_date").alias("_d"))
    cond = (F.col("user_id") == F.col("_u")) & (F.col("business_id") == F.col("_b")) & (F.col("_d") < F.col("as_of_date"))
    hit = m.join(prior, cond, "left_semi")
    total = m.agg(F.count(F.lit(1)).alias("candidate_rows"))
    bad = hit.agg(F.count(F.lit(1)).alias("contaminated_rows"))
    # Both sides are one-row counts.
    out = total.crossJoin(bad)
    return out.withColumn("status", F.when(F.col("contaminated_rows") > 0, "FAIL").otherwise("PASS"))


def activity_ecdf(business_cohorts: DataFrame, user_cohorts: DataFrame) -> DataFrame:
    """Empirical distribution of prior review counts per subtrack and date."""
    both = business_cohorts.select("subtrack", "as_of_date", "prior_review_count").unionByName(
        user_cohorts.select("subtrack", "as_of_date", "prior_review_count")
    )
    return ecdf(both, "prior_review_count", ["subtrack", "as_of_date"]).withColumnRenamed("count", "entity_count")


def first_reviews(fact: DataFrame, n: int = 10) -> DataFrame:
    """Each business's first n reviews by date then review_id, with their rank and days since the first."""
    ranked = top_k_per_group(
        fact.select("business_id", "review_id", "review_date"), ["business_id"], ["review_date", "review_id"], n, rank_col="review_rank",
    )
    first = F.min("review_date").over(Window.partitionBy("business_id"))
    return ranked.withColumn("days", F.datediff(F.col("review_date"), first))


def review_milestones(fact: DataFrame, business: DataFrame) -> DataFrame:
    """Per reviewed business: review span, total and days to its 3rd, 5th and 10th review."""
    firsts = first_reviews(fact).groupBy("business_id").agg(
        *[F.max(F.when(F.col("review_rank") == r, F.col("days"))).alias(f"days_to_{r}{s}_review") for r, s in ((3, "rd"), (5, "th"), (10, "th"))]
    )
    span = fact.groupBy("business_id").agg(
        F.min("review_date").alias("first_review_date"), F.max("review_date").alias("last_review_date"),
        F.count(F.lit(1)).alias("total_review_count"),
    )
    meta = business.select("business_id", "city", first_category("categories").alias("primary_category"))
    return span.join(meta, "business_id", "left").join(firsts, "business_id", "left").select(
        "business_id", "city", "primary_category", "first_review_date", "last_review_date", "total_review_count",
        "days_to_3rd_review", "days_to_5th_review", "days_to_10th_review",
    )


def accrual_curve(fact: DataFrame) -> DataFrame:
    """Businesses reaching each review rank 1..10 and the median days since their first review."""
    return first_reviews(fact).groupBy(F.col("review_rank").cast("int").alias("review_rank")).agg(
        F.count(F.lit(1)).alias("business_count"), F.median(F.col("days").cast("double")).alias("median_days")
    )


def milestone_ecdf(fact: DataFrame, milestones: tuple[int, ...] = (3, 5, 10)) -> DataFrame:
    """Per milestone, the share of the businesses that reached it within each number of days since their first review."""
    reached = first_reviews(fact, max(milestones)).where(F.col("review_rank").isin(*milestones))
    out = ecdf(reached.select(F.col("review_rank").cast("int").alias("milestone"), "days"), "days", ["milestone"])
    return out.select("milestone", "days", F.col("count").alias("business_count"), "ecdf")


def popularity_concentration(popularity: DataFrame, top_cities: int = 10) -> DataFrame:
    """Share of each city's prior reviews held by its ten most-reviewed businesses, top cities per date."""
    p = popularity.where((F.col("subtrack") == "D1") & (F.col("baseline_type") == "most_reviewed_in_city"))
    per = p.groupBy("as_of_date", F.col("scope_value").alias("city")).agg(
        F.sum("prior_review_count").alias("total_prior_reviews"),
        F.sum(F.when(F.col("popularity_rank") <= 10, F.col("prior_review_count")).otherwise(0)).alias("top10_prior_reviews"),
    )
    per = per.withColumn("top10_share", F.col("top10_prior_reviews") / F.col("total_prior_reviews"))
    return top_k_per_group(per, ["as_of_date"], [F.desc("total_prior_reviews"), "city"], top_cities)


# Independent SQL (DuckDB dialect) for the review milestones and the accrual curve.
_FIRST_REVIEWS_CTE = FACT_CTE + """, ranked AS (
    SELECT business_id, review_date, row_number() OVER (PARTITION BY business_id ORDER BY review_date, review_id) AS rn,
           min(review_date) OVER (PARTITION BY business_id) AS first_date
    FROM fact
)"""

REVIEW_MILESTONES_SQL = "WITH " + _FIRST_REVIEWS_CTE + """, m AS (
    SELECT business_id, min(review_date) AS first_review_date, max(review_date) AS last_review_date, count(*) AS total_review_count,
           CAST(max(CASE WHEN rn = 3 THEN review_date - first_date END) AS INTEGER) AS days_to_3rd_review,
           CAST(max(CASE WHEN rn = 5 THEN review_date - first_date END) AS INTEGER) AS days_to_5th_review,
           CAST(max(CASE WHEN rn = 10 THEN review_date - first_date END) AS INTEGER) AS days_to_10th_review
    FROM ranked GROUP BY business_id
)
SELECT m.business_id, b.city,
       CASE WHEN b.categories IS NULL OR trim(split_part(b.categories, ',', 1)) = '' THEN NULL
            ELSE trim(split_part(b.categories, ',', 1)) END AS primary_category,
       first_review_date, last_review_date, total_review_count, days_to_3rd_review, days_to_5th_review, days_to_10th_review
FROM m LEFT JOIN business b USING (business_id)
"""

# Days to the third, fifth and tenth review as cumulative shares.
MILESTONE_ECDF_SQL = "WITH " + _FIRST_REVIEWS_CTE + """, reached AS (
    SELECT CAST(rn AS INTEGER) AS milestone, CAST(review_date - first_date AS INTEGER) AS days FROM ranked WHERE rn IN (3, 5, 10)
)
SELECT milestone, days, count(*) AS business_count,
       (SELECT count(*) FROM reached u WHERE u.milestone = r.milestone AND u.days <= r.days) / (SELECT count(*) FROM reached u WHERE u.milestone = r.milestone) AS ecdf
FROM reached r GROUP BY milestone, days
"""

ACCRUAL_CURVE_SQL = "WITH " + _FIRST_REVIEWS_CTE + """
SELECT CAST(rn AS INTEGER) AS review_rank, count(*) AS business_count, quantile_cont(review_date - first_date, 0.5) AS median_days
FROM ranked WHERE rn <= 10 GROUP BY rn
"""

# As-of dates (the recommended cut dates) and the cohorts and popularity ranks built on them, as SQL.
_ASOF_CTE = """, chosen AS (SELECT t1, t2 FROM ranked WHERE recommended),
asof_dates AS (SELECT t1 AS as_of_date FROM chosen UNION ALL SELECT t2 FROM chosen)"""

BUSINESS_COHORTS_SQL = "WITH " + SPLIT_CTE + _ASOF_CTE + """, prior AS (
    SELECT b.business_id, a.as_of_date, count(f.review_id) AS n
    FROM business b CROSS JOIN asof_dates a LEFT JOIN fact f ON f.business_id = b.business_id AND f.review_date < a.as_of_date
    GROUP BY ALL
), first_seen AS (SELECT business_id, min(review_date) AS first_seen_date FROM fact GROUP BY business_id)
SELECT p.business_id, 'D1' AS subtrack, p.as_of_date, p.n AS prior_review_count, s.first_seen_date,
       CASE WHEN p.n <= 0 THEN 'zero_history' WHEN p.n <= 3 THEN 'sparse_history' WHEN p.n <= 10 THEN 'emerging' ELSE 'established' END AS cohort_label,
       coalesce(s.first_seen_date <= p.as_of_date AND p.as_of_date - s.first_seen_date <= 30, false) AS seen_within_30d,
       coalesce(s.first_seen_date <= p.as_of_date AND p.as_of_date - s.first_seen_date <= 90, false) AS seen_within_90d
FROM prior p LEFT JOIN first_seen s USING (business_id)
"""

USER_COHORTS_SQL = "WITH " + SPLIT_CTE + _ASOF_CTE + """, ev AS (
    SELECT user_id, review_date AS d, 1 AS r, 0 AS t FROM fact UNION ALL SELECT user_id, CAST(date AS DATE), 0, 1 FROM tip
), users AS (SELECT DISTINCT user_id FROM ev), prior AS (
    SELECT u.user_id, a.as_of_date, coalesce(sum(e.r), 0) AS r, coalesce(sum(e.t), 0) AS t
    FROM users u CROSS JOIN asof_dates a LEFT JOIN ev e ON e.user_id = u.user_id AND e.d < a.as_of_date GROUP BY ALL
)
SELECT user_id, 'D2' AS subtrack, as_of_date, CAST(r AS BIGINT) AS prior_review_count, CAST(t AS BIGINT) AS prior_tip_count,
       CAST(r + t AS BIGINT) AS prior_total,
       CASE WHEN r + t <= 0 THEN 'zero_history' WHEN r + t = 1 THEN 'first_interaction' WHEN r + t <= 3 THEN 'early' ELSE 'established' END AS cohort_label,
       r + t <= 0 AS is_primary_cohort
FROM prior
"""

POPULARITY_ASOF_SQL = "WITH " + SPLIT_CTE + _ASOF_CTE + """, prior AS (
    SELECT f.business_id, a.as_of_date, count(*) AS prior_review_count, avg(f.review_stars) AS prior_mean_stars
    FROM fact f JOIN asof_dates a ON f.review_date < a.as_of_date GROUP BY ALL
), meta AS (
    SELECT business_id, city, CASE WHEN categories IS NULL OR trim(split_part(categories, ',', 1)) = '' THEN NULL
                                   ELSE trim(split_part(categories, ',', 1)) END AS primary_category
    FROM business
), rated AS (SELECT p.*, m.city, m.primary_category FROM prior p JOIN meta m USING (business_id)), ranks AS (
    SELECT as_of_date, 'most_reviewed_in_city' AS baseline_type, city AS scope_key, city AS scope_value, business_id, prior_review_count,
           prior_mean_stars, row_number() OVER (PARTITION BY as_of_date, city ORDER BY prior_review_count DESC, prior_mean_stars DESC, business_id) AS popularity_rank
    FROM rated WHERE city IS NOT NULL
    UNION ALL
    SELECT as_of_date, 'highest_rated_in_city', city, city, business_id, prior_review_count, prior_mean_stars,
           row_number() OVER (PARTITION BY as_of_date, city ORDER BY prior_mean_stars DESC, prior_review_count DESC, business_id)
    FROM rated WHERE city IS NOT NULL AND prior_review_count >= 3
    UNION ALL
    SELECT as_of_date, 'most_reviewed_in_category', city, primary_category, business_id, prior_review_count, prior_mean_stars,
           row_number() OVER (PARTITION BY as_of_date, primary_category ORDER BY prior_review_count DESC, prior_mean_stars DESC, business_id)
    FROM rated WHERE primary_category IS NOT NULL
)
SELECT s.subtrack, as_of_date, baseline_type, scope_key, scope_value, business_id, prior_review_count, prior_mean_stars,
       CAST(popularity_rank AS INTEGER) AS popularity_rank
FROM ranks CROSS JOIN (SELECT unnest(['D1', 'D2']) AS subtrack) s
"""

# Candidate sets and their evaluation (k = 100, cap = 10,000, primary cohort zero_history), as SQL.
_CANDIDATES_CTE = SPLIT_CTE + _ASOF_CTE.replace(
    "asof_dates AS (SELECT t1 AS as_of_date FROM chosen UNION ALL SELECT t2 FROM chosen)",
    "asof_dates AS (SELECT t1 AS as_of_date, t2 AS label_end FROM chosen UNION ALL "
    "SELECT t2, (SELECT max(review_date) FROM fact) FROM chosen)",
) + """, bprior AS (
    SELECT b.business_id, a.as_of_date, count(f.review_id) AS n
    FROM business b CROSS JOIN asof_dates a LEFT JOIN fact f ON f.business_id = b.business_id AND f.review_date < a.as_of_date GROUP BY ALL
), bcoh AS (
    SELECT business_id, as_of_date,
           CASE WHEN n <= 0 THEN 'zero_history' WHEN n <= 3 THEN 'sparse_history' WHEN n <= 10 THEN 'emerging' ELSE 'established' END AS cohort_label
    FROM bprior
), ev AS (SELECT user_id, review_date AS d, 1 AS r, 0 AS t FROM fact UNION ALL SELECT user_id, CAST(date AS DATE), 0, 1 FROM tip),
uprior AS (
    SELECT u.user_id, a.as_of_date, coalesce(sum(e.r), 0) + coalesce(sum(e.t), 0) AS n
    FROM (SELECT DISTINCT user_id FROM ev) u CROSS JOIN asof_dates a LEFT JOIN ev e ON e.user_id = u.user_id AND e.d < a.as_of_date GROUP BY ALL
), ucoh AS (
    SELECT user_id, as_of_date,
           CASE WHEN n <= 0 THEN 'zero_history' WHEN n = 1 THEN 'first_interaction' WHEN n <= 3 THEN 'early' ELSE 'established' END AS cohort_label
    FROM uprior
), meta AS (
    SELECT business_id, city, CASE WHEN categories IS NULL OR trim(split_part(categories, ',', 1)) = '' THEN NULL
                                   ELSE trim(split_part(categories, ',', 1)) END AS primary_category
    FROM business
), prior_pop AS (
    SELECT f.business_id, a.as_of_date, count(*) AS n, avg(f.review_stars) AS m FROM fact f JOIN asof_dates a ON f.review_date < a.as_of_date GROUP BY ALL
), rated AS (SELECT p.*, m.city, m.primary_category FROM prior_pop p JOIN meta m USING (business_id)), pool AS (
    SELECT * FROM (
        SELECT as_of_date, 'most_reviewed_in_city' AS baseline_type, city AS scope_value, business_id,
               row_number() OVER (PARTITION BY as_of_date, city ORDER BY n DESC, m DESC, business_id) AS rk
        FROM rated WHERE city IS NOT NULL
        UNION ALL
        SELECT as_of_date, 'highest_rated_in_city', city, business_id,
               row_number() OVER (PARTITION BY as_of_date, city ORDER BY m DESC, n DESC, business_id)
        FROM rated WHERE city IS NOT NULL AND n >= 3
        UNION ALL
        SELECT as_of_date, 'most_reviewed_in_category', primary_category, business_id,
               row_number() OVER (PARTITION BY as_of_date, primary_category ORDER BY n DESC, m DESC, business_id)
        FROM rated WHERE primary_category IS NOT NULL
    ) WHERE rk <= 100
), bent AS (
    SELECT c.business_id, c.as_of_date, c.cohort_label, m.city, m.primary_category FROM (
        SELECT *, row_number() OVER (PARTITION BY cohort_label, as_of_date ORDER BY business_id) AS q FROM bcoh
    ) c JOIN meta m USING (business_id) WHERE q <= 10000
), bfirst AS (
    SELECT e.business_id, e.as_of_date, e.cohort_label, p.business_id AS cand,
           min(struct_pack(part := CASE WHEN p.baseline_type = 'most_reviewed_in_category' THEN 1 ELSE 0 END,
                           t := p.baseline_type, rk := p.rk, id := p.business_id)) AS o
    FROM bent e JOIN pool p ON p.as_of_date = e.as_of_date AND (
        (p.baseline_type <> 'most_reviewed_in_category' AND p.scope_value = e.city)
        OR (p.baseline_type = 'most_reviewed_in_category' AND p.scope_value = e.primary_category))
    GROUP BY ALL
), blabel AS (
    SELECT DISTINCT f.business_id, a.as_of_date FROM fact f JOIN asof_dates a ON f.review_date > a.as_of_date AND f.review_date <= a.label_end
), bcands AS (
    SELECT 'D1' AS subtrack, b.as_of_date, b.business_id, b.cohort_label,
           CAST(row_number() OVER (PARTITION BY b.business_id, b.as_of_date ORDER BY b.o) AS INTEGER) AS candidate_rank,
           b.cand AS candidate_business_id, l.business_id IS NOT NULL AS has_label
    FROM bfirst b LEFT JOIN blabel l ON l.business_id = b.business_id AND l.as_of_date = b.as_of_date
    QUALIFY candidate_rank <= 100
), uent AS (
    SELECT user_id, as_of_date, cohort_label FROM (
        SELECT *, row_number() OVER (PARTITION BY cohort_label, as_of_date ORDER BY user_id) AS q FROM ucoh WHERE cohort_label = 'zero_history'
    ) WHERE q <= 10000
), uprof AS (
    SELECT e.user_id, e.as_of_date, list_distinct(list(f.city)) AS cities,
           list_filter(list_distinct(list(trim(split_part(f.categories, ',', 1)))), lambda x: x <> '') AS cats
    FROM uent e LEFT JOIN fact f ON f.user_id = e.user_id AND f.review_date < e.as_of_date GROUP BY ALL
), uscoped AS (
    SELECT u.user_id, u.as_of_date, p.business_id AS cand,
           min(struct_pack(part := CASE WHEN p.baseline_type = 'most_reviewed_in_category' THEN 1 ELSE 0 END,
                           t := p.baseline_type, rk := p.rk, id := p.business_id)) AS o
    FROM uprof u JOIN pool p ON p.as_of_date = u.as_of_date AND (
        (p.baseline_type <> 'most_reviewed_in_category' AND list_contains(u.cities, p.scope_value))
        OR (p.baseline_type = 'most_reviewed_in_category' AND list_contains(u.cats, p.scope_value)))
    WHERE NOT EXISTS (SELECT 1 FROM fact s WHERE s.user_id = u.user_id AND s.business_id = p.business_id AND s.review_date < u.as_of_date)
    GROUP BY ALL
), uglobal AS (
    SELECT as_of_date, business_id AS cand, min(struct_pack(t := baseline_type, rk := rk, id := business_id)) AS o FROM pool GROUP BY ALL
), ulists AS (
    SELECT user_id, as_of_date, cand, row_number() OVER (PARTITION BY user_id, as_of_date ORDER BY o) AS candidate_rank FROM uscoped
    UNION ALL
    SELECT u.user_id, u.as_of_date, g.cand, row_number() OVER (PARTITION BY u.user_id, u.as_of_date ORDER BY g.o)
    FROM uprof u JOIN uglobal g ON g.as_of_date = u.as_of_date
    WHERE coalesce(len(list_filter(u.cities, lambda x: x IS NOT NULL)), 0) + coalesce(len(u.cats), 0) = 0
), ulabel AS (
    SELECT f.user_id, a.as_of_date, arg_min(f.business_id, struct_pack(d := f.review_date, id := f.review_id)) AS label_business_id
    FROM fact f JOIN asof_dates a ON f.review_date > a.as_of_date AND f.review_date <= a.label_end GROUP BY ALL
), ucands AS (
    SELECT 'D2' AS subtrack, l.as_of_date, l.user_id, e.cohort_label, CAST(l.candidate_rank AS INTEGER) AS candidate_rank,
           l.cand AS candidate_business_id, b.label_business_id, coalesce(l.cand = b.label_business_id, false) AS is_label
    FROM ulists l JOIN uent e USING (user_id, as_of_date) LEFT JOIN ulabel b USING (user_id, as_of_date)
    WHERE l.candidate_rank <= 100
), evals AS (
    SELECT 'D1' AS subtrack, business_id AS entity_id, as_of_date, cohort_label, bool_or(has_label) AS has_label,
           CASE WHEN bool_or(has_label) THEN business_id END AS label_business_id, CAST(count(*) AS INTEGER) AS candidate_set_size
    FROM bcands GROUP BY business_id, as_of_date, cohort_label
    UNION ALL
    SELECT 'D2', user_id, as_of_date, cohort_label, any_value(label_business_id) IS NOT NULL, any_value(label_business_id),
           CAST(count(*) AS INTEGER)
    FROM ucands GROUP BY user_id, as_of_date, cohort_label
)"""

BUSINESS_CANDIDATES_SQL = "WITH " + _CANDIDATES_CTE + """
SELECT subtrack, as_of_date, business_id, cohort_label, candidate_rank, candidate_business_id, has_label,
       has_label AND candidate_business_id = business_id AS is_label
FROM bcands
"""

USER_CANDIDATES_SQL = "WITH " + _CANDIDATES_CTE + " SELECT * FROM ucands"

EVAL_COHORTS_SQL = "WITH " + _CANDIDATES_CTE + """
SELECT subtrack || ':' || entity_id || ':' || strftime(as_of_date, '%Y-%m-%d') AS candidate_set_id, subtrack, entity_id, as_of_date,
       cohort_label, has_label, label_business_id, candidate_set_size
FROM evals
"""

COLD_START_TRACK_SQL = "WITH " + _CANDIDATES_CTE + """
SELECT subtrack, as_of_date, cohort_label, count(*) AS entity_count, avg(CASE WHEN has_label THEN 1.0 ELSE 0.0 END) AS label_rate,
       avg(candidate_set_size) AS avg_candidate_set_size
FROM evals GROUP BY ALL
"""

_BOTH_COHORTS = SPLIT_CTE + _ASOF_CTE + """, bprior AS (
    SELECT b.business_id, a.as_of_date, count(f.review_id) AS n
    FROM business b CROSS JOIN asof_dates a LEFT JOIN fact f ON f.business_id = b.business_id AND f.review_date < a.as_of_date GROUP BY ALL
), ev AS (SELECT user_id, review_date AS d, 1 AS r, 0 AS t FROM fact UNION ALL SELECT user_id, CAST(date AS DATE), 0, 1 FROM tip),
uprior AS (
    SELECT u.user_id, a.as_of_date, coalesce(sum(e.r), 0) AS r, coalesce(sum(e.r), 0) + coalesce(sum(e.t), 0) AS n
    FROM (SELECT DISTINCT user_id FROM ev) u CROSS JOIN asof_dates a LEFT JOIN ev e ON e.user_id = u.user_id AND e.d < a.as_of_date GROUP BY ALL
), cohorts AS (
    SELECT 'D1' AS subtrack, as_of_date, n AS prior_review_count,
           CASE WHEN n <= 0 THEN 'zero_history' WHEN n <= 3 THEN 'sparse_history' WHEN n <= 10 THEN 'emerging' ELSE 'established' END AS cohort_label
    FROM bprior
    UNION ALL
    SELECT 'D2', as_of_date, r,
           CASE WHEN n <= 0 THEN 'zero_history' WHEN n = 1 THEN 'first_interaction' WHEN n <= 3 THEN 'early' ELSE 'established' END
    FROM uprior
)"""

COHORT_SIZES_SQL = "WITH " + _BOTH_COHORTS + " SELECT subtrack, as_of_date, cohort_label, count(*) AS entity_count FROM cohorts GROUP BY ALL"

ACTIVITY_ECDF_SQL = "WITH " + _BOTH_COHORTS + """, c AS (SELECT subtrack, as_of_date, prior_review_count, count(*) AS entity_count FROM cohorts GROUP BY ALL)
SELECT subtrack, as_of_date, CAST(prior_review_count AS BIGINT) AS prior_review_count, entity_count,
       sum(entity_count) OVER (PARTITION BY subtrack, as_of_date ORDER BY prior_review_count) / sum(entity_count) OVER (PARTITION BY subtrack, as_of_date) AS ecdf
FROM c
"""

POPULARITY_CONCENTRATION_SQL = POPULARITY_ASOF_SQL.replace(
    "\nSELECT s.subtrack, as_of_date, baseline_type,", "\n, pop AS (SELECT s.subtrack, as_of_date, baseline_type,", 1
) + """), city_totals AS (
    SELECT as_of_date, scope_value AS city, sum(prior_review_count) AS total_prior_reviews,
           sum(CASE WHEN popularity_rank <= 10 THEN prior_review_count ELSE 0 END) AS top10_prior_reviews
    FROM pop WHERE subtrack = 'D1' AND baseline_type = 'most_reviewed_in_city' GROUP BY ALL
)
SELECT as_of_date, city, total_prior_reviews, top10_prior_reviews, top10_prior_reviews / total_prior_reviews AS top10_share
FROM city_totals QUALIFY row_number() OVER (PARTITION BY as_of_date ORDER BY total_prior_reviews DESC, city) <= 10
"""

USER_WARMUP_SQL = "WITH " + SPLIT_CTE + _ASOF_CTE + """, ev AS (
    SELECT user_id, review_date AS d, 1 AS r, 0 AS t FROM fact UNION ALL SELECT user_id, CAST(date AS DATE), 0, 1 FROM tip
), uprior AS (
    SELECT u.user_id, a.as_of_date, coalesce(sum(e.r), 0) + coalesce(sum(e.t), 0) AS n
    FROM (SELECT DISTINCT user_id FROM ev) u CROSS JOIN asof_dates a LEFT JOIN ev e ON e.user_id = u.user_id AND e.d < a.as_of_date GROUP BY ALL
), prof AS (
    SELECT f.user_id, a.as_of_date, string_agg(DISTINCT trim(split_part(f.categories, ',', 1)), '|' ORDER BY trim(split_part(f.categories, ',', 1))) AS prior_categories,
           string_agg(DISTINCT f.city, '|' ORDER BY f.city) AS prior_cities, avg(f.review_stars) AS prior_avg_stars,
           avg(f.text_word_count) AS prior_review_length_mean, count(DISTINCT f.business_id) AS prior_unique_business_count
    FROM fact f JOIN asof_dates a ON f.review_date < a.as_of_date GROUP BY ALL
)
SELECT u.user_id, u.as_of_date,
       CASE WHEN n <= 0 THEN 'zero_history' WHEN n = 1 THEN 'first_interaction' WHEN n <= 3 THEN 'early' ELSE 'established' END AS cohort_label,
       p.prior_categories, p.prior_cities, p.prior_avg_stars, p.prior_review_length_mean, p.prior_unique_business_count
FROM uprior u LEFT JOIN prof p USING (user_id, as_of_date)
"""

# Early signals of each business cohort row, as SQL (a statement prefix ending in the ``signals`` table).
EARLY_SIGNALS_CTE = BUSINESS_COHORTS_SQL.replace(
    "\nSELECT p.business_id, 'D1' AS subtrack,", "\n, bcoh AS (SELECT p.business_id, 'D1' AS subtrack,", 1
) + """), """ + ATTRIBUTES_CTE + """, tok AS (
    SELECT business_id, regexp_replace(t, '^\\s+|\\s+$', '', 'g') AS token
    FROM (SELECT business_id, unnest(string_split(date, ',')) AS t FROM checkin)
), chk AS (SELECT business_id, CAST(try_strptime(token, '%Y-%m-%d %H:%M:%S') AS DATE) AS d FROM tok WHERE token <> ''),
signals AS (
    SELECT c.business_id, c.as_of_date, c.cohort_label, a.price_range, a.has_hours, a.attribute_count, b.latitude, b.longitude,
           (SELECT avg(f.review_stars) FROM fact f WHERE f.business_id = c.business_id AND f.review_date < c.as_of_date) AS prior_review_mean_stars,
           (SELECT avg(f.text_word_count) FROM fact f WHERE f.business_id = c.business_id AND f.review_date < c.as_of_date) AS prior_review_mean_length,
           CASE WHEN c.prior_review_count > 0 THEN
               (SELECT count(*) FROM tip t WHERE t.business_id = c.business_id AND CAST(t.date AS DATE) < c.as_of_date) END AS prior_tip_count,
           CASE WHEN c.prior_review_count > 0 THEN
               (SELECT count(*) FROM chk k WHERE k.business_id = c.business_id AND k.d IS NOT NULL AND k.d < c.as_of_date) END AS prior_checkin_count
    FROM bcoh c LEFT JOIN business_attrs a USING (business_id) LEFT JOIN business b USING (business_id)
)"""

BUSINESS_EARLY_SIGNALS_SQL = EARLY_SIGNALS_CTE + " SELECT * FROM signals"

# Candidates the user had reviewed before the as-of date.
CANDIDATE_CONTAMINATION_SQL = "WITH " + _CANDIDATES_CTE + """
SELECT count(*) AS candidate_rows,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fact f WHERE f.user_id = u.user_id AND f.business_id = u.candidate_business_id
                                       AND f.review_date < u.as_of_date)) AS contaminated_rows,
       CASE WHEN count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fact f WHERE f.user_id = u.user_id AND f.business_id = u.candidate_business_id
                                                 AND f.review_date < u.as_of_date)) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM ucands u
"""

# Coverage of each early-signal and warm-up feature per cohort label, dates pooled.
COHORT_FEATURE_COVERAGE_SQL = EARLY_SIGNALS_CTE + """, ev AS (
    SELECT user_id, review_date AS d, 1 AS r, 0 AS t FROM fact UNION ALL SELECT user_id, CAST(date AS DATE), 0, 1 FROM tip
), uprior AS (
    SELECT u.user_id, a.as_of_date, coalesce(sum(e.r), 0) + coalesce(sum(e.t), 0) AS n
    FROM (SELECT DISTINCT user_id FROM ev) u CROSS JOIN asof_dates a LEFT JOIN ev e ON e.user_id = u.user_id AND e.d < a.as_of_date GROUP BY ALL
), prof AS (
    SELECT f.user_id, a.as_of_date, string_agg(DISTINCT trim(split_part(f.categories, ',', 1)), '|') AS prior_categories,
           string_agg(DISTINCT f.city, '|') AS prior_cities, avg(f.review_stars) AS prior_avg_stars,
           avg(f.text_word_count) AS prior_review_length_mean, count(DISTINCT f.business_id) AS prior_unique_business_count
    FROM fact f JOIN asof_dates a ON f.review_date < a.as_of_date GROUP BY ALL
), warm AS (
    SELECT CASE WHEN n <= 0 THEN 'zero_history' WHEN n = 1 THEN 'first_interaction' WHEN n <= 3 THEN 'early' ELSE 'established' END AS cohort_label,
           p.prior_categories, p.prior_cities, p.prior_avg_stars, p.prior_review_length_mean, p.prior_unique_business_count
    FROM uprior u LEFT JOIN prof p USING (user_id, as_of_date)
), long AS (
    SELECT 'D1' AS subtrack, cohort_label, f.feature_name, f.present FROM signals, LATERAL (VALUES
        ('price_range', price_range IS NOT NULL), ('has_hours', has_hours IS NOT NULL), ('attribute_count', attribute_count IS NOT NULL),
        ('latitude', latitude IS NOT NULL), ('longitude', longitude IS NOT NULL),
        ('prior_review_mean_stars', prior_review_mean_stars IS NOT NULL), ('prior_review_mean_length', prior_review_mean_length IS NOT NULL),
        ('prior_tip_count', prior_tip_count IS NOT NULL), ('prior_checkin_count', prior_checkin_count IS NOT NULL)) f(feature_name, present)
    UNION ALL
    SELECT 'D2', cohort_label, f.feature_name, f.present FROM warm, LATERAL (VALUES
        ('prior_categories', prior_categories IS NOT NULL), ('prior_cities', prior_cities IS NOT NULL),
        ('prior_avg_stars', prior_avg_stars IS NOT NULL), ('prior_review_length_mean', prior_review_length_mean IS NOT NULL),
        ('prior_unique_business_count', prior_unique_business_count IS NOT NULL)) f(feature_name, present)
)
SELECT subtrack, cohort_label AS segment_label, feature_name, count(*) AS row_count, count(*) FILTER (WHERE present) AS non_null_count,
       count(*) FILTER (WHERE present) / count(*) AS coverage_rate
FROM long GROUP BY ALL
"""
