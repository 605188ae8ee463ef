"""Rating history and temporal splits.

The as-of history of a review uses only reviews from strictly earlier dates. Reviews are first summed per
(key, day), so a window runs over days rather than reviews: its groups are bounded by the number of days in
the data's span however many reviews a hot user or business has, and the join back is on (key, day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import first_category, safe_div, sample_std
from ratewise.operators.curate import FACT_CTE, strict_attributes
from ratewise.session import cut_lineage

HISTORY_COLUMNS = [
    "user_prior_review_count", "user_prior_avg_stars", "user_prior_std_stars",
    "biz_prior_review_count", "biz_prior_avg_stars", "biz_prior_std_stars",
]

# Per-review history of the reviewer and the business over strictly earlier dates, as independent SQL
# (DuckDB dialect) over the raw tables.
_HISTORY_CTE = FACT_CTE + """, daily_u AS (
    SELECT user_id, review_date, count(*) AS n, sum(review_stars) AS s, sum(review_stars * review_stars) AS ss
    FROM fact GROUP BY user_id, review_date
), prior_u AS (
    SELECT user_id, review_date, coalesce(sum(n) OVER w, 0) AS n, sum(s) OVER w AS s, sum(ss) OVER w AS ss
    FROM daily_u WINDOW w AS (PARTITION BY user_id ORDER BY review_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), daily_b AS (
    SELECT business_id, review_date, count(*) AS n, sum(review_stars) AS s, sum(review_stars * review_stars) AS ss
    FROM fact GROUP BY business_id, review_date
), prior_b AS (
    SELECT business_id, review_date, coalesce(sum(n) OVER w, 0) AS n, sum(s) OVER w AS s, sum(ss) OVER w AS ss
    FROM daily_b WINDOW w AS (PARTITION BY business_id ORDER BY review_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), history AS (
    SELECT f.review_id, f.user_id, f.business_id, f.review_date,
           CAST(u.n AS BIGINT) AS user_prior_review_count,
           CASE WHEN u.n > 0 THEN u.s / u.n END AS user_prior_avg_stars,
           CASE WHEN u.n >= 2 THEN sqrt(greatest((u.ss - u.s * u.s / u.n) / (u.n - 1), 0)) END AS user_prior_std_stars,
           CAST(b.n AS BIGINT) AS biz_prior_review_count,
           CASE WHEN b.n > 0 THEN b.s / b.n END AS biz_prior_avg_stars,
           CASE WHEN b.n >= 2 THEN sqrt(greatest((b.ss - b.s * b.s / b.n) / (b.n - 1), 0)) END AS biz_prior_std_stars
    FROM fact f
    JOIN prior_u u ON f.user_id = u.user_id AND f.review_date = u.review_date
    JOIN prior_b b ON f.business_id = b.business_id AND f.review_date = b.review_date
)"""
RATING_HISTORY_SQL = "WITH " + _HISTORY_CTE + " SELECT * FROM history"

# History-depth buckets over the per-review history.
HISTORY_DEPTH_SQL = "WITH " + _HISTORY_CTE + """
SELECT CASE WHEN user_prior_review_count = 0 THEN '0 (first review)'
            WHEN user_prior_review_count < 5 THEN '1-4'
            WHEN user_prior_review_count < 20 THEN '5-19'
            WHEN user_prior_review_count < 100 THEN '20-99' ELSE '100+' END AS history_bucket,
       count(*) AS n_reviews, avg(user_prior_avg_stars) AS mean_prior_avg_stars,
       avg(user_prior_std_stars) AS mean_prior_std_stars
FROM history GROUP BY 1
"""

# Reviews per year, month and star value.
STARS_BY_MONTH_SQL = "WITH " + FACT_CTE + """
SELECT review_year, review_month, review_stars, count(*) AS review_count, avg(review_stars) AS mean_stars
FROM fact GROUP BY ALL
"""

# Reviews, mean stars and sample deviation per calendar month.
MONTHLY_VOLUME_SQL = "WITH " + FACT_CTE + """
SELECT date_trunc('month', review_date)::DATE AS period, count(*) AS review_count, avg(review_stars) AS mean_stars,
       stddev_samp(review_stars) AS std_stars
FROM fact GROUP BY 1
"""

# Length statistics per star value.
TEXT_LENGTH_STATS_SQL = "WITH " + FACT_CTE + """
SELECT review_stars, count(*) AS n_reviews, avg(text_word_count) AS mean_words,
       quantile_cont(text_word_count, 0.5) AS median_words, stddev_samp(text_word_count) AS std_words,
       min(text_word_count) AS min_words, max(text_word_count) AS max_words, avg(text_char_count) AS mean_chars,
       quantile_cont(text_char_count, 0.5) AS median_chars, stddev_samp(text_char_count) AS std_chars,
       count(text_word_count) / count(*) AS nonempty_text_rate
FROM fact GROUP BY review_stars
"""

# Share of each star value 1..5 per review year, zeros filled.
STAR_SHARE_SQL = "WITH " + FACT_CTE + """, grid AS (
    SELECT y.review_year, s.review_stars FROM (SELECT DISTINCT review_year FROM fact) y
    CROSS JOIN (SELECT unnest([1.0, 2.0, 3.0, 4.0, 5.0]) AS review_stars) s
), counts AS (SELECT review_year, review_stars, count(*) AS c FROM fact GROUP BY ALL)
SELECT g.review_year, g.review_stars, coalesce(c.c, 0) AS review_count,
       100.0 * coalesce(c.c, 0) / sum(coalesce(c.c, 0)) OVER (PARTITION BY g.review_year) AS pct
FROM grid g LEFT JOIN counts c USING (review_year, review_stars)
"""

# Box-plot statistics of word counts per star value.
LENGTH_QUARTILES_SQL = "WITH " + FACT_CTE + """
SELECT review_stars, count(*) AS n, min(text_word_count)::DOUBLE AS min_words,
       quantile_cont(text_word_count, 0.25) AS q1_words, quantile_cont(text_word_count, 0.5) AS median_words,
       quantile_cont(text_word_count, 0.75) AS q3_words, max(text_word_count)::DOUBLE AS max_words
FROM fact WHERE text_word_count IS NOT NULL GROUP BY review_stars
"""


def prior_history(fact: DataFrame, key: str, prefix: str) -> DataFrame:
    """(key, review_date) with the count, mean and sample deviation of stars on strictly earlier dates."""
    daily = fact.groupBy(key, "review_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("review_stars").alias("_s"),
        F.sum(F.col("review_stars") * F.col("review_stars")).alias("_ss"),
    )
    w = Window.partitionBy(key).orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    n = F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("long")
    prior = daily.select(key, "review_date", n.alias("n"), F.sum("_s").over(w).alias("s"), F.sum("_ss").over(w).alias("ss"))
    return prior.select(
        key, "review_date",
        F.col("n").alias(f"{prefix}_prior_review_count"),
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias(f"{prefix}_prior_avg_stars"),
        sample_std(F.col("n"), F.col("s"), F.col("ss")).alias(f"{prefix}_prior_std_stars"),
    )


def rating_history(fact: DataFrame) -> DataFrame:
    """Every curated review with its reviewer's and business's star history from strictly earlier dates.

    Same-day reviews never see each other, so order within a day does not matter.
    """
    base = fact.select("review_id", "user_id", "business_id", "review_date", "review_stars")
    users = prior_history(base, "user_id", "user")
    businesses = prior_history(base, "business_id", "biz")
    return base.join(users, ["user_id", "review_date"]).join(businesses, ["business_id", "review_date"]).select(
        "review_id", "user_id", "business_id", "review_date", *HISTORY_COLUMNS
    )


def history_bucket(count_col: str = "user_prior_review_count"):
    """Depth bucket of the reviewer's prior review count."""
    c = F.col(count_col)
    return (
        F.when(c == 0, "0 (first review)").when(c < 5, "1-4").when(c < 20, "5-19").when(c < 100, "20-99").otherwise("100+")
    )


def history_depth(history: DataFrame) -> DataFrame:
    """Reviews per depth of the reviewer's earlier history, with the mean prior mean and deviation."""
    return history.groupBy(history_bucket().alias("history_bucket")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("user_prior_avg_stars").alias("mean_prior_avg_stars"),
        F.avg("user_prior_std_stars").alias("mean_prior_std_stars"),
    )


def stars_by_month(fact: DataFrame) -> DataFrame:
    """Review counts per year, month and star value present."""
    return fact.groupBy("review_year", "review_month", "review_stars").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("review_stars").alias("mean_stars")
    )


def monthly_volume(fact: DataFrame) -> DataFrame:
    """Reviews, mean stars and their sample deviation per calendar month with reviews."""
    return fact.groupBy(F.trunc("review_date", "month").alias("period")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("review_stars").alias("mean_stars"),
        F.stddev_samp("review_stars").alias("std_stars"),
    )


def text_length_stats(fact: DataFrame) -> DataFrame:
    """Word and character length statistics per star value and the share of reviews with text."""
    w, c = F.col("text_word_count"), F.col("text_char_count")
    return fact.groupBy("review_stars").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(w).alias("mean_words"),
        F.median(w).alias("median_words"),
        F.stddev_samp(w).alias("std_words"),
        F.min(w).alias("min_words"),
        F.max(w).alias("max_words"),
        F.avg(c).alias("mean_chars"),
        F.median(c).alias("median_chars"),
        F.stddev_samp(c).alias("std_chars"),
        (F.count(w) / F.count(F.lit(1))).alias("nonempty_text_rate"),
    )


def nonempty_text_rate(fact: DataFrame) -> DataFrame:
    """One row with the overall share of curated reviews that have text; below 0.99 is a warning."""
    rate = F.count("text_word_count") / F.count(F.lit(1))
    return fact.agg(rate.alias("nonempty_text_rate")).withColumn(
        "status", F.when(F.col("nonempty_text_rate") < 0.99, "WARN").otherwise("PASS")
    )


def star_share(fact: DataFrame, stars: tuple[float, ...] = (1.0, 2.0, 3.0, 4.0, 5.0)) -> DataFrame:
    """Percentage of each star value per review year, zeros filled for the listed star values."""
    counts = fact.groupBy("review_year", "review_stars").agg(F.count(F.lit(1)).alias("review_count"))
    years = fact.select("review_year").distinct()
    grid = years.select("review_year", F.explode(F.array(*[F.lit(float(s)) for s in stars])).alias("review_stars"))
    filled = grid.join(counts, ["review_year", "review_stars"], "left").fillna(0, ["review_count"])
    w = Window.partitionBy("review_year")
    return filled.withColumn("pct", 100.0 * F.col("review_count") / F.sum("review_count").over(w))


def value_histogram(df: DataFrame, col: str, bins: int = 100, cap: float | None = None) -> DataFrame:
    """Equal-width histogram of ``col`` over [min, max] of the (capped) values; bins are [lo, hi) except the
    last, which also holds max. With min = max every row falls in bin 0. All bins are returned."""
    v = F.col(col).cast("double")
    if cap is not None:
        v = F.least(v, F.lit(float(cap)))
    vals = df.where(F.col(col).isNotNull()).select(v.alias("_v"))
    bounds = vals.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    idx = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(bins - 1))
    ).cast("int")
    # bounds is a single-row aggregate.
    counted = vals.crossJoin(F.broadcast(bounds)).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))
    grid = bounds.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "_lo", "_hi")
    return grid.join(counted, "bin", "left").select(
        "bin",
        (F.col("_lo") + F.col("bin") * width).alias("bin_start"),
        (F.col("_lo") + (F.col("bin") + 1) * width).alias("bin_end"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
    )


def length_quartiles(fact: DataFrame) -> DataFrame:
    """Box-plot statistics of word counts per star value (exact, interpolated percentiles)."""
    w = F.col("text_word_count").cast("double")
    q = F.percentile(w, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        fact.where(F.col("text_word_count").isNotNull())
        .groupBy("review_stars")
        .agg(F.count(F.lit(1)).alias("n"), F.min(w).alias("min_words"), q.alias("_q"), F.max(w).alias("max_words"))
        .select(
            "review_stars", "n", "min_words",
            F.col("_q")[0].alias("q1_words"), F.col("_q")[1].alias("median_words"), F.col("_q")[2].alias("q3_words"),
            "max_words",
        )
    )


def attribute_completeness(business: DataFrame, by: str = "city", top_n: int = 15) -> DataFrame:
    """Fill rate of every attribute key seen anywhere, for the ``top_n`` largest cities or categories.

    A key is filled when its value is not NULL, '', 'None' or 'null'; only strict-JSON attribute text
    contributes keys. A NULL or blank group value is 'Unknown'.
    """
    if by == "city":
        g = F.when(F.col("city").isNull() | (F.trim("city") == ""), F.lit("Unknown")).otherwise(F.col("city"))
    elif by == "primary_category":
        g = first_category("categories", blank="Unknown")
    else:
        raise ValueError("by must be 'city' or 'primary_category'")
    attrs = strict_attributes("attributes")
    biz = business.select(g.alias("group_value"), attrs.alias("_attrs"))
    sizes = biz.groupBy("group_value").agg(F.count(F.lit(1)).alias("business_count"))
    top = sizes.orderBy(F.desc("business_count"), "group_value").limit(top_n)
    keys = biz.select(F.explode(F.map_keys("_attrs")).alias("attribute")).distinct()
    filled = F.map_filter("_attrs", lambda k, v: v.isNotNull() & ~v.isin("", "None", "null"))
    present = (
        biz.join(F.broadcast(top.select("group_value")), "group_value", "left_semi")
        .select("group_value", F.explode(F.map_keys(filled)).alias("attribute"))
        .groupBy("group_value", "attribute")
        .agg(F.count(F.lit(1)).alias("_present"))
    )
    # The group side holds at most top_n rows.
    grid = F.broadcast(top).crossJoin(keys)
    out = grid.join(present, ["group_value", "attribute"], "left")
    frac = F.coalesce(F.col("_present"), F.lit(0)) / F.col("business_count")
    return out.select(
        "group_value", "attribute", "business_count", frac.alias("non_null_fraction"), (1 - frac).alias("null_rate")
    )


SPLIT_PERCENTILES = ((65, 82), (70, 85), (70, 90), (75, 88))


def split_candidates(
    fact: DataFrame,
    percentiles: tuple[tuple[int, int], ...] = SPLIT_PERCENTILES,
    min_fraction: float = 0.1,
    ks_threshold: float = 0.05,
) -> DataFrame:
    """Candidate train/validation/test cut dates at percentiles of the sorted distinct review dates.

    Everything after the first aggregate runs on counts per (date, star), a table the data's fixed time span
    bounds (days x star values), materialised once. The KS statistics are the largest gaps between the
    splits' cumulative star shares on the grid of star values present.
    """
    spark = fact.sparkSession
    # Reviews per (date, star): at most days-in-span x star values rows, read by every step below.
    counts = cut_lineage(fact.groupBy("review_date", "review_stars").agg(F.count(F.lit(1)).alias("_c")))
    # One window over the distinct dates (bounded by the span) gives each date its index and the date count.
    dates = counts.select("review_date").distinct()
    everything = Window.partitionBy()
    indexed = dates.select(
        "review_date", (F.row_number().over(Window.orderBy("review_date")) - 1).alias("_i"),
        F.count(F.lit(1)).over(everything).alias("_d"),
    )
    cand = spark.createDataFrame(
        [(f"{a}_{b}", a, b, i) for i, (a, b) in enumerate(percentiles)], "candidate_id string, p1 int, p2 int, _order int"
    )

    def pos(p: str) -> Column:
        return F.bround((F.col("_d") - 1) * F.col(p) / 100.0, 0).cast("int")

    # The four candidates meet the few dates at their cut positions.
    hits = indexed.crossJoin(F.broadcast(cand)).where(
        (F.col("_i") == pos("p1")) | (F.col("_i") == pos("p2")) | (F.col("_i") == pos("p1") + 1)
    )
    cuts = hits.groupBy("candidate_id", "_order").agg(
        F.max(F.when(F.col("_i") == pos("p1"), F.col("review_date"))).alias("t1"),
        F.max(F.when(F.col("_i") == pos("p2"), F.col("review_date"))).alias("_t2"),
        F.max(F.when(F.col("_i") == pos("p1") + 1, F.col("review_date"))).alias("_next"),
    )
    cuts = cuts.select("candidate_id", "_order", "t1",
                       F.when(F.col("_t2") <= F.col("t1"), F.coalesce(F.col("_next"), F.col("_t2"))).otherwise(F.col("_t2")).alias("t2"))
    split = F.when(F.col("review_date") < F.col("t1"), "train").when(F.col("review_date") >= F.col("t2"), "test").otherwise("val")
    per_split = counts.crossJoin(F.broadcast(cuts)).groupBy("candidate_id", split.alias("split_name"), "review_stars").agg(
        F.sum("_c").alias("_c")
    )
    # Cumulative counts per candidate, split and star of the grid: a join of a few hundred rows.
    stars = counts.select(F.col("review_stars").alias("_s")).distinct()
    cum = per_split.join(F.broadcast(stars), F.col("review_stars") <= F.col("_s")).groupBy("candidate_id", "_s").agg(
        *[F.sum(F.when(F.col("split_name") == n, F.col("_c")).otherwise(0)).alias(f"_cum_{n}") for n in ("train", "val", "test")]
    )
    totals = per_split.groupBy("candidate_id").agg(
        *[F.sum(F.when(F.col("split_name") == n, F.col("_c")).otherwise(0)).cast("long").alias(f"{n}_rows") for n in ("train", "val", "test")]
    )

    def share(n: str) -> Column:
        return F.try_divide(F.col(f"_cum_{n}").cast("double"), F.col(f"{n}_rows").cast("double"))

    ks = cum.join(totals, "candidate_id").groupBy("candidate_id").agg(
        F.max(F.abs(share("train") - share("val"))).alias("ks_train_val"),
        F.max(F.abs(share("train") - share("test"))).alias("ks_train_test"),
        F.max(F.abs(share("val") - share("test"))).alias("ks_val_test"),
    )
    out = cuts.join(totals, "candidate_id").join(ks, "candidate_id").withColumn(
        "_total", F.col("train_rows") + F.col("val_rows") + F.col("test_rows")
    )

    def frac(c: Column) -> Column:
        return F.when(F.col("_total") > 0, c / F.col("_total")).otherwise(F.lit(0.0))

    out = out.select(
        "candidate_id", "_order", "t1", "t2", "train_rows", "val_rows", "test_rows",
        frac(F.col("train_rows")).alias("train_fraction"), frac(F.col("val_rows")).alias("val_fraction"),
        frac(F.col("test_rows")).alias("test_fraction"),
        frac(F.least("train_rows", "val_rows", "test_rows")).alias("min_split_fraction"),
        "ks_train_val", "ks_train_test", "ks_val_test",
    )
    out = out.withColumn("meets_min_fraction", F.col("min_split_fraction") >= F.lit(min_fraction)).withColumn(
        "meets_ks_threshold", F.coalesce(F.col("ks_train_test") < F.lit(ks_threshold), F.lit(False))
    )
    # The ranking window covers the four candidate rows.
    rank = Window.orderBy(
        F.desc("meets_min_fraction"), F.desc("meets_ks_threshold"), F.desc("min_split_fraction"),
        F.asc_nulls_last("ks_train_test"), "_order",
    )
    return out.withColumn("recommended", F.row_number().over(rank) == 1).orderBy("_order").drop("_order")


def split_star_balance(fact: DataFrame, candidates: DataFrame) -> DataFrame:
    """Reviews and within-split share per candidate, split and star value present."""
    counts = fact.groupBy("review_date", "review_stars").agg(F.count(F.lit(1)).alias("_c"))
    cuts = candidates.select("candidate_id", "t1", "t2")
    split = F.when(F.col("review_date") < F.col("t1"), "train").when(F.col("review_date") >= F.col("t2"), "test").otherwise("val")
    # The candidate list is a handful of rows.
    per = counts.crossJoin(F.broadcast(cuts)).groupBy("candidate_id", split.alias("split_name"), "review_stars").agg(
        F.sum("_c").alias("review_count")
    )
    w = Window.partitionBy("candidate_id", "split_name")
    return per.withColumn("review_fraction", F.col("review_count") / F.sum("review_count").over(w))


def choose_cut_dates(candidates: DataFrame | None, fallback: tuple | None = None, strict: bool = False):
    """The (t1, t2) pair to use: the first candidate marked recommended (or is_recommended / selected), else
    the first row, else ``fallback``; strict mode raises when there is no candidate table or row.

    Accepts t1/t2 or t1_date/t2_date columns. Returns Python dates: two scalars, fetched once.
    """
    if candidates is None:
        if strict or fallback is None:
            raise ValueError("no split candidates and no fallback cut dates")
        return fallback
    cols = set(candidates.columns)
    t1 = "t1" if "t1" in cols else "t1_date"
    t2 = "t2" if "t2" in cols else "t2_date"
    flag = next((c for c in ("recommended", "is_recommended", "selected") if c in cols), None)
    order = [F.desc(F.coalesce(F.col(flag).cast("boolean"), F.lit(False)))] if flag else []
    row = candidates.select(F.to_date(t1).alias("t1"), F.to_date(t2).alias("t2"), *([F.col(flag)] if flag else [])).orderBy(*order).first()
    if row is None:
        if strict or fallback is None:
            raise ValueError("split candidate table is empty")
        return fallback
    return row["t1"], row["t2"]


def temporal_split(fact: DataFrame, t1, t2) -> DataFrame:
    """Each curated review labelled train (before t1), validation ([t1, t2)) or test (from t2)."""
    d1, d2 = F.lit(t1).cast("date"), F.lit(t2).cast("date")
    split = F.when(F.col("review_date") < d1, "train").when(F.col("review_date") < d2, "validation").otherwise("test")
    return fact.select("review_id", "review_date", d1.alias("t1"), d2.alias("t2"), split.alias("split"))


def split_overlap(fact: DataFrame, splits: DataFrame) -> DataFrame:
    """Distinct (user, business) pairs present in two or all three splits; any is a leakage warning."""
    pairs = fact.select("review_id", "user_id", "business_id").join(splits.select("review_id", "split"), "review_id")
    flags = pairs.groupBy("user_id", "business_id").agg(
        F.bool_or(F.col("split") == "train").alias("_tr"),
        F.bool_or(F.col("split") == "validation").alias("_va"),
        F.bool_or(F.col("split") == "test").alias("_te"),
    )
    counts = flags.agg(
        F.count_if(F.col("_tr") & F.col("_va")).alias("train_validation"),
        F.count_if(F.col("_tr") & F.col("_te")).alias("train_test"),
        F.count_if(F.col("_va") & F.col("_te")).alias("validation_test"),
        F.count_if(F.col("_tr") & F.col("_va") & F.col("_te")).alias("all_three"),
    )
    names = ["train_validation", "train_test", "validation_test", "all_three"]
    rows = counts.select(F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("pair_count")) for n in names])).alias("r"))
    return rows.select("r.check_name", "r.pair_count").withColumn("status", F.when(F.col("pair_count") > 0, "WARN").otherwise("PASS"))


BASE_FEATURES = [
    "review_stars", "text_char_count", "text_word_count", "user_tenure_days", "review_year", "review_month", "latitude", "longitude",
]


def feature_availability(fact: DataFrame, splits: DataFrame, history: DataFrame | None) -> DataFrame:
    """Share of reviews per split with each base and history feature present.

    Without a history table its features are reported with status 'missing' and NULL metrics.
    """
    base = fact.select("review_id", *BASE_FEATURES).join(splits.select("review_id", "split"), "review_id")
    feats = [(f, "fact") for f in BASE_FEATURES]
    if history is not None:
        base = base.join(history.select("review_id", *HISTORY_COLUMNS), "review_id", "left")
        feats += [(f, "history") for f in HISTORY_COLUMNS]
    agg = base.groupBy("split").agg(F.count(F.lit(1)).alias("total_reviews"), *[F.count(f).alias(f"_nn_{f}") for f, _ in feats])
    rows = agg.select(
        "split", "total_reviews",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature_name"), F.lit(src).alias("source_artifact"), F.col(f"_nn_{f}").alias("nn")) for f, src in feats])).alias("r"),
    )
    out = rows.select(
        "r.feature_name", "split", "total_reviews", F.col("r.nn").alias("non_null_reviews"),
        safe_div(F.col("r.nn"), F.col("total_reviews")).alias("availability_fraction"),
        F.lit("ok").alias("artifact_status"), "r.source_artifact",
    )
    if history is None:
        spark = fact.sparkSession
        missing = splits.select("split").distinct().crossJoin(
            spark.createDataFrame([(f,) for f in HISTORY_COLUMNS], "feature_name string")
        ).select(
            "feature_name", "split", F.lit(None).cast("long").alias("total_reviews"), F.lit(None).cast("long").alias("non_null_reviews"),
            F.lit(None).cast("double").alias("availability_fraction"), F.lit("missing").alias("artifact_status"), F.lit("history").alias("source_artifact"),
        )
        out = out.unionByName(missing)
    return out

# Attribute fill rates for the 15 largest cities, as independent SQL: only strict-JSON attribute objects count.
ATTRIBUTE_COMPLETENESS_SQL = """
WITH b AS (
    SELECT CASE WHEN city IS NULL OR trim(city) = '' THEN 'Unknown' ELSE city END AS group_value,
           CASE WHEN json_valid(attributes) AND json_type(attributes::JSON) = 'OBJECT' THEN attributes END AS attrs
    FROM business
), sizes AS (SELECT group_value, count(*) AS business_count FROM b GROUP BY 1),
top AS (SELECT * FROM sizes ORDER BY business_count DESC, group_value LIMIT 15),
keys AS (SELECT DISTINCT unnest(json_keys(attrs)) AS attribute FROM b WHERE attrs IS NOT NULL),
pairs AS (SELECT group_value, attrs, unnest(json_keys(attrs)) AS attribute FROM b WHERE attrs IS NOT NULL),
present AS (
    SELECT group_value, attribute, count(*) AS n FROM pairs
    WHERE coalesce(json_extract_string(attrs, '$."' || attribute || '"') NOT IN ('', 'None', 'null'), false)
    GROUP BY ALL
)
SELECT t.group_value, k.attribute, t.business_count, coalesce(p.n, 0) / t.business_count AS non_null_fraction,
       1 - coalesce(p.n, 0) / t.business_count AS null_rate
FROM top t CROSS JOIN keys k LEFT JOIN present p ON p.group_value = t.group_value AND p.attribute = k.attribute
"""

# The four candidate temporal splits with their fractions, KS gaps and the recommendation, as independent SQL.
SPLIT_STEPS = """, counts AS (SELECT review_date, review_stars, count(*) AS c FROM fact GROUP BY ALL),
dates AS (
    SELECT review_date, row_number() OVER (ORDER BY review_date) - 1 AS i, count(*) OVER () AS d
    FROM (SELECT DISTINCT review_date FROM counts)
), cand AS (
    SELECT * FROM (VALUES ('65_82', 65, 82, 0), ('70_85', 70, 85, 1), ('70_90', 70, 90, 2), ('75_88', 75, 88, 3)) v(candidate_id, p1, p2, ord)
), pos AS (
    SELECT c.*, CAST(round_even((n.d - 1) * c.p1 / 100.0, 0) AS BIGINT) AS i1, CAST(round_even((n.d - 1) * c.p2 / 100.0, 0) AS BIGINT) AS i2
    FROM cand c CROSS JOIN (SELECT DISTINCT d FROM dates) n
), cuts AS (
    SELECT p.candidate_id, p.ord, d1.review_date AS t1,
           CASE WHEN d2.review_date <= d1.review_date THEN coalesce(d3.review_date, d2.review_date) ELSE d2.review_date END AS t2
    FROM pos p JOIN dates d1 ON d1.i = p.i1 JOIN dates d2 ON d2.i = p.i2 LEFT JOIN dates d3 ON d3.i = p.i1 + 1
), per AS (
    SELECT k.candidate_id, CASE WHEN c.review_date < k.t1 THEN 'train' WHEN c.review_date >= k.t2 THEN 'test' ELSE 'val' END AS split_name,
           c.review_stars, sum(c.c) AS c
    FROM counts c CROSS JOIN cuts k GROUP BY ALL
), tot AS (
    SELECT candidate_id, sum(CASE WHEN split_name = 'train' THEN c ELSE 0 END) AS train_rows,
           sum(CASE WHEN split_name = 'val' THEN c ELSE 0 END) AS val_rows, sum(CASE WHEN split_name = 'test' THEN c ELSE 0 END) AS test_rows
    FROM per GROUP BY candidate_id
), cum AS (
    SELECT p.candidate_id, s.s, sum(CASE WHEN split_name = 'train' THEN c ELSE 0 END) AS ctr,
           sum(CASE WHEN split_name = 'val' THEN c ELSE 0 END) AS cva, sum(CASE WHEN split_name = 'test' THEN c ELSE 0 END) AS cte
    FROM per p JOIN (SELECT DISTINCT review_stars AS s FROM counts) s ON p.review_stars <= s.s GROUP BY ALL
), ks AS (
    SELECT c.candidate_id,
           max(abs(CASE WHEN train_rows > 0 THEN ctr / train_rows END - CASE WHEN val_rows > 0 THEN cva / val_rows END)) AS ks_train_val,
           max(abs(CASE WHEN train_rows > 0 THEN ctr / train_rows END - CASE WHEN test_rows > 0 THEN cte / test_rows END)) AS ks_train_test,
           max(abs(CASE WHEN val_rows > 0 THEN cva / val_rows END - CASE WHEN test_rows > 0 THEN cte / test_rows END)) AS ks_val_test
    FROM cum c JOIN tot t USING (candidate_id) GROUP BY c.candidate_id
), scored AS (
    SELECT k.candidate_id, k.ord, k.t1, k.t2, t.train_rows, t.val_rows, t.test_rows,
           t.train_rows / (t.train_rows + t.val_rows + t.test_rows) AS train_fraction,
           t.val_rows / (t.train_rows + t.val_rows + t.test_rows) AS val_fraction,
           t.test_rows / (t.train_rows + t.val_rows + t.test_rows) AS test_fraction,
           least(t.train_rows, t.val_rows, t.test_rows) / (t.train_rows + t.val_rows + t.test_rows) AS min_split_fraction,
           s.ks_train_val, s.ks_train_test, s.ks_val_test
    FROM cuts k JOIN tot t USING (candidate_id) JOIN ks s USING (candidate_id)
), candidates AS (
    SELECT *, min_split_fraction >= 0.1 AS meets_min_fraction, coalesce(ks_train_test < 0.05, false) AS meets_ks_threshold FROM scored
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY meets_min_fraction DESC, meets_ks_threshold DESC, min_split_fraction DESC,
                                          ks_train_test ASC NULLS LAST, ord) = 1 AS recommended
    FROM candidates
)"""
SPLIT_CTE = FACT_CTE + SPLIT_STEPS

SPLIT_CANDIDATES_SQL = "WITH " + SPLIT_CTE + """
SELECT candidate_id, t1, t2, train_rows, val_rows, test_rows, train_fraction, val_fraction, test_fraction, min_split_fraction,
       ks_train_val, ks_train_test, ks_val_test, meets_min_fraction, meets_ks_threshold, recommended
FROM ranked
"""

# Every curated review's temporal split under the recommended cut dates.
TEMPORAL_SPLIT_SQL = "WITH " + SPLIT_CTE + """, chosen AS (SELECT t1, t2 FROM ranked WHERE recommended)
SELECT f.review_id, f.review_date, c.t1, c.t2,
       CASE WHEN f.review_date < c.t1 THEN 'train' WHEN f.review_date < c.t2 THEN 'validation' ELSE 'test' END AS split
FROM fact f CROSS JOIN chosen c
"""

# Reviews per candidate, split and star with within-split shares.
SPLIT_STAR_BALANCE_SQL = "WITH " + SPLIT_CTE + """
SELECT candidate_id, split_name, review_stars, c AS review_count, c / sum(c) OVER (PARTITION BY candidate_id, split_name) AS review_fraction
FROM per
"""

_SPLIT_ROW_STEPS = """, chosen AS (SELECT t1, t2 FROM ranked WHERE recommended), split_rows AS (
    SELECT f.*, CASE WHEN f.review_date < c.t1 THEN 'train' WHEN f.review_date < c.t2 THEN 'validation' ELSE 'test' END AS split
    FROM fact f CROSS JOIN chosen c
)"""
_SPLIT_ROWS = SPLIT_CTE + _SPLIT_ROW_STEPS

# User-business pairs present in more than one temporal split.
SPLIT_OVERLAP_SQL = "WITH " + _SPLIT_ROWS + """, flags AS (
    SELECT user_id, business_id, bool_or(split = 'train') AS tr, bool_or(split = 'validation') AS va, bool_or(split = 'test') AS te
    FROM split_rows GROUP BY ALL
), c AS (
    SELECT 'train_validation' AS check_name, count(*) FILTER (WHERE tr AND va) AS pair_count FROM flags
    UNION ALL SELECT 'train_test', count(*) FILTER (WHERE tr AND te) FROM flags
    UNION ALL SELECT 'validation_test', count(*) FILTER (WHERE va AND te) FROM flags
    UNION ALL SELECT 'all_three', count(*) FILTER (WHERE tr AND va AND te) FROM flags
)
SELECT check_name, pair_count, CASE WHEN pair_count > 0 THEN 'WARN' ELSE 'PASS' END AS status FROM c
"""

# The fifteen leak-free rating features with stars and split.
RATING_FEATURES_SQL = "WITH " + _HISTORY_CTE + SPLIT_STEPS + _SPLIT_ROW_STEPS + """
SELECT s.review_id, s.split, s.review_stars, s.text_char_count, s.text_word_count, s.user_tenure_days, s.review_year, s.review_month,
       s.latitude, s.longitude, h.user_prior_review_count, h.user_prior_avg_stars, h.user_prior_std_stars, h.biz_prior_review_count,
       h.biz_prior_avg_stars, h.biz_prior_std_stars,
       CAST(CASE WHEN s.categories IS NULL OR trim(s.categories) = '' THEN 0 ELSE len(string_split(s.categories, ',')) END AS INTEGER) AS category_count,
       coalesce(h.user_prior_review_count, 0) = 0 AS is_first_review
FROM split_rows s JOIN history h USING (review_id)
"""

# Share of reviews per split with each base and history feature present.
FEATURE_AVAILABILITY_SQL = "WITH " + _HISTORY_CTE + SPLIT_STEPS + _SPLIT_ROW_STEPS + """, j AS (
    SELECT s.*, h.user_prior_review_count, h.user_prior_avg_stars, h.user_prior_std_stars, h.biz_prior_review_count,
           h.biz_prior_avg_stars, h.biz_prior_std_stars
    FROM split_rows s LEFT JOIN history h USING (review_id)
), long AS (
    SELECT split, f.feature_name, f.source, f.present FROM j, LATERAL (VALUES
        ('review_stars', 'fact', review_stars IS NOT NULL), ('text_char_count', 'fact', text_char_count IS NOT NULL),
        ('text_word_count', 'fact', text_word_count IS NOT NULL), ('user_tenure_days', 'fact', user_tenure_days IS NOT NULL),
        ('review_year', 'fact', review_year IS NOT NULL), ('review_month', 'fact', review_month IS NOT NULL),
        ('latitude', 'fact', latitude IS NOT NULL), ('longitude', 'fact', longitude IS NOT NULL),
        ('user_prior_review_count', 'history', user_prior_review_count IS NOT NULL),
        ('user_prior_avg_stars', 'history', user_prior_avg_stars IS NOT NULL),
        ('user_prior_std_stars', 'history', user_prior_std_stars IS NOT NULL),
        ('biz_prior_review_count', 'history', biz_prior_review_count IS NOT NULL),
        ('biz_prior_avg_stars', 'history', biz_prior_avg_stars IS NOT NULL),
        ('biz_prior_std_stars', 'history', biz_prior_std_stars IS NOT NULL)) f(feature_name, source, present)
)
SELECT feature_name, split, count(*) AS total_reviews, count(*) FILTER (WHERE present) AS non_null_reviews,
       count(*) FILTER (WHERE present) / count(*) AS availability_fraction, 'ok' AS artifact_status, any_value(source) AS source_artifact
FROM long GROUP BY feature_name, split
"""

# Histogram of word counts capped at 1,000 in 100 equal-width bins, last bin closed.
VALUE_HISTOGRAM_SQL = "WITH " + FACT_CTE + """, v AS (
    SELECT CAST(least(text_word_count, 1000) AS DOUBLE) AS x FROM fact WHERE text_word_count IS NOT NULL
), b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
binned AS (
    SELECT CAST(CASE WHEN b.hi = b.lo THEN 0 ELSE least(floor((v.x - b.lo) / ((b.hi - b.lo) / 100)), 99) END AS INTEGER) AS bin, count(*) AS c
    FROM v CROSS JOIN b GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + g.bin * ((b.hi - b.lo) / 100) AS bin_start, b.lo + (g.bin + 1) * ((b.hi - b.lo) / 100) AS bin_end,
       coalesce(binned.c, 0) AS row_count
FROM (SELECT unnest(range(100)) AS bin) g CROSS JOIN b LEFT JOIN binned USING (bin)
"""

# The overall share of curated reviews with text.
NONEMPTY_TEXT_RATE_SQL = "WITH " + FACT_CTE + """
SELECT count(text_word_count) / count(*) AS nonempty_text_rate,
       CASE WHEN count(text_word_count) / count(*) < 0.99 THEN 'WARN' ELSE 'PASS' END AS status
FROM fact
"""

# Attribute fill rates for the 15 largest primary categories.
ATTRIBUTE_COMPLETENESS_BY_CATEGORY_SQL = ATTRIBUTE_COMPLETENESS_SQL.replace(
    "CASE WHEN city IS NULL OR trim(city) = '' THEN 'Unknown' ELSE city END AS group_value",
    "CASE WHEN categories IS NULL OR trim(split_part(categories, ',', 1)) = '' THEN 'Unknown' ELSE trim(split_part(categories, ',', 1)) END AS group_value",
)
